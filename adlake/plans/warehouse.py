"""The six-table warehouse as lazily built DataFrames over the feeds.

``Warehouse`` describes what a load of the feeds produces: the merged
advertiser and interest tables, the campaign and user dimensions, the bridge,
and the impression fact. Reports read it without writing anything; the load
job writes the same tables. Every member is a lazy DataFrame, so a report that
needs only the fact and one dimension never computes the others.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake import schema as S
from adlake.operators import integrity as I
from adlake.operators import normalize as N
from adlake.sources.feeds import Feeds
from adlake.sources.jdbc import PARTITION_KEYS, read_jdbc
from adlake.sources.tables import campaign_days, in_period, read_table


def _campaign_totals(events: DataFrame) -> DataFrame:
    return events.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if("was_clicked").alias("clicks"), F.sum("ad_cost").alias("spend"))


class Warehouse:
    #: Unknown campaigns and users that events name, where a job has looked them up for all its steps.
    unknown: tuple[DataFrame, DataFrame] | None = None

    def __init__(self, feeds: Feeds):
        self.feeds = feeds

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> "Warehouse":
        return cls(Feeds.read(spark, root))

    # Dimensions -----------------------------------------------------------
    @cached_property
    def advertiser(self) -> DataFrame:
        return N.merge_advertisers(self.feeds.campaigns, self.feeds.known_advertisers)

    @cached_property
    def campaign(self) -> DataFrame:
        return N.dim_campaign(self.feeds.campaigns, self.advertiser)

    @cached_property
    def campaign_info(self) -> DataFrame:
        """Campaign attributes for reports that do not need the advertiser id."""
        return N.campaign_attributes(self.feeds.campaigns)

    @cached_property
    def user_profile(self) -> DataFrame:
        return N.dim_user_profile(self.feeds.users)

    @cached_property
    def interest_tokens(self) -> DataFrame:
        return N.interest_tokens(N.kept_user_lines(self.feeds.users))

    @cached_property
    def interest(self) -> DataFrame:
        return N.merge_interests(self.interest_tokens, self.feeds.known_interests)

    @cached_property
    def user_interest(self) -> DataFrame:
        return N.bridge_user_interest(self.interest_tokens, self.interest)

    # Keys of the dimensions, cheaper than the dimensions themselves -------
    @cached_property
    def campaign_keys(self) -> DataFrame:
        return I.valid_keys(self.feeds.campaigns, S.CAMPAIGNS)

    @cached_property
    def user_keys(self) -> DataFrame:
        return I.valid_keys(self.feeds.users, S.USERS)

    @cached_property
    def campaign_key_lines(self) -> DataFrame:
        return I.valid_key_lines(self.feeds.campaigns, S.CAMPAIGNS)

    @cached_property
    def user_key_lines(self) -> DataFrame:
        return I.valid_key_lines(self.feeds.users, S.USERS)

    # Fact ----------------------------------------------------------------
    @cached_property
    def accepted_event_lines(self) -> DataFrame:
        """Feed rows that pass every rule, as delivered."""
        return I.accepted_event_lines(self.feeds.events, self.campaign_key_lines, self.user_key_lines)

    @cached_property
    def whole_event_lines(self) -> DataFrame:
        """The same rows, for jobs that need all their columns."""
        return I.accepted_whole_lines(self.feeds.events, self.campaign_key_lines, self.user_key_lines, self.unknown)

    @cached_property
    def events(self) -> DataFrame:
        """The fact without event ids: what every report reads."""
        return N.conform_events(self.accepted_event_lines)

    @cached_property
    def events_of_any_user(self) -> DataFrame:
        """Events that pass every rule but the check of the user.

        For totals per user, which are joined to the users afterwards: a busy
        user's events are summed before they meet their key.
        """
        return N.conform_events(self._lines_of_any_user)

    @cached_property
    def _lines_of_any_user(self) -> DataFrame:
        return (I.valid_lines(self.feeds.events, S.AD_EVENTS)
                .join(self.campaign_key_lines, "campaign_id", "left_semi"))

    def of_known_users(self, totals: DataFrame) -> DataFrame:
        """The rows whose user the warehouse holds."""
        return totals.join(self.user_key_lines, "user_id", "left_semi")

    @cached_property
    def ad_event(self) -> DataFrame:
        """The fact as stored, with event ids."""
        return N.fact_ad_event(self.whole_event_lines)

    def events_since(self, cutoff, any_user: bool = False) -> DataFrame:
        """Fact rows (no ids) with event_ts at or after ``cutoff`` (a zone-free timestamp literal).

        The bound is applied to the delivered timestamp, which is exact because
        a time rounds up to the cutoff only from at most half a second before
        it, so the filter reaches the Parquet scan.
        """
        lines = self._lines_of_any_user if any_user else self.accepted_event_lines
        raw = lines.where(F.col("event_ts") >= cutoff - F.expr("INTERVAL '0.5' SECOND"))
        return N.conform_events(raw).where(F.col("event_ts") >= cutoff)

    @property
    def campaign_totals(self) -> DataFrame:
        """All-time impressions, clicks and spend of every campaign with events."""
        return _campaign_totals(self.events)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


class StoredWarehouse:
    """The warehouse as written by a load: the same members, read from ``root``.

    Reports accept either kind. Reading the stored fact with a time bound also
    bounds ``event_date``, so only the matching date partitions are read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def advertiser(self) -> DataFrame:
        return self._read("advertiser")

    @cached_property
    def campaign(self) -> DataFrame:
        return self._read("campaign")

    @cached_property
    def campaign_info(self) -> DataFrame:
        return self.campaign.drop("advertiser_id")

    @cached_property
    def user_profile(self) -> DataFrame:
        return self._read("user_profile")

    @cached_property
    def interest(self) -> DataFrame:
        return self._read("interest")

    @cached_property
    def user_interest(self) -> DataFrame:
        return self._read("user_interest")

    @cached_property
    def ad_event(self) -> DataFrame:
        return self._read("ad_event")

    @cached_property
    def events(self) -> DataFrame:
        return self.ad_event.drop("event_id")

    @property
    def events_of_any_user(self) -> DataFrame:
        return self.events

    def of_known_users(self, totals: DataFrame) -> DataFrame:
        return totals

    def events_since(self, cutoff, any_user: bool = False) -> DataFrame:
        return in_period(self.events, since=cutoff)

    @property
    def campaign_totals(self) -> DataFrame:
        """All-time totals from the stored daily ones, which every load keeps up to date; events are not read."""
        days = campaign_days(self.spark, self.root)
        if days is None:
            return _campaign_totals(self.events)
        return days.groupBy("campaign_id").agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                                               F.sum("spend").cast(S.TOTAL).alias("spend"))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


class DatabaseWarehouse(StoredWarehouse):
    """The warehouse held in a relational database, as ``write_warehouse`` fills it."""

    def __init__(self, spark: SparkSession, url: str, driver: str | None = None):
        super().__init__(spark, url)
        self.driver = driver

    @property
    def campaign_totals(self) -> DataFrame:
        return _campaign_totals(self.events)

    def _read(self, name: str) -> DataFrame:
        return read_jdbc(self.spark, self.root, name, S.WAREHOUSE[name], self.driver, PARTITION_KEYS.get(name))
