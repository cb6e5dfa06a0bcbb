"""Loading a landing folder of raw CSV feed files into a fresh warehouse.

Text fields are cast to the feed types; a non-missing value that does not
cast (a malformed number, date or time, or a number too large for its
column) rejects its row with the reason '<column> not castable'. The cast
rows then follow the warehouse load's rules, starting from an empty
warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake import schema as S
from adlake.operators.integrity import REASON
from adlake.plans import load as L
from adlake.session import checkpoint_root
from adlake.sources import landing as LD
from adlake.sources.feeds import Feeds

_DATE = r"^\d{4}-\d{2}-\d{2}$"
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _date(c: str) -> Column:
    return F.when(F.col(c).rlike(_DATE), F.col(c).try_cast("date"))


def _timestamp(c: str) -> Column:
    return F.when(F.col(c).rlike(_TIMESTAMP), F.col(c).try_cast("timestamp_ntz"))


def _click_flag(c: str) -> Column:
    v = F.col(c)
    return (F.when(v == "True", F.lit(1)).when(v == "False", F.lit(0))
            .otherwise(v.try_cast("int")))


# Feed column <- (text column, cast) for each feed.
CASTS = {
    S.CAMPAIGNS: [("campaign_id", "CampaignID", lambda c: F.col(c).try_cast("bigint")),
                  ("advertiser_name", "AdvertiserName", None),
                  ("campaign_name", "CampaignName", None),
                  ("campaign_start_date", "CampaignStartDate", _date),
                  ("campaign_end_date", "CampaignEndDate", _date),
                  ("targeting_criteria", "TargetingCriteria", None),
                  ("ad_slot_size", "AdSlotSize", None),
                  ("budget", "Budget", lambda c: F.col(c).try_cast(S.BUDGET)),
                  ("remaining_budget", "RemainingBudget", lambda c: F.col(c).try_cast(S.BUDGET))],
    S.USERS: [("user_id", "UserID", lambda c: F.col(c).try_cast("bigint")),
              ("age", "Age", lambda c: F.col(c).try_cast("int")),
              ("gender", "Gender", None),
              ("location", "Location", None),
              ("interests", "Interests", None),
              ("signup_date", "SignupDate", _date)],
    S.AD_EVENTS: [("campaign_id", "CampaignID", lambda c: F.col(c).try_cast("bigint")),
                  ("user_id", "UserID", lambda c: F.col(c).try_cast("bigint")),
                  ("device", "Device", None),
                  ("location", "Location", None),
                  ("event_ts", "Timestamp", _timestamp),
                  ("bid_amount", "BidAmount", lambda c: F.col(c).try_cast(S.MONEY)),
                  ("ad_cost", "AdCost", lambda c: F.col(c).try_cast(S.MONEY)),
                  ("was_clicked", "WasClicked", _click_flag),
                  ("click_ts", "ClickTimestamp", _timestamp),
                  ("ad_revenue", "AdRevenue", lambda c: F.col(c).try_cast(S.MONEY))],
}


def cast_feed(text_rows: DataFrame, feed: str) -> DataFrame:
    """Typed feed rows with ``reason`` set for the first column that does not cast."""
    typed, checks = [], []
    for target, source, cast in CASTS[feed]:
        value = cast(source) if cast else F.col(source)
        typed.append(value.alias(target))
        if cast:
            checks.append((F.col(source).isNotNull() & value.isNull(), f"{target} not castable"))
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    extra = [F.col("path").alias("feed_file"), F.col("line_no")]
    if feed == S.AD_EVENTS:
        extra = [F.col("path").alias("batch_id"), *extra, F.col("modified_ts").alias("received_ts")]
    return text_rows.select(*typed, *extra, reason.alias(REASON))


def load_landing_folder(spark: SparkSession, folder: str, warehouse_root: str, load_id: str) -> DataFrame:
    """Load every feed file of the folder into a fresh warehouse; counts per table."""
    checkpoint_root(spark)
    landing = LD.LandingFolder(spark, folder)
    cast = {feed: cast_feed(LD.scan_feed(spark, landing, feed), feed).checkpoint() for feed in LD.FEED_COLUMNS}
    uncastable = {feed: df.where(F.col(REASON).isNotNull()).count() for feed, df in cast.items()}
    good = {feed: df.where(F.col(REASON).isNull()).drop(REASON) for feed, df in cast.items()}
    feeds = Feeds.without_stored_dimensions(spark, good[S.CAMPAIGNS], good[S.USERS], good[S.AD_EVENTS])
    for feed, df in cast.items():
        (df.where(F.col(REASON).isNotNull()).withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy("load_id")
         .parquet(f"{warehouse_root.rstrip('/')}/{L.QUARANTINE}/{L.UNCASTABLE}{feed}"))
    counts = L.load_warehouse(spark, feeds, warehouse_root, load_id)
    extra = F.coalesce(F.create_map(*[x for t, f in L.REJECTS_FOR.items()
                                      for x in (F.lit(t), F.lit(uncastable[f]))])[F.col("table_name")], F.lit(0))
    out = counts.select("table_name", "rows_loaded", (F.col("rows_rejected") + extra).cast("long").alias("rows_rejected"))
    return out
