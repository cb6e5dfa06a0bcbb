"""The delivered feed tables and the stored dimensions of an earlier load.

A feed root is a folder holding one Parquet table per feed. Columns bind by
name; a missing required column fails the job before anything is computed or
written, and extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlake import schema as S


class MissingColumnError(ValueError):
    """A feed lacks a column the warehouse needs."""


def conform_columns(df: DataFrame, declared: T.StructType, what: str) -> DataFrame:
    """Select the declared columns by name, cast to their declared types."""
    present = set(df.columns)
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{what}: missing column(s) {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_table(spark: SparkSession, root: str, name: str, declared: T.StructType) -> DataFrame:
    return conform_columns(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), declared, name)


@dataclass(frozen=True)
class Feeds:
    """The three delivered feeds plus the stored advertiser and interest tables."""

    campaigns: DataFrame
    users: DataFrame
    events: DataFrame
    known_advertisers: DataFrame
    known_interests: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Feeds":
        return cls(
            campaigns=read_table(spark, root, "campaign_feed", S.CAMPAIGN_FEED),
            users=read_table(spark, root, "user_feed", S.USER_FEED),
            events=read_table(spark, root, "ad_event_feed", S.EVENT_FEED),
            known_advertisers=read_table(spark, root, "known_advertisers", S.KNOWN_ADVERTISERS),
            known_interests=read_table(spark, root, "known_interests", S.KNOWN_INTERESTS),
        )

    @classmethod
    def without_stored_dimensions(cls, spark: SparkSession, campaigns: DataFrame,
                                  users: DataFrame, events: DataFrame) -> "Feeds":
        """Feeds for a fresh warehouse: no advertiser or interest is stored yet."""
        return cls(
            campaigns=conform_columns(campaigns, S.CAMPAIGN_FEED, "campaigns"),
            users=conform_columns(users, S.USER_FEED, "users"),
            events=conform_columns(events, S.EVENT_FEED, "ad_events"),
            known_advertisers=spark.createDataFrame([], S.KNOWN_ADVERTISERS),
            known_interests=spark.createDataFrame([], S.KNOWN_INTERESTS),
        )


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """The landing folder table: one row per raw file with its bytes."""
    return spark.read.parquet(f"{root.rstrip('/')}/landing_files.parquet").select(
        "path", "modified_ts", "content")
