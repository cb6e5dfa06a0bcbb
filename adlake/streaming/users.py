"""Streaming insert of arriving user profile lines, first valid line per user winning.

Each micro-batch keeps the first valid line per user in feed order (an
aggregate over the batch), drops users already stored, and writes the rest to
its own ``ingest_epoch=<n>`` folder with overwrite. A replayed epoch compares
against every other epoch's users only, so it rewrites exactly what it wrote
before.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlake import schema as S
from adlake.operators import integrity as I


def start_user_profile_load(users: DataFrame, table: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Insert newly arriving users into the user table at ``table``."""

    def insert(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        valid = batch.where(I.precheck_reason(S.USERS).isNull())
        firsts = I.first_lines(valid, "user_id")
        first_lines = valid.join(firsts, "user_id").where(I.feed_position() == F.col("_adlake_first"))
        try:
            stored = (spark.read.option("basePath", table).parquet(table)
                      .where(F.col("ingest_epoch") != epoch).select("user_id"))
            fresh = first_lines.join(stored, "user_id", "left_anti")
        except AnalysisException:
            fresh = first_lines
        (fresh.select(*S.USER_PROFILE.fieldNames()).write.mode("overwrite")
         .parquet(f"{table}/ingest_epoch={epoch}"))

    return (users.writeStream.foreachBatch(insert).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_user_table(spark, table: str) -> DataFrame:
    df = spark.read.option("basePath", table).parquet(table)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in S.USER_PROFILE.fields])
