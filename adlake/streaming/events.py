"""Streaming jobs over arriving impression lines.

Every job reads a streaming DataFrame of feed rows, checks them against the
static campaign and user dimensions (stream-static semi joins), and writes
with a checkpoint so that a stop and restart neither loses nor repeats work:

* ``start_event_load``: each micro-batch writes its accepted rows to its own
  ``ingest_epoch=<n>`` folder with overwrite, so a re-run epoch replaces its
  own output; the offset log guarantees the re-run sees the same rows.
* ``start_campaign_totals``: a streaming aggregation (state in the
  checkpoint) whose complete result replaces the totals table every batch.
* ``start_hourly_device_metrics``: hourly windows with a two-hour watermark,
  appended through the exactly-once file sink once the watermark passes.
* ``start_budget_alerts``: a per-campaign running spend, kept per epoch beside
  the checkpoint's logs; a campaign alerts once, and the alert is corrected
  when more impressions of the very same arrival time follow.
* ``start_late_event_quarantine``: rows whose hour closed before they arrived
  go to a late table, the others to an on-time table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adlake import schema as S
from adlake.functions import metrics as M
from adlake.functions.ids import with_event_ids
from adlake.functions.timefn import as_instant, as_wall_clock, hour_start
from adlake.operators import integrity as I
from adlake.operators.collated import fold_spellings
from adlake.operators.normalize import EVENT_CONTENT, conform_events, date_of_event
from adlake.session import giving_up_shuffles

LATENESS_HOURS = 2
LATENESS = f"{LATENESS_HOURS} hours"


def feed_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (those matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of a feed table below ``root``, whether it is one file or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return feed_stream(spark, path.toString(), schema, None, max_files_per_trigger)
    return feed_stream(spark, root, schema, f"{name}.parquet", max_files_per_trigger)


def accepted_stream(events: DataFrame, campaign_keys: DataFrame, user_keys: DataFrame) -> DataFrame:
    """Feed rows passing the fact's rules, conformed (no ids)."""
    return conform_events(I.accepted_event_lines(events, campaign_keys, user_keys))


def read_epoch_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written one ``ingest_epoch`` folder per micro-batch, with its declared columns."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


# ------------------------------------------------------------ event load ---

def start_event_load(events: DataFrame, campaign_keys: DataFrame, user_keys: DataFrame,
                     table: str, quarantine: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append accepted rows to the event table and rejected rows to the quarantine."""

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        labelled = I.classify_events(batch, campaign_keys, user_keys).persist()
        accepted = labelled.where(F.col(I.REASON).isNull()).drop(I.REASON).withColumn("_epoch", F.lit(epoch))
        # Ids hash the row, its occurrence among identical rows of the
        # micro-batch and the epoch, which a restart replays unchanged.
        with_ids = with_event_ids(accepted, EVENT_CONTENT + ["_epoch"], near={"_date": date_of_event()})
        with giving_up_shuffles(batch.sparkSession):
            (conform_events(with_ids).write.mode("overwrite").partitionBy("event_date").parquet(f"{table}/ingest_epoch={epoch}"))
        (labelled.where(F.col(I.REASON).isNotNull()).write.mode("overwrite")
         .parquet(f"{quarantine}/ingest_epoch={epoch}"))
        labelled.unpersist()

    writer = events.writeStream.foreachBatch(write_epoch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# ------------------------------------------------------- campaign totals ---

def campaign_totals(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("campaign_id").agg(
        M.impressions().alias("impressions"), M.click_count().alias("clicks"),
        F.sum("ad_cost").alias("spend"), F.sum("ad_revenue").alias("revenue"))


def start_campaign_totals(accepted: DataFrame, table: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep all-time totals per campaign; the table is replaced after every micro-batch."""

    def replace(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return (campaign_totals(accepted).writeStream.outputMode("complete").foreachBatch(replace)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


# ------------------------------------------------- hourly device metrics ---

def hourly_device_counts(accepted: DataFrame) -> DataFrame:
    timed = accepted.where(F.col("event_ts").isNotNull()).withColumn("_at", as_instant("event_ts"))
    return (timed.withWatermark("_at", LATENESS)
            .groupBy(F.window("_at", "1 hour").alias("w"), "device")
            .agg(M.impressions().alias("impressions"), M.click_count().alias("clicks"))
            .select(as_wall_clock("w.start").alias("window_start"), "device", "impressions", "clicks"))


def start_hourly_device_metrics(accepted: DataFrame, table: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Append each (hour, device spelling) once the watermark has passed the hour."""
    return (hourly_device_counts(accepted).writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
            .start(table))


def open_since(emitted: DataFrame) -> Column:
    """The start of the first hour after those emitted; hours from there on are still open."""
    last = emitted.agg(F.max("window_start")).first()[0]
    return F.lit((last + dt.timedelta(hours=1) if last else dt.datetime.min).isoformat(sep=" ")).cast("timestamp_ntz")


def hourly_device_metrics(emitted: DataFrame, still_open: DataFrame | None = None) -> DataFrame:
    """Emitted hours merged by device name; ``still_open`` adds hours not yet closed.

    A replay that ends stops before the last hours close; their counts come
    from ``still_open``, the events from ``open_since(emitted)`` on.
    """
    rows = emitted.select("window_start", "device", "impressions", "clicks")
    if still_open is not None:
        rows = rows.unionByName(still_open.where(F.col("event_ts").isNotNull())
                                .groupBy(hour_start("event_ts").alias("window_start"), "device")
                                .agg(M.impressions().alias("impressions"), M.click_count().alias("clicks")))
    return fold_spellings(rows, ["device"], ["window_start"], ["impressions", "clicks"])


# --------------------------------------------------------- budget alerts ---

#: A campaign's alert as last changed, and in which epoch; spend before the newest arrival time, that time and its spend.
ALERT_STATE = ("campaign_id long, budget_cents long, crossed_at timestamp_ntz, spent_cents long, version long, "
               "cents_before long, newest timestamp_ntz, newest_cents long")


def advance_spend(lines: DataFrame, budgets: DataFrame, held: DataFrame, epoch: int, threshold: float) -> DataFrame:
    """The state of every campaign after a micro-batch, from the state ``held`` before it.

    Spend is summed per arrival time, running totals are formed within each day and over the
    days, so a busy campaign's arrivals are spread over its days. They are shuffled once, by campaign and day.
    """
    cents = lambda amount: F.coalesce(F.col(amount) * 100, F.lit(0)).cast("long")
    moments = (lines.where(F.col("received_ts").isNotNull()).select("campaign_id", "received_ts", cents("ad_cost").alias("cents"))
               .unionByName(held.where(F.col("newest").isNotNull()).select(
                   "campaign_id", F.col("newest").alias("received_ts"), F.col("newest_cents").alias("cents")))
               .withColumn("day", F.to_date("received_ts")).repartition("campaign_id", "day")
               .groupBy("campaign_id", "day", "received_ts").agg(F.sum("cents").alias("cents")))
    by_day = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    accounts = (budgets.select("campaign_id", cents("budget").alias("new_budget")).join(held, "campaign_id", "full_outer")
                .withColumn("budget_cents", F.coalesce("new_budget", "budget_cents")).drop("new_budget"))
    days = (moments.groupBy("campaign_id", "day").agg(F.sum("cents").alias("cents"))
            .withColumn("days_before", F.coalesce(F.sum("cents").over(by_day), F.lit(0))).drop("cents")
            .join(accounts.select("campaign_id", "budget_cents", "cents_before"), "campaign_id"))
    in_day = Window.partitionBy("campaign_id", "day").orderBy("received_ts").rowsBetween(Window.unboundedPreceding, 0)
    spent = F.coalesce("cents_before", F.lit(0)) + F.col("days_before") + F.col("upto")
    # round(100 * spent / budget, 2) >= threshold, in whole hundredths, halves up.
    reached = 20000 * F.col("spent").cast("decimal(28,0)") + F.col("budget_cents") >= (
        2 * int(round(threshold * 100)) * F.col("budget_cents").cast("decimal(28,0)"))
    after = (moments.withColumn("upto", F.sum("cents").over(in_day)).join(days, ["campaign_id", "day"]).withColumn("spent", spent)
             .groupBy("campaign_id").agg(
                 F.max(F.struct("received_ts", "cents", "spent")).alias("last"),
                 F.min(F.when(reached, F.struct("received_ts", "spent"))).alias("found")))
    # An alert stands once a later arrival time has come.
    is_open = F.col("crossed_at").isNull() | (F.col("crossed_at") == F.col("newest"))
    changed = is_open & ~(F.col("found.received_ts").eqNullSafe(F.col("crossed_at")) & F.col("found.spent").eqNullSafe(F.col("spent_cents")))
    return accounts.join(after, "campaign_id").select(
        "campaign_id", "budget_cents",
        F.when(is_open, F.col("found.received_ts")).otherwise(F.col("crossed_at")).alias("crossed_at"),
        F.when(is_open, F.col("found.spent")).otherwise(F.col("spent_cents")).alias("spent_cents"),
        F.when(changed, F.lit(epoch)).otherwise(F.col("version")).cast("long").alias("version"),
        (F.col("last.spent") - F.col("last.cents")).alias("cents_before"),
        F.col("last.received_ts").alias("newest"), F.col("last.cents").alias("newest_cents"))


def start_budget_alerts(accepted_lines: DataFrame, budgets: DataFrame, table: str, checkpoint: str,
                        threshold: float = 80, trigger: dict | None = None) -> StreamingQuery:
    """Alert once per campaign when its all-time spend first reaches ``threshold`` percent of budget.

    ``accepted_lines`` are accepted feed rows (with received_ts); ``budgets``
    is (campaign_id, budget) for campaigns with a positive budget. A micro-batch
    may end within an arrival time. The alert is written at once all the same, and
    a new version of it when the rest of that time changes it; ``budget_alerts``
    reads the last version. Each epoch starts from the state that the one before it
    stored, so a replayed epoch writes the same alerts again in their place.
    """

    def advance(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        held = (spark.read.schema(ALERT_STATE).parquet(f"{checkpoint}/spend/epoch={epoch - 1}") if epoch
                else spark.createDataFrame([], ALERT_STATE))
        state = f"{checkpoint}/spend/epoch={epoch}"
        with giving_up_shuffles(spark):
            advance_spend(batch, budgets, held, epoch, threshold).write.mode("overwrite").parquet(state)
        (spark.read.schema(ALERT_STATE).parquet(state).where(F.col("version") == epoch)
         .select("campaign_id", "budget_cents", "crossed_at", "spent_cents", "version")
         .write.mode("overwrite").parquet(f"{table}/ingest_epoch={epoch}"))

    lines = accepted_lines.select("campaign_id", "received_ts", "ad_cost")
    return (lines.writeStream.foreachBatch(advance).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def budget_alerts(alert_rows: DataFrame) -> DataFrame:
    """One row per alerted campaign: the last version of its alert, unless that withdraws it."""
    last = (alert_rows.groupBy("campaign_id").agg(F.max_by(F.struct("budget_cents", "crossed_at", "spent_cents"), "version").alias("a"))
            .select("campaign_id", "a.*").where("crossed_at is not null"))
    return last.select(
        "campaign_id", (F.col("budget_cents").cast("decimal(20,0)") / 100).cast(S.BUDGET).alias("budget"),
        "crossed_at", (F.col("spent_cents").cast("decimal(22,0)") / 100).cast(S.TOTAL).alias("spent_at_crossing"))


# ------------------------------------------------ late event quarantine ---

WATERMARK_SCHEMA = T.StructType([T.StructField("max_event_ts", T.TimestampNTZType())])


def flag_late(batch: DataFrame, seen_before) -> DataFrame:
    """Add ``late``: the row's hour had closed before the row arrived.

    An hour closes once an event more than the lateness allowance past its end
    has been received strictly before the row. The largest event time received
    before each arrival time comes from ``seen_before`` (earlier micro-batches),
    the earlier arrival minutes of this batch and the earlier arrival times of
    the same minute. Rows without an event or arrival time are never late.
    """
    into_minute = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.date_part(F.lit("SECOND"), "received_ts"))
    arrivals = (batch.where(F.col("received_ts").isNotNull())
                .groupBy("received_ts").agg(F.max("event_ts").alias("_newest"))
                .withColumn("_minute", F.col("received_ts") - into_minute))
    before = lambda window: F.max("_newest").over(window.rowsBetween(Window.unboundedPreceding, -1))
    # One row per arrival minute of the micro-batch: a small, bounded table.
    minutes = arrivals.groupBy("_minute").agg(F.max("_newest").alias("_newest")).select(
        "_minute", before(Window.orderBy("_minute")).alias("_before_minute"))
    known = F.lit(seen_before.isoformat(sep=" ") if seen_before else None).cast("timestamp_ntz")
    seen = (arrivals.withColumn("_within", before(Window.partitionBy("_minute").orderBy("received_ts")))
            .join(minutes, "_minute")
            .select("received_ts", F.greatest("_before_minute", "_within", known).alias("_seen")))
    hour_end = hour_start("event_ts") + F.expr("INTERVAL 1 HOUR")
    late = F.coalesce(hour_end <= F.col("_seen") - F.expr(f"INTERVAL {LATENESS_HOURS} HOURS"), F.lit(False))
    return (batch.join(seen, "received_ts", "left").withColumn("late", late).drop("_seen")
            .select(*batch.columns, "late"))


def start_late_event_quarantine(accepted_lines: DataFrame, on_time: str, late: str, state: str,
                                checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Split arrivals into on-time and late rows by the closing time of their hour.

    The largest event time received so far is kept per epoch in ``state`` and
    read from the previous epoch, so a replayed epoch decides exactly as
    before, and the split does not depend on how arrivals are cut into
    micro-batches.
    """

    def split(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        prev = None
        if epoch > 0:
            try:
                prev = spark.read.parquet(f"{state}/epoch={epoch - 1}").first()[0]
            except AnalysisException:
                prev = None
        flagged = flag_late(conform_events(batch, keep=("received_ts",)), prev).persist()
        flagged.where(~F.col("late")).drop("late").write.mode("overwrite").parquet(f"{on_time}/ingest_epoch={epoch}")
        flagged.where(F.col("late")).drop("late").write.mode("overwrite").parquet(f"{late}/ingest_epoch={epoch}")
        newest = flagged.agg(F.max("event_ts")).first()[0]
        flagged.unpersist()
        top = max([t for t in (prev, newest) if t is not None], default=None)
        spark.createDataFrame([(top,)], WATERMARK_SCHEMA).write.mode("overwrite").parquet(f"{state}/epoch={epoch}")

    return (accepted_lines.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
