"""Delivery against plan: pacing, exposure, targeting and repeated impression lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.functions import metrics as M
from adlake.functions.ids import count_identical
from adlake.functions.text import folded, split_list, strip_ws
from adlake.functions.timefn import as_of_date
from adlake.operators.normalize import EVENT_CONTENT, conform_events
from adlake.plans.warehouse import Warehouse
from adlake.schema import TOTAL

_AGE_RANGE = r"(?i)^age (\d+)-(\d+)$"


def _nothing() -> Column:
    return F.lit(0).cast(TOTAL)


def campaign_pacing(wh: Warehouse, as_of=None) -> DataFrame:
    """Each campaign's spend per day before ``as_of`` against an even daily share of its budget.

    Every day of the flight has a row, and so has every other day with events,
    whose share is 0. Campaigns without a proper flight or budget are left out.
    Spend times days is compared with the budget, so no rounding decides.
    """
    today = F.lit(as_of_date(as_of))
    start, end = F.col("campaign_start_date"), F.col("campaign_end_date")
    flights = wh.campaign_info.where((start <= end) & (F.col("budget") > 0)).select(
        "campaign_id", "budget", start, end, (F.date_diff(end, start) + 1).cast("decimal(10,0)").alias("_days"))
    calendar = flights.where(start < today).select(
        "campaign_id", F.explode(F.sequence(start, F.least(end, F.date_sub(today, 1)))).alias("day"),
        _nothing().alias("spend"))
    daily = (wh.events.where(F.col("event_date") < today)
             .groupBy("campaign_id", F.col("event_date").alias("day"))
             .agg(F.coalesce(F.sum("ad_cost"), _nothing()).cast(TOTAL).alias("spend")))
    spent = calendar.unionByName(daily).groupBy("campaign_id", "day").agg(F.sum("spend").cast(TOTAL).alias("spend"))
    in_flight = F.col("day").between(start, end)
    planned = F.when(in_flight, F.col("budget")).otherwise(_nothing())
    actual = F.col("spend") * F.col("_days")
    return spent.join(flights, "campaign_id").select(
        "campaign_id", "day", "spend", M.ratio(planned, "_days").alias("daily_budget"),
        F.when(actual > planned, "over").when(actual < planned, "under").otherwise("even").alias("delivery"))


def ctr_by_exposure(wh: Warehouse) -> DataFrame:
    """Click-through rate of a user's first, second and every later view of one campaign.

    A view's number is its rank by time among the user's views of the campaign. A pair of
    user and campaign with a large share of all views is ranked day by day, after the views of its earlier
    days, so that no task holds it whole.
    """
    pair = ["campaign_id", "user_id"]
    views = (conform_events(wh.whole_event_lines).where(F.col("event_ts").isNotNull())
             .select(*pair, "event_date", "event_ts", "was_clicked"))
    by_day = Window.partitionBy(*pair).orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (_views_of_busy_pairs(views, pair).groupBy(*pair, "event_date").agg(M.impressions().alias("n"))
               .select(*pair, "event_date", F.sum("n").over(by_day).alias("_earlier")))
    # At most a thousand pairs have a row for each of their days. No two days of a pair have the same number of earlier views.
    spread = (views.join(F.broadcast(earlier), [*pair, "event_date"], "left")
              .select(*pair, "event_ts", "was_clicked", F.coalesce("_earlier", F.lit(0)).alias("_earlier")))
    rank = F.rank().over(Window.partitionBy(*pair, "_earlier").orderBy("event_ts"))
    return (spread.select((F.col("_earlier") + rank).cast("long").alias("exposure"), "was_clicked")
            .groupBy("exposure").agg(M.impressions().alias("impressions"), M.click_count().alias("clicks"))
            .withColumn("ctr", M.ctr("clicks", "impressions")))


def _views_of_busy_pairs(views: DataFrame, pair: list[str]) -> DataFrame:
    """The views of every pair that has more than a thousandth of all, and of some others."""
    marked = views.withColumn("_pair", F.xxhash64(*pair))
    busy = marked.stat.freqItems(["_pair"], 0.001).select(F.explode("_pair_freqItems").alias("_pair"))
    return marked.join(F.broadcast(busy), "_pair", "left_semi")


def _criteria(text: str) -> tuple[Column, Column]:
    """The age ranges and the topics of a comma-separated targeting text."""
    items = F.filter(F.transform(split_list(text), strip_ws), lambda i: (i != "") & ~i.contains("="))
    bound = lambda item, group: F.regexp_extract(item, _AGE_RANGE, group).try_cast("decimal(38,0)")
    ranges = F.transform(F.filter(items, lambda i: i.rlike(_AGE_RANGE)),
                         lambda i: F.struct(bound(i, 1).alias("low"), bound(i, 2).alias("high")))
    return ranges, F.transform(F.filter(items, lambda i: ~i.rlike(_AGE_RANGE)), folded)


def on_target_delivery(wh: Warehouse) -> DataFrame:
    """How much of each campaign's delivery and spend reached the audience it asks for.

    Targeting criteria are items such as ``Age 25-40`` (ends included) and
    topics, which match a user's interests ignoring case and accents; items with
    ``=`` are ignored. Events are summed per campaign and user before the match.
    """
    ranges, topics = _criteria("targeting_criteria")
    wanted = (wh.campaign_info.select("campaign_id", ranges.alias("_ranges"), topics.alias("_topics"))
              .where((F.size("_ranges") > 0) | (F.size("_topics") > 0)))
    users = wh.user_profile.select("user_id", "age", "interests")
    pairs = wh.events_of_any_user.groupBy("campaign_id", "user_id").agg(
        M.impressions().alias("n"), F.sum("ad_cost").alias("cost"))
    right_age = F.exists("_ranges", lambda r: F.col("age").between(r["low"], r["high"]))
    listed = F.transform(F.transform(split_list("interests"), strip_ws), folded)
    hit = (((F.size("_ranges") == 0) | F.coalesce(right_age, F.lit(False)))
           & ((F.size("_topics") == 0) | F.coalesce(F.arrays_overlap(listed, "_topics"), F.lit(False))))
    totals = (pairs.join(wanted, "campaign_id").join(users, "user_id").withColumn("_hit", hit)
              .groupBy("campaign_id").agg(
                  F.sum("n").cast("long").alias("impressions"),
                  F.sum(F.when(F.col("_hit"), F.col("n")).otherwise(0)).cast("long").alias("on_target"),
                  F.coalesce(F.sum("cost"), _nothing()).cast(TOTAL).alias("spend"),
                  F.coalesce(F.sum(F.when(F.col("_hit"), F.col("cost"))), _nothing()).cast(TOTAL).alias("on_target_spend")))
    return totals.select("campaign_id", "impressions", "on_target",
                         M.ctr("on_target", "impressions").alias("on_target_share"), "spend", "on_target_spend")


def redelivery_overbilling(wh: Warehouse) -> DataFrame:
    """Impression lines delivered more than once, and what the repeats add to each campaign's bill.

    Lines are one impression when they agree in every column as delivered.
    """
    lines = count_identical(wh.whole_event_lines, EVENT_CONTENT, "n")
    repeats = F.col("n") - 1
    return lines.groupBy("campaign_id").agg(
        F.sum("n").cast("long").alias("impressions"), F.sum(repeats).cast("long").alias("repeats"),
        F.sum(F.when(F.col("was_clicked") == 1, repeats).otherwise(0)).cast("long").alias("repeated_clicks"),
        F.coalesce(F.sum(F.col("ad_cost") * repeats.cast("decimal(18,0)")), _nothing()).cast(TOTAL).alias("overbilled"),
    ).where("repeats > 0")
