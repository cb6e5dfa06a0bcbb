"""Delivery, audience and budget analytics over the warehouse.

Events are always aggregated by their own keys first (combined map-side, so
a campaign with a tenth of all impressions costs no more than any other) and
only then joined to dimensions. Names that compare ignoring case and accents
(devices, locations, genders, slot sizes) are merged after that first
aggregation, or mapped to a canonical spelling through a table with one row
per spelling when the aggregate is not additive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlake.functions import metrics as M
from adlake.functions.timefn import month_start
from adlake.operators.collated import fold_spellings, with_canonical
from adlake.operators.topk import rank_within_groups, top_k_per_group
from adlake.plans.reports import cutoff_literal, recent_events
from adlake.plans.warehouse import Warehouse


def _sums(events: DataFrame, keys: list[str]) -> DataFrame:
    """Impressions, clicks, spend and revenue per key."""
    return events.groupBy(*keys).agg(
        M.impressions().alias("impressions"), M.click_count().alias("clicks"),
        F.sum("ad_cost").alias("spend"), F.sum("ad_revenue").alias("revenue"))


def daily_campaign_metrics(wh: Warehouse) -> DataFrame:
    """Impressions, clicks, spend and revenue per campaign and event date, all time."""
    return _sums(wh.events, ["campaign_id", "event_date"]).select(
        "campaign_id", "event_date", "impressions", "clicks", "spend", "revenue")


def campaign_scorecard(wh: Warehouse) -> DataFrame:
    """One all-time row per campaign, with or without events."""
    per_campaign = wh.events.groupBy("campaign_id").agg(
        M.impressions().alias("impressions"), M.click_count().alias("clicks"),
        F.sum("ad_cost").alias("spend"), F.sum("ad_revenue").alias("revenue"),
        F.min("event_ts").alias("first_event_ts"), F.max("event_ts").alias("last_event_ts"))
    camp = wh.campaign.select("campaign_id", "advertiser_id", "budget")
    joined = camp.join(per_campaign, "campaign_id", "left")
    impressions = F.coalesce(F.col("impressions"), F.lit(0)).cast("long")
    clicks = F.coalesce(F.col("clicks"), F.lit(0)).cast("long")
    return joined.select(
        "campaign_id", "advertiser_id", impressions.alias("impressions"), clicks.alias("clicks"),
        "spend", "revenue", M.ctr(clicks, impressions).alias("ctr"), "budget",
        M.budget_share("spend", "budget").alias("budget_consumption"),
        "first_event_ts", "last_event_ts")


def location_device_rollup(wh: Warehouse, as_of=None, days: int = 30) -> DataFrame:
    """Windowed totals per location and device, per location, and overall."""
    pre = recent_events(wh, as_of, days).groupBy("location", "device").agg(
        M.impressions().alias("impressions"), M.click_count().alias("clicks"),
        F.sum("ad_revenue").alias("revenue"))
    # One spelling per location and per device, whatever the cell, so a plain rollup over them is exact.
    rolled = with_canonical(with_canonical(pre, "location"), "device").rollup("location", "device").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "cell").when(F.col("_gid") == 1, "location").otherwise("all"))
    return rolled.select(
        level.alias("level"), "location", "device",
        F.col("impressions").cast("long").alias("impressions"), F.col("clicks").cast("long").alias("clicks"),
        "revenue", M.ctr("clicks", "impressions").alias("ctr"))


def _per_user(wh: Warehouse) -> DataFrame:
    """Impressions and clicks per user, known or not: join the result to the users."""
    return wh.events_of_any_user.groupBy("user_id").agg(M.impressions().alias("impressions"), M.click_count().alias("clicks"))


def interest_engagement(wh: Warehouse) -> DataFrame:
    """Audience, impressions and clicks per interest; each user counts under all of theirs."""
    holders = wh.user_interest.join(_per_user(wh), "user_id", "left")
    per_interest = holders.groupBy("interest_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(F.coalesce("impressions", F.lit(0))).alias("impressions"),
        F.sum(F.coalesce("clicks", F.lit(0))).alias("clicks"))
    joined = wh.interest.join(per_interest, "interest_id", "left")
    users = F.coalesce("users", F.lit(0)).cast("long")
    imps = F.coalesce("impressions", F.lit(0)).cast("long")
    clicks = F.coalesce("clicks", F.lit(0)).cast("long")
    return joined.select("interest_id", "interest_name", users.alias("users"), imps.alias("impressions"),
                         clicks.alias("clicks"), M.ctr(clicks, imps).alias("ctr"))


def interest_cooccurrence(wh: Warehouse) -> DataFrame:
    """Users holding each pair of interests together.

    Users are first grouped by their exact interest set, and pairs are formed
    once per distinct set, weighted by the number of users holding it: many
    users share a set, and a set's pairs are bounded by the square of its own
    length, not by the number of users.
    """
    sets = (wh.user_interest.groupBy("user_id")
            .agg(F.array_sort(F.collect_list("interest_id")).alias("ids"))
            .where(F.size("ids") >= 2)
            .groupBy("ids").agg(F.count(F.lit(1)).alias("holders")))
    a = sets.select("ids", "holders", F.posexplode("ids").alias("pa", "interest_a"))
    pairs = a.select("holders", "interest_a",
                     F.explode(F.slice("ids", F.col("pa") + 2, F.lit(1 << 30))).alias("interest_b"))
    return pairs.groupBy("interest_a", "interest_b").agg(F.sum("holders").cast("long").alias("users"))


def audience_breakdown(wh: Warehouse) -> DataFrame:
    """Users, impressions and clicks per profile gender and age, all time."""
    profile = wh.user_profile.select("user_id", "gender", "age")
    pre = (_per_user(wh).join(profile, "user_id")
           .groupBy("gender", "age").agg(F.count(F.lit(1)).alias("users"),
                                         F.sum("impressions").alias("impressions"),
                                         F.sum("clicks").alias("clicks")))
    folded = fold_spellings(pre, ["gender"], ["age"], ["users", "impressions", "clicks"])
    return folded.select("gender", "age", F.col("users").cast("long").alias("users"),
                         F.col("impressions").cast("long").alias("impressions"),
                         F.col("clicks").cast("long").alias("clicks"),
                         M.ctr("clicks", "impressions").alias("ctr"))


def slot_size_performance(wh: Warehouse) -> DataFrame:
    """Delivery, CTR, spend and CPM per ad slot size of the campaign, all time."""
    per_campaign = wh.events.groupBy("campaign_id").agg(
        M.impressions().alias("impressions"), M.click_count().alias("clicks"), F.sum("ad_cost").alias("spend"))
    pre = (per_campaign.join(wh.campaign_info.select("campaign_id", "ad_slot_size"), "campaign_id")
           .groupBy("ad_slot_size").agg(F.sum("impressions").alias("impressions"),
                                        F.sum("clicks").alias("clicks"),
                                        F.sum("spend").cast("decimal(20,2)").alias("spend")))
    folded = fold_spellings(pre, ["ad_slot_size"], [], ["impressions", "clicks", "spend"])
    return folded.select("ad_slot_size", F.col("impressions").cast("long").alias("impressions"),
                         F.col("clicks").cast("long").alias("clicks"), "spend",
                         M.ctr("clicks", "impressions").alias("ctr"),
                         M.cpm("spend", "impressions").alias("cpm"))


def _pair_counts(wh: Warehouse) -> DataFrame:
    """Impressions and clicks per (campaign, user): the unit of reach and frequency."""
    return wh.of_known_users(wh.events_of_any_user.groupBy("campaign_id", "user_id").agg(
        M.impressions().alias("impressions"), M.click_count().alias("clicks")))


def campaign_reach(wh: Warehouse) -> DataFrame:
    """Exact distinct users and average frequency per campaign.

    Counted from (campaign, user) pairs, which spread a busy campaign's users
    over all partitions before the per-campaign total.
    """
    per_campaign = _pair_counts(wh).groupBy("campaign_id").agg(
        F.sum("impressions").cast("long").alias("impressions"), F.count(F.lit(1)).alias("reach"))
    return per_campaign.select("campaign_id", "impressions", "reach",
                               M.count_ratio("impressions", "reach").alias("avg_frequency"))


def impression_frequency(wh: Warehouse) -> DataFrame:
    """How many (campaign, user) pairs saw the campaign 1, 2, 3 ... times."""
    return (_pair_counts(wh).groupBy(F.col("impressions").alias("frequency"))
            .agg(F.count(F.lit(1)).alias("pairs"))
            .select(F.col("frequency").cast("long").alias("frequency"), "pairs",
                    (F.col("frequency") * F.col("pairs")).cast("long").alias("impressions")))


def top_users_per_campaign(wh: Warehouse, k: int = 3) -> DataFrame:
    """The k users of each campaign with most clicks, then impressions, then smallest id."""
    order = [F.desc("clicks"), F.desc("impressions"), F.asc("user_id")]
    ranked = top_k_per_group(_pair_counts(wh), ["campaign_id"], order, k, salt_of=F.col("user_id"))
    return ranked.select("campaign_id", F.col("rank").cast("int").alias("rank"), "user_id",
                         "clicks", "impressions")


def inactive_campaigns(wh: Warehouse, as_of=None, days: int = 30) -> DataFrame:
    """Campaigns with no event in the trailing window, with their latest event time."""
    last = wh.events.groupBy("campaign_id").agg(F.max("event_ts").alias("last_event_ts"))
    silent = F.col("last_event_ts").isNull() | (F.col("last_event_ts") < cutoff_literal(as_of, days))
    return (wh.campaign.join(last, "campaign_id", "left").where(silent)
            .select("campaign_id", "campaign_name", "advertiser_id", "campaign_end_date", "last_event_ts"))


def signup_cohort_engagement(wh: Warehouse) -> DataFrame:
    """Users, active users, impressions and clicks per signup month."""
    profiles = wh.user_profile.select("user_id", month_start("signup_date").alias("signup_month"))
    joined = profiles.join(_per_user(wh), "user_id", "left")
    per_cohort = joined.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("users"), F.count("impressions").alias("active_users"),
        F.sum(F.coalesce("impressions", F.lit(0))).cast("long").alias("impressions"),
        F.sum(F.coalesce("clicks", F.lit(0))).cast("long").alias("clicks"))
    return per_cohort.select("signup_month", "users", "active_users", "impressions", "clicks",
                             M.ctr("clicks", "impressions").alias("ctr"))


def advertiser_campaign_rank(wh: Warehouse) -> DataFrame:
    """Each campaign's spend rank within its advertiser and its share of the advertiser's spend."""
    per_campaign = wh.events.groupBy("campaign_id").agg(F.sum("ad_cost").alias("spend"))
    with_adv = per_campaign.join(wh.campaign.select("campaign_id", "advertiser_id"), "campaign_id")
    totals = with_adv.groupBy(F.col("advertiser_id").alias("_adv")).agg(F.sum("spend").alias("_adv_spend"))
    ranked = rank_within_groups(with_adv, ["advertiser_id"], [F.desc_nulls_last("spend"), F.asc("campaign_id")])
    joined = ranked.join(totals, ranked["advertiser_id"].eqNullSafe(totals["_adv"]))
    return joined.select("advertiser_id", "campaign_id", "spend", "rank",
                         M.budget_share("spend", "_adv_spend").alias("share"))


def advertiser_monthly_spend(wh: Warehouse) -> DataFrame:
    """Campaigns, impressions, clicks, spend and revenue per advertiser and month."""
    per_campaign_month = _sums(wh.events.withColumn("month", month_start("event_date")), ["campaign_id", "month"])
    joined = per_campaign_month.join(wh.campaign.select("campaign_id", "advertiser_id"), "campaign_id")
    return joined.groupBy("advertiser_id", "month").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("spend").cast("decimal(20,2)").alias("spend"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def hourly_ctr_profile(wh: Warehouse) -> DataFrame:
    """CTR by hour of day and device, all time."""
    pre = (wh.events.where(F.col("event_ts").isNotNull())
           .groupBy(F.hour("event_ts").alias("hour"), "device")
           .agg(M.impressions().alias("impressions"), M.click_count().alias("clicks")))
    folded = fold_spellings(pre, ["device"], ["hour"], ["impressions", "clicks"])
    return folded.select(F.col("hour").cast("int").alias("hour"), "device", "impressions", "clicks",
                         M.ctr("clicks", "impressions").alias("ctr"))


def click_latency_stats(wh: Warehouse) -> DataFrame:
    """Clicks timed after their impression: count, mean, lower median and maximum latency.

    Latencies are counted per (device spelling, latency) first; the median
    then walks a cumulative count over the distinct latencies of each group.
    """
    timed = wh.events.where(F.col("was_clicked") & F.col("click_ts").isNotNull()
                            & F.col("event_ts").isNotNull() & (F.col("click_ts") >= F.col("event_ts")))
    pre = (timed.select("device", F.timestamp_diff("SECOND", "event_ts", "click_ts").alias("latency"))
           .groupBy("device", "latency").agg(F.count(F.lit(1)).alias("n")))
    # One spelling per device group across all latencies, then one row per latency.
    hist = with_canonical(pre, "device").groupBy("device", "latency").agg(F.sum("n").alias("n"))
    group = F.col("device")
    w_all = Window.partitionBy(group)
    w_cum = Window.partitionBy(group).orderBy("latency").rowsBetween(Window.unboundedPreceding, 0)
    with_cum = (hist.withColumn("_total", F.sum("n").over(w_all))
                .withColumn("_cum", F.sum("n").over(w_cum)))
    return with_cum.groupBy("device").agg(
        F.first("_total").cast("long").alias("clicks_timed"),
        (F.sum(F.col("latency") * F.col("n")) / F.first("_total")).cast("double").alias("avg_latency_seconds"),
        F.min(F.when(2 * F.col("_cum") >= F.col("_total"), F.col("latency"))).cast("long").alias("median_latency_seconds"),
        F.max("latency").cast("long").alias("max_latency_seconds"))


def budget_exhaustion_date(wh: Warehouse) -> DataFrame:
    """When each positive-budget campaign's running spend first reached its budget.

    Coarse to fine: running totals per day locate the day of crossing, and
    only that day's events of that campaign are summed per timestamp. No task
    ever holds more than one day of one campaign.
    """
    costs = wh.events.where(F.col("event_ts").isNotNull() & F.col("ad_cost").isNotNull())
    budgets = wh.campaign_info.where(F.col("budget") > 0).select("campaign_id", "budget")
    daily = costs.groupBy("campaign_id", "event_date").agg(F.sum("ad_cost").alias("day_spend"))
    w = Window.partitionBy("campaign_id").orderBy("event_date")
    running = (daily.join(budgets, "campaign_id")
               .withColumn("_after", F.sum("day_spend").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_before", F.col("_after") - F.col("day_spend")))
    crossing = (running.where(F.col("_after") >= F.col("budget"))
                .groupBy("campaign_id").agg(F.min(F.struct("event_date", "_before")).alias("_c"))
                .select("campaign_id", F.col("_c.event_date").alias("event_date"), F.col("_c._before").alias("_before")))
    in_day = (costs.join(crossing, ["campaign_id", "event_date"])
              .groupBy("campaign_id", "event_ts").agg(F.sum("ad_cost").alias("ts_spend"), F.first("_before").alias("_before")))
    w2 = Window.partitionBy("campaign_id").orderBy("event_ts").rowsBetween(Window.unboundedPreceding, 0)
    exhausted = (in_day.join(budgets, "campaign_id")
                 .withColumn("_cum", F.col("_before") + F.sum("ts_spend").over(w2))
                 .where(F.col("_cum") >= F.col("budget"))
                 .groupBy("campaign_id").agg(F.min("event_ts").alias("exhausted_at")))
    totals = daily.groupBy("campaign_id").agg(F.sum("day_spend").alias("_spent"))
    return (budgets.join(totals, "campaign_id", "left").join(exhausted, "campaign_id", "left")
            .select("campaign_id", "budget",
                    F.coalesce("_spent", F.lit(0)).cast("decimal(20,2)").alias("spent_total"),
                    "exhausted_at"))


def budget_reconciliation(wh: Warehouse) -> DataFrame:
    """Reported remaining budget against budget minus recorded spend, per campaign."""
    spent = wh.events.groupBy("campaign_id").agg(F.sum("ad_cost").alias("_spent"))
    joined = wh.campaign_info.select("campaign_id", "budget", "remaining_budget").join(spent, "campaign_id", "left")
    spent_col = F.coalesce("_spent", F.lit(0)).cast("decimal(20,2)")
    implied = (F.col("budget") - spent_col).cast("decimal(20,2)")
    return joined.select("campaign_id", "budget", "remaining_budget", spent_col.alias("spent"),
                         implied.alias("implied_remaining"),
                         (F.col("remaining_budget") - implied).cast("decimal(20,2)").alias("gap"))


def flight_date_violations(wh: Warehouse) -> DataFrame:
    """Impressions dated before a campaign's start or after its end."""
    per_day = wh.events.where(F.col("event_date").isNotNull()).groupBy("campaign_id", "event_date").agg(
        M.impressions().alias("n"), F.min("event_ts").alias("lo"), F.max("event_ts").alias("hi"))
    flights = wh.campaign_info.select("campaign_id", "campaign_start_date", "campaign_end_date")
    j = per_day.join(flights, "campaign_id")
    before = F.coalesce(F.col("event_date") < F.col("campaign_start_date"), F.lit(False))
    after = F.coalesce(F.col("event_date") > F.col("campaign_end_date"), F.lit(False))
    bad = j.where(before | after)
    return bad.groupBy("campaign_id").agg(
        F.sum(F.when(before, F.col("n")).otherwise(0)).cast("long").alias("events_before"),
        F.sum(F.when(after, F.col("n")).otherwise(0)).cast("long").alias("events_after"),
        F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"))
