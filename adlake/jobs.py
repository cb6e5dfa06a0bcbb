"""Runnable jobs: each reads the feed tables under ``root`` and returns a DataFrame.

``root`` is a folder with one Parquet table per feed (``campaign_feed``,
``user_feed``, ``ad_event_feed``, ``known_advertisers``, ``known_interests``,
``landing_files``). Jobs that report over a trailing window take ``as_of``,
which defaults to today; name the day to report on a replayed feed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake import schema as S
from adlake.operators import integrity as I
from adlake.operators import normalize as N
from adlake.plans import analytics as A
from adlake.plans import approx as X
from adlake.plans import delivery as D
from adlake.plans import landing_load as LL
from adlake.plans import load as L
from adlake.plans import models as MD
from adlake.plans import planning as P
from adlake.plans import quality as Q
from adlake.plans import reports as R
from adlake.plans import upkeep as U
from adlake.plans.warehouse import DatabaseWarehouse, StoredWarehouse, Warehouse
from adlake.session import fresh_work_dir
from adlake.sources import landing as LD
from adlake.streaming import events as SE
from adlake.streaming import users as SU
from adlake.sources.feeds import Feeds, read_landing_files, read_table
from adlake.sources.jdbc import DERBY_DRIVER, derby_memory_url, read_jdbc, write_jdbc, write_warehouse


# ------------------------------------------------------------- reports ---

def campaign_performance(spark: SparkSession, root: str, as_of=None, days: int = 30, k: int = 5) -> DataFrame:
    """Top k campaigns by click-through rate over the trailing window."""
    wh = Warehouse.from_root(spark, root)
    return R.campaign_performance(wh, as_of, days, k)


def advertiser_spending(spark: SparkSession, root: str, as_of=None, days: int = 30, k: int = 5) -> DataFrame:
    """Top k advertiser and campaign-budget pairs by spend over the trailing window."""
    wh = Warehouse.from_root(spark, root)
    return R.advertiser_spending(wh, as_of, days, k)


def cost_efficiency(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Cost per click, cost per thousand and return on spend per campaign and event location with clicks."""
    wh = Warehouse.from_root(spark, root)
    return R.cost_efficiency(wh, as_of, days)


def regional_analysis(spark: SparkSession, root: str, as_of=None, days: int = 30, k: int = 10) -> DataFrame:
    """Top k event locations by revenue over the trailing window."""
    wh = Warehouse.from_root(spark, root)
    return R.regional_analysis(wh, as_of, days, k)


def user_engagement(spark: SparkSession, root: str, as_of=None, days: int = 30, k: int = 10) -> DataFrame:
    """Top k users by clicks over the trailing window, with their profile demographics."""
    wh = Warehouse.from_root(spark, root)
    return R.user_engagement(wh, as_of, days, k)


def budget_consumption(spark: SparkSession, root: str, threshold: float = 80) -> DataFrame:
    """Campaigns whose all-time spend reached ``threshold`` percent of their budget."""
    return R.budget_consumption(Warehouse.from_root(spark, root), threshold)


def device_performance(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Click-through rate, average cost and revenue per device over the trailing window."""
    wh = Warehouse.from_root(spark, root)
    return R.device_performance(wh, as_of, days)


# ------------------------------------------------------ warehouse build ---

def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder and read it back."""
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dim_advertiser(spark: SparkSession, root: str) -> DataFrame:
    """A fresh advertiser dimension from the campaign feed, numbered in order of first appearance."""
    return N.dim_advertiser(Feeds.read(spark, root).campaigns)


def merge_advertisers(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored advertiser table plus advertisers first seen in the campaign feed; return it."""
    return _written(Warehouse.from_root(spark, root).advertiser, "advertiser")


def dim_campaign(spark: SparkSession, root: str) -> DataFrame:
    """The campaign dimension: first valid line per campaign id, advertiser name replaced by its id."""
    return Warehouse.from_root(spark, root).campaign


def dim_user_profile(spark: SparkSession, root: str) -> DataFrame:
    """The user dimension: first valid line per user id, values as delivered."""
    return Warehouse.from_root(spark, root).user_profile


def explode_interests(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed interest topic of each user, stripped of surrounding white space."""
    return Warehouse.from_root(spark, root).interest_tokens.select("user_id", "pos", "interest")


def dim_interest(spark: SparkSession, root: str) -> DataFrame:
    """A fresh interest dimension, numbered in order of first appearance."""
    return N.dim_interest(Feeds.read(spark, root).users)


def merge_interests(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored interest table plus topics first seen in the user profiles; return it."""
    return _written(Warehouse.from_root(spark, root).interest, "interest")


def bridge_user_interest(spark: SparkSession, root: str) -> DataFrame:
    """Each user linked once to each of their interests."""
    return Warehouse.from_root(spark, root).user_interest


def fact_ad_event(spark: SparkSession, root: str) -> DataFrame:
    """The impression fact: accepted event lines with stable ids, whole-second times and a boolean click.

    The other lines are written, with their reason, to a quarantine folder. Every line is judged once:
    both sorts are written in one pass, and the fact is read from the accepted ones.
    """
    wh = Warehouse.from_root(spark, root)
    judged = Q.classified_feeds(wh)[S.AD_EVENTS].withColumn("accepted", F.col(I.REASON).isNull())
    path = fresh_work_dir(spark, "judged-events")
    judged.write.partitionBy("accepted").parquet(path)
    accepted = spark.read.schema(judged.schema).parquet(path).where("accepted")
    return N.fact_ad_event(accepted.select(*S.EVENT_FEED.fieldNames()))


def campaign_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every delivered version of each campaign; return the table."""
    wh = Warehouse.from_root(spark, root)
    return _written(N.campaign_history(wh.feeds.campaigns, wh.advertiser), "campaign_history")


# -------------------------------------------------------------- checks ---

def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Write each feed's rows within the text limits, and the others to a quarantine; count those by limit."""
    f = Feeds.read(spark, root)
    rejected = {}
    for feed, lines in ((S.CAMPAIGNS, f.campaigns), (S.USERS, f.users), (S.AD_EVENTS, f.events)):
        conformed, too_long = I.split_by_length(lines, feed)
        _written(conformed, f"conformed-{feed}")
        rejected[feed] = _written(too_long, f"quarantine-{feed}")
    return Q.count_rejects(rejected)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Campaign and user feed lines that repeat an earlier line's key, with the line kept."""
    f = Feeds.read(spark, root)
    return I.repeated_keys(f.campaigns, f.users)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows missing each required value, zero counts included."""
    f = Feeds.read(spark, root)
    return I.null_counts(f.campaigns, f.users, f.events)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Events naming a campaign or user the warehouse does not hold, per missing id."""
    wh = Warehouse.from_root(spark, root)
    return I.unknown_references(wh.feeds.events, wh.campaign_keys, wh.user_keys)


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Write the rows the load quarantines; count them per feed, feed file and reason."""
    rejected = Q.quarantined(Warehouse.from_root(spark, root))
    return Q.count_rejects({feed: _written(df, f"quarantine-{feed}") for feed, df in rejected.items()}, "feed_file")


def click_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Impressions whose click flag and click time disagree, per campaign and kind."""
    return Q.click_consistency_check(Feeds.read(spark, root).events)


def flight_date_violations(spark: SparkSession, root: str) -> DataFrame:
    """Impressions dated outside their campaign's flight, per campaign."""
    return A.flight_date_violations(Warehouse.from_root(spark, root))


def name_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of advertisers, devices and locations that compare equal ignoring case and accents."""
    return Q.name_spelling_variants(Feeds.read(spark, root))


def advertiser_dedup_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Stored advertisers whose names differ only by punctuation, white space, accents or case."""
    return Q.advertiser_dedup_candidates(read_table(spark, root, "stored_advertisers", S.ADVERTISER))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How late impressions arrive after they happen, per arrival date."""
    return Q.late_arrival_report(Feeds.read(spark, root).events)


# ----------------------------------------------------------- analytics ---

def daily_campaign_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, clicks, spend and revenue per campaign and event date."""
    return A.daily_campaign_metrics(Warehouse.from_root(spark, root))


def campaign_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One all-time row per campaign, with or without events."""
    return A.campaign_scorecard(Warehouse.from_root(spark, root))


def location_device_rollup(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Windowed totals per location and device, with location subtotals and a grand total."""
    wh = Warehouse.from_root(spark, root)
    return A.location_device_rollup(wh, as_of, days)


def interest_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Audience, impressions and clicks per interest; users count under each interest they hold."""
    return A.interest_engagement(Warehouse.from_root(spark, root))


def interest_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Users holding each pair of interests together."""
    return A.interest_cooccurrence(Warehouse.from_root(spark, root))


def audience_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Users, impressions and clicks per profile gender and age."""
    return A.audience_breakdown(Warehouse.from_root(spark, root))


def slot_size_performance(spark: SparkSession, root: str) -> DataFrame:
    """Delivery, click-through rate, spend and CPM per ad slot size."""
    return A.slot_size_performance(Warehouse.from_root(spark, root))


def campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users and average frequency per campaign."""
    return A.campaign_reach(Warehouse.from_root(spark, root))


def impression_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How many (campaign, user) pairs saw the campaign once, twice and so on."""
    return A.impression_frequency(Warehouse.from_root(spark, root))


def top_users_per_campaign(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k users of each campaign with most clicks."""
    return A.top_users_per_campaign(Warehouse.from_root(spark, root), k)


def inactive_campaigns(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Campaigns with no impression in the trailing window, with their latest one."""
    wh = Warehouse.from_root(spark, root)
    return A.inactive_campaigns(wh, as_of, days)


def signup_cohort_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Users, active users, impressions and clicks per signup month."""
    return A.signup_cohort_engagement(Warehouse.from_root(spark, root))


def advertiser_campaign_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's spend rank within its advertiser and share of the advertiser's spend."""
    return A.advertiser_campaign_rank(Warehouse.from_root(spark, root))


def advertiser_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns, impressions, clicks, spend and revenue per advertiser and month."""
    return A.advertiser_monthly_spend(Warehouse.from_root(spark, root))


def hourly_ctr_profile(spark: SparkSession, root: str) -> DataFrame:
    """Click-through rate per hour of day and device."""
    return A.hourly_ctr_profile(Warehouse.from_root(spark, root))


def click_latency_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, lower median and maximum seconds from impression to click, per device."""
    return A.click_latency_stats(Warehouse.from_root(spark, root))


def budget_exhaustion_date(spark: SparkSession, root: str) -> DataFrame:
    """When each campaign's running spend first reached its full budget."""
    return A.budget_exhaustion_date(Warehouse.from_root(spark, root))


def budget_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported remaining budget against budget minus recorded spend, per campaign."""
    return A.budget_reconciliation(Warehouse.from_root(spark, root))


def campaign_pacing(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Daily spend of each campaign against an even share of its budget."""
    return D.campaign_pacing(Warehouse.from_root(spark, root), as_of)


def ctr_by_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Click-through rate of a user's first, second and later views of one campaign."""
    return D.ctr_by_exposure(Warehouse.from_root(spark, root))


def on_target_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Delivery and spend that reached the audience each campaign asks for."""
    return D.on_target_delivery(Warehouse.from_root(spark, root))


def redelivery_overbilling(spark: SparkSession, root: str) -> DataFrame:
    """Impression lines delivered more than once and their cost, per campaign."""
    return D.redelivery_overbilling(Warehouse.from_root(spark, root))


def bid_cut_simulation(spark: SparkSession, root: str) -> DataFrame:
    """Delivery, clicks and spend each campaign would have kept with bids 10 to 50 percent lower."""
    return P.bid_cut_simulation(Warehouse.from_root(spark, root))


def frequency_cap_simulation(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, spend and clicks that caps of 1 to 10 views per user, campaign and 24 hours would have withheld."""
    return P.frequency_cap_simulation(Warehouse.from_root(spark, root))


def revenue_attribution(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Click revenue per campaign, and its share in clicks that its ads prepared for the advertiser."""
    return P.revenue_attribution(Warehouse.from_root(spark, root), days)


def delivery_forecast(spark: SparkSession, root: str, start=None, days: int = 14) -> DataFrame:
    """Expected and actual impressions of every hour from ``start`` (today unless given) on."""
    return P.delivery_forecast(Warehouse.from_root(spark, root), start or dt.date.today(), days)


def approx_campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per campaign from mergeable sketches."""
    return X.approx_campaign_reach(Warehouse.from_root(spark, root))


def approx_cost_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the price paid, per device."""
    return X.approx_cost_quantiles(Warehouse.from_root(spark, root))


def approx_location_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Event locations carrying at least one percent of all impressions."""
    return X.approx_location_heavy_hitters(Warehouse.from_root(spark, root))


# ------------------------------------------------------ loads and sinks ---

def load_warehouse(spark: SparkSession, root: str, batch_id: str = "initial-load",
                   warehouse_root: str | None = None) -> DataFrame:
    """Load the feeds into a warehouse folder (a fresh one unless given)."""
    target = warehouse_root or fresh_work_dir(spark, "warehouse")
    return L.load_warehouse(spark, Feeds.read(spark, root), target, batch_id)


def strict_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the feeds strictly, as delivered and without their bad rows, each into a fresh warehouse.

    One row per attempt and table: whether the attempt failed, and the rows the table gained.
    """
    feeds = Feeds.read(spark, root)
    good = {feed: df.where(F.col(I.REASON).isNull()).drop(I.REASON)
            for feed, df in Q.classified_feeds(Warehouse(feeds)).items()}
    cleaned = replace(feeds, campaigns=good[S.CAMPAIGNS], users=good[S.USERS], events=good[S.AD_EVENTS])
    rows = []
    for attempt, delivered in (("as_delivered", feeds), ("cleaned", cleaned)):
        try:
            counts = L.load_warehouse(spark, delivered, fresh_work_dir(spark, "warehouse"), attempt, on_error="fail")
            rows += [(attempt, r.table_name, False, r.rows_loaded) for r in counts.collect()]
        except L.RejectedRowError:
            rows += [(attempt, table, True, 0) for table in S.TABLE_ORDER]
    return spark.createDataFrame(rows, "attempt string, table_name string, failed boolean, rows_loaded bigint")


def retry_quarantined_events(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Load the feeds before their last campaign and user file arrives, then those, then the events held for them."""
    feeds, target = Feeds.read(spark, root), warehouse_root or fresh_work_dir(spark, "warehouse")

    def is_last(lines: DataFrame):
        return F.col("feed_file").eqNullSafe(lines.agg(F.max("feed_file")).scalar())

    early = replace(feeds, campaigns=feeds.campaigns.where(~is_last(feeds.campaigns)),
                    users=feeds.users.where(~is_last(feeds.users)))
    late = replace(feeds, campaigns=feeds.campaigns.where(is_last(feeds.campaigns)),
                   users=feeds.users.where(is_last(feeds.users)), events=feeds.events.where(F.lit(False)))
    L.load_warehouse(spark, early, target, "early")
    L.load_warehouse(spark, late, target, "late")
    return L.retry_held_events(spark, target)


def erase_users(spark: SparkSession, root: str, user_ids: list[int], warehouse_root: str | None = None) -> DataFrame:
    """Load the feeds, then delete all data of the given users from the tables and the quarantine."""
    target = warehouse_root or fresh_work_dir(spark, "warehouse")
    L.load_warehouse(spark, Feeds.read(spark, root), target, "initial-load")
    return U.erase_users(spark, target, user_ids)


def database_warehouse_reports(spark: SparkSession, root: str, as_of=None, url: str | None = None,
                               driver: str | None = None) -> DataFrame:
    """Load the warehouse, copy its six tables to a database and run the seven standard reports there.

    Without a URL the tables go to an embedded in-memory Derby database that only this JVM sees.
    """
    if url is None:
        url, driver = derby_memory_url(f"adlake_{uuid.uuid4().hex[:12]}"), DERBY_DRIVER
    target = fresh_work_dir(spark, "warehouse")
    L.load_warehouse(spark, Feeds.read(spark, root), target, "initial-load")
    stored = StoredWarehouse(spark, target)
    write_warehouse(spark, {name: stored.table(name) for name in S.TABLE_ORDER}, url, driver)
    return L.report_cells(DatabaseWarehouse(spark, url, driver), as_of)


def resume_event_load(spark: SparkSession, root: str, warehouse_root: str | None = None,
                      batches_per_commit: int = L.BATCHES_PER_COMMIT) -> DataFrame:
    """Append pending event batches to the event table and return the table."""
    target = warehouse_root or fresh_work_dir(spark, "events")
    L.load_event_batches(spark, Feeds.read(spark, root), target, batches_per_commit)
    return L.read_loaded_events(spark, target)


def report_suite(spark: SparkSession, root: str, as_of=None, out_root: str | None = None) -> DataFrame:
    """Write the seven standard reports, each to its own folder; a rerun replaces them."""
    wh = Warehouse.from_root(spark, root)
    target = out_root or fresh_work_dir(spark, "reports")
    return L.write_report_suite(spark, wh, target, as_of)


def table_roundtrip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the fact partitioned by event date and read it back with its declared schema."""
    target = path or fresh_work_dir(spark, "ad_event")
    return L.table_roundtrip(spark, Warehouse.from_root(spark, root), target)


def preview_campaigns(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The n campaigns with the smallest ids, all columns."""
    return L.preview_campaigns(Warehouse.from_root(spark, root), n)


def export_to_database(spark: SparkSession, root: str, url: str | None = None,
                       table: str = "CAMPAIGN_DIM", driver: str | None = None) -> DataFrame:
    """Append the campaign dimension to a database table and read it back.

    Without a URL the table goes to an embedded in-memory Derby database that
    only this JVM sees.
    """
    if url is None:
        url, driver = derby_memory_url(f"adlake_{uuid.uuid4().hex[:12]}"), DERBY_DRIVER
    campaigns = Warehouse.from_root(spark, root).campaign
    write_jdbc(campaigns, url, table, driver)
    return read_jdbc(spark, url, table, S.CAMPAIGN, driver, partition_column="campaign_id")


# ------------------------------------------------------ landing folder ---

def _landing_folder(spark: SparkSession, root: str) -> str:
    """Write the landing table's files to a fresh folder (the landing folder stand-in)."""
    folder = fresh_work_dir(spark, "landing")
    LD.write_landing_folder(read_landing_files(spark, root), folder)
    return folder


def detect_encodings(spark: SparkSession, root: str) -> DataFrame:
    """The character encoding and size of every file in the landing folder that is not empty."""
    return LD.detect_encodings(spark, _landing_folder(spark, root))


def scan_csv(spark: SparkSession, root: str) -> DataFrame:
    """The ad event CSV files of the landing folder as text rows, columns bound by header name."""
    rows = LD.scan_feed(spark, _landing_folder(spark, root), "ad_events", path_filter="/ad_events_")
    return rows.drop("modified_ts")


def scan_csv_mixed_encoding(spark: SparkSession, root: str) -> DataFrame:
    """The campaign CSV files of the landing folder, each decoded in its own encoding."""
    rows = LD.scan_feed(spark, _landing_folder(spark, root), "campaigns", path_filter="/campaigns_")
    return rows.drop("modified_ts")


def load_landing_files(spark: SparkSession, root: str, batch_id: str = "landing-load") -> DataFrame:
    """Load the landing folder's CSV feeds end to end into a fresh warehouse."""
    folder = _landing_folder(spark, root)
    return LL.load_landing_folder(spark, folder, fresh_work_dir(spark, "warehouse"), batch_id)


# ------------------------------------------------------------ streaming ---

def _event_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return SE.table_stream(spark, root, "ad_event_feed", S.EVENT_FEED, max_files_per_trigger)


def stream_event_load(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream the impression feed into the event table; return the table once caught up."""
    wh = Warehouse.from_root(spark, root)
    base = work_dir or fresh_work_dir(spark, "stream-events")
    SE.start_event_load(_event_stream(spark, root), wh.campaign_keys, wh.user_keys,
                        f"{base}/ad_event", f"{base}/quarantine", f"{base}/_checkpoint").awaitTermination()
    return SE.read_epoch_table(spark, f"{base}/ad_event", S.AD_EVENT)


def stream_campaign_totals(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Running all-time totals per campaign, kept up to date as impressions stream in."""
    wh = Warehouse.from_root(spark, root)
    base = work_dir or fresh_work_dir(spark, "stream-totals")
    accepted = SE.accepted_stream(_event_stream(spark, root), wh.campaign_keys, wh.user_keys)
    SE.start_campaign_totals(accepted, f"{base}/totals", f"{base}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/totals").select("campaign_id", "impressions", "clicks", "spend", "revenue")


def stream_hourly_device_metrics(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Hourly impressions and clicks per device, each hour closed after a two-hour allowance."""
    wh = Warehouse.from_root(spark, root)
    base = work_dir or fresh_work_dir(spark, "stream-hourly")
    accepted = SE.accepted_stream(_event_stream(spark, root), wh.campaign_keys, wh.user_keys)
    SE.start_hourly_device_metrics(accepted, f"{base}/hourly", f"{base}/_checkpoint").awaitTermination()
    emitted = spark.read.parquet(f"{base}/hourly")
    # The feed has fully arrived: hours still open at its end are counted whole, and only these.
    return SE.hourly_device_metrics(emitted, wh.events_since(SE.open_since(emitted)))


def stream_budget_alerts(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """One alert per campaign when its streaming spend first reaches 80 percent of budget."""
    wh = Warehouse.from_root(spark, root)
    base = work_dir or fresh_work_dir(spark, "stream-alerts")
    lines = I.accepted_event_lines(_event_stream(spark, root), wh.campaign_keys, wh.user_keys)
    # Budgets straight from the kept campaign lines: the advertiser lookup is not needed here.
    budgets = N.kept_campaign_lines(wh.feeds.campaigns).where(F.col("budget") > 0).select("campaign_id", "budget")
    SE.start_budget_alerts(lines, budgets, f"{base}/alerts", f"{base}/_checkpoint").awaitTermination()
    return SE.budget_alerts(spark.read.parquet(f"{base}/alerts"))


def stream_user_profile_load(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Insert streaming user lines into the user table, first valid line per user winning."""
    base = work_dir or fresh_work_dir(spark, "stream-users")
    users = SE.table_stream(spark, root, "user_feed", S.USER_FEED)
    SU.start_user_profile_load(users, f"{base}/user_profile", f"{base}/_checkpoint").awaitTermination()
    return SU.read_user_table(spark, f"{base}/user_profile")


def stream_late_event_quarantine(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Accepted impressions that arrived after their hour had closed."""
    wh = Warehouse.from_root(spark, root)
    base = work_dir or fresh_work_dir(spark, "stream-late")
    lines = I.accepted_event_lines(_event_stream(spark, root), wh.campaign_keys, wh.user_keys)
    SE.start_late_event_quarantine(lines, f"{base}/on_time", f"{base}/late", f"{base}/_watermark",
                                   f"{base}/_checkpoint").awaitTermination()
    return spark.read.option("basePath", f"{base}/late").parquet(f"{base}/late").drop("ingest_epoch")


# --------------------------------------------------------------- models ---

def click_model(spark: SparkSession, root: str, split_date=None, holdout_days: int = 15,
                model_path: str | None = None) -> DataFrame:
    """Train on earlier days and report ROC AUC from ``split_date`` on, by default the last ``holdout_days``."""
    wh = Warehouse.from_root(spark, root)
    split = split_date or (dt.date.today() - dt.timedelta(days=holdout_days))
    return MD.click_model(spark, wh, split, model_path or fresh_work_dir(spark, "click-model"))


def user_clusters(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """K-means segments of users from demographics, interests and engagement."""
    return MD.user_clusters(Warehouse.from_root(spark, root), k)


def campaign_recommendations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Up to k campaigns per user, from their segment's smoothed click-through rates."""
    return MD.campaign_recommendations(Warehouse.from_root(spark, root), k)
