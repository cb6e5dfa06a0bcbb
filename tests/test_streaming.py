"""Streaming jobs: several micro-batches, a stop and a restart from the checkpoint."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adlake import schema as S
from adlake.operators import integrity as I
from adlake.operators import normalize as N
from adlake.plans import analytics as A
from adlake.plans.warehouse import Warehouse
from adlake.sources.feeds import Feeds
from adlake.streaming import events as SE
from adlake.streaming import users as SU
from tests.conftest import scale_dir

PARTS = 6


def split_by(df, order_col, folder, parts=PARTS):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order, one folder per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part_{i:02d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def arrive(paths, inbox, upto):
    """Move the first ``upto`` prepared files into the stream's folder."""
    os.makedirs(inbox, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(inbox, f"{i:02d}_{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


@pytest.fixture(scope="module")
def setup(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("stream"))
    feeds = Feeds.read(spark, scale_dir("sf0.001"))
    paths = split_by(feeds.events, "received_ts", os.path.join(base, "prepared"))
    return feeds, paths, base


def run_in_two_goes(start, paths, inbox):
    """Half the files arrive, the stream stops; the rest arrive and it restarts from its checkpoint."""
    arrive(paths, inbox, PARTS // 2)
    start().awaitTermination()
    arrive(paths, inbox, PARTS)
    start().awaitTermination()
    start().awaitTermination()   # nothing new: a restart changes nothing


def test_event_load(spark, setup):
    feeds, paths, base = setup
    wh = Warehouse(feeds)
    inbox, out = os.path.join(base, "ev_in"), os.path.join(base, "ev_out")

    def start():
        stream = SE.feed_stream(spark, inbox, S.EVENT_FEED, max_files_per_trigger=1)
        return SE.start_event_load(stream, wh.campaign_keys, wh.user_keys, f"{out}/t", f"{out}/q", f"{out}/c")

    run_in_two_goes(start, paths, inbox)
    table = SE.read_epoch_table(spark, f"{out}/t", S.AD_EVENT)
    assert table.count() == table.select("event_id").distinct().count()
    got = Counter(tuple(r) for r in table.drop("event_id").collect())
    want = Counter(tuple(r) for r in wh.ad_event.drop("event_id").collect())
    assert got == want
    assert spark.read.parquet(f"{out}/q").count() + table.count() == feeds.events.count()


def test_campaign_totals(spark, setup):
    feeds, paths, base = setup
    wh = Warehouse(feeds)
    inbox, out = os.path.join(base, "tot_in"), os.path.join(base, "tot_out")

    def start():
        stream = SE.feed_stream(spark, inbox, S.EVENT_FEED, max_files_per_trigger=2)
        return SE.start_campaign_totals(SE.accepted_stream(stream, wh.campaign_keys, wh.user_keys),
                                        f"{out}/t", f"{out}/c")

    run_in_two_goes(start, paths, inbox)
    got = {tuple(r) for r in spark.read.parquet(f"{out}/t").collect()}
    daily = A.daily_campaign_metrics(wh).groupBy("campaign_id").agg(
        F.sum("impressions"), F.sum("clicks"), F.sum("spend"), F.sum("revenue"))
    assert got == {tuple(r) for r in daily.collect()}


def test_budget_alerts_match_a_replay(spark, setup):
    feeds, paths, base = setup
    wh = Warehouse(feeds)
    inbox, out = os.path.join(base, "al_in"), os.path.join(base, "al_out")
    budgets = N.kept_campaign_lines(feeds.campaigns).where(F.col("budget") > 0).select("campaign_id", "budget")

    def start():
        stream = SE.feed_stream(spark, inbox, S.EVENT_FEED, max_files_per_trigger=1)
        lines = I.accepted_event_lines(stream, wh.campaign_keys, wh.user_keys)
        return SE.start_budget_alerts(lines, budgets, f"{out}/t", f"{out}/c")

    run_in_two_goes(start, paths, inbox)
    got = {r.campaign_id: (r.crossed_at, r.spent_at_crossing) for r in SE.budget_alerts(spark.read.parquet(f"{out}/t")).collect()}
    # Brute force: walk each campaign's accepted rows in arrival order.
    rows = wh.accepted_event_lines.join(budgets, "campaign_id").select(
        "campaign_id", "received_ts", "ad_cost", "budget").toPandas()
    want = {}
    for cid, g in rows.groupby("campaign_id"):
        per_ts = g.groupby("received_ts")["ad_cost"].apply(lambda s: sum((x for x in s if x is not None), Decimal(0)))
        spent, budget = Decimal(0), g["budget"].iloc[0]
        for ts, amount in per_ts.sort_index().items():
            spent += amount
            if (Decimal(100) * spent / budget).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP") >= 80:
                want[cid] = (ts.to_pydatetime(), spent)
                break
    assert got == want


def test_an_arrival_time_cut_across_micro_batches_gives_one_alert(spark, work_dir):
    # Made up: (campaign, second of arrival, cost), one file for each list.
    files = [[(1, 1, 50), (1, 2, 30), (2, 1, 90), (3, 1, 80)], [(1, 2, 15), (2, 1, -20), (3, 2, 9)], [(1, 3, 7), (2, 2, 5), (2, 2, 6)]]
    schema = "campaign_id long, received_ts timestamp_ntz, ad_cost decimal(10,2)"
    at = lambda s: dt.datetime(2025, 3, 1, 12, 0, s, 250000)
    budgets = spark.createDataFrame([(c, Decimal(100)) for c in (1, 2, 3)], "campaign_id long, budget decimal(12,2)")
    for rows in files:
        spark.createDataFrame([(c, at(s), Decimal(x)) for c, s, x in rows], schema).coalesce(1).write.mode("append").parquet(f"{work_dir}/in")
        stream = SE.feed_stream(spark, f"{work_dir}/in", schema)
        SE.start_budget_alerts(stream, budgets, f"{work_dir}/t", f"{work_dir}/c").awaitTermination()
    got = {r.campaign_id: (r.crossed_at, r.spent_at_crossing) for r in SE.budget_alerts(spark.read.parquet(f"{work_dir}/t")).collect()}
    assert got == {1: (at(2), 95), 2: (at(2), 81), 3: (at(1), 80)}


def test_spend_advances_over_days_without_python_workers(spark):
    # Made up: (campaign, day of arrival, cost); campaign 1 has spent 50 before.
    at = lambda day: dt.datetime(2025, 3, day, 12)
    lines = spark.createDataFrame([(c, at(d), Decimal(x)) for c, d, x in [(1, 2, 20), (1, 3, 15), (1, 4, 5), (2, 2, 70), (2, 5, 9)]],
                                  "campaign_id long, received_ts timestamp_ntz, ad_cost decimal(10,2)").localCheckpoint()
    budgets = spark.createDataFrame([(c, Decimal(100)) for c in (1, 2)], "campaign_id long, budget decimal(12,2)").localCheckpoint()
    held = spark.createDataFrame([(1, 10000, None, None, None, 4000, at(1), 1000)], SE.ALERT_STATE).localCheckpoint()
    after = SE.advance_spend(lines, budgets, held, 7, 80)
    plan = after._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    assert {tuple(r) for r in after.collect()} == {
        (1, 10000, at(3), 8500, 7, 8500, at(4), 500), (2, 10000, None, None, None, 7000, at(5), 900)}


def test_user_profile_load(spark, setup, tmp_path):
    feeds, _, base = setup
    paths = split_by(feeds.users, F.struct("feed_file", "line_no"), str(tmp_path / "users"))
    inbox, out = str(tmp_path / "u_in"), str(tmp_path / "u_out")

    def start():
        stream = SE.feed_stream(spark, inbox, S.USER_FEED, max_files_per_trigger=1)
        return SU.start_user_profile_load(stream, f"{out}/t", f"{out}/c")

    run_in_two_goes(start, paths, inbox)
    got = SU.read_user_table(spark, f"{out}/t")
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in N.dim_user_profile(feeds.users).collect())


def test_hourly_metrics_within_bounds(spark, setup):
    feeds, paths, base = setup
    wh = Warehouse(feeds)
    inbox, out = os.path.join(base, "hr_in"), os.path.join(base, "hr_out")

    def start():
        stream = SE.feed_stream(spark, inbox, S.EVENT_FEED, max_files_per_trigger=1)
        return SE.start_hourly_device_metrics(SE.accepted_stream(stream, wh.campaign_keys, wh.user_keys),
                                              f"{out}/t", f"{out}/c")

    run_in_two_goes(start, paths, inbox)
    emitted = spark.read.parquet(f"{out}/t")
    got = SE.hourly_device_metrics(emitted, wh.events_since(SE.open_since(emitted)))
    total = wh.events.where(F.col("event_ts").isNotNull()).count()
    counted = got.agg(F.sum("impressions")).first()[0]
    # Every row is counted at most once; rows dropped as late are few.
    assert counted <= total and counted >= 0.95 * total


def test_late_quarantine_matches_arrival_order(spark, setup):
    import pandas as pd
    feeds, paths, base = setup
    wh = Warehouse(feeds)
    inbox, out = os.path.join(base, "late_in"), os.path.join(base, "late_out")

    def start():
        stream = SE.feed_stream(spark, inbox, S.EVENT_FEED, max_files_per_trigger=1)
        lines = I.accepted_event_lines(stream, wh.campaign_keys, wh.user_keys)
        return SE.start_late_event_quarantine(lines, f"{out}/on", f"{out}/late", f"{out}/s", f"{out}/c")

    run_in_two_goes(start, paths, inbox)
    late = spark.read.option("basePath", f"{out}/late").parquet(f"{out}/late")
    on = spark.read.option("basePath", f"{out}/on").parquet(f"{out}/on")
    got = Counter((r.batch_id, r.event_ts, r.received_ts) for r in late.collect())
    # Brute force: the largest event time received strictly before each row.
    rows = (N.conform_events(wh.accepted_event_lines, keep=("received_ts",))
            .where(F.col("event_ts").isNotNull()).select("batch_id", "event_ts", "received_ts").toPandas())
    rows = rows.sort_values("received_ts").reset_index(drop=True)
    firsts = rows.groupby("received_ts")["event_ts"].max().cummax().shift(1)
    rows["seen"] = rows["received_ts"].map(firsts)
    hour_end = rows["event_ts"].dt.floor("h") + pd.Timedelta(hours=1)
    is_late = hour_end <= rows["seen"] - pd.Timedelta(hours=2)
    want = Counter((b, e.to_pydatetime(), r.to_pydatetime())
                   for b, e, r in rows[is_late.fillna(False)][["batch_id", "event_ts", "received_ts"]].itertuples(index=False))
    assert got == want and len(want) > 0
    # Rows without an event time are on time: nothing is lost.
    assert late.count() + on.count() == wh.accepted_event_lines.count() > len(rows)
