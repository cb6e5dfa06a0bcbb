"""Loads and deletions keep no second copy of all events, and whole events move only for a write."""

import re
from collections import Counter, defaultdict
from dataclasses import replace
from pyspark.sql import functions as F

from adlake.functions.ids import count_identical
from adlake.plans import delivery as D
from adlake.plans.warehouse import Warehouse
from adlake.sources.feeds import Feeds
from tests.conftest import scale_dir


def test_identical_rows_are_counted_without_moving_the_others(spark):
    rows = [(1, "a", None), (1, "a", None), (1, None, "a"), (2, "b", "c"), (1, "a", None), (None, None, None), (None, None, None)]
    counted = count_identical(spark.createDataFrame(rows, "x long, y string, z string"), ["x", "y", "z"], "n")
    assert {tuple(r) for r in counted.collect()} == {(*row, n) for row, n in Counter(rows).items()}
    wh = Warehouse(Feeds.read(spark, scale_dir("sf0.001")))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # less than the users, as with large tables
    try:
        plan = wh.ad_event._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan
    assert wh.ad_event.agg(F.count_distinct("event_id")).first()[0] == wh.accepted_event_lines.count()


def test_views_are_numbered_without_a_table_of_all_moments(spark):
    feeds = Feeds.read(spark, scale_dir("sf0.001"))
    first = Warehouse(feeds).accepted_event_lines.where("event_ts is not null").orderBy("campaign_id", "user_id").limit(1)
    # Made up: one user sees a campaign 600 times in five days, twice at each time.
    time = F.col("event_ts") + F.make_dt_interval(F.col("i") % 5, F.lit(0), F.col("i") % 300)
    often = (first.crossJoin(spark.range(600).withColumnRenamed("id", "i"))
             .withColumns({"event_ts": time, "was_clicked": (F.col("i") % 7 == 0).cast("int")}).select(*feeds.events.columns))
    wh = Warehouse(replace(feeds, events=feeds.events.unionByName(often).checkpoint()))
    views, want = defaultdict(list), Counter()
    for r in wh.events.where("event_ts is not null").collect():
        views[r.campaign_id, r.user_id].append((r.event_ts, bool(r.was_clicked)))
    for seen in views.values():
        times = sorted(t for t, _ in seen)
        want.update((times.index(t) + 1, clicked) for t, clicked in seen)
    found = D.ctr_by_exposure(wh)
    assert {r.exposure: (r.impressions, r.clicks) for r in found.collect()} == {
        n: (want[n, True] + want[n, False], want[n, True]) for n, _ in want}
    assert max(n for n, _ in want) > 500 and len(views) > 1000
    assert not re.search(r"Aggregate\(keys=\[[^]]*event_ts", found._jdf.queryExecution().executedPlan().toString())
    assert D.ctr_by_exposure(Warehouse(replace(feeds, events=feeds.events.limit(0)))).isEmpty()
