"""Loads: validation before writes, counts, reruns and restarts."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlake import jobs
from adlake.functions import ids
from adlake.operators import integrity as I
from adlake.plans.warehouse import Warehouse
from adlake.sources.feeds import Feeds, MissingColumnError
from tests.conftest import scale_dir

SMALL = "sf0.001"


def multiset(df, drop=("event_id",)):
    return Counter(tuple(r) for r in df.drop(*drop).collect())


def test_missing_column_fails_before_any_write(spark, tmp_path):
    root = scale_dir(SMALL)
    bad = str(tmp_path / "feeds")
    for t in ("campaign_feed", "user_feed", "known_advertisers", "known_interests"):
        spark.read.parquet(os.path.join(root, f"{t}.parquet")).write.parquet(os.path.join(bad, f"{t}.parquet"))
    spark.read.parquet(os.path.join(root, "ad_event_feed.parquet")).drop("user_id") \
        .write.parquet(os.path.join(bad, "ad_event_feed.parquet"))
    target = str(tmp_path / "wh")
    with pytest.raises(MissingColumnError):
        jobs.load_warehouse(spark, bad, warehouse_root=target)
    assert not os.path.exists(target)


def test_event_ids_do_not_depend_on_partitioning(spark):
    feeds = Feeds.read(spark, scale_dir(SMALL))
    a = Warehouse(feeds).ad_event
    shuffled = Feeds(feeds.campaigns, feeds.users, feeds.events.repartition(7, "user_id"),
                     feeds.known_advertisers, feeds.known_interests)
    b = Warehouse(shuffled).ad_event
    assert Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.collect())
    ids = a.select("event_id")
    assert ids.count() == ids.distinct().count()
    assert ids.where(~F.col("event_id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")).count() == 0


def test_dimensions_do_not_depend_on_partitioning(spark):
    from adlake.operators import normalize as N
    feeds = Feeds.read(spark, scale_dir("sf0.01"))
    for build in (lambda c: N.dim_advertiser(c), lambda c: N.merge_advertisers(c, feeds.known_advertisers)):
        a = {tuple(r) for r in build(feeds.campaigns).collect()}
        b = {tuple(r) for r in build(feeds.campaigns.repartition(5)).collect()}
        assert a == b
    ids = sorted(r[0] for r in N.dim_advertiser(feeds.campaigns).collect())
    assert ids == list(range(1, len(ids) + 1))


def test_report_suite_rerun_replaces(spark, work_dir):
    first = {r.report: r.row_count for r in jobs.report_suite(spark, scale_dir(SMALL), "2025-05-01", work_dir).collect()}
    again = {r.report: r.row_count for r in jobs.report_suite(spark, scale_dir(SMALL), "2025-05-01", work_dir).collect()}
    assert first == again and len(first) == 7
    assert spark.read.parquet(os.path.join(work_dir, "device_performance")).count() == first["device_performance"]


def test_jdbc_roundtrip(spark):
    back = jobs.export_to_database(spark, scale_dir(SMALL))
    want = Warehouse.from_root(spark, scale_dir(SMALL)).campaign
    assert back.schema == want.schema
    assert multiset(back, ()) == multiset(want, ())
