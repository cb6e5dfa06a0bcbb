"""Every query with reference SQL returns what DuckDB returns over the same tables."""

import inspect

import pytest

from adlake import jobs
from adlake.plans.reference_sql import available, reference_sql
from tests.compare import assert_same, duck
from tests.conftest import scale_dir

ORDERED = {"campaign_performance", "advertiser_spending", "cost_efficiency", "regional_analysis",
           "user_engagement", "budget_consumption", "device_performance"}
# Queries whose registered job differs from the SQL only by generated columns.
SPECIAL = {"fact_ad_event_rows"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in available() if n not in SPECIAL])
def test_matches_duckdb(spark, name, scale):
    root = scale_dir(scale)
    job = getattr(jobs, name)
    df = job(spark, root, **{"as_of": "2025-05-01"} if "as_of" in inspect.signature(job).parameters else {})
    assert_same(df, duck(root), reference_sql(name), ordered=name in ORDERED)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fact_rows_match_duckdb(spark, scale):
    root = scale_dir(scale)
    df = jobs.fact_ad_event(spark, root).drop("event_id")
    assert_same(df, duck(root), reference_sql("fact_ad_event_rows"))
