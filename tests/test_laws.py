"""Relations that must hold between queries, checked on the odd tables (nulls, repeats, variants)."""

import pytest
from pyspark.sql import functions as F

from adlake.plans import analytics as A
from adlake.plans.warehouse import Warehouse
from tests.conftest import scale_dir

AS_OF = "2025-05-01"


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.from_root(spark, scale_dir("odd"))


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_totals_agree(wh):
    daily = A.daily_campaign_metrics(wh)
    score = A.campaign_scorecard(wh)
    assert total(daily, "impressions") == total(score, "impressions") == wh.events.count()
    assert total(A.impression_frequency(wh), "impressions") == wh.events.count()
    spend = wh.events.agg(F.sum("ad_cost")).first()[0]
    assert total(A.advertiser_monthly_spend(wh), "spend") == spend == total(daily, "spend")
    assert daily.where("clicks > impressions").count() == 0


def test_cooccurrence_never_exceeds_audiences(wh):
    users = A.interest_engagement(wh).select("interest_id", "users")
    pairs = A.interest_cooccurrence(wh)
    a = pairs.join(users.withColumnRenamed("interest_id", "interest_a").withColumnRenamed("users", "ua"), "interest_a")
    b = a.join(users.withColumnRenamed("interest_id", "interest_b").withColumnRenamed("users", "ub"), "interest_b")
    assert b.where("users > ua OR users > ub").count() == 0
    assert pairs.where("interest_a >= interest_b").count() == 0


def test_reconciliation_balances(wh):
    rec = A.budget_reconciliation(wh).where("budget IS NOT NULL AND remaining_budget IS NOT NULL")
    # gap = remaining - (budget - spent), so budget = remaining + spent - gap.
    assert rec.where("budget <> remaining_budget + spent - gap").count() == 0


def test_cohorts_cover_profiles(wh):
    cohorts = A.signup_cohort_engagement(wh)
    assert total(cohorts, "users") == wh.user_profile.count()
    assert cohorts.where("active_users > users").count() == 0
