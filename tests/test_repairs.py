"""Exact percentages, repeated loads, and landing files of unusual names, widths and headers."""

import os
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from adlake import jobs
from adlake.functions import metrics as M
from tests.conftest import scale_dir


def rounded(value: Fraction, how) -> Decimal:
    """Two places, from the exact fraction: the remainder is written out far enough to tell a half."""
    places = Decimal(value.numerator * 10**30 // value.denominator).scaleb(-30, None)
    return places.quantize(Decimal("0.01"), how)


def test_percentages_are_rounded_once(spark):
    # 391 clicks in 19,599 impressions are 1.99499...%, which two roundings turn into 2.00.
    rows = [(391, 19599, Decimal("391.00"), Decimal("19599.00")), (23, 160, Decimal("23.00"), Decimal("160.00")),
            (1995, 100001, Decimal("1995.00"), Decimal("100001.00")), (5, 0, Decimal("5.00"), Decimal("0.00"))]
    df = spark.createDataFrame(rows, "n long, d long, a decimal(20,2), b decimal(20,2)")
    got = df.select("n", "d", M.ctr("n", "d").alias("ctr"), M.budget_share("a", "b").alias("share"),
                    M.cpm("a", "d").alias("cpm"), M.roi("a", "b").alias("roi")).collect()
    for r in got:
        if not r.d:
            assert r.ctr is r.share is r.cpm is r.roi is None
            continue
        x = Fraction(r.n, r.d)
        assert (r.ctr, r.share, r.cpm) == tuple(rounded(x * k, ROUND_HALF_UP) for k in (100, 100, 1000))
        assert abs(r.roi - rounded((1 - x) * 100, ROUND_HALF_EVEN) * -1) == 0


def test_locations_have_one_row_each(spark):
    rows = jobs.location_device_rollup(spark, scale_dir("odd"), "2025-05-01").where("level = 'location'").collect()
    names = [r.location for r in rows]
    assert len(names) == len(set(names))
