"""Strict loads, events held for late files, and the warehouse in a database."""

import os
import uuid
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from adlake import jobs
from adlake import schema as S
from tests.conftest import scale_dir

SMALL = "sf0.001"


def rows(df, *drop):
    return Counter(tuple(r) for r in df.drop(*drop).collect())


def test_cleaned_feeds_load_strictly(spark):
    root = scale_dir(SMALL)
    got = {(r.attempt, r.table_name): (r.failed, r.rows_loaded) for r in jobs.strict_warehouse_load(spark, root).collect()}
    usual = {r.table_name: r.rows_loaded for r in jobs.load_warehouse(spark, root).collect()}
    assert all(got["as_delivered", t] == (True, 0) for t in S.TABLE_ORDER)
    assert all(got["cleaned", t] == (False, usual[t]) for t in S.TABLE_ORDER if t != "advertiser")
