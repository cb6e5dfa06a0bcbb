"""Learned models: held-out ranking quality, segments and recommendations."""

import pytest
from pyspark.sql import functions as F

from adlake import jobs
from tests.conftest import scale_dir


def test_click_model_ranks_better_than_chance(spark, work_dir):
    row = jobs.click_model(spark, scale_dir("sf0.01"), "2025-04-16", model_path=f"{work_dir}/model").first()
    assert row.train_rows > 0 and row.test_rows > 0 and row.test_clicks > 0
    assert 0.62 < row.auc <= 1.0
