from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ensemble_engine.functions.stats import nan_to_null, spread_aggs


def spread(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    return df.agg(*spread_aggs(nan_to_null(F.col("v")), "s")).first()


def test_linear_spread_is_min_max_mean_and_sample_variance(spark):
    row = spread(spark, [1.0, 2.0, 6.0])
    assert (row.s_low, row.s_high, row.s_mean, row.s_var) == (1.0, 6.0, 3.0, 7.0)


def test_one_member_has_null_variance(spark):
    row = spread(spark, [4.0])
    assert row.s_var is None and row.s_mean == 4.0


def test_nan_is_skipped_like_a_missing_value(spark):
    row = spread(spark, [1.0, float("nan"), 3.0])
    assert (row.s_low, row.s_high, row.s_mean) == (1.0, 3.0, 2.0)
    assert row.s_var == pytest.approx(2.0)
