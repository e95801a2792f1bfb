"""Linear ensemble statistics as built-in aggregate expressions.

Low and high are the smallest and largest member value, mean is the average and var the
sample variance (n - 1). All four skip nulls; one value gives a null variance. Inputs must
have NaN already mapped to null, because Spark's aggregates propagate NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes null so that aggregates skip it, as missing values are skipped."""
    return F.nanvl(c, F.lit(None).cast("double"))


def spread_aggs(value: Column, prefix: str, names=("low", "high", "mean", "var")) -> list[Column]:
    """min, max, avg and var_samp of `value`, named `{prefix}_{stat}` (or `names` alone)."""
    low, high, mean, var = (f"{prefix}_{n}" if prefix else n for n in names)
    return [
        F.min(value).alias(low),
        F.max(value).alias(high),
        F.avg(value).alias(mean),
        F.var_samp(value).alias(var),
    ]
