from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ensemble_engine.functions.circular import circular_summary, mean_cos, mean_sin


def summarise(spark, angles):
    df = spark.createDataFrame([(float(a),) for a in angles], "a double")
    agg = df.agg(mean_cos(F.col("a")).alias("x"), mean_sin(F.col("a")).alias("y"))
    return agg.select(*circular_summary(F.col("x"), F.col("y"), "d")).first()


def circ(a, b):
    d = (a - b) % 360
    return min(d, 360 - d)


@pytest.mark.parametrize(
    "angles, low, high, mean, var",
    [
        ([10, 20, 30], 11.824632, 28.175368, 20, 0.010128),
        ([350, 10], 349.974440, 10.025560, 0, 0.015192),
        ([0, 90], 357.298135, 92.701865, 45, 0.292893),
        ([45], 45, 45, 45, 0),
    ],
)
def test_circular_cases(spark, angles, low, high, mean, var):
    row = summarise(spark, angles)
    assert circ(row.d_low, low) < 1e-5
    assert circ(row.d_high, high) < 1e-5
    assert circ(row.d_mean, mean) < 1e-5
    assert row.d_var == pytest.approx(var, abs=1e-6)
    for v in (row.d_low, row.d_high, row.d_mean):
        assert 0 <= v < 360


def test_opposite_directions_hit_the_cap(spark):
    row = summarise(spark, [0, 180])
    assert row.d_var == pytest.approx(1, abs=1e-9)
    assert circ(row.d_low, row.d_mean + 180) < 1e-6
    assert circ(row.d_high, row.d_mean + 180) < 1e-6


def test_all_null_angles_give_nulls(spark):
    df = spark.createDataFrame([(None,), (None,)], "a double")
    agg = df.agg(mean_cos(F.col("a")).alias("x"), mean_sin(F.col("a")).alias("y"))
    row = agg.select(*circular_summary(F.col("x"), F.col("y"), "d")).first()
    assert (row.d_low, row.d_high, row.d_mean, row.d_var) == (None, None, None, None)


def test_rotation_moves_mean_and_bounds_and_keeps_variance(spark):
    base = summarise(spark, [300, 330, 10, 40])
    turned = summarise(spark, [(a + 77) % 360 for a in [300, 330, 10, 40]])
    assert circ(turned.d_mean, base.d_mean + 77) < 1e-6
    assert circ(turned.d_low, base.d_low + 77) < 1e-6
    assert turned.d_var == pytest.approx(base.d_var, abs=1e-12)
    assert not math.isnan(turned.d_var)


def brute_force(angles):
    """Circular summary by direct formula, one group at a time."""
    x = sum(math.cos(math.radians(a)) for a in angles) / len(angles)
    y = sum(math.sin(math.radians(a)) for a in angles) / len(angles)
    r = math.hypot(x, y)
    mean = math.degrees(math.atan2(y, x)) % 360
    sd = min(math.degrees(math.sqrt(-2 * math.log(min(max(r, 1e-6), 1.0)))), 180.0)
    return (mean - sd) % 360, (mean + sd) % 360, mean, 1 - r


def test_many_groups_match_a_direct_computation(spark):
    import random

    rng = random.Random(11)
    groups = {}
    for g in range(300):
        centre, width = rng.uniform(0, 360), rng.choice([5, 40, 120, 359])
        n = rng.randint(1, 51)
        groups[g] = [round((centre + rng.uniform(-width / 2, width / 2)) % 360) for _ in range(n)]
    rows = [(g, float(a)) for g, angles in groups.items() for a in angles]
    df = spark.createDataFrame(rows, "g int, a double").repartition(5)
    agg = df.groupBy("g").agg(mean_cos(F.col("a")).alias("x"), mean_sin(F.col("a")).alias("y"))
    got = {r.g: r for r in agg.select("g", *circular_summary(F.col("x"), F.col("y"), "d")).collect()}
    for g, angles in groups.items():
        low, high, mean, var = brute_force(angles)
        r = got[g]
        assert r.d_var == pytest.approx(var, abs=1e-9)
        if 1 - var > 1e-6:
            assert circ(r.d_mean, mean) < 1e-6
            assert circ(r.d_low, low) < 1e-6 and circ(r.d_high, high) < 1e-6
