"""Selecting a few runs out of a long history: broadcast within the limit, shuffled beyond."""

from __future__ import annotations

import contextlib
import io
import re
from datetime import date, timedelta

from pyspark.sql.functions import input_file_name

from ensemble_engine.operators.joins import rows_of_keys, within_values


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_both_ways_select_the_same_rows(spark):
    d0 = date(2024, 1, 1)
    rows = [(s, d0 + timedelta(days=d), v) for s in range(20) for d in range(30) for v in range(3)]
    history = spark.createDataFrame(rows, "site int, init_date date, v int")
    keys = spark.createDataFrame([(3, d0 + timedelta(days=4)), (7, d0 + timedelta(days=29))],
                                 "site int, init_date date")
    small = rows_of_keys(history, keys, ["site", "init_date"], pushed="init_date")
    large = rows_of_keys(history, keys, ["site", "init_date"], pushed="init_date", broadcast_max=0)
    want = sorted(r for r in rows if (r[0], r[1]) in {(3, d0 + timedelta(days=4)), (7, d0 + timedelta(days=29))})
    assert sorted(tuple(r) for r in small.collect()) == want
    assert sorted(tuple(r) for r in large.collect()) == want
    assert "BroadcastHashJoin" in plan_text(small)
    assert re.search(r"init_date#\d+ >= 2024-01-05.*init_date#\d+ <= 2024-01-30", plan_text(small))


def test_any_number_of_dates_gives_a_range_filter(spark):
    d0 = date(2020, 1, 1)
    history = spark.createDataFrame([(1, d0 + timedelta(days=d)) for d in range(-5, 1_505)], "site int, init_date date")
    keys = spark.createDataFrame([(1, d0 + timedelta(days=d)) for d in range(1_500)], "site int, init_date date")
    found = rows_of_keys(history, keys, ["site", "init_date"], pushed="init_date")
    assert found.count() == 1_500
    assert re.search(r"init_date#\d+ >= 2020-01-01", plan_text(found))
    assert rows_of_keys(history, keys.limit(0), ["site", "init_date"], pushed="init_date").count() == 0


def test_one_old_date_does_not_bring_in_all_between(spark, scratch):
    d0 = date(2024, 1, 1)
    spark.createDataFrame([(s, d0 + timedelta(days=d)) for s in range(3) for d in range(40)], "site int, init_date date"
                          ).write.partitionBy("init_date").parquet(f"{scratch}/history")
    history = spark.read.parquet(f"{scratch}/history")
    keys = spark.createDataFrame([(0, d0), (1, d0 + timedelta(days=39)), (2, d0 + timedelta(days=39))], "site int, init_date date")
    found = rows_of_keys(history, keys, ["site", "init_date"], pushed="init_date")
    assert found.count() == 3
    assert len(within_values(history, keys, "init_date").select("site", input_file_name()).distinct().collect()) <= 2 * 3
    read = within_values(history, keys, "init_date").select("init_date").distinct().collect()
    assert {r[0] for r in read} == {d0, d0 + timedelta(days=39)}


def test_wide_rows_are_not_shuffled_for_many_keys(spark):
    d0 = date(2024, 1, 1)
    rows = spark.createDataFrame([(s, d0 + timedelta(days=d)) for s in range(4) for d in range(4)], "site int, init_date date")
    keys = spark.createDataFrame([(1, d0 + timedelta(days=1)), (2, d0 + timedelta(days=1))], "site int, init_date date")
    found = rows_of_keys(rows, keys, ["site", "init_date"], pushed="init_date", broadcast_max=1, wide=True)
    assert found.count() == 4 and "Exchange" not in plan_text(found)
