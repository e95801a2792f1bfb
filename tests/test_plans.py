"""Plan checks: products stay in built-in expressions and scans read only what they need.

Plans are taken from `explain`, over the landed sf0.001 tables.
"""

from __future__ import annotations

import contextlib
import io
import os
import re
from datetime import date

import pytest

from ensemble_engine.plans import index, station
from ensemble_engine.sources.payloads import member_series, unpack_member_hours

from .payload_builders import grid_hourly, payload, payload_frame

PYTHON_NODES = ("EvalPython", "ArrowEvalPython", "BatchEvalPython", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


PRODUCTS = {
    "index_outlook": index.index_outlook_from_tables,
    "index_history": index.index_history_from_tables,
    "index_delivery_audit": index.index_delivery_audit_from_tables,
    "temperature_outlook": station.temperature_outlook_from_tables,
    "wind_speed_outlook": station.wind_speed_outlook_from_tables,
    "wind_direction_outlook": station.wind_direction_outlook_from_tables,
    "member_daily_direction": station.member_daily_direction_from_tables,
}


@pytest.mark.parametrize("name", sorted(PRODUCTS))
def test_products_run_no_python(spark, tables, name):
    text = plan_text(PRODUCTS[name](spark, tables))
    assert not [n for n in PYTHON_NODES if n in text]


def test_index_history_pushes_the_lead_window_and_prunes_members(spark, tables):
    text = plan_text(index.index_history_from_tables(spark, tables))
    scans = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(lead,1)" in s and "LessThanOrEqual(lead,7)" in s for s in scans)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("member" not in s for s in schemas)


def test_index_outlook_reads_only_the_newest_run_dates(spark, tables):
    text = plan_text(index.index_outlook_from_tables(spark, tables))
    assert "GreaterThanOrEqual(time," in text and "LessThanOrEqual(time," in text


def test_a_station_outlook_computes_only_its_own_variable(spark, tables):
    text = plan_text(station.temperature_outlook_from_tables(spark, tables))
    aggregates = [line for line in text.splitlines() if line.startswith(("Functions", "Aggregate Attributes"))]
    assert aggregates and all("wind" not in line for line in aggregates)
    assert "ExistingRDD" not in text  # nothing was written and read back on the way


def test_station_products_read_no_site_position(spark, tables):
    payloads = spark.read.parquet(os.path.join(tables, "station_payloads.parquet"))
    text = plan_text(unpack_member_hours(station.prepared_payloads(payloads)))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("latitude" not in s and "elevation" not in s for s in schemas)


@pytest.mark.parametrize("name", ["temperature_outlook", "wind_speed_outlook", "wind_direction_outlook"])
def test_station_outlooks_read_payloads_once_and_never_shuffle_them(spark, tables, name):
    text = plan_text(PRODUCTS[name](spark, tables))
    assert sum(line.startswith("ReadSchema") for line in text.splitlines()) == 1
    details = text.split("\n\n")
    shuffled = [part for part in details if re.match(r"\(\d+\) Exchange", part.strip())]
    assert shuffled and all("hourly" not in part for part in shuffled)


def test_stored_series_are_read_for_one_product_only(spark, scratch):
    payloads = payload_frame(spark, [payload(1, grid_hourly(date(2024, 1, 1)))])
    member_series(station.prepared_payloads(payloads)).write.parquet(f"{scratch}/series")
    series = spark.read.parquet(f"{scratch}/series")
    rows = station.product_rows(station.spreads_of_series(series, ["temperature"]), "temperature")
    (schema,) = [line for line in plan_text(rows).splitlines() if line.startswith("ReadSchema")]
    assert "temperature" in schema and "wind" not in schema
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, station.temperature_outlook(payloads).collect()))
