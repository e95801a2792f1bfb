from __future__ import annotations

import glob
import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ensemble_engine.plans import jobs
from ensemble_engine.plans.index import index_history
from ensemble_engine.schemas import (
    INDEX_ARCHIVE_SCHEMA,
    INDEX_FEED_SCHEMA,
    STATION_ARCHIVES,
    WIND_SPEED_ARCHIVE_SCHEMA,
)
from ensemble_engine.sources.archives import LayoutError, append_once, read_archive, write_archive

from .payload_builders import grid_hourly, payload, payload_frame

D0 = date(2024, 1, 1)


def feed_rows(run, value, loaded=datetime(2024, 1, 1, 6), leads=range(1, 8)):
    return [("z500", "ens_a", run, run + timedelta(days=l), l, f"e{m:02d}", value + m, loaded)
            for l in leads for m in range(3)]


def test_append_once_creates_skips_and_is_idempotent(spark, scratch):
    path = f"{scratch}/index_archive"
    feed = spark.createDataFrame(feed_rows(D0, 1.0), INDEX_FEED_SCHEMA)
    written = jobs.archive_index_runs(spark, feed, path).collect()
    assert [(r.init_date, r.rows_written) for r in written] == [(D0, 7)]
    # A corrected, fuller redelivery of the archived run adds nothing: first write wins.
    again = spark.createDataFrame(feed_rows(D0, 50.0, leads=range(0, 10)), INDEX_FEED_SCHEMA)
    assert jobs.archive_index_runs(spark, again, path).count() == 0
    archive = read_archive(spark, path, INDEX_ARCHIVE_SCHEMA)
    assert archive.count() == 7 and archive.agg(F.max("ensemble_mean")).first()[0] == 2.0
    nxt = spark.createDataFrame(feed_rows(D0 + timedelta(days=1), 1.0), INDEX_FEED_SCHEMA)
    assert jobs.archive_index_runs(spark, nxt, path).count() == 1
    assert jobs.archive_index_runs(spark, nxt, path).count() == 0
    assert read_archive(spark, path, INDEX_ARCHIVE_SCHEMA).count() == 14


def test_empty_result_writes_nothing(spark, scratch):
    path = f"{scratch}/never"
    feed = spark.createDataFrame(feed_rows(D0, 1.0, leads=[0]), INDEX_FEED_SCHEMA)
    assert jobs.archive_index_runs(spark, feed, path).count() == 0
    assert not os.path.exists(path)


def test_rows_with_another_layout_are_rejected(spark, scratch):
    bad = spark.createDataFrame([(1, "x")], "a int, b string")
    with pytest.raises(LayoutError):
        append_once(spark, bad, f"{scratch}/a", ["a"], INDEX_ARCHIVE_SCHEMA)


def test_station_job_writes_gust_columns_even_without_gusts(spark, scratch):
    hourly = grid_hourly(D0)
    no_gust = {k: v for k, v in hourly.items() if not k.startswith("wind_gusts")}
    paths = {name: f"{scratch}/{name}" for name in STATION_ARCHIVES}
    written = jobs.archive_station_runs(spark, payload_frame(spark, [payload(1, no_gust)]), paths)
    assert sorted((r.archive, r.rows_written) for r in written.collect()) == [
        ("temperature", 7), ("wind_direction", 7), ("wind_speed", 7)]
    speed = read_archive(spark, paths["wind_speed"], WIND_SPEED_ARCHIVE_SCHEMA)
    assert len(speed.columns) == 20
    assert speed.where("morning_gust_mean IS NOT NULL").count() == 0
    again = jobs.archive_station_runs(spark, payload_frame(spark, [payload(1, no_gust)]), paths)
    assert again.count() == 0


def test_archives_out_of_step_catch_up_on_their_own(spark, scratch):
    paths = {name: f"{scratch}/{name}" for name in STATION_ARCHIVES}
    df = payload_frame(spark, [payload(1, grid_hourly(D0))])
    jobs.archive_station_runs(spark, df, {"temperature": paths["temperature"]})
    written = jobs.archive_station_runs(spark, df, paths).collect()
    assert sorted(r.archive for r in written) == ["wind_direction", "wind_speed"]


def test_csv_export_round_trip_and_header_check(spark, scratch):
    feed = spark.createDataFrame(feed_rows(D0, 0.0005), INDEX_FEED_SCHEMA)
    archive = index_history(feed)
    back = jobs.publish_index_archive_csv(spark, archive, f"{scratch}/csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, archive.collect()))
    lines = open(sorted(glob.glob(f"{scratch}/csv/part-*.csv"))[0]).read().splitlines()
    assert lines[0] == ",".join(f.name for f in INDEX_ARCHIVE_SCHEMA.fields)
    wrong = f"{scratch}/wrong"
    archive.select("model", "series_code", *archive.columns[2:]).write.option("header", True).csv(wrong)
    with pytest.raises(Exception):
        read_archive(spark, wrong, INDEX_ARCHIVE_SCHEMA, "csv").collect()


def test_compaction_keeps_distinct_rows(spark, scratch):
    src = f"{scratch}/src"
    rows = [("s", "m", D0, D0 + timedelta(days=1), 1, 1.0, 2.0, 1.5, None)] * 2 + [
        ("s", "m", D0, D0 + timedelta(days=1), 1, 1.0, 2.0, 1.6, None)]
    write_archive(spark.createDataFrame(rows, INDEX_ARCHIVE_SCHEMA), src, INDEX_ARCHIVE_SCHEMA)
    out = jobs.compact_archive(spark, src, INDEX_ARCHIVE_SCHEMA)
    assert out.count() == 2
    assert read_archive(spark, src, INDEX_ARCHIVE_SCHEMA).count() == 2
    kept = glob.glob(f"{src}.before-compaction-*")
    assert len(kept) == 1 and read_archive(spark, kept[0], INDEX_ARCHIVE_SCHEMA).count() == 3


def test_land_member_hours_once(spark, scratch):
    path = f"{scratch}/hours"
    df = payload_frame(spark, [payload(1, grid_hourly(D0, days=2))])
    assert jobs.land_member_hours(spark, df, path) == 1
    assert jobs.land_member_hours(spark, df, path) == 0
    assert jobs.read_member_hours(spark, path).count() == 2 * 24 * 3
    # A second run date lands beside the first; a payload without a time axis is set aside.
    more = payload_frame(spark, [
        payload(2, grid_hourly(D0 + timedelta(days=1), days=1), init_date=D0 + timedelta(days=1)),
        payload(3, {"temperature_2m": ["1.0"]}),
    ])
    assert jobs.land_member_hours(spark, more, path, f"{scratch}/quarantine") == 1
    assert jobs.read_member_hours(spark, path).count() == 3 * 24 * 3
    rejected = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert [(r.payload_id, r.reason) for r in rejected] == [(3, "no_time")]


def test_station_compaction_reports_each_archive(spark, scratch):
    paths = {name: f"{scratch}/{name}" for name in STATION_ARCHIVES}
    df = payload_frame(spark, [payload(1, grid_hourly(D0))])
    jobs.archive_station_runs(spark, df, paths)
    # Append the temperature run's rows once more, as a repeated delivery would.
    temperature = read_archive(spark, paths["temperature"], STATION_ARCHIVES["temperature"])
    write_archive(temperature.checkpoint(eager=True), paths["temperature"],
                  STATION_ARCHIVES["temperature"], mode="append")
    out = {r.archive: (r.rows_before, r.rows_after) for r in jobs.compact_station_archives(spark, paths).collect()}
    assert out == {"temperature": (14, 7), "wind_speed": (7, 7), "wind_direction": (7, 7)}
    assert read_archive(spark, paths["temperature"], STATION_ARCHIVES["temperature"]).count() == 7


def test_archive_scan_rejects_a_wrong_column_set(spark, scratch):
    from ensemble_engine.plans import archive_reports

    paths = {name: f"{scratch}/{name}" for name in STATION_ARCHIVES}
    jobs.archive_station_runs(spark, payload_frame(spark, [payload(1, grid_hourly(D0))]), paths)
    archives = {name: read_archive(spark, p, STATION_ARCHIVES[name]) for name, p in paths.items()}
    counts = {r.archive: (r.rows, r.runs) for r in archive_reports.station_archive_scan(archives).collect()}
    assert counts == {"temperature": (7, 1), "wind_speed": (7, 1), "wind_direction": (7, 1)}
    archives["wind_speed"] = archives["wind_speed"].drop("evening_gust_mean")
    with pytest.raises(LayoutError):
        archive_reports.station_archive_scan(archives)
    archives["wind_speed"] = read_archive(spark, paths["temperature"], STATION_ARCHIVES["temperature"])
    with pytest.raises(LayoutError):
        archive_reports.station_archive_scan(archives)


def test_broken_station_runs_are_recomputed_where_payloads_allow(spark, scratch):
    days = [D0 + timedelta(days=k) for k in range(3)]
    payloads = payload_frame(spark, [payload(i, grid_hourly(d), init_date=d) for i, d in enumerate(days)])
    paths = {name: f"{scratch}/{name}" for name in STATION_ARCHIVES}
    jobs.archive_station_runs(spark, payloads, paths)
    whole = {name: read_archive(spark, path, STATION_ARCHIVES[name]).collect() for name, path in paths.items()}
    broken = {}
    for name, schema in STATION_ARCHIVES.items():
        rows = spark.createDataFrame(whole[name], schema)
        lost = (F.col("init_date") == F.lit(days[0])) & (F.col("lead_time_days") > 3)  # a partial run
        alien = rows.where(F.col("init_date") == F.lit(days[1])).where("lead_time_days < 3").withColumn("site_id", F.lit(9).cast("long"))
        broken[name] = f"{scratch}/broken_{name}"
        write_archive(rows.where(~lost).union(rows.where("lead_time_days = 7")).union(alien), broken[name], schema)
    replaced = jobs.repair_station_archives(spark, payloads, broken).collect()
    assert {(r.archive, r.site_id, r.init_date) for r in replaced} == {(n, 1, days[0]) for n in STATION_ARCHIVES}
    for again in range(2):
        for name, path in broken.items():
            got = read_archive(spark, path, STATION_ARCHIVES[name])
            # The run of the other site has no payload, so it stays partial.
            assert sorted(map(tuple, got.where("site_id = 1").collect())) == sorted(map(tuple, whole[name]))
            assert got.where("site_id = 9").count() == 2
        assert again or jobs.repair_station_archives(spark, payloads, broken).count() == 0
