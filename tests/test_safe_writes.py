"""Archives that stay whole: stopped writes, empty tables, odd texts, many members."""

from __future__ import annotations

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from ensemble_engine.plans import jobs, station
from ensemble_engine.schemas import INDEX_ARCHIVE_SCHEMA, INDEX_RUN, MEMBER_HOURS_SCHEMA
from ensemble_engine.sources.archive_lock import sole_writer
from ensemble_engine.sources.archives import append_once, read_archive, rename_path, write_archive
from ensemble_engine.sources.index_feed import read_index_feed
from ensemble_engine.sources.payloads import payload_quarantine, read_payload_json

from .payload_builders import grid_hourly, payload, payload_frame

D0 = date(2024, 1, 1)


def archive_rows(spark, series: int, days: int = 2, name: str = "z"):
    rows = [(f"{name}{s}", "ens_a", D0 + timedelta(days=d), D0 + timedelta(days=d + lead), lead, 1.0, 2.0, 1.5, 0.1)
            for s in range(series) for d in range(days) for lead in range(1, 8)]
    return spark.createDataFrame(rows, INDEX_ARCHIVE_SCHEMA)


def test_every_run_lands_in_one_file(spark, scratch):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    try:
        append_once(spark, archive_rows(spark, 300), f"{scratch}/a", INDEX_RUN, INDEX_ARCHIVE_SCHEMA)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    stored = spark.read.parquet(f"{scratch}/a").withColumn("file", F.input_file_name())
    files = stored.groupBy(*INDEX_RUN).agg(F.countDistinct("file").alias("n"))
    assert (files.count(), files.where("n > 1").count()) == (600, 0)


def test_payloads_of_one_date_are_unpacked_by_many_tasks(spark, scratch):
    payloads = payload_frame(spark, [payload(i, grid_hourly(D0, days=1), site_id=i) for i in range(200)])
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert jobs.land_member_hours(spark, payloads, f"{scratch}/hours") == 200
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    stored = spark.read.parquet(f"{scratch}/hours").withColumn("file", F.input_file_name())
    assert stored.select("file").distinct().count() > 4
    files = stored.groupBy("payload_id").agg(F.countDistinct("file").alias("n"))
    assert (files.count(), files.where("n > 1").count()) == (200, 0)


def test_a_compaction_stopped_between_its_renames_is_finished_by_the_next_read(spark, scratch):
    path, rows = f"{scratch}/a", archive_rows(spark, 3)
    write_archive(rows.union(rows), path, INDEX_ARCHIVE_SCHEMA)
    write_archive(rows, f"{path}.compacting-1", INDEX_ARCHIVE_SCHEMA)
    rename_path(spark, path, f"{path}.before-compaction-1")
    assert append_once(spark, rows, path, INDEX_RUN, INDEX_ARCHIVE_SCHEMA).count() == 0
    assert read_archive(spark, path, INDEX_ARCHIVE_SCHEMA).count() == rows.count()


def test_competing_appends_leave_one_copy(spark, scratch):
    rows = archive_rows(spark, 3)
    with ThreadPoolExecutor(4) as pool:
        jobs_done = [pool.submit(lambda: append_once(spark, rows, f"{scratch}/a", INDEX_RUN, INDEX_ARCHIVE_SCHEMA).count())
                     for _ in range(4)]
        assert sorted(job.result() for job in jobs_done) == [0, 0, 0, 6]
    stored = read_archive(spark, f"{scratch}/a", INDEX_ARCHIVE_SCHEMA)
    assert Counter(stored.collect()) == Counter(rows.collect())
    assert not [n for n in os.listdir(scratch) if "writing" in n]


def test_a_writer_waits_unless_the_lock_was_left_behind(spark, scratch):
    path, order = f"{scratch}/a", []

    def second():
        with sole_writer(spark, path, look_s=0.1):
            order.append("second")

    with ThreadPoolExecutor(1) as pool:
        with sole_writer(spark, path):
            job = pool.submit(second)
            time.sleep(1)
            order.append("first")
        job.result()
    assert order == ["first", "second"]
    with open(f"{path}.writing", "w"):  # of a writer that died a day ago
        pass
    os.utime(f"{path}.writing", (time.time() - 86_400,) * 2)
    assert append_once(spark, archive_rows(spark, 1), path, INDEX_RUN, INDEX_ARCHIVE_SCHEMA).count() == 2


def test_an_empty_archive_can_be_read_compacted_and_appended_to(spark, scratch):
    path, rows = f"{scratch}/a", archive_rows(spark, 2)
    write_archive(rows.limit(0), path, INDEX_ARCHIVE_SCHEMA)
    assert jobs.compact_archive(spark, path, INDEX_ARCHIVE_SCHEMA).count() == 0
    assert append_once(spark, rows, path, INDEX_RUN, INDEX_ARCHIVE_SCHEMA).count() == 4
    assert read_archive(spark, path, INDEX_ARCHIVE_SCHEMA).count() == rows.count()


def test_landing_only_good_or_only_bad_payloads(spark, scratch):
    good = payload_frame(spark, [payload(1, grid_hourly(D0))])
    bad = payload_frame(spark, [payload(2, {"time": None}), payload(3, None), payload(4, {})])
    assert [r.reason for r in payload_quarantine(bad).collect()] == ["no_time"] * 3
    jobs.set_aside_payloads(spark, good, f"{scratch}/q")
    assert jobs.read_set_aside_payloads(spark, f"{scratch}/q").count() == 0
    assert jobs.land_member_hours(spark, bad, f"{scratch}/hours") == 0
    hours = jobs.read_member_hours(spark, f"{scratch}/hours")
    assert hours.count() == 0 and hours.columns == MEMBER_HOURS_SCHEMA.names


def test_a_broken_json_document_is_no_payload(spark, scratch):
    folder = f"{scratch}/site_id=1/model=m/init_date=2024-01-01"
    spark.createDataFrame([('{"latitude',)], "value string").coalesce(1).write.text(folder)  # cut off on purpose
    rows = read_payload_json(spark, scratch)
    assert {r.reason for r in payload_quarantine(rows).collect()} == {"no_time"}
    zones = []
    for zone in ("UTC", "Asia/Tokyo"):
        before = spark.conf.get("spark.sql.session.timeZone")
        spark.conf.set("spark.sql.session.timeZone", zone)
        zones.append(read_payload_json(spark, scratch).first().received_at)
        spark.conf.set("spark.sql.session.timeZone", before)
    assert zones[0] == zones[1]


def test_csv_keeps_blanks_quotes_and_line_breaks(spark, scratch):
    rows = archive_rows(spark, 1).withColumn("model", F.lit(' a "b",\nc '))
    back = jobs.publish_index_archive_csv(spark, rows, f"{scratch}/csv")
    assert Counter(back.collect()) == Counter(rows.collect())


def test_feed_texts_keep_their_blanks_and_markers(spark, scratch):
    values = [("NA", " m ", "2024-01-01", " 2024-01-02 ", "1", "e00", "NA", "2024-01-01 06:00:00")]
    names = ["series_code", " model ", "time", "valid_time", "lead", "member", "index_value", "loaded_at"]
    spark.createDataFrame(values, names).write.options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{scratch}/feed")
    row = read_index_feed(spark, f"{scratch}/feed", "csv").first()
    assert (row.series_code, row.model, row.valid_time, row.index_value) == ("NA", " m ", date(2024, 1, 2), None)
    assert row.loaded_at == datetime(2024, 1, 1, 6)


def test_member_matrix_takes_any_members(spark):
    members = ["", "_A", "_a", *(f"_member{i:03d}" for i in range(300))]
    rows = [(1, "m", D0, m, D0, 0, float(i)) for i, m in enumerate(members)]
    daily = spark.createDataFrame(rows, "site_id long, model string, init_date date, member string, "
                                        "forecast_date date, lead_time_days int, daily_max double")
    row = station.member_matrix(daily, "daily_max").first()
    assert len(row) == 5 + len(members)
    assert sorted(row[5:]) == [float(i) for i in range(len(members))]
    assert (row["control"], row["A"]) == (0.0, 1.0)


def test_member_matrix_names_are_unique_for_any_suffixes(spark):
    members = ["_A", "_A_2", "_a", "__A", "_model", "_Control", ""]
    rows = [(1, "m", D0, m, D0, 0, float(i)) for i, m in enumerate(members)]
    daily = spark.createDataFrame(rows, "site_id long, model string, init_date date, member string, "
                                        "forecast_date date, lead_time_days int, daily_max double")
    matrix = station.member_matrix(daily, "daily_max", members)
    assert len({c.lower() for c in matrix.columns}) == len(matrix.columns)
    assert [matrix.first()[c] for c in matrix.columns[5:]] == [float(i) for i in range(len(members))]
