"""Feeds that land as text. All deliveries and documents here are made up."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from ensemble_engine.plans import jobs
from ensemble_engine.schemas import INDEX_ARCHIVE_SCHEMA
from ensemble_engine.sources.archives import read_archive
from ensemble_engine.sources.headered_text import text_lines
from ensemble_engine.sources.index_feed import feed_of_lines, read_index_feed
from ensemble_engine.streaming.text_feeds import (
    DOCUMENT_SCHEMA,
    archive_csv_deliveries,
    archive_snapshot_stream,
    archive_snapshots,
    json_document_stream,
)


def streamed(stream, name, folder):
    query = (stream.writeStream.format("memory").queryName(name).trigger(availableNow=True)
             .option("checkpointLocation", folder).start())
    query.awaitTermination()
    return stream.sparkSession.table(name).collect()


def streams_of(spark, *rows):
    return spark.createDataFrame(list(rows), "stream bigint, series_code string, model string")


def write_files(folder, **texts):
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in texts.items():
        (folder / f"{name}.csv").write_text(text)


def test_csv_columns_are_found_by_name(spark, tmp_path):
    write_files(
        tmp_path / "landing" / "stream=-4",
        a='lead, "x,y_index" , loaded_at,time ,valid_time\n1,2.5,2024-01-01 06:00:00.25,2024-01-01,2024-01-02\n',
        b="time,valid_time,lead,loaded_at,x_index\n2024-01-02,2024-01-02,0,2024-01-02 06:00:00,\n\n",
        c='\ufeffmember,unit, note , time,valid_time,lead,loaded_at,x_index\r\n'
          'e1,m,"a, ""b""",2024-01-03,2024-01-04,1,2024-01-03 06:00:00,-1\r\n')
    got = feed_of_lines(text_lines(spark.read, str(tmp_path / "landing")), streams_of(spark, (-4, " X ", "ens"))).collect()
    assert [tuple(r)[:8] for r in sorted(got, key=lambda r: r.time)] == [
        (" X ", "ens", date(2024, 1, 1), date(2024, 1, 2), 1, None, 2.5, datetime(2024, 1, 1, 6, 0, 0, 250000)),
        (" X ", "ens", date(2024, 1, 2), date(2024, 1, 2), 0, None, None, datetime(2024, 1, 2, 6)),
        (" X ", "ens", date(2024, 1, 3), date(2024, 1, 4), 1, "e1", -1.0, datetime(2024, 1, 3, 6))]


@pytest.mark.parametrize(("header", "folder", "message"), [
    ("time,lead,loaded_at,x_index", "stream=1", "no header with the columns"),
    ("time,valid_time,lead,loaded_at,x", "stream=1", "no column with the index values"),
    ("time,valid_time,lead,loaded_at,x_index", "stream=2", "no listed stream"),
    ("time,valid_time,lead,loaded_at,x_index", "other", "no listed stream")])
def test_files_that_cannot_be_placed_stop_the_read(spark, tmp_path, header, folder, message):
    write_files(tmp_path / folder, a=f"{header}\n2024-01-01,2024-01-02,1,2024-01-01 06:00:00,1\n")
    with pytest.raises(Exception, match=message):
        feed_of_lines(text_lines(spark.read, str(tmp_path)), streams_of(spark, (1, "x", "m"))).collect()


def test_quoted_lines_are_parsed_once_whatever_is_filtered(spark, tmp_path):
    note = "a, " * 600
    write_files(tmp_path / "stream=1", a="member,time,valid_time,lead,x_index,note\n" + "".join(
        f'"e1",2024-01-01,2024-01-0{1 + k},{k}, NaN ,"{note * (k % 2)}"\n' for k in range(4)))
    rows = feed_of_lines(text_lines(spark.read, str(tmp_path)), streams_of(spark, (1, "x", "m")))
    rows = rows.where("time IS NOT NULL AND valid_time IS NOT NULL AND lead BETWEEN 1 AND 2")
    assert sorted((r.member, r.lead, r.index_value) for r in rows.collect()) == [("e1", 1, None), ("e1", 2, None)]
    # One parser for short lines and one for long ones.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_csv(") == 2


def test_lines_are_typed_by_compiled_code(spark, tmp_path):
    write_files(tmp_path / "stream=1", a="time,valid_time,lead,x_index,loaded_at\n2024-01-01, NA ,1, 2.5 ,2024-01-01 06:00:00\n")
    rows = feed_of_lines(text_lines(spark.read, str(tmp_path)), streams_of(spark, (1, "x", "m")))
    assert [(r.time, r.valid_time, r.lead, r.index_value) for r in rows.collect()] == [(date(2024, 1, 1), None, 1, 2.5)]
    # Where things are in a file is found once for the file. Functions over all cells of a line are not compiled.
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan and "array_position" not in plan


def test_a_feed_of_one_series_needs_no_landing_time(spark, tmp_path):
    """The plain layout of one index: no series, model or landing time, and columns that nobody asked for."""
    lines = [f"2024-01-{run:02d},e{m},x,2024-01-{run + lead:02d},{lead},{run + m + lead / 8}"
             for run in (1, 2) for lead in range(9) for m in range(3)]
    write_files(tmp_path / "feed", a="\n".join(["time, member,unit ,valid_time,lead,ao_index", *lines]))
    feed = read_index_feed(spark, str(tmp_path / "feed"), "csv", series_code="ao", model="ens")
    jobs.archive_index_runs(spark, feed, str(tmp_path / "archive"))
    got = read_archive(spark, str(tmp_path / "archive"), INDEX_ARCHIVE_SCHEMA).orderBy("lead_time_days").collect()
    assert [tuple(r) for r in got] == [
        ("ao", "ens", date(2024, 1, 2), date(2024, 1, 2 + k), k, 2 + k / 8, 4 + k / 8, 3 + k / 8, 1.0) for k in range(1, 8)]


def snapshot(runs, value):
    """All runs so far with leads 0 to 8, two members each."""
    return "\n".join(["time,valid_time,lead,member, x_index ", *(
        f"2024-01-{r:02d},2024-01-{r + lead:02d},{lead},e{m},{value + m}" for r in runs for lead in range(9) for m in (0, 2))])


def test_snapshots_are_archived_once_as_a_stream_and_in_one_batch(spark, tmp_path):
    streams, landing = streams_of(spark, (1, "x", "m"), (2, "y", "m")), tmp_path / "landing"
    places = {n: str(tmp_path / n) for n in ("archive", "checkpoint", "batch")}
    for day, runs in enumerate([(1,), (1, 2), (1, 2, 3), (2, 3, 4)]):
        for stream in (1, 2):
            write_files(landing / f"stream={stream}", **{f"day{day}": snapshot(runs, 10 * day)})
            os.utime(landing / f"stream={stream}" / f"day{day}.csv", (1_000_000 + day, 1_000_000 + day))
        if day != 1:  # two files of a stream land before the second call
            archive_snapshot_stream(spark, str(landing), streams, places["archive"], places["checkpoint"])
    got = read_archive(spark, places["archive"], INDEX_ARCHIVE_SCHEMA)
    assert {(r.series_code, r.init_date.day, r.ensemble_mean) for r in got.collect()} == {
        (s, run, 10 * (run - 1) + 1) for s in "xy" for run in (1, 2, 3, 4)}
    assert got.count() == 2 * 4 * 7
    written = archive_snapshots(feed_of_lines(text_lines(spark.read, str(landing)), streams), places["batch"])
    assert written.count() == 8
    assert sorted(map(tuple, read_archive(spark, places["batch"], INDEX_ARCHIVE_SCHEMA).collect())) == sorted(map(tuple, got.collect()))


def test_deliveries_in_text_are_archived_as_they_land(spark, tmp_path):
    streams, places = streams_of(spark, (1, "x", "m")), [str(tmp_path / n) for n in ("archive", "state", "checkpoint")]
    head = "note,member,loaded_at,time,valid_time,lead,x_index\n"
    first = "".join(f"n,e{m},2024-01-01 06:00:00,2024-01-01,2024-01-0{1 + k},{k},{m}\n" for k in (1, 2) for m in (1, 3))
    write_files(tmp_path / "landing" / "stream=1", a=head + first)
    archive_csv_deliveries(spark, str(tmp_path / "landing"), streams, *places, input_complete=False)
    write_files(tmp_path / "landing" / "stream=1", b=head + first.replace("01 06:", "02 06:").replace(",3\n", ",9\n"))
    archive_csv_deliveries(spark, str(tmp_path / "landing"), streams, *places)
    got = read_archive(spark, places[0], INDEX_ARCHIVE_SCHEMA).collect()
    assert sorted((r.lead_time_days, r.interval_low, r.interval_high) for r in got) == [(1, 1.0, 3.0), (2, 1.0, 3.0)]


def test_broken_documents_have_no_hours(spark, tmp_path):
    whole = '{"hourly": {"time": ["2024-01-01T00:00"], "temperature_2m": [1.5]}}'
    rows = [(i, 1, "ens", date(2024, 1, 1), datetime(2024, 1, 1, 6), 52.0, 4.0, None, text)
            for i, text in enumerate([whole, whole[:10], whole[:-1], None])]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "landing"))
    got = streamed(json_document_stream(spark, str(tmp_path / "landing")), "documents", str(tmp_path / "c"))
    assert {r.payload_id: r.hourly for r in got} == {
        0: {"time": ["2024-01-01T00:00"], "temperature_2m": ["1.5"]}, 1: None, 2: None, 3: None}
