from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from ensemble_engine.plans import index, jobs
from ensemble_engine.schemas import INDEX_ARCHIVE_SCHEMA, INDEX_FEED_SCHEMA, STATION_ARCHIVES
from ensemble_engine.sources.archives import read_archive
from ensemble_engine.streaming.index_stream import archive_decided_runs, archive_index_stream, land_feed_batch
from ensemble_engine.streaming.station_stream import archive_station_stream, land_member_hours_stream, read_landed_member_hours

from .payload_builders import grid_hourly, payload, payload_frame

D0 = date(2024, 1, 1)


def land(spark, df, folder, name, age):
    """Write one landing file and give it a modification time that follows `age`."""
    tmp = f"{folder}-tmp-{name}"
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.link(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))
    os.utime(os.path.join(folder, f"{name}.parquet"), (1_000_000 + age, 1_000_000 + age))


def feed_rows(run, loaded, value, members):
    return [("z500", "ens_a", run, run + timedelta(days=l), l, m, value, loaded)
            for l in range(1, 8) for m in members]


def test_index_stream_equals_batch_across_split_deliveries_and_restarts(spark, scratch):
    t = datetime(2024, 1, 1, 6)
    chunks = [
        feed_rows(D0, t, 1.0, ["e00", "e01"]),
        feed_rows(D0, t, 3.0, ["e02"]),  # the rest of the same first delivery
        feed_rows(D0 + timedelta(days=1), t + timedelta(days=1), 2.0, ["e00", "e01"]),
        feed_rows(D0, t + timedelta(days=2), 9.0, ["e00"]),  # a later correction
        feed_rows(D0 + timedelta(days=2), t + timedelta(days=2, hours=1), 5.0, ["e00", "e03"]),
    ]
    landing, archive = f"{scratch}/landing", f"{scratch}/archive"
    for i, rows in enumerate(chunks[:2]):
        land(spark, spark.createDataFrame(rows, INDEX_FEED_SCHEMA), landing, f"f{i}", i)
    archive_index_stream(spark, landing, archive, f"{scratch}/state", f"{scratch}/ckpt", 1,
                         input_complete=False)
    for i, rows in enumerate(chunks[2:], start=2):
        land(spark, spark.createDataFrame(rows, INDEX_FEED_SCHEMA), landing, f"f{i}", i)
    archive_index_stream(spark, landing, archive, f"{scratch}/state", f"{scratch}/ckpt", 1)
    got = sorted(map(tuple, read_archive(spark, archive, INDEX_ARCHIVE_SCHEMA).collect()))
    whole = spark.createDataFrame([r for c in chunks for r in c], INDEX_FEED_SCHEMA)
    want = sorted(map(tuple, index.index_history(whole).collect()))
    assert got == want and len(got) == 21
    # Running again over the same files adds nothing.
    archive_index_stream(spark, landing, archive, f"{scratch}/state", f"{scratch}/ckpt", 1)
    assert read_archive(spark, archive, INDEX_ARCHIVE_SCHEMA).count() == 21


def test_station_stream_equals_batch_job(spark, scratch):
    rows = [
        payload(1, grid_hourly(D0), received_at=datetime(2024, 1, 1, 8)),
        payload(2, grid_hourly(D0 + timedelta(days=1)), init_date=D0 + timedelta(days=1),
                received_at=datetime(2024, 1, 2, 8)),
        payload(3, grid_hourly(D0, days=2), received_at=datetime(2024, 1, 2, 9)),
        payload(4, {"temperature_2m": ["1"]}, received_at=datetime(2024, 1, 2, 10)),
    ]
    landing = f"{scratch}/landing"
    for i, r in enumerate(rows):
        land(spark, payload_frame(spark, [r]), landing, f"p{i}", i)
    stream_paths = {n: f"{scratch}/stream_{n}" for n in STATION_ARCHIVES}
    archive_station_stream(spark, landing, stream_paths, f"{scratch}/state", f"{scratch}/ckpt", 1)
    batch_paths = {n: f"{scratch}/batch_{n}" for n in STATION_ARCHIVES}
    jobs.archive_station_runs(spark, payload_frame(spark, rows), batch_paths)
    for name, schema in STATION_ARCHIVES.items():
        got = sorted(map(tuple, read_archive(spark, stream_paths[name], schema).collect()))
        want = sorted(map(tuple, read_archive(spark, batch_paths[name], schema).collect()))
        assert got == want and len(got) == 14


def test_member_hours_stream_lands_each_payload_once(spark, scratch):
    rows = [payload(i, grid_hourly(D0, days=1), received_at=datetime(2024, 1, 1, i)) for i in range(1, 4)]
    landing = f"{scratch}/landing"
    for i, r in enumerate(rows[:2]):
        land(spark, payload_frame(spark, [r]), landing, f"p{i}", i)
    land_member_hours_stream(spark, landing, f"{scratch}/state", f"{scratch}/ckpt", 1)
    land(spark, payload_frame(spark, [rows[2]]), landing, "p2", 2)
    land_member_hours_stream(spark, landing, f"{scratch}/state", f"{scratch}/ckpt", 1)
    hours = read_landed_member_hours(spark, f"{scratch}/state")
    assert hours.count() == 3 * 24 * 3
    assert hours.select("payload_id").distinct().count() == 3


def spoil(folder):
    """Overwrite all data files in a folder, so that reading one of them fails."""
    for place, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                with open(os.path.join(place, name), "wb") as f:
                    f.write(b"not a table")


def test_a_batch_reads_no_state_of_long_settled_ones(spark, scratch):
    landing, state, archive = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/archive"
    for day in range(6):
        run, loaded = D0 + timedelta(days=day), datetime(2024, 1, 1 + day, 6)
        rows = feed_rows(run, loaded, float(day), ["e00", "e01"])
        if day == 5:  # a correction of a run that has long been archived
            rows += feed_rows(D0, loaded, 99.0, ["e00"])
        land(spark, spark.createDataFrame(rows, INDEX_FEED_SCHEMA), landing, f"f{day}", day)
        archive_index_stream(spark, landing, archive, state, f"{scratch}/ckpt", 1, input_complete=day == 5)
        for kind in ("landed", "waiting"):  # all but the last batch, whose run isn't decided yet
            for old in range(day):
                spoil(f"{state}/{kind}/batch_id={old}")
    got = read_archive(spark, archive, INDEX_ARCHIVE_SCHEMA).collect()
    assert sorted((r.init_date, r.ensemble_mean) for r in got if r.lead_time_days == 1) == [
        (D0 + timedelta(days=d), float(d)) for d in range(6)]
    assert len(got) == 6 * 7


def test_a_replayed_batch_adds_nothing(spark, scratch):
    state, archive = f"{scratch}/state", f"{scratch}/archive"
    batches = [feed_rows(D0 + timedelta(days=d), datetime(2024, 1, 1 + d), float(d), ["e00", "e01"]) for d in range(3)]
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, INDEX_FEED_SCHEMA)
        land_feed_batch(spark, batch, state, archive, number)
        if number == 1:  # it stopped before it wrote down what it still waits for
            os.rename(f"{state}/waiting/batch_id=1", f"{scratch}/lost")
        land_feed_batch(spark, batch, state, archive, number)
    archive_decided_runs(spark, state, archive)
    archive_decided_runs(spark, state, archive)
    got = read_archive(spark, archive, INDEX_ARCHIVE_SCHEMA).collect()
    assert len(got) == len(set(got)) == 3 * 7
