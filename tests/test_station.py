from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ensemble_engine.plans import station
from ensemble_engine.sources.payloads import payload_quarantine, spread_payloads, unpack_member_hours

from .payload_builders import grid_hourly, payload, payload_frame


def circ(a, b):
    d = (a - b) % 360
    return min(d, 360 - d)


@pytest.fixture(scope="module")
def grid(spark):
    return payload_frame(spark, [payload(1, grid_hourly(date(2024, 1, 1)))])


def lead(df, n):
    rows = df.where(f"lead_time_days = {n}").collect()
    assert len(rows) == 1
    return rows[0]


def test_grid_products_have_seven_rows(grid):
    for product in (station.temperature_outlook, station.wind_speed_outlook, station.wind_direction_outlook):
        rows = product(grid).collect()
        assert sorted(r.lead_time_days for r in rows) == list(range(1, 8))


def test_grid_temperature_lead_one(grid):
    r = lead(station.temperature_outlook(grid), 1)
    expected = {
        "morning_mean": (15.25, 17.25, 16.25, 1),
        "afternoon_mean": (18.25, 20.25, 19.25, 1),
        "evening_mean": (21.25, 23.25, 22.25, 1),
        "daily_max": (40, 42, 41, 1),
    }
    for seg, values in expected.items():
        got = tuple(r[f"{seg}_{s}"] for s in ("low", "high", "mean", "var"))
        assert got == pytest.approx(values)


def test_grid_wind_speed_and_gusts_lead_one(grid):
    r = lead(station.wind_speed_outlook(grid), 1)
    expected = {"morning_max": (7.75, 9.75, 8.75, 1), "afternoon_max": (9.25, 11.25, 10.25, 1),
                "evening_max": (10.75, 12.75, 11.75, 1)}
    for seg, values in expected.items():
        assert tuple(r[f"{seg}_{s}"] for s in ("low", "high", "mean", "var")) == pytest.approx(values)
    assert (r.morning_gust_mean, r.afternoon_gust_mean, r.evening_gust_mean) == pytest.approx((16.5, 19.5, 22.5))


def test_grid_direction_lead_one(grid):
    r = lead(station.wind_direction_outlook(grid), 1)
    for part in ("morning", "afternoon", "evening"):
        assert circ(r[f"{part}_dir_low"], 351.824632) < 1e-5
        assert circ(r[f"{part}_dir_high"], 8.175368) < 1e-5
        assert circ(r[f"{part}_dir_mean"], 0) < 1e-5
        assert r[f"{part}_dir_var"] == pytest.approx(0.010128, abs=1e-6)


def test_session_time_zone_does_not_move_hours(spark, grid):
    before = lead(station.temperature_outlook(grid), 1)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = lead(station.temperature_outlook(grid), 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_members_need_speed_and_direction_keys(spark):
    # Made-up payload: the control is whole, member01 has no gusts, member02 only temperature.
    hourly = {
        "time": ["2024-01-02T06:00", "2024-01-02T07:00"],
        "temperature_2m": ["10.0", "12.0"],
        "wind_speed_10m": ["5.0", "7.0"],
        "wind_direction_10m": ["350", "10"],
        "wind_gusts_10m": ["9.0", "11.0"],
        "temperature_2m_member01": ["13.0", None],
        "wind_speed_10m_member01": ["6.0", "9.0"],
        "wind_direction_10m_member01": ["80", "100"],
        "temperature_2m_member02": ["99.0", "99.0"],
    }
    rows = unpack_member_hours(payload_frame(spark, [payload(7, hourly)])).collect()
    assert len(rows) == 4
    assert {r.member for r in rows} == {"", "_member01"}
    m1 = [r for r in rows if r.member == "_member01"]
    assert all(r.wind_gust is None for r in m1)
    assert sorted((r.temperature is None) for r in m1) == [False, True]
    assert {r.hour for r in rows} == {6, 7} and {r.lead_time_days for r in rows} == {1}


def test_quarantine_reasons_in_order(spark):
    ok = {"time": ["2024-01-01T06:00"], "temperature_2m": ["1"], "wind_speed_10m": ["1"],
          "wind_direction_10m": ["1"]}
    rows = [
        payload(1, {"temperature_2m": ["1"]}),
        payload(2, {**ok, "time": ["2024-01-01 06:00"]}),
        payload(3, {**ok, "time": [None]}),
        payload(4, {**ok, "wind_speed_10m": ["1", "2"]}),
        payload(5, {"time": ["2024-01-01T06:00"], "temperature_2m": ["1"], "wind_speed_10m": ["1"]}),
        payload(6, {**ok, "temperature_2m": ["not a number"]}),
        payload(7, ok),
    ]
    got = {r.payload_id: r.reason for r in payload_quarantine(payload_frame(spark, rows)).collect()}
    assert got == {1: "no_time", 2: "bad_time", 3: "bad_time", 4: "length_mismatch", 5: "no_members"}


def test_run_uses_earliest_valid_payload(spark):
    late = payload(2, grid_hourly(date(2024, 1, 1)), received_at=datetime(2024, 1, 1, 9))
    hot = grid_hourly(date(2024, 1, 1))
    hot["temperature_2m"] = [t if t is None else str(float(t) + 100) for t in hot["temperature_2m"]]
    first = payload(3, hot, received_at=datetime(2024, 1, 1, 8))
    tie = payload(1, grid_hourly(date(2024, 1, 1)), received_at=datetime(2024, 1, 1, 8))
    broken = payload(0, {"temperature_2m": ["1"]}, received_at=datetime(2024, 1, 1, 7))
    df = payload_frame(spark, [late, first, tie, broken])
    assert {r.payload_id for r in station.run_member_daily(df).collect()} == {1}
    r = lead(station.temperature_outlook(df), 1)
    assert r.morning_mean_low == pytest.approx(15.25)


def test_day_without_morning_is_dropped_and_missing_evening_is_null(spark):
    hourly = grid_hourly(date(2024, 1, 1), days=3)
    keep = [i for i, t in enumerate(hourly["time"])
            if not (t.startswith("2024-01-02") and 6 <= int(t[11:13]) < 12)
            and not (t.startswith("2024-01-03") and int(t[11:13]) >= 18)]
    trimmed = {k: [v[i] for i in keep] for k, v in hourly.items()}
    rows = station.temperature_outlook(payload_frame(spark, [payload(1, trimmed)])).collect()
    assert [r.lead_time_days for r in rows] == [2]
    assert rows[0].evening_mean_low is None and rows[0].morning_mean_low is not None


def test_night_hours_count_only_towards_the_daily_maximum(spark):
    rows = station.member_daily_temperature(payload_frame(spark, [payload(1, grid_hourly(date(2024, 1, 1), days=2))]))
    r = rows.where("member = '' AND lead_time_days = 1").first()
    assert r.daily_max == 40
    assert r.morning_mean == pytest.approx(15.25)


def test_member_matrix_puts_members_side_by_side(spark, grid):
    daily = station.run_member_daily(grid)
    matrix = station.member_matrix(daily, "daily_max")
    assert matrix.columns[-3:] == ["control", "member01", "member02"]
    r = matrix.where("lead_time_days = 1").first()
    assert (r.control, r.member01, r.member02) == (40, 41, 42)


def test_raw_json_payloads_are_read_with_their_own_member_sets(spark, scratch):
    import json
    import os

    from ensemble_engine.sources.payloads import read_payload_json

    # Made-up forecast responses, landed one per file under site/model/run folders.
    full = grid_hourly(date(2024, 1, 1), days=2)
    numeric = {k: (v if k == "time" else [None if x is None else float(x) for x in v]) for k, v in full.items()}
    two_members = {k: v for k, v in numeric.items() if not k.endswith("_member02")}
    for site, hourly in ((1, numeric), (2, two_members)):
        folder = f"{scratch}/json/site_id={site}/model=ens_test/init_date=2024-01-01"
        os.makedirs(folder)
        with open(f"{folder}/payload.json", "w") as fh:
            json.dump({"latitude": 52.3, "longitude": 4.8, "elevation": None, "hourly": hourly}, fh)
    payloads = read_payload_json(spark, f"{scratch}/json")
    assert payloads.count() == 2
    hours = station.station_member_hours(payloads)
    members = {
        (r.site_id, r.n) for r in hours.groupBy("site_id").agg(F.countDistinct("member").alias("n")).collect()
    }
    assert members == {(1, 3), (2, 2)}
    first = hours.where((F.col("site_id") == 1) & (F.col("member") == "") & (F.col("hour") == 7)).collect()
    assert [r.temperature for r in first] == [10 + 0 + 0 + 7 / 2, 10 + 1 + 0 + 7 / 2]
    assert payloads.select("payload_id").distinct().count() == 2


def test_an_earliest_payload_without_hours_is_still_the_choice(spark):
    # A valid payload with an empty time axis arrives first: its run gives no rows.
    empty = payload(1, {k: [] for k in grid_hourly(date(2024, 1, 1), days=1)},
                    received_at=datetime(2024, 1, 1, 6))
    later = payload(2, grid_hourly(date(2024, 1, 1)), received_at=datetime(2024, 1, 1, 7))
    df = payload_frame(spark, [later, empty])
    assert station.run_member_daily(df).count() == 0
    assert station.temperature_outlook(df).count() == 0
    assert station.member_daily_temperature(df).count() == 0


def test_json_lines_payloads_get_distinct_stable_ids(spark, scratch):
    import json
    import os

    from ensemble_engine.sources.payloads import read_payload_json

    # Made-up responses, two per file, one per line.
    folder = f"{scratch}/jsonl/site_id=7/model=ens_test/init_date=2024-01-01"
    os.makedirs(folder)
    first = grid_hourly(date(2024, 1, 1), days=1)
    second = grid_hourly(date(2024, 1, 1), days=1, members=2)
    with open(f"{folder}/payloads.json", "w") as fh:
        for hourly in (first, second):
            fh.write(json.dumps({"latitude": 1.0, "longitude": 2.0, "hourly": hourly}) + "\n")
    payloads = read_payload_json(spark, f"{scratch}/jsonl", multi_line=False)
    ids = sorted(r.payload_id for r in payloads.collect())
    assert len(set(ids)) == 2
    assert ids == sorted(r.payload_id for r in read_payload_json(spark, f"{scratch}/jsonl", False).collect())
    members = station.station_member_hours(payloads).groupBy("payload_id").count().collect()
    assert sorted(r["count"] for r in members) == [2 * 24, 3 * 24]


def test_spread_payloads_give_the_same_outlook(spark):
    days = [date(2024, 1, d) for d in range(1, 5)]
    few = payload_frame(spark, [payload(i, grid_hourly(d), init_date=d) for i, d in enumerate(days)]).coalesce(1)
    spread = spread_payloads(few, 3)
    assert spread.select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(map(tuple, station.wind_speed_outlook(spread).collect())) == sorted(
        map(tuple, station.wind_speed_outlook(few).collect()))
