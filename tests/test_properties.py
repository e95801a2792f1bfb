"""Properties the products keep: input order, partitioning, site grouping and zone."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from ensemble_engine.plans import index, station
from ensemble_engine.schemas import INDEX_FEED_SCHEMA
from ensemble_engine.sources.payloads import unpack_member_hours

from .payload_builders import grid_hourly, payload, payload_frame


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_index_outlook_ignores_row_order_and_partitioning(spark):
    rng = random.Random(7)
    t0 = datetime(2024, 1, 1, 6)
    rows = []
    for series in ("z500_000001", "z500_000002"):
        for run in (date(2024, 1, 1), date(2024, 1, 2)):
            for lead in range(0, 9):
                for m in range(5):
                    rows.append((series, "ens_a", run, run + timedelta(days=lead), lead,
                                 f"e{m:02d}", rng.uniform(-3, 3), t0 + timedelta(days=(run - date(2024, 1, 1)).days)))
    base = rows_of(index.index_outlook(spark.createDataFrame(rows, INDEX_FEED_SCHEMA)))
    rng.shuffle(rows)
    shuffled = spark.createDataFrame(rows, INDEX_FEED_SCHEMA).repartition(7)
    got = rows_of(index.index_outlook(shuffled))
    assert len(got) == len(base) == 2 * 7
    # Sums in another order may differ in the last bits.
    for a, b in zip(got, base):
        assert a[:5] == b[:5]
        assert all(math.isclose(x, y, rel_tol=1e-12) for x, y in zip(a[5:], b[5:]))


def test_many_sites_in_one_job_equal_each_site_alone(spark):
    payloads = [
        payload(1, grid_hourly(date(2024, 1, 1)), site_id=1),
        payload(2, grid_hourly(date(2024, 1, 1), first_hour=6), site_id=2),
        payload(3, grid_hourly(date(2024, 1, 2)), site_id=3, init_date=date(2024, 1, 2)),
    ]
    together = payload_frame(spark, list(reversed(payloads))).repartition(3)
    alone = []
    for p in payloads:
        alone += rows_of(station.wind_direction_outlook(payload_frame(spark, [p])))
    got = rows_of(station.wind_direction_outlook(together))
    assert len(got) == len(alone) == 21
    for a, b in zip(got, sorted(alone)):
        assert a[:5] == b[:5]
        assert all(abs(x - y) < 1e-9 for x, y in zip(a[5:], b[5:]) if x is not None)


def test_hours_skipped_by_daylight_saving_in_the_session_zone_stay(spark):
    # 2024-03-31 02:00 does not exist in Europe/Amsterdam; the payload's hours are UTC.
    grid = payload_frame(spark, [payload(1, grid_hourly(date(2024, 3, 31), days=1),
                                         init_date=date(2024, 3, 31))])
    spark.conf.set("spark.sql.session.timeZone", "Europe/Amsterdam")
    try:
        hours = unpack_member_hours(grid).where(F.col("member") == "")
        got = sorted((r.hour, str(r.time)) for r in hours.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [h for h, _ in got] == list(range(24))
    assert got[2] == (2, "2024-03-31 02:00:00")
