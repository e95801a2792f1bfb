from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from ensemble_engine.plans.verification import index_forecast_verification, station_forecast_verification
from ensemble_engine.schemas import INDEX_FEED_SCHEMA
from tests.payload_builders import grid_hourly, payload, payload_frame

D0 = date(2024, 1, 1)


def test_errors_and_hits_of_two_forecasts(spark):
    def run(day, lead, values):
        issued = D0 + timedelta(days=day)
        return [("z", "m", issued, issued + timedelta(days=lead), lead, f"e{i}", v, datetime(2024, 1, 9))
                for i, v in enumerate(values)]

    rows = run(0, 1, [1.0, 3.0]) + run(1, 0, [2.5]) + run(1, 1, [4.0, 6.0]) + run(2, 0, [9.0]) + run(2, 1, [1.0])
    (row,) = index_forecast_verification(spark.createDataFrame(rows, INDEX_FEED_SCHEMA)).collect()
    assert (row.lead_time_days, row.cases, row.hit_rate, row.mean_variance) == (1, 2, 0.5, 2.0)
    assert (row.bias, row.mean_abs_error) == (-2.25, 2.25)
    assert row.rmse == pytest.approx(((0.5**2 + 4**2) / 2) ** 0.5)


def test_station_forecasts_meet_the_run_of_the_day(spark):
    """The grid warms by a degree a day from its first one, so a run issued a day later is a
    degree colder for the same day; winds stay as they are. The later run starts in the
    afternoon and still counts for that day."""
    first, second = grid_hourly(D0, days=3), grid_hourly(D0 + timedelta(days=1), days=1, first_hour=12)
    rows = [payload(1, first, init_date=D0), payload(2, second, init_date=D0 + timedelta(days=1))]
    found = {r.segment: r for r in station_forecast_verification(payload_frame(spark, rows)).collect()}
    assert set(found) == {f"{part}_{kind}" for part in ("afternoon", "evening") for kind in ("mean", "max", "dir")} | {"daily_max"}
    warm, wind, way = found["afternoon_mean"], found["afternoon_max"], found["evening_dir"]
    assert (warm.lead_time_days, warm.cases, warm.bias, warm.rmse, warm.hit_rate) == (1, 1, 1.0, 1.0, 1.0)
    assert (wind.bias, wind.hit_rate) == (0.0, 1.0)
    assert way.bias == pytest.approx(0.0, abs=1e-9) and way.hit_rate == 1.0
    # At 3 o'clock the grid has 40 degrees, which only the first run covers.
    assert found["daily_max"].hit_rate == 0.0
