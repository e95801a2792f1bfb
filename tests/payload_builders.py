"""Builders of small, made-up station payloads for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from ensemble_engine.schemas import PAYLOAD_SCHEMA

SUFFIXES = ["", "_member01", "_member02"]


def text(v):
    return None if v is None else repr(float(v))


def grid_hourly(start: date, days: int = 9, members: int = 3, first_hour: int = 0):
    """The hourly grid: temperature 10 + d + m + h/2 (40 + m at 03:00), speed 5 + m + h/4,
    gusts twice the speed except for the third member, direction 350 + 10 m."""
    times, series = [], {}
    for m in range(members):
        s = SUFFIXES[m]
        series[f"temperature_2m{s}"] = []
        series[f"wind_speed_10m{s}"] = []
        series[f"wind_direction_10m{s}"] = []
        if m != 2:
            series[f"wind_gusts_10m{s}"] = []
    for d in range(days):
        for h in range(first_hour if d == 0 else 0, 24):
            times.append((datetime.combine(start, datetime.min.time()) + timedelta(days=d, hours=h)).strftime("%Y-%m-%dT%H:%M"))
            for m in range(members):
                s = SUFFIXES[m]
                temp = 40 + m if h == 3 else 10 + d + m + h / 2
                speed = 5 + m + h / 4
                series[f"temperature_2m{s}"].append(text(temp))
                series[f"wind_speed_10m{s}"].append(text(speed))
                series[f"wind_direction_10m{s}"].append(text((350 + 10 * m) % 360))
                if m != 2:
                    series[f"wind_gusts_10m{s}"].append(text(2 * speed))
    return {"time": times, **series}


def payload(payload_id, hourly, site_id=1, model="ens_test", init_date=date(2024, 1, 1),
            received_at=datetime(2024, 1, 1, 6, 0)):
    return (payload_id, site_id, model, init_date, received_at, 52.0, 4.0, None, hourly)


def payload_frame(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)
