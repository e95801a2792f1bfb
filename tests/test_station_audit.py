"""Station archive audit on small made-up archives, one planted problem at a time."""

from __future__ import annotations

import math
from datetime import date, timedelta

from ensemble_engine.plans.archive_reports import station_archive_audit
from ensemble_engine.schemas import STATION_ARCHIVES

D0 = date(2024, 1, 1)


def linear_rows(name, site, leads=range(1, 8), fix=None):
    n = len(STATION_ARCHIVES[name].fields) - 5
    rows = []
    for lead in leads:
        values = [1.0, 3.0, 2.0, 0.5] * (n // 4) + [2.5] * (n % 4)
        row = [site, "ens", D0, D0 + timedelta(days=lead), lead, *values]
        if fix:
            fix(lead, row)
        rows.append(tuple(row))
    return rows


def direction_values(mean, var):
    sd = min(math.degrees(math.sqrt(-2 * math.log(min(max(1 - var, 1e-6), 1.0)))), 180.0)
    return [(mean - sd) % 360, (mean + sd) % 360, mean, var]


def direction_rows(site, fix=None):
    rows = []
    for lead in range(1, 8):
        row = [site, "ens", D0, D0 + timedelta(days=lead), lead,
               *direction_values(350.0, 0.1), *direction_values(10.0, 0.2), *direction_values(90.0, 0.3)]
        if fix:
            fix(lead, row)
        rows.append(tuple(row))
    return rows


def audit(spark, temperature, wind_speed, wind_direction):
    frames = {
        name: spark.createDataFrame(rows, STATION_ARCHIVES[name])
        for name, rows in (("temperature", temperature), ("wind_speed", wind_speed),
                           ("wind_direction", wind_direction))
    }
    return sorted((r.archive, r.site_id, r.lead_time_days, r.problem)
                  for r in station_archive_audit(frames).collect())


def test_clean_archives_give_nothing(spark):
    assert audit(spark, linear_rows("temperature", 1), linear_rows("wind_speed", 1), direction_rows(1)) == []


def test_each_planted_problem_is_found(spark):
    def bad_order(lead, row):
        if lead == 2:
            row[5] = 9.0  # low above mean

    def negative(lead, row):
        if lead == 3:
            row[8] = -0.1

    def mismatch(lead, row):
        if lead == 4:
            row[3] = D0 + timedelta(days=5)

    def legacy(lead, row):
        if lead == 5:
            row[8] = 40.0

    def interval(lead, row):
        if lead == 6:
            row[9] = (row[9] + 3.0) % 360

    temperature = (linear_rows("temperature", 1, fix=bad_order) + linear_rows("temperature", 2, fix=negative)
                   + linear_rows("temperature", 3, leads=range(1, 6)))
    temperature.append(temperature[0])
    wind_speed = linear_rows("wind_speed", 1, fix=mismatch)
    wind_direction = direction_rows(1, fix=legacy) + direction_rows(2, fix=interval)
    assert audit(spark, temperature, wind_speed, wind_direction) == sorted([
        ("temperature", 1, 1, "repeated_row"),
        ("temperature", 1, 2, "bad_order"),
        ("temperature", 2, 3, "negative_variance"),
        ("temperature", 3, None, "partial_run"),
        ("wind_speed", 1, 4, "lead_mismatch"),
        ("wind_direction", 1, 5, "legacy_direction"),
        ("wind_direction", 2, 6, "interval_mismatch"),
    ], key=lambda t: (t[0], t[1], -1 if t[2] is None else t[2], t[3]))
