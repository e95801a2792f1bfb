"""Reductions over time within one member: daypart means, peaks and mean directions.

Time is reduced first, members second: each member's day becomes one value per daypart
before the ensemble spread is taken, so every member has weight one. All reductions of a
member-day are fused into a single aggregate of conditional expressions, which Spark
combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.circular import direction_of
from ..functions.timeparts import in_daypart, lead_days
from ..schemas import DAYPARTS

MEMBER_DAY = ("site_id", "model", "init_date", "payload_id", "member", "forecast_date")


def _parts():
    return [name for name, _, _ in DAYPARTS]


def member_daily(hours: DataFrame, extra=()) -> DataFrame:
    """One row per payload, member and day with every per-member daily statistic.

    Columns: `{part}_mean` temperature, `daily_max` over all hours (night included),
    `{part}_max` wind speed, `{part}_gust_max`, `{part}_dir` circular mean direction, and
    `has_morning` (the day has a morning hour, whatever its values). `extra` names
    per-payload columns carried along as further keys.
    """
    hour = F.col("hour")
    aggs: list[Column] = []
    for part in _parts():
        aggs.append(F.avg(F.when(in_daypart(hour, part), F.col("temperature"))).alias(f"{part}_mean"))
    aggs.append(F.max("temperature").alias("daily_max"))
    for part in _parts():
        aggs.append(F.max(F.when(in_daypart(hour, part), F.col("wind_speed"))).alias(f"{part}_max"))
    for part in _parts():
        aggs.append(
            F.max(F.when(in_daypart(hour, part), F.col("wind_gust"))).alias(f"{part}_gust_max")
        )
    rad = F.radians(F.col("wind_direction"))
    for part in _parts():
        inside = in_daypart(hour, part)
        aggs.append(F.avg(F.when(inside, F.sin(rad))).alias(f"_{part}_sin"))
        aggs.append(F.avg(F.when(inside, F.cos(rad))).alias(f"_{part}_cos"))
    aggs.append(F.bool_or(in_daypart(hour, "morning")).alias("has_morning"))
    daily = hours.groupBy(*MEMBER_DAY, *extra).agg(*aggs)
    return daily.select(
        *MEMBER_DAY,
        *extra,
        lead_days(F.col("forecast_date"), F.col("init_date")).alias("lead_time_days"),
        *[f"{p}_mean" for p in _parts()],
        "daily_max",
        *[f"{p}_max" for p in _parts()],
        *[f"{p}_gust_max" for p in _parts()],
        *[direction_of(F.col(f"_{p}_sin"), F.col(f"_{p}_cos")).alias(f"{p}_dir") for p in _parts()],
        "has_morning",
    )
