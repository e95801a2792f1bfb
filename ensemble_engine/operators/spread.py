"""Reductions across members: the ensemble spread of each member-day statistic.

Linear segments get low / high / mean / sample variance; wind direction gets the circular
mean, interval and variance; gusts get only their mean. All segments of a product are one
aggregate over (run, payload, day), so the ensemble spread costs one shuffle of partially
combined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.circular import circular_summary, mean_cos, mean_sin
from ..functions.stats import spread_aggs
from ..schemas import (
    TEMPERATURE_SEGMENTS,
    TEMPERATURE_VALUE_COLUMNS,
    WIND_DIRECTION_SEGMENTS,
    WIND_DIRECTION_VALUE_COLUMNS,
    WIND_GUST_COLUMNS,
    WIND_SPEED_SEGMENTS,
    WIND_SPEED_VALUE_COLUMNS,
)

PAYLOAD_DAY = ("site_id", "model", "init_date", "payload_id", "forecast_date", "lead_time_days")


def ensemble_spreads(daily: DataFrame, extra=()) -> DataFrame:
    """Every product's segment statistics per payload and day, from member-day rows. `extra` names
    per-payload columns carried along as further keys."""
    aggs = []
    for seg in TEMPERATURE_SEGMENTS + WIND_SPEED_SEGMENTS:
        aggs += spread_aggs(F.col(seg), seg)
    for col in WIND_GUST_COLUMNS:
        part = col.split("_")[0]
        aggs.append(F.avg(F.col(f"{part}_gust_max")).alias(col))
    for seg in WIND_DIRECTION_SEGMENTS:
        aggs.append(mean_cos(F.col(seg)).alias(f"_{seg}_x"))
        aggs.append(mean_sin(F.col(seg)).alias(f"_{seg}_y"))
    aggs.append(F.bool_or("has_morning").alias("has_morning"))
    spreads = daily.groupBy(*PAYLOAD_DAY, *extra).agg(*aggs)
    circular = []
    for seg in WIND_DIRECTION_SEGMENTS:
        circular += circular_summary(F.col(f"_{seg}_x"), F.col(f"_{seg}_y"), seg)
    return spreads.select(
        *PAYLOAD_DAY,
        *extra,
        *TEMPERATURE_VALUE_COLUMNS,
        *WIND_SPEED_VALUE_COLUMNS,
        *circular,
        "has_morning",
    )


PRODUCT_COLUMNS = {
    "temperature": TEMPERATURE_VALUE_COLUMNS,
    "wind_speed": WIND_SPEED_VALUE_COLUMNS,
    "wind_direction": WIND_DIRECTION_VALUE_COLUMNS,
}
