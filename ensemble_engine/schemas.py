"""Fixed column layouts of the feeds and of the four outlook archives.

An archive is append-only, so every product must match its archive's layout exactly:
same names, same order, same types. The layouts below are the single place that states
them; writers check against them and readers load archives under them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Daypart names with their half-open hour ranges [start, end). Hours 0..5 belong to none.
DAYPARTS = (("morning", 6, 12), ("afternoon", 12, 18), ("evening", 18, 24))

# Statistic suffixes of one segment, in archive order.
SPREAD_STATS = ("low", "high", "mean", "var")

# Lead days kept in every outlook archive.
LEAD_MIN, LEAD_MAX = 1, 7

INDEX_STREAM = ("series_code", "model")
INDEX_RUN = ("series_code", "model", "init_date")
STATION_STREAM = ("site_id", "model")
STATION_RUN = ("site_id", "model", "init_date")

INDEX_FEED_SCHEMA = T.StructType(
    [
        T.StructField("series_code", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("time", T.DateType()),
        T.StructField("valid_time", T.DateType()),
        T.StructField("lead", T.IntegerType()),
        T.StructField("member", T.StringType()),
        T.StructField("index_value", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("init_date", T.DateType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("hourly", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    ]
)


def _doubles(names):
    return [T.StructField(n, T.DoubleType()) for n in names]


def _segment_columns(segments):
    return [f"{seg}_{stat}" for seg in segments for stat in SPREAD_STATS]


_DAY_KEYS = [
    T.StructField("init_date", T.DateType()),
    T.StructField("forecast_date", T.DateType()),
    T.StructField("lead_time_days", T.IntegerType()),
]

INDEX_VALUE_COLUMNS = ("interval_low", "interval_high", "ensemble_mean", "ensemble_variance")

INDEX_ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("series_code", T.StringType()), T.StructField("model", T.StringType())]
    + _DAY_KEYS
    + _doubles(INDEX_VALUE_COLUMNS)
)

TEMPERATURE_SEGMENTS = ("morning_mean", "afternoon_mean", "evening_mean", "daily_max")
WIND_SPEED_SEGMENTS = ("morning_max", "afternoon_max", "evening_max")
WIND_GUST_COLUMNS = ("morning_gust_mean", "afternoon_gust_mean", "evening_gust_mean")
WIND_DIRECTION_SEGMENTS = ("morning_dir", "afternoon_dir", "evening_dir")

TEMPERATURE_VALUE_COLUMNS = tuple(_segment_columns(TEMPERATURE_SEGMENTS))
WIND_SPEED_VALUE_COLUMNS = tuple(_segment_columns(WIND_SPEED_SEGMENTS)) + WIND_GUST_COLUMNS
WIND_DIRECTION_VALUE_COLUMNS = tuple(_segment_columns(WIND_DIRECTION_SEGMENTS))

_STATION_KEYS = [T.StructField("site_id", T.LongType()), T.StructField("model", T.StringType())]

TEMPERATURE_ARCHIVE_SCHEMA = T.StructType(
    _STATION_KEYS + _DAY_KEYS + _doubles(TEMPERATURE_VALUE_COLUMNS)
)
WIND_SPEED_ARCHIVE_SCHEMA = T.StructType(
    _STATION_KEYS + _DAY_KEYS + _doubles(WIND_SPEED_VALUE_COLUMNS)
)
WIND_DIRECTION_ARCHIVE_SCHEMA = T.StructType(
    _STATION_KEYS + _DAY_KEYS + _doubles(WIND_DIRECTION_VALUE_COLUMNS)
)

# The three station archives by the name used in reports.
STATION_ARCHIVES = {
    "temperature": TEMPERATURE_ARCHIVE_SCHEMA,
    "wind_speed": WIND_SPEED_ARCHIVE_SCHEMA,
    "wind_direction": WIND_DIRECTION_ARCHIVE_SCHEMA,
}

MEMBER_HOURS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("init_date", T.DateType()),
        T.StructField("member", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("lead_time_days", T.IntegerType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_direction", T.DoubleType()),
        T.StructField("wind_gust", T.DoubleType()),
    ]
)


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
