"""Raw hourly station payloads: validation, member discovery and unpacking.

A payload is one delivery of one site's forecast run. Its `hourly` map holds a `time`
array of `YYYY-MM-DDTHH:MM` texts and one parallel array of decimal texts per variable
and member, keyed `{variable}{suffix}`: the control member has the empty suffix, others
`_memberNN`. A member is a suffix whose temperature, wind speed and wind direction series
all exist; gusts are optional. Membership depends on keys existing, not on their values.

Everything here is a per-row expression over the map (no shuffle); unpacking explodes a
payload into member-hour rows inside the task that read it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.stats import nan_to_null
from ..functions.timeparts import is_hourly_time, lead_days, parse_hourly_time
from ..schemas import PAYLOAD_SCHEMA

# Series key prefixes of one member's variables, and the key of the time axis.
TEMPERATURE_KEY = "temperature_2m"
WIND_SPEED_KEY = "wind_speed_10m"
WIND_DIRECTION_KEY = "wind_direction_10m"
WIND_GUST_KEY = "wind_gusts_10m"
TIME_KEY = "time"
VARIABLE_KEYS = {"temperature": TEMPERATURE_KEY, "wind_speed": WIND_SPEED_KEY,
                 "wind_direction": WIND_DIRECTION_KEY, "wind_gust": WIND_GUST_KEY}
VARIABLES = tuple(VARIABLE_KEYS)

PAYLOAD_META = ("payload_id", "site_id", "model", "init_date", "received_at")


# Fields read from a raw JSON payload; numbers in the series are kept as their text.
JSON_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("hourly", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    ]
)
# Folder levels a landed JSON payload sits under, as `name=value` directories.
JSON_PARTITION_COLUMNS = ("site_id", "model", "init_date")


def read_payload_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Raw JSON payloads landed as `.../site_id=S/model=M/init_date=D/<file>.json`.

    Each file holds one forecast response (or, with `multi_line=False`, one per line) with
    `latitude`, `longitude`, `elevation` and the `hourly` object. The `hourly` object is
    read as a map of arrays of texts, so each payload keeps its own member set and the
    schema never grows with the members seen. Site, model and run date come from the
    folder names; `received_at` is the file's modification time in UTC and `payload_id` a
    64-bit hash of the file path and the `hourly` content, the same on every read, so a
    redelivered file is a new payload.
    """
    raw = (
        spark.read.schema(JSON_PAYLOAD_SCHEMA)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .json(path)
    )
    missing = [c for c in JSON_PARTITION_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"payload folders lack the levels {missing} under {path}")
    landed = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_modification_time").alias("_modified"),
    )
    with_ids = landed.withColumn(
        "payload_id", F.xxhash64(F.col("_file"), F.to_json(F.col("hourly")))
    )
    return typed_payloads(
        with_ids.withColumn("received_at", F.expr(
            "timestampadd(MICROSECOND, unix_micros(_modified), TIMESTAMP_NTZ '1970-01-01 00:00:00')"))
    )


def typed_payloads(df: DataFrame) -> DataFrame:
    """Payload columns selected by name under the payload schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PAYLOAD_SCHEMA.fields])


def _series(hourly: Column, prefix: str, suffix: Column) -> Column:
    return F.element_at(hourly, F.concat(F.lit(prefix), suffix))


def _has(hourly: Column, prefix: str, suffix: Column) -> Column:
    return F.map_contains_key(hourly, F.concat(F.lit(prefix), suffix))


def temperature_suffixes(hourly: Column) -> Column:
    """Suffixes s of every `temperature_2m{s}` key, case-sensitive and untrimmed."""
    keys = F.filter(F.map_keys(hourly), lambda k: k.startswith(TEMPERATURE_KEY))
    start = len(TEMPERATURE_KEY) + 1
    return F.transform(keys, lambda k: k.substr(F.lit(start), F.length(k)))


def complete_members(hourly: Column) -> Column:
    """Suffixes whose temperature, wind speed and wind direction series all exist."""
    return F.filter(
        temperature_suffixes(hourly),
        lambda s: _has(hourly, WIND_SPEED_KEY, s) & _has(hourly, WIND_DIRECTION_KEY, s),
    )


def rejection_reason(hourly: Column) -> Column:
    """First failing check of a payload, or null when it is usable.

    Order: no_time (a missing or null time axis, as a broken document has), bad_time (a null or malformed time), length_mismatch (a series whose
    length differs from the time axis), no_members. Bad values inside series are fine.
    """
    times = F.element_at(hourly, F.lit(TIME_KEY))
    n = F.size(times)
    return (
        F.when(times.isNull(), F.lit("no_time"))
        .when(F.exists(times, lambda t: ~is_hourly_time(t)), F.lit("bad_time"))
        .when(
            F.exists(F.map_values(hourly), lambda a: F.coalesce(F.size(a), F.lit(-1)) != n),
            F.lit("length_mismatch"),
        )
        .when(F.size(complete_members(hourly)) == 0, F.lit("no_members"))
    )


def with_rejection(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("reason", rejection_reason(F.col("hourly")))


def valid_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that pass every check."""
    return with_rejection(payloads).where(F.col("reason").isNull()).drop("reason")


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """One row per unusable payload with the first reason it fails."""
    return with_rejection(payloads).where(F.col("reason").isNotNull()).select(
        "payload_id", "site_id", "model", "init_date", "reason"
    )


def _value(text: Column) -> Column:
    return nan_to_null(text.try_cast("double"))


def spread_payloads(payloads: DataFrame, tasks: int) -> DataFrame:
    """Payloads dealt to `tasks` tasks before they are unpacked.

    A payload unpacks into thousands of member-hour rows. A feed landed as a few large files
    gives few scan tasks, which would do all of that work. A feed of many files needs no
    spreading; neither products nor jobs add it by themselves.
    """
    return payloads.repartition(tasks, "payload_id")


def member_series(payloads: DataFrame, variables: Sequence[str] = VARIABLES) -> DataFrame:
    """One row per valid payload: its metadata, `times` (its hours), `members`, and a column per
    variable with the members' series as texts, in the order of `members`. A member without gusts
    has a null series of them."""
    hourly = F.col("hourly")
    found = valid_payloads(payloads).select(
        *(c for c in PAYLOAD_META if c in payloads.columns), "hourly", complete_members(hourly).alias("members"),
        F.transform(F.element_at(hourly, F.lit(TIME_KEY)), parse_hourly_time).alias("times"))
    return found.select("*", *(F.transform("members", partial(_series, hourly, VARIABLE_KEYS[v])).alias(v)
                               for v in variables)).drop("hourly")


def hours_of_series(series: DataFrame, variables: Sequence[str] = VARIABLES, marked: bool = False) -> DataFrame:
    """`member_series` rows, also stored ones, as one typed row per member and hour. Variables that
    aren't asked for are null, and their series aren't read.

    With `marked`, each payload has one more row, with no member and no time, so a valid payload is
    there even if it has no hours.
    """
    meta = [c for c in PAYLOAD_META if c in series.columns]
    members = F.transform("members", lambda m, i: F.struct(
        m.alias("member"), *(F.get(v, i).alias(v) for v in variables)))
    hours = F.col("times")
    if marked:
        none = F.get(members, F.lit(-1))
        members = F.concat(members, F.array(none))
        hours = F.when(F.col("_m").isNull(), F.array(F.lit(None).cast("timestamp_ntz"))).otherwise(hours)
    per_member = series.select(*meta, "times", F.explode(members).alias("_m"))
    # A series that a member lacks is filled up with nulls.
    series_of = [F.coalesce(F.col(f"_m.{v}"), F.array().cast("array<string>")) for v in variables]
    rows = per_member.select(*meta, F.col("_m.member").alias("member"), F.inline(
        F.arrays_zip(hours, *series_of)).alias("time", *variables))
    day, nothing = F.to_date("time"), F.lit(None).cast("double")
    return rows.select(
        *meta, "member", "time", day.alias("forecast_date"), F.hour("time").alias("hour"),
        lead_days(day, F.col("init_date")).alias("lead_time_days"),
        *((_value(F.col(v)) if v in variables else nothing).alias(v) for v in VARIABLES))


def unpack_member_hours(payloads: DataFrame, variables: Sequence[str] = VARIABLES, marked: bool = False) -> DataFrame:
    """One typed row per valid payload, complete member and hour; see `hours_of_series`."""
    return hours_of_series(member_series(payloads, variables), variables, marked)


def member_inventory(payloads: DataFrame) -> DataFrame:
    """Per payload and temperature suffix: completeness, gusts, length and null count."""
    hourly = F.col("hourly")

    def nulls(prefix: str, s: Column) -> Column:
        series = _series(hourly, prefix, s)
        return F.coalesce(F.size(F.filter(series, lambda v: v.isNull())), F.lit(0))

    rows = payloads.select(
        "payload_id",
        F.explode(
            F.transform(
                temperature_suffixes(hourly),
                lambda s: F.struct(
                    s.alias("member"),
                    (_has(hourly, WIND_SPEED_KEY, s) & _has(hourly, WIND_DIRECTION_KEY, s)).alias(
                        "complete"
                    ),
                    _has(hourly, WIND_GUST_KEY, s).alias("has_gust"),
                    F.size(_series(hourly, TEMPERATURE_KEY, s)).alias("hours"),
                    (
                        nulls(TEMPERATURE_KEY, s)
                        + nulls(WIND_SPEED_KEY, s)
                        + nulls(WIND_DIRECTION_KEY, s)
                    ).alias("null_values"),
                ),
            )
        ).alias("_m"),
    )
    return rows.select(
        "payload_id",
        "_m.member",
        "_m.complete",
        "_m.has_gust",
        F.col("_m.hours").cast("int").alias("hours"),
        F.col("_m.null_values").cast("int").alias("null_values"),
    )
