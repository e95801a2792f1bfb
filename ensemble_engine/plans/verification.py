"""How good past forecasts were, and all archived outlooks of a station side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.circular import circular_sd_degrees
from ..schemas import (
    INDEX_STREAM,
    LEAD_MAX,
    LEAD_MIN,
    STATION_ARCHIVES,
    STATION_RUN,
    STATION_STREAM,
    TEMPERATURE_SEGMENTS,
    WIND_DIRECTION_SEGMENTS,
    WIND_SPEED_SEGMENTS,
    column_names,
)
from ..tables import read_table
from .index import index_history
from .station import RUN_MEMBER_DAILY_SQL, circular_sql, day_spreads, linear_sql

# A bound missed by no more than this still counts as held.
HIT_TOLERANCE = 1e-9
STATION_HIT_TOLERANCE = 1e-6
# Directions that cancel out have no mean: their variance is this near to 1.
NO_DIRECTION_VAR = 1 - 1e-6


def index_forecast_verification(feed: DataFrame) -> DataFrame:
    """Per index stream and lead: errors of the ensemble mean against what followed.

    What followed, for a day, is the mean of the run issued on that day, at lead 0. Forecasts of
    days without such a run are left out. `hit_rate` is the share of forecasts whose interval
    held it. Runs are reduced to a row per day first; forecasts then meet the day's value.
    """
    spreads = index_history(feed, lo=0).where("ensemble_mean IS NOT NULL")
    followed = spreads.where("lead_time_days = 0 AND forecast_date = init_date").select(
        *INDEX_STREAM, "forecast_date", F.col("ensemble_mean").alias("followed"))
    cases = spreads.where(F.col("lead_time_days").between(1, LEAD_MAX)).join(
        followed, [*INDEX_STREAM, "forecast_date"])
    error = F.col("ensemble_mean") - F.col("followed")
    hit = F.col("followed").between(F.col("interval_low") - HIT_TOLERANCE, F.col("interval_high") + HIT_TOLERANCE)
    return cases.groupBy(*INDEX_STREAM, "lead_time_days").agg(
        F.count("*").alias("cases"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mean_abs_error"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg("ensemble_variance").alias("mean_variance"),
        F.avg(hit.cast("double")).alias("hit_rate"))


def _segment_mean(segment: str) -> Column:
    mean = F.col(f"{segment}_mean")
    if segment in WIND_DIRECTION_SEGMENTS:
        return F.when(F.col(f"{segment}_var") <= NO_DIRECTION_VAR, mean)
    return mean


def station_forecast_verification(payloads: DataFrame) -> DataFrame:
    """Per model, segment of the day and lead: errors of station forecasts against what followed.

    What followed, for a site and day, is the ensemble mean of the run issued on that day, with
    or without morning hours. Direction errors are the shorter way round, and count as held
    within the forecast's standard deviation. A day has one row for each run that covers it, so
    its forecasts meet what followed in one small window.
    """
    segments = TEMPERATURE_SEGMENTS + WIND_SPEED_SEGMENTS + WIND_DIRECTION_SEGMENTS
    day = Window.partitionBy(*STATION_STREAM, "forecast_date")
    issued_that_day = F.when(F.col("lead_time_days") == 0, F.array(*map(_segment_mean, segments)))
    days = day_spreads(payloads, 0, LEAD_MAX).withColumn("followed", F.max(issued_that_day).over(day))
    forecasts = days.where(F.col("has_morning") & (F.col("lead_time_days") >= LEAD_MIN))

    def case(number: int, segment: str) -> Column:
        followed = F.get("followed", F.lit(number))
        error = _segment_mean(segment) - followed
        if segment in WIND_DIRECTION_SEGMENTS:
            error = F.pmod(error + 180, F.lit(360.0)) - 180
            hit = F.abs(error) <= circular_sd_degrees(1 - F.col(f"{segment}_var")) + STATION_HIT_TOLERANCE
        else:
            hit = followed.between(F.col(f"{segment}_low") - STATION_HIT_TOLERANCE,
                                   F.col(f"{segment}_high") + STATION_HIT_TOLERANCE)
        return F.struct(F.lit(segment).alias("segment"), error.alias("error"), hit.cast("double").alias("hit"))

    cases = forecasts.select("model", "lead_time_days", F.inline(F.array(
        *(case(i, s) for i, s in enumerate(segments))))).where("error IS NOT NULL")
    return cases.groupBy("model", "segment", "lead_time_days").agg(
        F.count("*").alias("cases"), F.avg("error").alias("bias"), F.avg(F.abs("error")).alias("mean_abs_error"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg("hit").alias("hit_rate"))


def station_complete_outlook(archives: dict[str, DataFrame]) -> DataFrame:
    """One row per station run and day with the statistics of all three archives, as stored.

    Repeated rows count once. A day that an archive lacks has nulls in its columns; differing
    rows for one day appear in every combination.
    """
    keys = [*STATION_RUN, "forecast_date", "lead_time_days"]
    parts = [archives[name].select(*column_names(schema)).distinct() for name, schema in STATION_ARCHIVES.items()]
    return reduce(lambda a, b: a.join(b, keys, "full"), parts)


def index_forecast_verification_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_forecast_verification(read_table(spark, tables_dir, "index_feed"))


def station_forecast_verification_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_forecast_verification(read_table(spark, tables_dir, "station_payloads"))


def station_complete_outlook_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_complete_outlook(
        {name: read_table(spark, tables_dir, f"{name}_archive") for name in STATION_ARCHIVES})


# Reference SQL (DuckDB), compared with the functions above in tests.
INDEX_FORECAST_VERIFICATION_SQL = """
WITH feed AS (
  SELECT series_code, model, "time" AS run, valid_time, lead, loaded_at,
         CASE WHEN isnan(index_value) THEN NULL ELSE index_value END AS v
  FROM index_feed WHERE "time" IS NOT NULL),
firsts AS (SELECT series_code, model, run, min(loaded_at) AS loaded_at FROM feed GROUP BY ALL),
spreads AS (
  SELECT series_code, model, run, valid_time, lead, min(v) AS low, max(v) AS high, avg(v) AS mean,
         var_samp(v) AS var
  FROM feed JOIN firsts USING (series_code, model, run, loaded_at)
  WHERE valid_time IS NOT NULL AND lead BETWEEN 0 AND 7 GROUP BY ALL),
cases AS (
  SELECT f.*, a.mean AS followed, f.mean - a.mean AS error
  FROM spreads f JOIN spreads a USING (series_code, model, valid_time)
  WHERE f.lead >= 1 AND a.lead = 0 AND a.run = valid_time AND f.mean IS NOT NULL AND a.mean IS NOT NULL)
SELECT series_code, model, lead AS lead_time_days, count(*) AS cases, avg(error) AS bias,
       avg(abs(error)) AS mean_abs_error, sqrt(avg(error * error)) AS rmse, avg(var) AS mean_variance,
       avg(CASE WHEN followed BETWEEN low - 1e-9 AND high + 1e-9 THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM cases GROUP BY ALL
"""

def _cases_sql(segment: str) -> str:
    error, mean = f"f.{segment}_mean - a.{segment}_mean", f"f.{segment}_mean + a.{segment}_mean IS NOT NULL"
    hit = (f"a.{segment}_mean BETWEEN f.{segment}_low - {STATION_HIT_TOLERANCE} "
           f"AND f.{segment}_high + {STATION_HIT_TOLERANCE}")
    if segment in WIND_DIRECTION_SEGMENTS:
        error = f"((({error} + 180) % 360) + 360) % 360 - 180"
        mean += f" AND greatest(f.{segment}_var, a.{segment}_var) <= {NO_DIRECTION_VAR}"
        sd = f"least(degrees(sqrt(-2 * ln(greatest(least(1 - f.{segment}_var, 1.0), 1e-6)))), 180.0)"
        hit = f"abs({error}) <= {sd} + {STATION_HIT_TOLERANCE}"
    return f"""
  SELECT f.model, '{segment}' AS segment, f.lead_time_days, {error} AS error,
         CASE WHEN {hit} THEN 1.0 ELSE 0.0 END AS hit
  FROM spreads f JOIN spreads a USING (site_id, model, forecast_date)
  WHERE f.lead_time_days >= {LEAD_MIN} AND f.morning AND a.lead_time_days = 0 AND {mean}"""


STATION_FORECAST_VERIFICATION_SQL = f"""
WITH spreads AS MATERIALIZED (
  SELECT site_id, model, init_date, forecast_date, lead_time_days, bool_or(has_morning) AS morning,
         {", ".join(map(linear_sql, TEMPERATURE_SEGMENTS + WIND_SPEED_SEGMENTS))},
         {", ".join(map(circular_sql, WIND_DIRECTION_SEGMENTS))}
  FROM ({RUN_MEMBER_DAILY_SQL}) d WHERE lead_time_days BETWEEN 0 AND {LEAD_MAX} GROUP BY ALL),
cases AS ({" UNION ALL ".join(map(_cases_sql, TEMPERATURE_SEGMENTS + WIND_SPEED_SEGMENTS + WIND_DIRECTION_SEGMENTS))})
SELECT model, segment, lead_time_days, count(*) AS cases, avg(error) AS bias,
       avg(abs(error)) AS mean_abs_error, sqrt(avg(error * error)) AS rmse, avg(hit) AS hit_rate
FROM cases GROUP BY ALL
"""

STATION_COMPLETE_OUTLOOK_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM temperature_archive)
FULL JOIN (SELECT DISTINCT * FROM wind_speed_archive)
  USING (site_id, model, init_date, forecast_date, lead_time_days)
FULL JOIN (SELECT DISTINCT * FROM wind_direction_archive)
  USING (site_id, model, init_date, forecast_date, lead_time_days)
"""
