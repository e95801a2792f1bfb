"""Index products: seven-day ensemble spreads of daily climate-index series.

A stream is (series_code, model) and a run is one of its issue dates (`time`). Each run's
first delivery (rows with the run's earliest `loaded_at`) is reduced across members to
low / high / mean / sample variance per valid day and lead 1..7.

Plan shape: members are collapsed by one partial aggregate per (run, valid day, lead,
delivery); the run's first delivery is found by a second partial aggregate over the run
keys, and the two meet in a join on (run, loaded_at). Raw rows are shuffled only after
map-side combining, so a hot run or stream costs one small partial row per map task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import nan_to_null, spread_aggs
from ..operators.joins import rows_of_keys
from ..operators.runs import earliest_per_run, latest_run_per_stream, missing_days
from ..schemas import INDEX_STREAM, INDEX_VALUE_COLUMNS, LEAD_MAX, LEAD_MIN
from ..sources.index_feed import clean_index_feed, index_feed_quarantine, typed_index_feed
from ..tables import read_table, reused

FEED_RUN = ("series_code", "model", "time")


def _first_deliveries(feed: DataFrame) -> DataFrame:
    """(series_code, model, time, loaded_at) of each run's first delivery, over all its rows."""
    return earliest_per_run(feed.where(F.col("time").isNotNull()), FEED_RUN, "loaded_at")


def _delivery_spreads(feed: DataFrame, lo: int, hi: int) -> DataFrame:
    """Spread across members per run, valid day, lead and delivery, for leads lo..hi."""
    rows = feed.where(
        F.col("valid_time").isNotNull() & F.col("lead").between(lo, hi)
    ).withColumn("index_value", nan_to_null(F.col("index_value")))
    return rows.groupBy(*FEED_RUN, "valid_time", "lead", "loaded_at").agg(
        *spread_aggs(F.col("index_value"), "", INDEX_VALUE_COLUMNS)
    )


def _archive_rows(spreads: DataFrame) -> DataFrame:
    return spreads.select(
        "series_code",
        "model",
        F.col("time").alias("init_date"),
        F.col("valid_time").alias("forecast_date"),
        F.col("lead").alias("lead_time_days"),
        *INDEX_VALUE_COLUMNS,
    )


def summarise_runs(feed: DataFrame, runs: DataFrame, lo: int = LEAD_MIN, hi: int = LEAD_MAX):
    """Archive rows of the given first deliveries `runs` (series_code, model, time, loaded_at)."""
    spreads = _delivery_spreads(feed, lo, hi).join(
        runs, [*FEED_RUN, "loaded_at"], "left_semi"
    )
    return _archive_rows(spreads)


def first_usable_deliveries(feed: DataFrame, lo: int = LEAD_MIN, hi: int = LEAD_MAX) -> DataFrame:
    """Archive rows of each run from the first delivery that has days of it within the leads lo..hi.

    The feed is read once: runs are summarised per delivery, and the first of these is kept."""
    spreads = reused(_delivery_spreads(feed.where(F.col("time").isNotNull()), lo, hi))
    first = earliest_per_run(spreads, FEED_RUN, "loaded_at")
    return _archive_rows(spreads.join(first, [*FEED_RUN, "loaded_at"], "left_semi"))


def index_history(feed: DataFrame, lo: int = LEAD_MIN, hi: int = LEAD_MAX) -> DataFrame:
    """Seven-day spread of every run of every stream, each from its first delivery."""
    feed = typed_index_feed(feed)
    return summarise_runs(feed, _first_deliveries(feed), lo, hi)


def index_outlook(feed: DataFrame, lo: int = LEAD_MIN, hi: int = LEAD_MAX) -> DataFrame:
    """Seven-day spread of each stream's latest run.

    The latest run is the stream's greatest run date over all rows, chosen before the lead
    filter: if it has no lead in lo..hi the stream yields nothing, with no fallback.
    """
    feed = typed_index_feed(feed)
    latest = latest_run_per_stream(feed.where(F.col("time").isNotNull()), INDEX_STREAM, "time")
    # Only the newest runs' rows reach the aggregates: the run dates are pushed to the
    # scan and the (stream, run) keys select the rows with a size-checked semi-join.
    rows = rows_of_keys(feed, latest, [*INDEX_STREAM, "time"], pushed="time")
    return summarise_runs(rows, _first_deliveries(rows), lo, hi)


def index_outlook_as_of(feed: DataFrame, instant: datetime | str) -> DataFrame:
    """The index outlook as it would have been computed at `instant`, from rows landed by then."""
    feed = typed_index_feed(feed)
    landed = feed.where(F.col("loaded_at") <= F.lit(instant).cast("timestamp_ntz"))
    return index_outlook(landed)


def index_latest_runs(feed: DataFrame) -> DataFrame:
    """Per stream: its latest run and how complete that run is, over all deliveries."""
    feed = typed_index_feed(feed)
    latest = feed.groupBy(*INDEX_STREAM).agg(F.max("time").alias("time"))
    rows = rows_of_keys(feed, latest, [*INDEX_STREAM, "time"], pushed="time")
    in_window = F.col("lead").between(LEAD_MIN, LEAD_MAX)
    return rows.groupBy(*INDEX_STREAM, "time").agg(
        F.count_distinct(F.when(in_window, F.col("lead"))).cast("int").alias("leads_1_7"),
        F.count_distinct("member").cast("int").alias("members"),
        F.count_distinct("loaded_at").cast("int").alias("deliveries"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumnRenamed("time", "latest_run").select(
        "series_code", "model", "latest_run", "leads_1_7", "members", "deliveries", "rows"
    )


def index_delivery_audit(feed: DataFrame) -> DataFrame:
    """Per run: deliveries, lateness, repeated rows and whether a redelivery changed values.

    A run is corrected when some (lead, member, valid day) carries different values under
    two delivery times; null and NaN count as equal to themselves.
    """
    feed = typed_index_feed(feed)
    cell = [*FEED_RUN, "lead", "member", "valid_time"]
    # Distinct rows first: the aggregate combines map-side, so even a row copied into a
    # large share of the feed is collapsed in each task before any shuffle. Only the
    # distinct rows are then regrouped by cell.
    distinct_rows = feed.groupBy(*cell, "loaded_at", "index_value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    # A cell carries two values when its non-null values differ (Spark orders NaN as
    # one value, equal to itself) or when it mixes null with non-null values.
    v = F.col("index_value")
    two_values = (F.min(v) != F.max(v)) | (
        (F.count(v) > 0) & (F.count(v) < F.count(F.lit(1)))
    )
    cells = distinct_rows.groupBy(*cell).agg(
        ((F.min("loaded_at") != F.max("loaded_at")) & F.coalesce(two_values, F.lit(False)))
        .alias("_changed")
    )
    corrected = cells.groupBy(*FEED_RUN).agg(F.bool_or("_changed").alias("corrected"))
    per_run = distinct_rows.groupBy(*FEED_RUN).agg(
        F.count_distinct("loaded_at").cast("int").alias("deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.sum("_n").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
    )
    return per_run.join(corrected, list(FEED_RUN), "inner").select(
        "series_code",
        "model",
        F.col("time").alias("init_date"),
        "deliveries",
        "first_loaded_at",
        "last_loaded_at",
        F.datediff(F.to_date("first_loaded_at"), F.col("time")).cast("int").alias("days_late"),
        "rows",
        "repeated_rows",
        "corrected",
    )


def index_run_gaps(feed: DataFrame) -> DataFrame:
    """Run dates missing strictly inside each stream's span of runs."""
    feed = typed_index_feed(feed)
    return missing_days(feed, INDEX_STREAM, "time", "missing_run")


def index_pending_runs(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """Runs with a usable lead-1..7 row that the archive does not hold yet."""
    feed = typed_index_feed(feed)
    usable = feed.where(
        F.col("valid_time").isNotNull() & F.col("lead").between(LEAD_MIN, LEAD_MAX)
    ).select("series_code", "model", F.col("time").alias("init_date"), "lead")
    # Runs are collapsed to one row each (map-side first) before they meet the archive's
    # distinct run keys, so the anti-join moves runs, not feed rows.
    runs = usable.groupBy("series_code", "model", "init_date").agg(
        F.count_distinct("lead").cast("int").alias("leads")
    )
    archived = archive.select("series_code", "model", "init_date").distinct()
    return runs.join(archived, ["series_code", "model", "init_date"], "left_anti")


# Path-level entry points: each reads the landed tables under `tables_dir`.


def index_outlook_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_outlook(read_table(spark, tables_dir, "index_feed"))


def index_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_history(read_table(spark, tables_dir, "index_feed"))


def index_feed_clean_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_index_feed(read_table(spark, tables_dir, "index_feed"))


def index_feed_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_feed_quarantine(read_table(spark, tables_dir, "index_feed"))


def index_latest_runs_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_latest_runs(read_table(spark, tables_dir, "index_feed"))


def index_delivery_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_delivery_audit(read_table(spark, tables_dir, "index_feed"))


def index_run_gaps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_run_gaps(read_table(spark, tables_dir, "index_feed"))


def index_pending_runs_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_pending_runs(
        read_table(spark, tables_dir, "index_feed"), read_table(spark, tables_dir, "index_archive")
    )


# Reference SQL (DuckDB, over the landed tables as views) stating what the index
# products return; the tests compare the DataFrame plans above with it.

_FIRST_DELIVERY_ROWS_SQL = """
  SELECT f.series_code, f.model, f."time", f.valid_time, f.lead,
         CASE WHEN isnan(f.index_value) THEN NULL ELSE f.index_value END AS v
  FROM index_feed f
  JOIN (SELECT series_code, model, "time", min(loaded_at) AS first_loaded
        FROM index_feed GROUP BY series_code, model, "time") r
    ON f.series_code = r.series_code AND f.model = r.model AND f."time" = r."time"
   AND f.loaded_at = r.first_loaded
  WHERE f.valid_time IS NOT NULL AND f.lead BETWEEN 1 AND 7
"""

INDEX_HISTORY_SQL = f"""
SELECT series_code, model, "time" AS init_date, valid_time AS forecast_date,
       lead AS lead_time_days, min(v) AS interval_low, max(v) AS interval_high,
       avg(v) AS ensemble_mean, var_samp(v) AS ensemble_variance
FROM ({_FIRST_DELIVERY_ROWS_SQL}) d
GROUP BY series_code, model, "time", valid_time, lead
"""

INDEX_OUTLOOK_SQL = f"""
SELECT h.* FROM ({INDEX_HISTORY_SQL}) h
JOIN (SELECT series_code, model, max("time") AS latest FROM index_feed
      GROUP BY series_code, model) l
  ON h.series_code = l.series_code AND h.model = l.model AND h.init_date = l.latest
"""

INDEX_FEED_CLEAN_SQL = """
SELECT series_code, model, "time" AS init_date, valid_time AS forecast_date,
       lead AS lead_time_days, member,
       CASE WHEN isnan(index_value) THEN NULL ELSE index_value END AS index_value, loaded_at
FROM index_feed
WHERE series_code IS NOT NULL AND model IS NOT NULL AND "time" IS NOT NULL
  AND valid_time IS NOT NULL AND lead IS NOT NULL
"""

INDEX_LATEST_RUNS_SQL = """
SELECT f.series_code, f.model, f."time" AS latest_run,
       CAST(count(DISTINCT CASE WHEN f.lead BETWEEN 1 AND 7 THEN f.lead END) AS INTEGER) AS leads_1_7,
       CAST(count(DISTINCT f.member) AS INTEGER) AS members,
       CAST(count(DISTINCT f.loaded_at) AS INTEGER) AS deliveries,
       count(*) AS "rows"
FROM index_feed f
JOIN (SELECT series_code, model, max("time") AS latest FROM index_feed
      GROUP BY series_code, model) l
  ON f.series_code = l.series_code AND f.model = l.model AND f."time" = l.latest
GROUP BY f.series_code, f.model, f."time"
"""

INDEX_DELIVERY_AUDIT_SQL = """
WITH runs AS (
  SELECT series_code, model, "time",
         CAST(count(DISTINCT loaded_at) AS INTEGER) AS deliveries,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
         count(*) AS "rows"
  FROM index_feed GROUP BY series_code, model, "time"
), uniq AS (
  SELECT series_code, model, "time", count(*) AS n
  FROM (SELECT DISTINCT * FROM index_feed) GROUP BY series_code, model, "time"
), cells AS (
  SELECT series_code, model, "time",
         count(DISTINCT loaded_at) > 1
         AND count(DISTINCT CASE WHEN index_value IS NULL THEN 'null'
                                 WHEN isnan(index_value) THEN 'nan'
                                 ELSE CAST(index_value AS VARCHAR) END) > 1 AS changed
  FROM index_feed GROUP BY series_code, model, "time", lead, member, valid_time
), corrected AS (
  SELECT series_code, model, "time", bool_or(changed) AS corrected
  FROM cells GROUP BY series_code, model, "time"
)
SELECT r.series_code, r.model, r."time" AS init_date, r.deliveries, r.first_loaded_at,
       r.last_loaded_at, CAST(CAST(r.first_loaded_at AS DATE) - r."time" AS INTEGER) AS days_late,
       r."rows", r."rows" - u.n AS repeated_rows, c.corrected
FROM runs r
JOIN uniq u ON r.series_code = u.series_code AND r.model = u.model AND r."time" = u."time"
JOIN corrected c ON r.series_code = c.series_code AND r.model = c.model AND r."time" = c."time"
"""

INDEX_RUN_GAPS_SQL = """
WITH spans AS (
  SELECT series_code, model, min("time") AS lo, max("time") AS hi
  FROM index_feed GROUP BY series_code, model
), days AS (
  SELECT series_code, model, CAST(d AS DATE) AS missing_run
  FROM spans, LATERAL generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)
)
SELECT d.series_code, d.model, d.missing_run FROM days d
JOIN spans s ON d.series_code = s.series_code AND d.model = s.model
WHERE d.missing_run > s.lo AND d.missing_run < s.hi
  AND NOT EXISTS (SELECT 1 FROM index_feed f WHERE f.series_code = d.series_code
                  AND f.model = d.model AND f."time" = d.missing_run)
"""

INDEX_PENDING_RUNS_SQL = """
SELECT f.series_code, f.model, f."time" AS init_date,
       CAST(count(DISTINCT f.lead) AS INTEGER) AS leads
FROM index_feed f
WHERE f.lead BETWEEN 1 AND 7 AND f.valid_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM index_archive a WHERE a.series_code = f.series_code
                  AND a.model = f.model AND a.init_date = f."time")
GROUP BY f.series_code, f.model, f."time"
"""
