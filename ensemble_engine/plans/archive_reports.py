"""Reports over the outlook archives: audits, revisions, spread trends and consistency.

Archives are append-only and may hold repeated rows, partial runs and, in the direction
archive, rows of an older linear definition. These reports read archives as they are and
never change them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.circular import R_CEIL, R_FLOOR, SD_CAP_DEGREES, circular_distance, fold_degrees
from ..operators.runs import missing_days
from ..schemas import (
    INDEX_ARCHIVE_SCHEMA,
    INDEX_RUN,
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
from ..sources.archives import check_layout
from ..tables import read_table

# Largest circular distance, in degrees, at which a stored bound still matches its formula.
INTERVAL_TOLERANCE_DEGREES = 1e-6


def _counted_rows(archive: DataFrame) -> DataFrame:
    """Distinct rows with their multiplicity `_n`."""
    return archive.groupBy(*archive.columns).agg(F.count(F.lit(1)).alias("_n"))


def _problems(rows: DataFrame, keys: list[str], checks: list[tuple[str, Column]]) -> DataFrame:
    """One row per row and failed check, with the row's keys and lead."""
    flagged = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda p: p.isNotNull()
    )
    return rows.select(*keys, "lead_time_days", F.explode(flagged).alias("problem"))


def _partial_runs(rows: DataFrame, run: list[str]) -> DataFrame:
    in_window = F.col("lead_time_days").between(LEAD_MIN, LEAD_MAX)
    return (
        rows.groupBy(*run)
        .agg(F.count_distinct(F.when(in_window, F.col("lead_time_days"))).alias("_leads"))
        .where(F.col("_leads") < LEAD_MAX - LEAD_MIN + 1)
        .select(*run, F.lit(None).cast("int").alias("lead_time_days"), F.lit("partial_run").alias("problem"))
    )


def _lead_mismatch() -> Column:
    return F.datediff("forecast_date", "init_date") != F.col("lead_time_days")


def index_archive_audit(archive: DataFrame) -> DataFrame:
    """Archive rows and runs that break the index archive's rules, one row per problem."""
    rows = _counted_rows(archive)
    low, high, mean, var = (F.col(c) for c in ("interval_low", "interval_high", "ensemble_mean", "ensemble_variance"))
    checks = [
        ("repeated_row", F.col("_n") > 1),
        ("lead_mismatch", _lead_mismatch()),
        ("lead_range", ~F.col("lead_time_days").between(LEAD_MIN, LEAD_MAX)),
        ("null_value", low.isNull() | high.isNull() | mean.isNull() | var.isNull()),
        ("bad_order", (low > mean) | (mean > high)),
        ("negative_variance", var < 0),
    ]
    run = list(INDEX_RUN)
    return _problems(rows, run, checks).unionByName(_partial_runs(rows, run)).distinct()


def _linear_checks(segments) -> list[tuple[str, Column]]:
    def col(seg, stat):
        return F.col(f"{seg}_{stat}")

    bad_order = [
        F.coalesce((col(s, "low") > col(s, "mean")) | (col(s, "mean") > col(s, "high")), F.lit(False))
        for s in segments
    ]
    negative = [F.coalesce(col(s, "var") < 0, F.lit(False)) for s in segments]
    return [
        ("bad_order", _any(bad_order)),
        ("negative_variance", _any(negative)),
    ]


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _direction_checks() -> list[tuple[str, Column]]:
    legacy, mismatch = [], []
    for seg in WIND_DIRECTION_SEGMENTS:
        low, high, mean, var = (F.col(f"{seg}_{s}") for s in ("low", "high", "mean", "var"))
        in_range = var.between(0.0, 1.0)
        legacy.append(F.coalesce(~in_range, F.lit(False)))
        r = F.least(F.greatest(F.lit(1.0) - var, F.lit(R_FLOOR)), F.lit(R_CEIL))
        sd = F.least(F.degrees(F.sqrt(-2.0 * F.log(r))), F.lit(SD_CAP_DEGREES))
        exp_low, exp_high = fold_degrees(mean - sd), fold_degrees(mean + sd)

        def off(stored, expected):
            return F.when(
                expected.isNotNull(),
                stored.isNull() | (circular_distance(stored, expected) > INTERVAL_TOLERANCE_DEGREES),
            ).otherwise(F.lit(False))

        mismatch.append(F.coalesce(in_range & (off(low, exp_low) | off(high, exp_high)), F.lit(False)))
    return [("legacy_direction", _any(legacy)), ("interval_mismatch", _any(mismatch))]


def station_archive_audit(archives: dict[str, DataFrame]) -> DataFrame:
    """Rows and runs breaking the rules of the temperature, wind-speed and direction archives."""
    run = list(STATION_RUN)
    out = None
    for name, archive in archives.items():
        rows = _counted_rows(archive)
        checks = [("repeated_row", F.col("_n") > 1), ("lead_mismatch", _lead_mismatch())]
        if name == "temperature":
            checks += _linear_checks(TEMPERATURE_SEGMENTS)
        elif name == "wind_speed":
            checks += _linear_checks(WIND_SPEED_SEGMENTS)
        else:
            checks += _direction_checks()
        found = _problems(rows, run, checks).unionByName(_partial_runs(rows, run))
        found = found.select(F.lit(name).alias("archive"), *run, "lead_time_days", "problem")
        out = found if out is None else out.unionByName(found)
    return out.distinct()


def broken_station_runs(name: str, archive: DataFrame) -> DataFrame:
    """Runs of one station archive in which, without repeated rows, the audit finds a problem or two
    rows have the same lead."""
    rows = archive.distinct()
    twice = rows.groupBy(*STATION_RUN, "lead_time_days").count().where("count > 1").select(*STATION_RUN)
    return station_archive_audit({name: rows}).select(*STATION_RUN).union(twice).distinct()


def index_forecast_revisions(archive: DataFrame) -> DataFrame:
    """How each archived forecast of a day changed from one run to the next.

    Repeated rows count once; several distinct rows of one run for one day are averaged.
    The window holds one row per run that forecast the day, so its size is bounded by the
    number of runs reaching that day, not by the archive's size.
    """
    per_run = (
        archive.distinct()
        .groupBy(*INDEX_STREAM, "forecast_date", "init_date")
        .agg(
            F.min("lead_time_days").alias("lead_time_days"),
            F.avg("ensemble_mean").alias("_mean"),
            F.avg("ensemble_variance").alias("_var"),
        )
    )
    w = Window.partitionBy(*INDEX_STREAM, "forecast_date").orderBy("init_date")
    return (
        per_run.select(
            *INDEX_STREAM,
            "forecast_date",
            "init_date",
            "lead_time_days",
            F.lag("init_date").over(w).alias("previous_init_date"),
            (F.col("_mean") - F.lag("_mean").over(w)).alias("revision"),
            (F.col("_var") - F.lag("_var").over(w)).alias("variance_change"),
        )
        .where(F.col("previous_init_date").isNotNull())
    )


def station_forecast_revisions(archive: DataFrame) -> DataFrame:
    """How each archived temperature forecast of a day changed from one run to the next.

    Per station stream and predicted day, runs are ordered by run date; each run with an
    earlier one gets, per segment, the change of the ensemble mean (`{segment}_revision`)
    and of the ensemble variance (`{segment}_var_change`) from the latest earlier run.
    Repeated rows count once; several distinct rows of one run for one day are averaged.
    The window holds one row per run reaching the day, so it is bounded by the lead range.
    """
    per_run = (
        archive.distinct()
        .groupBy(*STATION_STREAM, "forecast_date", "init_date")
        .agg(
            F.min("lead_time_days").alias("lead_time_days"),
            *[F.avg(f"{seg}_mean").alias(f"_{seg}_m") for seg in TEMPERATURE_SEGMENTS],
            *[F.avg(f"{seg}_var").alias(f"_{seg}_v") for seg in TEMPERATURE_SEGMENTS],
        )
    )
    w = Window.partitionBy(*STATION_STREAM, "forecast_date").orderBy("init_date")
    changes = []
    for seg in TEMPERATURE_SEGMENTS:
        changes.append((F.col(f"_{seg}_m") - F.lag(f"_{seg}_m").over(w)).alias(f"{seg}_revision"))
    for seg in TEMPERATURE_SEGMENTS:
        changes.append((F.col(f"_{seg}_v") - F.lag(f"_{seg}_v").over(w)).alias(f"{seg}_var_change"))
    return per_run.select(
        *STATION_STREAM,
        "forecast_date",
        "init_date",
        "lead_time_days",
        F.lag("init_date").over(w).alias("previous_init_date"),
        *changes,
    ).where(F.col("previous_init_date").isNotNull())


def index_spread_by_lead(archive: DataFrame) -> DataFrame:
    """Average archived spread per model and lead, repeated rows counted once."""
    return (
        archive.distinct()
        .groupBy("model", "lead_time_days")
        .agg(
            F.count_distinct("series_code", "init_date").alias("runs"),
            F.avg("ensemble_variance").alias("mean_variance"),
            F.avg(F.col("interval_high") - F.col("interval_low")).alias("mean_range"),
        )
    )


def latest_station_outlook(archive: DataFrame) -> DataFrame:
    """The distinct rows of each station stream's newest archived temperature run."""
    latest = archive.groupBy(*STATION_STREAM).agg(F.max("init_date").alias("init_date"))
    return archive.join(latest, [*STATION_STREAM, "init_date"], "left_semi").distinct()


def station_spread_by_lead(archive: DataFrame) -> DataFrame:
    """Average archived temperature variance per model, lead and segment."""
    return (
        archive.distinct()
        .groupBy("model", "lead_time_days")
        .agg(
            F.count_distinct("site_id", "init_date").alias("runs"),
            *[F.avg(f"{seg}_var").alias(f"{seg}_var_avg") for seg in TEMPERATURE_SEGMENTS],
        )
    )


def station_archive_scan(archives: dict[str, DataFrame]) -> DataFrame:
    """Row and run counts of each station archive, after checking its fixed layout."""
    out = None
    for name, schema in STATION_ARCHIVES.items():
        df = check_layout(archives[name], schema, f"{name} archive")
        summary = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(*STATION_RUN).alias("runs"),
            F.min("init_date").alias("first_run"),
            F.max("init_date").alias("last_run"),
        ).select(F.lit(name).alias("archive"), "rows", "runs", "first_run", "last_run")
        out = summary if out is None else out.unionByName(summary)
    return out


def archives_out_of_step(archives: dict[str, DataFrame]) -> DataFrame:
    """Station runs present in some but not all of the three archives."""
    flags = [f"in_{name}" for name in STATION_ARCHIVES]
    keyed = None
    for name in STATION_ARCHIVES:
        part = archives[name].select(*STATION_RUN).distinct().select(
            *STATION_RUN, *[F.lit(f == f"in_{name}").alias(f) for f in flags]
        )
        keyed = part if keyed is None else keyed.unionByName(part)
    merged = keyed.groupBy(*STATION_RUN).agg(*[F.bool_or(f).alias(f) for f in flags])
    return merged.where(~(F.col(flags[0]) & F.col(flags[1]) & F.col(flags[2])))


def index_archive_run_gaps(archive: DataFrame) -> DataFrame:
    """Days inside each archived index stream's span on which no run was stored."""
    return missing_days(archive, INDEX_STREAM, "init_date", "missing_run")


def compact_rows(archive: DataFrame) -> DataFrame:
    """Distinct archive rows; rows differing in any column all stay, nulls compare equal."""
    return archive.distinct()


# Path-level entry points: each reads the archives under `tables_dir`.


def _station_archives(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, f"{name}_archive") for name in STATION_ARCHIVES}


def _index_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "index_archive")
    return check_layout(df.select(*column_names(INDEX_ARCHIVE_SCHEMA)), INDEX_ARCHIVE_SCHEMA)


def index_archive_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_archive_audit(_index_archive(spark, tables_dir))


def station_archive_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_archive_audit(_station_archives(spark, tables_dir))


def index_forecast_revisions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_forecast_revisions(_index_archive(spark, tables_dir))


def station_forecast_revisions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_forecast_revisions(_station_archives(spark, tables_dir)["temperature"])


def index_spread_by_lead_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_spread_by_lead(_index_archive(spark, tables_dir))


def latest_station_outlook_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_station_outlook(read_table(spark, tables_dir, "temperature_archive"))


def station_spread_by_lead_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_spread_by_lead(read_table(spark, tables_dir, "temperature_archive"))


def station_archive_scan_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_archive_scan(_station_archives(spark, tables_dir))


def archives_out_of_step_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archives_out_of_step(_station_archives(spark, tables_dir))


def index_archive_run_gaps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_archive_run_gaps(_index_archive(spark, tables_dir))


# Reference SQL (DuckDB, over the archives as views) stating what the reports return;
# the tests compare the DataFrame plans above with it.

INDEX_ARCHIVE_AUDIT_SQL = """
WITH counted AS (
  SELECT *, count(*) AS n FROM index_archive
  GROUP BY series_code, model, init_date, forecast_date, lead_time_days,
           interval_low, interval_high, ensemble_mean, ensemble_variance
), row_problems AS (
  SELECT series_code, model, init_date, lead_time_days, 'repeated_row' AS problem FROM counted WHERE n > 1
  UNION ALL SELECT series_code, model, init_date, lead_time_days, 'lead_mismatch' FROM counted
    WHERE forecast_date - init_date <> lead_time_days
  UNION ALL SELECT series_code, model, init_date, lead_time_days, 'lead_range' FROM counted
    WHERE lead_time_days NOT BETWEEN 1 AND 7
  UNION ALL SELECT series_code, model, init_date, lead_time_days, 'null_value' FROM counted
    WHERE interval_low IS NULL OR interval_high IS NULL OR ensemble_mean IS NULL OR ensemble_variance IS NULL
  UNION ALL SELECT series_code, model, init_date, lead_time_days, 'bad_order' FROM counted
    WHERE interval_low > ensemble_mean OR ensemble_mean > interval_high
  UNION ALL SELECT series_code, model, init_date, lead_time_days, 'negative_variance' FROM counted
    WHERE ensemble_variance < 0
), run_problems AS (
  SELECT series_code, model, init_date, CAST(NULL AS INTEGER) AS lead_time_days, 'partial_run' AS problem
  FROM index_archive GROUP BY series_code, model, init_date
  HAVING count(DISTINCT CASE WHEN lead_time_days BETWEEN 1 AND 7 THEN lead_time_days END) < 7
)
SELECT DISTINCT * FROM (SELECT * FROM row_problems UNION ALL SELECT * FROM run_problems)
"""

INDEX_FORECAST_REVISIONS_SQL = """
WITH per_run AS (
  SELECT series_code, model, forecast_date, init_date, min(lead_time_days) AS lead_time_days,
         avg(ensemble_mean) AS m, avg(ensemble_variance) AS v
  FROM (SELECT DISTINCT * FROM index_archive)
  GROUP BY series_code, model, forecast_date, init_date
), lagged AS (
  SELECT *, lag(init_date) OVER w AS previous_init_date, lag(m) OVER w AS pm, lag(v) OVER w AS pv
  FROM per_run
  WINDOW w AS (PARTITION BY series_code, model, forecast_date ORDER BY init_date)
)
SELECT series_code, model, forecast_date, init_date, lead_time_days, previous_init_date,
       m - pm AS revision, v - pv AS variance_change
FROM lagged WHERE previous_init_date IS NOT NULL
"""

# Reference SQL (DuckDB) of the station revisions, over the temperature archive.
_SEGMENTS = ("morning_mean", "afternoon_mean", "evening_mean", "daily_max")
STATION_FORECAST_REVISIONS_SQL = f"""
WITH per_run AS (
  SELECT site_id, model, forecast_date, init_date, min(lead_time_days) AS lead_time_days,
         {", ".join(f"avg({s}_mean) AS {s}_m" for s in _SEGMENTS)},
         {", ".join(f"avg({s}_var) AS {s}_v" for s in _SEGMENTS)}
  FROM (SELECT DISTINCT * FROM temperature_archive)
  GROUP BY site_id, model, forecast_date, init_date
), lagged AS (
  SELECT *, lag(init_date) OVER w AS previous_init_date,
         {", ".join(f"lag({s}_m) OVER w AS {s}_pm" for s in _SEGMENTS)},
         {", ".join(f"lag({s}_v) OVER w AS {s}_pv" for s in _SEGMENTS)}
  FROM per_run
  WINDOW w AS (PARTITION BY site_id, model, forecast_date ORDER BY init_date)
)
SELECT site_id, model, forecast_date, init_date, lead_time_days, previous_init_date,
       {", ".join(f"{s}_m - {s}_pm AS {s}_revision" for s in _SEGMENTS)},
       {", ".join(f"{s}_v - {s}_pv AS {s}_var_change" for s in _SEGMENTS)}
FROM lagged WHERE previous_init_date IS NOT NULL
"""

INDEX_SPREAD_BY_LEAD_SQL = """
SELECT model, lead_time_days, count(DISTINCT (series_code, init_date)) AS runs,
       avg(ensemble_variance) AS mean_variance, avg(interval_high - interval_low) AS mean_range
FROM (SELECT DISTINCT * FROM index_archive)
GROUP BY model, lead_time_days
"""

INDEX_ARCHIVE_RUN_GAPS_SQL = """
WITH spans AS (
  SELECT series_code, model, min(init_date) AS lo, max(init_date) AS hi
  FROM index_archive GROUP BY series_code, model
), days AS (
  SELECT series_code, model, lo, hi, CAST(d AS DATE) AS missing_run
  FROM spans, LATERAL generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)
)
SELECT series_code, model, missing_run FROM days d
WHERE missing_run > lo AND missing_run < hi
  AND NOT EXISTS (SELECT 1 FROM index_archive a WHERE a.series_code = d.series_code
                  AND a.model = d.model AND a.init_date = d.missing_run)
"""

LATEST_STATION_OUTLOOK_SQL = """
SELECT DISTINCT t.* FROM temperature_archive t
JOIN (SELECT site_id, model, max(init_date) AS latest FROM temperature_archive
      GROUP BY site_id, model) l
  ON t.site_id = l.site_id AND t.model = l.model AND t.init_date = l.latest
"""

def _fold_sql(x: str) -> str:
    return f"((({x}) % 360 + 360) % 360)"


def _off_sql(stored: str, expected: str) -> str:
    d = _fold_sql(f"{stored} - {expected}")
    return (f"(CASE WHEN {expected} IS NULL THEN false "
            f"ELSE ({stored} IS NULL OR least({d}, 360 - {d}) > {INTERVAL_TOLERANCE_DEGREES}) END)")


def _station_audit_sql(name: str) -> str:
    if name == "wind_direction":
        legacy, mismatch = [], []
        for seg in WIND_DIRECTION_SEGMENTS:
            low, high, mean, var = (f"{seg}_{x}" for x in ("low", "high", "mean", "var"))
            sd = (f"least(degrees(sqrt(-2 * ln(least(greatest(1 - {var}, {R_FLOOR}), {R_CEIL})))), "
                  f"{SD_CAP_DEGREES})")
            legacy.append(f"coalesce(NOT ({var} BETWEEN 0 AND 1), false)")
            mismatch.append(
                f"coalesce(({var} BETWEEN 0 AND 1) AND ({_off_sql(low, _fold_sql(f'{mean} - {sd}'))} "
                f"OR {_off_sql(high, _fold_sql(f'{mean} + {sd}'))}), false)"
            )
        checks = [("legacy_direction", " OR ".join(legacy)), ("interval_mismatch", " OR ".join(mismatch))]
    else:
        segments = TEMPERATURE_SEGMENTS if name == "temperature" else WIND_SPEED_SEGMENTS
        order = [f"coalesce({s}_low > {s}_mean OR {s}_mean > {s}_high, false)" for s in segments]
        negative = [f"coalesce({s}_var < 0, false)" for s in segments]
        checks = [("bad_order", " OR ".join(order)), ("negative_variance", " OR ".join(negative))]
    checks = [("repeated_row", "_n > 1"),
              ("lead_mismatch", "forecast_date - init_date <> lead_time_days")] + checks
    row_parts = "\nUNION ALL\n".join(
        f"SELECT site_id, model, init_date, lead_time_days, '{p}' AS problem FROM counted WHERE {c}"
        for p, c in checks
    )
    return f"""
SELECT '{name}' AS archive, * FROM (
  WITH counted AS (SELECT *, count(*) AS _n FROM {name}_archive GROUP BY ALL)
  {row_parts}
  UNION ALL
  SELECT site_id, model, init_date, CAST(NULL AS INTEGER), 'partial_run' FROM {name}_archive
  GROUP BY site_id, model, init_date
  HAVING count(DISTINCT CASE WHEN lead_time_days BETWEEN 1 AND 7 THEN lead_time_days END) < 7
)"""


# Reference SQL (DuckDB) of the station archive audit over the three archives.
STATION_ARCHIVE_AUDIT_SQL = "SELECT DISTINCT * FROM (" + "\nUNION ALL\n".join(
    _station_audit_sql(name) for name in STATION_ARCHIVES
) + ")"

STATION_SPREAD_BY_LEAD_SQL = """
SELECT model, lead_time_days, count(DISTINCT (site_id, init_date)) AS runs,
       avg(morning_mean_var) AS morning_mean_var_avg, avg(afternoon_mean_var) AS afternoon_mean_var_avg,
       avg(evening_mean_var) AS evening_mean_var_avg, avg(daily_max_var) AS daily_max_var_avg
FROM (SELECT DISTINCT * FROM temperature_archive)
GROUP BY model, lead_time_days
"""

STATION_ARCHIVE_SCAN_SQL = """
SELECT 'temperature' AS archive, count(*) AS "rows", count(DISTINCT (site_id, model, init_date)) AS runs,
       min(init_date) AS first_run, max(init_date) AS last_run FROM temperature_archive
UNION ALL
SELECT 'wind_speed', count(*), count(DISTINCT (site_id, model, init_date)), min(init_date), max(init_date)
FROM wind_speed_archive
UNION ALL
SELECT 'wind_direction', count(*), count(DISTINCT (site_id, model, init_date)), min(init_date), max(init_date)
FROM wind_direction_archive
"""

ARCHIVES_OUT_OF_STEP_SQL = """
WITH keys AS (
  SELECT DISTINCT site_id, model, init_date FROM temperature_archive
  UNION SELECT DISTINCT site_id, model, init_date FROM wind_speed_archive
  UNION SELECT DISTINCT site_id, model, init_date FROM wind_direction_archive
), flagged AS (
  SELECT k.*,
    EXISTS (SELECT 1 FROM temperature_archive a WHERE a.site_id = k.site_id AND a.model = k.model AND a.init_date = k.init_date) AS in_temperature,
    EXISTS (SELECT 1 FROM wind_speed_archive a WHERE a.site_id = k.site_id AND a.model = k.model AND a.init_date = k.init_date) AS in_wind_speed,
    EXISTS (SELECT 1 FROM wind_direction_archive a WHERE a.site_id = k.site_id AND a.model = k.model AND a.init_date = k.init_date) AS in_wind_direction
  FROM keys k
)
SELECT * FROM flagged WHERE NOT (in_temperature AND in_wind_speed AND in_wind_direction)
"""
