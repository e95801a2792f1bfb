"""Station products: daypart outlooks of temperature, wind speed and wind direction.

A stream is (site_id, model) and a run is (site_id, model, init_date). A run may be
delivered several times; it uses its valid payload with the earliest `received_at`, then
the least `payload_id`. Hours are reduced per member and day first (daypart means, peaks,
circular mean directions), then spread across members per day.

Plan shape: payloads are read once and exploded into member-hour rows inside the task that
reads them, with the variables that the product needs and no others. One fused aggregate per
(payload, member, day) and one per (payload, day) follow, each combined map-side. One more row
per payload goes along, so that each run's payload is chosen from the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparts import parse_hourly_time
from ..operators.members import member_daily
from ..operators.runs import missing_days, of_first_delivery
from ..operators.spread import PRODUCT_COLUMNS, ensemble_spreads
from ..schemas import (
    DAYPARTS,
    LEAD_MAX,
    LEAD_MIN,
    MEMBER_HOURS_SCHEMA,
    STATION_ARCHIVES,
    STATION_RUN,
    STATION_STREAM,
    column_names,
)
from ..sources.payloads import (
    PAYLOAD_META,
    TIME_KEY,
    VARIABLES,
    hours_of_series,
    member_inventory,
    payload_quarantine,
    typed_payloads,
    unpack_member_hours,
    valid_payloads,
    with_rejection,
)
from ..tables import read_table, reused

_PARTS = [name for name, _, _ in DAYPARTS]

# A run uses its valid payload that comes first by these.
DELIVERY = ("received_at", "payload_id")

# The hourly variable that each member-day statistic is made from, and those of each product.
MEMBER_STATISTICS = (
    {f"{p}_mean": "temperature" for p in _PARTS} | {"daily_max": "temperature"}
    | {f"{p}_max": "wind_speed" for p in _PARTS} | {f"{p}_gust_max": "wind_gust" for p in _PARTS}
    | {f"{p}_dir": "wind_direction" for p in _PARTS})
PRODUCT_VARIABLES = {
    "temperature": ("temperature",),
    "wind_speed": ("wind_speed", "wind_gust"),
    "wind_direction": ("wind_direction",),
}


def station_member_hours(payloads: DataFrame) -> DataFrame:
    """Every valid payload unpacked to one typed row per complete member and hour."""
    return unpack_member_hours(prepared_payloads(payloads)).select(*column_names(MEMBER_HOURS_SCHEMA))


def prepared_payloads(payloads: DataFrame) -> DataFrame:
    """Typed payload columns the products read."""
    return typed_payloads(payloads).select(*PAYLOAD_META, "hourly")


def run_member_daily(payloads: DataFrame, statistics: Sequence[str] = MEMBER_STATISTICS) -> DataFrame:
    """Per run, member and day of the run's chosen payload: the member-day `statistics`."""
    hours = unpack_member_hours(prepared_payloads(payloads), _variables_of(statistics), marked=True)
    cell = ["forecast_date", "lead_time_days", "member"]
    daily = member_daily(hours, ["received_at"]).select(*STATION_RUN, *DELIVERY, *cell, *statistics)
    return of_first_delivery(daily, STATION_RUN, DELIVERY, cell).drop("received_at")


def member_daily_temperature(payloads: DataFrame) -> DataFrame:
    return _of_members(payloads, [*(f"{p}_mean" for p in _PARTS), "daily_max"])


def member_daily_wind(payloads: DataFrame) -> DataFrame:
    return _of_members(payloads, [*(f"{p}_max" for p in _PARTS), *(f"{p}_gust_max" for p in _PARTS)])


def member_daily_direction(payloads: DataFrame) -> DataFrame:
    return _of_members(payloads, [f"{p}_dir" for p in _PARTS])


def _of_members(payloads: DataFrame, statistics: Sequence[str]) -> DataFrame:
    return run_member_daily(payloads, statistics).select(
        *STATION_RUN, "member", "forecast_date", "lead_time_days", *statistics)


def _variables_of(statistics: Sequence[str]) -> list[str]:
    """The hourly variables that these member-day statistics are made from."""
    return [v for v in VARIABLES if any(MEMBER_STATISTICS[s] == v for s in statistics)]


def _product_variables(products: Sequence[str]) -> list[str]:
    return [v for v in VARIABLES if any(v in PRODUCT_VARIABLES[p] for p in products)]


def _spreads_of_hours(hours: DataFrame, products: Sequence[str], lo: int, hi: int) -> DataFrame:
    # The rows that stand for whole payloads have no lead, and are needed to choose among them.
    daily = member_daily(hours, ["received_at"]).where(
        F.col("lead_time_days").isNull() | F.col("lead_time_days").between(lo, hi))
    columns = [c for p in products for c in PRODUCT_COLUMNS[p]]
    day = ["forecast_date", "lead_time_days"]
    spreads = ensemble_spreads(daily, ["received_at"]).select(*STATION_RUN, *DELIVERY, *day, *columns, "has_morning")
    return of_first_delivery(spreads, STATION_RUN, DELIVERY, day).drop(*DELIVERY)


def day_spreads(payloads: DataFrame, lo: int, hi: int, products: Sequence[str] = tuple(STATION_ARCHIVES)) -> DataFrame:
    """`run_spreads` with the days that have no morning hours too, told apart by `has_morning`."""
    hours = unpack_member_hours(prepared_payloads(payloads), _product_variables(products), marked=True)
    return _spreads_of_hours(hours, products, lo, hi)


def run_spreads(
    payloads: DataFrame, lo: int = LEAD_MIN, hi: int = LEAD_MAX, products: Sequence[str] = tuple(STATION_ARCHIVES)
) -> DataFrame:
    """The columns of `products` per run and day with lead lo..hi and a morning hour.

    Days without morning hours are dropped; a day without evening hours keeps null
    evening cells.
    """
    return day_spreads(payloads, lo, hi, products).where("has_morning").drop("has_morning")


def spreads_of_series(
    series: DataFrame, products: Sequence[str] = tuple(STATION_ARCHIVES), lo: int = LEAD_MIN, hi: int = LEAD_MAX
) -> DataFrame:
    """`run_spreads` from stored `member_series` rows, of which only what `products` need is read."""
    hours = hours_of_series(series, _product_variables(products), marked=True)
    return _spreads_of_hours(hours, products, lo, hi).where("has_morning").drop("has_morning")


def spreads_from_hours(
    hours: DataFrame, chosen: DataFrame, lo: int = LEAD_MIN, hi: int = LEAD_MAX
) -> DataFrame:
    """`run_spreads` from landed member-hour rows and the payload chosen for each run.

    The choice is applied after both aggregates, on one row per payload and day, so a
    run with many deliveries is spread over many tasks until then.
    """
    daily = member_daily(hours).where(F.col("lead_time_days").between(lo, hi))
    spreads = ensemble_spreads(daily).where(F.col("has_morning"))
    return spreads.join(chosen, [*STATION_RUN, "payload_id"]).drop("payload_id", "has_morning")


def product_rows(spreads: DataFrame, product: str) -> DataFrame:
    """Archive rows of one product from `run_spreads` output."""
    return spreads.select(
        *STATION_RUN, "forecast_date", "lead_time_days", *PRODUCT_COLUMNS[product]
    )


def temperature_outlook(payloads: DataFrame) -> DataFrame:
    return product_rows(run_spreads(payloads, products=["temperature"]), "temperature")


def wind_speed_outlook(payloads: DataFrame) -> DataFrame:
    return product_rows(run_spreads(payloads, products=["wind_speed"]), "wind_speed")


def wind_direction_outlook(payloads: DataFrame) -> DataFrame:
    return product_rows(run_spreads(payloads, products=["wind_direction"]), "wind_direction")


def received_by(payloads: DataFrame, instant: datetime | str) -> DataFrame:
    return payloads.where(F.col("received_at") <= F.lit(instant).cast("timestamp_ntz"))


def temperature_outlook_as_of(payloads: DataFrame, instant: datetime | str) -> DataFrame:
    """The temperature outlook as computed at `instant`, from payloads received by then."""
    return temperature_outlook(received_by(typed_payloads(payloads), instant))


def wind_speed_outlook_as_of(payloads: DataFrame, instant: datetime | str) -> DataFrame:
    """The wind-speed outlook as computed at `instant`, from payloads received by then."""
    return wind_speed_outlook(received_by(typed_payloads(payloads), instant))


def wind_direction_outlook_as_of(payloads: DataFrame, instant: datetime | str) -> DataFrame:
    """The wind-direction outlook as computed at `instant`, from payloads received by then."""
    return wind_direction_outlook(received_by(typed_payloads(payloads), instant))


def member_matrix(daily: DataFrame, statistic: str, members: list[str] | None = None) -> DataFrame:
    """One row per run and day, one column per member, holding one member-day statistic.

    `daily` is `run_member_daily` output. Columns are named after the member suffix
    (`control` for the empty suffix); a name that is taken already, whatever its case, gets a
    number added. Without a member list the distinct labels are looked up.
    """
    if members is None:
        members = sorted(r[0] for r in daily.select("member").distinct().collect())
    keys = (*STATION_RUN, "forecast_date", "lead_time_days")
    names: list[str] = []
    for member in members:
        plain = member.lstrip("_") or "control"
        taken = {n.lower() for n in (*keys, *names)}
        free = (n for n in chain([plain], (f"{plain}_{i}" for i in count(2))) if n.lower() not in taken)
        names.append(next(free))
    return daily.groupBy(*STATION_RUN, "forecast_date", "lead_time_days").agg(
        *[F.max(F.when(F.col("member") == m, F.col(statistic))).alias(n)
          for m, n in zip(members, names, strict=True)])


def station_delivery_audit(payloads: DataFrame) -> DataFrame:
    """Per run: deliveries, invalid ones, the payload used, lateness and its first hour."""
    payloads = typed_payloads(payloads)
    times = F.element_at(F.col("hourly"), F.lit(TIME_KEY))
    checked = with_rejection(payloads).select(
        *STATION_RUN,
        "payload_id",
        "received_at",
        F.col("reason").isNotNull().alias("_invalid"),
        # Valid time texts are fixed-width `YYYY-MM-DDTHH:MM`, so the least text is the
        # earliest hour; only that one is parsed.
        parse_hourly_time(F.array_min(times)).alias("_first_hour"),
    )
    pick = F.min(
        F.when(~F.col("_invalid"), F.struct("received_at", "payload_id", "_first_hour"))
    )
    return checked.groupBy(*STATION_RUN).agg(
        F.count(F.lit(1)).cast("int").alias("deliveries"),
        F.sum(F.col("_invalid").cast("int")).cast("int").alias("invalid"),
        pick["payload_id"].alias("chosen_payload_id"),
        F.min("received_at").alias("first_received_at"),
        pick["_first_hour"].alias("first_hour"),
    ).select(
        *STATION_RUN,
        "deliveries",
        "invalid",
        "chosen_payload_id",
        "first_received_at",
        F.datediff(F.to_date("first_received_at"), F.col("init_date")).cast("int").alias("days_late"),
        "first_hour",
    )


def station_run_gaps(payloads: DataFrame) -> DataFrame:
    """Run dates with no payload strictly inside each station stream's span."""
    return missing_days(
        typed_payloads(payloads).select(*STATION_STREAM, "init_date"),
        STATION_STREAM,
        "init_date",
        "missing_run",
    )


def usable_runs(payloads: DataFrame) -> DataFrame:
    return valid_payloads(typed_payloads(payloads).select(*STATION_RUN, "hourly")).select(
        *STATION_RUN
    ).distinct()


def station_pending_runs(payloads: DataFrame, archives: dict[str, DataFrame]) -> DataFrame:
    """Usable runs missing from each station archive, one row per run and archive."""
    usable = reused(usable_runs(payloads))
    parts = [
        usable.join(archives[name].select(*STATION_RUN).distinct(), list(STATION_RUN), "left_anti").withColumn(
            "archive", F.lit(name)
        )
        for name in STATION_ARCHIVES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Path-level entry points: each reads the landed tables under `tables_dir`.


def station_member_hours_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_member_hours(read_table(spark, tables_dir, "station_payloads"))


def payload_members_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_inventory(read_table(spark, tables_dir, "station_payloads"))


def station_payload_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_quarantine(typed_payloads(read_table(spark, tables_dir, "station_payloads")))


def member_daily_temperature_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_daily_temperature(read_table(spark, tables_dir, "station_payloads"))


def member_daily_wind_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_daily_wind(read_table(spark, tables_dir, "station_payloads"))


def member_daily_direction_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_daily_direction(read_table(spark, tables_dir, "station_payloads"))


def member_matrix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members side by side for the daily maximum temperature."""
    daily = run_member_daily(read_table(spark, tables_dir, "station_payloads"))
    return member_matrix(daily, "daily_max")


def temperature_outlook_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_outlook(read_table(spark, tables_dir, "station_payloads"))


def wind_speed_outlook_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wind_speed_outlook(read_table(spark, tables_dir, "station_payloads"))


def wind_direction_outlook_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wind_direction_outlook(read_table(spark, tables_dir, "station_payloads"))


def station_delivery_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_delivery_audit(read_table(spark, tables_dir, "station_payloads"))


def station_run_gaps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_run_gaps(read_table(spark, tables_dir, "station_payloads"))


def station_pending_runs_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    archives = {
        name: read_table(spark, tables_dir, f"{name}_archive") for name in STATION_ARCHIVES
    }
    return station_pending_runs(read_table(spark, tables_dir, "station_payloads"), archives)


# Reference SQL (DuckDB, over the landed tables as views) stating what the station
# products return; the tests compare the DataFrame plans above with it.

_PAYLOAD_CHECKS_SQL = r"""
  SELECT *, CASE
      WHEN NOT map_contains(hourly, 'time') THEN 'no_time'
      WHEN list_bool_or(list_transform(times, lambda t: t IS NULL
           OR NOT regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}')
           OR try_strptime(t, '%Y-%m-%dT%H:%M') IS NULL)) THEN 'bad_time'
      WHEN list_bool_or(list_transform(map_values(hourly),
           lambda a: coalesce(len(a), -1) <> len(times))) THEN 'length_mismatch'
      WHEN len(members) = 0 THEN 'no_members'
    END AS reason
  FROM (
    SELECT payload_id, site_id, model, init_date, received_at, hourly,
           map_extract_value(hourly, 'time') AS times,
           list_filter(
             list_transform(list_filter(map_keys(hourly), lambda k: starts_with(k, 'temperature_2m')),
                            lambda k: substr(k, 15)),
             lambda s: map_contains(hourly, 'wind_speed_10m' || s)
                       AND map_contains(hourly, 'wind_direction_10m' || s)) AS members
    FROM station_payloads) p
"""

STATION_PAYLOAD_QUARANTINE_SQL = f"""
SELECT payload_id, site_id, model, init_date, reason FROM ({_PAYLOAD_CHECKS_SQL}) c
WHERE reason IS NOT NULL
"""


def _num(expr: str) -> str:
    return f"(CASE WHEN isnan(TRY_CAST({expr} AS DOUBLE)) THEN NULL ELSE TRY_CAST({expr} AS DOUBLE) END)"


STATION_MEMBER_HOURS_SQL = f"""
SELECT payload_id, site_id, model, init_date, member, ts AS "time",
       CAST(ts AS DATE) AS forecast_date, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(CAST(ts AS DATE) - init_date AS INTEGER) AS lead_time_days,
       {_num("map_extract_value(hourly, 'temperature_2m' || member)[i]")} AS temperature,
       {_num("map_extract_value(hourly, 'wind_speed_10m' || member)[i]")} AS wind_speed,
       {_num("map_extract_value(hourly, 'wind_direction_10m' || member)[i]")} AS wind_direction,
       {_num("map_extract_value(hourly, 'wind_gusts_10m' || member)[i]")} AS wind_gust
FROM (
  SELECT c.*, u.member, g.i, strptime(c.times[g.i], '%Y-%m-%dT%H:%M') AS ts
  FROM ({_PAYLOAD_CHECKS_SQL}) c, unnest(c.members) AS u(member),
       generate_series(1, len(c.times)) AS g(i)
  WHERE c.reason IS NULL) h
"""


def _fold(expr: str) -> str:
    return f"(((({expr}) % 360) + 360) % 360)"


def _in_part(part: str) -> str:
    bounds = {name: (lo, hi) for name, lo, hi in DAYPARTS}[part]
    return f"hour >= {bounds[0]} AND hour < {bounds[1]}"


CHOSEN_PAYLOADS_SQL = f"""
  SELECT site_id, model, init_date, first(payload_id ORDER BY received_at, payload_id) AS payload_id
  FROM ({_PAYLOAD_CHECKS_SQL}) c WHERE reason IS NULL
  GROUP BY site_id, model, init_date
"""

RUN_MEMBER_DAILY_SQL = f"""
SELECT h.site_id, h.model, h.init_date, h.payload_id, h.member, h.forecast_date,
       min(h.lead_time_days) AS lead_time_days,
       {", ".join(f"avg(CASE WHEN {_in_part(p)} THEN temperature END) AS {p}_mean" for p in _PARTS)},
       max(temperature) AS daily_max,
       {", ".join(f"max(CASE WHEN {_in_part(p)} THEN wind_speed END) AS {p}_max" for p in _PARTS)},
       {", ".join(f"max(CASE WHEN {_in_part(p)} THEN wind_gust END) AS {p}_gust_max" for p in _PARTS)},
       {", ".join(
           _fold(f"degrees(atan2(avg(CASE WHEN {_in_part(p)} THEN sin(radians(wind_direction)) END), "
                 f"avg(CASE WHEN {_in_part(p)} THEN cos(radians(wind_direction)) END)))") + f" AS {p}_dir"
           for p in _PARTS)},
       bool_or({_in_part("morning")}) AS has_morning
FROM ({STATION_MEMBER_HOURS_SQL}) h
JOIN ({CHOSEN_PAYLOADS_SQL}) c
  ON h.site_id = c.site_id AND h.model = c.model AND h.init_date = c.init_date
 AND h.payload_id = c.payload_id
GROUP BY h.site_id, h.model, h.init_date, h.payload_id, h.member, h.forecast_date
"""

MEMBER_DAILY_TEMPERATURE_SQL = f"""
SELECT site_id, model, init_date, member, forecast_date, lead_time_days,
       morning_mean, afternoon_mean, evening_mean, daily_max FROM ({RUN_MEMBER_DAILY_SQL}) d
"""

MEMBER_DAILY_WIND_SQL = f"""
SELECT site_id, model, init_date, member, forecast_date, lead_time_days,
       morning_max, afternoon_max, evening_max,
       morning_gust_max, afternoon_gust_max, evening_gust_max FROM ({RUN_MEMBER_DAILY_SQL}) d
"""

MEMBER_DAILY_DIRECTION_SQL = f"""
SELECT site_id, model, init_date, member, forecast_date, lead_time_days,
       morning_dir, afternoon_dir, evening_dir FROM ({RUN_MEMBER_DAILY_SQL}) d
"""


def linear_sql(seg: str) -> str:
    return (f"min({seg}) AS {seg}_low, max({seg}) AS {seg}_high, "
            f"avg({seg}) AS {seg}_mean, var_samp({seg}) AS {seg}_var")


def circular_sql(seg: str) -> str:
    x = f"avg(cos(radians({seg})))"
    y = f"avg(sin(radians({seg})))"
    r = f"sqrt({x} * {x} + {y} * {y})"
    mean = _fold(f"degrees(atan2({y}, {x}))")
    sd = f"least(degrees(sqrt(-2 * ln(greatest(least({r}, 1.0), 1e-6)))), 180.0)"
    return (f"{_fold(f'{mean} - {sd}')} AS {seg}_low, {_fold(f'{mean} + {sd}')} AS {seg}_high, "
            f"{mean} AS {seg}_mean, 1 - {r} AS {seg}_var")


_SPREADS_FROM = f"""
FROM ({RUN_MEMBER_DAILY_SQL}) d
WHERE lead_time_days BETWEEN {LEAD_MIN} AND {LEAD_MAX}
GROUP BY site_id, model, init_date, forecast_date, lead_time_days
HAVING bool_or(has_morning)
"""

TEMPERATURE_OUTLOOK_SQL = f"""
SELECT site_id, model, init_date, forecast_date, lead_time_days,
       {", ".join(linear_sql(s) for s in ("morning_mean", "afternoon_mean", "evening_mean", "daily_max"))}
{_SPREADS_FROM}
"""

WIND_SPEED_OUTLOOK_SQL = f"""
SELECT site_id, model, init_date, forecast_date, lead_time_days,
       {", ".join(linear_sql(f"{p}_max") for p in _PARTS)},
       {", ".join(f"avg({p}_gust_max) AS {p}_gust_mean" for p in _PARTS)}
{_SPREADS_FROM}
"""

WIND_DIRECTION_OUTLOOK_SQL = f"""
SELECT site_id, model, init_date, forecast_date, lead_time_days,
       {", ".join(circular_sql(f"{p}_dir") for p in _PARTS)}
{_SPREADS_FROM}
"""

PAYLOAD_MEMBERS_SQL = """
SELECT payload_id, s AS member,
       map_contains(hourly, 'wind_speed_10m' || s) AND map_contains(hourly, 'wind_direction_10m' || s) AS complete,
       map_contains(hourly, 'wind_gusts_10m' || s) AS has_gust,
       CAST(len(map_extract_value(hourly, 'temperature_2m' || s)) AS INTEGER) AS hours,
       CAST(coalesce(len(list_filter(map_extract_value(hourly, 'temperature_2m' || s), lambda v: v IS NULL)), 0)
          + coalesce(len(list_filter(map_extract_value(hourly, 'wind_speed_10m' || s), lambda v: v IS NULL)), 0)
          + coalesce(len(list_filter(map_extract_value(hourly, 'wind_direction_10m' || s), lambda v: v IS NULL)), 0)
         AS INTEGER) AS null_values
FROM station_payloads,
     unnest(list_transform(list_filter(map_keys(hourly), lambda k: starts_with(k, 'temperature_2m')),
                           lambda k: substr(k, 15))) AS u(s)
"""

STATION_DELIVERY_AUDIT_SQL = f"""
SELECT site_id, model, init_date,
       CAST(count(*) AS INTEGER) AS deliveries,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS INTEGER) AS invalid,
       first(payload_id ORDER BY received_at, payload_id) FILTER (WHERE reason IS NULL) AS chosen_payload_id,
       min(received_at) AS first_received_at,
       CAST(CAST(min(received_at) AS DATE) - init_date AS INTEGER) AS days_late,
       first(list_min(list_transform(times, lambda t: try_strptime(t, '%Y-%m-%dT%H:%M')))
             ORDER BY received_at, payload_id) FILTER (WHERE reason IS NULL) AS first_hour
FROM ({_PAYLOAD_CHECKS_SQL}) c
GROUP BY site_id, model, init_date
"""

STATION_RUN_GAPS_SQL = """
WITH spans AS (
  SELECT site_id, model, min(init_date) AS lo, max(init_date) AS hi
  FROM station_payloads GROUP BY site_id, model
), days AS (
  SELECT site_id, model, lo, hi, CAST(d AS DATE) AS missing_run
  FROM spans, LATERAL generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)
)
SELECT site_id, model, missing_run FROM days d
WHERE missing_run > lo AND missing_run < hi
  AND NOT EXISTS (SELECT 1 FROM station_payloads p WHERE p.site_id = d.site_id
                  AND p.model = d.model AND p.init_date = d.missing_run)
"""

STATION_PENDING_RUNS_SQL = f"""
WITH usable AS (
  SELECT DISTINCT site_id, model, init_date FROM ({_PAYLOAD_CHECKS_SQL}) c WHERE reason IS NULL
)
SELECT u.*, 'temperature' AS archive FROM usable u WHERE NOT EXISTS (SELECT 1 FROM temperature_archive a
  WHERE a.site_id = u.site_id AND a.model = u.model AND a.init_date = u.init_date)
UNION ALL
SELECT u.*, 'wind_speed' FROM usable u WHERE NOT EXISTS (SELECT 1 FROM wind_speed_archive a
  WHERE a.site_id = u.site_id AND a.model = u.model AND a.init_date = u.init_date)
UNION ALL
SELECT u.*, 'wind_direction' FROM usable u WHERE NOT EXISTS (SELECT 1 FROM wind_direction_archive a
  WHERE a.site_id = u.site_id AND a.model = u.model AND a.init_date = u.init_date)
"""
