"""Batch jobs that write: archive updates, backfills, landing, quarantine, compaction, export.

Each job takes its input DataFrames and the paths it writes to. Writes go through
`append_once`, so running a job again adds nothing, and a run already archived is never
changed. Station products share one computation: the run spreads are checkpointed once
and the three archives are fed from that checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.stats import nan_to_null
from ..operators.joins import rows_of_keys, within_values
from ..schemas import (
    INDEX_ARCHIVE_SCHEMA,
    INDEX_RUN,
    MEMBER_HOURS_SCHEMA,
    STATION_ARCHIVES,
    STATION_RUN,
    column_names,
)
from ..sources.archive_lock import sole_writer
from ..sources.archives import (
    ASIDE,
    PARQUET,
    STAGED,
    append_once,
    archive_exists,
    dealt_whole,
    export_csv,
    path_exists,
    read_archive,
    read_csv_archive,
    rename_path,
    settle_compaction,
    write_archive,
)
from ..sources.index_feed import index_feed_quarantine, typed_index_feed
from ..sources.payloads import (
    payload_quarantine,
    typed_payloads,
    unpack_member_hours,
    valid_payloads,
)
from .archive_reports import broken_station_runs
from .index import index_history, index_outlook
from .station import product_rows, run_spreads

PAYLOAD_QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("init_date", T.DateType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Payloads that one task unpacks, about; each becomes thousands of rows.
PAYLOADS_PER_GROUP = 16

WRITTEN_COLUMNS = ("archive", "site_id", "model", "init_date", "rows_written")


def archive_index_runs(
    spark: SparkSession, feed: DataFrame, archive_path: str, every_run: bool = False,
    fmt: str = PARQUET,
) -> DataFrame:
    """Summarise index runs and append each run not yet archived, once.

    The daily job (`every_run=False`) takes each stream's latest run; a backfill takes
    every run in the feed. Returns one row per appended run with `rows_written`.
    """
    feed = typed_index_feed(feed)
    # Rows are summarised where they are read, and archived runs are left out afterwards.
    rows = index_history(feed) if every_run else index_outlook(feed)
    return append_once(spark, rows, archive_path, INDEX_RUN, INDEX_ARCHIVE_SCHEMA, fmt)


def unarchived_runs(
    spark: SparkSession,
    runs: DataFrame,
    archives: list[tuple[str, T.StructType]],
    run_keys,
    fmt: str = PARQUET,
) -> DataFrame:
    """Distinct runs (columns `run_keys`) missing from at least one of the archives.

    `archives` lists (path, layout) pairs; an archive that does not exist yet lacks every
    run. Only the archives' key columns are read.
    """
    keys = list(run_keys)
    runs = runs.select(*keys).where(F.col("init_date").isNotNull()).distinct()
    out = None
    for path, schema in archives:
        if not archive_exists(spark, path):
            return runs
        stored = read_archive(spark, path, schema, fmt).select(*keys).distinct()
        part = runs.join(stored, keys, "left_anti")
        out = part if out is None else out.unionByName(part)
    return runs.limit(0) if out is None else out.distinct()


def set_aside_payloads(spark: SparkSession, payloads: DataFrame, quarantine_path: str) -> DataFrame:
    """Append unusable payloads, with their reason, to a quarantine table, once each."""
    rejected = payload_quarantine(typed_payloads(payloads))
    return append_once(
        spark, rejected, quarantine_path, ["payload_id"], PAYLOAD_QUARANTINE_SCHEMA
    )


def set_aside_index_rows(feed: DataFrame, quarantine_path: str) -> None:
    """Add the index feed rows that fail a check, with their reason, to a quarantine table. Rows
    that it holds already, as often as they occur, aren't added again."""
    spark, rows = feed.sparkSession, index_feed_quarantine(feed)
    if path_exists(spark, quarantine_path):
        rows = rows.exceptAll(spark.read.schema(rows.schema).parquet(quarantine_path)).checkpoint()
    rows.write.mode("append").parquet(quarantine_path)


def read_set_aside_payloads(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The payloads set aside so far; none when every payload was usable."""
    if not path_exists(spark, quarantine_path):
        return spark.createDataFrame([], PAYLOAD_QUARANTINE_SCHEMA)
    return read_archive(spark, quarantine_path, PAYLOAD_QUARANTINE_SCHEMA)


def archive_station_runs(
    spark: SparkSession,
    payloads: DataFrame,
    archive_paths: dict[str, str],
    quarantine_path: str | None = None,
    fmt: str = PARQUET,
) -> DataFrame:
    """Build the station products of every run and append each run once to each archive.

    `archive_paths` maps 'temperature', 'wind_speed' and 'wind_direction' to archive
    paths; each archive is checked on its own, so archives that fell out of step catch up.
    Returns one row per archive and appended run with `rows_written`.
    """
    payloads = typed_payloads(payloads)
    if quarantine_path is not None:
        set_aside_payloads(spark, payloads, quarantine_path)
    # Only the payloads of runs that some archive lacks are unpacked, unless these are very many; a
    # run keeps all its deliveries, so its chosen payload is the same as over the whole feed.
    archives = [(path, STATION_ARCHIVES[name]) for name, path in archive_paths.items()]
    missing = unarchived_runs(spark, payloads, archives, STATION_RUN, fmt)
    payloads = rows_of_keys(payloads, missing, STATION_RUN, pushed="init_date", wide=True)
    spreads = run_spreads(payloads, products=[n for n in STATION_ARCHIVES if n in archive_paths]).checkpoint(eager=True)
    out = None
    for name, schema in STATION_ARCHIVES.items():
        if name not in archive_paths:
            continue
        written = append_once(
            spark, product_rows(spreads, name), archive_paths[name], STATION_RUN, schema, fmt
        ).select(F.lit(name).alias("archive"), *STATION_RUN, "rows_written")
        out = written if out is None else out.unionByName(written)
    return out


def import_plain_archives(
    spark: SparkSession,
    source_path: str,
    streams: DataFrame,
    archive_path: str,
    schema: T.StructType,
    run_keys,
) -> DataFrame:
    """Take over CSV archives that hold one stream each and have no columns for its keys.

    Each archive lies in a folder `stream=<number>` under `source_path`; `streams` names the keys
    of each `stream` number. All rows of a run that the keyed archive lacks are added, repeats and
    partial runs included, so importing the same files again adds nothing. A file whose header
    isn't the layout without its keys, or whose stream isn't listed, stops the import. Returns one
    row per added run.
    """
    keys = [c for c in streams.columns if c != "stream"]
    plain = T.StructType([f for f in schema.fields if f.name not in keys])
    stored = read_csv_archive(spark, source_path, T.StructType([*plain, T.StructField("stream", T.LongType())]))
    listed = streams.withColumn("_listed", F.lit(True))
    unlisted = F.raise_error(F.concat(F.lit("no stream is listed with the number "), F.col("stream").cast("string")))
    rows = stored.join(listed, "stream", "left").withColumn("init_date", F.when(
        F.col("_listed"), F.col("init_date")).otherwise(unlisted.cast("date"))).select(*column_names(schema))
    return append_once(spark, rows, archive_path, run_keys, schema)


def archive_statistics(archive: DataFrame, schema: T.StructType) -> DataFrame:
    """An archive in long form: its keys, and one row per `statistic` with its `value`. NaN is null."""
    values = [f.name for f in schema.fields if f.dataType == T.DoubleType()]
    keys = [f.name for f in schema.fields if f.name not in values]
    return archive.select(*keys, F.inline(F.array(*(
        F.struct(F.lit(c).alias("statistic"), nan_to_null(F.col(c)).alias("value")) for c in values))))


def land_member_hours(
    spark: SparkSession, payloads: DataFrame, table_path: str, quarantine_path: str | None = None
) -> int:
    """Append the member-hour rows of every valid payload not landed yet.

    The long table is partitioned by run date. Payloads are matched by `payload_id`, so a
    repeated landing adds nothing; only the run-date partitions of the incoming payloads
    are read for that check. Unusable payloads go to `quarantine_path` when given.
    Returns the number of payloads landed.
    """
    payloads = typed_payloads(payloads)
    if quarantine_path is not None:
        set_aside_payloads(spark, payloads, quarantine_path)
    todo = valid_payloads(payloads.select(*STATION_RUN, "payload_id", "hourly")).select(
        *STATION_RUN, "payload_id"
    )
    if path_exists(spark, table_path):
        landed = within_values(spark.read.schema(MEMBER_HOURS_SCHEMA).parquet(table_path), todo, "init_date")
        landed = landed.select("payload_id").distinct()
        todo = todo.join(landed, "payload_id", "left_anti")
    # The payloads to land are fixed before the table grows, so a recomputed task after a
    # lost executor lands the same payloads.
    todo = todo.checkpoint(eager=True)
    n = todo.count()
    if n:
        chosen = rows_of_keys(payloads, todo, [*STATION_RUN, "payload_id"], pushed="init_date")
        # A payload is written whole into one file of its date.
        chosen = dealt_whole(chosen, ["payload_id"], todo, PAYLOADS_PER_GROUP)
        rows = unpack_member_hours(chosen).select(*column_names(MEMBER_HOURS_SCHEMA))
        rows.write.mode("append").partitionBy("init_date").parquet(table_path)
    return n


def read_member_hours(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed member-hour rows; none when no payload was usable."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], MEMBER_HOURS_SCHEMA)
    return spark.read.schema(MEMBER_HOURS_SCHEMA).parquet(table_path).select(
        *column_names(MEMBER_HOURS_SCHEMA)
    )


def replace_archive(
    spark: SparkSession, archive_path: str, schema: T.StructType, fmt: str,
    changed: Callable[[DataFrame], DataFrame],
) -> None:
    """Put what `changed` makes of an archive's rows in its place. Nobody can append meanwhile."""
    base, token = archive_path.rstrip("/"), uuid.uuid4().hex
    with sole_writer(spark, archive_path):
        write_archive(changed(read_archive(spark, archive_path, schema, fmt)), f"{base}{STAGED}{token}", schema, fmt)
        rename_path(spark, archive_path, f"{base}{ASIDE}{token}")
        # A reader that came in between may have finished this already.
        settle_compaction(spark, archive_path)


def compact_archive(
    spark: SparkSession, archive_path: str, schema: T.StructType, fmt: str = PARQUET,
) -> DataFrame:
    """Replace an archive by its rows without repeats; returns the compacted archive.

    Rows equal in every column (nulls equal) appear once; everything else is kept, partial
    runs included. The compacted rows are written in full beside the archive first; then
    the old folder is renamed aside (kept, as `<path>.before-compaction-<id>`) and the new
    one renamed into place. A compaction that stops between the two renames is finished by
    whatever reads or appends to the archive next.
    """
    replace_archive(spark, archive_path, schema, fmt, lambda rows: rows.distinct())
    return read_archive(spark, archive_path, schema, fmt)


def repair_station_archives(
    spark: SparkSession, payloads: DataFrame, archive_paths: dict[str, str], fmt: str = PARQUET
) -> DataFrame:
    """Drop repeated rows of the station archives, and recompute runs that break an archive's rules.

    A broken run (see `broken_station_runs`) is replaced whole if its payloads still give every
    lead that it holds; all other runs stay as they are. Doing this again changes nothing. Each archive
    is replaced as a compaction does, only where something changes. Returns one row per archive and
    replaced run.
    """
    broken = {name: broken_station_runs(name, read_archive(spark, path, STATION_ARCHIVES[name], fmt)).checkpoint(eager=True)
              for name, path in archive_paths.items()}
    runs = reduce(DataFrame.union, broken.values()).distinct()
    payloads = rows_of_keys(typed_payloads(payloads), runs, STATION_RUN, pushed="init_date", wide=True)
    spreads = run_spreads(payloads, products=list(archive_paths)).checkpoint(eager=True)
    replaced = []
    leads = lambda rows, name: rows.groupBy(*STATION_RUN).agg(F.collect_set("lead_time_days").alias(name))
    for name, path in archive_paths.items():
        schema = STATION_ARCHIVES[name]
        stored = read_archive(spark, path, schema, fmt)
        new = product_rows(spreads, name).join(broken[name], list(STATION_RUN), "left_semi")
        held = leads(stored.join(broken[name], list(STATION_RUN), "left_semi"), "held")
        whole = leads(new, "made").join(held, list(STATION_RUN)).where(F.size(F.array_except("held", "made")) == 0)
        new = new.join(whole, list(STATION_RUN), "left_semi").select(*column_names(schema))
        # Runs that would come out as they are stay untouched.
        new = new.join(new.exceptAll(stored).select(*STATION_RUN).distinct(), list(STATION_RUN), "left_semi").checkpoint()
        changed = new.select(*STATION_RUN).distinct()
        if not changed.isEmpty() or stored.count() > stored.distinct().count():
            replace_archive(spark, path, schema, fmt, lambda rows, changed=changed, new=new: rows.distinct().join(
                changed, list(STATION_RUN), "left_anti").select(*rows.columns).unionByName(new))
        replaced.append(changed.select(F.lit(name).alias("archive"), *STATION_RUN))
    return reduce(DataFrame.unionByName, replaced)


COMPACTION_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("rows_after", T.LongType()),
    ]
)


def compact_station_archives(
    spark: SparkSession, archive_paths: dict[str, str], fmt: str = PARQUET
) -> DataFrame:
    """Replace each station archive by its distinct rows; one summary row per archive.

    `archive_paths` maps 'temperature', 'wind_speed' and 'wind_direction' to archive
    paths. Each archive is compacted on its own, as `compact_archive` does, and reported
    with its row counts before and after.
    """
    counts = []
    for name, path in archive_paths.items():
        schema = STATION_ARCHIVES[name]
        before = read_archive(spark, path, schema, fmt).count()
        after = compact_archive(spark, path, schema, fmt).count()
        counts.append((name, before, after))
    return spark.createDataFrame(counts, COMPACTION_SCHEMA)


def publish_index_archive_csv(spark: SparkSession, archive: DataFrame, out_path: str) -> DataFrame:
    """Write the index archive as headered CSV ordered by run and lead; return it read back.

    Reading back validates each file's header against the archive layout.
    """
    export_csv(
        archive, out_path, INDEX_ARCHIVE_SCHEMA,
        ["series_code", "model", "init_date", "lead_time_days"],
    )
    return read_archive(spark, out_path, INDEX_ARCHIVE_SCHEMA, "csv")
