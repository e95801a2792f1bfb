"""Outlook archives: reading under a fixed layout, append-once writes and CSV publishing.

An archive holds rows of forecast runs. A run is written once: the first write wins, and a
later delivery of an archived run, even a correction or a fuller one, adds nothing. This
is deliberately not an upsert.

Of several writers, one at a time looks for new runs and adds them (see `archive_lock`), so
competing jobs leave one copy of a run. New rows are checkpointed before the write so that a lost
executor recomputes them from the checkpoint, not from an archive that has meanwhile grown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import within_values
from .archive_lock import sole_writer

PARQUET, CSV = "parquet", "csv"

# CSV options that keep blanks around texts and quotes inside them, written and read alike.
CSV_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}

# What a compaction adds to an archive's name, before its own id: the folder with the compacted
# rows, and the one that holds the archive as it was.
STAGED, ASIDE = ".compacting-", ".before-compaction-"

# Runs of a date are dealt to so many groups at least, and to more where a group would get more
# than RUNS_PER_GROUP. Each group is written by one task into one file.
LEAST_GROUPS = 4
RUNS_PER_GROUP = 20_000

# Within a run, archive rows are written in this order.
LEAD_ORDER = ("lead_time_days", "forecast_date")


class LayoutError(ValueError):
    """Raised when rows or an archive do not have an archive's fixed layout."""


def check_layout(df: DataFrame, schema: T.StructType, what: str = "rows") -> DataFrame:
    """Return `df` if its columns equal `schema` by name, order and type; raise otherwise."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in schema.fields]
    if got != want:
        got_s = ", ".join(f"{n} {t.simpleString()}" for n, t in got)
        want_s = ", ".join(f"{n} {t.simpleString()}" for n, t in want)
        raise LayoutError(f"{what} do not match the archive layout: got [{got_s}], want [{want_s}]")
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder on the cluster's file system; fails if the target exists."""
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


def settle_compaction(spark: SparkSession, path: str) -> None:
    """Finish a compaction that stopped between its two renames.

    The compacted rows are complete before the old archive is moved aside, so an archive that
    is missing while both folders lie beside it gets the compacted one."""
    if path_exists(spark, path):
        return
    base = path.rstrip("/")
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = jpath(base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for found in fs.globStatus(jpath(f"{base}{ASIDE}*")) or []:
        token = found.getPath().getName().rpartition(ASIDE)[2]
        if path_exists(spark, f"{base}{STAGED}{token}"):
            rename_path(spark, f"{base}{STAGED}{token}", path)
            return


def archive_exists(spark: SparkSession, path: str) -> bool:
    """Whether an archive is stored at `path`, after finishing a stopped compaction."""
    settle_compaction(spark, path)
    return path_exists(spark, path)


def read_archive(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = PARQUET
) -> DataFrame:
    """Read an archive and check it against its layout.

    Parquet archives are checked by their stored column names and types. CSV archives are
    read with the layout as schema and their header validated against it, so a file with
    other or reordered columns is rejected instead of being bound by position. An archive
    without files is empty.
    """
    settle_compaction(spark, path)
    if fmt == CSV:
        return read_csv_archive(spark, path, schema)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema)
    names = [f.name for f in schema.fields]
    if sorted(df.columns) != sorted(names):
        check_layout(df, schema, f"archive {path}")
    return check_layout(df.select(*names), schema, f"archive {path}")


def read_csv_archive(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV files under `schema`, each with exactly its columns in its order."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .options(**CSV_TEXT, multiLine=True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_archive(df: DataFrame, path: str, schema: T.StructType, fmt: str = PARQUET,
                  mode: str = "errorifexists") -> None:
    """Write archive rows. Parquet is partitioned by run date; CSV keeps one header per file."""
    check_layout(df, schema)
    if fmt == CSV:
        df.write.mode(mode).options(**CSV_TEXT, header=True, dateFormat="yyyy-MM-dd").csv(path)
    else:
        df.write.mode(mode).partitionBy("init_date").parquet(path)


def dealt_whole(
    rows: DataFrame, keys: Sequence[str], runs: DataFrame, per_group: int, by: Sequence[str] = ("init_date",)
) -> DataFrame:
    """`rows` dealt to tasks by `by` and by groups of about `per_group` runs. Rows with equal
    `keys` stay together. `runs` has one row per run, from which the groups are counted."""
    groups = F.greatest(F.lit(LEAST_GROUPS), F.ceil(F.count(F.lit(1)) / per_group))
    counted = runs.groupBy(*(F.col(c).alias(f"_{c}") for c in by)).agg(groups.alias("_groups"))
    same = F.lit(True)
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    part = F.pmod(F.xxhash64(*keys), F.col("_groups"))
    return rows.join(F.broadcast(counted), same).repartition(*by, part).select(*rows.columns)


def append_once(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    run_keys: Sequence[str],
    schema: T.StructType,
    fmt: str = PARQUET,
) -> DataFrame:
    """Append the rows of every run the archive at `path` does not hold yet.

    Creates the archive if it is absent. Runs already present, even partly, are skipped
    whole. Rows that do not match the layout are rejected. Nothing is written when no run
    is new. Returns one row per appended run with `rows_written`.
    """
    check_layout(rows, schema)
    # Computed once, before others have to wait.
    rows = rows.checkpoint(eager=True)
    with sole_writer(spark, path):
        return _append_new_runs(spark, rows, path, list(run_keys), schema, fmt)


def _append_new_runs(
    spark: SparkSession, rows: DataFrame, path: str, keys: list[str], schema: T.StructType, fmt: str
) -> DataFrame:
    if archive_exists(spark, path):
        # The rows' run dates restrict the archive read to the partitions those runs could
        # already sit in.
        archived = read_archive(spark, path, schema, fmt).select(*keys)
        if "init_date" in keys:
            archived = within_values(archived, rows, "init_date")
        rows = rows.join(archived.distinct(), keys, "left_anti")
    # Cut lineage: the rows to append must not be recomputed against the grown archive.
    new = rows.checkpoint(eager=True)
    written = new.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("rows_written"))
    if new.isEmpty():
        return written
    mode = "append" if path_exists(spark, path) else "errorifexists"
    # A run goes whole into one file, so a write that stops half-way leaves no part of a run
    # behind that would pass for an archived one. Within a file, runs are in lead order.
    by = ["init_date"] if "init_date" in keys else []
    ordered = dealt_whole(new, keys, written, RUNS_PER_GROUP, by).sortWithinPartitions(
        *keys, *[c for c in LEAD_ORDER if c in new.columns]
    )
    write_archive(ordered.select(*[f.name for f in schema.fields]), path, schema, fmt, mode)
    return written


def export_csv(df: DataFrame, path: str, schema: T.StructType, order: Sequence[str]) -> None:
    """Publish rows as headered CSV text files, globally ordered by `order`."""
    check_layout(df, schema)
    df.orderBy(*order).write.options(**CSV_TEXT, header=True, dateFormat="yyyy-MM-dd").csv(path)
