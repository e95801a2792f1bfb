"""Incremental station archiving and landing as payloads arrive.

Payload files are read as a file stream in `received_at` order. Every micro-batch lands,
idempotently, the payloads' metadata with their validity, the member-hour rows of the
valid ones and the rejected ones with their reason. A run is decided once the stream has
seen a payload received after the run's earliest valid one (or the input is exhausted);
its three products are then computed from the landed member-hour rows of that payload
and appended once to each archive that lacks the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import rows_of_keys, within_values
from ..plans.jobs import PAYLOAD_QUARANTINE_SCHEMA
from ..plans.station import DELIVERY, product_rows, spreads_from_hours
from ..schemas import MEMBER_HOURS_SCHEMA, PAYLOAD_SCHEMA, STATION_ARCHIVES, STATION_RUN, column_names
from ..sources.archives import append_once, archive_exists, read_archive
from ..sources.payloads import typed_payloads, unpack_member_hours, with_rejection
from .batches import read_batches, write_batch_once
from .run_state import settle_runs

PAYLOAD_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("init_date", T.DateType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _payload_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def land_payload_batch(spark: SparkSession, batch: DataFrame, state_path: str, batch_id: int) -> None:
    """Land one batch: payload index, member-hour rows and rejected payloads.

    The checked batch feeds three writes, so it is cached for them (a lost block is
    re-read from the batch's source files).
    """
    checked = with_rejection(typed_payloads(batch)).persist()
    try:
        index = checked.select(*column_names(PAYLOAD_INDEX_SCHEMA))
        write_batch_once(spark, index, f"{state_path}/payloads", batch_id)
        # Sorted by run date within each file, so that Parquet statistics let a read of a
        # few runs skip the row groups of other dates.
        valid = checked.where(F.col("reason").isNull()).drop("reason")
        hours = (
            unpack_member_hours(valid)
            .select(*column_names(MEMBER_HOURS_SCHEMA))
            .sortWithinPartitions("init_date", "site_id", "model")
        )
        write_batch_once(spark, hours, f"{state_path}/member_hours", batch_id)
        rejected = checked.where(F.col("reason").isNotNull()).select(
            *column_names(PAYLOAD_QUARANTINE_SCHEMA)
        )
        write_batch_once(spark, rejected, f"{state_path}/quarantine", batch_id)
    finally:
        checked.unpersist()


def read_landed_member_hours(spark: SparkSession, state_path: str) -> DataFrame:
    return read_batches(spark, f"{state_path}/member_hours", MEMBER_HOURS_SCHEMA)


def read_landed_quarantine(spark: SparkSession, state_path: str) -> DataFrame:
    return read_batches(spark, f"{state_path}/quarantine", PAYLOAD_QUARANTINE_SCHEMA)


def archive_decided_runs(
    spark: SparkSession, state_path: str, archive_paths: dict[str, str], batch_id: int | None = None
) -> None:
    """Append the products of every run that is decided after a batch, or of all that are left when
    there is none, to each archive that lacks it.

    Runs are checked against the archive partitions of their run dates only, and only the batches
    that hold their payloads are read back.
    """

    def archive(runs: DataFrame, batches: list[int]) -> None:
        missing = None
        for name, path in archive_paths.items():
            if not archive_exists(spark, path):
                missing = runs
                break
            stored = read_archive(spark, path, STATION_ARCHIVES[name]).select(*STATION_RUN)
            stored = within_values(stored, runs, "init_date").distinct()
            part = runs.join(stored, list(STATION_RUN), "left_anti")
            missing = part if missing is None else missing.unionByName(part)
        pending = missing.select(*STATION_RUN, "payload_id").distinct().checkpoint(eager=True)
        if pending.isEmpty():
            return
        hours = read_batches(spark, f"{state_path}/member_hours", MEMBER_HOURS_SCHEMA, batches)
        hours = rows_of_keys(hours, pending, [*STATION_RUN, "payload_id"], pushed="init_date")
        spreads = spreads_from_hours(hours, pending).checkpoint(eager=True)
        for name, path in archive_paths.items():
            append_once(spark, product_rows(spreads, name), path, STATION_RUN, STATION_ARCHIVES[name])

    valid = seen = None
    if batch_id is not None:
        index = read_batches(spark, f"{state_path}/payloads", PAYLOAD_INDEX_SCHEMA, [batch_id])
        seen = index.agg(F.max("received_at")).first()[0]
        valid = index.where(F.col("reason").isNull() & F.col("init_date").isNotNull())
    settle_runs(spark, state_path, batch_id, valid, seen, STATION_RUN, DELIVERY, PAYLOAD_INDEX_SCHEMA, archive)


def archive_station_stream(
    spark: SparkSession,
    landing_path: str,
    archive_paths: dict[str, str],
    state_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    input_complete: bool = True,
) -> None:
    """Run the incremental station archiver over everything available in `landing_path`."""
    stream = _payload_stream(spark, landing_path, max_files_per_trigger)
    archive_payload_stream(stream, archive_paths, state_path, checkpoint_path, input_complete)


def archive_payload_stream(
    stream: DataFrame,
    archive_paths: dict[str, str],
    state_path: str,
    checkpoint_path: str,
    input_complete: bool = True,
) -> None:
    """Run the incremental station archiver over what a stream of payloads has available."""
    spark = stream.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        land_payload_batch(spark, batch, state_path, batch_id)
        archive_decided_runs(spark, state_path, archive_paths, batch_id)

    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if input_complete:
        # Every payload has landed: the newest runs are decided as well.
        archive_decided_runs(spark, state_path, archive_paths)


def land_member_hours_stream(
    spark: SparkSession,
    landing_path: str,
    state_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Land payloads into the member-hour long table as they arrive, each exactly once."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        land_payload_batch(spark, batch, state_path, batch_id)

    query = (
        _payload_stream(spark, landing_path, max_files_per_trigger)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def appended_runs(before: DataFrame, after: DataFrame, run_keys) -> DataFrame:
    """Runs present in `after` but not in `before`, with the number of rows they hold."""
    keys = list(run_keys)
    return (
        after.join(before.select(*keys).distinct(), keys, "left_anti")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("int").alias("rows_written"))
    )
