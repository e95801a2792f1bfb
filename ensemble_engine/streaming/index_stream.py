"""Incremental index archiving: runs are archived as feed rows land, each run once.

Feed files are read as a file stream in `loaded_at` order. Every micro-batch is landed
idempotently. A run is decided once the stream has seen a later `loaded_at` than that of its first
delivery, or when the available input is exhausted; its rows are then read back from the batches
that hold them, summarised and appended once to the archive. A run whose first delivery spans
several batches is therefore summarised whole, and later deliveries of an archived run add nothing.

The stream's progress lives in its checkpoint; the landed rows, the runs still waited for and the
archive are the only other state, so a stop at any point resumes without losing or repeating runs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import rows_of_keys
from ..plans.index import FEED_RUN, summarise_runs
from ..schemas import INDEX_ARCHIVE_SCHEMA, INDEX_FEED_SCHEMA, INDEX_RUN
from ..sources.archives import PARQUET, append_once
from ..sources.index_feed import typed_index_feed
from .batches import read_batches, write_batch_once
from .run_state import settle_runs

# Folder of the landed rows under a state path.
LANDED = "landed"


def land_feed_batch(spark: SparkSession, batch: DataFrame, state_path: str, archive_path: str, batch_id: int) -> None:
    """Land one batch of feed rows, once, and archive the runs that it decides.

    Rows are sorted by run date within each file so that Parquet statistics let a read of
    a few runs skip the row groups of other dates. Sorting by the date alone compares no texts.
    """
    rows = typed_index_feed(batch).sortWithinPartitions("time")
    write_batch_once(spark, rows, f"{state_path}/{LANDED}", batch_id)
    landed = read_batches(spark, f"{state_path}/{LANDED}", INDEX_FEED_SCHEMA, [batch_id])
    found = landed.where(F.col("time").isNotNull()).groupBy(*FEED_RUN).agg(
        F.min("loaded_at").alias("loaded_at"), F.max("loaded_at").alias("last_loaded_at")).checkpoint(eager=True)
    seen = found.agg(F.max("last_loaded_at")).first()[0]
    archive_decided_runs(spark, state_path, archive_path, batch_id, found, seen)


def archive_decided_runs(
    spark: SparkSession, state_path: str, archive_path: str, batch_id: int | None = None,
    found: DataFrame | None = None, seen: datetime | None = None,
) -> None:
    """Append every run that is decided after a batch, or all that are left when there is none.

    Only the batches that hold these runs are read back, and only the archive partitions of their
    run dates are checked, so a call's cost follows the newly complete runs.
    """

    def archive(runs: DataFrame, batches: list[int]) -> None:
        landed = read_batches(spark, f"{state_path}/{LANDED}", INDEX_FEED_SCHEMA, batches)
        landed = rows_of_keys(landed, runs, [*FEED_RUN, "loaded_at"], pushed="time")
        append_once(spark, summarise_runs(landed, runs), archive_path, INDEX_RUN, INDEX_ARCHIVE_SCHEMA, PARQUET)

    settle_runs(spark, state_path, batch_id, found, seen, FEED_RUN, ["loaded_at"], INDEX_FEED_SCHEMA, archive)


def archive_index_stream(
    spark: SparkSession,
    landing_path: str,
    archive_path: str,
    state_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    input_complete: bool = True,
) -> None:
    """Run the incremental index archiver over everything available in `landing_path`.

    `state_path` holds the landed rows; `checkpoint_path` the stream's progress. Returns
    when the available files are processed and every complete run is archived.
    """
    reader = spark.readStream.schema(INDEX_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    archive_feed_stream(reader.parquet(landing_path), archive_path, state_path, checkpoint_path, input_complete)


def archive_feed_stream(
    stream: DataFrame, archive_path: str, state_path: str, checkpoint_path: str, input_complete: bool = True,
    rows_of: Callable[[DataFrame], DataFrame] = typed_index_feed,
) -> None:
    """Run the incremental index archiver over what a stream has available. `rows_of` turns a batch
    of the stream into feed rows."""
    spark = stream.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        land_feed_batch(spark, rows_of(batch), state_path, archive_path, batch_id)

    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if input_complete:
        # Every delivery has fully landed: the last ones are complete as well.
        archive_decided_runs(spark, state_path, archive_path)
