"""Feeds that land as text: CSV files of indices, JSON documents of stations.

All become the typed rows that the archivers read, by column expressions alone. CSV files either
hold deliveries with the time of each, or are snapshots of the history so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.index import first_usable_deliveries
from ..schemas import INDEX_ARCHIVE_SCHEMA, INDEX_RUN, PAYLOAD_SCHEMA
from ..sources.archives import append_once
from ..sources.headered_text import text_lines
from ..sources.index_feed import feed_of_lines
from .index_stream import archive_feed_stream

# A landed station document: what is known of it outside its text, and the text.
DOCUMENT_SCHEMA = T.StructType(
    [f for f in PAYLOAD_SCHEMA.fields if f.name != "hourly"] + [T.StructField("document", T.StringType())]
)
_CORRUPT = "_corrupt_record"
_DOCUMENT_FIELDS = f"hourly map<string, array<string>>, {_CORRUPT} string"


def archive_csv_deliveries(
    spark: SparkSession, landing_path: str, streams: DataFrame, archive_path: str, state_path: str,
    checkpoint_path: str, input_complete: bool = True,
) -> None:
    """Archive index runs from the headered CSV files that land in folders `stream=<number>`.

    `streams` names the `series_code` and `model` of each `stream` number. See `feed_of_lines` for
    what a file may look like, and `archive_feed_stream` for when a run is archived.
    """
    archive_feed_stream(text_lines(spark.readStream, landing_path), archive_path, state_path, checkpoint_path,
                        input_complete, lambda lines: feed_of_lines(lines, streams))


def archive_snapshots(rows: DataFrame, archive_path: str) -> DataFrame:
    """Append the runs of a feed whose files repeat the history so far, each once.

    `rows` comes from `feed_of_lines`. A run is taken whole from the first file that has days of it
    within the archived leads; what later files say of it adds nothing. Files count in the order
    in which they landed. Returns one row per added run.
    """
    # A file is one delivery.
    rows = first_usable_deliveries(rows.withColumn("loaded_at", F.struct("modified", "file")))
    return append_once(rows.sparkSession, rows, archive_path, INDEX_RUN, INDEX_ARCHIVE_SCHEMA)


def archive_snapshot_stream(
    spark: SparkSession, landing_path: str, streams: DataFrame, archive_path: str, checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """`archive_snapshots` over what has landed under `landing_path` since the last call.

    A file holds its runs whole, so the archive and the checkpoint are all the state there is."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def on_batch(lines: DataFrame, batch_id: int) -> None:
        archive_snapshots(feed_of_lines(lines, streams), archive_path)

    query = (text_lines(reader, landing_path).writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()


def json_document_stream(spark: SparkSession, landing_path: str) -> DataFrame:
    """Station payloads from landed JSON texts (`DOCUMENT_SCHEMA`, many to a file).

    A text that isn't complete JSON gives a payload without hourly data, which the archiver sets
    aside like any other unusable one.
    """
    documents = spark.readStream.schema(DOCUMENT_SCHEMA).parquet(landing_path)
    read = F.from_json("document", _DOCUMENT_FIELDS, {"columnNameOfCorruptRecord": _CORRUPT})
    documents = documents.withColumn("read", read)
    hourly = F.when(F.col(f"read.{_CORRUPT}").isNull(), F.col("read.hourly"))
    return documents.withColumn("hourly", hourly).select(*(f.name for f in PAYLOAD_SCHEMA.fields))
