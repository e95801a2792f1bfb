"""Idempotent landing of micro-batches.

`foreachBatch` delivers a batch at least once: after a failure the same batch id is
replayed with the same input. Each batch is therefore written under its own folder, one
attempt per sub-folder, and readers take exactly one committed attempt (one holding
`_SUCCESS`) per batch. A replayed batch whose earlier attempt committed is skipped; an
attempt that died half-way is simply never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isDirectory())


def _committed(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path + "/_SUCCESS")
    return fs.exists(hpath)


def committed_attempt(spark: SparkSession, base: str, batch_id: int) -> str | None:
    """The committed attempt folder of a batch, if any (the first by name)."""
    for attempt in _children(spark, f"{base}/batch_id={batch_id}"):
        if _committed(spark, attempt):
            return attempt
    return None


def write_batch_once(
    spark: SparkSession, df: DataFrame, base: str, batch_id: int, partition_by=()
) -> bool:
    """Write a batch's rows under `base` unless an earlier attempt already committed them."""
    if committed_attempt(spark, base, batch_id) is not None:
        return False
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{base}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
    return True


def committed_batches(spark: SparkSession, base: str) -> list[str]:
    out = []
    for batch_dir in _children(spark, base):
        for attempt in _children(spark, batch_dir):
            if _committed(spark, attempt):
                out.append(attempt)
                break
    return out


def last_batch(spark: SparkSession, base: str) -> int | None:
    """The greatest number of a batch folder under `base`."""
    numbers = [int(path.rpartition("batch_id=")[2]) for path in _children(spark, base)]
    return max(numbers, default=None)


def read_batches(
    spark: SparkSession, base: str, schema: T.StructType, batch_ids: list[int] | None = None
) -> DataFrame:
    """The committed batches under `base` as one DataFrame, all or those named (empty if none)."""
    if batch_ids is None:
        paths = committed_batches(spark, base)
    else:
        paths = [p for b in batch_ids if (p := committed_attempt(spark, base, b))]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).select(*[f.name for f in schema.fields])
