"""Binary files in storage that every executor can reach.

Spark has no writer for record files, so tasks open them through `pyarrow.fs`, which takes
`file:`, `hdfs:`, `s3:` and `gs:` addresses. Each task attempt writes a file of its own name;
only files named in an index that Spark wrote belong to a result, so lost or repeated tasks
leave at most unused files.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


def work_folder(spark: SparkSession, name: str) -> str:
    """Address of a new folder under the session's shared checkpoint folder; where none is
    set, under the warehouse, and checkpoints go there too."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints")
    return f"{context.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def fixed(df: DataFrame, name: str = "rows") -> DataFrame:
    """`df` written as Parquet to a new shared folder and read again: computed once, and not
    again when an executor is lost."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Open a file for this task attempt; its address and the stream."""
    task = TaskContext.get()
    address = f"{folder}/part-{task.partitionId():05d}-{task.taskAttemptId()}{suffix}"
    store, path = fs.FileSystem.from_uri(address)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return address, store.open_output_stream(path, compression=None)


def open_file(address: str) -> pa.NativeFile:
    """Open a stored file for reads at any position."""
    store, path = fs.FileSystem.from_uri(address)
    return store.open_input_file(path)
