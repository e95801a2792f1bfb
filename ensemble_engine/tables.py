"""Locating landed tables.

Landed tables live side by side in one folder, each as `<name>.parquet`. Jobs that cut
lineage do so with `checkpoint()`, which writes under the session's `spark.checkpoint.dir`,
the folder a cluster shares between its executors; no machine-local folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the landed table `name` from `tables_dir`."""
    return spark.read.parquet(table_path(tables_dir, name))


def reused(df: DataFrame) -> DataFrame:
    """`df` computed once for several uses: checkpointed when the session names a
    checkpoint folder, else returned as is (each use then computes it again).

    Only for reuse; jobs whose correctness needs fixed rows call `checkpoint` directly.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df
