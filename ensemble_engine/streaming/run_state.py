"""Which runs an incremental archiver still waits for, in state that doesn't grow with its age.

A run is decided once its first delivery can no longer change: when the stream, which is in order of
delivery, has shown a later one, or when its input is complete. After each batch, only the runs that
are not decided yet are written down, each with the batches that hold rows of its first delivery, so
the next batch reads this one table, and the landed rows of just those batches. The keys of decided
runs are kept by run date, and only the dates of new deliveries are looked up.

`foreachBatch` may replay a batch after a failure. What a batch starts from is the state after the
one before, which doesn't change any more, and a run that was archived meanwhile is not added again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import within_values
from ..sources.archives import path_exists
from .batches import committed_attempt, last_batch, write_batch_once

WAITING, DRAINED, SETTLED = "waiting", "drained", "settled_runs"


def _state_after(spark: SparkSession, state_path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """The runs waited for after a batch, and after its input was declared complete."""
    for name in (DRAINED, WAITING):
        found = committed_attempt(spark, f"{state_path}/{name}", batch_id)
        if found:
            return spark.read.schema(schema).parquet(found)
    return spark.createDataFrame([], schema)


def _unsettled(spark: SparkSession, state_path: str, runs: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    path = f"{state_path}/{SETTLED}"
    if not path_exists(spark, path):
        return runs
    settled = spark.read.schema(runs.select(*keys).schema).parquet(path)
    return runs.join(within_values(settled, runs, date).select(*keys), list(keys), "left_anti")


def settle_runs(
    spark: SparkSession,
    state_path: str,
    batch_id: int | None,
    deliveries: DataFrame | None,
    seen,
    keys: Sequence[str],
    delivery: Sequence[str],
    schema: T.StructType,
    archive: Callable[[DataFrame, list[int]], None],
) -> None:
    """Archive the runs that are decided after a batch, and write down those that are not.

    `deliveries` has the `keys` and `delivery` columns of the batch's usable deliveries, the time of
    delivery first, and `seen` is the latest time of delivery in the batch. Without a batch, the input
    is complete and all runs are decided. `archive` takes the decided runs, one row each with its
    first delivery, and the batches that hold their rows. The last of `keys` is the run date.
    """
    drain = batch_id is None
    batch_id = last_batch(spark, f"{state_path}/{WAITING}") if drain else batch_id
    if batch_id is None:
        return
    target = f"{state_path}/{DRAINED if drain else WAITING}"
    if committed_attempt(spark, target, batch_id) is not None:
        return
    known = waiting_schema(schema, keys, delivery)
    runs = _state_after(spark, state_path, batch_id if drain else batch_id - 1, known)
    if deliveries is not None:
        new = deliveries.select(*keys, *delivery, F.array(F.lit(batch_id).cast("long")).alias("batches"))
        runs = runs.unionByName(new)
    # A first delivery may be spread over several batches.
    runs = runs.groupBy(*keys, *delivery).agg(F.array_distinct(F.flatten(F.collect_list("batches"))).alias("batches"))
    runs = runs.groupBy(*keys).agg(F.min(F.struct(*delivery, "batches")).alias("_first")).select(*keys, "_first.*")
    runs = runs.checkpoint(eager=True)
    runs = _unsettled(spark, state_path, runs, keys, keys[-1]).checkpoint(eager=True)
    at = F.col(delivery[0])
    latest = [t for t in (seen, runs.agg(F.max(at)).first()[0]) if t is not None]
    over = F.lit(drain) | (at < F.lit(str(max(latest))).cast("timestamp_ntz") if latest else F.lit(False))
    over = F.coalesce(over, F.lit(True))
    decided = runs.where(over)
    batches = [r[0] for r in decided.select(F.explode("batches")).distinct().collect()]
    if batches:
        archive(decided.drop("batches"), sorted(batches))
        decided.select(*keys).write.mode("append").partitionBy(keys[-1]).parquet(f"{state_path}/{SETTLED}")
    write_batch_once(spark, runs.where(~over).select(*known.names), target, batch_id)


def waiting_schema(schema: T.StructType, keys: Sequence[str], delivery: Sequence[str]) -> T.StructType:
    """The layout of the runs waited for; `schema` has the types of the keys and deliveries."""
    batches = T.StructField("batches", T.ArrayType(T.LongType()))
    return T.StructType([*(T.StructField(c, schema[c].dataType) for c in (*keys, *delivery)), batches])
