"""Run-level operators: first deliveries, latest runs and calendar gaps.

A run is one forecast issue of one stream. Feeds redeliver runs, sometimes with corrected
values, so every summary uses a run's first delivery only. These operators are written as
partial aggregates plus joins rather than per-run windows over raw rows, so that a hot run
or stream is collapsed map-side before any shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def earliest_per_run(df: DataFrame, run: Sequence[str], at: str) -> DataFrame:
    """One row per run with its earliest `at` value (its first delivery)."""
    return df.groupBy(*run).agg(F.min(at).alias(at))


def latest_run_per_stream(df: DataFrame, stream: Sequence[str], run_col: str) -> DataFrame:
    """One row per stream with its greatest run date."""
    return df.groupBy(*stream).agg(F.max(run_col).alias(run_col))


def of_first_delivery(
    rows: DataFrame, run: Sequence[str], delivery: Sequence[str], cell: Sequence[str]
) -> DataFrame:
    """The rows of each run's first delivery, the one with the least `delivery` values.

    `rows` has one row for each delivery and `cell` (such as a day), and one whose cell is null
    for each delivery, so that deliveries without any other rows count too. First the earliest
    delivery of each cell is found, combined where the rows are; what is left of a run then is a
    row per cell, however often it was delivered. Rows without a cell are left out.
    """
    rest = [c for c in rows.columns if c not in (*run, *delivery, *cell)]
    earliest = rows.groupBy(*run, *cell).agg(F.min_by(F.struct(*delivery, *rest), F.struct(*delivery)).alias("_row"))
    earliest = earliest.select(*run, *cell, "_row.*")
    order = F.struct(*delivery)
    first = F.min(order).over(Window.partitionBy(*run))
    return earliest.withColumn("_first", order.eqNullSafe(first)).where("_first").drop("_first").where(
        F.col(cell[0]).isNotNull()).select(*rows.columns)


def missing_days(runs: DataFrame, stream: Sequence[str], day_col: str, out_col: str) -> DataFrame:
    """Calendar days strictly inside each stream's span of days with no row.

    `runs` may repeat days. Each stream's span is expanded on its own executor with
    `sequence`, then compared with the days present through an anti-join.
    """
    present = runs.select(*stream, F.col(day_col).alias(out_col)).where(
        F.col(out_col).isNotNull()
    ).distinct()
    spans = present.groupBy(*stream).agg(
        F.min(out_col).alias("_first"), F.max(out_col).alias("_last")
    )
    inside = spans.where(F.datediff("_last", "_first") > 1).select(
        *stream,
        F.explode(
            F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1), F.expr("INTERVAL 1 DAY"))
        ).alias(out_col),
    )
    return inside.join(present, [*stream, out_col], "left_anti")
