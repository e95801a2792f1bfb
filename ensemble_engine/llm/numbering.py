"""Gapless numbers for rows, in order, without bringing all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key that are numbered together in a task, about.
PART_ROWS = 50_000


def numbered(rows: DataFrame, name: str, part: Column, by: list[str], order: list[str]
             ) -> DataFrame:
    """`rows` with the column `name`: 0, 1, 2, ... within each `by` group.

    Each group is cut by `part`, an integer expression of the row; rows are numbered within
    their part and moved up by the sizes of the group's earlier parts. Numbers follow `part`,
    then `order`. `rows` is read twice, so it must come out alike each time.
    """
    cut = rows.withColumn("_part", part)
    sizes = cut.groupBy(*by, "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*(F.col(c).alias(f"_{c}") for c in by), F.col("_part").alias("_of"),
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(*by, "_part").orderBy(*order)) - 1
    same = F.col("_part") == F.col("_of")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (cut.withColumn(name, own.cast("long")).join(before, same)
            .withColumn(name, F.col(name) + F.col("_before"))
            .drop("_part", "_of", "_before", *(f"_{c}" for c in by)))
