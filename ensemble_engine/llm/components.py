"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ensemble_engine.llm.shared_files import fixed


def components(links: DataFrame) -> DataFrame:
    """`links` (`a`, `b`) as one row per node: `node` and `root`, the least node that it is
    connected with. Each round takes over the least root among a node's neighbours and then
    that root's own root, until nothing changes."""
    both = fixed(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = fixed(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                  .select("node", F.least("node", "least").alias("root")), "roots")
    while True:
        near = (both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("near")))
        taken = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("new"))
        above = roots.select(F.col("node").alias("new"), F.col("root").alias("above"))
        moved = fixed(taken.join(above, "new", "left").select(
            "node", F.coalesce("above", "new").alias("root"),
            (F.coalesce("above", "new") != F.col("root")).alias("changed")), "roots")
        roots = moved.select("node", "root")
        if not moved.where("changed").limit(1).count():
            return roots
