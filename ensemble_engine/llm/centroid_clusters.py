"""Clusters of vectors around centroids, with integer arithmetic throughout.

Components become integers on a fixed grid, so sums, averages and distances are exact and a
result doesn't depend on how the rows are dealt to tasks. Each round builds a vantage-point tree
over the centroids and sends it to every task. A vector looks at the tree's nodes from the nearest
possible one on, and stops when no node left can hold a centroid as near as the best so far.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ensemble_engine.llm.shared_files import fixed
from ensemble_engine.tables import read_table

#: Centroids that a leaf of the tree holds at most.
LEAF = 4
#: Vectors that search the tree together.
SEARCHED = 4096
#: Distances are rounded square roots; their bounds are widened by this part of themselves.
ROUNDING = 2.0 ** -48


@dataclass
class Node:
    """Centroids to compare with, and the nodes below with their least and greatest distance from
    the first of these centroids, the vantage point."""

    centroids: list[int]
    below: list[tuple[int, float, float]] = field(default_factory=list)


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    apart = points - centre
    return np.einsum("ij,ij->i", apart, apart)


def vantage_point_tree(centroids: np.ndarray) -> list[Node]:
    """The tree over the rows of `centroids`; its root is the first node."""
    nodes: list[Node] = []

    def grow(numbers: np.ndarray) -> int:
        at = len(nodes)
        nodes.append(Node(numbers[:1].tolist() if len(numbers) > LEAF else numbers.tolist()))
        if len(numbers) > LEAF:
            rest = numbers[1:]
            away = np.sqrt(squared_distances(centroids[rest], centroids[numbers[0]]).astype(float))
            order = np.argsort(away, kind="stable")
            for half in np.array_split(order, 2):
                nodes[at].below.append((grow(rest[half]), away[half].min(), away[half].max()))
        return at

    if len(centroids):
        grow(np.arange(len(centroids)))
    return nodes


def nearest(points: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """The number of each point's nearest centroid, the smallest of equally near ones, and the
    squared distance. Each point opens nodes in the order of their own least possible distance."""
    best = np.full(len(points), np.iinfo(np.int64).max)
    who = np.full(len(points), len(centroids))
    least = np.full((len(points), len(tree)), np.inf)  # distance of each node not yet opened
    least[:, 0] = 0
    active = np.arange(len(points))
    while active.size:
        node = least[active].argmin(axis=1)
        bound = least[active, node]
        # A node that may hold a centroid just as near is opened too: its number may be smaller.
        within = bound * bound * (1 - ROUNDING) <= best[active]
        active, node, bound = active[within], node[within], bound[within]
        least[active, node] = np.inf
        for number in np.unique(node):
            rows, from_above = active[node == number], bound[node == number]
            vantage = None
            for c in tree[number].centroids:
                found = squared_distances(points[rows], centroids[c])
                better = (found < best[rows]) | ((found == best[rows]) & (c < who[rows]))
                best[rows[better]], who[rows[better]] = found[better], c
                vantage = np.sqrt(found.astype(float)) if vantage is None else vantage
            for child, low, high in tree[number].below:
                gap = np.maximum(low - vantage, vantage - high) - (vantage + high) * ROUNDING
                least[rows, child] = np.maximum(gap, from_above)
    return who, best


def grid_vectors(rows: DataFrame, dimensions: int, scale: int, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """`vec_id` and `point`, the integers floor(`scale` * x) of each component x.

    Vectors that are null, have another number of components, or hold a null, NaN or infinite one
    are left out, and so are those with components so large that squared distances overflow."""
    most = math.isqrt((1 << 61) // dimensions)
    point = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector_column) == dimensions) & F.forall(vector_column, lambda x: F.coalesce(
        F.abs(x.cast("double") * scale) < most, F.lit(False)))
    return rows.where(usable).select(F.col(id_column).cast("long").alias("vec_id"), point.alias("point"))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The points of the `clusters` rows whose ids, after `seed` and a colon, have the smallest
    SHA-256. Rows without an id come last."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = points.orderBy(drawn.asc_nulls_last(), "point").limit(clusters).collect()
    return np.array([r["point"] for r in chosen], np.int64)


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("point").flatten().to_numpy().reshape(batch.num_rows, -1)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the exact floor of the average of their points."""
    shared = points.sparkSession.sparkContext.broadcast((centroids, vantage_point_tree(centroids)))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, tree = shared.value
        total, count = np.zeros_like(centres), np.zeros(len(centres), np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, SEARCHED):
                rows = _points(batch.slice(i, SEARCHED))
                who, _ = nearest(rows, centres, tree)
                np.add.at(total, who, rows)
                count += np.bincount(who, minlength=len(centres))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"])

    of_tasks = points.select("point").mapInArrow(sums, "cluster int, n bigint, sums array<bigint>")
    per_component = of_tasks.select("cluster", "n", F.posexplode("sums").alias("at", "part")).groupBy(
        "cluster", "at").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    moved = centroids.copy()
    for r in per_component.collect():  # a row for each centroid and component
        moved[r["cluster"], r["at"]] = int(r["total"]) // r["n"]
    return moved


def _assigned(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """`vec_id`, `cluster` and `distance` (squared) of every point."""
    shared = points.sparkSession.sparkContext.broadcast((centroids, vantage_point_tree(centroids)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, SEARCHED):
                rows = batch.slice(i, SEARCHED)
                who, distance = nearest(_points(rows), *shared.value)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), pa.array(who, pa.int32()), pa.array(distance)],
                    ["vec_id", "cluster", "distance"])

    return points.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")


def centroid_clusters(rows: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64,
                      scale: int = 1024, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per usable vector (see `grid_vectors`): `vec_id`, `cluster`, `distance` (squared),
    `cluster_inertia` and `inertia` (distances summed over the cluster and over all), `centroid`
    and `centroid_sha256`, of its components as decimals joined by commas.

    In each round every vector goes to its nearest centroid, at equal distance to the one with the
    smaller number, and every centroid that has vectors moves to their average, rounded down.
    Repeated rows count each; with fewer vectors than `clusters`, each starts one; without any, the
    result is empty.
    """
    spark = rows.sparkSession
    points = fixed(grid_vectors(rows, dimensions, scale, id_column, vector_column), "grid-vectors")
    centroids = first_centroids(points, clusters, seed)
    for _ in range(rounds):
        moved = _moved(points, centroids)
        if np.array_equal(moved, centroids):  # further rounds would repeat this one
            break
        centroids = moved
    assigned = fixed(_assigned(points, centroids), "clusters")
    inertias = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    described = [(c, inertias[c], sum(inertias.values()), centre,
                  hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest())
                 for c, centre in enumerate(centroids.tolist()) if c in inertias]
    facts = spark.createDataFrame(described, "cluster int, cluster_inertia bigint, inertia bigint, "
                                             "centroid array<bigint>, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(  # a row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid", "centroid_sha256")


def clusters_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all embeddings after ten rounds."""
    return centroid_clusters(read_table(spark, tables_dir, "embeddings")).drop("centroid")
