"""Near-duplicate vectors: groups linked by their cosine, found through a product-quantised index.

Equal vectors become one first. The index is fitted on a bounded sample and then holds all vectors:

1. Every vector lies in the list of its nearest coarse centroid, with a short code for the rest:
   per subspace, the number of the nearest code word. Its distance from what the code stands for
   is kept too.
2. Every vector looks into its own list and into all whose centroids are nearly as near, as far as
   a similar vector's own list is likely to be.
3. In a list, distances are summed up from tables of one vector's distances to all code words. As
   the error of each code is known, no pair that is similar enough is passed over here.
4. The pairs that are left are compared exactly.

A list is compared in blocks, so a list that holds a large part of all vectors is dealt to many
tasks. A block returns a row per vector, with its number of links and one vector that it is
connected with, not its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ensemble_engine.llm.components import components
from ensemble_engine.llm.shared_files import fixed
from ensemble_engine.tables import read_table

#: Numbers in the sample that the index is fitted on, at most (32 MB on Spark's driver).
SAMPLE_VALUES = 1 << 22
#: Sampled vectors for each coarse centroid.
SAMPLE_A_LIST = 16
#: Subspaces of a code, and code words in each.
SUBSPACES, WORDS = 8, 256
#: How far lists are looked into: standard deviations of the difference that two just similar
#: vectors have along a random direction. Measured recall of such pairs is above 0.97.
REACH = 2.0
#: Vectors on each side of a compared block.
BLOCK = 2048
FIT_ROUNDS = 6
#: Pairs compared exactly at once.
PAIRS = 1 << 16

_POSTING = ("list int, stored boolean, node bigint, copies bigint, size int, own int, probes array<int>, "
            "vector binary, codes binary, error float")


def unit(vectors: np.ndarray) -> np.ndarray:
    """The rows at length 1, in double precision. No component is too large or small for that."""
    scaled = vectors.astype(float) / np.abs(vectors).max(axis=1, keepdims=True).astype(float)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) / 2 - points @ centres.T).argmin(axis=1)


def _fitted(points: np.ndarray, k: int) -> np.ndarray:
    """Centres of `k` groups of the points. A centre without points stays."""
    centres = points[:k].copy()
    for _ in range(FIT_ROUNDS):
        own = _nearest(points, centres)
        order = np.argsort(own, kind="stable")
        used, first = np.unique(own[order], return_index=True)
        centres[used] = np.add.reduceat(points[order], first) / np.diff(np.append(first, len(own)))[:, None]
    return centres


@dataclass
class Quantiser:
    """Coarse centroids of length 1, and the code words of each subspace."""

    coarse: np.ndarray
    words: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        coarse = _fitted(sample, lists)
        coarse /= np.maximum(np.linalg.norm(coarse, axis=1, keepdims=True), 1e-12)
        rest = cls._parts(sample - coarse[_nearest(sample, coarse)])
        return cls(coarse, np.stack([_fitted(part, min(WORDS, len(part))) for part in rest]))

    @staticmethod
    def _parts(vectors: np.ndarray) -> np.ndarray:
        """The subspaces of each vector, first axis; the last one is filled up with zeros."""
        width = math.ceil(vectors.shape[1] / SUBSPACES)
        filled = np.pad(vectors, ((0, 0), (0, width * SUBSPACES - vectors.shape[1])))
        return filled.reshape(len(vectors), SUBSPACES, width).transpose(1, 0, 2)

    def codes(self, vectors: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code of each vector, and its distance from what the code stands for."""
        parts = self._parts(vectors - self.coarse[own])
        codes = np.stack([_nearest(p, w) for p, w in zip(parts, self.words, strict=True)], axis=1)
        missed = sum(((p - w[c]) ** 2).sum(axis=1) for p, w, c in zip(parts, self.words, codes.T, strict=True))
        return codes.astype(np.uint8), np.sqrt(missed)

    def distances(self, vectors: np.ndarray, of_list: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each vector from what each code in the list stands for."""
        total = np.zeros((len(vectors), len(codes)), np.float32)
        for part, words, code in zip(self._parts(vectors - self.coarse[of_list]), self.words, codes.T, strict=True):
            table = (part ** 2).sum(axis=1)[:, None] + (words ** 2).sum(axis=1) - 2 * part @ words.T
            total += table.astype(np.float32)[:, code]
        return np.sqrt(np.maximum(total, 0))


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: only finite numbers, and not only zeros."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(math.inf), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _stacked(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of a list column as the rows of a matrix, short ones filled up with zeros."""
    ends = vectors.offsets.to_numpy() - vectors.offsets[0].as_py()
    sizes, values = np.diff(ends), vectors.flatten().to_numpy()
    out = np.zeros((len(vectors), width), values.dtype)
    row = np.repeat(np.arange(len(vectors)), sizes)
    out[row, np.arange(len(values)) - ends[row]] = values
    return out


def _postings(vectors: DataFrame, index, width: int, threshold: float) -> DataFrame:
    """A row for each vector's own list (`stored`), and one for each list that it looks into."""
    margin = REACH * math.sqrt(2 - 2 * threshold) * math.sqrt(2 / width)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, BLOCK) for i in range(0, whole.num_rows, BLOCK)):
                raw = _stacked(batch.column("vector"), width)
                near = unit(raw)
                scores = near @ index.value.coarse.T
                own = scores.argmax(axis=1)
                codes, error = index.value.codes(near, own)
                row, probe = np.nonzero(scores >= scores.max(axis=1, keepdims=True) - margin)
                ends = np.searchsorted(row, np.arange(len(raw) + 1)).astype(np.int32)
                probes = pa.ListArray.from_arrays(pa.array(ends), pa.array(probe, pa.int32()))
                bytes_of = lambda matrix: pa.array([r.tobytes() for r in matrix], pa.binary())
                known = [batch.column("node"), batch.column("copies"), batch.column("size"), pa.array(own, pa.int32()),
                         probes, bytes_of(raw), bytes_of(codes), pa.array(error, pa.float32())]
                names = [part.split(" ")[0] for part in _POSTING.split(", ")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, pa.int32()), pa.array([True] * len(raw)), *known], names)
                asked = [column.take(pa.array(row)) for column in known]
                # Only the stored rows need their probes, codes and errors.
                for at in (4, 6, 7):
                    asked[at] = pa.nulls(len(row), asked[at].type)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(probe, pa.int32()), pa.array([False] * len(row)), *asked], names)

    return vectors.mapInArrow(post, _POSTING)


def _in_blocks(postings: DataFrame) -> DataFrame:
    """`postings` with `block`, which meets each stored row of a list with each that looks into it."""
    sizes = postings.groupBy("list").agg(*(
        F.ceil(F.sum((F.col("stored") == own).cast("long")) / BLOCK).cast("int").alias(name)
        for own, name in ((True, "across"), (False, "down"))))
    dealt = postings.join(F.broadcast(sizes), "list")  # a row per coarse centroid
    part = F.pmod(F.xxhash64("node"), F.when(F.col("stored"), F.col("across")).otherwise(F.col("down")))
    along = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    blocks = F.when(F.col("stored"), F.transform(along("down"), lambda d: d * F.col("across") + part)).otherwise(
        F.transform(along("across"), lambda a: part * F.col("across") + a))
    return dealt.where("across > 0 and down > 0").withColumn("block", F.explode(blocks)).drop("across", "down")


def _similar(asking: np.ndarray, stored: np.ndarray, maybe: np.ndarray, threshold: float) -> np.ndarray:
    """`maybe` without the pairs whose exact cosine is too small."""
    a, b = np.nonzero(maybe)
    for i in range(0, len(a), PAIRS):
        x, y = a[i:i + PAIRS], b[i:i + PAIRS]
        maybe[x, y] = np.einsum("ij,ij->i", asking[x], stored[y]) >= threshold
    return maybe


def _connected(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least node that each node on either side is connected with through `linked`."""
    none = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right, none).min(axis=1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], none).min(axis=0))
        if np.array_equal(new_left, left) and np.array_equal(new_right, right):
            return left, right
        left, right = new_left, new_right


def _compared(postings: DataFrame, index, dtype: str, threshold: float) -> DataFrame:
    """`node`, `links` (rows that it is linked with) and `root`, from each block."""
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-3  # tables hold single precision

    def compare(table: pa.Table) -> pa.Table:
        of_list, is_stored = table.column("list")[0].as_py(), table.column("stored")
        there, here = table.filter(is_stored).combine_chunks(), table.filter(pc.invert(is_stored))
        matrix = lambda rows, name, kind: np.frombuffer(
            b"".join(rows.column(name).to_pylist()), kind).reshape(rows.num_rows, -1)
        numbers = lambda rows, name: rows.column(name).to_numpy()
        if not there.num_rows or not here.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("node", "links", "root")})
        asking, stored = unit(matrix(here, "vector", dtype)), unit(matrix(there, "vector", dtype))
        a, b = numbers(here, "node"), numbers(there, "node")
        near = index.value.distances(asking, of_list, matrix(there, "codes", np.uint8))
        maybe = (near <= reach + numbers(there, "error")) & (a[:, None] != b) & (
            numbers(here, "size")[:, None] == numbers(there, "size"))
        linked = _similar(asking, stored, maybe, threshold)

        # A pair counts once: in a common list by the order of its nodes, else in the smaller of the
        # lists in which it is found.
        x, y = np.nonzero(linked)
        own = numbers(here, "own")[x].astype(np.int64)
        probes = there.column("probes").combine_chunks()
        looked = np.repeat(np.arange(len(b)), np.diff(probes.offsets.to_numpy()))
        lists = len(index.value.coarse)
        both = np.isin(y * lists + own, looked * lists + probes.flatten().to_numpy())
        counts = np.where(own == of_list, a[x] < b[y], ~both | (of_list < own))
        x, y = x[counts], y[counts]
        links_a = np.bincount(x, numbers(there, "copies")[y], len(a)).astype(np.int64)
        links_b = np.bincount(y, numbers(here, "copies")[x], len(b)).astype(np.int64)
        root_a, root_b = _connected(linked, a, b)
        node, links, root = (np.concatenate(p) for p in ((a, b), (links_a, links_b), (root_a, root_b)))
        some = (links > 0) | (root < node)
        return pa.table({"node": node[some], "links": links[some], "root": root[some]})

    return postings.groupBy("list", "block").applyInArrow(compare, "node bigint, links bigint, root bigint")


def vector_links(rows: DataFrame, threshold: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding"
                 ) -> DataFrame:
    """One row per row of `rows`: `vec_id`, `n_links` (others with a cosine of `threshold` or more),
    `component_id` (the least id reachable through links, itself included) and `kept`, whether that
    is its own.

    Equal vectors are linked. A vector that is null, empty or all zeros, or holds a null, NaN or
    infinite number, has no links, and vectors of different lengths have none with each other.
    Repeated ids count as rows of their own; a row without an id is linked like others.
    """
    spark = rows.sparkSession
    kind = dict(rows.dtypes)[vector_column]
    dtype = "<f4" if kind == "array<float>" else "<f8"
    vector = F.col(vector_column) if dtype == "<f4" else F.col(vector_column).cast("array<double>")
    usable = rows.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"))
    # Two hashes tell vectors apart, also where there are very many.
    usable = usable.withColumn("usable", _usable("vector")).select(
        "vec_id", "vector", "usable", F.xxhash64("vector").alias("h"), F.xxhash64(F.lit(1), "vector").alias("h2"))
    distinct = usable.where("usable").groupBy("h", "h2").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    distinct = fixed(distinct.select("*", F.monotonically_increasing_id().alias("node"), F.size("vector").alias("size")),
                     "vectors")
    total, width = distinct.agg(F.count("*"), F.max("size")).first()
    if not total:
        return rows.select(F.col(id_column).cast("long").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                           F.col(id_column).cast("long").alias("component_id"), F.lit(True).alias("kept"))

    # The hash picks the sample. A list holds about as many vectors as there are lists.
    most = min(SAMPLE_VALUES // width, SAMPLE_A_LIST * (math.isqrt(total) + WORDS))
    picked = distinct.where(F.pmod("h", F.lit(1 << 40)) < math.ceil(min(1.0, most / total) * (1 << 40)))
    picked = picked if picked.limit(1).count() else distinct.limit(1)
    sample = picked.select("vector").toArrow().column("vector").combine_chunks()
    lists = max(1, min(math.isqrt(total), len(sample) // SAMPLE_A_LIST))
    index = spark.sparkContext.broadcast(Quantiser.fit(unit(_stacked(sample, width)), lists))

    postings = fixed(_postings(distinct.select("node", "copies", "size", "vector"), index, width, threshold), "postings")
    found = fixed(_compared(_in_blocks(postings), index, dtype, threshold), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.where("root < node").select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = fixed(distinct.select("h", "h2", "node", "copies", "least").join(links, "node", "left").join(
        roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "vector-nodes")
    ids = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    nodes = nodes.join(ids, "root").select(
        "h", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    linked = usable.where("usable").select("vec_id", "h", "h2").join(nodes, ["h", "h2"]).select(
        "vec_id", "n_links", F.coalesce("component_id", "vec_id").alias("component_id"))
    alone = usable.where("not usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_links_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return vector_links(read_table(spark, tables_dir, "embeddings"))
