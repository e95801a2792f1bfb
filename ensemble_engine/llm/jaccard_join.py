"""Near-duplicate documents: groups linked by the Jaccard similarity of their word shingles.

The join is exact. It uses prefixes: with all shingles in one fixed order, two sets that are
similar enough share at least m of their first shingles, if each prefix is m - 1 longer than
the shortest one that must share any. Longer prefixes cost more rows, but ask for more matches
before two sets are compared.

1. Equal sets become one. A prefix in hash order, for which m grows with the set, shows which
   sets have enough shingles in common with any other; most documents end here.
2. For the rest, shingles are counted exactly and ordered from rare to frequent. Each set's m
   depends on the candidates that its shortest prefix would bring, estimated from the counts.
3. Each set is first compared with one hub. A shared prefix shingle's hub is the set with the
   fewest shingles of its own, which is the likely origin of a group of copies.
4. Then all sets that share prefix shingles and are not connected yet are paired, so a group of
   many copies never turns into all its pairs, and no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ensemble_engine.llm.batches import text_blocks
from ensemble_engine.llm.components import components
from ensemble_engine.llm.shared_files import fixed
from ensemble_engine.llm.shingles import mixed, shingle_sets
from ensemble_engine.tables import read_table

#: Ids up to this number are sent to every task to pick their texts (16 bytes each); more are
#: joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: In hash order, one more match is asked for every so many shingles of a set.
SHINGLES_A_MATCH = 10
#: Estimated candidates that are cheap enough for a single match; each doubling asks for one
#: match more, up to the most.
CHEAP_CANDIDATES, MOST_MATCHES = 32, 8
#: Bits of a set's digest, by which most pairs are told apart without their shingles.
DIGEST_BITS = 1024


def _sent(ids: DataFrame) -> DataFrame:
    """`ids`, marked to be sent to every task if they are few enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _needed(n, percent: int):
    """The least overlap that a set of `n` shingles has with any similar one."""
    return (n * percent + 99) // 100


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """`doc_id`, `text_hash`, `n_shingles`, `node` (the same for equal sets, null for empty ones)
    and `prefix`, the first shingles in hash order."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = shingle_sets(block.column("text"), words)
            sizes = [len(s) for s in sets]
            keep = [n - _needed(n, percent) + 1 + n // SHINGLES_A_MATCH if n else 0 for n in sizes]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("text_hash"), pa.array(sizes, pa.int64()),
                 _nodes(sets), _lists([s[:k] for s, k in zip(sets, keep, strict=True)])],
                ["doc_id", "text_hash", "n_shingles", "node", "prefix"])

    return docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        sketch, "doc_id bigint, text_hash bigint, n_shingles bigint, node bigint, prefix array<bigint>")


def _nodes(sets: list[np.ndarray]) -> pa.Array:
    sums = np.array([mixed(s + np.uint64(len(s))).sum(dtype=np.uint64) for s in sets], np.uint64)
    return pa.array(sums.view(np.int64), mask=np.array([not len(s) for s in sets], bool))


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    values = np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _row_hash(doc_id: str, text_hash: str | Column) -> Column:
    """Names a row by its id, which may be null, and its text."""
    return F.xxhash64(doc_id, text_hash)


def _whole_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """`node`, `n` and `shingles` of the texts named by `wanted` (`row_hash`, `node`)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = shingle_sets(block.column("text"), words)
            yield pa.RecordBatch.from_arrays(
                [_nodes(sets), pa.array([len(s) for s in sets], pa.int64()), _lists(sets)],
                ["node", "n", "shingles"])

    total = wanted.count()
    wanted = F.broadcast(wanted) if total <= BROADCAST_IDS else wanted
    rows = docs.select("text", _row_hash("doc_id", F.xxhash64("text")).alias("row_hash"))
    sets = rows.join(wanted, "row_hash", "left_semi").select("text").mapInArrow(
        read, "node bigint, n bigint, shingles array<bigint>")
    # A row may come several times, and another one may have its hash.
    sets = fixed(sets.join(wanted, "node", "left_semi"), "sets")
    return sets if sets.count() == total else sets.dropDuplicates(["node"])


def _candidates_worth_comparing(sketches: DataFrame, percent: int) -> DataFrame:
    """One document (`row_hash`, `node`) for each set that shares enough of its prefix with others."""
    tokens = sketches.select("doc_id", "node", F.explode("prefix").alias("token"))
    shared = (tokens.groupBy("token").agg(F.min("node").alias("least"), F.max("node").alias("most"))
              .where("least < most").select("token"))
    found = tokens.join(shared, "token", "left_semi").groupBy("doc_id", "node").agg(
        F.count("*").alias("matches"))
    # A similar set may be smaller, and then asks for fewer matches.
    least = F.floor(F.floor((F.col("n_shingles") * percent + 99) / 100) / SHINGLES_A_MATCH) + 1
    sizes = sketches.where("node is not null").select(
        "doc_id", "node", "n_shingles", _row_hash("doc_id", "text_hash").alias("row_hash"))
    same = F.expr("s.node = f.node and s.doc_id <=> f.doc_id")
    return (sizes.alias("s").join(found.alias("f"), same).where(F.col("matches") >= least)
            .groupBy("s.node").agg(F.min("row_hash").alias("row_hash")))


def _ranked(sets: DataFrame, percent: int) -> DataFrame:
    """`sets` that can have a partner: `node`, `n`, `own` (shingles that no other has), `shared`
    (the others, rare first), `matches` (to ask for) and `prefix` (of `shared`)."""
    tokens = sets.select("node", F.explode("shingles").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    # One number holds how frequent a shingle is, in eighths of a doubling, and most of its hash.
    step = F.least(F.lit(127), F.floor(F.log2("df") * 8)).cast("long")
    token = F.shiftleft(step, 56).bitwiseOR(F.shiftrightunsigned("token", 8))
    shared = tokens.join(counts, "token").select("node", token.alias("token")).groupBy("node").agg(
        F.sort_array(F.collect_list("token")).alias("shared"))
    needed = F.floor((F.col("n") * percent + 99) / 100)
    own = F.col("n") - F.size("shared")
    ranked = (sets.select("node", "n").join(shared, "node").withColumn("own", own)
              .where(F.size("shared") >= needed).withColumn("short", F.col("n") - needed + 1 - own))
    cost = F.aggregate(F.slice("shared", 1, F.col("short").cast("int")), F.lit(0.0),
                       lambda total, t: total + F.pow(F.lit(2.0), F.shiftright(t, 56) / 8))
    matches = 1 + F.least(F.lit(MOST_MATCHES - 1), F.floor(F.log2(1 + cost / CHEAP_CANDIDATES)))
    matches = F.least(matches, needed)  # similar short sets may share no more
    ranked = ranked.withColumn("matches", matches.cast("int"))
    return ranked.select("node", "n", "own", "matches", "shared", F.slice(
        "shared", 1, (F.col("short") + F.col("matches") - 1).cast("int")).alias("prefix"))


def _with_digests(ranked: DataFrame) -> DataFrame:
    """`node`, `n`, `own`, `matches`, `prefix` and `digest`: a bit set for each hash remainder
    that occurs among the shared shingles."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch.column("shared")
            ends = shared.offsets.to_numpy()
            bits = np.zeros((batch.num_rows, DIGEST_BITS), np.uint8)
            places = shared.values.to_numpy()[ends[0]:ends[-1]] % DIGEST_BITS
            bits[np.repeat(np.arange(batch.num_rows), np.diff(ends)), places] = 1
            words = np.packbits(bits, axis=1).view(np.int64)
            at = np.arange(0, words.size + 1, words.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("node", "n", "own", "matches", "prefix")),
                 pa.ListArray.from_arrays(pa.array(at), pa.array(words.ravel()))],
                ["node", "n", "own", "matches", "prefix", "digest"])

    return ranked.select("node", "n", "own", "matches", "prefix", "shared").mapInArrow(
        digest, "node bigint, n bigint, own bigint, matches int, prefix array<bigint>, digest array<bigint>")


def _most_overlap(a: str, b: str) -> Column:
    """An upper bound of the shingles that two sets have in common: each bit in which their
    digests differ is a shingle that only one of them has."""
    apart = sum((F.bit_count(F.get(f"{a}.digest", F.lit(i)).bitwiseXOR(F.get(f"{b}.digest", F.lit(i))))
                 for i in range(DIGEST_BITS // 64)), F.col(f"{a}.own") + F.col(f"{b}.own"))
    return F.floor((F.col(f"{a}.n") + F.col(f"{b}.n") - apart) / 2)


def _similar(overlap: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return overlap * (100 + percent) >= (n_a + n_b) * percent


def _linked(pairs: DataFrame, ranked: DataFrame, percent: int) -> DataFrame:
    """The `pairs` (`a`, `b`) whose sets are similar enough."""
    side = lambda name: ranked.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"),
                                      F.col("shared").alias(f"shared_{name}"))
    both = F.size(F.array_intersect("shared_a", "shared_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(_similar(both, F.col("n_a"), F.col("n_b"), percent)).select("a", "b"))


def _still_apart(postings: DataFrame) -> DataFrame:
    """The postings of shingles whose sets have different roots."""
    apart = (postings.groupBy("token").agg(F.min("root").alias("least"), F.max("root").alias("most"))
             .where("least < most").select("token"))
    return fixed(postings.join(apart, "token", "left_semi"), "prefixes")


def _links(ranked: DataFrame, percent: int) -> DataFrame:
    """Links that connect exactly the sets that all similar pairs would connect."""
    postings = fixed(_with_digests(ranked).withColumn("token", F.explode("prefix")).drop("prefix"),
                     "prefixes")
    may_link = (F.col("x.root") != F.col("y.root")) & _similar(
        _most_overlap("x", "y"), F.col("x.n"), F.col("y.n"), percent)

    postings = _still_apart(postings.withColumn("root", F.col("node")))
    hubs = postings.groupBy("token").agg(F.min(F.struct("own", "node", "root", "n", "digest")).alias("hub"))
    near = (postings.alias("x").join(hubs.select("token", "hub.*").alias("y"), "token").where(may_link)
            .groupBy(F.col("x.node").alias("a"))
            .agg(F.max(F.struct(_most_overlap("x", "y"), F.col("y.node").alias("b"))).alias("best")))
    links = fixed(_linked(near.select("a", "best.b"), ranked, percent), "links")

    postings = postings.drop("root").join(components(links), "node", "left")
    postings = _still_apart(postings.withColumn("root", F.coalesce("root", "node")))
    enough = F.count("*") >= F.least(F.min("x.matches"), F.min("y.matches"))
    rest = (postings.alias("x").join(postings.alias("y"), (F.col("x.token") == F.col("y.token"))
                                     & (F.col("x.node") < F.col("y.node")) & may_link)
            .groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
            .agg(enough.alias("enough")).where("enough"))
    return fixed(links.union(_linked(rest, ranked, percent)), "links")


def _grouped(docs: DataFrame, words: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """The columns of `near_duplicates`, with `text_hash` and `root`, which is the same for all
    linked documents and null for those without words."""
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sketches = fixed(_sketches(docs, words, percent), "sketches")
    wanted = fixed(_candidates_worth_comparing(sketches, percent), "wanted")
    sets = _whole_sets(docs, wanted, words)
    ranked = fixed(_ranked(sets, percent), "ranked")
    roots = components(_links(ranked, percent))

    rows = sketches.select("doc_id", "text_hash", "n_shingles", "node").join(roots, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("root", "node").alias("root"))
    least = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "root", "left").select(
        "doc_id", "text_hash", "n_shingles", "root", F.coalesce("least", "doc_id").alias("component_id"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: `doc_id`, `n_shingles` and `component_id`, the least id that
    the document is connected with through links, itself included.

    Two documents are linked when their sets of `words`-word shingles overlap in at least
    `percent` percent of their union. Null and blank texts have no shingles and no links.
    Documents with a null id are linked like others, and have a null `component_id` if no linked
    document has an id. Repeated rows are equal sets.
    """
    return _grouped(docs, words, percent, id_column, text_column).select(
        "doc_id", "n_shingles", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `docs`, with all their columns, but of each group of linked documents only the
    one with the least id.

    Documents without words all stay. Ids that come several times, with equal or other texts, are
    judged like all others: where the least id has several rows in a group, one of them stays. A
    document with a null id stays where no linked one has an id.
    """
    found = fixed(_grouped(docs, words, percent, id_column, text_column), "near-duplicates")
    # An id that occurs once tells which row stays; for the others, the text decides as well.
    unclear = fixed(found.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"),
                    "near-duplicates")
    copies = found.where("component_id != doc_id").select("doc_id").join(unclear, "doc_id", "left_anti")
    leave = fixed(copies.union(unclear), "near-duplicates")
    same_id = lambda ids: docs[id_column].cast("long").eqNullSafe(ids["doc_id"])
    kept = docs.join(_sent(leave), same_id(leave), "left_anti")
    if not unclear.limit(1).count():
        return kept
    rows = found.alias("f").join(unclear.alias("u"), F.expr("f.doc_id <=> u.doc_id"), "left_semi")
    first = fixed(rows.where("root is not null and component_id <=> doc_id").groupBy("root", "doc_id")
                  .agg(F.min("text_hash").alias("text_hash")).select("doc_id", "text_hash"), "near-duplicates")
    blank = fixed(rows.where("root is null").select("doc_id", "text_hash").distinct(), "near-duplicates")
    same_row = lambda ids: same_id(ids) & (F.xxhash64(docs[text_column]) == ids["text_hash"])
    return (kept.unionByName(docs.join(_sent(first), same_row(first), "left_semi")
                             .dropDuplicates([id_column, text_column]))
            .unionByName(docs.join(_sent(blank), same_row(blank), "left_semi")))


def near_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree in 90 percent."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=90)
