"""Shards of equal row counts that keep linked documents together.

Documents are linked by values that they share, for example equal texts or long passages, each
document by any number of them. Labels are spread along these links, with a quota for each label:

1. Every document takes the label of the link that it shares with most others.
2. Documents with the same label then move as one towards their neighbours: through each link, a
   label asks to join the largest one there. Where more want in than there is room for, some
   wait. This goes on until none wants to move, or can.

What shares a label is placed together, from large to small: it goes to a shard that has room for
all of it, and is cut only where none has. Documents without links then fill the shards to equal
counts. Placing needs only how many labels there are of each size, never their rows.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ensemble_engine.llm.numbering import PART_ROWS, numbered
from ensemble_engine.llm.shared_files import fixed
from ensemble_engine.tables import read_table

#: Where sentences and lines end, and the characters from which on one tells where it is from.
PASSAGE_ENDS = r"\n|(?<=[.!?])\s|(?<=[。！？])"
PASSAGE_CHARS = 60
#: Part of a shard that labels may grow to as they join, so that they still fit together afterwards.
JOINED_SHARE = 0.5


def _first_labels(held: DataFrame, room: int) -> DataFrame:
    """`row` and `label`, the link that it shares with most others, as far as these fit into a shard;
    else the one with the fewest."""
    worth = F.when(F.col("n") <= room, F.col("n")).otherwise(-F.col("n"))
    return held.groupBy("row").agg(F.max(F.struct(worth.alias("worth"), "link")).alias("best")).select(
        "row", F.col("best.link").alias("label"))


def _moves(edges: DataFrame, sizes: DataFrame, most: int) -> DataFrame:
    """`label` and `to`, for the labels that join a larger neighbour now. A label grows to `most` rows,
    about. As moves only go to larger labels, none chase each other."""
    sized = edges.join(sizes, "label")
    largest = sized.groupBy("link").agg(F.max(F.struct("size", "label")).alias("top"), F.count("*").alias("labels"))
    asks = (sized.join(largest.where("labels > 1"), "link").where("label != top.label").where(
        F.col("size") + F.col("top.size") <= most).groupBy("label", "size", "top").agg(F.sum("n").alias("n")))
    asks = asks.groupBy("label", "size").agg(F.max(F.struct("n", "top")).alias("best")).select(
        "label", "size", "best.n", F.col("best.top.label").alias("to"), F.col("best.top.size").alias("there"))
    asks = fixed(asks, "shard-asks")
    wanted = asks.groupBy("to").agg(F.sum("size").alias("wanted"), F.max(F.struct("n", "label")).alias("first"))
    share = (most - F.col("there")) / F.col("wanted")
    drawn = F.pmod(F.xxhash64("label", "to"), F.lit(1 << 20)) < F.floor(share * (1 << 20))
    return fixed(asks.join(wanted, "to").where((share >= 1) | drawn | (F.col("label") == F.col("first.label")))
                 .select("label", "to"), "shard-moves")


def _renamed(rows: DataFrame, moves: DataFrame) -> DataFrame:
    return rows.join(moves, "label", "left").withColumn("label", F.coalesce("to", "label")).drop("to")


def _divided(edges: DataFrame) -> DataFrame:
    """The edges of links that still have several labels; the others are settled."""
    several = edges.groupBy("link").agg(F.count("*").alias("labels")).where("labels > 1").select("link")
    return fixed(edges.join(several, "link", "left_semi"), "shard-edges")


def propagated(rows: DataFrame, room: int) -> DataFrame:
    """`row` and `label` for the `rows` (`row`, `links`) that share a link; a shard takes `room` rows."""
    held = rows.select("row", F.explode(F.array_distinct("links")).alias("link")).where("link is not null")
    shared = held.groupBy("link").agg(F.count("*").alias("n")).where("n > 1")
    held = fixed(held.join(shared, "link"), "shard-links")
    first = fixed(_first_labels(held, room), "shard-labels")
    # From here on, what has the same label is one row. Links that no shard can hold don't join labels.
    edges = _divided(held.where(F.col("n") <= room).drop("n").join(first, "row").groupBy("link", "label").agg(
        F.count("*").alias("n")))
    sizes = first.groupBy("label").agg(F.count("*").alias("size"))
    sizes = fixed(sizes.join(edges.select("label").distinct(), "label", "left_semi"), "shard-sizes")
    names = sizes.select(F.col("label").alias("first"), "label")  # of the labels that may move
    while True:
        moves = _moves(edges, sizes, int(room * JOINED_SHARE))
        if not moves.limit(1).count():
            return first.withColumnRenamed("label", "first").join(names, "first", "left").select(
                "row", F.coalesce("label", "first").alias("label"))
        edges = _divided(fixed(_renamed(edges, moves).groupBy("link", "label").agg(F.sum("n").alias("n")), "shard-edges"))
        sizes = fixed(_renamed(sizes, moves).groupBy("label").agg(F.sum("size").alias("size")), "shard-sizes")
        names = fixed(_renamed(names, moves), "shard-names")


def _at(values: list, index: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), index)


def packed(sizes: dict[int, int], free: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Places for all groups, of which `sizes` has the number by members, in shards with `free`
    rows: (members, first, end, shard, n) puts `n` rows of each group from number `first` to
    before `end` among those of its size into `shard`."""
    free, places = list(free), []
    for members, groups in sorted(sizes.items(), reverse=True):
        done = 0
        for at, s in enumerate(sorted(range(len(free)), key=free.__getitem__)):
            take = min(free[s] // members, math.ceil((groups - done) / (len(free) - at)))
            if take:
                places.append((members, done, done + take, s, members))
                free[s] -= take * members
                done += take
        for number in range(done, groups):  # no shard has room for a whole one
            left = members
            for s in sorted(range(len(free)), key=free.__getitem__, reverse=True):
                if n := min(left, free[s]):
                    places.append((members, number, number + 1, s, n))
                    free[s] -= n
                    left -= n
    return places


def _spread(links: DataFrame, quota: list[int]) -> DataFrame:
    """`link`, `shard` and `n`, the rows of the link value that the shard takes."""
    sizes = {r["members"]: r["groups"] for r in links.groupBy("members").agg(
        F.count("*").alias("groups")).collect()}
    names = ["_members", "_first", "_end", "shard", "n"]
    columns = list(zip(*packed(sizes, quota), strict=True)) or [()] * len(names)
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    places = links.sparkSession.createDataFrame(pa.table(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names))
    part = F.pmod(F.xxhash64("link"), F.lit(math.ceil(sum(sizes.values()) / PART_ROWS) or 1))
    groups = numbered(links, "_number", part, ["members"], ["link"])
    return groups.join(F.broadcast(places), (F.col("members") == F.col("_members")) & (
        F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_end"))).select("link", "shard", "n")


def balanced_shards(rows: DataFrame, shards: int) -> DataFrame:
    """`rows` (`doc_id`, `links` and any others) with `shard`, from 0 to `shards` - 1, and `slot`,
    its gapless number in the shard, in place of `links`. Shards differ by one row at most.

    Rows with null or no links have no neighbours. A link value with more rows than a shard holds
    fills as few as it can. Repeated rows and null ids take a place each; an empty table stays empty.
    """
    rows = fixed(rows.withColumn("_row", F.monotonically_increasing_id()), "shard-rows")
    total = rows.count()
    labels = propagated(rows.select(F.col("_row").alias("row"), "links"), math.ceil(total / shards))
    rows = fixed(rows.join(labels.select(F.col("row").alias("_row"), F.col("label").alias("link")), "_row", "left")
                 .drop("_row", "links"), "shard-rows")
    parts = math.ceil(total / PART_ROWS) or 1
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts))
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    links = rows.where("link is not null").groupBy("link").agg(F.count("*").alias("members"))
    links = fixed(links.where("members > 1"), "shard-links")
    linked = rows.join(links, "link", "left_semi")
    spread = fixed(_spread(links, quota), "shard-links")

    # Members of a link value are dealt to its shards by their number among them.
    reach = F.sum("n").over(Window.partitionBy("link").orderBy("shard"))
    ranges = spread.select(F.col("link").alias("_link"), "shard", (reach - F.col("n")).alias("_from"),
                           reach.alias("_to"))
    members = numbered(linked, "_member", part, ["link"], ["doc_id"])
    placed = members.join(ranges, (F.col("link") == F.col("_link")) & (F.col("_member") >= F.col("_from"))
                          & (F.col("_member") < F.col("_to"))).select(*rows.columns, "shard")
    placed = numbered(fixed(placed, "shard-linked"), "slot", part, ["shard"], ["doc_id"])
    placed = fixed(placed, "shard-linked")

    # Rows without links fill what is left.
    taken = dict(placed.groupBy("shard").count().collect())
    ends, filled = [], 0
    for s in range(shards):
        filled += quota[s] - taken.get(s, 0)
        ends.append(filled)
    others = fixed(rows.join(links, "link", "left_anti"), "shard-others")
    others = numbered(others, "_place", part, [], ["doc_id"])
    shard = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= F.col("_place")))
    begin = F.get(F.array(F.lit(0), *map(F.lit, ends)), shard)
    others = others.select(*rows.columns, shard.alias("shard"), (
        F.col("_place") - begin + _at([taken.get(s, 0) for s in range(shards)], shard)).alias("slot"))
    return placed.unionByName(others).drop("link")


def _described(docs: DataFrame, id_column: str, text_column: str, *passages: Column) -> DataFrame:
    text = F.col(text_column)
    plain = F.coalesce(text, F.lit(""))
    crc = F.crc32(plain.cast("binary"))
    links = F.concat(F.array(F.xxhash64(text, crc)), *passages)
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), (F.octet_length(plain) + 16).cast("long").alias("size"),
                       crc.alias("text_crc32"), F.when(text.isNotNull(), links).alias("links"))


def with_text_links(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`doc_id`, `size` (UTF-8 bytes of the text plus 16 for its frame), `text_crc32` and
    `links`, with one value that is alike for equal texts, or null for a null one."""
    return _described(docs, id_column, text_column)


def with_passage_links(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The columns of `with_text_links`, with one more of the `links` for every long sentence or line,
    so texts that share one are linked even if they differ otherwise."""
    passages = F.filter(F.split(text_column, PASSAGE_ENDS), lambda p: F.length(p) >= PASSAGE_CHARS)
    return _described(docs, id_column, text_column, F.transform(passages, lambda p: F.xxhash64(F.trim(p))))


def shards_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards with equal row counts and equal texts together."""
    placed = balanced_shards(with_text_links(read_table(spark, tables_dir, "documents")), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
