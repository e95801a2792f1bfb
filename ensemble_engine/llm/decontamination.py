"""Finding passages of benchmark questions and answers in training documents.

Items and documents are normalised alike: A-Z in lower case, and words of digits, letters and
anything outside ASCII. Every run of ten consecutive item words is a window (a shorter item is
one window). All windows form one Aho-Corasick automaton, in which each benchmark word is one
symbol and every other word is a single "elsewhere" symbol, so a document is scanned once, a
step for each word. Word positions are mapped back to the original text for documents with a
hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ensemble_engine.llm.batches import text_blocks, texts_of
from ensemble_engine.tables import read_table

WINDOW_WORDS = 10
#: Item words in one automaton (about 0.5 kB of memory each). A larger benchmark is scanned in
#: several such blocks, one after the other.
BLOCK_WORDS = 400_000
#: Bytes of a word after A-Z became lower case; all others separate words.
_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_NORMAL = bytes(c if (c := (b + 32 if 65 <= b <= 90 else b)) in _WORD_BYTES else 32
                for b in range(256))
_ELSEWHERE = "\0"

SPANS = "array<struct<start: bigint, end: bigint>>"
FOUND = f"n_words bigint, n_hit bigint, items array<string>, spans {SPANS}"


def normal_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMAL).split()


def _symbol(number: int) -> str:
    """The letter that stands for a benchmark word; surrogate code points are left out."""
    return chr(number + 1 if number + 1 < 0xD800 else number + 1 + 0x800)


class PassageFinder:
    """Finds the windows of a block of benchmark items in texts."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window: int = WINDOW_WORDS):
        self.symbols: dict[bytes, str] = {}
        windows: dict[str, set[str | None]] = {}
        for item, text in items:
            coded = "".join([self.symbols.setdefault(w, _symbol(len(self.symbols)))
                             for w in normal_words(text)])
            for i in range(max(1, len(coded) - window + 1) if coded else 0):
                windows.setdefault(coded[i:i + window], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for word, found in windows.items():
            self.automaton.add_word(word, (len(word), frozenset(found)))
        self.automaton.make_automaton()
        self.empty = not windows

    def __call__(self, text: str) -> tuple[int, list[tuple[int, int]], set[str | None]]:
        """Number of words, ranges of hit words (end exclusive, apart), and items found."""
        get, ranges, items = self.symbols.get, [], set()
        words = [get(w, _ELSEWHERE) for w in normal_words(text)]
        if self.empty:
            return len(words), [], items
        for last, (size, found) in self.automaton.iter("".join(words)):
            items |= found
            start = last + 1 - size
            while ranges and start <= ranges[-1][1]:
                start = min(start, ranges.pop()[0])
            ranges.append((start, last + 1))
        return len(words), ranges, items


def original_spans(text: str, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Ranges of words as spans of code points in `text`, end exclusive."""
    if not ranges:
        return []
    raw = text.encode()
    at = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_NORMAL))]
    begins = (np.frombuffer(raw, np.uint8) & 0xC0) != 0x80
    points = np.append(0, np.cumsum(begins))
    return [{"start": int(points[at[a][0]]), "end": int(points[at[b - 1][1]])} for a, b in ranges]


def benchmark_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS,
                     id_column: str = "item_id", text_column: str = "text"
                     ) -> Iterator[list[tuple[str | None, str]]]:
    """The items in blocks of a bounded number of words; the session's own process holds one
    block at a time. There is always one block, empty for an empty table."""
    rows = benchmark.select(F.col(id_column).cast("string"), F.coalesce(text_column, F.lit("")))
    block, size = [], 0
    for item, text in rows.toLocalIterator():
        words = len(normal_words(text))
        if block and size + words > block_words:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += words
    yield block


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `n_words`, `n_hit` (words inside an occurrence of
    a window), `items` (ids of the items with such windows, sorted as strings) and `spans`
    (the hit passages in the original text, in code points, end exclusive).

    Null texts have no words. Items with a null id count for hits and are not listed; items
    without words find nothing; repeated items count once. An empty benchmark gives no hits.
    Repeated documents are reported each.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    rows = rows.withColumns({"ranges": F.lit(None).cast(SPANS),
                             "items": F.lit(None).cast("array<string>")})
    blocks = list(_shared_blocks(benchmark, block_words))
    for shared in blocks[:-1]:
        rows = rows.mapInArrow(_adding(shared), rows.schema)
    return rows.mapInArrow(_finishing(blocks[-1]), f"doc_id {kind}, {FOUND}")


def _shared_blocks(benchmark: DataFrame, block_words: int):
    context = benchmark.sparkSession.sparkContext
    for block in benchmark_blocks(benchmark, block_words):
        yield context.broadcast(block)


def _merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _with_earlier(finder: PassageFinder, batch: pa.RecordBatch):
    """Per row: text, words, ranges and items of this block and of those before it."""
    for text, ranges, items in zip(texts_of(batch), batch.column("ranges").to_pylist(),
                                   batch.column("items").to_pylist(), strict=True):
        n, found, named = finder(text)
        if ranges:
            found = _merged([*found, *((r["start"], r["end"]) for r in ranges)])
        yield text, n, found, named | set(items or ())


def _adding(shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(shared.value)
        for batch in text_blocks(batches):
            found = list(_with_earlier(finder, batch))
            ranges = [[{"start": a, "end": b} for a, b in r] for _, _, r, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"),
                 pa.array(ranges, batch.schema.field("ranges").type),
                 pa.array([sorted(i - {None}) for *_, i in found], pa.list_(pa.string()))],
                ["doc_id", "text", "ranges", "items"])
    return scan


def _finishing(shared):
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(shared.value)
        for batch in text_blocks(batches):
            found = list(_with_earlier(finder, batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for _, n, _, _ in found], pa.int64()),
                 pa.array([sum(b - a for a, b in r) for _, _, r, _ in found], pa.int64()),
                 pa.array([sorted(i - {None}) for *_, i in found], pa.list_(pa.string())),
                 pa.array([original_spans(t, r) for t, _, r, _ in found], spans)],
                ["doc_id", "n_words", "n_hit", "items", "spans"])
    return scan


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                               block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text holds no window of `benchmark`."""

    def filtering(shared):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder(shared.value)
            for batch in text_blocks(batches, text_column):
                clean = [not finder(t)[1] for t in texts_of(batch, text_column)]
                yield batch.filter(pa.array(clean, pa.bool_()))
        return keep

    for shared in _shared_blocks(benchmark, block_words):
        docs = docs.mapInArrow(filtering(shared), docs.schema)
    return docs


def contamination_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document, with the items named by a digest."""
    found = benchmark_passages(read_table(spark, tables_dir, "documents"),
                               read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
