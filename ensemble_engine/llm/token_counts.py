"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens (words with their leading blank, numbers, punctuation, white
space). Pre-tokens not counted before are merged together, as ragged numpy arrays: in each
step every pre-token applies its own lowest-rank pair, wherever that pair occurs in it, and
what is left when no pair applies are its tokens. Counts of frequent pre-tokens are kept
between batches.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ensemble_engine.llm.batches import text_blocks, texts_of
from ensemble_engine.tables import read_table

#: How byte-level vocabularies of this family split a text before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pre-tokens whose counts a task keeps; beyond it, the table starts anew.
KEPT_COUNTS = 400_000
#: Bytes of new pre-tokens merged at once.
MERGED_BYTES = 1 << 20
_NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte value."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class MergeTable:
    """Merge ranks and token ids of a vocabulary file, as sorted arrays."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        self.special = [t["content"] for t in model["added_tokens"]]
        ids, merges = model["model"]["vocab"], model["model"]["merges"]
        letters = byte_letters()
        self.of_byte = np.array([ids[letters[b]] for b in range(256)], np.int64)
        self.base = np.int64(max(ids.values()) + 1)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([ids[a] * int(self.base) + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbouring tokens; the largest number where none applies."""
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NO_RANK)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each non-empty word."""
        counts = np.array([len(w) for w in words], np.int64)
        tokens = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), counts)
        while len(tokens) > 1:
            ranks = self.rank(tokens[:-1], tokens[1:])
            ranks[owner[:-1] != owner[1:]] = _NO_RANK
            ranks = np.append(ranks, _NO_RANK)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(tokens)))
            open_words = lowest != _NO_RANK
            counts[owner[starts]] = sizes
            if not open_words.any():
                break
            hit = (ranks == np.repeat(lowest, sizes)) & (ranks != _NO_RANK)
            hit = _without_overlaps(hit)
            at = np.flatnonzero(hit)
            tokens[at] = self.merged[ranks[at]]
            keep = np.repeat(open_words, sizes)  # finished words leave the arrays
            keep[at + 1] = False
            tokens, owner = tokens[keep], owner[keep]
            counts[owner] = 1  # a word merged into a single token may be the last one left
        return counts


def _without_overlaps(hit: np.ndarray) -> np.ndarray:
    """Of each run of consecutive hits (a pair of equal tokens, repeated), every other one."""
    at = np.flatnonzero(hit)
    if len(at) < 2:
        return hit
    first = np.append(True, np.diff(at) != 1)
    run_start = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
    out = np.zeros_like(hit)
    out[at[(np.arange(len(at)) - run_start) % 2 == 0]] = True
    return out


class TokenCounter:
    """Counts tokens of texts; keeps the counts of pre-tokens seen before."""

    def __init__(self, vocabulary: str):
        self.merges = MergeTable(vocabulary)
        self.split = regex.compile(PRE_TOKEN)
        special = sorted(self.merges.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def __call__(self, texts: Iterable[str]) -> list[int]:
        rows = []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            words = [w for part in parts for w in self.split.findall(part)]
            rows.append((len(parts) - 1, words))
        new = set().union(*(words for _, words in rows)) - self.known.keys()
        if len(self.known) + len(new) > KEPT_COUNTS:
            self.known = {}
            new = set().union(*(words for _, words in rows))
        self._learn(list(new))
        return [n + sum(map(self.known.__getitem__, words)) for n, words in rows]

    def _learn(self, words: list[str]) -> None:
        group, size = [], 0
        for i, word in enumerate(words):
            group.append(word)
            size += len(word)
            if size >= MERGED_BYTES or i == len(words) - 1:
                counts = self.merges.count([w.encode() for w in group])
                self.known.update(zip(group, counts.tolist(), strict=True))
                group, size = [], 0


def token_counts(docs: DataFrame, vocabulary_file: str, limit: int = 512,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit`
    (more than `limit` tokens).

    `vocabulary_file` is a byte-level BPE vocabulary in the JSON format of the `tokenizers`
    library; counts equal that library's, without begin and end tokens. A special token's
    string inside a text counts as that one token. Null texts are empty and have 0 tokens;
    repeated rows and null ids are counted like any other row; other columns are ignored.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [block.column(0), block.column(2), pa.array(counter(texts_of(block)), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                       F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
                       .alias("n_bytes"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document under the 50k byte-level vocabulary in the folder that
    the environment variable `TOKENIZER_DIR` names."""
    return token_counts(read_table(spark, tables_dir, "documents"),
                        tokenizer_file("byte_bpe_50k.json"))


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder named by `TOKENIZER_DIR`."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], name)
