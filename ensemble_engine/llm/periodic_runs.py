"""Stretches of text that repeat with a period, such as looping output or copied filler.

A run is a stretch of consecutive words in which words one period apart are identical. At a fixed
lag, the words that equal the one so far before them form a diagonal of matches; a diagonal that
ends after enough matches is a run. Going through a text, each word lengthens the diagonals of the
lags at which it occurred earlier.

A frequent word has too many earlier occurrences to follow them all, so only those count that can
belong to a run. Where a run has the period q, the last g >= q words occurred before at lag q, and
not nearer. So for g = 1, 2, 4, ... the nearest earlier occurrence of the last g words is enough,
and only if its lag lies above g / 2 and not above g. In ordinary text hardly any is left, and in a
text of one repeated word each word has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ensemble_engine.llm.batches import text_blocks

#: A run has so many words at least, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

RUNS = ("doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
        "collapsed string")


def _named(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the ascending positions `at` with these keys: a number that equal keys share, how far
    back the key occurred last (0: never), and whether it occurs more than once."""
    order = np.argsort(keys, kind="stable")
    ordered, places = keys[order], at[order]
    again = np.append(False, ordered[1:] == ordered[:-1])
    names, back, repeated = np.empty_like(keys), np.zeros_like(at), np.zeros(len(at), bool)
    names[order] = np.cumsum(~again)
    back[order[again]] = (places - np.roll(places, 1))[again]
    repeated[order] = again | np.append(again[1:], False)
    return names, back, repeated


def _recurrences(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each g: the positions at which the last g words occurred before at a lag above g / 2 and
    not above g, with that lag. `words` are numbers, and no text ends at a word of another."""
    size = len(words)
    starts = np.repeat(np.append(0, ends[:-1]), np.diff(ends, prepend=0))
    longest = int(np.diff(ends, prepend=0).max(initial=0))
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    at, keys, g = np.arange(size), text * (int(words.max(initial=0)) + 1) + words, 1
    while at.size and LEAST_PERIODS * (g // 2 + 1) <= longest:
        names, back, repeated = _named(keys, at)
        fits = (back > g // 2) & (back <= g)
        yield g, at[fits], back[fits]
        name_of = np.zeros(size, np.int64)  # 0: the last g words occur only once
        name_of[at[repeated]] = names[repeated]
        at = at[repeated & (at - g >= starts[at])]
        at = at[name_of[at - g] > 0]
        keys, g = name_of[at] * (size + 1) + name_of[at - g], 2 * g


def periodic_runs(words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in texts that lie one after the other in `words` and
    stop before `ends`: stretches with this smallest period that can't be extended, of
    LEAST_WORDS words and LEAST_PERIODS periods at least."""
    runs = []
    for g, at, lags in _recurrences(words, ends):
        last = lag = matched = 0
        for position, back in zip([*at.tolist(), -1], [*lags.tolist(), 0], strict=True):
            if matched and position == last + 1 and back == lag:
                matched += 1
            else:
                # The diagonal ended. Its first match stands for g words and the period before them.
                length = matched + g - 1 + lag
                if matched and length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                    runs.append((last + 1 - length, length, lag))
                lag, matched = back, 1
            last = position
    return sorted(runs, key=lambda run: (run[0], run[2]))


def text_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: `doc_id`, `n_words`, `runs` (`start`, `length` and `period` in
    words, by start and period) and `collapsed`, the words joined by one space without those that
    lie in a run after its first period.

    Words are separated by ASCII white space. Null, empty and blank texts have no words, no runs and
    an empty `collapsed`. Repeated rows and null ids are kept.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = pc.ascii_trim_whitespace(pc.fill_null(block.column("text"), ""))
            rows = pc.ascii_split_whitespace(texts)
            flat = rows.flatten()
            ends = rows.offsets.to_numpy()[1:].astype(np.int64) - rows.offsets[0].as_py()
            sizes = np.diff(ends, prepend=0) * (pc.binary_length(texts).to_numpy() > 0)
            of_text: list[list[dict]] = [[] for _ in range(len(rows))]
            kept = np.ones(len(flat), bool)
            for start, length, period in periodic_runs(
                    flat.dictionary_encode().indices.to_numpy().astype(np.int64), ends):
                row = int(np.searchsorted(ends, start, "right"))
                before = int(ends[row - 1]) if row else 0
                of_text[row].append({"start": start - before, "length": length, "period": period})
                kept[start + period:start + length] = False
            left = np.append(0, np.cumsum(kept))[np.append(0, ends)].astype(np.int32)
            collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left), flat.filter(pa.array(kept))), " ")
            kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(of_text, kind), collapsed],
                ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(find, RUNS)


def run_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of `docs`: `doc_id`, `n_runs`, the longest run (`start`, `length`, `period`,
    `exponent_milli`, its thousandfold number of periods; null without a run) and digests of all
    runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = text_runs(docs, id_column, text_column).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
