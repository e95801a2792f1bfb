"""Small documents for tests, all made up here."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha") for b in ("lan", "mer", "nto", "ris", "sk")]


def prose(seed: int, words: int = 60) -> str:
    """Made-up sentences; another seed gives other ones."""
    draw = random.Random(seed)
    picked = [draw.choice(WORDS) + draw.choice(WORDS) for _ in range(words)]
    return ". ".join(" ".join(picked[i:i + 12]) for i in range(0, words, 12)) + "."


#: Odd texts that every operator must take.
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "ok"), (904, "é́ ß İ Σ 漢字 \x00 \U0001F600."),
       (905, prose(5, 20_000)), (906, prose(6)), (906, prose(6)), (None, prose(8)), (None, None)]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text), with more columns whose names results use too."""
    full = [(i, t, "en" if (i or 0) % 3 else None, f"s{(i or 0) % 4}", 1, "x") for i, t in rows]
    return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, "
                                       "n_tokens int, kept string")
