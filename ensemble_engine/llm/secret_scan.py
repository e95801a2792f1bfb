"""Finding credentials in texts.

An Aho-Corasick automaton finds the keywords that credentials start with, in either case; each
kind's regular expression then runs only from its keywords on. Kinds whose tokens end in a
checksum are reported only when it holds. Hexadecimal keys have no keyword; their runs are
found by a search for sixteen such characters in a row.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ensemble_engine.llm.batches import text_blocks, texts_of
from ensemble_engine.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
#: Kinds without a checksum.
PLAIN_KINDS = KINDS[:3]
ASSIGN = re.compile(rb"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                    rb"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
GITHUB = re.compile(rb"gh[pousr]_[A-Za-z0-9]+")
NPM = re.compile(rb"npm_[A-Za-z0-9]+")
KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "github": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
    "npm": ["npm_"],
}
ASSIGNED_LENGTH, ACCESS_LENGTH, HEX_LENGTH = 12, 18, 16
_DIGITS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HEX = bytes(104 if b in b"0123456789abcdef" else 46 for b in range(256))

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


def checksum_holds(token: bytes) -> bool:
    """Whether the last six of a token's 36 characters after its prefix are the CRC-32 of the
    thirty before them, in base 62."""
    body = token[4:]
    if len(body) != 36:
        return False
    value = 0
    for digit in body[30:]:
        value = value * 62 + _DIGITS.index(digit)
    return value == zlib.crc32(body[:30])


#: Per kind: the expression that must match at a keyword, and what the match must satisfy.
RULES = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= ASSIGNED_LENGTH),
    "access": (ACCESS, lambda m: len(m[0]) >= ACCESS_LENGTH),
    "github": (GITHUB, lambda m: checksum_holds(m[0])),
    "npm": (NPM, lambda m: checksum_holds(m[0])),
}


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, keywords: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and then kind."""
    raw = text.encode()
    near: dict[str, list[int]] = {}
    for last, (kind, size) in keywords.iter(raw.lower().decode("latin-1")):
        near.setdefault(kind, []).append(last + 1 - size)
    found = []
    for kind, starts in near.items():
        pattern, valid = RULES[kind]
        free = 0  # matches of a kind don't overlap
        for start in sorted(starts):
            if start >= free and (m := pattern.match(raw, start)):
                free = m.end()
                if valid(m):
                    found.append((kind, start, free))
    runs, wanted = raw.translate(_HEX), b"h" * HEX_LENGTH
    at = runs.find(wanted)
    while at >= 0:
        end = runs.find(b".", at)
        end = len(runs) if end < 0 else end
        found.append(("hex", at, end))
        at = runs.find(wanted, end)
    if found and len(raw) != len(text):
        points = np.append(0, np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80))
        found = [(kind, int(points[a]), int(points[b])) for kind, a, b in found]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
                 ) -> DataFrame:
    """One row per row of `docs`: `doc_id` and `spans`, an array of (`kind`, `start`, `end`)
    in code points with exclusive ends, by start and then kind.

    Null and empty texts have no spans; repeated rows are reported each; other columns are
    ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = keyword_automaton()
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                    ("end", pa.int64())]))
        for block in text_blocks(batches):
            found = [[dict(zip(("kind", "start", "end"), s, strict=True))
                      for s in find_secrets(t, keywords)] for t in texts_of(block)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(found, spans)],
                                             ["doc_id", "spans"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, spans {SPANS}")


def _listed(spans: Column) -> Column:
    """Spans as one text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secrets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: a count for each plain kind, a digest of the plain kinds'
    spans, and all spans as text."""
    found = secret_spans(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("spans", lambda s: s.kind)
    of_kind = {f"n_{k}": (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long")
               for k in PLAIN_KINDS}
    plain = F.filter("spans", lambda s: s.kind.isin(*PLAIN_KINDS))
    return found.select("doc_id", *(c.alias(n) for n, c in of_kind.items()),
                        F.sha2(_listed(plain), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
