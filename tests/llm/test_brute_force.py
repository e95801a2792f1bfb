"""Scans for passages and credentials against plain searches. All texts and credentials are made up."""

from __future__ import annotations

import random
import re

from ensemble_engine.llm import decontamination, secret_scan
from tests.llm.rows import documents


def plain_passages(text, items):
    """Words hit by any window of ten item words, and the items found; a shorter item is one window."""
    read = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    words, hit, found = read(text), set(), set()
    for name, item in items:
        parts = read(item)
        size = min(10, len(parts))
        for window in {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if parts else ():
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) == window:
                    hit.update(range(at, at + size))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def test_benchmark_passages_equal_a_plain_search(spark):
    draw = random.Random(9)
    some = lambda n: " ".join(draw.choice(["a", "b", "É", "7"]) for _ in range(n))  # few words, many overlaps
    items = [(i, some(draw.choice([1, 3, 9, 10, 11, 14]))) for i in range(30)] + [(90, ""), (91, None), (92, "...")]
    rows = [(i, some(draw.randrange(40))) for i in range(150)]
    rows += [(500 + i, f"{some(5)}, {items[i][1].upper()}! {some(5)}") for i in range(30)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for block_words in (20, 10_000):
        got = decontamination.benchmark_passages(documents(spark, rows), benchmark, block_words=block_words).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == {i: plain_passages(t, items) for i, t in rows}


def plain_secrets(text):
    """Each kind's pattern is run over the whole text."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def test_secret_spans_equal_plain_patterns():
    draw, keywords = random.Random(4), secret_scan.keyword_automaton()
    pieces = ["password", "PassWD", "secret", "TOKEN", "api_key", "apikey", "api", "_", "'", '"', " ", "  ", ":", "=", "AKIA",
              "AKIAAKIA", "0123456789ab", "abcdef", "ABCDEF012345", "x", "é", "\u212a", "\u017f", "\n", ".", "-", "zzzz"]
    for _ in range(4000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randrange(25)))
        assert [s for s in secret_scan.find_secrets(text, keywords) if s[0] in ("assign", "access", "hex")] == plain_secrets(text)
