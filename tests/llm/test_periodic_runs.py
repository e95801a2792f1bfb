from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from ensemble_engine.llm.periodic_runs import run_report, text_runs
from tests.llm.rows import ODD, documents, prose


def plain_runs(words):
    """Every stretch is tried at every lag."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = q
        while i < n:
            first = i
            while i < n and words[i] == words[i - q]:
                i += 1
            start, length = first - q, i - first + q
            smaller = any(all(words[k] == words[k - p] for k in range(start + p, start + length)) for p in range(1, q))
            if i > first and length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
            i += i == first
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts():
    draw = random.Random(7)
    texts = ["a " * 6, "a " * 5, "a b " * 4, "a b " * 3 + "a", "a a b " * 5 + "a a", "x " + "a a b b " * 4 + "a b",
             "a b a b a b a b a b c " * 5, "a " * 50 + "b " + "a " * 50, "\x1f \x85 " * 5, " a\x0ba\x0ca\ta\ra\na "]
    for alphabet in (1, 2, 2, 3, 4):
        texts += [" ".join(draw.choice("abcd"[:alphabet]) for _ in range(draw.randrange(70))) for _ in range(60)]
    for _ in range(60):  # loops of longer phrases, broken off and continued
        phrase = [draw.choice("abcdefgh") for _ in range(draw.randrange(1, 12))]
        words = phrase * draw.randrange(2, 7) + phrase[:draw.randrange(len(phrase))] + [draw.choice("abcdefgh")]
        texts.append(" ".join(words * draw.randrange(1, 5) + phrase * 4))
    return texts


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collapsed(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_a_search_of_all_stretches(spark):
    rows = list(enumerate(looping_texts())) + [r for r in ODD if len(r[1] or "") < 5000]
    got = text_runs(documents(spark, rows)).collect()
    want = Counter()
    for i, text in rows:
        words = words_of(text)
        runs = plain_runs(words)
        want[i, len(words), tuple(runs), collapsed(words, runs)] += 1
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in got) == want


def test_report_names_the_longest_run(spark):
    two = "a a a a a a x b b b b b b"
    rows = [(1, two), (2, "a b c " * 5 + "a"), (3, prose(1)), (4, None)]
    got = {r.doc_id: tuple(r)[1:] for r in run_report(documents(spark, rows)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {1: (2, 0, 6, 1, 6000, digest("0,6,1\n7,6,1\n"), digest("a x b")),
                   2: (1, 0, 16, 3, 5333, digest("0,16,3\n"), digest("a b c")),
                   3: (0, None, None, None, None, digest(""), digest(prose(1))),
                   4: (0, None, None, None, None, digest(""), digest(""))}


def test_a_very_long_text_of_one_word_takes_no_time_by_its_square(spark):
    docs = documents(spark, [(1, "spam " * 300_000), (2, "one two " * 150_000 + "three")])
    got = {r.doc_id: (r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in text_runs(docs).collect()}
    assert got == {1: (300_000, ((0, 300_000, 1),), "spam"), 2: (300_001, ((0, 300_000, 2),), "one two three")}
    assert text_runs(docs.limit(0)).count() == 0
