from __future__ import annotations

import math

import numpy as np
import pytest

from ensemble_engine.llm import vector_links as links
from ensemble_engine.llm.vector_links import vector_links

SCHEMA = "vec_id bigint, embedding array<float>, node string, kept int"


def all_pairs(rows, threshold):
    """Every pair is compared. Returns the links of each row and the least id of its group."""
    unit = [None if v is None or not len(v) or any(x is None or not math.isfinite(x) for x in v) or not any(v)
            else np.array(v, float) / np.linalg.norm(np.array(v, float)) for _, v in rows]
    n, pairs = len(rows), []
    for a in range(n):
        for b in range(a):
            x, y = unit[a], unit[b]
            if x is not None and y is not None and len(x) == len(y) and x @ y >= threshold:
                pairs.append((a, b))
    group, count = list(range(n)), [0] * n
    for a, b in pairs:
        count[a] += 1
        count[b] += 1
        old, new = group[a], group[b]
        group = [new if g == old else g for g in group] if old != new else group
    least = [min((rows[b][0] for b in range(n) if group[b] == group[a] and rows[b][0] is not None), default=None)
             for a in range(n)]
    return sorted(((i, c, m, i == m) for (i, _), c, m in zip(rows, count, least, strict=True)), key=str), len(pairs)


def near(draw, v, cosine):
    """A random vector at this cosine from `v`."""
    other = draw.normal(size=len(v))
    v = v / np.linalg.norm(v)
    other -= (other @ v) * v
    return cosine * v + math.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other)


@pytest.mark.parametrize("block", [7, 2048])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(links, "BLOCK", block)
    draw = np.random.default_rng(2)
    vectors = list(draw.normal(size=(150, 16)))
    for i in range(40):
        vectors.append(3 * near(draw, vectors[i % 7], 0.97))  # groups, some of which are linked in part
    vectors += [vectors[3]] * 20 + [vectors[160] * 1e-30]
    rows = [(i, np.float32(v).tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, []), (902, [0.0] * 16), (903, [math.nan] * 16), (904, [1.0, None]), (905, [math.inf, 1.0]),
             (906, [1.0, 2.0]), (907, [2.0, 4.0]), (None, rows[5][1]), (5, rows[5][1])]
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(3)
    got = sorted(map(tuple, vector_links(frame).collect()), key=str)
    assert got == all_pairs(rows, 0.9)[0]


def test_recall_of_pairs_that_are_just_similar(spark):
    draw = np.random.default_rng(3)
    first = draw.normal(size=(3000, 64))
    vectors = np.concatenate([first, [near(draw, v, 0.905) for v in first]])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r for r in vector_links(frame.repartition(4)).collect()}
    assert all(r.n_links <= 1 for r in got.values())
    found = sum(got[i + 3000].component_id == i and got[i].n_links == 1 for i in range(3000))
    assert found >= 0.97 * 3000


def test_tables_without_usable_vectors(spark):
    frame = spark.createDataFrame([(1, None, "x", 1), (2, [0.0], "x", 1)], SCHEMA)
    assert sorted(map(tuple, vector_links(frame).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert vector_links(frame.limit(0)).count() == 0
