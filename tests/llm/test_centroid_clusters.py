from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from ensemble_engine.llm.centroid_clusters import centroid_clusters, nearest, vantage_point_tree

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, point string"


def plain_clusters(rows, clusters, rounds, seed, dimensions):
    """The same steps with Python integers, one vector at a time."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres))
                for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centres)):
            own = [v for (_, v), (_, c) in zip(kept, found, strict=True) if c == k]
            if own:
                centres[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = assign()
    of = lambda k: sum(d for d, c in found if c == k)
    return sorted((i, k, d, of(k), sum(d for d, _ in found),
                   hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest())
                  for (i, _), (d, k) in zip(kept, found, strict=True))


@pytest.mark.parametrize("clusters", [1, 3, 13])
def test_clusters_equal_a_plain_computation(spark, clusters):
    draw = np.random.default_rng(4)
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(draw.normal(size=(150, 3)) * 0.01)]
    rows += [(200, None), (201, []), (202, [1.0, 2.0]), (203, [0.1, None, 0.1]), (204, [0.1, math.nan, 0.1]),
             (205, [math.inf, 0.0, 0.0]), (206, rows[5][1]), (206, rows[5][1]), (207, [0.0, 0.0, 0.0])]
    frame = spark.createDataFrame([(i, v, "x", None) for i, v in rows], SCHEMA).repartition(3)
    got = centroid_clusters(frame, clusters, 10, 3, 3).drop("centroid").collect()
    assert sorted(map(tuple, got)) == plain_clusters(rows, clusters, 10, 3, 3)


def test_rows_without_id_too_large_ones_and_empty_tables(spark):
    rows = [(None, [0.5, 0.5], "x", None), (1, [0.1, 0.1], "x", None), (2, [3e38, 0.0], "x", None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = centroid_clusters(frame, 8, 10, 3, 2).collect()
    assert {(r.vec_id, r.cluster, r.distance) for r in got} == {(1, 0, 0), (None, 1, 0)}
    assert centroid_clusters(frame.limit(0), 8, 10, 3, 2).count() == 0


def test_the_tree_finds_the_nearest_centroid_with_the_smallest_number():
    draw = np.random.default_rng(1)
    for k in (1, 5, 40, 300):
        centres = draw.integers(-3, 4, (k, 3))  # many repeated centroids and equal distances
        points = draw.integers(-4, 5, (500, 3))
        apart = ((points[:, None] - centres) ** 2).sum(axis=2)
        who, distance = nearest(points, centres, vantage_point_tree(centres))
        assert who.tolist() == apart.argmin(axis=1).tolist() and distance.tolist() == apart.min(axis=1).tolist()
