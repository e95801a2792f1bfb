from __future__ import annotations

import os
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from ensemble_engine.plans.scenarios import index_scenarios, index_scenarios_from_tables, split_paths
from ensemble_engine.schemas import INDEX_FEED_SCHEMA


def holds(paths, scenario, distance):
    """Whether every path is nearest to its own scenario's average path."""
    k = scenario.max() + 1
    centres = np.stack([paths[scenario == s].mean(axis=0) for s in range(k)])
    away = ((paths[:, None] - centres) ** 2).sum(axis=2)
    own = away[np.arange(len(paths)), scenario]
    return np.allclose(own, distance, atol=1e-9) and (own <= away.min(axis=1) + 1e-9).all()


def test_no_path_is_closer_to_another_centre():
    draw = np.random.default_rng(6)
    for n in [1, 2, 3, 4, 10, 51]:
        for _ in range(60):
            paths = draw.integers(-2, 3, (n, draw.integers(1, 4))).astype(float)  # many equal paths and distances
            scenario, distance = split_paths(paths)
            sizes = np.bincount(scenario)
            assert len(sizes) == min(3, len(np.unique(paths, axis=0))) and (np.diff(sizes) <= 0).all() and sizes.min() > 0
            assert holds(paths, scenario, distance)


def test_a_divided_run_gives_its_branches(spark):
    run, t = date(2024, 1, 1), datetime(2024, 1, 1, 6)
    rows = [("z", "m", run, run + timedelta(days=lead), lead, f"e{m:02d}", lead * (1.0, -1.0, 5.0)[m % 3 if m < 9 else 0], t)
            for m in range(12) for lead in range(9) if (m, lead) != (0, 3)]
    rows += [("z", "m", run, run, 1, "none", float("nan"), t), ("z", "m", run, run, 1, "e00", 99.0, t + timedelta(days=1))]
    got = index_scenarios(spark.createDataFrame(rows, INDEX_FEED_SCHEMA)).collect()
    assert {(int(r.member[1:]) % 3 if int(r.member[1:]) < 9 else 0, r["size"]) for r in got} == {(0, 6), (1, 3), (2, 3)}
    assert len(got) == 12 and {r.scenario for r in got if r["size"] == 6} == {1}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_member_with_values_has_a_scenario(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    got = index_scenarios_from_tables(spark, tables)
    assert got.groupBy("series_code", "model", "init_date", "member").count().where("count > 1").count() == 0
    sizes = got.groupBy("series_code", "model", "init_date", "scenario", "size").count()
    assert sizes.where("count != size OR scenario > 3").count() == 0 < sizes.count()
