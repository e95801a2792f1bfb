"""Scenarios of an index run: its members split by the course that they take.

The mean of an ensemble that divides describes none of its members. Each member's path, a value per
lead, goes to the nearest of up to three centres, which are the average paths of their members. The
paths are summarised in Spark; a run's few members are then split in one small task step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import nan_to_null
from ..operators.runs import earliest_per_run
from ..schemas import INDEX_RUN, LEAD_MAX, LEAD_MIN
from ..sources.index_feed import typed_index_feed
from ..tables import read_table
from .index import FEED_RUN

SCENARIOS = 3

# Distances closer than this part of each other count as equal, and a member then stays.
EQUAL = 1e-12


def _distances(paths: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Squared distance of each path from the average path of each scenario."""
    centres = np.stack([paths[own == s].mean(axis=0) for s in range(k)])
    return ((paths[:, None] - centres) ** 2).sum(axis=2)


def split_paths(paths: np.ndarray, most: int = SCENARIOS) -> tuple[np.ndarray, np.ndarray]:
    """The scenario of each path, from 0 on by falling size, and its distance from the centre.

    No path is closer to another scenario's centre than to its own. There are `most` scenarios, or
    as many as there are different paths, and none is empty."""
    different = np.unique(paths, axis=0)
    k = min(most, len(different))
    # Start from paths far from each other.
    chosen = [different[((different - different.mean(axis=0)) ** 2).sum(axis=1).argmax()]]
    while len(chosen) < k:
        chosen.append(different[np.min([((different - c) ** 2).sum(axis=1) for c in chosen], axis=0).argmax()])
    own = ((paths[:, None] - np.stack(chosen)) ** 2).sum(axis=2).argmin(axis=1)
    rows = np.arange(len(paths))
    while True:
        away = _distances(paths, own, k)
        nearest = away.argmin(axis=1)
        moved = np.where(away[rows, nearest] < away[rows, own] * (1 - EQUAL), nearest, own)
        for s in set(range(k)) - set(moved.tolist()):  # the path farthest from its centre starts anew
            alone = np.bincount(moved, minlength=k)[moved] == 1
            moved[np.where(alone, -1.0, away[rows, moved]).argmax()] = s
        if np.array_equal(moved, own):
            break
        own = moved
    order = np.argsort(-np.bincount(own, minlength=k), kind="stable")
    return np.argsort(order)[own], away[rows, own]


def index_scenarios(feed: DataFrame) -> DataFrame:
    """One row per run and member: `scenario` (1 is the largest), its `size` in members, and the
    `distance` of the member's path from the scenario's centre, summed over the squared leads 1..7.

    A run is taken from its first delivery. Repeated rows are averaged; a lead that a member lacks has
    the average of the others; members without any value are left out.
    """
    feed = typed_index_feed(feed).where(F.col("time").isNotNull())
    first = earliest_per_run(feed, FEED_RUN, "loaded_at")
    values = feed.where(F.col("lead").between(LEAD_MIN, LEAD_MAX)).groupBy(*FEED_RUN, "loaded_at", "member", "lead").agg(
        F.avg(nan_to_null(F.col("index_value"))).alias("value")).where("value IS NOT NULL")
    values = values.join(first, [*FEED_RUN, "loaded_at"], "left_semi").withColumnRenamed("time", "init_date")
    paths = values.groupBy(*INDEX_RUN, "member").agg(
        *(F.max(F.when(F.col("lead") == n, F.col("value"))).alias(f"lead_{n}") for n in range(LEAD_MIN, LEAD_MAX + 1)))

    def split(run: pa.Table) -> pa.Table:
        leads = [run.column(f"lead_{n}").to_numpy() for n in range(LEAD_MIN, LEAD_MAX + 1)]
        used = np.stack([v for v in leads if not np.isnan(v).all()], axis=1)
        path = np.where(np.isnan(used), np.nanmean(used, axis=0), used)
        scenario, distance = split_paths(path)
        return run.select([*INDEX_RUN, "member"]).append_column("scenario", pa.array(scenario + 1, pa.int32())).append_column(
            "size", pa.array(np.bincount(scenario)[scenario], pa.int32())).append_column("distance", pa.array(distance))

    return paths.groupBy(*INDEX_RUN).applyInArrow(split, "series_code string, model string, init_date date, member string, "
                                                         "scenario int, size int, distance double")


def index_scenarios_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_scenarios(read_table(spark, tables_dir, "index_feed"))
