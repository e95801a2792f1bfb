"""Selecting the rows of a few keys out of a large table.

Daily jobs and micro-batches summarise a handful of runs out of a long history. The rows
of those runs are picked with a semi-join on the run keys before any aggregate, so work
grows with the runs selected, not with the history. The key set is broadcast only after
its size is checked; a larger key set takes a shuffled semi-join instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import reused

# Most keys broadcast to every task. Run keys are a few short columns (about 40 bytes a
# row), so 500k keys stay near 20 MB on each executor.
BROADCAST_KEYS_MAX = 500_000

# Most values (run dates) that a scan filter lists one by one.
LISTED_VALUES_MAX = 366


def rows_of_keys(
    rows: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    pushed: str | None = None,
    broadcast_max: int = BROADCAST_KEYS_MAX,
    wide: bool = False,
) -> DataFrame:
    """Rows of `rows` whose `on` columns match a row of `keys`.

    `pushed` names one `on` column (a run date) whose range of key values also becomes a scan
    filter, so files or row groups of other dates are skipped.

    `wide` rows are never shuffled: with too many keys to broadcast, other rows in that range
    stay, and the caller leaves them out after summarising.
    """
    # The key set is computed once and reused by the size check, the pushed values and
    # the join.
    keys = reused(keys.select(*on))
    if pushed is not None:
        rows = within_values(rows, keys, pushed)
    if keys.count() <= broadcast_max:
        keys = F.broadcast(keys)
    elif wide:
        return rows
    return rows.join(keys, list(on), "left_semi")


def within_values(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """`rows` from the least to the greatest `column` value of `keys`, and of these only the values
    that occur, as long as they are few. This prunes partitions and row groups at the scan, so one
    old value among new ones doesn't bring in all that lies between. Without any value no row is left."""
    values = [r[0] for r in keys.select(column).distinct().limit(LISTED_VALUES_MAX + 1).collect()]
    few, values = len(values) <= LISTED_VALUES_MAX, [v for v in values if v is not None]
    if few:
        least, greatest = min(values, default=None), max(values, default=None)
    else:
        least, greatest = keys.agg(F.min(column), F.max(column)).first()
    rows = rows.where(F.col(column).between(F.lit(least), F.lit(greatest)))
    return rows.where(F.col(column).isin(values)) if few and values else rows
