"""Joins of a large table with a small per-key table whose size is checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.session import checkpoint_root

# Largest small side, in rows, that is broadcast to every task. Per-symbol tables hold one
# short row per symbol, so this bound keeps a broadcast in the tens of megabytes.
MAX_BROADCAST_ROWS = 200_000


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the session's checkpoint folder.

    Later steps read the written copy, so a lost executor never recomputes the pass that
    produced it, and its row count is known cheaply.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(
    large: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``large`` with a small keyed table, broadcasting it only when its size is proven.

    The small side is counted first; within the bound it is broadcast, so the large side
    is neither shuffled nor skewed by a hot key. Beyond the bound the join falls back to a
    shuffle join, where adaptive execution splits skewed partitions.
    """
    if small.count() <= max_broadcast_rows:
        small = F.broadcast(small)
    return large.join(small, on, how)
