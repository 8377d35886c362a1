"""Joins with explicit size and completeness checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast (per-run and rule tables
# hold one row per run; a million runs is far beyond any lab's archive).
BROADCAST_MAX_ROWS = 1_000_000


def small_side(df: DataFrame, bound_rows: int | None = None,
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven small.

    ``bound_rows`` is a known upper bound (for example the number of runs);
    without it the rows are counted, which is cheap for the small per-run tables
    this is meant for. Beyond the limit the side is left to a shuffle join, where
    adaptive execution still splits skewed partitions.
    """
    n = bound_rows if bound_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def run_count(configs: DataFrame) -> int:
    """Number of runs: the size bound for every per-run table."""
    return configs.select("run_id").limit(BROADCAST_MAX_ROWS + 1).count()


def with_runs(df: DataFrame, runs: DataFrame, how: str = "inner",
              bound_rows: int | None = None) -> DataFrame:
    """Join a per-run table (one row per run) on ``run_id``."""
    return df.join(small_side(runs, bound_rows), "run_id", how)
