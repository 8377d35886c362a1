"""Plain sinks: per-scan tables as Parquet and MGF text, one folder per run.

Both add the runs that a folder does not hold yet and leave those it holds
untouched, so a second batch of runs can go to the same folder and a repeated
call skips work already done. For resumable per-run bookkeeping over many runs
see :mod:`scanfold.sinks.runs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfold.operators.joins import small_side
from scanfold.plans.archive import export_blocks
from scanfold.sinks.runs import balanced, held_runs


def _new_runs(df: DataFrame, path: str) -> DataFrame:
    """Rows of the runs that ``path`` does not hold yet."""
    return df.join(small_side(held_runs(df.sparkSession, path)), "run_id", "left_anti")


def write_scan_table(df: DataFrame, path: str) -> None:
    """Write a per-scan table as Parquet, one folder per run, rows sorted by
    scan within each file (tight scan statistics for readers). Rows are not
    gathered per run first: a large run is written by many tasks at once."""
    balanced(_new_runs(df, path)).write.mode("append").partitionBy("run_id").parquet(path)


def write_mgf(scans: DataFrame, path: str, title: str = "run_id") -> None:
    """Write per-scan tables as MGF text: one ion block per PSM followed by a
    blank line, one folder of part files per run."""
    blocks = export_blocks(_new_runs(scans, path), title).select("run_id", F.concat("block", F.lit("\n")).alias("value"))
    balanced(blocks).write.mode("append").partitionBy("run_id").text(path)
