"""Runs converted anew as late lines land, with the history of their versions."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanfold.operators.joins import run_count, small_side
from scanfold.operators.psms import PSM_KEY
from scanfold.operators.spectra import RAW_KEY
from scanfold.plans.conversion import SAGE_PLATFORMS, platform_runs
from scanfold.plans.jobs import SAGE, run_jobs
from scanfold.session import fresh_folder, settled
from scanfold.sinks.runs import DONE
from scanfold.sources.tables import Tables

HISTORY = "_history"
HISTORY_SCHEMA = "run_id string, as_of date, outcome string, n_rows bigint"


def landing_months(t: Tables) -> DataFrame:
    """(run_id, as_of): the first day after every month in which lines of a run first landed."""
    runs = small_side(platform_runs(t.run_configs, SAGE_PLATFORMS).select("run_id"), run_count(t.run_configs))

    def first_loads(lines: DataFrame, key: list[str]) -> DataFrame:
        return lines.join(runs, "run_id", "left_semi").groupBy(*key).agg(F.min("loaded_at").alias("at")).select("run_id", "at")
    landed = first_loads(t.raw_spectra, RAW_KEY).unionByName(first_loads(t.sage_psms, PSM_KEY))
    return landed.select("run_id", F.add_months(F.trunc("at", "month"), 1).alias("as_of")).distinct()


def convert_as_of(t: Tables, root: str, runs: DataFrame, as_of: datetime.date) -> None:
    """Convert ``runs`` from their lines loaded before ``as_of`` and add the outcomes to the history.

    The new versions replace the runs' earlier ones once they are complete; other runs are not touched.
    """
    then = t.restrict(runs)
    for name in ("raw_spectra", "sage_psms"):
        then = then.with_table(name, getattr(t, name).filter(F.col("loaded_at") < F.lit(as_of)))
    outcomes = run_jobs(t.spark, then, root, jobs=(SAGE,), skip_existing=False)
    outcomes.select("run_id", F.lit(as_of).alias("as_of"), "outcome", "n_rows").write.mode("append").parquet(f"{root}/{HISTORY}")


def history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every run, and whether it is the one that readers see."""
    rows = spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/{HISTORY}")
    by_run = Window.partitionBy("run_id").orderBy("as_of")
    last = F.lead("as_of").over(by_run).isNull()
    return rows.select("run_id", F.row_number().over(by_run).alias("version"), "as_of", "outcome", "n_rows", (last & (F.col("outcome") == DONE)).alias("is_current"))


def convert_by_month(t: Tables, root: str) -> DataFrame:
    """Replay the months in which lines landed, each with the runs that got further lines."""
    due = settled(landing_months(t))
    for as_of in [r.as_of for r in due.select("as_of").distinct().orderBy("as_of").collect()]:
        convert_as_of(t, root, small_side(due.filter(F.col("as_of") == F.lit(as_of)).select("run_id")), as_of)
    return history(t.spark, root)


def reconversion_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of all runs since their first lines landed."""
    return convert_by_month(Tables(spark, folder), fresh_folder(spark, "history"))
