"""Run the configured conversions of every run, resumably.

Jobs per run, in this fixed order: the run's conversion (``sage_scan_table``
for mzml and tims runs, ``wiff_scan_table`` for wiff runs), ``pin_scan_table``
where a PIN result exists, ``mgf_to_table`` where an MGF file is configured,
and ``scan_table_to_mgf`` where export is switched on (it reads the run's
current conversion).

Each job type is one distributed Spark job over all runs it applies to; the
loop is over the five job types, never over runs. Outcomes per run and job:
'done' (checks passed and output written now, with or without rows), 'exists'
(current output already present, counts as success), 'missing' (no input for the
run), 'failed' (a check failed, or the conversion it depends on failed). A failed
run never stops the others. Its failed checks are kept beside the outcomes, and
its failure hides the output of earlier attempts.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from scanfold.functions.mgf import BEGIN, FIELD_TYPES
from scanfold.operators import mgf
from scanfold.operators.joins import run_count, small_side
from scanfold.operators.spectra import quarantine
from scanfold.plans.archive import export_blocks
from scanfold.plans.conversion import CONVERSIONS, FAILURE_SCHEMA, runs_in_all
from scanfold.session import fresh_folder, settled
from scanfold.sinks.runs import (DONE, FAILED, complete_runs, current_runs, new_attempt, not_written, read_by_run, read_complete, record,
                                 row_counts, write_runs)
from scanfold.sources.tables import Tables

SAGE, WIFF, PIN = CONVERSIONS
MGF_TABLE, MGF_EXPORT = "mgf_to_table", "scan_table_to_mgf"
ALL_JOBS = (*CONVERSIONS, MGF_TABLE, MGF_EXPORT)
EXISTS, MISSING = "exists", "missing"
OUTCOME_SCHEMA = "run_id string, job string, outcome string, n_rows bigint"
QUARANTINE = "raw_quarantine"
REASONS = "_failures"


def applicable_jobs(configs: DataFrame) -> DataFrame:
    """(run_id, job) pairs the run configuration asks for."""
    p = F.col("platform")
    wanted = F.array(
        F.when(p.isin("mzml", "tims"), F.lit(SAGE)),
        F.when(p == "wiff", F.lit(WIFF)),
        F.when(F.col("search_fragpipe"), F.lit(PIN)),
        F.when(F.col("mgf_file").isNotNull(), F.lit(MGF_TABLE)),
        F.when(F.col("export_mgf"), F.lit(MGF_EXPORT)))
    return configs.select("run_id", F.explode(F.filter(wanted, lambda x: x.isNotNull())).alias("job"))


class _Runner:
    """One invocation: what each job has done so far, as tables of one row per run."""

    def __init__(self, spark: SparkSession, t: Tables, root: str, skip_existing: bool, field_types: dict[str, str]):
        self.spark, self.t, self.root = spark, t, root
        self.skip_existing, self.field_types = skip_existing, field_types
        self.n_runs = run_count(t.run_configs)
        self.small = partial(small_side, bound_rows=self.n_runs)
        self.outcomes: list[DataFrame] = []

    def tell(self, runs: DataFrame, job: str, outcome: str) -> None:
        self.outcomes.append(runs.select("run_id", F.lit(job).alias("job"), F.lit(outcome).alias("outcome"), F.lit(0).cast("bigint").alias("n_rows")))

    def pending(self, job: str, runs: DataFrame) -> DataFrame:
        """The runs without current output; the others exist."""
        if not self.skip_existing:
            return runs
        done = self.small(complete_runs(self.spark, self.root, job).select("run_id"))
        state = settled(runs.join(done.withColumn("held", F.lit(True)), "run_id", "left"))
        self.tell(state.filter("held"), job, EXISTS)
        return self.small(state.filter("held IS NULL").select("run_id"))

    def finish(self, job: str, attempt: str, todo: DataFrame, counts: DataFrame, failures: DataFrame, beside: tuple[str, ...] = ()) -> None:
        """Record the outcome of every run of ``todo``, with output that was written ``beside`` the job's own."""
        failed = failures.select("run_id", F.lit(True).alias("failed")).distinct()
        results = settled(todo.join(self.small(failed), "run_id", "left").join(self.small(counts), "run_id", "left").select(
            F.lit(job).alias("job"), "run_id", F.when(F.col("failed"), FAILED).otherwise(DONE).alias("outcome"),
            F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows")))
        # quarantined lines count as written whatever became of the conversion; their number is not needed
        extra = [results.select(F.lit(b).alias("job"), "run_id", F.lit(DONE).alias("outcome"), F.lit(1).alias("n_rows")) for b in beside]
        record(self.spark, self.root, attempt, reduce(DataFrame.unionByName, extra, results))
        self.outcomes.append(results.select("run_id", "job", "outcome", "n_rows"))

    def convert(self, job: str, runs: DataFrame) -> None:
        pending = self.pending(job, runs)
        conv = CONVERSIONS[job](self.t.restrict(pending), settle=settled)
        state = settled(pending.join(self.small(conv.inputs.withColumn("given", F.lit(True))), "run_id", "left"))
        self.tell(state.filter("given IS NULL"), job, MISSING)
        todo = self.small(state.filter("given").select("run_id"))
        attempt, beside = new_attempt(), ()
        if job != PIN:  # raw lines that no conversion can use are kept with its table, before the run counts as converted
            write_runs(quarantine(self.t.restrict(todo).raw_spectra), self.root, QUARANTINE, attempt)
            beside = (QUARANTINE,)
        conv.failures.select("run_id", F.lit(job).alias("job"), "reason", "n_items", F.lit(attempt).alias("attempt")) \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/{REASONS}")
        write_runs(conv.table, self.root, job, attempt)
        self.finish(job, attempt, todo, row_counts(self.spark, self.root, job, attempt), conv.failures, beside)

    def parse_mgf(self, runs: DataFrame) -> None:
        pending = self.pending(MGF_TABLE, runs)
        files = self.t.run_configs.select("run_id", F.col("mgf_file").alias("file_name")).join(pending, "run_id", "left_semi")
        lines = self.t.mgf_lines.select("file_name", "line_no", "text")
        held = self.small(lines.select("file_name", F.lit(True).alias("given")).distinct())
        state = settled(files.join(held, "file_name", "left"))
        self.tell(state.filter("given IS NULL"), MGF_TABLE, MISSING)
        todo = self.small(state.filter("given").select("run_id", "file_name"))
        attempt = new_attempt()
        table = mgf.block_table(lines.join(todo.select("file_name"), "file_name", "left_semi"), self.field_types)
        write_runs(table.join(todo, "file_name"), self.root, MGF_TABLE, attempt)
        self.finish(MGF_TABLE, attempt, todo.select("run_id"), row_counts(self.spark, self.root, MGF_TABLE, attempt),
                    self.spark.createDataFrame([], FAILURE_SCHEMA))

    def export(self, runs: DataFrame) -> None:
        """MGF text of each run's current conversion, anew when that is newer than the text."""
        converted = reduce(DataFrame.unionByName, (current_runs(self.spark, self.root, j) for j in (SAGE, WIFF)))
        text = complete_runs(self.spark, self.root, MGF_EXPORT).select("run_id", F.col("attempt").alias("text"))
        state = settled(runs.join(self.small(converted), "run_id", "left").join(self.small(text), "run_id", "left").select(
            "run_id", F.when(F.col("outcome").isNull(), MISSING).when(F.col("outcome") == FAILED, FAILED)
            .when(F.lit(self.skip_existing) & (F.col("text") > F.col("attempt")), EXISTS).otherwise(DONE).alias("state")))
        self.tell(state.filter(F.col("state") == MISSING), MGF_EXPORT, MISSING)
        self.tell(state.filter(F.col("state") == EXISTS), MGF_EXPORT, EXISTS)
        failed = state.filter(F.col("state") == FAILED).select("run_id")
        todo = self.small(state.filter(F.col("state").isin(DONE, FAILED)).select("run_id"))
        cols = ["run_id", "scan", "precursor_mz", "rt", "precursor_sequence", "proteins", "charge", "label",
                "mz_array", "intensity_array"]
        parts = [p.select(*cols) for p in (read_complete(self.spark, self.root, j) for j in (SAGE, WIFF)) if p is not None]
        attempt = new_attempt()
        counts = self.spark.createDataFrame([], "run_id string, n_rows bigint")
        if parts:
            scans = reduce(DataFrame.unionByName, parts).join(self.small(todo), "run_id", "left_semi")
            blocks = export_blocks(scans).select("run_id", F.concat("block", F.lit("\n")).alias("value"))
            write_runs(blocks, self.root, MGF_EXPORT, attempt, text=True)
            counts = self.blocks_written(attempt)
        self.finish(MGF_EXPORT, attempt, todo, counts, failed)

    def blocks_written(self, attempt: str) -> DataFrame:
        try:
            text = read_by_run(self.spark, f"{self.root}/{MGF_EXPORT}/attempt={attempt}", text=True)
            return text.filter(F.col("value") == BEGIN).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"))
        except AnalysisException as error:  # no run had a block
            if not not_written(error):
                raise
            return self.spark.createDataFrame([], "run_id string, n_rows bigint")


def run_jobs(spark: SparkSession, t: Tables, root: str, jobs=ALL_JOBS, skip_existing: bool = True,
             field_types: dict[str, str] = FIELD_TYPES) -> DataFrame:
    """Run ``jobs`` for every configured run of ``t`` into ``root``; returns the
    outcome table, also written to ``<root>/_outcomes``.

    With ``skip_existing`` off, runs with current output are converted again and the
    new attempt replaces the old one for readers, also when it fails. ``field_types``
    names the MGF header fields to parse and their types.
    """
    r = _Runner(spark, t, root, skip_existing, field_types)
    app = settled(applicable_jobs(t.run_configs).filter(F.col("job").isin(*jobs)))
    for job in (j for j in ALL_JOBS if j in jobs):
        runs = r.small(app.filter(F.col("job") == job).select("run_id"))
        if job in CONVERSIONS:
            r.convert(job, runs)
        elif job == MGF_TABLE:
            r.parse_mgf(runs)
        else:
            r.export(runs)
    out = reduce(DataFrame.unionByName, r.outcomes)
    path = f"{root}/_outcomes/attempt={new_attempt()}"
    out.coalesce(1).write.parquet(path)
    return spark.read.schema(OUTCOME_SCHEMA).parquet(path)


def failed_checks(spark: SparkSession, root: str) -> DataFrame:
    """Why runs have no current conversion: (run_id, job, reason, n_items) of their latest attempts."""
    latest = reduce(DataFrame.unionByName, (current_runs(spark, root, j).withColumn("job", F.lit(j)) for j in CONVERSIONS))
    reasons = spark.read.schema("run_id string, job string, reason string, n_items bigint, attempt string").parquet(f"{root}/{REASONS}")
    return reasons.join(small_side(latest.select("run_id", "job", "attempt")), ["run_id", "job", "attempt"], "left_semi").drop("attempt")


def run_jobs_query(spark: SparkSession, folder: str) -> DataFrame:
    """All configured jobs of all runs into a fresh output folder; one outcome row
    per run and job."""
    return run_jobs(spark, Tables(spark, folder), fresh_folder(spark, "run-jobs"))


def conversion_state(spark: SparkSession, root: str, outcomes: DataFrame) -> DataFrame:
    """Per run and conversion job: rows present in current output at the end and
    whether the latest invocation wrote them."""
    conv = outcomes.filter(F.col("job").isin(*CONVERSIONS))
    present = reduce(DataFrame.unionByName, (complete_runs(spark, root, job).select("run_id", F.lit(job).alias("job"), F.col("n_rows").alias("_present"))
                                             for job in CONVERSIONS))
    return conv.select("run_id", "job", (F.col("outcome") == DONE).alias("written_now")) \
        .join(present, ["run_id", "job"], "left") \
        .select("run_id", "job", F.coalesce("_present", F.lit(0).cast("bigint")).alias("n_rows"), "written_now")
