"""Per-run outputs in versions, with a manifest that tells each run's current one.

Layout under an output root::

    <root>/<job>/attempt=<id>/run_id=<run>/part-*.parquet   (or .txt for MGF text)
    <root>/_complete/                                       manifest: job, run_id, attempt, outcome, n_rows

Every invocation writes a fresh ``attempt`` folder through Spark's job commit, then
appends its records to the manifest, all in one file, so that readers switch to the new
versions of all its runs in one step. The latest record of a run decides: 'done', with
or without rows, names its current version, and 'failed' tells that it has none, also
when an earlier attempt succeeded. Output of an interrupted attempt has no record and
is never read; files of other runs stay as they are, and nothing is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from scanfold.operators.joins import small_side
from scanfold.session import settled

MARKERS = "_complete"
MARKER_SCHEMA = "job string, run_id string, attempt string, outcome string, n_rows bigint"
DONE, FAILED = "done", "failed"


def new_attempt() -> str:
    """A fresh attempt id; ids sort in the order they were made, so the latest
    marker of a run names its latest complete attempt."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def not_written(error: AnalysisException) -> bool:
    """True when a read failed because nothing has been written yet; other errors are real."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def markers(spark: SparkSession, root: str) -> DataFrame:
    """The whole manifest under ``root`` (empty when nothing was recorded)."""
    try:
        return spark.read.schema(MARKER_SCHEMA).parquet(f"{root}/{MARKERS}")
    except AnalysisException as error:
        if not not_written(error):
            raise
        return spark.createDataFrame([], MARKER_SCHEMA)


def read_by_run(spark: SparkSession, *paths: str, base: str | None = None, text: bool = False) -> DataFrame:
    """Read output partitioned by run with ``run_id`` as text.

    Spark guesses the type of partition columns, which turns a run named
    ``0012`` into the number 12. A schema that names the column as text is
    kept as given, in any session.
    """
    reader = spark.read.option("basePath", base) if base else spark.read
    load = reader.text if text else reader.parquet
    found = load(list(paths)) if text else load(*paths)
    if "run_id" not in found.columns:  # only an empty output has no run folders
        return found.withColumn("run_id", F.lit("")).limit(0)
    schema = StructType([StructField(f.name, StringType()) if f.name in ("run_id", "attempt") else f for f in found.schema])
    reader = spark.read.schema(schema)
    reader = reader.option("basePath", base) if base else reader
    return reader.text(list(paths)) if text else reader.parquet(*paths)


def current_runs(spark: SparkSession, root: str, job: str) -> DataFrame:
    """(run_id, attempt, outcome, n_rows) of every recorded run of ``job``: its latest record."""
    m = markers(spark, root).filter(F.col("job") == job)
    return m.groupBy("run_id").agg(F.max_by(F.struct("attempt", "outcome", "n_rows"), "attempt").alias("m")) \
        .select("run_id", "m.*")


def complete_runs(spark: SparkSession, root: str, job: str) -> DataFrame:
    """(run_id, attempt, n_rows) of the runs with a current version, empty ones included."""
    return current_runs(spark, root, job).filter(F.col("outcome") == DONE).drop("outcome")


def held_runs(spark: SparkSession, path: str) -> DataFrame:
    """Names of the runs that have a folder below ``path``, from the file names alone."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        name = F.regexp_extract(F.replace("path", F.lit("+"), F.lit("%2B")), "/run_id=([^/]+)/", 1)
        return files.select(F.url_decode(name).alias("run_id")).distinct()
    except AnalysisException as error:
        if not not_written(error):
            raise
        return spark.createDataFrame([], "run_id string")


def balanced(df: DataFrame) -> DataFrame:
    """Rows dealt by run, so that a run is written by few tasks; large runs are split and small ones share a task."""
    df = df.hint("rebalance", "run_id")
    return df.sortWithinPartitions("run_id", "scan") if "scan" in df.columns else df


def write_runs(df: DataFrame, root: str, job: str, attempt: str, text: bool = False) -> None:
    """Write ``df`` partitioned by run into a fresh attempt folder of ``job``.

    ``text`` writes the single string column ``value`` as text lines.
    """
    path = f"{root}/{job}/attempt={attempt}"
    w = balanced(df).write.mode("append").partitionBy("run_id")
    if text:
        w.text(path)
    else:
        w.parquet(path)


def row_counts(spark: SparkSession, root: str, job: str, attempt: str) -> DataFrame:
    """(run_id, n_rows) of the runs with rows in a written attempt, without reading any column."""
    try:
        return read_by_run(spark, f"{root}/{job}/attempt={attempt}").groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"))
    except AnalysisException as error:
        if not not_written(error):
            raise
        return spark.createDataFrame([], "run_id string, n_rows bigint")


def record(spark: SparkSession, root: str, attempt: str, results: DataFrame) -> None:
    """Append ``results`` (job, run_id, outcome, n_rows) of a committed attempt to the manifest, as one file."""
    results.select("job", "run_id", F.lit(attempt).alias("attempt"), "outcome", F.col("n_rows").cast("bigint").alias("n_rows")) \
        .coalesce(1).write.mode("append").parquet(f"{root}/{MARKERS}")


def mark_complete(spark: SparkSession, root: str, job: str, attempt: str, counts: DataFrame) -> None:
    """Record the runs of ``counts`` (run_id, n_rows) as done."""
    record(spark, root, attempt, counts.select(F.lit(job).alias("job"), "run_id", F.lit(DONE).alias("outcome"), "n_rows"))


def replace_runs(df: DataFrame, root: str, job: str) -> DataFrame:
    """Write the runs of ``df`` as their new versions and switch readers over to them in one step.

    Other runs keep their files. Returns (run_id, n_rows) of the runs replaced; a stop at any
    point before the end leaves the old versions readable.
    """
    attempt = new_attempt()
    write_runs(df, root, job, attempt)
    counts = settled(row_counts(df.sparkSession, root, job, attempt))
    mark_complete(df.sparkSession, root, job, attempt, counts)
    return counts


def read_complete(spark: SparkSession, root: str, job: str) -> DataFrame | None:
    """Rows of the current versions of all runs of ``job``; None when no run has rows."""
    current = complete_runs(spark, root, job).filter("n_rows > 0").select("run_id", "attempt")
    # one folder per invocation whose runs are still current: a short list
    attempts = [r.attempt for r in current.select("attempt").distinct().collect()]
    if not attempts:
        return None
    data = read_by_run(spark, *[f"{root}/{job}/attempt={a}" for a in sorted(attempts)], base=f"{root}/{job}")
    return data.join(small_side(current), ["run_id", "attempt"], "left_semi").drop("attempt")
