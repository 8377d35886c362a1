"""Per-scan tables kept current while search-result lines arrive.

Each micro-batch of new PSM lines is staged (appended, partitioned by run and
batch) and a small per-run arrival log is appended; nothing is overwritten. A run is emitted (converted and written with a completion marker)
once it is quiet: no line for ``quiet_hours`` of arrival time before the newest
line seen. Files that have landed are all staged before any run is judged, so a
backlog converts a run once, not once per micro-batch. Lines that land after a run was emitted make it dirty again, and it
is converted anew; readers always see the latest complete attempt. ``flush``
emits every dirty run, for the end of a load.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from scanfold.operators.joins import run_count, small_side
from scanfold.plans.jobs import SAGE, run_jobs
from scanfold.sinks.runs import not_written, read_complete
from scanfold.sources.tables import Tables
from scanfold.streaming.ingest import landing_stream


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not not_written(error):
            raise
        return spark.createDataFrame([], schema)


def _dirty_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs with staged lines newer than their last emission, with their last arrival."""
    arr = _read(spark, f"{root}/arrivals", "run_id string, last_loaded timestamp_ntz, batch_id long")
    emitted = _read(spark, f"{root}/emitted", "run_id string, batch_id long")
    a = arr.groupBy("run_id").agg(F.max("batch_id").alias("b"), F.max("last_loaded").alias("last_loaded"))
    e = emitted.groupBy("run_id").agg(F.max("batch_id").alias("e"))
    return a.join(e, "run_id", "left").filter(F.col("e").isNull() | (F.col("b") > F.col("e"))) \
        .select("run_id", "last_loaded", "b")


def emit(spark: SparkSession, tables: Tables, root: str, dirty: DataFrame) -> None:
    """Convert the ``dirty`` runs (run_id, b) from all their staged lines and log for each
    the newest batch it was converted with, so that later lines make it dirty again."""
    n_runs = run_count(tables.run_configs)
    due = dirty.select("run_id", "b").collect()  # at most one row per run
    if not due:
        return
    log = spark.createDataFrame(due, "run_id string, batch_id long")
    ready = small_side(log.select("run_id"), n_runs)
    schema = StructType(list(tables.sage_psms.schema.fields)).add("batch_id", "long")
    staged = _read(spark, f"{root}/staged", schema).drop("batch_id").join(ready, "run_id", "left_semi")
    t = tables.with_table("sage_psms", staged).restrict(ready)
    run_jobs(spark, t, root, jobs=(SAGE,), skip_existing=False)
    log.coalesce(1).write.mode("append").parquet(f"{root}/emitted")


def emit_quiet(spark: SparkSession, tables: Tables, root: str, quiet_hours: float = 6.0) -> None:
    """Emit the runs with lines not yet emitted that have become quiet."""
    dirty = _dirty_runs(spark, root)
    newest = dirty.agg(F.max("last_loaded")).first()[0]
    if newest is None:
        return
    cut = F.lit(newest) - F.expr(f"INTERVAL {int(quiet_hours * 3600)} SECONDS")
    emit(spark, tables, root, dirty.filter(F.col("last_loaded") < cut))


def _start(spark: SparkSession, landing: str, root: str, checkpoint: str, schema: StructType, files_per_batch: int | None,
           trigger: dict, then: Callable[[], None]) -> StreamingQuery:
    """Stage new lines batch by batch and call ``then`` after each."""
    def process(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        # appended, never overwritten: a batch replayed after a restart adds
        # copies of its lines, which the conversion removes like any copy, and
        # arrival rows, which only enter a maximum
        b.write.mode("append").partitionBy("run_id", "batch_id").parquet(f"{root}/staged")
        b.groupBy("run_id", "batch_id").agg(F.max("loaded_at").alias("last_loaded")) \
            .write.mode("append").parquet(f"{root}/arrivals")
        then()

    return (landing_stream(spark, landing, schema, files_per_batch).writeStream
            .option("checkpointLocation", checkpoint).foreachBatch(process).trigger(**trigger).start())


def start_scan_table_stream(spark: SparkSession, tables: Tables, landing: str, root: str, checkpoint: str,
                            schema: StructType, quiet_hours: float = 6.0) -> StreamingQuery:
    """Keep the tables current until stopped. Each batch takes all files that have landed."""
    return _start(spark, landing, root, checkpoint, schema, None, {"processingTime": "1 minute"},
                  lambda: emit_quiet(spark, tables, root, quiet_hours))


def catch_up(spark: SparkSession, tables: Tables, landing: str, root: str, checkpoint: str, schema: StructType,
             quiet_hours: float = 6.0, files_per_batch: int | None = None) -> None:
    """Stage all files that have landed, in batches, and then emit the runs that are quiet."""
    _start(spark, landing, root, checkpoint, schema, files_per_batch, {"availableNow": True}, lambda: None).awaitTermination()
    emit_quiet(spark, tables, root, quiet_hours)


def flush(spark: SparkSession, tables: Tables, root: str) -> None:
    """Emit every run with lines not yet emitted (end of a load)."""
    emit(spark, tables, root, _dirty_runs(spark, root))


def current_tables(spark: SparkSession, root: str) -> DataFrame:
    return read_complete(spark, root, SAGE)
