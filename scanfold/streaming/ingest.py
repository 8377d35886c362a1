"""Streams over landing folders of Parquet files.

Every stream keeps its progress and state in a checkpoint folder, so a stopped
job restarts from its last committed micro-batch: files are read once, state
(seen keys, counts) is restored, and sinks commit each batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scanfold.sinks.runs import new_attempt

RAW_STREAM_COLUMNS = ["run_id", "line_no", "scan", "precursor_mz", "rt", "mz_array", "intensity_array",
                      "loaded_at"]


def landing_stream(spark: SparkSession, landing: str, schema: StructType,
                   files_per_batch: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing)


def start_raw_dedup(spark: SparkSession, landing: str, sink: str, checkpoint: str, schema: StructType,
                    files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Deliver each raw-spectrum line (run_id, line_no) once into a Parquet table.

    Repeated lines are identical copies, so the first arrival is kept. The set of
    seen keys lives in the (RocksDB) state store, partitioned by key; it has no
    watermark because lines may arrive in any order and days late, so the state
    holds one small entry per distinct line and lives on disk, not in memory.
    ``loaded_at`` is written as a UTC timestamp. The file sink
    commits each batch through its own log, so restarts never write a line twice.
    """
    s = landing_stream(spark, landing, schema, files_per_batch).select(
        *RAW_STREAM_COLUMNS[:-1], F.col("loaded_at").cast("timestamp").alias("loaded_at"))
    d = s.dropDuplicates(["run_id", "line_no"])
    w = (d.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_arrival_counts(spark: SparkSession, landing: str, sink: str, checkpoint: str, schema: StructType,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Hourly counts of search-result lines by first arrival, per run.

    Repeated lines (run_id, psm_id) count once. Each micro-batch writes the full
    current table into a fresh attempt folder below its ``batch_id`` folder,
    and the latest attempt of the latest batch is the current answer.
    """
    s = landing_stream(spark, landing, schema, files_per_batch).select("run_id", "psm_id", "loaded_at")
    d = s.dropDuplicates(["run_id", "psm_id"])
    g = d.groupBy("run_id", F.date_trunc("hour", "loaded_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_lines"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # a fresh attempt folder per call: a batch replayed after a restart
        # writes beside its earlier attempt instead of over it
        batch.write.parquet(f"{sink}/batch_id={batch_id}/attempt={new_attempt()}")

    w = (g.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(publish))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The arrival-count table of the last attempt of the last published batch."""
    d = spark.read.option("basePath", sink).parquet(sink)
    last = d.agg(F.max(F.struct("batch_id", F.col("attempt").cast("string")))).first()[0]
    return (d.filter((F.col("batch_id") == last[0]) & (F.col("attempt").cast("string") == last[1]))
            .drop("batch_id", "attempt"))
