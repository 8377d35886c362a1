"""Per-scan tables in files ordered by scan, so that a range of scans opens few files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.operators.joins import small_side
from scanfold.operators.ordered import ordered_index
from scanfold.plans.archive import scan_archive_merge
from scanfold.session import fresh_folder
from scanfold.sinks.runs import read_by_run

SCANS_PER_FILE = 100_000
FILES, INDEX = "files", "index"


def write_scan_files(scans: DataFrame, path: str, per_file: int = SCANS_PER_FILE) -> DataFrame:
    """Write ``scans`` below ``path`` and return its index: ``run_id, file_no, first_scan, last_scan, n_rows``.

    The scans of a run, in order, fill one file after another. The files' first scans are found on
    narrow keys, so the rows themselves move once. Repeated rows of a scan stay in one file.
    """
    spark = scans.sparkSession
    places = ordered_index(scans.select("run_id", "scan").distinct(), ["run_id"], "scan", "at").filter((F.col("at") - 1) % per_file == 0)
    starts = places.groupBy("run_id").agg(F.collect_list("scan").alias("starts"))  # one entry per file
    file_no = F.size(F.filter("starts", lambda s: s <= F.col("scan")))
    order = ["run_id", "file_no"]
    (scans.join(small_side(starts), "run_id").withColumn("file_no", file_no).drop("starts").repartition(*order)
     .sortWithinPartitions(*order, "scan").write.partitionBy(*order).parquet(f"{path}/{FILES}"))
    index = read_by_run(spark, f"{path}/{FILES}").groupBy(*order).agg(
        F.min("scan").alias("first_scan"), F.max("scan").alias("last_scan"), F.count(F.lit(1)).alias("n_rows"))
    index.coalesce(1).write.parquet(f"{path}/{INDEX}")
    return spark.read.schema(index.schema).parquet(f"{path}/{INDEX}")


def read_scan_range(spark: SparkSession, path: str, run_id: str, first: int, last: int) -> DataFrame:
    """The rows of a run from scan ``first`` to ``last``, from only the files that hold them."""
    held = spark.read.parquet(f"{path}/{INDEX}").filter((F.col("run_id") == run_id) & (F.col("last_scan") >= first) & (F.col("first_scan") <= last))
    low, high = held.agg(F.min("file_no"), F.max("file_no")).first()
    rows = read_by_run(spark, f"{path}/{FILES}").filter(F.col("run_id") == run_id)
    rows = rows.filter(F.col("file_no").between(low, high) if low is not None else F.lit(False))
    return rows.filter(F.col("scan").between(first, last)).drop("file_no")


def scan_archive_files(spark: SparkSession, folder: str, per_file: int = 500) -> DataFrame:
    """The merged archive in ordered files; one row per file."""
    return write_scan_files(scan_archive_merge(spark, folder), fresh_folder(spark, "scan-files"), per_file)
