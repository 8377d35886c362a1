"""Writers keep every run under its own name; number text is exact both ways."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from scanfold.functions.numbers import float_list, plain_text
from scanfold.functions.sequences import load_rules
from scanfold.session import fresh_folder
from scanfold.sinks.runs import complete_runs, mark_complete, new_attempt, read_complete, write_runs
from scanfold.sinks.tables import write_scan_table

SCHEMA = "run_id string, scan long, v int"


def rows(df):
    return sorted((r.run_id, r.scan, r.v) for r in df.select("run_id", "scan", "v").collect())


def test_second_batch_of_runs_joins_the_first(spark):
    path = fresh_folder(spark, "scans") + "/t"
    write_scan_table(spark.createDataFrame([("0012", 1, 1), ("A", 2, 1)], SCHEMA), path)
    write_scan_table(spark.createDataFrame([("0012", 1, 9), ("20240105", 3, 2)], SCHEMA), path)
    got = spark.read.schema(SCHEMA).parquet(path)
    assert rows(got) == [("0012", 1, 1), ("20240105", 3, 2), ("A", 2, 1)]


def test_run_names_of_digits_survive_a_restart(spark):
    root = fresh_folder(spark, "jobs")
    for run in ("0012", "20240105"):
        attempt = new_attempt()
        write_runs(spark.createDataFrame([(run, 1, 1)], SCHEMA), root, "job", attempt)
        mark_complete(spark, root, "job", attempt, spark.createDataFrame([(run, 1)], "run_id string, n_rows long"))
    assert {r.run_id for r in complete_runs(spark, root, "job").collect()} == {"0012", "20240105"}
    assert rows(read_complete(spark, root, "job")) == [("0012", 1, 1), ("20240105", 1, 1)]


@pytest.mark.parametrize("partitions", [4, 24])
def test_files_follow_data_not_partitions(spark, partitions):
    path = fresh_folder(spark, "files") + "/t"
    df = spark.range(2_000).select(F.concat(F.lit("r"), F.col("id") % 10).alias("run_id"), F.col("id").alias("scan"), F.lit(1).alias("v"))
    write_scan_table(df.repartition(partitions), path)
    assert len(glob.glob(f"{path}/run_id=*/*.parquet")) <= 20


def test_number_text(spark):
    values = {1.2345678901234567e-4: "0.00012345678901234567", 1e25: "1" + "0" * 25 + ".0", 12345678.5: "12345678.5", 3.0: "3.0",
              -2.5e-7: "-0.00000025", 0.0: "0.0", 100000000.0: "100000000.0"}
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_text("v").alias("t"))
    assert {r.v: r.t for r in df.collect()} == values


@pytest.mark.parametrize("piece", ["5f", "nan", "abc", ""])
def test_strict_lists_refuse_what_is_no_number(spark, piece):
    df = spark.createDataFrame([(f"1.5,{piece},2",)], "t string")
    with pytest.raises(Exception, match="not a number"):
        df.select(float_list("t")).collect()


def test_long_rule_tables(spark):
    rules = spark.range(1_500).select(F.lit("x").alias("rule_set"), F.col("id").cast("int").alias("rule_order"),
                                      F.col("id").cast("string").alias("pattern"), F.lit("").alias("replacement"))
    assert len(load_rules(rules, "x")) == 1_500
