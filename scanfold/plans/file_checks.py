"""The lab's own files against the parsed tables: conversion from files, and an audit of the loading."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.functions.fingerprint import fingerprint
from scanfold.operators.joins import run_count, small_side
from scanfold.plans.conversion import KEY, SAGE_COLUMNS, convert_sage
from scanfold.sources import files
from scanfold.sources.tables import Tables, table


def compare_scan_tables(first: DataFrame, second: DataFrame) -> DataFrame:
    """The scans of two per-scan tables with the columns of ``first``: ``same`` tells whether both hold
    equal rows, and ``in_first`` and ``in_second`` which of them have the scan."""
    value = F.struct(*SAGE_COLUMNS)
    both = first.select(*KEY, value.alias("_a")).join(second.select(*KEY, value.alias("_b")), KEY, "full")
    return both.select(*KEY, *[F.col(f"_a.{c}").alias(c) for c in SAGE_COLUMNS if c not in KEY],
                       (F.col("_a").isNotNull() & F.col("_a").eqNullSafe(F.col("_b"))).alias("same"),
                       F.col("_a").isNotNull().alias("in_first"), F.col("_b").isNotNull().alias("in_second"))


def files_against_tables(t: Tables, raw: DataFrame, results: DataFrame) -> DataFrame:
    """Per-scan tables of the runs with a raw file and a result file, compared with those of the loaded tables.

    ``raw`` and ``results`` are the lines that :mod:`scanfold.sources.files` reads.
    """
    from_files = convert_sage(t.with_table("raw_spectra", raw).with_table("sage_psms", results))
    loaded = convert_sage(t.restrict(small_side(from_files.inputs, run_count(t.run_configs))))
    return compare_scan_tables(from_files.table, loaded.table)


# What each kind of file is loaded into, the columns that name a loaded row, and the columns read from the file.
LOADED = {
    "raw": ("raw_spectra", ["run_id", "line_no"], files.RAW_COLUMNS),
    "result": ("sage_psms", ["run_id", "psm_id"], [("psm_id", "bigint"), *files.SAGE_COLUMNS]),
    "pin": ("pin_psms", ["run_id", "SpecId"], files.PIN_COLUMNS),
    "ids": ("scan_ids", ["run_id", "line_no"], files.SCAN_ID_COLUMNS),
}


def _print(columns: list[tuple[str, str]]) -> Column:
    """Equal for rows with equal values in the columns that their file has."""
    return fingerprint(*[F.when(F.array_contains("header", n), F.col(n)) for n, _ in columns])


def audit(lines: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per file: how many of its data lines have no loaded row of their own, and the reverse.

    ``lines`` holds the files' text (``file_name, run_id, kind, line_no, text``), ``tables`` what was loaded of
    each kind. Lines and rows are paired as bags by their values, so a doubled line needs a doubled row.
    """
    lines = lines.withColumn("text", F.regexp_replace("text", "\r$", ""))
    first = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    heads = lines.join(first, ["file_name", "line_no"]).select("file_name", "run_id", "kind", F.split("text", "\t").alias("header"), F.col("line_no").alias("_head_no"))
    heads = small_side(heads)
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    parts = [heads.select("file_name", F.lit(None).cast("struct<a:bigint,b:bigint>").alias("print"), none.alias("line"), none.alias("row"))]
    for kind, (_, key, columns) in LOADED.items():
        of_kind = heads.filter(F.col("kind") == kind)
        data = lines.filter(F.col("kind") == kind).select("file_name", "line_no", "text").join(
            small_side(of_kind.drop("run_id", "kind")), "file_name").filter("line_no > _head_no")
        parts.append(files.cells(data, columns).select("file_name", _print(columns).alias("print"), one.alias("line"), none.alias("row")))
        # copies of a row share its key, so the narrow print can be taken before they are removed
        rows = tables[kind].join(small_side(of_kind.select("run_id", "file_name", "header")), "run_id")
        rows = rows.select("file_name", *key, _print(columns).alias("print")).dropDuplicates(["file_name", *key])
        parts.append(rows.select("file_name", "print", none.alias("line"), one.alias("row")))
    pairs = reduce(DataFrame.unionByName, parts).groupBy("file_name", "print").agg(F.sum("line").alias("line"), F.sum("row").alias("row"))
    counts = pairs.groupBy("file_name").agg(
        F.sum("line").alias("n_lines"), F.sum("row").alias("n_loaded"),
        F.sum(F.greatest(F.col("line") - F.col("row"), none)).alias("n_missing"), F.sum(F.greatest(F.col("row") - F.col("line"), none)).alias("n_extra"))
    return counts.join(heads.select("file_name", "run_id", "kind"), "file_name").select(
        "file_name", "run_id", "kind", "n_lines", "n_loaded", "n_missing", "n_extra")


def file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines lost or altered in loading, for every file of the lab."""
    return audit(table(spark, folder, "run_files"), {kind: table(spark, folder, name) for kind, (name, _, _) in LOADED.items()})
