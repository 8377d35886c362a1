"""Versions of late runs, files ordered by scan and repaired peak lists, on hand-made rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from scanfold.operators.spectra import repaired_lines
from scanfold.plans.history import convert_by_month
from scanfold.plans.jobs import SAGE
from scanfold.plans.scan_files import read_scan_range, write_scan_files
from scanfold.session import fresh_folder
from scanfold.sinks.runs import read_complete
from tests.handmade import line, psm, run, tables


def test_late_lines_make_versions(spark):
    def at(month, day=5):
        return {"loaded_at": datetime(2024, month, day)}
    raw = [line("A", 1, "1", **at(1)), line("A", 1, "1", **at(6)), line("A", 2, "2", **at(12, 31)), line("B", 1, "1", **at(2)), line("C", 1, "1", **at(2))]
    psms = [psm("A", 1, 1, **at(2, 1)), psm("A", 2, 2, **at(4)), psm("B", 1, 1, **at(2)), psm("B", 2, 7, **at(4)), psm("C", 1, 1, q=0.5, **at(2))]
    root = fresh_folder(spark, "history")
    got = convert_by_month(tables(spark, run_configs=[run(r) for r in "ABC"], raw_spectra=raw, sage_psms=psms), root)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("A", 1, date(2024, 2, 1), "missing", 0, False), ("A", 2, date(2024, 3, 1), "done", 1, False), ("A", 3, date(2024, 5, 1), "failed", 0, False),
        ("A", 4, date(2025, 1, 1), "done", 2, True), ("B", 1, date(2024, 3, 1), "done", 1, False), ("B", 2, date(2024, 5, 1), "failed", 0, False),
        ("C", 1, date(2024, 3, 1), "done", 0, True)]
    assert sorted((r.run_id, r.scan) for r in read_complete(spark, root, SAGE).collect()) == [("A", 1), ("A", 2)]


def test_scan_ranges_open_few_files(spark):
    rows = spark.range(1_000).select(F.when(F.col("id") % 10 == 0, "0012").otherwise("B").alias("run_id"), (F.col("id") * 7 % 1_000).alias("scan"),
                                     F.when(F.col("id") % 3 > 0, F.array("id")).alias("peaks"))
    path = fresh_folder(spark, "ordered")
    index = {(r.run_id, r.file_no): tuple(r)[2:] for r in write_scan_files(rows, path, 64).collect()}
    for name in ("0012", "B"):
        scans = sorted(r.scan for r in rows.filter(F.col("run_id") == name).collect())
        want = {(name, i // 64 + 1): (part[0], part[-1], len(part)) for i in range(0, len(scans), 64) for part in [scans[i:i + 64]]}
        assert {k: v for k, v in index.items() if k[0] == name} == want
    found = read_scan_range(spark, path, "B", 300, 340)
    want = rows.filter("run_id = 'B' AND scan BETWEEN 300 AND 340")
    assert sorted(map(str, found.select(*rows.columns).collect())) == sorted(map(str, want.collect()))
    assert found.select(F.input_file_name()).distinct().count() <= 2
    assert read_scan_range(spark, path, "B", 5_000, 6_000).count() == 0


def test_repaired_lists_keep_every_value(spark):
    raw = [line("000001", 1, "7.0", "1, 2,3", "5"), line("000001", 1, "7.0", "1, 2,3", "5"), line("000001", 2, "8", "", "1.5"), line("000001", 3, "9", "1,2", "3,4"),
           line("000001", 4, "x", "1,2", "3"), line("000001", 5, "9", "1,2", "a")]
    got = sorted(tuple(r) for r in repaired_lines(tables(spark, raw_spectra=raw).raw_spectra).select("run_id", "line_no", "scan", "mz_array", "intensity_array", "n_pairs").collect())
    assert got == [("000001", 1, 7, [1.0, 2.0, 3.0], [5.0, None, None], 1), ("000001", 2, 8, [None], [1.5], 0)]
