"""File sources: tab-separated and MGF files written from the tables read back
into the same rows, with files split into many small input splits."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from scanfold.sources import files
from tests.conftest import data_dir, rows_of_spark

SPLIT_BYTES = "2048"


@pytest.fixture()
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def _cell(v) -> str:
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "NA"
    return repr(v) if isinstance(v, float) else str(v)


def _table(name: str, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir('odd')}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _write_tsv(folder: str, rows_by_run: dict, header: list[str]) -> None:
    for run, rows in rows_by_run.items():
        with open(os.path.join(folder, f"{run}.tsv"), "w") as f:
            f.write("\t".join(header) + "\n")
            for r in rows:
                f.write("\t".join(_cell(v) for v in r) + "\n")


def test_raw_files_in_any_column_order(spark, small_splits):
    cols = ["rt", "scan", "mz_array", "precursor_mz", "intensity_array"]
    rows = _table("raw_spectra", f"SELECT DISTINCT run_id, line_no, {', '.join(cols)} FROM raw_spectra "
                                 "ORDER BY run_id, line_no")
    by_run: dict = {}
    for r in rows:
        by_run.setdefault(r[0], []).append(r[2:])
    folder = tempfile.mkdtemp(prefix="raw-files-")
    _write_tsv(folder, by_run, cols)
    got = files.read_raw_files(spark, folder).select("run_id", "line_no", *cols)
    assert got.rdd.getNumPartitions() > len(by_run)
    # an empty peak text stays a spectrum without peaks
    assert rows_of_spark(got) == sorted(rows, key=repr) and any("" in r for r in rows)


def test_pin_files_keep_ragged_proteins(spark, small_splits):
    cols = [n for n, _ in files.PIN_COLUMNS]
    rows = _table("pin_psms", f"SELECT run_id, {', '.join(cols)}, more_proteins FROM pin_psms "
                              "ORDER BY run_id, SpecId")
    folder = tempfile.mkdtemp(prefix="pin-files-")
    for run in sorted({r[0] for r in rows}):
        with open(os.path.join(folder, f"{run}.pin"), "w") as f:
            f.write("\t".join(cols) + "\n")
            for r in (r for r in rows if r[0] == run):
                f.write("\t".join([_cell(v) for v in r[1:-1]] + list(r[-1] or [])) + "\n")
    got = {r.SpecId: (r.Proteins, list(r.more_proteins)) for r in files.read_pin_files(spark, folder).collect()}
    want = {r[1]: (r[cols.index("Proteins") + 1], list(r[-1] or [])) for r in rows}
    assert got == want


@pytest.mark.parametrize("split", ["7", "64", "128m"])
def test_markers_inside_lines(spark, split):
    text = ("  BEGIN IONS\nTITLE=a BEGIN IONS\n1 2\nEND IONS\nBEGIN IONS x\n9 9\nBEGIN IONS\t\r\n3 4\nBEGIN IONS\nTITLE=BEGIN IONS BEGIN IONS\n COM=BEGIN IONS\n5 6\n END IONS\nEND IONS\n"
            "BEGIN IONS\nEND IONS\nBEGIN IONSBEGIN IONS\n7 8\nEND IONS\nBEGIN IONS\nTITLE=open")
    folder = tempfile.mkdtemp(prefix="mgf-records-")
    for name in ("a.mgf", "b.mgf"):
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    got = [tuple(r.lines) for r in files.read_mgf_records(spark, folder).orderBy("file_path", "record_no").collect()]
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == 2 * [("TITLE=a BEGIN IONS", "1 2"), ("TITLE=BEGIN IONS BEGIN IONS", "5 6"), ()]


def test_result_and_side_files(spark, small_splits):
    cols = [n for n, _ in files.SAGE_COLUMNS]
    rows = _table("sage_psms", f"SELECT DISTINCT run_id, psm_id, {', '.join(cols)} FROM sage_psms "
                               "ORDER BY run_id, psm_id")
    by_run: dict = {}
    for r in rows:
        by_run.setdefault(r[0], []).append(r[2:])
    folder = tempfile.mkdtemp(prefix="sage-files-")
    _write_tsv(folder, by_run, cols)
    got = files.read_sage_files(spark, folder).select("run_id", "psm_id", *cols)
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert rows_of_spark(got) == sorted(want, key=repr)

    ids = _table("scan_ids", "SELECT run_id, line_no, scan FROM scan_ids ORDER BY run_id, line_no")
    folder = tempfile.mkdtemp(prefix="id-files-")
    _write_tsv(folder, {run: [(r[2],) for r in ids if r[0] == run] for run in {r[0] for r in ids}}, ["scan"])
    assert rows_of_spark(files.read_scan_id_files(spark, folder)) == sorted(ids, key=repr)
