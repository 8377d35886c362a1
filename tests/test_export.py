"""MGF export against a plain-Python rendering of the same archive rows."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq
import pytest

from scanfold.plans import mgf_files
from tests.conftest import data_dir


def _plain(x) -> str:
    if x is None:
        return ""
    text = repr(float(x))
    if "e" in text or "E" in text:
        text = format(Decimal(text), "f")
    return text if "." in text else text + ".0"


def _fixed(x: float, decimals: int) -> str:
    return str(Decimal(x).quantize(Decimal(1).scaleb(-decimals), rounding=ROUND_HALF_EVEN))


def _text(v) -> str:
    return "" if v is None else str(v)


def expected_blocks(folder: str) -> set[tuple]:
    rows = pq.read_table(f"{folder}/scan_archive.parquet").to_pylist()
    out = set()
    for r in rows:
        mz, it = r["mz_array"], r["intensity_array"]
        if mz is None or it is None:
            continue
        peaks = [f"{_fixed(a, 4)} {_fixed(b, 2)}" for a, b in zip(mz, it)]
        rt_s = None if r["rt"] is None else r["rt"] * 60
        for i, seq in enumerate(r["precursor_sequence"]):
            def at(name):
                v = r[name]
                return v[i] if v is not None and i < len(v) else None
            charge = at("charge")
            lines = ["BEGIN IONS", f"TITLE={r['run_id']}", f"PEPMASS={_plain(r['precursor_mz'])}",
                     f"CHARGE={_text(charge)}+", f"SCANS={r['scan']}", f"RTINSECONDS={_plain(rt_s)}",
                     f"SEQ={_text(seq)}", f"LABEL={_text(at('label'))}", f"PROTEIN={_text(at('proteins'))}",
                     *peaks, "END IONS"]
            out.add((r["run_id"], r["scan"], i, "\n".join(lines)))
    return out


def test_sinks_write_once_and_skip_existing(spark, tmp_path):
    from scanfold.plans.conversion import sage_scan_table
    from scanfold.sinks.tables import write_mgf, write_scan_table

    folder = data_dir("odd")
    table = sage_scan_table(spark, folder)
    out = str(tmp_path / "scans")
    write_scan_table(table, out)
    write_scan_table(table, out)  # exists: skipped, not appended
    assert spark.read.parquet(out).count() == table.count()
    mgf_out = str(tmp_path / "mgf")
    write_mgf(spark.read.parquet(f"{folder}/scan_archive.parquet"), mgf_out)
    text = spark.read.text(mgf_out)
    assert text.filter("value = 'BEGIN IONS'").count() == len(expected_blocks(folder))


def test_files_give_back_every_block(spark, sf001):
    scans = spark.read.parquet(f"{sf001}/scan_archive.parquet")
    found = mgf_files.mgf_round_trip_files(spark, sf001).cache()
    assert found.count() == mgf_files.printed(scans).count() > 0
    assert found.filter("NOT ok").isEmpty() and mgf_files.unread_blocks(scans, found).isEmpty()
