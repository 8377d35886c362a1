"""Per-scan conversion on small hand-made runs, including the odd cases the
all-or-nothing rule is about. All rows are made up for the test."""

from __future__ import annotations

import pytest

from scanfold.plans.conversion import CONVERSIONS, convert_sage
from tests.handmade import line, pin, psm, run, side, tables


def test_runs_convert_all_or_nothing(spark):
    psms = [
        psm("A", 3, 7, label=-1, q=0.9),                     # decoy, kept whatever its q
        psm("A", 1, 7, "AC[+57.0216]DEFGHK", q=0.01),        # target at the bound
        psm("A", 2, 7, "KLMNPQRST", q=0.0100001),            # target just above: dropped
        psm("A", 4, 7, "MMMMMMMK", score=None),              # null score keeps its place
        psm("A", 4, 7, "MMMMMMMK", score=None),              # the same line loaded twice
        psm("A", 5, 9, charge=6),                            # charge 6: dropped
        psm("B", 1, "abc"),                                  # no scan number: run B fails
        psm("C", 1, 4),                                      # scan 4 on two lines: run C fails
    ]
    raw = [line("A", 1, "7.0"), line("A", 1, "7.0"), line("A", 2, "9"), line("B", 1, "1"), line("C", 1, "4"), line("C", 2, "4")]
    t = tables(spark, run_configs=[run("A"), run("B"), run("C")], sage_psms=psms, raw_spectra=raw)
    conv = convert_sage(t)
    rows = conv.table.collect()
    assert [(r.run_id, r.scan) for r in rows] == [("A", 7)]
    r = rows[0]
    assert r.precursor_sequence == ["AC[57.02]DEFGHK", "MMMMMMMK", "PEPTIDEK"]
    assert r.label == [1, 1, 0]
    assert r.sage_discriminant_score == [1.0, None, 1.0]
    assert r.ion_mobility == [0.0, 0.0, 0.0]
    assert r.mz_array == [100.5, 200.25] and r.intensity_array == [10.0, 20.0]
    assert {r.run_id for r in conv.inputs.collect()} == {"A", "B", "C"}
    assert {tuple(f) for f in conv.failures.collect()} == {("B", "no_spectrum", 1), ("C", "two_spectra", 1)}


def failures(job, t):
    return {tuple(f) for f in CONVERSIONS[job](t).failures.collect()}


def test_scan_run_failures(spark):
    raw = [line("A", 1, "1"), line("A", 2, "2"), line("A", 2, "2"), line("A", 3, "3", mz="5f"), line("A", 4, "4", it="1,,2"), line("A", 5, None, mz="x"),
           line("B", 1, "1", mz="", it=" "), line("B", 2, "2", mz=" 1.5 ,2e3"), line("D", 1, "1")]
    psms = [psm("A", 1, 1), psm("A", 2, 2), psm("A", 3, 8), psm("A", 4, 9), psm("A", 5, 9, label=-1), psm("B", 1, 1), psm("B", 2, 2), psm("E", 1, 1)]
    t = tables(spark, run_configs=[run(r) for r in "ABDE"], raw_spectra=raw + [line("A", 6, "1.0")], sage_psms=psms)
    # D has no search line and E no raw line: they are missing, not failed
    assert failures("sage_scan_table", t) == {("A", "no_spectrum", 2), ("A", "two_spectra", 1), ("A", "bad_peak", 2)}
    assert [(r.run_id, r.scan, r.mz_array) for r in convert_sage(t).table.orderBy("scan").collect()] == [("B", 1, []), ("B", 2, [1.5, 2000.0])]


def test_pin_run_failures(spark):
    t = tables(spark, run_configs=[run("A"), run("B")], raw_spectra=[line("A", 1, "1"), line("A", 2, "2"), line("A", 3, "2", mz="nan"), line("B", 1, "1")],
               pin_psms=[pin("A", 1), pin("A", 1, 2), pin("A", 2), pin("A", 3), pin("A", 4), pin("B", 1)])
    assert failures("pin_scan_table", t) == {("A", "repeated_scan", 1), ("A", "no_spectrum", 2), ("A", "two_spectra", 1), ("A", "bad_peak", 1)}


@pytest.mark.parametrize("ids, found", [(["s1", "s2"], {("A", "side_file", 1)}), (["s1", "s1", "s3"], {("A", "two_spectra", 1), ("A", "no_spectrum", 1), ("A", "bad_peak", 1)}),
                                        ([], set())])
def test_wiff_run_failures(spark, ids, found):
    t = tables(spark, run_configs=[run("A", "wiff")], raw_spectra=[line("A", 1, "1"), line("A", 2, "2"), line("A", 4, "3", it="?")],
               scan_ids=[side("A", i, s) for i, s in enumerate(ids)], sage_psms=[psm("A", 1, "s1", native=""), psm("A", 2, "s9", native="")])
    assert failures("wiff_scan_table", t) == found
