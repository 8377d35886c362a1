"""The load audit and the conversion from files, on hand-made files."""

from __future__ import annotations

from scanfold.plans.file_checks import LOADED, audit, compare_scan_tables, files_against_tables
from scanfold.sources import files
from tests.handmade import line, pin, psm, run, side, tables

HEAD = "scan\tmz_array\tnotes\tintensity_array\trt\tprecursor_mz"


def lab_file(name, run_id, kind, text):
    return [(name, run_id, kind, 3 * i + 1, x) for i, x in enumerate(text)]


def test_each_kind_of_difference(spark):
    good = "1\t1,2\tx\t3,4\t1.50\t500"
    given = {
        "same": [line("same", 1, "1", "1,2", "3,4"), line("same", 1, "1", "1,2", "3,4"), line("same", 2, None, "", None)],
        "lost": [], "added": [line("added", 1, "1", "1,2", "3,4"), line("added", 2, "2", "1,2", "3,4")],
        "altered": [line("altered", 1, "1", "1,2", "3,5")], "doubled": [line("doubled", 1, "1", "1,2", "3,4")],
        "swapped": [line("swapped", 1, None, "1", "2")]}
    text = {"same": [HEAD + "\r", good + "\r", "NA\t\tx\tNaN\t1.5\t500.0\r", ""], "lost": [HEAD, good], "added": [HEAD, good], "altered": [HEAD, good],
            "doubled": [HEAD, good, good], "swapped": [HEAD, "1\tNA\tx\t2\t1.5\t500"], "empty": [HEAD]}
    rows = [r for name, x in text.items() for r in lab_file(name + ".tsv", name, "raw", x)]
    rows += lab_file("p.pin", "A", "pin", ["ScanNr\tSpecId\tLabel\trank\tPeptide\tProteins", "1\tA.1.1.2_1\t1\t1\tK.PEPTIDEK.R\tsp|P1\tsp|P2"])
    rows += lab_file("i.tsv", "A", "ids", ["index\tscan", "1\ts1", "2\ts2"])
    rows += lab_file("r.tsv", "A", "result", ["psm_id\tscannr\tspectrum_q", "1\tscan=1\t1e-3", "2\tscan=1\t0.01"])
    t = tables(spark, raw_spectra=[x for r in given.values() for x in r], pin_psms=[pin("A", 1)], scan_ids=[side("A", 1, "s1"), side("A", 2, "s3")],
               sage_psms=[psm("A", 1, 1, native="scan="), psm("A", 2, 1, native="scan=", q=0.02)])
    got = {r.file_name.split(".")[0]: tuple(r)[3:] for r in audit(spark.createDataFrame(rows, "file_name string, run_id string, kind string, line_no long, text string"),
                                                                  {k: getattr(t, name) for k, (name, _, _) in LOADED.items()}).collect()}
    assert got == {"same": (2, 2, 0, 0), "lost": (1, 0, 1, 0), "added": (1, 2, 0, 1), "altered": (1, 1, 1, 1), "doubled": (2, 1, 1, 0), "swapped": (1, 1, 1, 1),
                   "empty": (0, 0, 0, 0), "p": (1, 1, 0, 0), "i": (2, 2, 1, 1), "r": (2, 2, 1, 1)}


def test_conversion_from_files(spark, tmp_path):
    for kind, name, text in [("raw", "A.tsv", [HEAD, "1\t1,2\t\t3,4\t1.5\t500", "2\t\t\t\t1.5\t500", ""]), ("raw", "B.tsv", [HEAD, "1\t1\t\t3\t1.5\t500"]),
                             ("result", "A.tsv", ["peptide\tscannr\tlabel\tcharge\tspectrum_q", "PEPTIDEK\t1\t1\t2\t0.01", "PEPTIDEK\t2\t1\t2.0\t0.01", "PEPTIDEK\t2\t1\t2\t0.01"])]:
        (tmp_path / kind).mkdir(exist_ok=True)
        (tmp_path / kind / name).write_text("\n".join(text))
    loaded = [psm("A", i, s, native="", q=0.01, proteins=None, matched_peaks=None, peptide_q=None, protein_q=None, predicted_rt=None, delta_rt_model=None,
                  score=None) for i, s in ((1, 1), (2, 2))]
    t = tables(spark, run_configs=[run("A"), run("B")], sage_psms=loaded, raw_spectra=[line("A", 1, "1", "1,2", "3,4"), line("A", 2, "2", "", "")])
    got = files_against_tables(t, files.read_raw_files(spark, str(tmp_path / "raw")), files.read_sage_files(spark, str(tmp_path / "result")))
    assert {(r.run_id, r.scan, len(r.label), r.same) for r in got.collect()} == {("A", 1, 1, True), ("A", 2, 2, False)}
    only = compare_scan_tables(got.limit(0), got).select("in_first", "in_second").distinct().collect()
    assert [tuple(r) for r in only] == [(False, True)]
