"""Corpus-wide q-values and the spectral library against plain versions, on hand-made matches."""

from __future__ import annotations

import math
import random

import pytest

from scanfold.plans.corpus_peptides import best_spectra, peptide_q_values
from scanfold.plans.conversion import SAGE_COLUMNS
from scanfold.session import fresh_folder
from tests.handmade import psm, tables


@pytest.mark.parametrize("partitions", [1, 7])
def test_peptide_q_values(spark, partitions):
    r = random.Random(partitions)
    psms = [psm(r.choice("AB"), i, i, "".join(r.choices("AC", k=7)) + r.choice(["K", "K[+1.5]", "k"]), r.choice([1, 1, 1, -1, 0]), rank=r.choice([1, 1, 2]),
                score=r.choice([None, math.nan, -0.0, 0.0, *[round(r.gauss(0, 2), 1) for _ in range(20)]])) for i in range(900)]
    best = {}
    for p in psms:
        s = p["sage_discriminant_score"]
        if p["rank"] == 1 and p["label"] and s is not None and not math.isnan(s):
            key = ("".join(c for c in p["peptide"] if "A" <= c <= "Z"), p["label"] == -1)
            best[key] = max(s, best.get(key, s))

    def fdr(cut):
        decoys, targets = (sum(s >= cut for (_, d), s in best.items() if d == kind) for kind in (True, False))
        return min(1, decoys / targets) if targets else 1
    want = {}
    for key, s in best.items():
        q = min(fdr(t) for t in best.values() if t <= s)
        want[key] = (s, q, not key[1] and q <= 0.01)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    got = {(x.peptide, x.is_decoy): (x.best_score, x.corpus_q, x.accepted) for x in peptide_q_values(tables(spark, sage_psms=psms).sage_psms).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got == want


def test_best_spectra(spark):
    def scan(run, number, *matches):
        lists = {"precursor_sequence": 0, "charge": 1, "label": 2, "sage_discriminant_score": 3, "spectrum_q": 4}
        row = {"run_id": run, "scan": number, "precursor_mz": 1.0, "rt": number / 2, "mz_array": [float(number)], "intensity_array": [1.0]}
        return row | {c: [m[i] for m in matches] for c, i in lists.items()}
    rows = [scan("B", 1, ("P", 2, 1, 5.0, 0.01), ("Q", 2, 1, None, 0.01), ("P", 2, 0, 9.0, 0.0)), scan("A", 3, ("P", 2, 1, 5.0, 0.01), ("P", 3, 1, math.nan, 0.001)),
            scan("A", 2, ("P", 2, 1, 5.0, 0.01), ("Q", 2, 1, -3.0, 0.01)), scan("C", 1, ("P", 2, 1, 5.0, 0.009), ("R", 2, 0, 1.0, 0.0)), scan("C", 2, ("P", 2, 1, 4.0, 0.0))]
    schema = tables(spark).scan_archive.select(*SAGE_COLUMNS).schema
    path = fresh_folder(spark, "scans")
    spark.createDataFrame([tuple(x.get(c) for c in SAGE_COLUMNS) for x in rows], schema).write.parquet(path)
    library = best_spectra(spark.read.parquet(path))
    got = {(x.precursor_sequence, x.charge): (x.run_id, x.scan, x.rt, x.mz_array, x.n_matches, x.n_runs) for x in library.collect()}
    assert got == {("P", 2): ("C", 1, 0.5, [1.0], 5, 3), ("P", 3): ("A", 3, 1.5, [3.0], 1, 1), ("Q", 2): ("A", 2, 1.0, [2.0], 2, 2)}
    plan = library._jdf.queryExecution().optimizedPlan().toString()
    assert not any("_array" in x for x in plan.splitlines() if "Aggregate" in x)
