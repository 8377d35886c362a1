"""Small runs written by hand. All their spectra and peptide matches are made up for the tests."""

from __future__ import annotations

from scanfold.sources.tables import Tables
from tests.conftest import data_dir

NATIVE = "controllerType=0 controllerNumber=1 scan="


def run(run_id, platform="mzml", **more):
    return {"run_id": run_id, "platform": platform, "instrument": "x", "raw_file": "x", "search_sage": True, "search_fragpipe": False,
            "unify_residue": True, "export_mgf": False, "output_dir": "o"} | more


def psm(run_id, psm_id, scan, peptide="PEPTIDEK", label=1, q=0.001, charge=2, score=1.0, native=NATIVE, **more):
    return {"run_id": run_id, "psm_id": psm_id, "filename": "f", "scannr": f"{native}{scan}", "peptide": peptide, "proteins": "sp|P1",
            "label": label, "rank": 1, "charge": charge, "matched_peaks": 5, "peptide_q": q, "protein_q": q, "spectrum_q": q,
            "predicted_rt": 0.5, "ion_mobility": None, "delta_rt_model": 0.1, "sage_discriminant_score": score} | more


def line(run_id, line_no, scan, mz="100.5, 200.25", it="10,20", **more):
    return {"run_id": run_id, "line_no": line_no, "scan": scan, "precursor_mz": 500.0, "rt": 1.5, "mz_array": mz, "intensity_array": it} | more


def pin(run_id, scan, n=1, **more):
    return {"run_id": run_id, "SpecId": f"{run_id}.{scan}.{scan}.2_{n}", "Label": 1, "ScanNr": scan, "rank": n, "Peptide": "K.PEPTIDEK.R", "Proteins": "sp|P1"} | more


def side(run_id, line_no, scan):
    return {"run_id": run_id, "line_no": line_no, "scan": scan}


def tables(spark, **rows) -> Tables:
    """Tables of these rows; those not named are empty, but for the residue rules."""
    folder = data_dir("odd")
    t = Tables(spark, folder)
    for name in ("run_configs", "raw_spectra", "sage_psms", "pin_psms", "scan_ids", "mgf_lines", "scan_archive"):
        schema = spark.read.parquet(f"{folder}/{name}.parquet").schema
        t = t.with_table(name, spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows.get(name, [])], schema))
    return t
