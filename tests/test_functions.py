"""Column functions on literal cases: residue rules, number text, spectrum ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scanfold.functions.mgf import signed_charge
from scanfold.functions.numbers import fixed_text, plain_text
from scanfold.functions.sequences import (apply_rules, charge_from_spec_id, load_rules,
                                          scan_from_native_id, strip_flanks)
from tests.conftest import data_dir


def _one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first().out


@pytest.mark.parametrize("peptide, want", [
    ("K.M[147]AM[15.9949]K.R", "M[15.99]AM[15.9949]K"),
    ("K.AC[57.0215]C[570215].R", "AC[57.02]C[570215]"),
    ("K.C[57.02][570215]AK.R", "C[57.02][570215]AK"),
    ("K.n[420106]PEPN[0.9800]Q[0.9800].R", "n[42]PEPN[.98]Q[.98]"),
    ("K.C[570215]M[159949]M[15.99].R", "C[57.02]M[159949]M[15.99]"),
])
def test_pin_rules(spark, peptide, want):
    rules = load_rules(spark.read.parquet(f"{data_dir('odd')}/residue_rules.parquet"), "pin")
    assert _one(spark, apply_rules(strip_flanks("v"), rules), peptide) == want


@pytest.mark.parametrize("peptide, want", [
    ("[+42]-AC[+57.0216]K", "n[42]AC[57.02]K"),
    ("M[15.99]KM[+15.9949]", "M[15.99]KM[+15.9949]"),
])
def test_sage_rules(spark, peptide, want):
    rules = load_rules(spark.read.parquet(f"{data_dir('odd')}/residue_rules.parquet"), "sage")
    assert _one(spark, apply_rules("v", rules), peptide) == want


@pytest.mark.parametrize("value, decimals, want", [
    (1234.125, 2, "1234.12"), (0.375, 2, "0.38"), (0.125, 2, "0.12"), (2.5, 0, "2"), (1e7, 4, "10000000.0000"),
])
def test_fixed_text_half_even(spark, value, decimals, want):
    assert _one(spark, fixed_text(F.col("v").cast("float"), decimals), value, "v double") == want


@pytest.mark.parametrize("value, want", [
    (12345678.5, "12345678.5"), (3.0, "3.0"), (0.0001, "0.0001"), (0.0, "0.0"), (1.5e-7, "0.00000015"),
])
def test_plain_text_never_exponent(spark, value, want):
    assert _one(spark, plain_text("v"), value, "v double") == want


@pytest.mark.parametrize("text, want", [
    ("controllerType=0 controllerNumber=1 scan=42", 42), ("42", 42), ("12.0", 12), ("scan=abc", None),
])
def test_scan_number(spark, text, want):
    assert _one(spark, scan_from_native_id("v"), text) == want


@pytest.mark.parametrize("spec_id, want", [("RUN.00042.00042.3_1", 3), ("run.a.00012.00012.2_1", 2), ("x", None)])
def test_pin_charge(spark, spec_id, want):
    assert _one(spark, charge_from_spec_id("v"), spec_id) == want


@pytest.mark.parametrize("text, want", [("2+", 2), ("3-", -3), ("2", 2), ("2+ and 3+", None), ("abc", None), ("", None)])
def test_signed_charge(spark, text, want):
    assert _one(spark, signed_charge("v"), text) == want
