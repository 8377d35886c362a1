"""Peptide text: spectrum ids, charges, residue notation and plain sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfold.functions.numbers import PLAIN_DIGITS, _col, integer_part


def scan_from_native_id(scannr) -> Column:
    """Scan number from a spectrum id: the number after the last '=', or the
    whole text when it has none ('controllerType=0 controllerNumber=1 scan=42' -> 42)."""
    return integer_part(F.element_at(F.split(_col(scannr), "="), -1))


def charge_from_spec_id(spec_id) -> Column:
    """Charge of a PIN SpecId: digits between the last '.' and the next '_'."""
    tail = F.substring_index(_col(spec_id), ".", -1)
    head = F.substring_index(tail, "_", 1)
    return F.when(head.rlike(PLAIN_DIGITS), head.try_cast("int"))


def plain_sequence(peptide) -> Column:
    """Capital letters A-Z only: tags, digits, dots, brackets and lower case removed."""
    return F.regexp_replace(_col(peptide), "[^A-Z]", "")


def strip_flanks(peptide) -> Column:
    """Drop the flanking residue and dot at both ends ('K.PEPK.R' -> 'PEPK');
    '' when shorter than five characters."""
    p = _col(peptide)
    return F.when(F.length(p) >= 5, F.substring(p, F.lit(3), F.length(p) - 4)) \
        .otherwise(F.when(p.isNotNull(), F.lit("")))


def drop_trailing_digits(text) -> Column:
    return F.regexp_replace(_col(text), r"[0-9]+$", "")


def load_rules(rules: DataFrame, rule_set: str) -> list[tuple[str, str]]:
    """Ordered (pattern, replacement) pairs of one rule set: configuration, read on the driver and put into the plan."""
    rows = (rules.filter(F.col("rule_set") == rule_set)
            .select("rule_order", "pattern", "replacement")
            .orderBy("rule_order").collect())
    return [(r["pattern"], r["replacement"]) for r in rows]


def apply_rules(text, rules: list[tuple[str, str]]) -> Column:
    """Apply ordered rewrite rules once each: a rule replaces every occurrence of its
    pattern unless the text already contains its replacement.

    Written as one ``aggregate`` fold over a literal rule array, so the plan stays
    a single expression whatever the number of rules.
    """
    t = _col(text)
    if not rules:
        return t
    arr = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(r).alias("r")) for p, r in rules])
    return F.aggregate(arr, t, lambda acc, x: F.when(acc.contains(x["r"]), acc)
                       .otherwise(F.replace(acc, x["p"], x["r"])))
