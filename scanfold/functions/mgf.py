"""MGF line text: markers, key=value fields, charges and peak lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanfold.functions.numbers import PLAIN_DECIMAL, _col, strip_all

BEGIN = "BEGIN IONS"
END = "END IONS"
COMMENT = "COM="

# Header fields an ion block may carry and how their values are typed.
FIELD_TYPES = {"TITLE": "string", "PEPMASS": "float", "CHARGE": "charge",
               "RTINSECONDS": "float", "SCANS": "int", "INSTRUMENT": "string"}


def field_key(line) -> Column:
    """Text before the first '=', trimmed and upper-cased."""
    return F.upper(strip_all(F.substring_index(_col(line), "=", 1)))


def field_value(line) -> Column:
    """Text after the first '=', trimmed ('TITLE=a=b' gives 'a=b')."""
    c = _col(line)
    return strip_all(F.substring(c, F.instr(c, "=") + 1, F.lit(1 << 30)))


def first_token_number(value) -> Column:
    """First white-space token as a double when it is a plain decimal."""
    tok = F.split(strip_all(value), r"\s+")[0]
    return F.when(tok.rlike(PLAIN_DECIMAL), tok.try_cast("double"))


def digits_number(value) -> Column:
    """Digits with an optional leading sign."""
    v = strip_all(value)
    return F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("bigint"))


def signed_charge(value) -> Column:
    """Digits with an optional trailing sign: '2+' -> 2, '3-' -> -3, '2' -> 2;
    anything else gives null."""
    v = strip_all(value)
    m = v.rlike(r"^[0-9]+[+-]?$")
    digits = F.regexp_extract(v, r"^([0-9]+)", 1).try_cast("int")
    return F.when(m, F.when(v.endswith("-"), -digits).otherwise(digits))


def typed_field(key, value, kind: str) -> Column:
    if kind == "string":
        return _col(value)
    if kind == "float":
        return first_token_number(value)
    if kind == "int":
        return digits_number(value)
    if kind == "charge":
        return signed_charge(value)
    raise ValueError(kind)


def peak_tokens(line) -> Column:
    return F.split(strip_all(line), r"\s+")


def is_peak_line(line) -> Column:
    """Exactly two white-space separated plain decimal numbers."""
    t = peak_tokens(line)
    return (F.size(t) == 2) & t[0].rlike(PLAIN_DECIMAL) & t[1].rlike(PLAIN_DECIMAL)
