"""Number text: parsing comma lists and whitespace tokens, fixed and plain printing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. Spark's own cast also accepts
# forms like '5f', '5d', 'Infinity'; these are not numbers here.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
PLAIN_DIGITS = r"^[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_all(c) -> Column:
    """Remove outer white space, including tabs and carriage returns."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def comma_pieces(c) -> Column:
    """Trimmed comma-separated pieces; empty (or blank) text gives no pieces."""
    c = _col(c)
    return F.when(strip_all(c) == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.split(c, ","), lambda x: strip_all(x)))


def float_list(c, strict: bool = True) -> Column:
    """Comma text to ``array<float>``. A piece that is no number fails the job
    when ``strict``; otherwise it becomes a null element."""
    if strict:
        return F.transform(comma_pieces(c), lambda x: F.when(x.rlike(PLAIN_DECIMAL), x.cast("float")).otherwise(
            F.raise_error(F.concat(F.lit("not a number: "), x)).cast("float")))
    return F.transform(comma_pieces(c), lambda x: F.when(x.rlike(PLAIN_DECIMAL), x.try_cast("float")))


def all_numbers(c) -> Column:
    """True when every comma piece is a plain decimal (empty text counts as true)."""
    return F.forall(comma_pieces(c), lambda x: x.rlike(PLAIN_DECIMAL))


# A comma piece that is no plain decimal: found piece by piece, so texts of any length are safe.
BAD_PIECE = (r"(?:^|,)(?!\s*[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?\s*(?:,|\z))")


def has_bad_piece(c) -> Column:
    """True when some comma piece is no plain decimal, in one pass over the text; blank text has no pieces."""
    return _col(c).rlike(BAD_PIECE) & _col(c).rlike(r"\S")


def checked_float_list(c) -> Column:
    """Comma text that :func:`has_bad_piece` found sound to ``array<float>``."""
    c = _col(c)
    return F.when(c.rlike(r"\S"), F.transform(F.split(c, ","), lambda x: x.cast("float"))).otherwise(F.array().cast("array<float>"))


def piece_count(c) -> Column:
    """Number of comma pieces, from the commas alone; blank text has none."""
    c = _col(c)
    return F.when(~c.rlike(r"\S"), 0).otherwise(F.length(c) - F.length(F.replace(c, F.lit(","), F.lit(""))) + 1)


def as_number(text) -> Column:
    """Text to double when it is a plain decimal, else null."""
    t = strip_all(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def integer_part(text) -> Column:
    """Integer part of a number text ('123.0' gives 123); null when not a number."""
    return as_number(text).try_cast("bigint")


def fixed_text(value, decimals: int) -> Column:
    """Fixed-point text with exactly ``decimals`` digits, rounded half to even on the
    exact value of a 32- or 64-bit float; never an exponent."""
    v = _col(value).cast("double")
    return F.format_string(f"%.{decimals}f", F.bround(v, decimals))


def plain_text(value) -> Column:
    """Shortest decimal text of a double in plain notation, at least one digit
    after the point ('12345678.5', '0.0001', '3.0')."""
    text = _col(value).cast("double").cast("string")
    sign = F.regexp_extract(text, "^-?", 0)
    digits = F.replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), F.lit("."), F.lit(""))
    digits = F.regexp_replace(digits, "(?<=.)0+$", "")
    power = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(F.substring(whole, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(power.isNull(), text).otherwise(F.concat(sign, F.when(power < 0, small).otherwise(large)))
