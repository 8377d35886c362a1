"""Raw-spectrum lines: repeated lines, usable spectra, parsed peaks, quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfold.functions.numbers import (PLAIN_DECIMAL, all_numbers, checked_float_list, float_list,
                                        has_bad_piece, integer_part, piece_count, strip_all)

RAW_KEY = ["run_id", "line_no"]


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (run_id, line_no); rows sharing that key are identical copies.

    De-duplicating on the key (not on every column) lets Catalyst drop columns
    a later step does not use, such as the peak texts, before the shuffle."""
    return raw.dropDuplicates(RAW_KEY)


def usable_spectra(raw: DataFrame, extra: tuple[str, ...] = (), dedup: bool = True) -> DataFrame:
    """Distinct lines with scan, mz and intensity text present; integer scan.

    Peak texts stay unparsed so that jobs parse only the spectra they keep.
    With ``dedup`` off, copies of a line stay for a later grouping to remove.
    """
    d = (raw.select(*RAW_KEY, "scan", "precursor_mz", "rt", "mz_array", "intensity_array", *extra)
         .filter(F.col("scan").isNotNull() & F.col("mz_array").isNotNull()
                 & F.col("intensity_array").isNotNull()))
    d = distinct_lines(d) if dedup else d
    return d.withColumn("scan", integer_part("scan"))


def line_checks(raw: DataFrame, usable_only: bool = True) -> DataFrame:
    """A narrow row for each raw line (copies kept): its key, integer scan, whether it is
    usable and, for a usable one, whether a peak piece is no number (``bad_peak``)."""
    usable = F.col("scan").isNotNull() & F.col("mz_array").isNotNull() & F.col("intensity_array").isNotNull()
    d = raw.filter(usable) if usable_only else raw
    return d.select(*RAW_KEY, integer_part("scan").alias("scan"), usable.alias("usable"),
                    (usable & (has_bad_piece("mz_array") | has_bad_piece("intensity_array"))).alias("bad_peak"))


def checked_peaks(df: DataFrame) -> DataFrame:
    """Peak texts without bad pieces (see :func:`line_checks`) as ``array<float>`` lists."""
    return df.withColumns({c: checked_float_list(c) for c in ("mz_array", "intensity_array")})


def parse_peaks(df: DataFrame, strict: bool = True) -> DataFrame:
    """Replace the comma-text peak columns by ``array<float>`` lists."""
    return df.withColumns({"mz_array": float_list("mz_array", strict),
                           "intensity_array": float_list("intensity_array", strict)})


def read_raw_spectra(raw: DataFrame) -> DataFrame:
    """Typed spectra of all runs: integer scans and float peak lists."""
    return parse_peaks(usable_spectra(raw)).select(
        "run_id", "line_no", "scan", "precursor_mz", "rt", "mz_array", "intensity_array")


def peak_arrays(raw: DataFrame) -> DataFrame:
    """Parsed peak lists with their sizes, for lines whose peak texts are all numbers."""
    d = (distinct_lines(raw.select(*RAW_KEY, "mz_array", "intensity_array"))
         .filter(F.col("mz_array").isNotNull() & F.col("intensity_array").isNotNull()
                 & all_numbers("mz_array") & all_numbers("intensity_array")))
    d = parse_peaks(d)
    return d.select(*RAW_KEY, "mz_array", "intensity_array",
                    F.size("mz_array").alias("n_mz"), F.size("intensity_array").alias("n_intensity"))


LENGTH_MISMATCH = "length_mismatch"


def unusable_reason() -> Column:
    """The first reason why a conversion cannot use a raw line; null for a usable one."""
    scan_ok = strip_all("scan").rlike(PLAIN_DECIMAL)
    return (F.when(F.col("scan").isNull(), "no_scan")
            .when(F.col("mz_array").isNull(), "no_mz")
            .when(F.col("intensity_array").isNull(), "no_intensity")
            .when(~scan_ok, "bad_scan")
            .when(has_bad_piece("mz_array") | has_bad_piece("intensity_array"), "bad_peak")
            .when(piece_count("mz_array") != piece_count("intensity_array"), LENGTH_MISMATCH))


def quarantine(raw: DataFrame) -> DataFrame:
    """Lines conversion cannot use, with the first reason that applies.

    Filtered after the grouping: before it, Spark would parse the peaks of all runs ahead of a join that picks a few."""
    return distinct_lines(raw.select(*RAW_KEY, unusable_reason().alias("reason"))).filter(F.col("reason").isNotNull())


def repaired_lines(raw: DataFrame) -> DataFrame:
    """Lines whose peak lists differ in length, as lists of equal length that keep every value.

    The shorter list is filled with nulls at its end; the peaks up to ``n_pairs`` are aligned.
    """
    d = distinct_lines(raw.filter(unusable_reason() == LENGTH_MISMATCH))
    lists = {c: checked_float_list(c) for c in ("mz_array", "intensity_array")}
    n = F.greatest(*[F.size(x) for x in lists.values()])
    return d.select(*RAW_KEY, integer_part("scan").alias("scan"), "precursor_mz", "rt",
                    *[F.concat(x, F.array_repeat(F.lit(None).cast("float"), n - F.size(x))).alias(c) for c, x in lists.items()],
                    F.least(*[F.size(x) for x in lists.values()]).alias("n_pairs"))
