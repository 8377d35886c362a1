"""File sources: the text files instruments and search engines write.

Each reader takes any number of files and returns a line table of the same
shape as the run tables (one row per data line, with its run and its 1-based
line number in file order), so every job runs unchanged on files or tables.
``run`` tells a file's run from its path.

Files are read as plain text lines, split across workers like any text input, in two
passes. The first finds how many lines each split holds and the files' header lines, and
stores one row per split; the second reads the text with its line numbers. Tab-separated
files are matched by header name, so their column order does not matter, and a line with
more fields than the header keeps the surplus (the extra proteins of a PIN line) instead of
shifting its columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanfold.functions.mgf import BEGIN, COMMENT, END
from scanfold.functions.numbers import strip_all
from scanfold.operators.joins import small_side
from scanfold.session import settled

# Cell texts read as missing values: the tokens pandas' read_csv treats as NA by
# default, so that files read here give the same nulls as the original tool.
NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
             "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# In these columns an empty cell is a spectrum without peaks, not a missing value.
PEAK_TEXTS = ("mz_array", "intensity_array")

# Columns (name, type) of each file kind, as the run tables hold them.
RAW_COLUMNS = [("scan", "string"), ("precursor_mz", "double"), ("rt", "double"), ("mz_array", "string"),
               ("intensity_array", "string"), ("precursor_charge", "int"), ("precursor_intensity", "double"),
               ("injection_time", "double")]
SAGE_COLUMNS = [("filename", "string"), ("scannr", "string"), ("peptide", "string"), ("proteins", "string"),
                ("label", "int"), ("rank", "int"), ("charge", "int"), ("matched_peaks", "int"),
                ("expmass", "double"), ("calcmass", "double"), ("peptide_q", "double"), ("protein_q", "double"),
                ("spectrum_q", "double"), ("predicted_rt", "double"), ("ion_mobility", "double"),
                ("delta_rt_model", "double"), ("sage_discriminant_score", "double")]
PIN_COLUMNS = [("SpecId", "string"), ("Label", "int"), ("ScanNr", "bigint"), ("ExpMass", "double"),
               ("retentiontime", "double"), ("rank", "bigint"), ("isotope_errors", "double"),
               ("hyperscore", "double"), ("delta_hyperscore", "double"), ("matched_ion_num", "bigint"),
               ("ion_series", "double"), ("unweighted_spectral_entropy", "double"),
               ("delta_RT_loess", "double"), ("Peptide", "string"), ("Proteins", "string")]
SCAN_ID_COLUMNS = [("scan", "string")]


def run_of_path(path: Column) -> Column:
    """Run id of a file: its base name without the last extension (run names
    may hold dots: 'A.2026.tsv' is run 'A.2026')."""
    return F.regexp_extract(path, r"([^/]+?)(\.[^./]*)?$", 1)


def text_lines(spark: SparkSession, paths: list[str] | str, fields: list[str] | None = None) -> DataFrame:
    """Every line of the files: ``file_path``, ``line_no`` (1-based, file order),
    ``text`` (without line break and trailing carriage return).

    With ``fields``, each line also carries its file's header: the names (``header``)
    on the first line, if that holds one of ``fields``.
    """
    d = spark.read.text([paths] if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.regexp_replace("value", "\r$", "").alias("text"))
    names = "|".join(fields or [])
    named = F.when((F.col("_split") == 0) & F.col("text").rlike(f"(^|\t)({names})(\t|$)"), F.struct("_id", "text")) if fields else F.lit(None)
    splits = settled(d.groupBy("file_path", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"),
                                                          F.array_min(F.collect_list(named)).alias("_head")), "text-splits")
    if fields:
        splits = splits.withColumn("_head", F.when(F.col("_head._id") == F.col("_first"), F.split("_head.text", "\t")))
    to_here = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, 0)
    splits = splits.select("file_path", "_split", (F.sum("_n").over(to_here) - F.col("_n") - F.col("_first") + 1).alias("_off"),
                           F.first("_head").over(to_here).alias("header"))
    lines = d.join(small_side(splits), ["file_path", "_split"])
    return lines.select("file_path", (F.col("_off") + F.col("_id")).alias("line_no"), "text", *(["header"] if fields else []))


def _cell(name: str, kind: str) -> Column:
    """The cell below header ``name`` as ``kind``; null when it is missing or no such value."""
    pos = F.array_position("header", name)
    raw = F.when(pos > 0, F.try_element_at("_tok", pos.cast("int")))
    missing = [t for t in NA_TOKENS if t or name not in PEAK_TEXTS]
    text = F.when(~raw.isin(*missing), raw)
    if kind in ("int", "bigint"):  # whole numbers may be written like '2.0'
        return F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint")).try_cast(kind)
    return text if kind == "string" else text.try_cast(kind)


def cells(lines: DataFrame, columns: list[tuple[str, str]], surplus: str | None = None) -> DataFrame:
    """Tab-separated ``lines`` (``text``, ``header``) with a typed column for each of ``columns``,
    picked by header name; a column that a file lacks is null. Blank lines are left out.

    ``surplus`` names an array column for the fields beyond the header's length.
    """
    d = lines.filter(F.trim("text") != "").withColumn("_tok", F.split("text", "\t"))
    found = {n: _cell(n, t) for n, t in columns}
    if surplus:
        found[surplus] = F.slice("_tok", F.size("header") + 1, F.greatest(F.size("_tok") - F.size("header"), F.lit(0)))
    return d.withColumns(found).drop("_tok", "text")


def tsv_records(spark: SparkSession, paths: list[str] | str, columns: list[tuple[str, str]],
                surplus: str | None = None) -> DataFrame:
    """Data lines of tab-separated files with a header line: ``file_path`` and ``line_no``
    (1-based data line), then the columns of :func:`cells`."""
    lines = text_lines(spark, paths, [n for n, _ in columns]).filter("line_no > 1").withColumn("line_no", F.col("line_no") - 1)
    return cells(lines, columns, surplus).drop("header")


def read_raw_files(spark: SparkSession, paths, run: Callable[[Column], Column] = run_of_path) -> DataFrame:
    """Raw-spectrum files (one per run) as raw_spectra rows."""
    d = tsv_records(spark, paths, RAW_COLUMNS)
    return d.select(run(F.col("file_path")).alias("run_id"), "line_no", *[n for n, _ in RAW_COLUMNS])


def read_sage_files(spark: SparkSession, paths, run: Callable[[Column], Column] = run_of_path) -> DataFrame:
    """First-engine result files (one per run) as sage_psms rows; psm_id is the data line."""
    d = tsv_records(spark, paths, SAGE_COLUMNS)
    return d.select(run(F.col("file_path")).alias("run_id"), F.col("line_no").alias("psm_id"),
                    *[n for n, _ in SAGE_COLUMNS])


def read_pin_files(spark: SparkSession, paths, run: Callable[[Column], Column] = run_of_path) -> DataFrame:
    """PIN files (one per run) as pin_psms rows; fields past the header are the
    further proteins of a ragged line."""
    d = tsv_records(spark, paths, PIN_COLUMNS, surplus="more_proteins")
    return d.select(*[n for n, _ in PIN_COLUMNS], "more_proteins",
                    run(F.col("file_path")).alias("run_id"))


def read_scan_id_files(spark: SparkSession, paths, run: Callable[[Column], Column] = run_of_path) -> DataFrame:
    """Side files of search ids (one per wiff run) as scan_ids rows."""
    d = tsv_records(spark, paths, SCAN_ID_COLUMNS)
    return d.select(run(F.col("file_path")).alias("run_id"), "line_no", "scan")


def read_mgf_files(spark: SparkSession, paths) -> DataFrame:
    """MGF files as mgf_lines rows: ``file_name`` (base name), ``line_no``, ``text``."""
    d = text_lines(spark, paths)
    return d.select(F.regexp_extract("file_path", r"([^/]+)$", 1).alias("file_name"), "line_no", "text")


def read_mgf_records(spark: SparkSession, paths) -> DataFrame:
    """The complete ion blocks of MGF files: ``file_path``, ``record_no`` (rising in file order) and their
    content ``lines``, by the rules of :mod:`scanfold.operators.mgf`.

    The text is cut at its BEGIN markers while it is read, so a block is one record, wherever the input splits
    fall, and its lines never leave their task. A marker counts only when it stands alone on its line; a record
    that began inside a line goes back to the one before it.
    """
    d = spark.read.option("lineSep", BEGIN).text([paths] if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("text"))
    blank = r"[ \t\f\x0B\r]*"
    opens, ends = F.col("text").rlike(f"^{blank}\n"), F.col("text").rlike(f"\n{blank}\\z")
    odd = F.when(~(opens & ends), F.struct("_id", (~opens).alias("own"), (~ends).alias("next"), F.col("text").rlike(f"^{blank}\\z").alias("blank")))
    splits = d.groupBy("file_path", "_split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"), F.collect_list(odd).alias("_odd"))
    before = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, 0)
    splits = settled(splits.select("file_path", "_split", (F.sum("_n").over(before) - F.col("_n") - F.col("_first")).alias("_off"), "_odd"), "text-splits")
    # record 0 is what stands before the first marker: nothing, or blanks, leave that marker alone on its line
    at = splits.select("file_path", "_off", F.inline("_odd")).withColumn("at", F.col("_off") + F.col("_id"))
    inner = at.filter("own AND at > 0").select("file_path", "at").unionByName(
        at.filter("next AND NOT (at = 0 AND blank)").select("file_path", (F.col("at") + 1).alias("at"))).distinct()
    first = F.col("at") - F.row_number().over(Window.partitionBy("file_path").orderBy("at"))
    runs = inner.withColumn("_run", first).groupBy("file_path", "_run").agg((F.min("at") - 1).alias("whole"), F.max("at").alias("last"))
    parts = settled(runs.select("file_path", "whole", F.explode(F.sequence("whole", "last")).alias("record_no")), "text-parts")
    rows = d.join(small_side(splits.drop("_odd")), ["file_path", "_split"]).select("file_path", (F.col("_off") + F.col("_id")).alias("record_no"), "text")
    records = rows.join(small_side(parts), ["file_path", "record_no"], "left_anti")
    if not parts.isEmpty():
        torn = rows.join(small_side(parts), ["file_path", "record_no"]).groupBy("file_path", F.col("whole").alias("record_no")).agg(
            F.array_sort(F.collect_list(F.struct("record_no", "text"))).alias("parts"))
        records = records.unionByName(torn.select("file_path", "record_no", F.array_join("parts.text", BEGIN).alias("text")))
    lines = F.transform(F.split("text", "\n"), strip_all)
    found = records.filter("record_no > 0").select("file_path", "record_no", lines.alias("lines")).withColumn("_end", F.array_position("lines", END))
    return found.filter("_end > 0").select("file_path", "record_no", F.filter(
        F.slice("lines", F.lit(2), F.greatest(F.col("_end").cast("int") - 2, F.lit(0))), lambda x: (x != "") & ~x.startswith(COMMENT)).alias("lines"))
