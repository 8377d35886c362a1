"""Per-run conversion of spectra and search results into per-scan tables.

Three conversions, one distributed plan each over all runs at once:

* ``convert_sage``: mzml and tims runs; first-engine PSMs grouped per scan into
  twelve aligned lists, joined to the scan's spectrum.
* ``convert_pin``: runs with PIN results; one row per PSM with scalar scores.
* ``convert_wiff``: wiff runs; raw lines paired by position with the side file
  of search ids, then grouped and joined on that id text.

A run is all-or-nothing. Its checks run first, on keys and flags only; every failed
check gives its reason and the number of items that failed it. The peak text moves
once, in the join of the runs that passed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.functions.sequences import (apply_rules, charge_from_spec_id, drop_trailing_digits,
                                          load_rules, strip_flanks)
from scanfold.operators.joins import run_count, small_side, with_runs
from scanfold.operators.ordered import ordered_index
from scanfold.operators.psms import LIST_COLUMNS, kept_psms, psm_lists
from scanfold.operators.spectra import checked_peaks, distinct_lines, line_checks, usable_spectra
from scanfold.sources.tables import Tables

SAGE_PLATFORMS = ("mzml", "tims")
KEY = ["run_id", "scan"]
WIFF_PLATFORMS = ("wiff",)

SAGE_COLUMNS = ["run_id", "scan", *LIST_COLUMNS, "precursor_mz", "rt", "mz_array", "intensity_array"]
PIN_COLUMNS = ["run_id", "scan", "label", "charge", "ExpMass", "retentiontime", "rank",
               "isotope_errors", "hyperscore", "delta_hyperscore", "matched_ion_num",
               "ion_series", "unweighted_spectral_entropy", "delta_RT_loess",
               "precursor_sequence", "proteins", "precursor_mz", "rt", "mz_array", "intensity_array"]
WIFF_RAW_EXTRA = ["precursor_charge", "precursor_intensity", "injection_time"]
WIFF_COLUMNS = ["run_id", *LIST_COLUMNS, "scan", "precursor_mz", "rt", "mz_array",
                "intensity_array", *WIFF_RAW_EXTRA]

# Why a run fails, and what its number of items counts.
SIDE_FILE = "side_file"            # lines by which raw and side file differ
REPEATED_SCAN = "repeated_scan"    # scans on two or more PIN lines
NO_SPECTRUM = "no_spectrum"        # kept scans without a usable spectrum line
TWO_SPECTRA = "two_spectra"        # kept scans with two or more
BAD_PEAK = "bad_peak"              # usable spectrum lines with a peak piece that is no number
FAILURE_SCHEMA = "run_id string, reason string, n_items bigint"


@dataclass
class Conversion:
    """A converted table (only runs that passed their checks), the runs that had
    all input (``run_id``), and their failed checks (``run_id``, ``reason``, ``n_items``)."""
    table: DataFrame
    inputs: DataFrame
    failures: DataFrame


# How a conversion keeps its failed checks, a row for each run and reason. A caller that
# reads them more than once writes them first.
Settle = Callable[[DataFrame], DataFrame]


def _lazy(failures: DataFrame) -> DataFrame:
    return failures


def platform_runs(configs: DataFrame, platforms) -> DataFrame:
    return configs.filter(F.col("platform").isin(*platforms)).select("run_id", "unify_residue")


def runs_in_all(n_runs: int, *tables: DataFrame) -> DataFrame:
    """Runs with a line in each of ``tables``."""
    runs = [t.select("run_id").distinct() for t in tables]
    return reduce(lambda a, b: a.join(small_side(b, n_runs), "run_id", "left_semi"), runs)


def counted(items: DataFrame, reason) -> DataFrame:
    """Failed items (one row each) as one row per run and reason."""
    return items.groupBy("run_id", (F.lit(reason) if isinstance(reason, str) else reason).alias("reason")).agg(
        F.count(F.lit(1)).alias("n_items"))


def spectrum_failures(kept: DataFrame, lines: DataFrame, keys: list[str]) -> DataFrame:
    """Failed checks of the join between kept PSM keys and usable spectrum lines (copies
    allowed on both sides). A key that is null, such as a spectrum id without a scan
    number, meets no spectrum."""
    by_key = lines.groupBy(*keys).agg(F.min("line_no").alias("_first"), F.max("line_no").alias("_last"))
    reason = F.when(F.col("_first").isNull(), NO_SPECTRUM).when(F.col("_first") != F.col("_last"), TWO_SPECTRA)
    met = kept.select(*keys).distinct().join(by_key, keys, "left").select("run_id", reason.alias("reason"))
    # filtered after the grouping, so that only lines of the runs at hand have their peaks parsed
    bad = lines.groupBy("run_id", "line_no").agg(F.max("bad_peak").alias("bad_peak")).filter("bad_peak")
    return counted(met.filter(F.col("reason").isNotNull()), F.col("reason")).unionByName(counted(bad, BAD_PEAK))


def _passed(df: DataFrame, failures: DataFrame, n_runs: int) -> DataFrame:
    return df.join(small_side(failures.select("run_id").distinct(), n_runs), "run_id", "left_anti")


def convert_sage(t: Tables, q_max: float = 0.01, settle: Settle = _lazy) -> Conversion:
    n_runs = run_count(t.run_configs)
    runs = small_side(platform_runs(t.run_configs, SAGE_PLATFORMS), n_runs)
    raw = t.raw_spectra.join(runs.select("run_id"), "run_id", "left_semi")
    inputs = runs_in_all(n_runs, raw, t.sage_psms)
    kept = kept_psms(t.sage_psms, runs, load_rules(t.residue_rules, "sage"), q_max=q_max, run_bound=n_runs, dedup=False)
    failures = settle(spectrum_failures(kept, line_checks(raw), KEY).join(small_side(inputs, n_runs), "run_id", "left_semi"))
    # every kept scan of a passing run is on one line, so further rows are copies of it
    spectra = usable_spectra(_passed(raw, failures, n_runs), dedup=False).drop("line_no")
    table = checked_peaks(psm_lists(kept).join(spectra, KEY).dropDuplicates(KEY)).select(*SAGE_COLUMNS)
    return Conversion(table, inputs, failures)


def convert_pin(t: Tables, settle: Settle = _lazy) -> Conversion:
    n_runs = run_count(t.run_configs)
    rules = load_rules(t.residue_rules, "pin")
    pin = with_runs(t.pin_psms, t.run_configs.select("run_id", "unify_residue"), bound_rows=n_runs)
    inputs = runs_in_all(n_runs, pin, t.raw_spectra)
    raw = t.raw_spectra.join(small_side(inputs, n_runs), "run_id", "left_semi")
    repeated = pin.groupBy("run_id", "ScanNr").count().filter(F.col("count") > 1)
    core = strip_flanks("Peptide")
    seq = F.when(F.col("unify_residue"), apply_rules(core, rules)).otherwise(drop_trailing_digits(core))
    psms = pin.select(
        "run_id", F.col("ScanNr").alias("scan"),
        F.when(F.col("Label") == -1, F.lit(0)).otherwise(F.col("Label")).cast("bigint").alias("label"),
        charge_from_spec_id("SpecId").cast("bigint").alias("charge"),
        "ExpMass", "retentiontime", "rank", "isotope_errors", "hyperscore", "delta_hyperscore",
        "matched_ion_num", "ion_series", "unweighted_spectral_entropy", "delta_RT_loess",
        seq.alias("precursor_sequence"), F.col("Proteins").alias("proteins"))
    failures = settle(counted(repeated, REPEATED_SCAN).unionByName(spectrum_failures(psms, line_checks(raw), KEY))
                      .join(small_side(inputs, n_runs), "run_id", "left_semi"))
    spectra = usable_spectra(_passed(raw, failures, n_runs), dedup=False).drop("line_no")
    table = checked_peaks(psms.join(spectra, KEY).dropDuplicates(KEY)).select(*PIN_COLUMNS)
    return Conversion(table, inputs, failures)


def line_positions(keys: DataFrame, scan_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pair the n-th raw line of a run with the n-th side-file line (both by
    line_no), on narrow rows only.

    ``keys`` holds one row per distinct raw line (``run_id``, ``line_no`` and
    any narrow columns to carry). Returns those rows with ``scan_sr`` (null past
    the end of a shorter side file), and per-run line counts (``n_raw``,
    ``n_ids``) of every run in either table.
    """
    lines = ordered_index(keys, ["run_id"], "line_no", "_pos")
    ids = ordered_index(scan_ids.select("run_id", "line_no", F.col("scan").alias("scan_sr")),
                        ["run_id"], "line_no", "_pos").drop("line_no")
    counts = (lines.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_raw"))
              .join(ids.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_ids")), "run_id", "full")
              .select("run_id", F.coalesce("n_raw", F.lit(0)).alias("n_raw"),
                      F.coalesce("n_ids", F.lit(0)).alias("n_ids")))
    return lines.join(ids, ["run_id", "_pos"], "left").drop("_pos"), counts


def paired_lines(raw: DataFrame, scan_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw lines (copies kept) with the side-file id of their position, and the
    per-run line counts (see :func:`line_positions`)."""
    mapping, counts = line_positions(distinct_lines(raw.select("run_id", "line_no")), scan_ids)
    return raw.join(mapping, ["run_id", "line_no"]), counts


def convert_wiff(t: Tables, q_max: float = 0.01, settle: Settle = _lazy) -> Conversion:
    """Wiff runs: search ids are paired to raw lines by position on narrow
    (run, line) rows, the PSM lists find their line through that pairing, and
    only then do the wide raw lines move, once, to meet their lists."""
    n_runs = run_count(t.run_configs)
    runs = small_side(platform_runs(t.run_configs, WIFF_PLATFORMS), n_runs)
    raw = t.raw_spectra.join(runs.select("run_id"), "run_id", "left_semi")
    ids = t.scan_ids.join(runs.select("run_id"), "run_id", "left_semi")
    inputs = runs_in_all(n_runs, raw, ids, t.sage_psms)
    checks = line_checks(raw, usable_only=False).select("run_id", "line_no", "usable", "bad_peak")
    positions, counts = line_positions(checks.distinct(), ids)
    unequal = counts.filter(F.col("n_raw") != F.col("n_ids")).select(
        "run_id", F.lit(SIDE_FILE).alias("reason"), F.abs(F.col("n_raw") - F.col("n_ids")).alias("n_items"))
    usable = positions.filter("usable")
    kept = kept_psms(t.sage_psms, runs, load_rules(t.residue_rules, "sage"), scan_as_text=True, q_max=q_max,
                     run_bound=n_runs, dedup=False).withColumnRenamed("scan", "scan_sr")
    # a run whose lines cannot be paired has no further checks
    further = _passed(spectrum_failures(kept, usable, ["run_id", "scan_sr"]), unequal, n_runs)
    failures = settle(unequal.unionByName(further).join(small_side(inputs, n_runs), "run_id", "left_semi"))
    lists = _passed(psm_lists(kept, keys=("run_id", "scan_sr")), failures, n_runs)
    matched = lists.join(usable.select("run_id", "scan_sr", "line_no"), ["run_id", "scan_sr"])
    spectra = usable_spectra(_passed(raw, failures, n_runs), tuple(WIFF_RAW_EXTRA), dedup=False)
    table = checked_peaks(matched.join(spectra, ["run_id", "line_no"]).dropDuplicates(["run_id", "line_no"])).select(*WIFF_COLUMNS)
    return Conversion(table, inputs, failures)


CONVERSIONS = {"sage_scan_table": convert_sage, "wiff_scan_table": convert_wiff, "pin_scan_table": convert_pin}


def sage_scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per-scan table of every mzml and tims run: aligned PSM lists and peaks."""
    return convert_sage(Tables(spark, folder)).table


def pin_scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per PIN PSM of every run with PIN results, with its spectrum."""
    return convert_pin(Tables(spark, folder)).table


def wiff_scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per-scan table of every wiff run, matched through the side file's ids."""
    return convert_wiff(Tables(spark, folder)).table


def conversion_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed check of every run and conversion, with the number of items to repair."""
    t = Tables(spark, folder)
    found = [convert(t).failures.select("run_id", F.lit(job).alias("job"), "reason", "n_items") for job, convert in CONVERSIONS.items()]
    return reduce(DataFrame.unionByName, found)


# DuckDB statements of the three conversions, over views named like the tables.
# The fragments are shared with the SQL statements of other query modules.

# A plain decimal number (no '5f', 'inf' or 'nan').
PLAIN_NUMBER_SQL = r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def integer_part_sql(text: str) -> str:
    """Integer part of a number text, null when the text is not a plain number."""
    return (f"TRY_CAST(trunc(CASE WHEN regexp_matches(trim({text}), {PLAIN_NUMBER_SQL}) "
            f"THEN TRY_CAST(trim({text}) AS DOUBLE) END) AS BIGINT)")


def float_list_sql(text: str) -> str:
    """Comma text to a FLOAT list; a piece that is no number becomes a null element."""
    return (f"CASE WHEN trim({text}) = '' THEN []::FLOAT[] ELSE list_transform(string_split({text}, ','), "
            f"lambda x: CASE WHEN regexp_matches(trim(x), {PLAIN_NUMBER_SQL}) THEN TRY_CAST(trim(x) AS FLOAT) END) END")


def rules_sql(rule_set: str, source: str) -> str:
    """CTEs ``rw_rules`` and ``unified(peptide, precursor_sequence)``: the ordered rules
    of ``rule_set`` applied to ``source`` (a query of ``peptide, seq``), one rule
    per recursion step."""
    return f"""
rw_rules AS (SELECT pattern, replacement, row_number() OVER (ORDER BY rule_order) AS k
             FROM residue_rules WHERE rule_set = '{rule_set}'),
rw_src AS ({source}),
rw AS (SELECT peptide, seq, 0::BIGINT AS k FROM rw_src
       UNION ALL
       SELECT rw.peptide, CASE WHEN contains(rw.seq, r.replacement) THEN rw.seq
                               ELSE replace(rw.seq, r.pattern, r.replacement) END, r.k
       FROM rw JOIN rw_rules r ON r.k = rw.k + 1),
unified AS (SELECT peptide, seq AS precursor_sequence FROM rw
            WHERE k = (SELECT count(*) FROM rw_rules))"""


SAGE_RULES_SQL = rules_sql("sage", "SELECT DISTINCT peptide, peptide AS seq FROM sage_psms")

LIST_ORDER_SQL = "ORDER BY is_decoy, psm_id"


def kept_sql(platforms: str, scan: str) -> str:
    """CTEs ``kept`` (accepted, cleaned, bounded PSM lines) and ``lists`` (the
    twelve aligned lists per run and scan key) for runs of ``platforms``."""
    o = LIST_ORDER_SQL
    return f"""{SAGE_RULES_SQL},
runs AS (SELECT run_id, unify_residue FROM run_configs WHERE platform IN ({platforms})),
acc AS (SELECT DISTINCT p.run_id, p.psm_id, p.scannr, p.peptide, p.proteins, p.label, p.charge,
               p.matched_peaks, p.peptide_q, p.protein_q, p.predicted_rt, p.ion_mobility,
               p.delta_rt_model, p.sage_discriminant_score, p.spectrum_q, r.unify_residue
        FROM sage_psms p JOIN runs r USING (run_id)
        WHERE p.scannr IS NOT NULL AND (p.label = -1 OR (p.label = 1 AND p.spectrum_q <= 0.01))),
named AS (SELECT a.*, CASE WHEN a.unify_residue THEN u.precursor_sequence ELSE a.peptide END
                      AS precursor_sequence, {scan} AS scan, a.label = -1 AS is_decoy
          FROM acc a LEFT JOIN unified u ON u.peptide = a.peptide),
kept AS (SELECT * FROM named
         WHERE length(regexp_replace(precursor_sequence, '[^A-Z]', '', 'g')) BETWEEN 7 AND 50
           AND charge BETWEEN 2 AND 5),
lists AS (SELECT run_id, scan, CAST(count(*) AS INTEGER) AS n_psms,
    list(precursor_sequence {o}) AS precursor_sequence, list(proteins {o}) AS proteins,
    list(CAST(CASE WHEN label = -1 THEN 0 ELSE label END AS TINYINT) {o}) AS label,
    list(CAST(charge AS TINYINT) {o}) AS charge, list(CAST(matched_peaks AS INTEGER) {o}) AS matched_peaks,
    list(CAST(peptide_q AS FLOAT) {o}) AS peptide_q, list(CAST(protein_q AS FLOAT) {o}) AS protein_q,
    list(CAST(predicted_rt AS FLOAT) {o}) AS predicted_rt,
    list(CAST(coalesce(ion_mobility, 0) AS FLOAT) {o}) AS ion_mobility,
    list(CAST(delta_rt_model AS FLOAT) {o}) AS delta_rt, list(CAST(spectrum_q AS FLOAT) {o}) AS spectrum_q,
    list(CAST(sage_discriminant_score AS FLOAT) {o}) AS sage_discriminant_score
  FROM kept WHERE scan IS NOT NULL GROUP BY run_id, scan)"""


SAGE_KEPT_SQL = kept_sql("'mzml', 'tims'", integer_part_sql("regexp_extract(scannr, '[^=]*$')"))
LIST_COLUMNS_SQL = ", ".join(f"l.{c}" for c in LIST_COLUMNS)

BAD_PEAK_SQL = " OR ".join(f"list_count({x}) < len({x})" for x in (float_list_sql("mz_array"), float_list_sql("intensity_array")))

USABLE_SQL = f"""SELECT DISTINCT run_id, line_no, {integer_part_sql('scan')} AS scan, precursor_mz, rt,
         mz_array, intensity_array FROM raw_spectra
  WHERE scan IS NOT NULL AND mz_array IS NOT NULL AND intensity_array IS NOT NULL"""

SAGE_SCAN_TABLE_CTES_SQL = f"""{SAGE_KEPT_SQL},
sp AS ({USABLE_SQL} AND run_id IN (SELECT run_id FROM runs)),
spc AS (SELECT run_id, scan, count(*) AS n FROM sp GROUP BY ALL),
j AS (SELECT l.run_id, c.n FROM lists l LEFT JOIN spc c ON c.run_id = l.run_id AND c.scan = l.scan),
parsed AS (SELECT l.run_id, l.scan, {LIST_COLUMNS_SQL}, s.precursor_mz, s.rt,
                  {float_list_sql('s.mz_array')} AS mz_array, {float_list_sql('s.intensity_array')} AS intensity_array
           FROM lists l JOIN sp s ON s.run_id = l.run_id AND s.scan = l.scan),
bad AS (SELECT run_id FROM j WHERE n IS NULL OR n <> 1
        UNION SELECT run_id FROM kept WHERE scan IS NULL
        UNION SELECT run_id FROM sp WHERE {BAD_PEAK_SQL}),
sage AS (SELECT * FROM parsed WHERE run_id NOT IN (SELECT run_id FROM bad))"""

SAGE_SCAN_TABLE_SQL = f"""
WITH RECURSIVE {SAGE_SCAN_TABLE_CTES_SQL}
SELECT * FROM sage
"""

PIN_RULES_SQL = rules_sql(
    "pin", "SELECT DISTINCT Peptide AS peptide, CASE WHEN length(Peptide) >= 5 "
           "THEN substr(Peptide, 3, length(Peptide) - 4) WHEN Peptide IS NOT NULL THEN '' END AS seq FROM pin_psms")

PIN_CHARGE_EXPR_SQL = ("TRY_CAST(CASE WHEN regexp_matches(split_part(string_split(SpecId, '.')[-1], '_', 1), "
                       "'^[0-9]+$') THEN split_part(string_split(SpecId, '.')[-1], '_', 1) END AS INTEGER)")

PIN_SCAN_TABLE_SQL = f"""
WITH RECURSIVE {PIN_RULES_SQL},
psms AS (SELECT p.run_id, p.ScanNr AS scan, CAST(CASE WHEN p.Label = -1 THEN 0 ELSE p.Label END AS BIGINT) AS label,
                CAST({PIN_CHARGE_EXPR_SQL} AS BIGINT) AS charge, ExpMass, retentiontime, rank, isotope_errors,
                hyperscore, delta_hyperscore, matched_ion_num, ion_series, unweighted_spectral_entropy,
                delta_RT_loess,
                CASE WHEN c.unify_residue THEN u.precursor_sequence
                     ELSE regexp_replace(CASE WHEN length(p.Peptide) >= 5
                                              THEN substr(p.Peptide, 3, length(p.Peptide) - 4)
                                              WHEN p.Peptide IS NOT NULL THEN '' END,
                                         '[0-9]+$', '') END AS precursor_sequence,
                p.Proteins AS proteins
         FROM pin_psms p JOIN run_configs c USING (run_id) LEFT JOIN unified u ON u.peptide = p.Peptide),
sp AS ({USABLE_SQL} AND run_id IN (SELECT run_id FROM pin_psms)),
spc AS (SELECT run_id, scan, count(*) AS n FROM sp GROUP BY ALL),
parsed AS (SELECT p.*, s.precursor_mz, s.rt, {float_list_sql('s.mz_array')} AS mz_array,
                  {float_list_sql('s.intensity_array')} AS intensity_array
           FROM psms p JOIN sp s ON s.run_id = p.run_id AND s.scan = p.scan),
bad AS (SELECT run_id FROM pin_psms GROUP BY run_id, ScanNr HAVING count(*) > 1
        UNION SELECT p.run_id FROM psms p LEFT JOIN spc c ON c.run_id = p.run_id AND c.scan = p.scan
              WHERE c.n IS NULL OR c.n <> 1
        UNION SELECT run_id FROM sp WHERE {BAD_PEAK_SQL})
SELECT * FROM parsed WHERE run_id NOT IN (SELECT run_id FROM bad)
"""

WIFF_KEPT_SQL = kept_sql("'wiff'", "scannr")

WIFF_SCAN_TABLE_SQL = f"""
WITH RECURSIVE {WIFF_KEPT_SQL},
lines AS (SELECT DISTINCT r.* EXCLUDE (loaded_at) FROM raw_spectra r WHERE run_id IN (SELECT run_id FROM runs)),
lpos AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY line_no) AS pos FROM lines),
ipos AS (SELECT run_id, scan AS scan_sr, row_number() OVER (PARTITION BY run_id ORDER BY line_no) AS pos
         FROM scan_ids WHERE run_id IN (SELECT run_id FROM runs)),
nl AS (SELECT run_id, count(*) AS n FROM lpos GROUP BY 1),
ni AS (SELECT run_id, count(*) AS n FROM ipos GROUP BY 1),
sp AS (SELECT l.*, i.scan_sr FROM lpos l LEFT JOIN ipos i ON i.run_id = l.run_id AND i.pos = l.pos
       WHERE l.scan IS NOT NULL AND l.mz_array IS NOT NULL AND l.intensity_array IS NOT NULL),
spc AS (SELECT run_id, scan_sr, count(*) AS n FROM sp GROUP BY ALL),
parsed AS (SELECT l.run_id, {LIST_COLUMNS_SQL}, {integer_part_sql('s.scan')} AS scan, s.precursor_mz, s.rt,
                  {float_list_sql('s.mz_array')} AS mz_array, {float_list_sql('s.intensity_array')} AS intensity_array,
                  s.precursor_charge, s.precursor_intensity, s.injection_time
           FROM lists l JOIN sp s ON s.run_id = l.run_id AND s.scan_sr = l.scan),
bad AS (SELECT nl.run_id FROM nl FULL JOIN ni USING (run_id) WHERE coalesce(nl.n, 0) <> coalesce(ni.n, 0)
        UNION SELECT l.run_id FROM lists l LEFT JOIN spc c ON c.run_id = l.run_id AND c.scan_sr = l.scan
              WHERE c.n IS NULL OR c.n <> 1
        UNION SELECT run_id FROM sp WHERE {BAD_PEAK_SQL})
SELECT * FROM parsed WHERE run_id NOT IN (SELECT run_id FROM bad)
"""
