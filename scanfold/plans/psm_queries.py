"""Row-level PSM, PIN and spectrum queries: reading, cleaning, filtering, lists.

Each ``name(spark, folder)`` reads the tables of ``folder``. Constants named
``*_SQL`` state the same result in DuckDB SQL over views named like the tables;
the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.functions.sequences import (apply_rules, charge_from_spec_id, drop_trailing_digits,
                                          load_rules, plain_sequence, scan_from_native_id,
                                          strip_flanks)
from scanfold.operators.joins import run_count, small_side, with_runs
from scanfold.operators.psms import (distinct_psms, fdr_filter, kept_psms, psm_lists,
                                     read_sage_psms)
from scanfold.operators.spectra import peak_arrays as _peak_arrays
from scanfold.operators.spectra import quarantine, read_raw_spectra as _read_raw, repaired_lines
from scanfold.plans.conversion import (PIN_RULES_SQL, PLAIN_NUMBER_SQL, SAGE_KEPT_SQL, SAGE_RULES_SQL,
                                      USABLE_SQL, float_list_sql, platform_runs, SAGE_PLATFORMS)
from scanfold.sources.tables import Tables, table

# DuckDB statement of the scan number of a spectrum id (used by several oracles).
_SCAN_SQL = ("CAST(trunc(CASE WHEN regexp_matches(trim(string_split(scannr, '=')[-1]), "
             "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
             "THEN TRY_CAST(trim(string_split(scannr, '=')[-1]) AS DOUBLE) END) AS BIGINT)")


def scan_number(spark: SparkSession, folder: str) -> DataFrame:
    """Integer scan number of each PSM line of mzml and tims runs."""
    t = Tables(spark, folder)
    runs = platform_runs(t.run_configs, SAGE_PLATFORMS).select("run_id")
    d = distinct_psms(t.sage_psms.select("run_id", "psm_id", "scannr"))
    return with_runs(d, runs, "left_semi").select(
        "run_id", "psm_id", scan_from_native_id("scannr").alias("scan"))


SCAN_NUMBER_SQL = f"""
SELECT DISTINCT p.run_id, p.psm_id, {_SCAN_SQL} AS scan
FROM sage_psms p JOIN run_configs c ON c.run_id = p.run_id AND c.platform IN ('mzml', 'tims')
"""


def residue_sage(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct first-engine peptide rewritten into the unified notation."""
    t = Tables(spark, folder)
    rules = load_rules(t.residue_rules, "sage")
    return (t.sage_psms.select("peptide").distinct()
            .select("peptide", apply_rules("peptide", rules).alias("precursor_sequence")))


RESIDUE_SAGE_SQL = f"""
WITH RECURSIVE {SAGE_RULES_SQL}
SELECT peptide, precursor_sequence FROM unified
"""


def residue_pin(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct PIN peptide, flanks stripped, rewritten by the PIN rules."""
    t = Tables(spark, folder)
    rules = load_rules(t.residue_rules, "pin")
    return (t.pin_psms.select("Peptide").distinct()
            .select("Peptide", apply_rules(strip_flanks("Peptide"), rules).alias("precursor_sequence")))


RESIDUE_PIN_SQL = f"""
WITH RECURSIVE {PIN_RULES_SQL}
SELECT peptide AS Peptide, precursor_sequence FROM unified
"""


def pin_sequence_plain(spark: SparkSession, folder: str) -> DataFrame:
    """PIN peptides for runs without unification: flanks and trailing digits removed."""
    t = Tables(spark, folder)
    return (t.pin_psms.select("Peptide").distinct()
            .select("Peptide", drop_trailing_digits(strip_flanks("Peptide")).alias("precursor_sequence")))


PIN_SEQUENCE_PLAIN_SQL = r"""
SELECT DISTINCT Peptide,
  regexp_replace(CASE WHEN Peptide IS NULL THEN NULL
                      WHEN length(Peptide) >= 5 THEN substr(Peptide, 3, length(Peptide) - 4) ELSE '' END,
                 '[0-9]+$', '') AS precursor_sequence
FROM pin_psms
"""


def pin_charge(spark: SparkSession, folder: str) -> DataFrame:
    """Precursor charge of each PIN line, read from its SpecId."""
    t = Tables(spark, folder)
    return t.pin_psms.select("SpecId", charge_from_spec_id("SpecId").alias("charge"))


PIN_CHARGE_SQL = r"""
SELECT SpecId, TRY_CAST(CASE WHEN regexp_matches(split_part(string_split(SpecId, '.')[-1], '_', 1), '^[0-9]+$')
                        THEN split_part(string_split(SpecId, '.')[-1], '_', 1) END AS INTEGER) AS charge
FROM pin_psms
"""


def sequence_length(spark: SparkSession, folder: str) -> DataFrame:
    """Plain residue sequence and length of every distinct peptide text."""
    t = Tables(spark, folder)
    return (t.sage_psms.select("peptide").distinct()
            .select("peptide", plain_sequence("peptide").alias("cleaned"))
            .withColumn("length", F.length("cleaned")))


SEQUENCE_LENGTH_SQL = r"""
SELECT peptide, regexp_replace(peptide, '[^A-Z]', '', 'g') AS cleaned,
       CAST(length(regexp_replace(peptide, '[^A-Z]', '', 'g')) AS INTEGER) AS length
FROM (SELECT DISTINCT peptide FROM sage_psms)
"""


def psm_fdr_filter(spark: SparkSession, folder: str) -> DataFrame:
    """PSM lines conversion accepts: targets at q <= 0.01 and every decoy."""
    t = Tables(spark, folder)
    return fdr_filter(t.sage_psms).select("run_id", "psm_id", "scannr", "peptide", "label",
                                          "spectrum_q", "is_decoy")


PSM_FDR_FILTER_SQL = """
SELECT DISTINCT run_id, psm_id, scannr, peptide, label, spectrum_q, label = -1 AS is_decoy
FROM sage_psms
WHERE scannr IS NOT NULL AND (label = -1 OR (label = 1 AND spectrum_q <= 0.01))
"""


def psm_bounds_filter(spark: SparkSession, folder: str) -> DataFrame:
    """PSM lines whose plain peptide has 7-50 residues and whose charge is 2-5."""
    t = Tables(spark, folder)
    d = distinct_psms(t.sage_psms.select("run_id", "psm_id", "peptide", "charge"))
    d = d.withColumn("length", F.length(plain_sequence("peptide")))
    return d.filter(F.col("length").between(7, 50) & F.col("charge").between(2, 5)) \
        .select("run_id", "psm_id", "peptide", "charge", "length")


PSM_BOUNDS_FILTER_SQL = r"""
SELECT DISTINCT run_id, psm_id, peptide, charge,
       CAST(length(regexp_replace(peptide, '[^A-Z]', '', 'g')) AS INTEGER) AS length
FROM sage_psms
WHERE length(regexp_replace(peptide, '[^A-Z]', '', 'g')) BETWEEN 7 AND 50 AND charge BETWEEN 2 AND 5
"""


def _kept(t: Tables, dedup: bool = True) -> DataFrame:
    n_runs = run_count(t.run_configs)
    runs = small_side(platform_runs(t.run_configs, SAGE_PLATFORMS), n_runs)
    return kept_psms(t.sage_psms, runs, load_rules(t.residue_rules, "sage"), run_bound=n_runs, dedup=dedup)


def psm_lists_query(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned per-scan PSM lists of mzml and tims runs, without spectra."""
    return psm_lists(_kept(Tables(spark, folder), dedup=False))


PSM_LISTS_SQL = f"""
WITH RECURSIVE {SAGE_KEPT_SQL}
SELECT * FROM lists
"""


def read_raw_spectra(spark: SparkSession, folder: str) -> DataFrame:
    """Typed spectra of all runs; lines without scan or peak text dropped."""
    return _read_raw(Tables(spark, folder).raw_spectra)


READ_RAW_SPECTRA_SQL = f"""
SELECT run_id, line_no, scan, precursor_mz, rt, {float_list_sql('mz_array')} AS mz_array,
       {float_list_sql('intensity_array')} AS intensity_array
FROM ({USABLE_SQL})
"""


def _all_numbers_sql(text: str) -> str:
    return (f"(trim({text}) = '' OR list_bool_and(list_transform(string_split({text}, ','), "
            f"lambda x: regexp_matches(trim(x), {PLAIN_NUMBER_SQL}))))")


def _pieces_sql(text: str) -> str:
    return f"(CASE WHEN trim({text}) = '' THEN 0 ELSE len(string_split({text}, ',')) END)"


def peak_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed peak lists and their sizes for every line with numeric peak texts."""
    return _peak_arrays(Tables(spark, folder).raw_spectra)


PEAK_ARRAYS_SQL = f"""
WITH d AS (SELECT DISTINCT run_id, line_no, mz_array, intensity_array FROM raw_spectra
           WHERE mz_array IS NOT NULL AND intensity_array IS NOT NULL),
p AS (SELECT run_id, line_no, {float_list_sql('mz_array')} AS mz_array,
             {float_list_sql('intensity_array')} AS intensity_array
      FROM d WHERE {_all_numbers_sql('mz_array')} AND {_all_numbers_sql('intensity_array')})
SELECT *, CAST(len(mz_array) AS INTEGER) AS n_mz, CAST(len(intensity_array) AS INTEGER) AS n_intensity FROM p
"""


def raw_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines conversion cannot use, with the first reason."""
    return quarantine(Tables(spark, folder).raw_spectra)


def peak_list_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Lines set aside for peak lists of unequal length, from loaded and from held-back exports, with every value kept."""
    loaded, held = (repaired_lines(table(spark, folder, name)).select(F.lit(name).alias("source"), "*") for name in ("raw_spectra", "held_spectra"))
    return loaded.unionByName(held)


RAW_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT run_id, line_no, scan, mz_array, intensity_array FROM raw_spectra),
r AS (SELECT run_id, line_no,
        CASE WHEN scan IS NULL THEN 'no_scan' WHEN mz_array IS NULL THEN 'no_mz'
             WHEN intensity_array IS NULL THEN 'no_intensity'
             WHEN NOT regexp_matches(trim(scan), {PLAIN_NUMBER_SQL}) THEN 'bad_scan'
             WHEN NOT ({_all_numbers_sql('mz_array')} AND {_all_numbers_sql('intensity_array')}) THEN 'bad_peak'
             WHEN {_pieces_sql('mz_array')} <> {_pieces_sql('intensity_array')} THEN 'length_mismatch' END AS reason
      FROM d)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def read_sage_psms_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed first-engine PSM rows of all runs."""
    return read_sage_psms(Tables(spark, folder).sage_psms)


READ_SAGE_PSMS_SQL = """
SELECT DISTINCT run_id, psm_id, scannr, peptide, proteins, label, charge, matched_peaks, peptide_q,
       protein_q, predicted_rt, ion_mobility, delta_rt_model AS delta_rt, spectrum_q, sage_discriminant_score
FROM sage_psms WHERE scannr IS NOT NULL
"""


def read_pin_psms(spark: SparkSession, folder: str) -> DataFrame:
    """Typed PIN rows; the first protein is kept, further proteins dropped."""
    p = Tables(spark, folder).pin_psms
    return p.select("run_id", "SpecId", F.col("Label").cast("bigint").alias("label"),
                    F.col("ScanNr").alias("scan"), "ExpMass", "retentiontime", "rank",
                    "isotope_errors", "hyperscore", "delta_hyperscore", "matched_ion_num",
                    "ion_series", "unweighted_spectral_entropy", "delta_RT_loess", "Peptide",
                    F.col("Proteins").alias("proteins"))


READ_PIN_PSMS_SQL = """
SELECT run_id, SpecId, CAST(Label AS BIGINT) AS label, ScanNr AS scan, ExpMass, retentiontime, rank,
       isotope_errors, hyperscore, delta_hyperscore, matched_ion_num, ion_series,
       unweighted_spectral_entropy, delta_RT_loess, Peptide, Proteins AS proteins
FROM pin_psms
"""


def key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Scans on more than one PIN line of a run (such a run cannot be converted)."""
    p = Tables(spark, folder).pin_psms
    return (p.groupBy("run_id", F.col("ScanNr").alias("scan")).agg(F.count(F.lit(1)).alias("n_lines"))
            .filter(F.col("n_lines") >= 2))


KEY_CHECK_SQL = """
SELECT run_id, ScanNr AS scan, count(*) AS n_lines FROM pin_psms GROUP BY 1, 2 HAVING count(*) >= 2
"""
