"""Pre-write checks of a conversion and the joins they guard.

A conversion writes a run only when every kept scan meets exactly one
spectrum (PSM side) and, for wiff runs, when the side file pairs line for line.
These reports show the counts behind those decisions per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.operators.joins import run_count, small_side
from scanfold.operators.psms import psm_lists
from scanfold.operators.spectra import distinct_lines, parse_peaks, usable_spectra
from scanfold.plans.conversion import (SAGE_KEPT_SQL, SAGE_PLATFORMS, USABLE_SQL, WIFF_PLATFORMS,
                                      float_list_sql, paired_lines, platform_runs)
from scanfold.plans.psm_queries import _kept
from scanfold.sources.tables import Tables


def _spectrum_counts(t: Tables, n_runs: int) -> DataFrame:
    runs = small_side(platform_runs(t.run_configs, SAGE_PLATFORMS).select("run_id"), n_runs)
    # copies share their line number: two distinct lines are min < max
    return (usable_spectra(t.raw_spectra, dedup=False).join(runs, "run_id", "left_semi")
            .filter(F.col("scan").isNotNull())
            .groupBy("run_id", "scan")
            .agg(F.when(F.min("line_no") == F.max("line_no"), F.lit(1)).otherwise(F.lit(2)).alias("n_lines")))


def join_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: kept scans, those without a spectrum, spectrum scans on two or more
    lines, and whether the run may be written."""
    t = Tables(spark, folder)
    n_runs = run_count(t.run_configs)
    counts = _spectrum_counts(t, n_runs)
    scans = _kept(t, dedup=False).select("run_id", "scan").distinct().join(counts, ["run_id", "scan"], "left")
    per_run = scans.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_scans"),
        F.count(F.when(F.col("n_lines").isNull(), 1)).alias("n_missing"),
        F.count(F.when(F.col("n_lines") >= 2, 1)).alias("_kept_dup"))
    dups = counts.filter(F.col("n_lines") >= 2).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_dup_keys"))
    out = per_run.join(small_side(dups, n_runs), "run_id", "left")
    return out.select("run_id", "n_scans", "n_missing",
                      F.coalesce("n_dup_keys", F.lit(0).cast("bigint")).alias("n_dup_keys"),
                      ((F.col("n_missing") == 0) & (F.col("_kept_dup") == 0)).alias("ok"))


JOIN_CHECK_SQL = f"""
WITH RECURSIVE {SAGE_KEPT_SQL},
sp AS ({USABLE_SQL} AND run_id IN (SELECT run_id FROM runs)),
spc AS (SELECT run_id, scan, count(*) AS n FROM sp WHERE scan IS NOT NULL GROUP BY ALL),
ks AS (SELECT DISTINCT run_id, scan FROM kept),
j AS (SELECT ks.run_id, ks.scan, spc.n FROM ks LEFT JOIN spc ON spc.run_id = ks.run_id AND spc.scan = ks.scan),
dup AS (SELECT run_id, count(*) AS n_dup_keys FROM spc WHERE n >= 2 GROUP BY 1)
SELECT j.run_id, count(*) AS n_scans, count(*) FILTER (WHERE j.n IS NULL) AS n_missing,
       coalesce(max(dup.n_dup_keys), 0) AS n_dup_keys,
       count(*) FILTER (WHERE j.n IS NULL) = 0 AND count(*) FILTER (WHERE j.n >= 2) = 0 AS ok
FROM j LEFT JOIN dup ON dup.run_id = j.run_id GROUP BY j.run_id
"""


def scan_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per mzml/tims run with raw lines: usable spectrum scans, how many carry kept
    PSMs, and kept scans without a spectrum."""
    t = Tables(spark, folder)
    n_runs = run_count(t.run_configs)
    runs = small_side(platform_runs(t.run_configs, SAGE_PLATFORMS).select("run_id"), n_runs)
    with_lines = t.raw_spectra.select("run_id").distinct().join(runs, "run_id", "left_semi")
    spec = _spectrum_counts(t, n_runs).select("run_id", "scan", F.lit(True).alias("_s"))
    kept = _kept(t, dedup=False).select("run_id", "scan").distinct().withColumn("_k", F.lit(True))
    both = spec.join(kept, ["run_id", "scan"], "full")
    per_run = both.groupBy("run_id").agg(
        F.count(F.when(F.col("_s"), 1)).alias("n_spectra"),
        F.count(F.when(F.col("_s") & F.col("_k"), 1)).alias("n_identified"),
        F.count(F.when(F.col("_k") & F.col("_s").isNull(), 1)).alias("n_orphans"))
    zero = F.lit(0).cast("bigint")
    out = with_lines.join(small_side(per_run, n_runs), "run_id", "left").select(
        "run_id", *[F.coalesce(c, zero).alias(c) for c in ("n_spectra", "n_identified", "n_orphans")])
    return out.withColumn("coverage", F.when(F.col("n_spectra") > 0,
                                             F.col("n_identified") / F.col("n_spectra")))


SCAN_COVERAGE_SQL = f"""
WITH RECURSIVE {SAGE_KEPT_SQL},
wl AS (SELECT DISTINCT run_id FROM raw_spectra WHERE run_id IN (SELECT run_id FROM runs)),
spc AS (SELECT DISTINCT run_id, scan FROM ({USABLE_SQL}) WHERE scan IS NOT NULL),
ks AS (SELECT DISTINCT run_id, scan FROM kept),
s AS (SELECT run_id, count(*) AS n FROM spc GROUP BY 1),
i AS (SELECT spc.run_id, count(*) AS n FROM spc JOIN ks ON ks.run_id = spc.run_id AND ks.scan = spc.scan GROUP BY 1),
o AS (SELECT ks.run_id, count(*) AS n FROM ks LEFT JOIN spc ON spc.run_id = ks.run_id AND spc.scan = ks.scan
      WHERE spc.run_id IS NULL GROUP BY 1)
SELECT wl.run_id, coalesce(s.n, 0) AS n_spectra, coalesce(i.n, 0) AS n_identified, coalesce(o.n, 0) AS n_orphans,
       CASE WHEN coalesce(s.n, 0) > 0 THEN coalesce(i.n, 0) / s.n END AS coverage
FROM wl LEFT JOIN s ON s.run_id = wl.run_id LEFT JOIN i ON i.run_id = wl.run_id LEFT JOIN o ON o.run_id = wl.run_id
"""


def spectrum_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept scan with every usable spectrum line of the same run and scan."""
    t = Tables(spark, folder)
    lists = psm_lists(_kept(t, dedup=False)).select("run_id", "scan", "n_psms")
    spectra = usable_spectra(t.raw_spectra)
    return parse_peaks(lists.join(spectra, ["run_id", "scan"])).select(
        "run_id", "scan", "line_no", "n_psms", "precursor_mz", "rt", "mz_array", "intensity_array")


SPECTRUM_JOIN_SQL = f"""
WITH RECURSIVE {SAGE_KEPT_SQL},
sp AS ({USABLE_SQL})
SELECT l.run_id, l.scan, s.line_no, l.n_psms, s.precursor_mz, s.rt, {float_list_sql('s.mz_array')} AS mz_array,
       {float_list_sql('s.intensity_array')} AS intensity_array
FROM lists l JOIN sp s ON s.run_id = l.run_id AND s.scan = l.scan
"""


def side_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per wiff run, raw-file and side-file line counts (pairing needs them equal)."""
    t = Tables(spark, folder)
    n_runs = run_count(t.run_configs)
    runs = t.run_configs.filter(F.col("platform").isin(*WIFF_PLATFORMS)).select("run_id")
    raw = t.raw_spectra.select("run_id", "line_no").distinct().groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_raw"))
    ids = t.scan_ids.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_ids"))
    zero = F.lit(0).cast("bigint")
    out = runs.join(small_side(raw, n_runs), "run_id", "left").join(small_side(ids, n_runs), "run_id", "left")
    out = out.select("run_id", F.coalesce("n_raw", zero).alias("n_raw"), F.coalesce("n_ids", zero).alias("n_ids"))
    return out.withColumn("ok", (F.col("n_raw") == F.col("n_ids")) & (F.col("n_raw") > 0))


SIDE_FILE_CHECK_SQL = """
WITH r AS (SELECT run_id, count(DISTINCT line_no) AS n_raw FROM raw_spectra GROUP BY 1),
i AS (SELECT run_id, count(*) AS n_ids FROM scan_ids GROUP BY 1)
SELECT c.run_id, coalesce(n_raw, 0) AS n_raw, coalesce(n_ids, 0) AS n_ids,
       coalesce(n_raw, 0) = coalesce(n_ids, 0) AND coalesce(n_raw, 0) > 0 AS ok
FROM run_configs c LEFT JOIN r USING (run_id) LEFT JOIN i USING (run_id) WHERE c.platform = 'wiff'
"""


def positional_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw line of a run paired with the side-file id on the same position,
    for runs present in both tables with equal line counts."""
    t = Tables(spark, folder)
    n_runs = run_count(t.run_configs)
    raw = distinct_lines(t.raw_spectra.select("run_id", "line_no", "scan"))
    paired, counts = paired_lines(raw, t.scan_ids)
    equal = counts.filter((F.col("n_raw") == F.col("n_ids")) & (F.col("n_raw") > 0)).select("run_id")
    return paired.join(small_side(equal, n_runs), "run_id", "left_semi").select(
        "run_id", "line_no", "scan", "scan_sr")


POSITIONAL_JOIN_SQL = """
WITH r AS (SELECT run_id, line_no, scan, row_number() OVER (PARTITION BY run_id ORDER BY line_no) AS pos
           FROM (SELECT DISTINCT run_id, line_no, scan FROM raw_spectra)),
i AS (SELECT run_id, scan AS scan_sr, row_number() OVER (PARTITION BY run_id ORDER BY line_no) AS pos FROM scan_ids),
rc AS (SELECT run_id, count(*) AS n FROM r GROUP BY 1),
ic AS (SELECT run_id, count(*) AS n FROM i GROUP BY 1)
SELECT r.run_id, r.line_no, r.scan, i.scan_sr
FROM r JOIN rc USING (run_id) JOIN ic USING (run_id) LEFT JOIN i ON i.run_id = r.run_id AND i.pos = r.pos
WHERE rc.n = ic.n
"""
