"""Per-run quality and monitoring reports over the raw and search tables.

All reports are aggregations with partial (map-side) aggregation; per-run
tables are joined to the big tables only as broadcast sides of checked size.
``*_SQL`` constants state each report in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanfold.functions.numbers import piece_count
from scanfold.functions.sequences import plain_sequence, scan_from_native_id, strip_flanks
from scanfold.operators.joins import run_count, small_side, with_runs
from scanfold.operators.psms import Q_MAX, accepted_targets, distinct_psms
from scanfold.operators.spectra import distinct_lines, usable_spectra
from scanfold.plans.conversion import SAGE_KEPT_SQL, SAGE_PLATFORMS
from scanfold.plans.psm_queries import _SCAN_SQL as SCAN_SQL
from scanfold.plans.psm_queries import _kept
from scanfold.sources.tables import Tables

THRESHOLDS = (0.001, 0.005, 0.01, 0.05, 0.1)


def accepted_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, target and decoy lines accepted at several q-value cut-offs."""
    d = distinct_psms(Tables(spark, folder).sage_psms.select("run_id", "psm_id", "label", "spectrum_q"))
    aggs = []
    for i, q in enumerate(THRESHOLDS):
        ok = F.col("spectrum_q") <= q
        aggs += [F.count(F.when(ok & (F.col("label") == 1), 1)).alias(f"t{i}"),
                 F.count(F.when(ok & (F.col("label") == -1), 1)).alias(f"d{i}")]
    g = d.groupBy("run_id").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(q).alias("q_max"), F.col(f"t{i}").alias("n_targets"),
                              F.col(f"d{i}").alias("n_decoys")) for i, q in enumerate(THRESHOLDS)])
    return g.select("run_id", F.inline(rows))


ACCEPTED_BY_THRESHOLD_SQL = """
WITH d AS (SELECT DISTINCT run_id, psm_id, label, spectrum_q FROM sage_psms),
t(q_max) AS (VALUES (0.001), (0.005), (0.01), (0.05), (0.1))
SELECT run_id, CAST(q_max AS DOUBLE) AS q_max,
       count(*) FILTER (WHERE label = 1 AND spectrum_q <= q_max) AS n_targets,
       count(*) FILTER (WHERE label = -1 AND spectrum_q <= q_max) AS n_decoys
FROM d, t GROUP BY run_id, q_max
"""


def approx_distinct_peptides(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per run, HyperLogLog++ estimate of distinct plain peptides among accepted targets."""
    d = accepted_targets(Tables(spark, folder).sage_psms.select("run_id", "psm_id", "label",
                                                                "spectrum_q", "peptide"))
    return d.groupBy("run_id").agg(
        F.approx_count_distinct(plain_sequence("peptide"), rsd).cast("bigint").alias("n_peptides_est"))


APPROX_DISTINCT_PEPTIDES_SQL = r"""
SELECT run_id, count(DISTINCT regexp_replace(peptide, '[^A-Z]', '', 'g')) AS n_peptides_est
FROM (SELECT DISTINCT run_id, psm_id, peptide, label, spectrum_q FROM sage_psms)
WHERE label = 1 AND spectrum_q <= 0.01 GROUP BY run_id
"""


def charge_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and charge, accepted target lines and their share of the run."""
    d = accepted_targets(Tables(spark, folder).sage_psms.select("run_id", "psm_id", "label",
                                                                "spectrum_q", "charge"))
    g = d.groupBy("run_id", "charge").agg(F.count(F.lit(1)).alias("n_psms"))
    # a run has a handful of charge rows, so this window is small whatever the run size
    total = F.sum("n_psms").over(Window.partitionBy("run_id"))
    return g.select("run_id", "charge", "n_psms", (F.col("n_psms") / total).alias("share"))


CHARGE_DISTRIBUTION_SQL = """
WITH d AS (SELECT DISTINCT run_id, psm_id, charge FROM sage_psms WHERE label = 1 AND spectrum_q <= 0.01)
SELECT run_id, charge, count(*) AS n_psms,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM d GROUP BY run_id, charge
"""


def decoy_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, share of decoys among rank-1 lines at q <= 0.01."""
    d = distinct_psms(Tables(spark, folder).sage_psms.select("run_id", "psm_id", "label", "rank",
                                                              "spectrum_q"))
    d = d.filter((F.col("rank") == 1) & F.col("label").isin(1, -1) & (F.col("spectrum_q") <= Q_MAX))
    g = d.groupBy("run_id").agg(F.count(F.when(F.col("label") == 1, 1)).alias("n_targets"),
                                F.count(F.when(F.col("label") == -1, 1)).alias("n_decoys"))
    return g.withColumn("decoy_share", F.col("n_decoys") / (F.col("n_targets") + F.col("n_decoys")))


DECOY_SHARE_SQL = """
WITH d AS (SELECT DISTINCT run_id, psm_id, label FROM sage_psms
           WHERE rank = 1 AND label IN (1, -1) AND spectrum_q <= 0.01)
SELECT run_id, count(*) FILTER (WHERE label = 1) AS n_targets, count(*) FILTER (WHERE label = -1) AS n_decoys,
       count(*) FILTER (WHERE label = -1) / count(*) AS decoy_share
FROM d GROUP BY run_id
"""


def mass_error(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, precursor mass error (ppm) of accepted targets."""
    d = accepted_targets(Tables(spark, folder).sage_psms.select("run_id", "psm_id", "label",
                                                                "spectrum_q", "expmass", "calcmass"))
    d = d.filter(F.col("expmass").isNotNull() & F.col("calcmass").isNotNull() & (F.col("calcmass") != 0))
    ppm = (F.col("expmass") - F.col("calcmass")) / F.col("calcmass") * 1e6
    return d.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.avg(ppm).alias("mean_ppm"),
                                   F.stddev_samp(ppm).alias("sd_ppm"), F.min(ppm).alias("min_ppm"),
                                   F.max(ppm).alias("max_ppm"))


MASS_ERROR_SQL = """
WITH d AS (SELECT DISTINCT run_id, psm_id, (expmass - calcmass) / calcmass * 1e6 AS ppm FROM sage_psms
           WHERE label = 1 AND spectrum_q <= 0.01 AND expmass IS NOT NULL AND calcmass IS NOT NULL
             AND calcmass <> 0)
SELECT run_id, count(*) AS n, avg(ppm) AS mean_ppm, stddev_samp(ppm) AS sd_ppm, min(ppm) AS min_ppm,
       max(ppm) AS max_ppm
FROM d GROUP BY run_id
"""


def top_peptides(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per run, the ``k`` plain peptides with the most accepted target lines.

    The filter on ``row_number`` lets Spark keep only the top ``k`` rows per run
    in each task before the exchange, so a large run never lands whole in one task.
    """
    d = accepted_targets(Tables(spark, folder).sage_psms.select("run_id", "psm_id", "label",
                                                                "spectrum_q", "peptide"))
    g = d.filter(F.col("peptide").isNotNull()).groupBy("run_id", plain_sequence("peptide").alias("peptide")).agg(
        F.count(F.lit(1)).alias("n_psms"))
    w = Window.partitionBy("run_id").orderBy(F.desc("n_psms"), F.asc("peptide"))
    return (g.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
            .select("run_id", F.col("position").cast("int").alias("position"), "peptide", "n_psms"))


TOP_PEPTIDES_SQL = r"""
WITH d AS (SELECT DISTINCT run_id, psm_id, regexp_replace(peptide, '[^A-Z]', '', 'g') AS peptide
           FROM sage_psms WHERE label = 1 AND spectrum_q <= 0.01 AND peptide IS NOT NULL),
g AS (SELECT run_id, peptide, count(*) AS n_psms FROM d GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n_psms DESC, peptide COLLATE C ASC) AS position FROM g)
SELECT run_id, CAST(position AS INTEGER) AS position, peptide, n_psms FROM r WHERE position <= 10
"""


def protein_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every protein of accepted targets with its supporting runs, peptides and lines."""
    d = accepted_targets(Tables(spark, folder).sage_psms.select("run_id", "psm_id", "label",
                                                                "spectrum_q", "peptide", "proteins"))
    pieces = F.array_distinct(F.filter(F.transform(F.split("proteins", ";"), lambda x: F.trim(x)),
                                       lambda x: x != ""))
    e = d.select("run_id", "psm_id", "peptide", F.explode(pieces).alias("protein"))
    return e.groupBy("protein").agg(F.countDistinct("run_id").alias("n_runs"),
                                    F.countDistinct("peptide").alias("n_peptides"),
                                    F.count(F.lit(1)).alias("n_psms"))


PROTEIN_CATALOG_SQL = """
WITH d AS (SELECT DISTINCT run_id, psm_id, peptide, proteins FROM sage_psms WHERE label = 1 AND spectrum_q <= 0.01),
e AS (SELECT DISTINCT run_id, psm_id, peptide, trim(unnest(string_split(proteins, ';'))) AS protein FROM d)
SELECT protein, count(DISTINCT run_id) AS n_runs, count(DISTINCT peptide) AS n_peptides, count(*) AS n_psms
FROM e WHERE protein <> '' GROUP BY protein
"""


def peptide_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every unified peptide kept as a target anywhere, with its runs, scans and lines."""
    k = _kept(Tables(spark, folder)).filter(~F.col("is_decoy"))
    return k.groupBy("precursor_sequence").agg(
        F.countDistinct("run_id").alias("n_runs"),
        F.countDistinct("run_id", "scan").alias("n_scans"),
        F.count(F.lit(1)).alias("n_psms"),
        F.min("spectrum_q").alias("best_q"))


PEPTIDE_CATALOG_SQL = f"""
WITH RECURSIVE {SAGE_KEPT_SQL}
SELECT precursor_sequence, count(DISTINCT run_id) AS n_runs,
       count(DISTINCT CASE WHEN scan IS NOT NULL THEN run_id || chr(1) || scan END) AS n_scans,
       count(*) AS n_psms, min(spectrum_q) AS best_q
FROM kept WHERE NOT is_decoy GROUP BY precursor_sequence
"""


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and run, keys loaded more than once and the extra rows."""
    t = Tables(spark, folder)

    def rep(df: DataFrame, key: str, name: str) -> DataFrame:
        c = df.groupBy("run_id", key).agg(F.count(F.lit(1)).alias("c")).filter(F.col("c") >= 2)
        return c.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_keys"),
                                       F.sum(F.col("c") - 1).cast("bigint").alias("n_extra")) \
            .select(F.lit(name).alias("table_name"), "run_id", "n_keys", "n_extra")

    return rep(t.raw_spectra, "line_no", "raw_spectra").unionByName(
        rep(t.sage_psms, "psm_id", "sage_psms"))


REPEATED_LINES_SQL = """
WITH r AS (SELECT run_id, count(*) c FROM raw_spectra GROUP BY run_id, line_no HAVING count(*) >= 2),
s AS (SELECT run_id, count(*) c FROM sage_psms GROUP BY run_id, psm_id HAVING count(*) >= 2)
SELECT 'raw_spectra' AS table_name, run_id, count(*) AS n_keys, CAST(sum(c - 1) AS BIGINT) AS n_extra FROM r GROUP BY run_id
UNION ALL
SELECT 'sage_psms', run_id, count(*), CAST(sum(c - 1) AS BIGINT) FROM s GROUP BY run_id
"""


def _seconds(ts) -> F.Column:
    return F.unix_micros(F.col(ts).cast("timestamp")) / 1e6


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that landed more than a day after their run's acquisition ended."""
    t = Tables(spark, folder)
    n_runs = run_count(t.run_configs)
    ends = t.run_configs.select("run_id", (_seconds("acquired_at") + F.col("run_minutes") * 60).alias("_end"))

    def late(df: DataFrame, key: str, name: str) -> DataFrame:
        d = with_runs(df.select("run_id", key, "loaded_at").dropDuplicates(["run_id", key]), ends,
                      bound_rows=n_runs)
        d = d.withColumn("_delay", _seconds("loaded_at") - F.col("_end")).filter(F.col("_delay") > 86400)
        return d.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_late"),
                                       (F.max("_delay") / 3600).alias("max_delay_hours")) \
            .select(F.lit(name).alias("table_name"), "run_id", "n_late", "max_delay_hours")

    return late(t.raw_spectra, "line_no", "raw_spectra").unionByName(late(t.sage_psms, "psm_id", "sage_psms"))


LATE_LINES_SQL = """
WITH e AS (SELECT run_id, epoch_us(acquired_at) / 1e6 + run_minutes * 60 AS end_s FROM run_configs),
r AS (SELECT DISTINCT run_id, line_no, loaded_at FROM raw_spectra),
s AS (SELECT DISTINCT run_id, psm_id, loaded_at FROM sage_psms),
x AS (SELECT 'raw_spectra' AS table_name, r.run_id, epoch_us(loaded_at) / 1e6 - end_s AS d FROM r JOIN e USING (run_id)
      UNION ALL
      SELECT 'sage_psms', s.run_id, epoch_us(loaded_at) / 1e6 - end_s FROM s JOIN e USING (run_id))
SELECT table_name, run_id, count(*) AS n_late, max(d) / 3600 AS max_delay_hours FROM x WHERE d > 86400
GROUP BY 1, 2
"""


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: lines, unusable lines, PSM lines, accepted targets, decoys, scans."""
    t = Tables(spark, folder)
    n_runs = run_count(t.run_configs)
    unusable = F.col("scan").isNull() | F.col("mz_array").isNull() | F.col("intensity_array").isNull()
    raw = distinct_lines(t.raw_spectra.select("run_id", "line_no", unusable.alias("unusable")))
    r = raw.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                  F.count(F.when(F.col("unusable"), 1)).alias("n_unusable"))
    p = distinct_psms(t.sage_psms.select("run_id", "psm_id", "label", "spectrum_q", "scannr"))
    tgt = (F.col("label") == 1) & (F.col("spectrum_q") <= Q_MAX)
    dec = F.col("label") == -1
    s = p.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_psm_lines"),
                                F.count(F.when(tgt, 1)).alias("n_targets"),
                                F.count(F.when(dec, 1)).alias("n_decoys"),
                                F.countDistinct(F.when(tgt | dec, F.col("scannr"))).alias("n_scans"))
    c = t.run_configs.select("run_id", "platform")
    out = c.join(small_side(r, n_runs), "run_id", "left").join(small_side(s, n_runs), "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("run_id", "platform", *[F.coalesce(n, zero).alias(n) for n in
                      ("n_lines", "n_unusable", "n_psm_lines", "n_targets", "n_decoys", "n_scans")])


RUN_SUMMARY_SQL = """
WITH r AS (SELECT run_id, count(*) AS n_lines,
                  count(*) FILTER (WHERE scan IS NULL OR mz_array IS NULL OR intensity_array IS NULL) AS n_unusable
           FROM (SELECT DISTINCT run_id, line_no, scan, mz_array, intensity_array FROM raw_spectra) GROUP BY run_id),
p AS (SELECT DISTINCT run_id, psm_id, label, spectrum_q, scannr FROM sage_psms),
s AS (SELECT run_id, count(*) AS n_psm_lines,
             count(*) FILTER (WHERE label = 1 AND spectrum_q <= 0.01) AS n_targets,
             count(*) FILTER (WHERE label = -1) AS n_decoys,
             count(DISTINCT scannr) FILTER (WHERE (label = 1 AND spectrum_q <= 0.01) OR label = -1) AS n_scans
      FROM p GROUP BY run_id)
SELECT c.run_id, c.platform, coalesce(n_lines, 0) AS n_lines, coalesce(n_unusable, 0) AS n_unusable,
       coalesce(n_psm_lines, 0) AS n_psm_lines, coalesce(n_targets, 0) AS n_targets,
       coalesce(n_decoys, 0) AS n_decoys, coalesce(n_scans, 0) AS n_scans
FROM run_configs c LEFT JOIN r USING (run_id) LEFT JOIN s USING (run_id)
"""


def rt_prediction_error(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, how far predicted retention time is from observed (fraction of the run)."""
    t = Tables(spark, folder)
    n_runs = run_count(t.run_configs)
    runs = t.run_configs.filter(F.col("platform").isin(*SAGE_PLATFORMS)).select("run_id", "run_minutes")
    d = accepted_targets(t.sage_psms.select("run_id", "psm_id", "label", "spectrum_q", "predicted_rt", "scannr"))
    d = with_runs(d.filter(F.col("predicted_rt").isNotNull()), runs, bound_rows=n_runs) \
        .withColumn("scan", scan_from_native_id("scannr"))
    # copies share their line number: one distinct line per scan is min = max
    spectra = (usable_spectra(t.raw_spectra, dedup=False).groupBy("run_id", "scan")
               .agg(F.min("line_no").alias("_first"), F.max("line_no").alias("_last"),
                    F.min_by("rt", "line_no").alias("rt"))
               .filter(F.col("_first") == F.col("_last")).drop("_first", "_last"))
    j = d.join(spectra, ["run_id", "scan"])
    err = F.abs(F.col("predicted_rt") - F.col("rt") / F.col("run_minutes"))
    return j.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mean_abs_err"),
                                   F.max(err).alias("max_abs_err"))


def _usable_sql() -> str:
    return ("SELECT DISTINCT run_id, line_no, CAST(trunc(TRY_CAST(trim(scan) AS DOUBLE)) AS BIGINT) AS scan, rt "
            "FROM raw_spectra WHERE scan IS NOT NULL AND mz_array IS NOT NULL AND intensity_array IS NOT NULL")


RT_PREDICTION_ERROR_SQL = f"""
WITH sp AS (SELECT run_id, scan, count(*) AS n, min(rt) AS rt FROM ({_usable_sql()}) GROUP BY 1, 2 HAVING count(*) = 1),
d AS (SELECT DISTINCT p.run_id, psm_id, predicted_rt,
             CAST(trunc(TRY_CAST(trim(string_split(scannr, '=')[-1]) AS DOUBLE)) AS BIGINT) AS scan, c.run_minutes
      FROM sage_psms p JOIN run_configs c ON c.run_id = p.run_id AND c.platform IN ('mzml', 'tims')
      WHERE label = 1 AND spectrum_q <= 0.01 AND predicted_rt IS NOT NULL)
SELECT d.run_id, count(*) AS n, avg(abs(predicted_rt - rt / run_minutes)) AS mean_abs_err,
       max(abs(predicted_rt - rt / run_minutes)) AS max_abs_err
FROM d JOIN sp USING (run_id, scan) GROUP BY d.run_id
"""


def engine_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per run with PIN results: scans both engines report at rank 1 as targets, and
    how many of them carry the same plain peptide."""
    t = Tables(spark, folder)
    n_runs = run_count(t.run_configs)
    pin_runs = t.pin_psms.select("run_id").distinct()
    first = distinct_psms(t.sage_psms.select("run_id", "psm_id", "rank", "label", "scannr", "peptide")) \
        .filter((F.col("rank") == 1) & (F.col("label") == 1)) \
        .select("run_id", scan_from_native_id("scannr").alias("scan"),
                plain_sequence("peptide").alias("p1")).distinct()
    second = t.pin_psms.filter((F.col("rank") == 1) & (F.col("Label") == 1)) \
        .select("run_id", F.col("ScanNr").alias("scan"),
                plain_sequence(strip_flanks("Peptide")).alias("p2")).distinct()
    both = first.join(second, ["run_id", "scan"]).groupBy("run_id", "scan") \
        .agg(F.max((F.col("p1") == F.col("p2")).cast("int")).alias("same"))
    per_run = both.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_both"),
                                         F.sum(F.coalesce("same", F.lit(0))).cast("bigint").alias("n_same"))
    return pin_runs.join(small_side(per_run, n_runs), "run_id", "left").select(
        "run_id", F.coalesce("n_both", F.lit(0).cast("bigint")).alias("n_both"),
        F.coalesce("n_same", F.lit(0).cast("bigint")).alias("n_same"))


ENGINE_AGREEMENT_SQL = f"""
WITH f AS (SELECT DISTINCT run_id, {SCAN_SQL} AS scan, regexp_replace(peptide, '[^A-Z]', '', 'g') AS p1
           FROM (SELECT DISTINCT run_id, psm_id, rank, label, scannr, peptide FROM sage_psms)
           WHERE rank = 1 AND label = 1),
s AS (SELECT DISTINCT run_id, ScanNr AS scan,
             regexp_replace(CASE WHEN length(Peptide) >= 5 THEN substr(Peptide, 3, length(Peptide) - 4)
                                 WHEN Peptide IS NOT NULL THEN '' END, '[^A-Z]', '', 'g') AS p2
      FROM pin_psms WHERE rank = 1 AND Label = 1),
b AS (SELECT f.run_id, f.scan, max(CAST(p1 = p2 AS INTEGER)) AS same
      FROM f JOIN s ON f.run_id = s.run_id AND f.scan = s.scan GROUP BY 1, 2),
pr AS (SELECT DISTINCT run_id FROM pin_psms)
SELECT pr.run_id, count(b.run_id) AS n_both, CAST(coalesce(sum(coalesce(b.same, 0)), 0) AS BIGINT) AS n_same
FROM pr LEFT JOIN b ON b.run_id = pr.run_id GROUP BY pr.run_id
"""


def peak_count_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per platform, approximate quartiles (rank error 1/accuracy) and exact maximum of
    peaks per usable spectrum line."""
    t = Tables(spark, folder)
    n_runs = run_count(t.run_configs)
    usable = t.raw_spectra.filter(F.col("scan").isNotNull() & F.col("mz_array").isNotNull() & F.col("intensity_array").isNotNull())
    d = distinct_lines(usable.select("run_id", "line_no", piece_count("mz_array").cast("bigint").alias("n")))
    d = with_runs(d, t.run_configs.select("run_id", "platform"), bound_rows=n_runs)
    q = F.percentile_approx("n", [0.25, 0.5, 0.75], accuracy)
    return d.groupBy("platform").agg(q.alias("_q"), F.max("n").alias("max")).select(
        "platform", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")
