"""Peptides over the whole corpus: q-values from all runs together, and the spectral library."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.functions.sequences import plain_sequence
from scanfold.operators.ordered import running
from scanfold.plans.conversion import KEY, SAGE_COLUMNS, convert_sage, convert_wiff
from scanfold.session import fresh_folder
from scanfold.sources.tables import Tables, table

PEPTIDE_Q_MAX = 0.01


def peptide_q_values(psms: DataFrame, q_max: float = PEPTIDE_Q_MAX) -> DataFrame:
    """Every plain peptide of the best matches of all runs, as a target and as a decoy, with its q-value.

    A peptide counts once, by its best score in any run. The q-value of a score is the least share of decoys to
    targets that any cut at this score or lower accepts; equal scores share it.
    """
    score = F.col("sage_discriminant_score")
    best = (psms.filter((F.col("rank") == 1) & F.col("label").isin(1, -1) & F.col("peptide").isNotNull() & score.isNotNull() & ~F.isnan(score))
            .groupBy(plain_sequence("peptide").alias("peptide"), (F.col("label") == -1).alias("is_decoy")).agg(F.max(score).alias("best_score")))
    # one row per score keeps the ordered passes small however many peptides share it
    scores = best.groupBy("best_score").agg(F.count(F.when(F.col("is_decoy"), 1)).alias("decoys"), F.count(F.when(~F.col("is_decoy"), 1)).alias("targets"))
    above = running(scores, "best_score", {"decoys": F.sum, "targets": F.sum}, falling=True)
    fdr = F.when(F.col("targets") > 0, F.least(F.col("decoys") / F.col("targets"), F.lit(1.0))).otherwise(1.0)
    q = running(above.select("best_score", fdr.alias("corpus_q")), "best_score", {"corpus_q": F.min})
    return best.join(q, "best_score").select("peptide", "is_decoy", "best_score", "corpus_q", (~F.col("is_decoy") & (F.col("corpus_q") <= q_max)).alias("accepted"))


def corpus_peptide_fdr(spark: SparkSession, folder: str) -> DataFrame:
    """Peptide q-values over all runs together, since wrong peptides pile up when runs filtered one by one are combined."""
    return peptide_q_values(table(spark, folder, "sage_psms"))


CORPUS_PEPTIDE_FDR_SQL = f"""
WITH best AS (SELECT regexp_replace(peptide, '[^A-Z]', '', 'g') AS peptide, label = -1 AS is_decoy, max(sage_discriminant_score) AS best_score
              FROM sage_psms WHERE rank = 1 AND label IN (1, -1) AND peptide IS NOT NULL AND NOT isnan(sage_discriminant_score) GROUP BY 1, 2),
cut AS (SELECT DISTINCT best_score, count(*) FILTER (is_decoy) OVER w AS decoys, count(*) FILTER (NOT is_decoy) OVER w AS targets
        FROM best WINDOW w AS (ORDER BY best_score DESC)),
q AS (SELECT best_score, min(CASE WHEN targets > 0 THEN least(decoys / targets, 1) ELSE 1 END) OVER (ORDER BY best_score) AS corpus_q FROM cut)
SELECT peptide, is_decoy, best_score, corpus_q, NOT is_decoy AND corpus_q <= {PEPTIDE_Q_MAX} AS accepted FROM best JOIN q USING (best_score)
"""

PEAKS = ["precursor_mz", "rt", "mz_array", "intensity_array"]


def best_spectra(scans: DataFrame) -> DataFrame:
    """The spectral library of stored per-scan tables: the best-scored spectrum of every identified peptide and charge.

    Matches are ranked without their spectra, first within each run and then over all, so that a peptide seen
    everywhere stays a few rows per run. Only the winners fetch their peaks. Equal scores go to the lower
    spectrum q-value, then to the first run and scan; a missing score ranks last.
    """
    lists = F.arrays_zip("precursor_sequence", "charge", "label", "sage_discriminant_score", "spectrum_q")
    matches = scans.select(*KEY, F.inline(lists)).filter("label = 1")
    score, q = F.nanvl("sage_discriminant_score", F.lit(None)), F.nanvl("spectrum_q", F.lit(None))
    rank = F.struct(score.isNull().alias("unscored"), (-score).alias("order"), q.isNull().alias("no_q"), F.col("spectrum_q"), *KEY,
                    F.col("sage_discriminant_score").alias("score"))
    precursor = ["precursor_sequence", "charge"]
    per_run = matches.groupBy(*precursor, "run_id").agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("n"))
    best = per_run.groupBy(*precursor).agg(F.min("best").alias("best"), F.sum("n").alias("n_matches"), F.count(F.lit(1)).alias("n_runs"))
    best = best.select("precursor_sequence", F.col("charge").cast("int").alias("charge"), "best.run_id", "best.scan", "best.score", "best.spectrum_q", "n_matches", "n_runs")
    return best.join(scans.select(*KEY, *PEAKS), KEY).select(
        *precursor, *KEY, "score", "spectrum_q", *PEAKS, "n_matches", "n_runs")


def spectral_library(spark: SparkSession, folder: str) -> DataFrame:
    """The library of all runs, from their conversions, which are stored first so that peaks are parsed once."""
    t = Tables(spark, folder)
    path = fresh_folder(spark, "library-scans") + "/scans"
    tables = [convert(t).table.select(*SAGE_COLUMNS) for convert in (convert_sage, convert_wiff)]
    scans = reduce(DataFrame.unionByName, tables)
    scans.write.parquet(path)
    return best_spectra(spark.read.schema(scans.schema).parquet(path))
