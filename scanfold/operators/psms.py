"""Search-result lines (PSMs): typed reading, acceptance, cleaning and aligned lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfold.functions.sequences import apply_rules, plain_sequence, scan_from_native_id
from scanfold.operators.joins import with_runs

PSM_KEY = ["run_id", "psm_id"]
Q_MAX = 0.01
MIN_LENGTH, MAX_LENGTH = 7, 50
MIN_CHARGE, MAX_CHARGE = 2, 5

# The twelve per-scan lists, in output order, with their element types.
LIST_TYPES = [
    ("precursor_sequence", "string"), ("proteins", "string"), ("label", "tinyint"),
    ("charge", "tinyint"), ("matched_peaks", "int"), ("peptide_q", "float"),
    ("protein_q", "float"), ("predicted_rt", "float"), ("ion_mobility", "float"),
    ("delta_rt", "float"), ("spectrum_q", "float"), ("sage_discriminant_score", "float"),
]
LIST_COLUMNS = [n for n, _ in LIST_TYPES]


def distinct_psms(sage: DataFrame) -> DataFrame:
    """One row per (run_id, psm_id); rows sharing that key are identical copies.

    De-duplicating on the key (not on every column) lets Catalyst drop columns
    a later step does not use before the shuffle."""
    return sage.dropDuplicates(PSM_KEY)


def read_sage_psms(sage: DataFrame, condition=None, dedup: bool = True) -> DataFrame:
    """Typed PSM rows with the columns conversion needs; psm_id keeps file order.

    ``condition`` filters before copies are removed, so only the rows a job keeps
    are shuffled. With ``dedup`` off, copies stay for a later grouping (copies
    share every key) to remove in its own shuffle.
    """
    d = sage.select(*PSM_KEY, "scannr", "peptide", "proteins", "label", "charge", "matched_peaks",
                    "peptide_q", "protein_q", "predicted_rt", "ion_mobility",
                    F.col("delta_rt_model").alias("delta_rt"), "spectrum_q", "sage_discriminant_score")
    d = d.filter(F.col("scannr").isNotNull() if condition is None
                 else F.col("scannr").isNotNull() & condition)
    return distinct_psms(d) if dedup else d


def accepted_condition(q_max: float = Q_MAX):
    """Targets at spectrum q-value ``q_max`` or better, and every decoy."""
    return (F.col("label") == -1) | ((F.col("label") == 1) & (F.col("spectrum_q") <= q_max))


def accepted_targets(sage: DataFrame, q_max: float = Q_MAX) -> DataFrame:
    """Distinct target lines at ``q_max`` or better (the basis of most reports)."""
    return distinct_psms(sage.filter((F.col("label") == 1) & (F.col("spectrum_q") <= q_max)))


def fdr_filter(sage: DataFrame, q_max: float = Q_MAX) -> DataFrame:
    return (distinct_psms(sage.filter(F.col("scannr").isNotNull() & accepted_condition(q_max)))
            .withColumn("is_decoy", F.col("label") == -1))


def bounds_condition(sequence_col="precursor_sequence", charge_col="charge"):
    n = F.length(plain_sequence(sequence_col))
    return n.between(MIN_LENGTH, MAX_LENGTH) & F.col(charge_col).between(MIN_CHARGE, MAX_CHARGE)


def kept_psms(sage: DataFrame, runs: DataFrame, rules: list[tuple[str, str]],
              scan_as_text: bool = False, q_max: float = Q_MAX,
              run_bound: int | None = None, dedup: bool = True) -> DataFrame:
    """PSMs conversion keeps, with their run's notation setting applied.

    ``runs`` holds ``run_id`` and ``unify_residue`` of the runs to convert.
    The scan key is the integer scan number, or the spectrum id text verbatim
    for runs matched through a side file (``scan_as_text``). With ``dedup`` off,
    copies of a line stay; :func:`psm_lists` removes them within its groups.
    """
    d = read_sage_psms(sage, accepted_condition(q_max), dedup=dedup)
    d = with_runs(d, runs.select("run_id", "unify_residue"), bound_rows=run_bound)
    seq = F.when(F.col("unify_residue"), apply_rules("peptide", rules)).otherwise(F.col("peptide"))
    d = d.withColumn("precursor_sequence", seq).filter(bounds_condition())
    scan = F.col("scannr") if scan_as_text else scan_from_native_id("scannr")
    return d.withColumns({
        "scan": scan,
        "is_decoy": F.col("label") == -1,
        "label": F.when(F.col("label") == -1, F.lit(0)).otherwise(F.col("label")),
        "ion_mobility": F.coalesce(F.col("ion_mobility"), F.lit(0.0)),
    }).drop("unify_residue")


def psm_lists(kept: DataFrame, keys=("run_id", "scan")) -> DataFrame:
    """Group kept PSMs per key into twelve aligned, narrowly typed lists.

    The PSMs of a key are collected as one list of structs and sorted by
    (is_decoy, psm_id): targets first, then decoys, each in file order. Copies
    of a line (equal psm_id) are then neighbours and all but the first are
    dropped, so the input need not be de-duplicated first. Every list is a
    projection of that one sorted list, so element i of all twelve lists is the
    same PSM and null values keep their place. PSMs without a key value (a
    spectrum id without scan number) belong to no scan and are left out.
    """
    fields = [F.col("is_decoy"), F.col("psm_id")] + [
        F.col(n).cast(t).alias(n) for n, t in LIST_TYPES]
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    g = kept.filter(present).groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_all"))
    once = F.filter("_all", lambda x, i: (i == 0) | (x["psm_id"] != F.col("_all")[i - 1]["psm_id"]))
    g = g.select(*keys, once.alias("_psms"))
    return g.select(*keys, F.size("_psms").alias("n_psms"),
                    *[F.col("_psms").getField(n).alias(n) for n in LIST_COLUMNS])
