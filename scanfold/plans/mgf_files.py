"""Archived scans through MGF files and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.functions.fingerprint import fingerprint
from scanfold.functions.render import INTENSITY_DECIMALS, MZ_DECIMALS, peak_count
from scanfold.operators.mgf import block_fields
from scanfold.plans.archive import explode_psms
from scanfold.session import fresh_folder
from scanfold.sinks.tables import write_mgf
from scanfold.sources.files import read_mgf_records
from scanfold.sources.tables import Tables

# The header fields of exported blocks, their types and the columns they come from.
EXPORTED = {"TITLE": ("string", "run_id"), "SCANS": ("int", "scan"), "CHARGE": ("charge", "charge"), "PEPMASS": ("float", "precursor_mz"),
            "RTINSECONDS": ("float", "rt_seconds"), "SEQ": ("string", "precursor_sequence"), "LABEL": ("int", "label"), "PROTEIN": ("string", "proteins")}
COLUMNS = [*[c for _, c in EXPORTED.values()], "mz", "intensity"]


def printed(scans: DataFrame) -> DataFrame:
    """What an export of ``scans`` prints: one row per PSM with both peak lists, values rounded as in the text."""
    s = scans.filter(F.col("mz_array").isNotNull() & F.col("intensity_array").isNotNull())
    n = peak_count("mz_array", "intensity_array")

    def rounded(values: str, decimals: int):
        return F.transform(F.slice(values, F.lit(1), n), lambda x: F.bround(x.cast("double"), decimals))
    s = s.withColumns({"rt_seconds": F.col("rt") * 60, "mz": rounded("mz_array", MZ_DECIMALS), "intensity": rounded("intensity_array", INTENSITY_DECIMALS)})
    e = explode_psms(s, ["run_id", "scan", "precursor_mz", "rt_seconds", "mz", "intensity"])
    return e.withColumns({"precursor_sequence": F.coalesce("precursor_sequence", F.lit("")), "proteins": F.coalesce("proteins", F.lit("")),
                          "charge": F.col("charge").cast("int"), "label": F.col("label").cast("int")}).select(*COLUMNS)


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of exported MGF files as rows of :func:`printed`."""
    types = {field: kind for field, (kind, _) in EXPORTED.items()}
    found = read_mgf_records(spark, path).select(*block_fields("lines", types))
    return found.withColumnsRenamed({field: c for field, (_, c) in EXPORTED.items()}).withColumn("label", F.col("label").cast("int")).select(*COLUMNS)


def _marked(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_mark", fingerprint(*[F.col(c) for c in COLUMNS]))


def unread_blocks(scans: DataFrame, found: DataFrame) -> DataFrame:
    """Exported PSMs that no block read back equals."""
    return _marked(printed(scans)).join(_marked(found).select("_mark").distinct(), "_mark", "left_anti").drop("_mark")


def mgf_round_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived PSM written to MGF files and read back; ``ok`` when the archive holds a PSM that prints so."""
    scans, path = Tables(spark, folder).scan_archive, fresh_folder(spark, "exported") + "/mgf"
    write_mgf(scans, path)
    known = _marked(printed(scans)).select("_mark").distinct().withColumn("_known", F.lit(True))
    return _marked(read_exported(spark, path)).join(known, "_mark", "left").select(*COLUMNS, F.coalesce("_known", F.lit(False)).alias("ok"))
