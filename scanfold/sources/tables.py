"""Load the run tables of a folder by name.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. Loading is
lazy; each job selects only the columns it needs so that Parquet pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RUN_TABLES = ("raw_spectra", "scan_ids", "sage_psms", "pin_psms", "mgf_lines",
              "scan_archive", "run_configs", "residue_rules")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


PER_RUN = ("raw_spectra", "scan_ids", "sage_psms", "pin_psms", "scan_archive", "run_configs")


class Tables:
    """Lazy accessor: ``Tables(spark, folder).raw_spectra``.

    ``scope`` (a DataFrame of ``run_id``, broadcast by the caller after a size
    check) limits every per-run table to those runs.
    """

    def __init__(self, spark: SparkSession, folder: str, scope: DataFrame | None = None):
        self.spark = spark
        self.folder = folder
        self.scope = scope
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RUN_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            given = self.__dict__.get("_given", {})
            df = given[name] if name in given else table(self.spark, self.folder, name)
            if self.scope is not None and name in PER_RUN:
                df = df.join(self.scope, "run_id", "left_semi")
            self._cache[name] = df
        return self._cache[name]

    def restrict(self, runs: DataFrame) -> "Tables":
        t = Tables(self.spark, self.folder, runs.select("run_id"))
        t._given = dict(getattr(self, "_given", {}))
        return t

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """The same tables with ``name`` replaced by ``df`` (for example lines
        staged by a stream instead of the table in the folder)."""
        t = Tables(self.spark, self.folder, self.scope)
        t._given = dict(getattr(self, "_given", {}), **{name: df})
        return t
