"""scanfold: mass-spectrometry run conversion on Spark.

Converts instrument runs (raw-spectrum lines, search-engine PSM lines,
PIN lines, MGF ion-block text) into per-scan Parquet tables with aligned
PSM lists, renders such tables back to MGF, and reports on run quality.
Every job is a DataFrame plan of built-in Spark SQL functions.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "sinks"]
