"""Outputs: per-run Parquet and MGF text with completion markers."""
