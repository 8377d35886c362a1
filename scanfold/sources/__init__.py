"""Inputs: the run tables, tab-separated exports and MGF text files."""
