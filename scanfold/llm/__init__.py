"""Operators for large text corpora: extraction, filters, de-duplication, mixing and token files."""
