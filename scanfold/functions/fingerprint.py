"""Fingerprints of rows, to compare wide rows by a narrow value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*values: Column) -> Column:
    """128 bits that are equal for rows with equal ``values``.

    A hash passes over nulls, so the places of the nulls are hashed, too.
    """
    values = [F.array(*[v.isNull() for v in values]), *values]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *reversed(values)).alias("b"))
