"""Helpers shared by the corpus operators: word splitting in Spark SQL, written steps, bound values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.session import fresh_folder

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order; none for null."""
    text = F.coalesce(text, F.lit(""))
    for c in SPACES[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared work folder and read again.

    Later steps then start from files that every executor can read, so losing
    an executor repeats no earlier step.
    """
    spark: SparkSession = df.sparkSession
    path = f"{fresh_folder(spark, name)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
