"""Order-dependent steps over groups of any size.

A window over a whole group (all lines of one file, all lines of one run) puts
the group into one task; one run or file may hold a large share of all rows.
These helpers cut each group into buckets of consecutive order values, work
within buckets, and carry results across buckets through a small per-bucket
table (one row per bucket, a fixed fraction of the data).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanfold.session import fresh_folder

BUCKET_SPAN = 1 << 14


def _bucket(order: str, span: int | None) -> Column:
    return F.floor(F.col(order) / F.lit(span or BUCKET_SPAN)).cast("long")


def ordered_index(df: DataFrame, keys: list[str], order: str, out: str = "pos",
                  span: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in its key group by ``order`` (ties
    are not allowed: ``order`` must be unique within a group)."""
    d = df.withColumn("_bkt", _bucket(order, span))
    counts = d.groupBy(*keys, "_bkt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bkt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*keys, "_bkt").orderBy(order)
    d = d.withColumn("_r", F.row_number().over(w))
    return (d.join(offsets, [*keys, "_bkt"])
            .withColumn(out, (F.col("_off") + F.col("_r")).cast("long"))
            .drop("_bkt", "_r", "_off"))


def neighbours(df: DataFrame, keys: list[str], order: str, value: str, prev_out: str, next_out: str,
               span: int | None = None) -> DataFrame:
    """Add ``prev_out``, the last non-null ``value`` strictly before each row, and
    ``next_out``, the first non-null ``value`` strictly after it, within its key
    group by ``order``.

    One shuffle by (keys, bucket) serves both directions: both window frames
    share one partitioning and sort, the per-bucket summary aggregates that same
    partitioning without another shuffle, and only the summary (one row per
    bucket) travels to carry values across bucket borders. Both frames grow
    from the partition start (the next value is the last one in descending
    order), which keeps the window work linear in the rows.
    """
    d = df.withColumn("_bkt", _bucket(order, span))
    up = Window.partitionBy(*keys, "_bkt").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    down = (Window.partitionBy(*keys, "_bkt").orderBy(F.col(order).desc())
            .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumns({"_p": F.last(value, ignorenulls=True).over(up),
                       "_n": F.last(value, ignorenulls=True).over(down)})
    at = F.when(F.col(value).isNotNull(), F.col(order))
    summary = d.groupBy(*keys, "_bkt").agg(F.max_by(F.col(value), at).alias("_last"),
                                           F.min_by(F.col(value), at).alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col("_bkt").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_bkt", F.last("_last", ignorenulls=True).over(before).alias("_cp"),
                           F.last("_first", ignorenulls=True).over(after).alias("_cn"))
    return (d.join(carry, [*keys, "_bkt"])
            .withColumns({prev_out: F.coalesce("_p", "_cp"), next_out: F.coalesce("_n", "_cn")})
            .drop("_bkt", "_p", "_n", "_cp", "_cn"))


def running(df: DataFrame, order: str, values: dict[str, Callable], falling: bool = False) -> DataFrame:
    """``df`` with each of ``values`` replaced by its running aggregate (``F.sum``, ``F.min`` or ``F.max``) up to its row.

    One order runs over the whole table; ``order`` must be unique. Range partitions are stored with
    their number, aggregated to one row each, and continued from the partitions before them, so no
    task sees more than its range.
    """
    spark, path = df.sparkSession, fresh_folder(df.sparkSession, "ranges") + "/rows"
    at = F.col(order).desc() if falling else F.col(order).asc()
    df.repartitionByRange(at).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_range").agg(*[f(c).alias(c) for c, f in values.items()])
    totals = totals.select("_range", *[f(c).over(before).alias(f"_{c}") for c, f in values.items()])
    here = Window.partitionBy("_range").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)

    def joined(c: str, f: Callable):
        own, carried = f(c).over(here), F.col(f"_{c}")
        if f is F.sum:
            return own + F.coalesce(carried, F.lit(0))
        return (F.least if f is F.min else F.greatest)(own, carried)
    return rows.join(F.broadcast(totals), "_range").withColumns({c: joined(c, f) for c, f in values.items()}).select(*df.columns)
