"""Mix sources to target weights by capped water-filling.

Every source asks for a share of the mix in proportion to its weight. A source
cannot give more than ``MAX_EPOCHS`` times its words: it is clamped there and
the excess goes to the others by weight, until none is above its cap. The level
at which this stops follows from one ordered pass over the sources.

Each source's documents lie in a seeded order on a line as long as the source;
the mix takes the line's first ``target`` words, going round again for a second
epoch. So every document is taken whole zero, one or two times, except the one
at the border, which is cut there, and each source meets its target to the word.

Null and empty texts have size 0 and are never taken. Null is a source of its
own. Rows that are copies of each other have equal sizes, so it does not matter
which of them meets the border. Sources without words get target 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanfold.llm.common import words, written
from scanfold.operators.joins import small_side
from scanfold.sources.tables import table

SHARE = 1.5
MAX_EPOCHS = 2.0
WEIGHTS = (3.0, 1.0, 2.0)
SEED = 17


def fill(sources: DataFrame, total: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources`` (source, weight, source_size): its share of ``total``, at most ``max_epochs`` x size.

    A source is clamped when its cap lies below its weight's share of what the
    sources clamped before it leave over; sources are met in order of cap per
    weight, so the first one that is not clamped sets the level for all others.
    """
    cap = F.col("source_size") * F.lit(max_epochs)
    before = Window.orderBy(cap / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(cap / F.col("weight"), "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = sources.withColumns({"cap": cap, "level": level})
    return (levels.withColumn("level", F.max(F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level")))
                              .over(Window.partitionBy()))
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .drop("cap", "level"))


def _place(df: DataFrame) -> dict:
    """A row's seeded place in its source's order and the part of the order that holds it."""
    place = F.xxhash64(F.lit(SEED), "doc_id", "text")
    return {"place": place, "bucket": F.shiftrightunsigned(place, 52).cast("int")}


def plan(docs: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS,
         weights: tuple[float, ...] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents (one narrow row each) and what the mix takes of every source.

    Sources by code point, null last, take ``weights`` in turn. A source's row
    tells how many whole epochs are taken (``epochs``), which bucket of its
    order holds the border of the last, partial epoch (``border``) and how many
    words that bucket still gives (``border_words``).
    """
    sizes = written(docs.select("doc_id", "text", "source").select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), *[
            c.alias(n) for n, c in _place(docs).items()]), "mix-sizes")
    buckets = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("n"))
    sources = buckets.groupBy("source").agg(F.sum("n").alias("source_size"))
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), turn + 1)
    goals = fill(sources.withColumn("weight", weight), total, max_epochs).withColumn("words", F.round("target").cast("long"))
    goals = goals.withColumn("epochs", F.when(F.col("source_size") > 0, F.expr("words div source_size")).otherwise(0))
    rest = F.col("words") - F.col("epochs") * F.col("source_size")
    ends = F.sum("n").over(Window.partitionBy("source").orderBy("bucket"))
    border = (buckets.withColumn("end", ends).join(goals.select(F.col("source").alias("s"), rest.alias("rest")),
                                                   F.col("source").eqNullSafe(F.col("s")))
              .where("end > rest").groupBy("source")
              .agg(F.min_by(F.struct("bucket", (F.col("rest") - F.col("end") + F.col("n")).alias("words")), "bucket").alias("b"))
              .select(F.col("source").alias("s"), F.col("b.bucket").alias("border"), F.col("b.words").alias("border_words")))
    goals = goals.join(border, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "words", "weight")
    return sizes, written(goals.coalesce(1), "mix-sources")


def taken(sizes: DataFrame, goals: DataFrame) -> DataFrame:
    """``sizes`` with its source's figures and ``taken``, the words the mix takes of each document."""
    goals = small_side(goals.withColumnRenamed("source", "s"))
    df = sizes.join(goals, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    whole = F.col("epochs") * F.col("size")
    at_border = F.col("bucket").eqNullSafe(F.col("border"))
    inside = F.coalesce(F.col("bucket") < F.col("border"), F.lit(False))
    before = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("place", "size").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    cut = F.greatest(F.lit(0), F.least(F.col("size"), F.col("border_words") - before))
    return (df.where(~at_border).withColumn("taken", whole + F.when(inside, F.col("size")).otherwise(0))
            .unionByName(df.where(at_border).withColumn("taken", whole + cut)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of every document."""
    return taken(*plan(table(spark, folder, "documents"))).select("doc_id", "size", "source_size", "target", "taken", "source")


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` once per whole repetition; a document at a border also as its first words."""
    use = (taken(*plan(docs)).where("taken > 0")
           .select("place", F.expr("taken div size").alias("whole"), F.expr("taken % size").cast("int").alias("part"))
           .groupBy("place").agg(F.max(F.struct("whole", "part")).alias("use")))
    rows = docs.select(F.struct("*").alias("row"), _place(docs)["place"].alias("place")).join(use, "place")
    parts = F.concat(F.array_repeat(F.lit(0), F.col("use.whole").cast("int")),
                     F.when(F.col("use.part") > 0, F.array("use.part")).otherwise(F.array().cast("array<int>")))
    rows = rows.select("row", F.explode(parts).alias("part"))
    text = F.when(F.col("part") > 0, F.array_join(F.slice(words(F.col("row.text")), F.lit(1), F.greatest("part", F.lit(1))), " ")
                  ).otherwise(F.col("row.text"))
    rows = rows.select("row", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
