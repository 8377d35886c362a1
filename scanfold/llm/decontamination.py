"""Find passages of benchmark items in training documents with a positional inverted index.

The index holds, for chosen terms, one row per document with the term's
positions. A phrase is looked up from its rarest terms: their position lists,
each shifted by the term's offset in the phrase, are intersected, and only the
places that all of them agree on are compared word by word with the document.

Words are runs of digits, letters a-z (A-Z in lower case) and characters outside
ASCII. Every ``WINDOW`` consecutive words of an item are one phrase; a shorter
item is one phrase, an item without words (or null) none. Words of a document
that lie in any occurrence of a phrase are hit. Null and empty documents have no
words. Repeated items count once per ``item_id``; a null ``item_id`` marks words
but is no item.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm.common import written
from scanfold.operators.joins import small_side
from scanfold.sources.tables import table

WINDOW = 10
RARE_TERMS = 2
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def terms(text: Column) -> Column:
    """The words of a text, in order."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, GAP), "")


def phrases(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct word windows of the items: ``phrase`` (id), ``terms`` and the ``items`` that hold it."""
    t = items.select("item_id", terms(F.col("text")).alias("t")).where(F.size("t") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("t") - window + 1, F.lit(1)))
    cut = t.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("t", i, window))).alias("terms"))
    return (cut.groupBy("terms").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
            .select(F.xxhash64("terms").alias("phrase"), "terms", "items"))


def index(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Postings of the ``wanted`` terms (``term``): ``term``, ``doc_id`` and ``pos``, one row per occurrence."""
    places = docs.select("doc_id", F.posexplode(terms(F.col("text"))).alias("pos", "term"))
    return places.join(small_side(wanted), "term")


def rarest(found: DataFrame, counts: DataFrame, n: int = RARE_TERMS) -> DataFrame:
    """The ``n`` rarest distinct terms of each phrase with their ``rank`` and first offset; terms that no document has count 0."""
    at = found.select("phrase", F.posexplode("terms").alias("offset", "term")).groupBy("phrase", "term").agg(F.min("offset").alias("offset"))
    ranked = at.join(counts, "term", "left").groupBy("phrase").agg(F.slice(F.sort_array(F.collect_list(F.struct(
        F.coalesce("n", F.lit(0)).alias("n"), "term", "offset"))), 1, n).alias("rare"))
    return ranked.select("phrase", F.size("rare").alias("needed"), F.posexplode("rare").alias("rank", "r")).select("phrase", "needed", "rank", "r.*")


def rare_postings(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Postings of each phrase's rarest terms in ``docs``, with the phrase and the term's offset in it."""
    vocabulary = found.select(F.explode("terms").alias("term")).distinct()
    counts = written(index(docs, vocabulary).groupBy("term").agg(F.count("*").alias("n")), "term-counts")
    keys = written(rarest(found, counts), "rare-terms")
    return index(docs, keys.select("term").distinct()).join(small_side(keys), "term")


def candidates(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Places (``doc_id``, ``start``, ``phrase``) where all the rarest terms of a phrase stand at their offsets.

    Terms are marked by rank, not counted, for a repeated row has each posting several times.
    """
    return (rare_postings(docs, found)
            .groupBy("doc_id", "phrase", (F.col("pos") - F.col("offset")).alias("start"))
            .agg(F.bit_or(F.expr("shiftleft(1L, rank)")).alias("met"), F.first("needed").alias("needed"))
            .where("bit_count(met) = needed AND start >= 0").select("doc_id", "start", "phrase"))


def near_matches(docs: DataFrame, found: DataFrame, span: int = 2 * WINDOW) -> DataFrame:
    """Proximity search: ``doc_id`` and ``phrase`` where all rarest terms of the phrase stand within ``span`` words.

    Positions are put in blocks of ``span`` words and in the block before, so only close postings meet.
    """
    block = F.expr(f"pos div {int(span)}")
    near = rare_postings(docs, found).select("doc_id", "phrase", "needed", "term", "pos", F.explode(F.array(block, block - 1)).alias("block"))
    return (near.groupBy("doc_id", "phrase", "block", "needed").agg(F.sort_array(F.collect_set(F.struct("pos", "term"))).alias("p"))
            .where(F.exists("p", lambda a: F.size(F.array_distinct(F.transform(F.filter(
                "p", lambda b: b["pos"].between(a["pos"], a["pos"] + span - 1)), lambda b: b["term"]))) == F.col("needed")))
            .select("doc_id", "phrase").distinct())


def hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (its columns in ``row``) with ``n_words``, ``hit`` (sorted word positions) and ``items`` met."""
    found = written(phrases(items, window), "phrases")
    key = F.xxhash64("doc_id", "text")
    places = candidates(docs.select(key.alias("doc_id"), "text"), found).join(small_side(found), "phrase")
    by_doc = places.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("start", "terms", "items")).alias("places"))
    joined = (docs.select(F.struct("*").alias("row"), key.alias("key")).join(by_doc, F.col("key") == F.col("id"), "left")
              .select("row", "places", terms(F.col("row.text")).alias("t")))
    exact = F.filter("places", lambda p: F.slice("t", p["start"] + 1, F.size(p["terms"])) == p["terms"])
    none = F.array().cast("array<struct<start:int,terms:array<string>,items:array<string>>>")
    return (joined.select("row", F.size("t").alias("n_words"), F.coalesce(exact, none).alias("places"))
            .select("row", F.col("n_words").cast("long").alias("n_words"),
                    F.array_sort(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(
                        p["start"], p["start"] + F.size(p["terms"]) - 1))))).alias("hit"),
                    F.array_sort(F.array_distinct(F.flatten(F.transform("places", lambda p: p["items"])))).alias("items")))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Hit words and items met of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return hits(docs, table(spark, folder, "benchmark")).select(
        "row.doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a hit word, with all their columns."""
    return hits(docs, items).where(F.size("hit") == 0).select("row.*")
