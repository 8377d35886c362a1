"""Quality rules over whole texts, run as a short-circuit cascade.

A document passes when no rule rejects it, so the order of the rules changes
only the work. ``rule_order`` measures each rule's cost and rejection share on
a bounded sample and puts the rule with the most rejections per second first;
``first_rejection`` turns that order into one CASE expression, which stops at
the first rule that rejects.

Null and empty texts have no words and fail the length rule. Repeated rows are
judged alike. Extra columns are ignored.
"""

from __future__ import annotations

import time

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm.common import SPACES, let, words, written
from scanfold.sources.tables import table

SYMBOL = "[#*$%&|<>]"
SAMPLE_ROWS = 2_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def measured(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), ``text`` (null: empty) and ``m``, a struct of its counts.

    Words are repeated when a three-word window that holds them occurs at least
    twice. Windows are compared by hash: one number per window, with the hash in
    the upper bits and the window's place in the lower ones, so that sorting
    puts equal windows side by side. Texts of 20,000 words keep 49 hash bits.
    Each step is a projection of its own, which keeps the sort in generated code.
    """
    w, s, p = F.col("w"), F.col("s"), F.col("p")
    text = F.col("text")
    keyed = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(F.col("high")).bitwiseOR(i))
    same = lambda x, y: x.bitwiseXOR(y).bitwiseAND(F.col("high")) == 0
    return (docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
            .select("row", "text", words(text).alias("w"))
            .select("*", F.expr("~(shiftleft(1L, length(bin(size(w)))) - 1L)").alias("high"))
            .select("row", "text", "w", "high", F.sort_array(keyed).alias("s"))
            .select("row", "text", "w", F.sort_array(F.transform(
                F.filter(s, lambda x, j: same(x, F.get(s, j - 1)) | same(x, F.get(s, j + 1))),
                lambda x: x.bitwiseAND(F.bitwise_not(F.col("high"))))).alias("p"))
            .select("row", "text", F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
                _repeated_lines(text).cast("long").alias("n_dup_lines"),
                F.aggregate(
                    F.transform(p, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - i, F.lit(3)))),
                    F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words")).alias("m")))


def fails_base(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def rules(text: Column, m: Column) -> dict[str, Column]:
    """Further rules by name; each is true for a text to reject. Bounds are wide, so that prose of any language passes."""
    return {
        "word_length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
        "symbols": 10 * m["n_symbols"] > m["word_chars"],
        "repeated_lines": F.size(F.split(text, "\n")) < 2 * m["n_dup_lines"],
        "digits": 2 * F.regexp_count(text, F.lit("[0-9]")) > m["word_chars"],
        "one_character_run": F.regexp_like(text, F.lit(r"([^\x20\x09-\x0D=_.*-])\1{30}")),
    }


def rule_order(sample: DataFrame) -> list[str]:
    """Names of the rules by rejected share per second on ``sample`` (columns ``text`` and ``m``), highest first.

    A rule's cost is its time above that of a trivial pass over the same rows.
    """
    sample = sample.persist()
    n = max(sample.count(), 1)

    def timed(condition: Column) -> tuple[float, int]:
        best, hits = float("inf"), 0
        for _ in range(2):
            began = time.perf_counter()
            hits = sample.agg(F.count_if(condition)).first()[0]
            best = min(best, time.perf_counter() - began)
        return best, hits

    floor, _ = timed(F.length("text") < 0)
    gain = {}
    for name, condition in rules(F.col("text"), F.col("m")).items():
        cost, hits = timed(condition)
        gain[name] = (hits / n) / max(cost - floor, 1e-3)
    sample.unpersist()
    return sorted(gain, key=gain.get, reverse=True)


def first_rejection(text: Column, m: Column, order: list[str]) -> Column:
    """Name of the first rule in ``order`` that rejects the text; null when all pass. Later rules are not evaluated."""
    by_name = rules(text, m)
    case = F.when(by_name[order[0]], F.lit(order[0]))
    for name in order[1:]:
        case = case.when(by_name[name], F.lit(name))
    return case


def judge(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``row`` (all columns of ``docs``), ``m``, ``base_failed`` and ``rejected_by`` (null: kept) for every row."""
    df = measured(docs)
    # Spark would compute the measures of rows that the driver holds in the driver itself, so the sample is written.
    sample = written(docs.sparkSession.createDataFrame(pa.table({"text": pa.array(
        [r.text for r in docs.select("text").take(sample_rows)], pa.string())})), "quality-sample")
    order = rule_order(measured(sample).select("text", "m"))
    base = fails_base(F.col("m"))
    return df.select("row", "m", base.alias("base_failed"), F.when(base, F.lit("base")).otherwise(
        first_rejection(F.col("text"), F.col("m"), order)).alias("rejected_by"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return judge(docs).select("row.doc_id", "m.*", "base_failed", "rejected_by", F.isnull("rejected_by").alias("kept"))


def keep_good(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns.

    The row number in the condition is always true. It keeps the optimizer from
    copying the measures' expressions into the filter over and over.
    """
    judged = judge(docs, sample_rows).withColumn("number", F.monotonically_increasing_id())
    return judged.where("rejected_by IS NULL AND number >= 0").select("row.*")
