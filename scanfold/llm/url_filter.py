"""Allow or block web pages by address rules and by the company their host keeps.

Rules name a host and a path prefix (``example.com/en/``) and also fit the
host's subdomains; the longest fitting rule decides. Every other page is judged
by its host's standing in the link graph: personalised PageRank spreads trust
from hosts that rules allow along their links, and spreads distrust from hosts
that rules block against the direction of links, to the hosts that lead there.
A host is a seed of either by the share of its addresses with that verdict. A
host is blocked when the distrust that its links bring exceeds the trust that
they bring; what it starts with as a seed does not judge its other pages.

The host of a url is what stands after its first ``://`` up to ``/``, ``?``,
``#`` or the end, with A-Z in lower case; the path follows, up to ``?``, ``#`` or
the end. A url without ``://`` or null has neither and is allowed, as are hosts
without links. Repeated pages add to their host's links but not to its seeds.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm.common import written
from scanfold.operators.joins import small_side
from scanfold.sources.tables import table

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))
DAMPING = 0.85
# Ranks are settled when a step moves less than this share of the whole weight.
TOLERANCE = 1e-6
HREF = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^[\s\S]*?://[^/?#]*([^?#]*)", 1)


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``places`` (host, path) with the longest rule that fits, if any, and its verdict.

    ``rules`` has ``rule`` and ``verdict``. A host is looked up under each of its
    dot-separated endings; of equally long rules the first by text decides.
    """
    r = rules.select(F.regexp_extract("rule", "^[^/]*", 0).alias("ending"),
                     F.regexp_extract("rule", "^[^/]*(.*)$", 1).alias("prefix"), "rule", "verdict")
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hits = (places.where("host <> ''").select("host", "path", F.explode(endings).alias("ending"))
            .join(small_side(r), "ending").where(F.startswith("path", "prefix"))
            .groupBy("host", "path")
            .agg(F.min(F.struct((-F.length("rule")).alias("n"), "rule", "verdict")).alias("best")))
    return places.join(hits.select("host", "path", "best.rule", "best.verdict"), ["host", "path"], "left")


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``src``, ``dst`` and their number ``n``; links without a host stay on the page's."""
    links = pages.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(HREF), F.lit(1))).alias("to"))
    to = F.when(F.startswith("to", F.lit("//")), F.concat(F.lit("http:"), "to")).otherwise(F.col("to"))
    return (links.where(F.col("to").rlike("^([A-Za-z][A-Za-z0-9+.-]*:)?//")).select("src", host(to).alias("dst"))
            .where("src <> '' AND dst <> '' AND src <> dst").groupBy("src", "dst").agg(F.count("*").alias("n")))


def spread(links: DataFrame, seeds: DataFrame, name: str, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank: each host's share (``host``, ``name``) of the weight that starts at ``seeds`` (host, ``part``).

    The weight is dealt to the seeds by their ``part``; ``name_linked`` is what a host has by links alone.

    A host passes its weight on in proportion to its links and every step
    restarts at the seeds with the remaining probability. Steps are repeated until
    they reach no further host and change the ranks by less than ``tolerance`` in
    all. Each step is written, so the plan does not grow with the steps.
    """
    total = seeds.agg(F.sum("part")).first()[0]
    start = seeds.select("host", (F.col("part") / F.lit(total or 1.0)).alias("w"))
    if not total or links.isEmpty():
        return start.select("host", F.col("w").alias(name), F.lit(0.0).alias(f"{name}_linked"))
    out = links.groupBy("src").agg(F.sum("n").alias("all"))
    share = written(links.join(out, "src").select("src", "dst", (F.col("n") / F.col("all")).alias("share")), "link-shares")
    ranks, reached = start, 0
    while True:
        moved = (share.join(ranks, F.col("src") == F.col("host"))
                 .select(F.col("dst").alias("host"), (damping * F.col("w") * F.col("share")).alias("linked")))
        restart = start.select("host", ((1 - damping) * F.col("w")).alias("own"))
        before = ranks.select("host", F.col("w").alias("was"))
        parts = moved.unionByName(restart, True).unionByName(before, True).fillna(0.0, ["linked", "own", "was"])
        ranks = written(parts.groupBy("host").agg(F.sum("linked").alias("linked"), F.sum(F.col("linked") + F.col("own")).alias("w"),
                                                  F.sum("was").alias("was")), "host-ranks")
        known = reached
        reached, change = ranks.agg(F.count("*"), F.sum(F.abs(F.col("w") - F.col("was")))).first()
        if reached == known and change < tolerance:
            break
    return ranks.select("host", F.col("w").alias(name), F.col("linked").alias(f"{name}_linked"))


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust`` for every page."""
    placed = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "html")
    places = written(fitting_rules(placed.select("host", "path").distinct(), rules), "url-rules")
    links = written(host_links(placed), "host-links")
    ruled = written(places.groupBy("host").agg(*(F.avg(F.when(F.col("verdict") == v, 1.0).otherwise(0.0)).alias(v) for v in ("allow", "block"))),
                    "seed-hosts")
    seeds = {v: ruled.where(F.col(v) > 0).select("host", F.col(v).alias("part")) for v in ("allow", "block")}
    trust = spread(links, seeds["allow"], "trust")
    against = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    distrust = spread(against, seeds["block"], "distrust")
    standing = (places.select("host").distinct().join(trust, "host", "left").join(distrust, "host", "left")
                .fillna(0.0))
    verdicts = places.join(standing, "host").withColumn("verdict", F.coalesce(
        "verdict", F.when(F.col("distrust_linked") > F.col("trust_linked"), "block").otherwise("allow"))).drop("trust_linked", "distrust_linked")
    return placed.select("page_id", "host", "path").join(verdicts, ["host", "path"])


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule, verdict and host standing of every page."""
    rules = spark.createDataFrame(list(RULES), "rule string, verdict string")
    return judge(table(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust")
