"""Find credentials in text: known shapes by pattern, other passwords by what they cost to guess.

Three patterns find assignments to secret-like names, cloud access keys and long
hexadecimal strings. Other values that stand where credentials stand (after
``password:``, ``pwd=``, ``user:...@host``) are reported as ``guess`` when an
attacker who knows words, dates, repeats and keyboard walks would need at least
``MIN_GUESSES`` guesses. The cost of a value is that of its cheapest
segmentation, found by dynamic programming over its positions.

A span is ``kind:start:end`` in characters (code points), end exclusive. Spans of
one kind do not overlap; a guess that overlaps a pattern's span is left out.
Null and empty texts have no spans. Texts are searched whole.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.sources.tables import table

# Kinds in the order that decides between spans with one start.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
CONTEXT_NAMES = (*NAMES, "pwd", "passphrase", "passcode", "credential", "auth", "://")
# An assigned value may hold an @; in an address the @ ends the password, and without one there is a port and no password.
CONTEXT = re.compile(r"(?:password|passwd|secret|token|api_?key|pwd|passphrase|passcode|credentials?|auth)[\"']?[ \t]*[:=][ \t]*[\"']?([^\s\"',;]+)"
                     r"|://[^\s:/@]+:([^\s\"'@,;/]+)@", re.I | re.A)

MIN_GUESSES = 1e8
# Common passwords by falling frequency, before the words of a vocabulary: the rank is the number of guesses.
WORDS = ("password the and for you admin love secret welcome letmein login master dragon monkey shadow user test guest "
         "root access hello house summer winter spring autumn green blue black white horse correct battery staple "
         "change default system server data token value name example placeholder none null true false your here").split()
RANK = {w: i + 1 for i, w in enumerate(WORDS)}
VOCABULARY, WORD_END = "word_bpe_49k.json", "</w>"
LONGEST_WORD = 12
ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
PLACE = {c: (r, i) for r, row in enumerate(ROWS) for i, c in enumerate(row)}
DATE = re.compile(r"(?:(?:19|20)\d\d[-/.]?(?:1[0-2]|0?[1-9])[-/.]?(?:3[01]|[12]\d|0?[1-9])"
                  r"|(?:3[01]|[12]\d|0?[1-9])[-/.]?(?:1[0-2]|0?[1-9])[-/.]?(?:19|20)\d\d|(?:19|20)\d\d)")
DAYS = 365 * 120
LEET = str.maketrans("4301$5@7", "aeoissat")


def ranked_words(path: str) -> dict[str, int]:
    """Guesses for each known word: the common passwords, then the whole words of a tokenizer's vocabulary, whose order follows their frequency."""
    with open(path, encoding="utf-8") as f:
        pieces = json.load(f)["model"]["vocab"]
    words = (w.removesuffix(WORD_END) for w in sorted(pieces, key=pieces.get) if w.endswith(WORD_END))
    ranks = dict(RANK)
    for w in words:
        if w.isalpha() and 3 <= len(w) <= LONGEST_WORD:
            ranks.setdefault(w, len(ranks) + 1)
    return ranks


def _adjacent(x: str, y: str) -> bool:
    """Whether two keys lie next to each other."""
    a, b = PLACE.get(x), PLACE.get(y)
    return bool(a and b) and max(abs(a[0] - b[0]), abs(a[1] - b[1])) == 1


def _repeats(value: str, unit: int) -> list[int]:
    """For each position, how many characters from there on equal the one ``unit`` places later."""
    same = [0] * (len(value) + 1)
    for i in range(len(value) - unit - 1, -1, -1):
        same[i] = same[i + 1] + 1 if value[i] == value[i + unit] else 0
    return same


def guesses(value: str, ranks: dict[str, int] = RANK) -> float:
    """Base-10 logarithm of the guesses for ``value`` by its cheapest segmentation.

    ``best[j]`` is the least cost of the first ``j`` characters; every segment
    that ends at ``j`` extends an earlier best. A further segment costs a factor
    of two, for the attacker must also guess the structure.

    ``walks`` holds the places from which a keyboard walk may have come. Of two
    of them, the earlier one stays the cheaper once it is, so the later one is
    dropped then and few are left, however long the walk.
    """
    low = value.lower()
    plain = low.translate(LEET)
    n = len(value)
    best = [0.0] + [math.inf] * n
    repeats = {unit: _repeats(value, unit) for unit in (1, 2, 3, 4)}
    walks: list[int] = []

    def reach(i: int, j: int, count: float) -> None:
        best[j] = min(best[j], best[i] + math.log10(count) + (math.log10(2) if i else 0))

    def walked(i: int) -> list[int]:
        """Take the cheapest walk that ends at ``i``; the places from which later ones may come."""
        least, left = math.inf, []
        for start in walks if i < 2 or _adjacent(low[i - 2], low[i - 1]) else walks[-1:]:
            cost = best[start] + math.log10(len(PLACE) * 4 * (i - start)) + (math.log10(2) if start else 0)
            if i - start < 4 or cost < least:
                left.append(start)
            if i - start >= 4:
                least = min(least, cost)
        best[i] = min(best[i], least)
        return [*left, i]

    for i in range(n):
        walks = walked(i)
        kinds = 10 if value[i].isdigit() else 26 if value[i].isalpha() else 33
        best[i + 1] = min(best[i + 1], best[i] + math.log10(kinds))
        for j in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            if rank := ranks.get(plain[i:j]):
                changed = (low[i:j] != plain[i:j]) + (value[i:j] != low[i:j])
                reach(i, j, rank * 4 ** changed + 1)
        if m := DATE.match(value, i):
            reach(i, m.end(), DAYS if m.end() - i > 4 else 120)
        for unit, same in repeats.items():
            j = i + unit + same[i] // unit * unit
            if j >= i + max(3, 2 * unit):
                reach(i, j, 33 ** unit * (j - i) / unit)
    walked(n)
    return best[n]


def find(text: str | None, ranks: dict[str, int] = RANK) -> list[tuple[int, int, int]]:
    """Spans of ``text`` as (start, place of the kind in ``KINDS``, end), sorted."""
    if not text:
        return []
    low = text.lower()
    spans = []
    if any(x in low for x in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if any(x in low for x in CONTEXT_NAMES):
        taken = sorted((a, b) for a, _, b in spans)
        for m in CONTEXT.finditer(text):
            a, b = m.span(m.lastindex)
            if b - a >= 6 and not any(x < b and a < y for x, y in taken) and guesses(text[a:b], ranks) >= math.log10(MIN_GUESSES):
                spans.append((a, 3, b))
    return sorted(spans)


def _rows(ranks) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = find(text, ranks.value)
                names = [f"{KINDS[k]}:{a}:{b}" for a, k, b in found]
                base = ",".join(x for x, (_, k, _) in zip(names, found) if k < 3)
                count = [sum(k == i for _, k, _ in found) for i in range(3)]
                out.append((doc_id, *count, hashlib.sha256(base.encode()).hexdigest(), ",".join(names)))
            frame = pd.DataFrame(out, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])
            yield frame.astype({"doc_id": "Int64"})
    return run


def scan(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the number of spans per pattern, their checksum and all ``spans``.

    ``vocabulary`` is the tokenizer file whose words an attacker is taken to know, by default that in ``TOKENIZER_DIR``.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(ranked_words(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        _rows(ranks), "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document."""
    return scan(table(spark, folder, "documents"))
