"""Find repeated passages: bytes inside a string of ``LENGTH`` bytes that also starts earlier in the corpus.

Texts are compared as UTF-8 bytes, documents in the order of ``doc_id``; matches
never cross documents. Suffixes are sorted across the cluster as in a merge sort:

1. Every string of ``LENGTH`` bytes is represented by the suffix that starts at
   the least hash of its ``GRAM``-byte strings. Equal strings choose the same
   place, so about one suffix in 35 is enough. The strings that share a suffix
   form one segment of text; segments equal to an earlier one are repeated as a
   whole, and segments whose first ``GRAM`` suffix bytes occur once repeat nothing.
2. What is left are the segments at the borders of passages. Each task sorts
   their suffixes and sends them as front-coded runs: of every suffix only what
   differs from the one before.
3. A loser tree merges the runs. It compares common-prefix lengths first and
   bytes only behind them, so no known prefix is read again. Neighbours with a
   common prefix of ``GRAM`` bytes form a group. These lengths tell which strings
   of a group agree from the suffix start on; only the bytes before it are
   compared. The first holder of a string in corpus order keeps it, all others lose it.

Null and empty texts have no bytes. Rows with one ``doc_id`` and text count as one
document; rows with one ``doc_id`` and different texts are told apart by a hash of
the text (``key``), which also orders them. A null ``doc_id`` comes last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm.common import written
from scanfold.llm.shingle_join import dealt
from scanfold.llm.text_hash import byte_columns, mix
from scanfold.sources.tables import table

LENGTH = 100
GRAM = 32
SPAN = LENGTH - GRAM + 1
BASE = 0x9E3779B97F4A7C15
LAST = 2**63 - 1
# What is known of a segment where segments are compared, and the types of these numbers.
SEGMENT = {"gram": np.uint64, "whole": np.uint64, "doc": np.int64, "key": np.int64, "start": np.uint32}
# What a sorted run holds of each suffix besides its bytes: those before it in its segment, and the segment's place.
ENTRY = ("lead", "doc", "key", "start")
_POWERS = [np.ones(1, np.uint64)] * 2


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``BASE`` modulo 2^64 and of its inverse; kept for the next call."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _POWERS[i] = np.multiply.accumulate(factors)
    return _POWERS[0][:n], _POWERS[1][:n]


def segments(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Of each segment: its text (``doc``), first and last string start, suffix start ``at``, and hashes of gram and text."""
    n = len(data)
    if n < LENGTH:
        return {k: np.zeros(0, np.int64) for k in ("doc", "first", "last", "at", "gram", "whole")}
    up, down = powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(np.arange(256, dtype=np.uint64) + np.uint64(77))[data] * up[:n], out=total[1:])
    gram = mix((total[GRAM:] - total[:-GRAM]) * down[:n - GRAM + 1])
    least = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)
    width = 1
    while 2 * width <= SPAN:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    starts = n - LENGTH + 1
    at = (np.minimum(least[:starts], least[SPAN - width:SPAN - width + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:starts]
    start = np.flatnonzero(np.arange(starts) + LENGTH <= bounds[1:][doc])
    new = np.concatenate([[True], at[start[1:]] != at[start[:-1]]])[:len(start)]
    first, last = start[new], start[np.concatenate([new[1:], [True]])[:len(start)]]
    whole = mix((total[last + LENGTH] - total[first]) * down[first] + (last - first).astype(np.uint64))
    return {"doc": doc[first], "first": first, "last": last, "at": at[first], "gram": gram[at[first]], "whole": whole}


def _described(parts: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("doc", "key"))
            done = 0
            found = []
            for data, bounds in byte_columns(batch.column("text")):
                s = segments(data, bounds)
                found.append((s["gram"], s["whole"], ids[done + s["doc"]], keys[done + s["doc"]],
                              (s["first"] - bounds[s["doc"]]).astype(np.uint32)))
                done += len(bounds) - 1
            columns = dict(zip(SEGMENT, (np.concatenate(x) for x in zip(*found))))
            if columns and len(columns["gram"]):
                yield dealt((columns["gram"] % np.uint64(parts)).astype(np.int64), parts, columns)
    return run


def _judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Segments equal to an earlier one (``again``) and first holders that share their gram with a different segment."""
    held: dict[str, list[bytes]] = {k: [] for k in SEGMENT}
    for batch in batches:
        for k, v in held.items():
            v += batch[k].tolist()
    gram, whole, doc, key, start = (np.frombuffer(b"".join(held.pop(k)), t) for k, t in SEGMENT.items())
    if not len(gram):
        return
    order = np.lexsort((start, key, doc, whole, gram))
    gram, whole, doc, key, start = (x[order] for x in (gram, whole, doc, key, start))
    new_gram = np.concatenate([[True], gram[1:] != gram[:-1]])
    new = new_gram | np.concatenate([[True], whole[1:] != whole[:-1]])
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    again = (doc != doc[head]) | (key != key[head]) | (start != start[head])
    group = np.cumsum(new_gram) - 1
    mixed = (np.bincount(group, weights=new)[group] > 1) & new
    keep = again | mixed
    yield pd.DataFrame({"doc": doc[keep], "key": key[keep], "start": start[keep].astype(np.int64), "again": again[keep]})


def front_coded(entries: list[tuple[bytes, bytes, int, int, int]]) -> dict[str, list]:
    """A sorted run: common-prefix lengths, the differing ends of the suffixes, what precedes each, and its place."""
    lengths, ends, before = [], [], b""
    for suffix, *_ in entries:
        n = next((i for i, (a, b) in enumerate(zip(before, suffix)) if a != b), min(len(before), len(suffix)))
        lengths.append(n)
        ends.append(suffix[n:])
        before = suffix
    return {"common": lengths, "ends": ends, **{k: [e[i] for e in entries] for i, k in enumerate(ENTRY, 1)}}


def merged(runs: list[dict]) -> Iterator[tuple[int, bytes, bytes, int, int, int]]:
    """All entries of front-coded runs in order, each with the length of its common prefix with the one before.

    The tree keeps at every inner node the loser of the match played there. All
    prefix lengths refer to the last winner: the longer one is the smaller
    suffix, and only equal lengths need bytes, from there on.
    """
    next_at = [0] * len(runs)
    heads: list[list | None] = [None] * len(runs)  # common prefix with the last winner, suffix

    def advance(r: int) -> None:
        i = next_at[r]
        if i == len(runs[r]["common"]):
            heads[r] = None
            return
        n = int(runs[r]["common"][i])
        heads[r] = [n, (heads[r][1][:n] if n else b"") + runs[r]["ends"][i]]
        next_at[r] = i + 1

    def match(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's prefix length then refers to the winner."""
        x, y = (heads[r] if r >= 0 else None for r in (a, b))
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if x[0] != y[0]:
            return (a, b) if x[0] > y[0] else (b, a)
        i, s, t = x[0], x[1], y[1]
        end = min(len(s), len(t))
        while i < end and s[i] == t[i]:
            i += 1
        a_first = len(s) <= len(t) if i == end else s[i] < t[i]
        (y if a_first else x)[0] = i
        return (a, b) if a_first else (b, a)

    size = 1 << (len(runs) - 1).bit_length()
    for r in range(len(runs)):
        advance(r)
    losers = [-1] * size
    winners = [-1] * size + [r if r < len(runs) else -1 for r in range(size)]
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = match(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while best >= 0 and heads[best] is not None:
        run, i = runs[best], next_at[best] - 1
        yield *heads[best], run["lead"][i], *(int(run[k][i]) for k in ENTRY[1:])
        node = (best + size) // 2
        advance(best)
        while node:
            best, losers[node] = match(best, losers[node])
            node //= 2


def _repeats(group: list[tuple[int, bytes, bytes, int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """String starts (``doc``, ``key``, ``start``) of the group whose string an earlier start also has.

    Equal strings have as many bytes before the suffix start, ``n`` here. The others
    agree as long as no common prefix in between is shorter than they are.
    """
    for n in range(SPAN if len(group) > 1 else 0):
        first: dict[tuple[int, bytes], tuple[int, int, int]] = {}
        strings, alike = [], 0
        for common, suffix, lead, doc, key, start in group:
            alike += common < LENGTH - n
            if n <= len(lead) and LENGTH - n <= len(suffix):
                at = len(lead) - n
                string, place = (alike, lead[at:]), (doc, key, start + at)
                strings.append((string, place))
                if first.setdefault(string, place) > place:
                    first[string] = place
        yield from (place for string, place in strings if first[string] < place)


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    by_part: dict[int, list[dict]] = {}
    for batch in batches:
        for row in batch.to_dict("records"):
            by_part.setdefault(row["part"], []).append(row)
    for runs in by_part.values():
        out, group = [], []
        for entry in merged(runs):
            if entry[0] < GRAM:
                out += _repeats(group)
                group = []
            group.append(entry)
        out += _repeats(group)
        if out:
            yield pd.DataFrame(out, columns=["doc", "key", "start"])


def _runs(parts: int) -> Callable:
    """Sorted front-coded runs, one per part, of the segments listed in ``open`` of each document."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            by_part: dict[int, list[tuple]] = {}
            for doc, key, text, wanted in zip(batch["doc"], batch["key"], batch["text"], batch["open"]):
                raw = text.encode()
                s = segments(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
                for i in np.flatnonzero(np.isin(s["first"], wanted)):
                    a, p, b = int(s["first"][i]), int(s["at"][i]), int(s["last"][i]) + LENGTH
                    by_part.setdefault(int(s["gram"][i]) % parts, []).append((raw[p:b], raw[a:p], doc, key, a))
            if by_part:
                yield pd.DataFrame([{"part": p, **front_coded(sorted(e))} for p, e in by_part.items()])
    return run


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text, again, single in zip(batch["doc_id"], batch["text"], batch["again"], batch["single"]):
            raw = np.frombuffer(text.encode(), np.uint8)
            edge = np.zeros(len(raw) + 1, np.int64)
            if again is not None and len(again):
                s = segments(raw, np.array([0, len(raw)]))
                hit = np.isin(s["first"], again)
                np.add.at(edge, s["first"][hit], 1)
                np.add.at(edge, s["last"][hit] + LENGTH, -1)
            if single is not None and len(single):
                np.add.at(edge, single, 1)
                np.add.at(edge, np.asarray(single) + LENGTH, -1)
            gone = np.cumsum(edge)[:-1] > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((doc_id, len(raw), int(gone.sum()), spans, hashlib.sha256(raw[~gone].tobytes()).hexdigest()))
        frame = pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
        yield frame.astype({"doc_id": "Int64"})


def removed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` for every row of ``docs``."""
    parts = min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 65_000)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
                       F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("long").alias("doc_id")).withColumn("key", F.xxhash64("text"))
    judged = written(docs.select("doc", "key", "text").mapInArrow(
        _described(parts), "part int, gram binary, whole binary, doc binary, key binary, start binary").repartition(parts, "part").mapInPandas(
        _judged, "doc long, key long, start long, again boolean"), "segments")
    lists = judged.groupBy("doc", "key").agg(F.collect_set(F.when(F.col("again"), F.col("start"))).alias("again"),
                                      F.collect_set(F.when(~F.col("again"), F.col("start"))).alias("open"))
    runs = docs.join(lists.where(F.size("open") > 0), ["doc", "key"]).select("doc", "key", "text", "open").mapInPandas(
        _runs(parts), "part int, common array<int>, ends array<binary>, lead array<binary>, doc array<long>, key array<long>, start array<long>")
    single = written(runs.repartition(parts, "part").mapInPandas(_compared, "doc long, key long, start long"), "repeats")
    return (docs.join(lists.select("doc", "key", "again"), ["doc", "key"], "left")
            .join(single.groupBy("doc", "key").agg(F.collect_set("start").alias("single")), ["doc", "key"], "left")
            .select("doc_id", "text", "again", "single")
            .mapInPandas(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the passages that occur earlier."""
    return removed(table(spark, folder, "documents"))
