"""Near-duplicate documents: an exact Jaccard join over sets of five-word shingles.

Two documents are linked when their sets share at least three quarters of their
union. Documents with equal sets are one set from the start. Each set is indexed
under its rarest shingles only, as many as any partner must share one of
(prefix filter), with its size and the shingle's place in it.

Relations between sets save work at two levels:

* Index lists are sorted by size and read only up to the block of sets that can
  still qualify; entries whose places lie too far apart are skipped.
* In a long list, most sets resemble each other. Each is compared with its
  neighbour and with the list's leader and, once linked, takes over the
  leader's answers, that is its component. Lists that still hold several
  components are then led by their most central set.
* Sets of a long list that are in different components afterwards can share only
  shingles that occur in several components. Counting the others bounds each
  set's overlap with any set of another component, and of two sets that reach
  three quarters at least one holds no more than a seventh of its own. Only
  such sets are looked up in the list.

Nothing is dropped: every pair that shares an index entry is either compared,
excluded by an exact bound, or already in one component.

Null and empty texts have no shingles and are linked with nothing, as are rows
with a null ``doc_id``. Repeated rows fall into one component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm.common import written
from scanfold.llm.components import components
from scanfold.llm.text_hash import mix, shingle_sets
from scanfold.operators.joins import small_side
from scanfold.sources.tables import table

# Lists up to this length are compared pair by pair.
SHORT_LIST = 24
# Shingles in more sets than this are indexed last; at most the FREQUENT most common ones are looked up
# (2 MB), which decides only the order of the index, never the result.
COMMON = 32
FREQUENT = 250_000
# Sets are dealt to the parts of the index once they hold this many shingles, which bounds a task's memory.
BUNDLE = 400_000


def set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.md5(shingles.tobytes()).digest()[:8], "little", signed=True)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(s), set_id(s) if len(s) else None) for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array([n for n, _ in found], pa.int64()),
                                          pa.array([i for _, i in found], pa.int64())], ["doc_id", "key", "n_shingles", "set"])


def bundles(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """``rows``, which end with a set's shingles, in lists of about ``BUNDLE`` shingles."""
    held, n = [], 0
    for row in rows:
        held.append(row)
        n += len(row[-1])
        if n >= BUNDLE:
            yield held
            held, n = [], 0
    if held:
        yield held


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for sets in bundles((set_id(s), s) for batch in batches for s in shingle_sets(batch.column("text"))):
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in sets], pa.int64()),
                                          pa.array([s.view(np.int64) for _, s in sets], pa.list_(pa.int64()))], ["set", "shingles"])


def dealt(part: np.ndarray, parts: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per part that occurs, each column packed as bytes."""
    order = np.argsort(part.astype(np.uint16), kind="stable")
    cuts = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])
    used = np.flatnonzero(np.diff(cuts))
    packed = {k: v[order] for k, v in columns.items()}
    return pa.RecordBatch.from_pydict({"part": pa.array(used, pa.int32()), **{
        k: pa.array([v[cuts[p]:cuts[p + 1]].tobytes() for p in used], pa.binary()) for k, v in packed.items()}})


def _new_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    seen: set[int] = set()
    for batch in batches:
        for s in shingle_sets(batch.column("text")):
            if len(s) and (i := set_id(s)) not in seen:
                seen.add(i)
                yield i, s


def _cells(shingles: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that counts a shingle, and its 32 upper bits, by which it is counted there."""
    return (shingles % np.uint64(parts)).astype(np.int64), (shingles >> np.uint64(32)).astype(np.uint32)


def _occurrences(parts: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in bundles(_new_sets(batches)):
            part, cell = _cells(np.concatenate([s for _, s in sets]), parts)
            yield dealt(part, parts, {"cells": cell})
    return run


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: dict[int, list[bytes]] = {}
    for batch in batches:
        for part, cells in zip(batch["part"], batch["cells"]):
            held.setdefault(part, []).append(cells)
    for part, cells in held.items():
        cell, n = np.unique(np.frombuffer(b"".join(cells), np.uint32), return_counts=True)
        often = n > COMMON
        yield pd.DataFrame({"cell": (np.int64(part) << 32) | cell[often].astype(np.int64), "n": n[often]})


def _postings(parts: int, frequent) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = frequent.value
        for sets in bundles(_new_sets(batches)):
            size = np.array([len(s) for _, s in sets])
            shingles = np.concatenate([s for _, s in sets])
            part, cell = _cells(shingles, parts)
            key = (part << 32) | cell.astype(np.int64)
            at = np.minimum(np.searchsorted(often, key), max(len(often) - 1, 0))
            late = often[at] == key if len(often) else np.zeros(len(key), bool)
            owner = np.repeat(np.arange(len(sets)), size)
            order = np.argsort(owner * 2 + late, kind="stable")
            place = np.arange(len(key)) - np.repeat(np.cumsum(size) - size, size)
            keep = place < prefix(size)[owner]
            chosen = order[keep]
            yield dealt(part[chosen], parts, {
                "shingle": shingles[chosen], "set": np.array([i for i, _ in sets])[owner[keep]],
                "size": size[owner[keep]].astype(np.uint32), "place": place[keep].astype(np.uint32)})
    return run


def prefix(size):
    """How many of a set's shingles are indexed: a partner that has none of them shares too few."""
    return size - (3 * size + 3) // 4 + 1


def _grouped(a: np.ndarray, b: np.ndarray, na: np.ndarray, nb: np.ndarray, c: np.ndarray) -> pd.DataFrame:
    order = np.lexsort((b, a))
    a, b, na, nb, c = (x[order] for x in (a, b, na, nb, c))
    first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[:len(a)])
    return pd.DataFrame({"a": a[first], "b": b[first], "na": na[first].astype(np.int64), "nb": nb[first].astype(np.int64),
                         "c": np.add.reduceat(c, first) if len(c) else c})


def _list_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of sets from the index lists of one partition, and the members of its long lists, whose ``nb`` is the shingle's place in the set."""
    held = [[], [], [], []]
    for batch in batches:
        for part, name in zip(held, ("shingle", "set", "size", "place")):
            part += batch[name].tolist()
    t, s, n, p = (np.frombuffer(b"".join(x), kind) for x, kind in zip(held, (np.uint64, np.int64, np.uint32, np.uint32)))
    order = np.lexsort((s, n, t))
    t, s, n, p = t[order], s[order], n[order].astype(np.int64), p[order].astype(np.int64)
    if len(t):
        new = np.concatenate([[True], (t[1:] != t[:-1]) | (s[1:] != s[:-1])])
        t, s, n, p = t[new], s[new], n[new], p[new]
    starts = np.flatnonzero(np.concatenate([[True], t[1:] != t[:-1]])[:len(t)])
    length = np.diff(np.append(starts, len(t)))
    each = np.repeat(length, length)
    found = []

    def pair(i: np.ndarray, j: np.ndarray) -> None:
        need = (3 * (n[i] + n[j]) + 6) // 7
        near = np.minimum(p[i], p[j]) + np.minimum(n[i] - p[i], n[j] - p[j]) >= need
        i, j = i[near], j[near]
        swap = s[i] > s[j]
        i, j = np.where(swap, j, i), np.where(swap, i, j)
        found.append((s[i], s[j], n[i], n[j], np.ones(len(i), np.int64)))

    i = np.flatnonzero((each > 1) & (each <= SHORT_LIST))
    for k in range(1, SHORT_LIST):
        i = i[i + k < len(t)]
        i = i[(t[i + k] == t[i]) & (3 * n[i + k] <= 4 * n[i])]  # sizes rise, so all later sets are skipped too
        if not len(i):
            break
        pair(i, i + k)
    many = np.flatnonzero(each > SHORT_LIST)
    if len(many):
        i = many[:-1][t[many[:-1]] == t[many[1:]]]
        pair(i, i + 1)
        rank = mix(s.view(np.uint64))
        for a, m in zip(starts[length > SHORT_LIST], length[length > SHORT_LIST]):
            leader = a + int(np.argmin(rank[a:a + m]))
            rest = np.delete(np.arange(a, a + m), leader - a)
            pair(np.full(len(rest), leader), rest)
        yield pd.DataFrame({"a": s[many], "na": n[many], "nb": p[many], "shingle": t[many].view(np.int64)}).reindex(
            columns=["a", "b", "na", "nb", "c", "shingle"]).astype({"b": "Int64", "nb": "Int64", "c": "Int64"})
    if found:
        yield _grouped(*(np.concatenate(x) for x in zip(*found))).assign(shingle=pd.array([pd.NA], "Int64")[0])


def _linked(docs: DataFrame, described: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``, ``na``, ``nb``) whose sets really share three quarters of their union."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    one = described.join(wanted, "set").groupBy("set").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    texts = docs.join(small_side(written(one, "compared-documents")), "doc_id", "left_semi")
    sets = texts.mapInArrow(_elements, "set long, shingles array<long>").dropDuplicates(["set"])
    x, y = (sets.select(F.col("set").alias(k), F.col("shingles").alias(f"s{k}")) for k in "ab")
    return (pairs.join(x, "a").join(y, "b").where(7 * F.size(F.array_intersect("sa", "sb")) >= 3 * (F.col("na") + F.col("nb")))
            .select("a", "b"))


def _with_owner(parts: int) -> Callable:
    def owned(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
        owners = zip(batch.column("set").to_pylist(), batch.column("root").to_pylist(), shingle_sets(batch.column("text")))
        return ((i, root, s) for i, root, s in owners if len(s) and set_id(s) == i)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in bundles(row for batch in batches for row in owned(batch)):
            size = [len(s) for _, _, s in sets]
            part, cell = _cells(np.concatenate([s for _, _, s in sets]), parts)
            yield dealt(part, parts, {"cells": cell, **{k: np.repeat(np.array([row[j] for row in sets], np.int64), size)
                                                        for j, k in enumerate(("sets", "roots"))}})
    return run


def _own(parts: int) -> Callable:
    """How many shingles of each set no other component has, for the shingles of each part, dealt by set."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[tuple[bytes, bytes, bytes]]] = {}
        for batch in batches:
            for part, *columns in batch[["part", "cells", "sets", "roots"]].itertuples(index=False):
                held.setdefault(part, []).append(tuple(columns))
        for columns in held.values():
            cell, owner, root = (np.frombuffer(b"".join(x), kind) for x, kind in zip(zip(*columns), (np.uint32, np.int64, np.int64)))
            order = np.lexsort((owner, root, cell))
            cell, owner, root = cell[order], owner[order], root[order]
            starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
            length = np.diff(np.append(starts, len(cell)))
            alone = np.repeat(root[starts] == root[starts + length - 1], length)
            alone[1:] &= (cell[1:] != cell[:-1]) | (owner[1:] != owner[:-1])  # repeated rows count once
            found, n = np.unique(owner[alone], return_counts=True)
            yield dealt(found % parts, parts, {"sets": found, "own": n.astype(np.uint32)}).to_pandas()
    return run


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The counts of every set over all parts."""
    sets, own = [], []
    for batch in batches:
        sets += batch["sets"].tolist()
        own += batch["own"].tolist()
    found, at = np.unique(np.frombuffer(b"".join(sets), np.int64), return_inverse=True)
    yield pd.DataFrame({"set": found, "own": np.bincount(at, np.frombuffer(b"".join(own), np.uint32), len(found)).astype(np.int64)})


def _own_shingles(docs: DataFrame, described: DataFrame, members: DataFrame, parts: int) -> DataFrame:
    """``set`` and ``own``: its shingles that occur in no other component of ``members``."""
    one = (described.join(members.select("set", "root").distinct(), "set").groupBy("set", "root")
           .agg(F.min("doc_id").alias("doc_id")))
    return (docs.join(small_side(written(one, "open-sets")), "doc_id").select("set", "root", "text")
            .mapInArrow(_with_owner(parts), "part int, cells binary, sets binary, roots binary").repartition(parts, "part")
            .mapInPandas(_own(parts), "part int, sets binary, own binary").repartition(parts, "part")
            .mapInPandas(_summed, "set long, own long"))


def set_components(docs: DataFrame, described: DataFrame) -> DataFrame:
    """``node`` (set) and ``root`` for every set that is linked with another one."""
    spark = docs.sparkSession
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 65_000)
    cells = docs.mapInArrow(_occurrences(parts), "part int, cells binary").repartition(parts, "part").mapInPandas(
        _counted, "cell long, n long")
    often = np.array(sorted(r.cell for r in cells.orderBy(F.desc("n"), "cell").limit(FREQUENT).collect()), np.int64)
    frequent = spark.sparkContext.broadcast(often)
    rows = written(docs.mapInArrow(_postings(parts, frequent), "part int, shingle binary, set binary, size binary, place binary")
                   .repartition(parts, "part").mapInPandas(_list_pairs, "a long, b long, na long, nb long, c long, shingle long"),
                   "set-pairs")
    long_lists = rows.where("b IS NULL").select("shingle", F.col("a").alias("set"), F.col("na").alias("size"), F.col("nb").alias("place"))
    in_long = long_lists.groupBy("set").agg(F.count("*").alias("k"))
    pairs = (rows.where("b IS NOT NULL").groupBy("a", "b", "na", "nb").agg(F.sum("c").alias("c"))
             .join(in_long.select(F.col("set").alias("a"), F.col("k").alias("ka")), "a", "left")
             .join(in_long.select(F.col("set").alias("b"), F.col("k").alias("kb")), "b", "left"))
    # Shared shingles are either shared index entries or lie behind the index entries of one of the two.
    shared = F.col("c") + F.coalesce(F.least(F.coalesce("ka", F.lit(0)), F.coalesce("kb", F.lit(0))), F.lit(0))
    behind = F.greatest(*(F.col(n) - prefix_column(n) for n in ("na", "nb")))
    pairs = written(pairs.where(7 * (shared + behind) >= 3 * (F.col("na") + F.col("nb"))).select("a", "b", "na", "nb"), "set-candidates")
    links = written(_linked(docs, described, pairs), "set-links")
    found = components(links)

    members = _open_members(docs, described, long_lists, found, parts)
    if members is None:
        return found
    # the set of a list that shares most of its shingles with others stands in their middle, near to most of them
    middle = F.max_by(F.struct(*MEMBER), F.struct(F.col("common") / F.col("size"), "set"))
    middle = members.groupBy("shingle").agg(middle.alias("m")).select("shingle", *(F.col(f"m.{c}").alias(c + "b") for c in MEMBER))
    tried = written(_candidates(_side(members, "a").join(middle, "shingle").where(f"roota <> rootb AND {REACHES}"), pairs), "set-candidates")
    links = written(links.unionByName(_linked(docs, described, tried)), "set-links")
    found = components(links)
    members = _open_members(docs, described, long_lists, found, parts)
    if members is None:
        return found
    both = (_side(members.where("6 * size <= 7 * common"), "a").join(_side(members, "b"), "shingle")
            .where(f"roota <> rootb AND {REACHES} AND {EARLY} AND (seta < setb OR 6 * sizeb > 7 * commonb)"))
    rest = written(_candidates(both, pairs.unionByName(tried)), "set-candidates")
    more = written(_linked(docs, described, rest), "set-links")
    return found if more.isEmpty() else components(links.unionByName(more))


MEMBER = ("set", "size", "place", "root", "common")
# Two sets of different components share no more than the lesser of their shingles that several components have.
REACHES = "3 * (sizea + sizeb) <= 7 * least(commona, commonb)"
# Shingles have one order in all sets. Two sets that share enough also share one so early in both that enough can follow it.
EARLY = "placea + (3 * (sizea + sizeb) + 6) div 7 <= sizea AND placeb + (3 * (sizea + sizeb) + 6) div 7 <= sizeb"


def _side(members: DataFrame, name: str) -> DataFrame:
    return members.select("shingle", *(F.col(c).alias(c + name) for c in MEMBER))


def _candidates(both: DataFrame, compared: DataFrame) -> DataFrame:
    """The pairs of ``both`` in the order of their ids, each once and without those compared before."""
    return (both.select(F.least("seta", "setb").alias("a"), F.greatest("seta", "setb").alias("b"),
                        F.when(F.expr("seta < setb"), F.col("sizea")).otherwise(F.col("sizeb")).alias("na"),
                        F.when(F.expr("seta < setb"), F.col("sizeb")).otherwise(F.col("sizea")).alias("nb"))
            .distinct().join(compared, ["a", "b"], "left_anti"))


def _open_members(docs: DataFrame, described: DataFrame, long_lists: DataFrame, found: DataFrame, parts: int) -> DataFrame | None:
    """The sets of long lists that hold several components, with how many of their shingles several components have."""
    root = found.select(F.col("node").alias("set"), "root")
    members = long_lists.join(root, "set", "left").withColumn("root", F.coalesce("root", "set"))
    open_lists = members.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    members = written(members.join(open_lists.select("shingle"), "shingle", "left_semi"), "open-lists")
    if members.isEmpty():
        return None
    common = (F.col("size") - F.coalesce("own", F.lit(0))).alias("common")
    return written(members.join(_own_shingles(docs, described, members, parts), "set", "left").select("shingle", "set", "size", "place", "root", common), "open-members")


def prefix_column(name: str):
    return F.expr(f"{name} - (3 * {name} + 3) div 4 + 1")


def _classed(docs: DataFrame) -> DataFrame:
    """The columns of :func:`classes`, and by which rows are told apart: a hash of the text (``key``), and whether it is the first of its class."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = written(docs.withColumn("key", F.xxhash64("text")).mapInArrow(_describe, "doc_id long, key long, n_shingles long, set long"), "shingle-sets")
    roots = set_components(docs, described).select(F.col("node").alias("set"), "root")
    firsts = described.where("set IS NOT NULL AND doc_id IS NOT NULL").groupBy("set").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    rooted = firsts.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    by_set = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("kept")), "root").select("set", "kept")
    first = F.col("set").isNull() | F.struct("doc_id", "key").eqNullSafe(F.col("kept"))
    return described.join(by_set, "set", "left").select(
        "doc_id", "key", "n_shingles", F.coalesce("kept.doc_id", "doc_id").alias("component_id"), first.alias("first"))


def classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (least ``doc_id`` reachable by links) for every row of ``docs``."""
    return _classed(docs).select("doc_id", "n_shingles", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return classes(table(spark, folder, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of every near-duplicate class, the one with the least ``doc_id``; rows without words and with a null ``doc_id`` all stay.

    Rows that share a ``doc_id`` are told apart by their texts.
    """
    keep = _classed(docs).where("first").select(F.col("doc_id").alias("id"), "key").distinct()
    rows = docs.where("doc_id IS NOT NULL").select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
    kept = rows.join(keep, ["id", "key"], "left_semi").dropDuplicates(["id", "key"])
    return kept.select("row.*").unionByName(docs.where("doc_id IS NULL"))
