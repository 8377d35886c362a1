"""Bucketed order helpers against a direct computation on small made-up groups
whose rows cross many bucket borders."""

from __future__ import annotations

import random

import pytest

from scanfold.operators.ordered import neighbours, ordered_index


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for key in ("a", "b", "c"):
        orders = rnd.sample(range(1, 400), rnd.randint(0, 60))
        for o in orders:
            rows.append((key, o, rnd.choice([None, None, None, o * 10])))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("span", [1, 7, 1000])
def test_neighbours_and_positions(spark, seed, span):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got_n = {(r.k, r.o): (r.prev, r.next) for r in
             neighbours(df, ["k"], "o", "v", "prev", "next", span=span).collect()}
    got_i = {(r.k, r.o): r.pos for r in ordered_index(df, ["k"], "o", "pos", span=span).collect()}
    for key in {k for k, _, _ in rows}:
        group = sorted((o, v) for k, o, v in rows if k == key)
        for i, (o, _) in enumerate(group):
            before = [v for _, v in group[:i] if v is not None]
            after = [v for _, v in group[i + 1:] if v is not None]
            assert got_n[(key, o)] == (before[-1] if before else None, after[0] if after else None)
            assert got_i[(key, o)] == i + 1
