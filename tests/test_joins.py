"""A side is broadcast only behind a proven row bound."""

from __future__ import annotations

import contextlib
import io

from scanfold.operators.joins import small_side


def test_broadcast_only_within_bound(spark):
    three = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    assert small_side(three, max_rows=2) is three
    assert small_side(three, max_rows=3) is not three
    assert small_side(three, bound_rows=10, max_rows=5) is three
    joined = spark.range(10).withColumnRenamed("id", "k").join(small_side(three, max_rows=3), "k")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        joined.explain()
    assert "BroadcastHashJoin" in plan.getvalue()
