"""Medians by distributed selection against plain ones, large and small groups side by side."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest

from cohortstar.operators import selection


@pytest.mark.parametrize("spread", [1, 50, 10**7, 2**60])
def test_medians_match_plain_ones(spark, monkeypatch, spread):
    monkeypatch.setattr(selection, "RANGES", 16)
    rng = random.Random(spread)
    rows = [(k, None if k == "none" else "x", rng.randint(-spread, spread)) for k, n in
            (("a", 401), ("b", 400), (None, 300), ("none", 60), ("c", 7), ("d", 2)) for _ in range(n)]
    rows += [("b", "x", 3)] * 250 + [("e", "x", None), ("a", "x", None)]
    groups = defaultdict(list)
    for a, b, v in rows:
        if v is not None:
            groups[a, b].append(v)
    df = spark.createDataFrame(rows, "a string, b string, v bigint").repartition(5)
    got = {(r.a, r.b): r.middle for r in selection.group_medians(df, ["a", "b"], "v", "middle", large=50).collect()}
    assert got == pytest.approx({k: statistics.median(v) for k, v in groups.items()}, rel=1e-15)


def test_no_rows(spark):
    df = spark.createDataFrame([("a", None)], "a string, v bigint")
    assert selection.group_medians(df, ["a"], "v", "m", large=0).collect() == []
