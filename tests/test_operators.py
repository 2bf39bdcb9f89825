"""Generic operators against brute-force versions on small rows the tests build."""

from __future__ import annotations

import random

from cohortstar.operators.joins import lookup
from cohortstar.operators.keys import assign_surrogate_key, distinct_first_seen, union_distinct_values
from cohortstar.plans import graph as g


def test_surrogate_keys_are_gap_free_for_any_partitioning(spark):
    rng = random.Random(7)
    rows = [(pos, rng.randint(0, 3)) for pos in rng.sample(range(1, 5000), 800)]
    df = spark.createDataFrame(rows, "pos bigint, tie int")
    expected = {pos: i + 1 for i, (pos, _) in enumerate(sorted(rows))}
    for parts in (1, 3, 7):
        keyed = assign_surrogate_key(df.repartition(parts), "k", ["pos"])
        got = {r.pos: r.k for r in keyed.collect()}
        assert got == expected


def test_surrogate_keys_follow_all_order_columns(spark):
    rows = [(role, pos) for role in (0, 1, 2) for pos in (5, 1, 9, 300)]
    df = spark.createDataFrame(rows, "role int, pos bigint")
    keyed = assign_surrogate_key(df, "k", ["role", "pos"])
    got = [(r.role, r.pos) for r in keyed.orderBy("k").collect()]
    assert got == sorted(rows)


def test_distinct_first_seen_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, None, None), (4, None, None), (5, "a", "x")],
                               "_row bigint, u string, v string")
    got = sorted(((r.u, r.v, r._first) for r in distinct_first_seen(df, ["u", "v"]).collect()), key=str)
    assert got == sorted([("a", None, 1), (None, None, 3), ("a", "x", 5)], key=str)


def test_union_distinct_values_keeps_first_role_and_row(spark):
    df = spark.createDataFrame([(1, "b", "a"), (2, "a", None), (3, None, "c")], "_row bigint, x string, y string")
    got = sorted(tuple(r) for r in union_distinct_values(df, ["x", "y"]).collect())
    assert got == [("a", 0, 2), ("b", 0, 1), ("c", 1, 3)]


def _lookup_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_lookup_is_the_same_broadcast_or_shuffled(spark):
    """Hot and null keys, and a session setting that rules broadcasts out."""
    rng = random.Random(3)
    keys = ["hot"] * 300 + [None] * 120 + [f"k{rng.randint(0, 30)}" for _ in range(200)]
    left = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id bigint, key string")
    right = spark.createDataFrame([("hot", 1), ("hot", 2), (None, 3), ("k1", 4), ("k2", 5), ("zz", 6)],
                                  "key string, val int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for how in ("left", "inner", "left_semi", "left_anti"):
        take = [] if how in ("left_semi", "left_anti") else ["val"]
        joined = lookup(left, right, ["key"], take, how=how, null_safe=True)
        wide = _lookup_rows(joined)
        try:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
            assert _lookup_rows(lookup(left, right, ["key"], take, how=how, null_safe=True)) == wide, how
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    inner = lookup(left, right, ["key"], ["val"], how="inner", null_safe=True)
    assert inner.count() == 300 * 2 + 120 + sum(k in ("k1", "k2") for k in keys)


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(("Student", s)), find(("Session", d))
        if a != b:
            parent[a] = b
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    out = {}
    for members in groups.values():
        label = min(v[1] for v in members if v[0] == "Student")
        for v in members:
            out[v] = label
    return out


def test_components_match_union_find(spark):
    rng = random.Random(11)
    # A long chain plus random clusters: labels must travel many hops.
    edges = {(i, 1000 + i) for i in range(40)} | {(i + 1, 1000 + i) for i in range(40)}
    edges |= {(rng.randint(100, 300), rng.randint(2000, 2100)) for _ in range(300)}
    df = spark.createDataFrame(sorted(edges), "src bigint, dst bigint")
    got = {(r.label, r.id): r.component_id for r in g.attendance_components(df).collect()}
    assert got == _brute_components(edges)
