"""Name matching against plain edit distances, on made-up names."""

from __future__ import annotations

import random

import pytest

from cohortstar.plans.names import closest_names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def mistyped(rng: random.Random, name: str, times: int) -> str:
    for _ in range(times):
        at = rng.randrange(len(name) + 1)
        name = rng.choice([name[:at] + name[at + 1:], name[:at] + rng.choice("abé") + name[at:], name[:at] + "é" + name[at + 1:]])
    return name


@pytest.mark.parametrize("most", [1, 2])
def test_matches_are_the_closest_known_names(spark, most):
    rng = random.Random(most)
    known = {"".join(rng.choices("abé ", k=rng.choice([0, 1, 2, 3, 5, 8, 30]))) for _ in range(120)}
    typed = {mistyped(rng, name, rng.randint(0, 3)) for name in known for _ in range(3)} | {"", "b" * 300}
    got = {r.t: (r.match, r.distance) for r in closest_names(
        spark.createDataFrame([(t,) for t in [*typed, *typed, None]], "t string"),
        spark.createDataFrame([(k,) for k in [*known, None]], "k string"), "t", "k", most).collect()}
    assert got.keys() == typed
    for t in typed:
        found = sorted((edits(t, k), k) for k in known)
        least = found[0][0]
        names = [k for d, k in found if d == least]
        assert got[t] == ((names[0] if len(names) == 1 else None, least) if least <= most else (None, None))


def test_most_typing_errors_are_undone(spark):
    """Precision and recall on made-up full names with up to two errors each."""
    rng = random.Random(4)
    first, last = (["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(4, 8))) for _ in range(40)] for _ in range(2))
    known = sorted({f"{rng.choice(first)} {rng.choice(last)}" for _ in range(400)})
    meant = [(mistyped(rng, name, rng.randint(0, 2)), name) for name in known]
    got = {r.t: r.match for r in closest_names(spark.createDataFrame(meant, "t string, m string"),
                                               spark.createDataFrame([(k,) for k in known], "k string"), "t", "k").collect()}
    matched = [(got[t], m) for t, m in meant if got[t]]
    assert sum(a == b for a, b in matched) >= 0.99 * len(matched)
    assert sum(a == b for a, b in matched) >= 0.95 * len(meant)
