"""SimHash near duplicates against direct computation and all-pairs search."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from cohortstar.llm import simhash_dedup
from cohortstar.llm.components import components


def direct(text: str | None, size: int = 4) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    grams = [b" ".join(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: dict[int, int], distance: int) -> dict[int, int]:
    label = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    label[a], changed = label[b], True
    return label


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies, exact copies, odd blanks, one very long word, nulls and empties."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdXYé", k=rng.randint(1, 12))) for _ in range(300)]
    rows = [None, "", " \n", "one", "One  two", "a b c d", "é " * 3, "w" * 5000 + " x y z q", "\x1fa\x0bb\x85c d e"]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(30, 150))
        rows.append(" ".join(base))
        for _ in range(5):
            edit = list(base)
            edit[rng.randrange(len(edit))] = rng.choice(words)
            rows.append("\t".join(edit))
    return dict(enumerate(rows))


def test_report_matches_all_pairs(spark, texts):
    docs = spark.createDataFrame([(t, k, 1) for k, t in texts.items()], "text string, doc_id long, fp int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicate_report(docs).collect()}
    prints = {k: direct(t) for k, t in texts.items()}
    label = smallest_reachable(prints, 4)
    assert got == {k: (f"{p:016x}", label[k]) for k, p in prints.items()}


@pytest.mark.parametrize("limit", [20_000, 6])
def test_links_keep_components_whole(spark, monkeypatch, limit):
    """Random and clustered fingerprints; the small limit forces groups into several cells."""
    monkeypatch.setattr(simhash_dedup, "GROUP_LIMIT", limit)
    rng = random.Random(9)
    prints = set()
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(25):
            x = base
            for b in rng.sample(range(64), rng.randint(0, 5)):
                x ^= 1 << b
            prints.add(x)
    prints = sorted(np.array(sorted(prints), np.uint64).view(np.int64).tolist())
    df = spark.createDataFrame([(p,) for p in prints], "fp long")
    roots = {r.id: r.root for r in components(simhash_dedup.links(df, 4)).collect()}
    label = {p: p for p in prints}
    for _ in prints:
        before = dict(label)
        for a in prints:
            for b in prints:
                if label[b] < label[a] and ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                    label[a] = label[b]
        if before == label:
            break
    assert {p: roots.get(p, p) for p in prints} == label


def test_thresholds_reach_the_total_at_least_cost():
    cost, chosen = simhash_dedup.thresholds([[0, 5, 9], [0, 1, 2], [0, 4, 9]], 0)
    assert sum(chosen) == 0 and cost == min(
        a + b + c for i, a in enumerate([0, 5, 9]) for j, b in enumerate([0, 1, 2]) for k, c in enumerate([0, 4, 9])
        if i + j + k == 3)


def test_empty_table(spark):
    assert simhash_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
