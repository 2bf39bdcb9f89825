"""Repeat removal against brute-force counts of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from cohortstar.llm.substring_dedup import repeated_words_report
from cohortstar.llm.suffix_dedup import repeated_bytes_report


def brute(items, length, join):
    """Per document: units, covered units, covered runs, digest of the rest."""
    seen = Counter(tuple(x[i:i + length]) for x in items.values() for i in range(len(x) - length + 1))
    out = {}
    for key, x in items.items():
        gone = [False] * len(x)
        for i in range(len(x) - length + 1):
            if seen[tuple(x[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        rest = join([u for u, g in zip(x, gone, strict=True) if not g])
        out[key] = (len(x), sum(gone), runs, hashlib.sha256(rest).hexdigest())
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: shared passages with edits, self-repeats, runs of one letter, odd spaces, empties."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(60)]
    passages = [" ".join(rng.choices(words, k=70)) for _ in range(5)]
    rows = [None, "", "   \t\n", "short", "a" * 900, "ab" * 300, "a" * 420, passages[0], passages[0]]
    for _ in range(70):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(3)]
        p = rng.choice(passages)
        cut = rng.randint(0, len(p) // 2)
        parts.insert(rng.randint(0, 2), p[cut:cut + rng.randint(100, 420)])
        if rng.random() < 0.3:
            at = rng.randint(0, len(p) - 1)
            parts.append(p[:at] + "X" + p[at + 1:])
        rows.append(rng.choice([" ", "\n", "  "]).join(parts))
    return dict(enumerate(rows))


@pytest.mark.parametrize("length", [40, 100, 400])
def test_bytes_match_brute_force(spark, texts, length):
    docs = spark.createDataFrame([(t, k, "x") for k, t in texts.items()], "text string, doc_id long, covered string")
    got = {r.doc_id: tuple(r)[1:] for r in repeated_bytes_report(docs, length).collect()}
    want = brute({k: list((t or "").encode()) for k, t in texts.items()}, length, bytes)
    assert got == want


@pytest.mark.parametrize("length", [5, 35])
def test_words_match_brute_force(spark, texts, length):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in repeated_words_report(docs, length).collect()}
    want = brute({k: (t or "").encode().split() for k, t in texts.items()}, length, b" ".join)
    assert got == {k: (n, m, h) for k, (n, m, _, h) in want.items()}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_bytes_report(docs).count() == 0 and repeated_words_report(docs).count() == 0
