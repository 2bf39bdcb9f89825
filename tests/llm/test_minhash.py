"""MinHash fingerprints, their order and groups, against plain versions on made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from cohortstar.llm import minhash


def plain_shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def similarity(a: str, b: str) -> float:
    a, b = plain_shingles(a), plain_shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def made_up(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijk", k=5)) for _ in range(words))


def varied(rng: random.Random, text: str, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = made_up(rng, 1)
    return " ".join(words)


def test_fingerprints_estimate_the_similarity():
    rng = random.Random(1)
    texts = [made_up(rng, 400)]
    texts += [varied(rng, texts[0], k) for k in (0, 2, 10, 30, 80)] + ["", " \n", "one two", "two one", "one  two\n"]
    prints = minhash.signatures([t.encode() for t in texts])
    for a in range(len(texts)):
        for b in range(len(texts)):
            assert abs(minhash.likeness(prints[a], prints[b]) - similarity(texts[a], texts[b])) < 0.15
    assert (prints[0] == prints[1]).all() and (prints[6] == prints[7]).all() and (prints[8] == prints[10]).all()


def plain_groups(rows: list[tuple[int, str]], least: float) -> dict[int, int]:
    group = {k: k for k, _ in rows}
    for k, a in rows:
        for m, b in rows:
            if k < m and group[k] != group[m] and similarity(a, b) >= least:
                low, high = sorted((group[k], group[m]))
                group = {x: low if g == high else g for x, g in group.items()}
    return group


@pytest.mark.parametrize("cell", [2000, 3])
def test_groups_match_all_pairs(spark, monkeypatch, cell):
    """Chains of growing edits: many links miss the smallest member of their band."""
    monkeypatch.setattr(minhash, "GROUP_ROWS", cell)
    monkeypatch.setattr(minhash, "PARTNERS", 2)
    rng = random.Random(3)
    rows = [(1000 + i, t) for i, t in enumerate(["", "", " ", None, "a b", "a b", "a b c"])]
    for start in range(6):
        text = made_up(rng, 120)
        for i in range(12):
            rows.append((start * 100 + (7 * i) % 12, text))
            text = varied(rng, text, rng.choice([0, 1, 2, 3]))
    rng.shuffle(rows)
    df = spark.createDataFrame([(k, t, "x", "y") for k, t in rows], "doc_id long, text string, band string, root string")
    found = minhash.near_duplicates(df).select("row.*", "component").collect()
    assert {r.doc_id: r.component for r in found} == plain_groups([(k, t or "") for k, t in rows], 0.8)
    assert found[0].asDict().keys() == {"doc_id", "text", "band", "root", "component"}


@pytest.mark.parametrize("ids", [range(40), [i * i * 10**14 for i in range(40)], [7] * 20 + [None] * 10 + list(range(10))])
def test_every_document_is_compared_with_the_next(spark, ids):
    rng = random.Random(5)
    rows = [(k, rng.choice([None, "", "é", "ab", made_up(rng, rng.randint(1, 60)) + "😀"])) for k in ids]
    rng.shuffle(rows)
    got = minhash.fingerprint_report(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    order = sorted(((k, t or "") for k, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))
    want = []
    for i, (k, text) in enumerate(order):
        after, quarter = order[(i + 1) % len(order)][1], len(text) // 4
        edited = (text[:len(text) - quarter] + after[:quarter]).encode()
        prints = minhash.signatures([text.encode(), edited, after.encode()])
        want.append((k, len(text), hashlib.sha256(edited).hexdigest(), minhash.likeness(prints[0], prints[1]), minhash.likeness(prints[0], prints[2])))
    by = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256, r.near_edited, r.near_next) for r in got), key=by) == sorted(want, key=by)
    assert len({r.fingerprint for r in got}) == len({np.asarray(minhash.signatures([t.encode()])).tobytes() for _, t in order})


def test_no_and_single_documents(spark):
    df = spark.createDataFrame([(5, "a b c d e f g h")], "doc_id long, text string")
    assert minhash.fingerprint_report(df.limit(0)).collect() == []
    assert minhash.near_duplicates(df.limit(0)).collect() == []
    row = minhash.fingerprint_report(df).first()
    assert (row.doc_id, row.component_id, row.near_next) == (5, 5, 1.0)
