"""Codebooks and whitening against plain computations on made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from cohortstar.llm import vector_codes, vectors, whitening

ODD = [(900, None, 1), (901, [], 1), (902, [None, 1.0, 1.0, 1.0], 1), (903, [float("nan")] * 4, 1), (904, [float("inf")] * 4, 1), (905, [1.0], 1)]


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int):
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    v = np.array([r[1] for r in rows], np.int64)
    books, codes, error = [], [], 0
    for part in np.split(v, parts, axis=1):
        book = part[:entries].copy()
        for _ in range(rounds + 1):
            apart = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            own, last = apart.argmin(axis=1), book.copy()
            for e in set(own.tolist()):
                book[e] = part[own == e].sum(axis=0) // (own == e).sum()
        books.append(last)
        codes.append(own)
        error = error + apart.min(axis=1)
    return np.array(books), {(*r[:1], *map(int, c), int(e)) for r, c, e in zip(rows, np.stack(codes, 1), error, strict=True)}


@pytest.mark.parametrize("spread", [3, 40, 10**6])
def test_codes_match_plain_rounds(spark, monkeypatch, spread):
    """Few distinct values give ties, empty entries and large groups of equal vectors."""
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(spread)
    rows = [(int(i) if i % 50 else None, v.tolist(), "x") for i, v in enumerate(rng.integers(-spread, spread, (600, 8)))]
    rows += [(1000 + i, rows[3][1], None) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, v array<long>, codes string").repartition(3)
    found, books = vector_codes.compress(df, "id", "v", parts=4, entries=20, rounds=3)
    want_books, want = plain_codes(rows, 4, 20, 3)
    assert (books == want_books).all()
    assert {(r.row.id, *r.codes, r.error) for r in found.collect()} == want


def test_compression_report(spark):
    rows = [(i, [i % 7 / 8, -i / 1024, 0.1, i / 3], None if i % 3 else i % 2) for i in range(30)]
    df = vectors.usable_vectors(spark.createDataFrame(rows + ODD, "vec_id long, embedding array<float>, label int"), "embedding")
    whole = df.select("vec_id", "label", vectors.whole("embedding", 1024).alias("v"))
    got = vector_codes.compression_report(whole, "vec_id", "v", "label").collect()
    v = [(i, np.floor(1024 * np.array(x, np.float32).astype(float)).astype(int).tolist()) for i, x, _ in rows]
    books, want = plain_codes(v, 4, 256, 4)
    assert {(r.vec_id, *bytes.fromhex(r.code), r.error) for r in got} == want
    label = {i: x for i, _, x in rows}
    for r in got:
        assert r.label_error == sum(s.error for s in got if label[s.vec_id] == label[r.vec_id])
        assert r.codebooks_sha256 == hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    assert vector_codes.compression_report(whole.limit(0), "vec_id", "v", "label").collect() == []


def test_eigenvectors_of_hard_matrices():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 20, 70):
        a, u = rng.normal(size=(n, n)), rng.normal(size=(n, 1))
        for m in (a @ a.T, np.eye(n), np.diag(rng.integers(0, 3, n)), u @ u.T, a @ a.T * 1e-200, np.zeros((n, n))):
            values, axes = whitening.leading_components(m, 8)
            size = np.abs(m).max() or 1
            assert np.allclose(values / size, np.linalg.eigvalsh(m / size)[::-1][:8], atol=1e-12)
            assert np.allclose(m / size @ axes.T, axes.T * (values / size), atol=1e-12)
            assert np.allclose(axes @ axes.T, np.eye(len(axes)), atol=1e-12)


def test_whitening_matches_a_plain_decomposition(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(400, 12)) * np.geomspace(1, 60, 12) * 50).astype(np.int64) + 100000
    x[100:200] = x[7]
    ids = [None, 3, 3, *range(10, 407)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x, strict=True)], "vec_id long, v array<long>").repartition(4)
    got = whitening.whitening_report(df, "vec_id", "v").collect()
    assert len(got) == 400 * 8
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    white = centred @ axes[:, :8] / np.sqrt(values[:8])
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    by_id = {(r.vec_id, r.component): r for r in got}
    for c in range(8):
        sign = np.sign(by_id[300, c + 1].whitened * white[ids.index(300), c])
        for i, k in enumerate(ids[3:], 3):
            r = by_id[k, c + 1]
            assert (r.n, r.deviation) == (n, deviation[i])
            assert abs(r.whitened * sign - white[i, c]) < 1e-9 and abs(r.explained - values[c] / values.sum()) < 1e-12
            assert r.identity_error < 1e-9


def test_whitening_without_spread_or_rows(spark):
    df = vectors.usable_vectors(spark.createDataFrame(ODD + [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], "id long, v array<double>, n int"), "v")
    assert sorted(r.id for r in df.collect()) == [1, 2]
    whole = df.select("id", vectors.whole("v", 1024).alias("v"))
    assert [(r.id, r.deviation, r.whitened) for r in whitening.whiten(whole, "id", "v").orderBy("id").collect()] == [(1, 0, []), (2, 0, [])]
    assert whitening.whitening_report(whole.limit(0), "id", "v").collect() == []
    far = spark.createDataFrame([(1, [0, 0]), (2, [2**40, 1])], "id long, v array<long>")
    assert {r.deviation for r in whitening.whiten(far, "id", "v").collect()} == {None}
