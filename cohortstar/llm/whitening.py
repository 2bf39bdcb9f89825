"""Whitening of vectors by their leading principal components.

The covariance is summed up where the rows lie; only its dimension x dimension
entries reach Spark's driver. There a Householder reduction makes it tridiagonal,
bisection with Sturm counts finds the leading eigenvalues, and inverse iteration
their vectors. The projection goes back to the rows as a small constant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstar.llm.storage import stored
from cohortstar.llm.vectors import matrix

ITERATIONS = 5
CLUSTER = 1e-3
EPS = float(np.finfo(float).eps)


def sums(vectors: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """Number of rows and the sum of each dimension, exact for whole numbers."""
    rows = vectors.select(F.posexplode(column)).groupBy("pos").agg(
        F.count(F.lit(1)).alias("n"), F.sum("col").alias("total")).orderBy("pos").collect()
    return (rows[0].n if rows else 0), np.array([r.total for r in rows])


def covariance(vectors: DataFrame, column: str, n: int, total: np.ndarray) -> np.ndarray:
    """Covariance with divisor n; rows are centred before they are multiplied."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(total), len(total)))
        for batch in batches:
            centred = (n * matrix(batch.column(0)) - total) / n
            products += centred.T @ centred
        cells = pa.array(np.arange(products.size)), pa.array(products.ravel())
        yield pa.RecordBatch.from_arrays([*cells], ["cell", "product"])

    out = np.zeros(len(total) ** 2)
    for r in vectors.select(column).mapInArrow(run, "cell long, product double").groupBy("cell").agg(
            F.sum("product").alias("product")).collect():
        out[r.cell] = r.product / n
    out = out.reshape(len(total), -1)
    return (out + out.T) / 2


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the unit vector of each reflection."""
    a, n = symmetric.astype(float), len(symmetric)
    mirrors = np.zeros((max(n - 2, 0), n))
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if not np.any(v[1:]):
            continue
        a[k + 1, k] = -np.copysign(length, v[0])
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        rest = a[k + 1:, k + 1:]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        mirrors[k, k + 1:] = v
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues of the tridiagonal matrix lie below each x."""
    least = np.finfo(float).tiny / EPS
    q = diagonal[0] - x
    below = (q < 0).astype(int)
    for d, e in zip(diagonal[1:], off, strict=True):
        q = d - x - e * e / np.where(np.abs(q) < least, -least, q)
        below += q < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues in falling order, by bisection down to neighbouring doubles."""
    n = len(diagonal)
    around = np.zeros(n)
    around[:-1] += np.abs(off)
    around[1:] += np.abs(off)
    spread = 2 * EPS * n * np.abs(diagonal).max() + np.finfo(float).tiny
    low, high = (np.full(k, x) for x in ((diagonal - around).min() - spread, (diagonal + around).max() + spread))
    place = n - 1 - np.arange(k)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= EPS * spread)):
            return middle
        above = count_below(diagonal, off, middle) <= place
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) y = right with row exchanges; a vanishing pivot counts as a rounding error."""
    n = len(diagonal)
    small = EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny / EPS)
    rows, y = np.zeros((n, 3)), right.astype(float)
    here = np.array([diagonal[0] - shift, off[0] if n > 1 else 0, 0])
    for i in range(n - 1):
        below = np.array([off[i], diagonal[i + 1] - shift, off[i + 1] if i + 2 < n else 0])
        if abs(below[0]) > abs(here[0]):
            here, below = below, here
            y[i], y[i + 1] = y[i + 1], y[i]
        if abs(here[0]) < small:
            here[0] = small
        share = below[0] / here[0]
        rows[i] = here
        y[i + 1] -= share * y[i]
        here = np.array([below[1] - share * here[1], below[2] - share * here[2], 0])
    rows[-1] = here if abs(here[0]) >= small else [small, 0, 0]
    for i in range(n - 1, -1, -1):
        y[i] = (y[i] - rows[i, 1:1 + n - 1 - i] @ y[i + 1:i + 3]) / rows[i, 0]
        if abs(y[i]) > 1e200:
            y /= abs(y[i])
    return y


def leading_components(symmetric: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix and their unit vectors, as rows.

    Vectors of eigenvalues closer than CLUSTER of the largest entry are kept at
    right angles to each other during the iteration.
    """
    scale = np.abs(symmetric).max(initial=0)
    k = min(k, len(symmetric))
    if not scale:
        return np.zeros(k), np.eye(len(symmetric))[:k]
    diagonal, off, mirrors = tridiagonal(symmetric / scale)
    values = leading_eigenvalues(diagonal, off, k)
    vectors = np.zeros((k, len(diagonal)))
    random, first, shift = np.random.default_rng(0), 0, np.inf
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER:
            first = i
        # Equal eigenvalues get shifts a few roundings apart, so that their systems differ.
        shift = min(value, shift - 10 * EPS)
        y = random.uniform(-1, 1, len(diagonal))
        for _ in range(ITERATIONS):
            y = solve_shifted(diagonal, off, shift, y / np.linalg.norm(y))
            y /= np.linalg.norm(y)
            for _ in range(2):
                y -= vectors[first:i].T @ (vectors[first:i] @ y)
        vectors[i] = y / np.linalg.norm(y)
    for mirror in mirrors[::-1]:
        vectors -= 2 * np.outer(vectors @ mirror, mirror)
    return values * scale, vectors


def squared_deviation(vectors: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """Exact sum of (n * x - total)**2 per row; null where it exceeds a 64-bit integer."""
    apart = n * vectors - total
    if int(np.abs(apart).max(initial=0)) ** 2 * len(total) >= 2**63:
        apart = apart.astype(object)
    return [int(x) if x < 2**63 else None for x in (apart * apart).sum(axis=1)]


def whiten(vectors: DataFrame, id_col: str, vector_col: str, components: int = 8) -> DataFrame:
    """Coordinates of whole-number vectors on their leading components, each scaled to variance one.

    Returns ``<id_col>, n, deviation, whitened, explained, identity_error``: the number of
    rows, n**2 times the squared distance from the mean (null beyond 64 bits), the
    coordinates, each component's share of the variance, and how far the covariance
    of all coordinates is from the identity. Vectors have one length; rows with equal or
    null ids count one by one. Components without variance are left out, and so
    every row of a table of equal vectors has no coordinates. No rows give no rows.
    """
    schema = f"id {vectors.schema[id_col].dataType.simpleString()}, deviation long, whitened array<double>"
    picked = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    n, total = sums(picked, "v")
    spread = covariance(picked, "v", n, total) if n else np.zeros((0, 0))
    values, axes = leading_components(spread, components)
    varied = values > len(total) * EPS * np.trace(spread)
    values, axes = values[varied], axes[varied]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = matrix(batch.column("v"))
                on_axes = ((n * v - total) / n) @ (axes / np.sqrt(values)[:, None]).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(squared_deviation(v, n, total), pa.int64()), pa.array(list(on_axes), pa.list_(pa.float64()))],
                    ["id", "deviation", "whitened"])

    projected = stored(picked.mapInArrow(run, schema), "whitened")
    error = 0.0
    if len(values):
        after = covariance(projected, "whitened", *sums(projected, "whitened"))
        error = float(np.abs(after - np.eye(len(values))).max())
    share = F.array(*(F.lit(float(x)) for x in values / np.trace(spread))) if len(values) else F.array().cast("array<double>")
    return projected.select(F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                            share.alias("explained"), F.lit(error).alias("identity_error"))


def whitening_report(vectors: DataFrame, id_col: str, vector_col: str, components: int = 8) -> DataFrame:
    """`whiten` with one row per vector and component, numbered from 1."""
    pair = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "pair")
    return whiten(vectors, id_col, vector_col, components).select(id_col, "n", "deviation", "identity_error", pair).select(
        id_col, (F.col("place") + 1).alias("component"), "n", "deviation", "pair.whitened", "pair.explained", "identity_error")
