"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weights of their letters' 1- to 3-grams. Document frequencies
count every training document; the regression itself is fitted on a bounded sample
per language, by follow-the-regularised-leader steps with an elastic-net penalty,
and a temperature fitted on rows left out of the steps calibrates its scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cohortstar.llm.sequences import U, chunks, layout, mix

BUCKETS = 1 << 16
SIZES = (1, 2, 3)
# Characters handled at once; each needs about a hundred bytes for a moment.
SLICE = 1 << 18
UNKNOWN = "und"
# Shares of a text's n-grams are far below one; this brings the weights to a size that few steps can learn.
SCALE = 30.0


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of lower-case letters, the text each belongs to, and which texts have a letter.

    Anything but letters parts words; n-grams cross one gap but no text's end.
    """
    codes = [np.frombuffer(t.lower().encode("utf-32-le", "replace"), "<u4") for t in texts]
    gap = np.zeros(1, np.uint32)
    joined = np.concatenate([x for c in codes for x in (gap, c, gap)] or [gap])
    sizes = np.array([len(c) + 2 for c in codes])
    text = np.repeat(np.arange(len(texts)), sizes)
    solid = _letters()[joined]
    keep = solid.copy()
    keep[1:] |= solid[:-1]
    keep[layout(sizes)[:-1]] = True
    joined = np.where(solid, joined, 0)[keep].astype(U)
    text = text[keep]
    out, owner = [], []
    for size in SIZES:
        key = np.full(max(len(joined) - size + 1, 0), size, U)
        for k in range(size):
            key = key * U(0x110001) + joined[k:len(joined) - size + 1 + k]
        same = text[:len(key)] == text[size - 1:]
        if size == 1:
            same &= joined != 0
        out.append((mix(key[same]) >> U(48)).astype(np.int64) % BUCKETS)
        owner.append(text[:len(key)][same])
    return np.concatenate(out), np.concatenate(owner), np.bincount(text[joined > 0], minlength=len(texts)) > 0


def sliced(texts: list[str | None]) -> Iterator[tuple[int, int, list[str]]]:
    whole = [t or "" for t in texts]
    for a, b in chunks(whole, SLICE):
        yield a, b, whole[a:b]


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents, and how many hold each n-gram bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for _, _, texts in sliced(batch.column("text").to_pylist()):
                bucket, owner, _ = grams(texts)
                for i in range(0, len(texts), 256):
                    part = (owner >= i) & (owner < i + 256)
                    seen = np.zeros((min(256, len(texts) - i), BUCKETS), bool)
                    seen[owner[part] - i, bucket[part]] = True
                    total += seen.sum(0)
                n += len(texts)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], n))], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS, np.int64)
    known = rows.bucket >= 0
    out[rows.bucket[known]] = rows.n[known]
    return int(rows.n[~known].sum()), out


@dataclass
class Model:
    """Languages, weights of the n-gram buckets (times their inverse document frequency), biases, temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and calibrated probability per text; `UNKNOWN` and 0 without a letter."""
        names, scores = [], []
        for _, _, part in sliced(texts):
            bucket, owner, known = grams(part)
            if not self.languages or not known.any():
                names += [UNKNOWN] * len(part)
                scores.append(np.zeros(len(part)))
                continue
            order = np.argsort(owner, kind="stable")
            counts = np.bincount(owner, minlength=len(part))
            full = np.flatnonzero(counts)
            sums = np.zeros((len(part), len(self.languages)))
            sums[full] = np.add.reduceat(self.weights[bucket[order]], layout(counts)[full], axis=0, dtype=np.float64)
            chance = softmax((sums / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature)
            best = chance.argmax(1)
            names += [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
            scores.append(np.where(known, chance.max(1), 0.0))
        return names, np.concatenate(scores) if scores else np.zeros(0)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def follow_the_leader(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, epochs: int = 3, alpha: float = 0.5,
                      beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4, seed: int = 7) -> np.ndarray:
    """Weights (buckets + bias, classes) after proximal steps over (class, buckets, values) rows."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - l1, 0) * -np.sign(z[at])
        return pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            label, at, value = rows[k]
            w = weights(at)
            error = softmax(value @ w)
            error[label] -= 1
            g = value[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(slice(None))


def fit(docs: DataFrame, per_language: int = 800) -> Model:
    """Learn from ``text, lang``; rows with a null in either teach nothing.

    About ``per_language`` different texts of each language, picked by a hash, are used
    for the regression, a fifth of them for the temperature only. Copies count as one,
    and a language with few texts is shown them more often, so that each language learns as long.
    """
    digest = F.xxhash64("text").alias("digest")
    known = docs.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in known.select("lang", digest).distinct().groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    n, spread = document_frequencies(known)
    rarity = SCALE * (np.log((n + 1) / (spread + 1)) + 1)
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))))
    pick = F.pmod("digest", F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20)
    picked = known.select("text", "lang", digest).where(pick).groupBy("lang", "digest").agg(F.min("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for a, b, texts in sliced(batch.column("text").to_pylist()):
                bucket, owner, _ = grams(texts)
                pairs, counts = np.unique(owner * BUCKETS + bucket, return_counts=True)
                at = np.searchsorted(pairs, np.arange(len(texts) + 1) * BUCKETS)
                lists = [pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(x.astype(np.int32)))
                         for x in (pairs % BUCKETS, counts)]
                yield pa.RecordBatch.from_arrays([pa.array(langs[a:b]), *lists], ["lang", "buckets", "counts"])

    sample = picked.select("text", "lang").mapInArrow(run, "lang string, buckets array<int>, counts array<int>").toArrow()
    rows = []
    for lang, at, counts in zip(*(sample.column(c) for c in ("lang", "buckets", "counts")), strict=True):
        at, counts = at.values.to_numpy(), counts.values.to_numpy()
        if len(at):
            rows.append((languages.index(lang.as_py()), np.append(at, BUCKETS), np.append(counts / counts.sum() * rarity[at], 1.0)))
    rows.sort(key=lambda r: (r[0], len(r[1]), r[1].tolist()))
    own = [[r for r in rows if r[0] == label] for label in range(len(languages))]
    held = [r for group in own for r in group[4::5]]
    most = max(map(len, own))
    taught = [r for group in own for i, r in enumerate(group) if i % 5 != 4 for _ in range(most // len(group))]
    w = follow_the_leader(taught, len(languages))
    margins = [(label, value @ w[at]) for label, at, value in held or rows]
    grid = np.geomspace(0.02, 10, 60)
    loss = [sum(-np.log(max(softmax(m / t)[label], 1e-12)) for label, m in margins) for t in grid]
    return Model(languages, (w[:-1] * rarity[:, None]).astype(np.float32), w[-1], float(grid[int(np.argmin(loss))]))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; existing columns of these names are replaced."""
    rest = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return rest.mapInArrow(run, StructType([*rest.schema.fields, *added]))
