"""Near duplicates by SimHash fingerprints and the generalised pigeonhole principle.

Two fingerprints within ``distance`` bits, split into m parts, are within T_i bits
in some part i whenever the T_i sum up to ``distance - m + 1``. Bits that vary
together share a part, which leaves the other parts selective, and a dynamic
program hands out the T_i where the fewest probes and candidates are expected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstar.llm.components import components
from cohortstar.llm.repeats import as_bytes
from cohortstar.llm.sequences import U, chunks, shingle_bounds, xxh64
from cohortstar.llm.storage import stored

BITS = 64
GROUP_LIMIT = 20_000


def simhash(texts: list[bytes], shingle: int) -> np.ndarray:
    """Majority bits of the XXH64 values of each text's word shingles; zero without words."""
    out = np.zeros(len(texts), U)
    for a, b in chunks(texts):
        data, start, length, at = shingle_bounds([t.lower() for t in texts[a:b]], shingle)
        full = np.flatnonzero(np.diff(at))
        if len(full):
            bits = np.unpackbits(xxh64(data, start, length).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones = np.add.reduceat(bits, at[full], axis=0, dtype=np.int64)
            major = 2 * ones > np.diff(at)[full, None]
            out[a + full] = np.packbits(major, axis=1, bitorder="little").view(U).ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fp`` for every document; A-Z count as a-z, null text as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = simhash(as_bytes(batch.column("text")), shingle)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fp.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fp long")


def _bit_products(prints: DataFrame) -> np.ndarray:
    """How often two bits are both set, over all fingerprints: 64 x 64 sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            fp = batch.column("fp").to_numpy(zero_copy_only=False)
            bits = np.unpackbits(fp.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS)), pa.array(total.ravel())], ["cell", "n"])

    rows = prints.select("fp").mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BITS * BITS)
    for r in rows:
        out[r.cell] = r.n
    return out.reshape(BITS, BITS)


def correlated_parts(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the bits into equal parts, each grown around a bit from those that vary with it most."""
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tie = np.abs((together / n - np.outer(share, share)) / np.outer(spread, spread))
    free, out = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        part = [max(sorted(free), key=lambda b: tie[b, sorted(free)].sum())]
        free.discard(part[0])
        while len(part) < size:
            part.append(max(sorted(free), key=lambda b: tie[b, part].sum()))
            free.discard(part[-1])
        out.append(sorted(part))
    return out


def within(shares: np.ndarray, most: int) -> np.ndarray:
    """Chance that two fingerprints differ in at most 0..``most`` of the bits, taken as independent."""
    chance = np.zeros(most + 1)
    chance[0] = 1
    for p in shares:
        differ = 2 * p * (1 - p)
        chance[1:] = chance[1:] * (1 - differ) + chance[:-1] * differ
        chance[0] *= 1 - differ
    return np.cumsum(chance)


def thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Cheapest thresholds of at least -1 that sum to ``total``; costs[i][t + 1] is the price of t in part i."""
    best = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, len(row) - 1):
                option = (cost + row[t + 1], [*chosen, t])
                if used + t not in step or option < step[used + t]:
                    step[used + t] = option
        best = step
    return best[total]


def _radius(threshold: int) -> int:
    """Both sides of a pair are varied, so each needs half of the threshold."""
    return -(-threshold // 2)


def probe_plan(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits and the radius to probe in each, at the least expected cost.

    Equal part values are counted over all fingerprints; wider thresholds are
    estimated from that count and from each bit's share of ones.
    """
    n = prints.count()
    if n < 2:
        return []
    together = _bit_products(prints)
    share = np.diag(together) / n
    options = {m: correlated_parts(together, n, m) for m in range(2, distance + 2)}
    flat = [(m, i, part) for m, parts in options.items() for i, part in enumerate(parts)]
    keys = F.array(*(F.struct(F.lit(m * BITS + i).alias("part"), F.col("fp").bitwiseAND(F.lit(_mask(part))).alias("value"))
                     for m, i, part in flat))
    same = {r.part: float(r.pairs) for r in
            prints.select(F.explode(keys).alias("k")).groupBy("k").count().groupBy("k.part")
            .agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1)).alias("pairs")).collect()}
    best = None
    for m, parts in options.items():
        costs = []
        for i, part in enumerate(parts):
            near = within(share[part], distance + 1)
            row = [0.0]
            for t in range(distance - m + 2 + m):
                r = _radius(min(t, distance))
                pairs = max(same[m * BITS + i], n * n * near[0]) * near[min(2 * r, distance + 1)] / max(near[0], 1e-30)
                row.append(n * sum(math.comb(len(part), k) for k in range(r + 1)) + min(pairs, float(n) * n))
            costs.append(row)
        cost, chosen = thresholds(costs, distance - m + 1)
        if best is None or cost < best[0]:
            best = cost, [(part, _radius(t)) for part, t in zip(parts, chosen, strict=True) if t >= 0]
    return best[1]


def _mask(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _probes(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """``part, value, fp``: the value of each part, varied in up to its radius of bits."""
    masks = np.array([_mask(part) for part, _ in plan], np.int64)
    flips = [np.array([_mask(c) for r in range(radius + 1) for c in combinations(part, r)], np.int64)
             for part, radius in plan]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column("fp").to_numpy(zero_copy_only=False)
            for i, flip in enumerate(flips):
                for k in range(0, len(fp), 4096):
                    own = fp[k:k + 4096]
                    value = ((own & masks[i])[:, None] ^ flip).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(value), i, np.int32)), pa.array(value), pa.array(np.repeat(own, len(flip)))],
                        ["part", "value", "fp"])

    return prints.select("fp").mapInArrow(run, "part int, value long, fp long")


def _spread_large(probes: DataFrame) -> DataFrame:
    """Deal groups of more than GROUP_LIMIT probes out to cells, such that any two members share a cell."""
    large = stored(probes.groupBy("part", "value").count().where(F.col("count") > GROUP_LIMIT).select(
        "part", "value", F.ceil(F.col("count") / GROUP_LIMIT).cast("int").alias("blocks")), "large")
    if large.isEmpty():
        return probes.withColumn("cell", F.lit(0))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    return (probes.join(large, ["part", "value"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .select("part", "value", "fp", F.explode(cells).alias("cell")))


def bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(U))


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links between prints within ``distance`` bits, just enough to keep connected ones connected.

    A search from print to print: those it reaches leave the set still to be
    compared, so a dense group costs about one pass.
    """
    rest, links = np.unique(prints), []
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = bits_apart(rest, one) <= distance
            if near.any():
                reached = rest[near].tolist()
                links += [(int(one), x) for x in reached]
                queue += reached
                rest = rest[~near]
    return links


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Verified links ``a, b`` between distinct fingerprints, sparse but keeping every component whole."""
    plan = probe_plan(prints, distance)
    if not plan:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    keys = ["part", "value", "cell"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by key; a group may go on in the next batch."""
        held = np.zeros((0, 4), np.int64)
        for batch in (*batches, None):
            if batch is not None:
                new = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (*keys, "fp")], 1)
                held = np.concatenate([held, new])
            if not len(held):
                continue
            edge = np.flatnonzero((held[1:, :3] != held[:-1, :3]).any(axis=1)) + 1
            if batch is None:
                edge = np.append(edge, len(held))
            if not len(edge):
                continue
            begin = np.append(0, edge[:-1])
            found = []
            pairs = begin[edge - begin == 2]
            near = pairs[bits_apart(held[pairs, 3], held[pairs + 1, 3]) <= distance]
            found += zip(held[near, 3].tolist(), held[near + 1, 3].tolist(), strict=True)
            for a, b in zip(begin[edge - begin > 2].tolist(), edge[edge - begin > 2].tolist(), strict=True):
                found += spanning_links(held[a:b, 3], distance)
            held = held[edge[-1]:]
            if found:
                a, b = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    probes = _spread_large(_probes(prints, plan))
    return (probes.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fp, component_id``: the smallest doc_id reachable over fingerprints within ``distance`` bits.

    Every document gets a row. Null, empty and blank texts have fingerprint
    zero, which is linked like any other. Equal fingerprints are probed once,
    so a large group of copies costs one row. Rows with a repeated ``doc_id`` are
    judged one by one; a null ``doc_id`` names no group unless no other is in it.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    roots = components(links(distinct, distance))
    rooted = stored(distinct.join(roots.withColumnRenamed("id", "fp"), "fp", "left")
                    .select("fp", "first", F.coalesce("root", "fp").alias("root")), "rooted")
    smallest = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "smallest")
    labels = stored(rooted.join(smallest, "root").select("fp", "component_id"), "labels")
    return prints.join(labels, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_report(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """`near_duplicates` with the fingerprint as 16 hexadecimal digits."""
    return near_duplicates(docs, shingle, distance).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
