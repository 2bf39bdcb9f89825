"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

The codebooks are fitted by Lloyd's rounds over metric trees. Every block of rows
keeps one anchors hierarchy per part: a few far-apart points gather what is nearest
to them, each of these anchors is split further, and the anchors are merged up to a
root. A ball of the tree stores the sum and number of its points. Going down a
tree, a ball inherits the entries its parent could not rule out; once a single
one is left, the ball counts for it as a whole and its points are never looked at.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstar.llm.storage import stored
from cohortstar.llm.vectors import matrix

BLOCK_ROWS = 2048
LEAF_POINTS = 24
LARGEST_SQUARE = 2**51
ROUNDING = 1e-9


def anchors(points: np.ndarray, count: int) -> np.ndarray:
    """Owner of each point among up to ``count`` anchors, each new one the point farthest from its owner."""
    owner, centres = np.zeros(len(points), int), [0]
    away = np.linalg.norm(points - points[0], axis=1)
    while len(centres) < count:
        far = int(away.argmax())
        if not away[far]:
            break
        gap = np.linalg.norm(points[centres] - points[far], axis=1)
        # A point nearer to its anchor than half the way to the new one cannot change hands.
        open_ones = np.flatnonzero(2 * away >= gap[owner])
        there = np.linalg.norm(points[open_ones] - points[far], axis=1)
        won = there < away[open_ones]
        away[open_ones[won]] = there[won]
        owner[open_ones[won]] = len(centres)
        centres.append(far)
    return owner


def merged(points: np.ndarray, balls: list[tuple]) -> tuple:
    """Join balls in pairs, the pair with the smallest common ball first, until one is left."""
    rows = [points[members(b)] for b in balls]
    size = np.array([len(r) for r in rows], float)
    centre = np.array([r.mean(axis=0) for r in rows])
    radius = np.array([np.linalg.norm(r - c, axis=1).max() for r, c in zip(rows, centre, strict=True)])

    def common(i: int) -> np.ndarray:
        gap = np.linalg.norm(centre - centre[i], axis=1)
        both = np.maximum(np.maximum(radius, radius[i]), (radius + radius[i] + gap) / 2)
        return np.where(size > 0, both, np.inf)

    cost = np.array([common(i) for i in range(len(balls))])
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(balls) - 1):
        a, b = np.unravel_index(cost.argmin(), cost.shape)
        balls[a], radius[a] = (balls[a], balls[b]), cost[a, b]
        centre[a] = (size[a] * centre[a] + size[b] * centre[b]) / (size[a] + size[b])
        size[a], size[b] = size[a] + size[b], 0
        cost[b], cost[:, b] = np.inf, np.inf
        cost[a] = common(a)
        cost[a, a] = np.inf
        cost[:, a] = cost[a]
    return balls[int(size.argmax())]


def members(ball: tuple | np.ndarray) -> np.ndarray:
    """Places of all points in a ball, left to right."""
    open_balls, out = [ball], []
    while open_balls:
        one = open_balls.pop()
        if isinstance(one, tuple):
            open_balls += one[::-1]
        else:
            out.append(one)
    return np.concatenate(out)


def hierarchy(points: np.ndarray, places: np.ndarray) -> tuple | np.ndarray:
    """Middle-out tree over ``points[places]``: a pair of balls, or the places in a leaf."""
    if len(places) <= LEAF_POINTS:
        return places
    owner = anchors(points[places], max(2, int(len(places) ** 0.5)))
    if not owner.any():
        return places
    return merged(points, [hierarchy(points, places[owner == a]) for a in range(owner.max() + 1) if (owner == a).any()])


def tree(points: np.ndarray) -> dict[str, np.ndarray]:
    """The balls of ``points`` as arrays: the root first, the points in tree order."""
    root = hierarchy(points.astype(float), np.arange(len(points)))
    order = members(root)
    ranked = points[order]
    sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(ranked, axis=0)])
    balls, spans, children = [(root, 0)], [], []
    for ball, first in balls:
        if isinstance(ball, tuple):
            children.append((len(balls), len(balls) + 1))
            cut = first + len(members(ball[0]))
            balls += [(ball[0], first), (ball[1], cut)]
        else:
            children.append((0, 0))
        spans.append((first, first + len(members(ball))))
    span = np.array(spans)
    total = sums[span[:, 1]] - sums[span[:, 0]]
    centre = total / np.diff(span)
    radius = np.array([np.linalg.norm(ranked[a:b] - c, axis=1).max() for (a, b), c in zip(spans, centre, strict=True)])
    return {"order": order, "points": ranked, "span": span, "total": total, "centre": centre, "radius": radius,
            "children": np.array(children)}


def nearness(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each entry, less the point's own square; exact for whole numbers."""
    top = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = float if top * top * entries.shape[1] < LARGEST_SQUARE else object
    points, entries = points.astype(kind), entries.astype(kind)
    return (entries * entries).sum(axis=1) - 2 * (points @ entries.T)


def assigned(balls: dict[str, np.ndarray], entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of each point in tree order, ties to the lower index; sum and number of points per entry."""
    own = np.zeros(len(balls["points"]), int)
    total, number = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    exact = entries.astype(float)
    square = (exact * exact).sum(axis=1)
    apart = np.sqrt(np.maximum(square[:, None] + square - 2 * exact @ exact.T, 0))
    # An entry equal to an earlier one is never chosen.
    first = np.unique(entries, axis=0, return_index=True)[1]
    here, able = np.zeros(1, int), np.zeros((1, len(entries)), bool)
    able[0, first] = True
    rest, rest_able = [], []
    while len(here):
        centre = balls["centre"][here]
        size = (centre * centre).sum(axis=1)[:, None] + square
        near = size - 2 * centre @ exact.T
        best = np.where(able, near, np.inf).argmin(axis=1)
        lead = near - near[np.arange(len(here)), best][:, None]
        # Beyond this lead every point of the ball is nearer to the best entry.
        able &= lead <= 2 * balls["radius"][here][:, None] * (apart[best] + ROUNDING * np.sqrt(size)) + ROUNDING * size
        able[np.arange(len(here)), best] = True
        owned = able.sum(axis=1) == 1
        np.add.at(total, best[owned], balls["total"][here[owned]])
        np.add.at(number, best[owned], np.diff(balls["span"][here[owned]])[:, 0])
        for ball, entry in zip(here[owned], best[owned], strict=True):
            own[slice(*balls["span"][ball])] = entry
        leaf = ~owned & (balls["children"][here, 0] == 0)
        rest += here[leaf].tolist()
        rest_able.append(able[leaf])
        split = ~owned & ~leaf
        here, able = balls["children"][here[split]].ravel(), np.repeat(able[split], 2, axis=0)
    if rest:
        spans = balls["span"][rest]
        points = np.concatenate([np.arange(a, b) for a, b in spans])
        able = np.repeat(np.concatenate(rest_able), np.diff(spans)[:, 0], axis=0)
        chosen = np.where(able, nearness(balls["points"][points], entries), np.inf).argmin(axis=1)
        own[points] = chosen
        np.add.at(total, chosen, balls["points"][points])
        np.add.at(number, chosen, 1)
    return own, total, number


def _packed(trees: list[dict[str, np.ndarray]]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **{f"{part} {name}": array for part, balls in enumerate(trees) for name, array in balls.items()})
    return out.getvalue()


def _unpacked(data: bytes, parts: int) -> list[dict[str, np.ndarray]]:
    with np.load(io.BytesIO(data)) as arrays:
        return [{name.split(" ")[1]: arrays[name] for name in arrays.files if name.startswith(f"{part} ")} for part in range(parts)]


def _planted(parts: int) -> Callable:
    """Turn rows into blocks: the other columns of the rows and one tree per part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                trees = [tree(np.ascontiguousarray(p)) for p in np.split(matrix(block.column("v")), parts, axis=1)]
                row = pa.concat_arrays([block.column("row")])
                rows = pa.ListArray.from_arrays(pa.array([0, len(row)], pa.int32()), row)
                yield pa.RecordBatch.from_arrays([rows, pa.array([_packed(trees)], pa.binary())], ["rows", "trees"])

    return run


def _improved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry becomes the mean of the parts nearest to it, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for data in batch.column(0).to_pylist():
                for part, balls in enumerate(_unpacked(data, parts)):
                    _, total, number = assigned(balls, codebooks[part])
                    cells[part, :, :width] += total
                    cells[part, :, width] += number
        used = np.flatnonzero(cells.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells.ravel()[used])], ["cell", "total"])

    cells = np.zeros(parts * entries * (width + 1), np.int64)
    for r in blocks.select("trees").mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        cells[r.cell] = r.total
    cells = cells.reshape(parts, entries, width + 1)
    number = cells[:, :, width:]
    return np.where(number > 0, cells[:, :, :width] // np.maximum(number, 1), codebooks)


def compress(vectors: DataFrame, id_col: str, vector_col: str, parts: int = 4, entries: int = 256,
             rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """``row, codes, error`` for every vector, and the codebooks as parts x entries x width.

    Vectors hold whole numbers and have one length, a multiple of ``parts``. ``row``
    has the other columns; ``error`` is the squared distance between the vector and
    its entries, null beyond 64 bits. The codebooks start as the vectors of the
    smallest ids (null ids last, equal ids by vector), fewer if there are
    fewer. Rows with equal or null ids are coded one by one; no rows give no rows.
    """
    others = F.struct(*(F.col(c) for c in vectors.columns if c != vector_col)).alias("row")
    picked = vectors.select(others, F.col(vector_col).alias("v"))
    first = [r.v for r in picked.orderBy(F.col("row")[id_col].asc_nulls_last(), "v").limit(entries).select("v").collect()]
    width = len(first[0]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    codebooks = np.array(first, np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    kind = picked.schema["row"].dataType.simpleString()
    blocks = stored(picked.mapInArrow(_planted(parts), f"rows array<{kind}>, trees binary"), "trees")
    for _ in range(rounds if first else 0):
        codebooks = _improved(blocks, codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, data in enumerate(batch.column("trees").to_pylist()):
                codes, error = [], 0
                for part, balls in enumerate(_unpacked(data, parts)):
                    own, places = np.zeros(len(balls["order"]), np.int32), balls["order"]
                    own[places] = assigned(balls, codebooks[part])[0]
                    apart = np.zeros(balls["points"].shape, np.int64)
                    apart[places] = balls["points"]
                    apart -= codebooks[part][own]
                    if int(np.abs(apart).max()) ** 2 * width >= 2**63:
                        apart = apart.astype(object)
                    codes.append(own)
                    error = error + (apart * apart).sum(axis=1)
                rows = batch.column("rows").slice(k, 1).flatten()
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array(list(np.stack(codes, axis=1)), pa.list_(pa.int32())),
                     pa.array([int(x) if x < 2**63 else None for x in error], pa.int64())], ["row", "codes", "error"])

    return blocks.mapInArrow(run, f"row {kind}, codes array<int>, error long"), codebooks


def compression_report(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``<id_col>, code, error, label_error, codebooks_sha256`` with two hexadecimal digits per part.

    ``label_error`` sums the errors of all rows of a label, null labels together.
    """
    rows, codebooks = compress(vectors.select(id_col, label_col, vector_col), id_col, vector_col)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.concat_ws("", F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")))
    coded = stored(rows.select(F.col("row")[id_col].alias("id"), F.col("row")[label_col].alias("label"), code.alias("code"), "error"), "codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
