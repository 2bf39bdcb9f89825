"""Exact repeats of a fixed length across a corpus, found on a sparse set of anchors.

A window is ``length`` consecutive symbols of one document. The task is to find
every window whose symbols also start anywhere else. Hashing every window would
shuffle as many rows as the corpus has symbols, so windows are first decided in
blocks:

* A rolling value picks one *anchor* per window from the window's own content,
  so equal windows hold equal anchors at equal distances. Neighbouring windows
  with the same anchor form a block.
* The *core* of a block is the part common to all its windows, its *span* is
  their union. If the core occurs once in the corpus, no window of the block
  repeats. If the whole span occurs twice, every window does.
* Only blocks between the two cases are cut into smaller ones, whose cores are
  longer, down to single windows. One block of each repeated span stays in, so
  that the others still meet its windows.

Every decision is a count per digest with partial aggregation. The counts are
stored before they are joined back, which leaves plain equi-joins that Spark
splits when a digest is frequent: a passage in a third of all documents needs no
group in one place. Decisions rest on two
64-bit digests of overlapping content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstar.llm.sequences import Digests, chunks, layout, window_minima
from cohortstar.llm.storage import stored

Symbols = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

BLOCK = "doc_id long, lo int, hi int, anchor int, core long, span long"
RANGE = "struct<lo:int,hi:int,anchor:int>"


def first_blocks(symbols: np.ndarray, at: np.ndarray, length: int, width: int):
    """Blocks of windows that share an anchor among their first ``width`` symbols."""
    sizes = np.diff(at)
    windows = np.maximum(sizes - length + 1, 0)
    doc = np.repeat(np.arange(len(sizes)), windows)
    start = np.arange(len(doc)) - layout(windows)[doc] + at[doc]
    anchor = window_minima(symbols, width)[start]
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1 if len(first) else first
    return doc[first], start[first], start[last], anchor[first]


def cut_blocks(doc, lo, hi, anchor, width: int):
    """Cut blocks into pieces of ``width`` windows, counted from the anchor back."""
    near, far = (anchor - hi) // width, (anchor - lo) // width
    pieces = far - near + 1
    row = np.repeat(np.arange(len(lo)), pieces)
    step = near[row] + np.arange(len(row)) - layout(pieces)[row]
    return (doc[row], np.maximum(lo[row], anchor[row] - (step + 1) * width + 1),
            np.minimum(hi[row], anchor[row] - step * width), anchor[row], step)


def _blocks_of(ids: np.ndarray, texts: list[bytes], pending, to_symbols: Symbols, length: int,
               width: int) -> Iterator[pa.RecordBatch]:
    for a, b in chunks(texts):
        symbols, at = to_symbols(texts[a:b])
        if not len(symbols):
            continue
        if pending is None:
            doc, lo, hi, anchor = first_blocks(symbols, at, length, width)
            core_from, core_to = anchor, anchor + length - width + 1
        else:
            offsets, values = pending
            part = slice(offsets[a], offsets[b])
            doc = np.repeat(np.arange(b - a), np.diff(offsets[a:b + 1]))
            lo, hi, anchor = (v[part] + at[doc] for v in values)
            doc, lo, hi, anchor, step = cut_blocks(doc, lo, hi, anchor, width)
            core_from, core_to = anchor - step * width, anchor - (step + 1) * width + 1 + length
            if width == 1:
                core_to = core_from + length // 2
        digests = Digests(symbols)
        base = at[doc]
        yield pa.RecordBatch.from_arrays([
            pa.array(ids[a:b][doc]), *(pa.array((x - base).astype(np.int32)) for x in (lo, hi, anchor)),
            pa.array(digests.of(core_from, np.minimum(core_to, at[doc + 1]))),
            pa.array(digests.of(lo, hi + length))], ["doc_id", "lo", "hi", "anchor", "core", "span"])


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column, empty for null."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def _block_rows(docs: DataFrame, to_symbols: Symbols, length: int, width: int) -> DataFrame:
    nested = "pending" in docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending = None
            if nested:
                column = batch.column("pending")
                rows = column.flatten()
                pending = (layout(column.value_lengths().to_numpy(zero_copy_only=False)),
                           [rows.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)])
            yield from _blocks_of(batch.column("doc_id").to_numpy(zero_copy_only=False),
                                  as_bytes(batch.column("text")), pending, to_symbols, length, width)

    return docs.select("doc_id", "text", *["pending"] * nested).mapInArrow(run, BLOCK)


def _decide(blocks: DataFrame, last: bool) -> DataFrame:
    """Blocks with a repeated core, with ``covered`` (all windows repeat) and ``open`` (look closer)."""
    if last:
        twice = stored(blocks.groupBy("core", "span").count().where("count > 1").select("core", "span"), "twice")
        return stored(blocks.join(twice, ["core", "span"]).select(
            "doc_id", "lo", "hi", "anchor", F.lit(True).alias("covered"), F.lit(False).alias("open")), "windows")
    cores = stored(
        blocks.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("span").alias("a"), F.max("span").alias("b"))
        .where("n > 1").select("core", (F.col("a") == F.col("b")).alias("same")), "cores")
    met = stored(blocks.join(cores, "core"), "blocks")
    mixed = met.where(~F.col("same"))
    spans = stored(mixed.groupBy("core", "span").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "lo")).alias("one")), "spans")
    judged = mixed.join(spans, ["core", "span"]).select(
        "doc_id", "lo", "hi", "anchor", (F.col("n") > 1).alias("covered"),
        (F.struct("doc_id", "lo") == F.col("one")).alias("open"))
    plain = met.where("same").select("doc_id", "lo", "hi", "anchor", F.lit(True).alias("covered"), F.lit(False).alias("open"))
    return stored(plain.unionByName(judged), "decided")


def _per_document(blocks: DataFrame, flag: str, name: str) -> DataFrame:
    return blocks.where(flag).groupBy("doc_id").agg(F.collect_list(F.struct("lo", "hi", "anchor")).alias(name))


def repeated_windows(docs: DataFrame, to_symbols: Symbols, length: int, widths: Sequence[int]) -> DataFrame:
    """Documents that hold repeated windows, with the ranges of their starts.

    ``docs`` has a unique ``doc_id`` and a ``text``; ``to_symbols`` turns texts
    into symbols; ``widths`` are the block sizes from the first pass down to 1.
    Returns ``doc_id, text, covered`` where ``covered`` lists ``lo..hi`` ranges
    of window starts in symbols. Documents without a repeat are left out.
    """
    docs = docs.select("doc_id", "text")
    decided = _decide(_block_rows(docs, to_symbols, length, widths[0]), last=widths[0] == 1)
    marks = decided.groupBy("doc_id").agg(*(
        F.collect_list(F.when(F.col(flag), F.struct("lo", "hi", "anchor"))).alias(name)
        for flag, name in (("covered", "covered"), ("open", "pending"))))
    touched = stored(docs.join(marks, "doc_id"), "touched")
    found, texts = [], touched
    for width in widths[1:]:
        decided = _decide(_block_rows(texts.where(F.size("pending") > 0), to_symbols, length, width), last=width == 1)
        found.append(decided.where("covered").select("doc_id", "lo", "hi", "anchor"))
        if width > 1:
            texts = touched.select("doc_id", "text").join(_per_document(decided, "open", "pending"), "doc_id")
    if not found:
        return touched.select("doc_id", "text", "covered")
    more = found[0]
    for f in found[1:]:
        more = more.unionByName(f)
    more = more.groupBy("doc_id").agg(F.collect_list(F.struct("lo", "hi", "anchor")).alias("more"))
    return (touched.join(more, "doc_id", "left")
            .select("doc_id", "text", F.concat("covered", F.coalesce("more", F.array().cast(f"array<{RANGE}>"))).alias("covered"))
            .where(F.size("covered") > 0))


def merged_cover(covered: pa.ListArray, row: int, length: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of symbols lying in a covered window, as start and end arrays."""
    part = covered[row].values
    lo = part.field(0).to_numpy(zero_copy_only=False)
    hi = part.field(1).to_numpy(zero_copy_only=False)
    depth = np.zeros(n + 1, np.int32)
    np.add.at(depth, lo, 1)
    np.add.at(depth, np.minimum(hi + length, n), -1)
    inside = np.concatenate([[False], np.cumsum(depth[:-1]) > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]
