"""CSV files whose quoted fields hold line breaks, read by many tasks per file.

A split of such a file may begin inside a field. Whether it does follows from the
quotes before it: an odd number means that a field is open. A first pass counts, per
split, the quotes and the records that begin in it for either case. These counts,
one row per split, tell every split where it stands and how to number its records. A
second pass joins lines to records; only records in several pieces are shuffled.

Quotes must enclose whole fields and be doubled within them, as `write_csv` and
spreadsheets do; a lone quote within an unquoted field would open one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortstar.session import materialize


def _lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Every line with its file, its split, whether it has an odd number of quotes, and whether it is blank."""
    lines = spark.read.option("lineSep", "\n").text(path if isinstance(path, str) else list(path))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        (quotes % 2 == 1).alias("odd"), (F.trim(F.replace("value", F.lit("\r"))) == "").alias("blank"), "value")


class Lines:
    """Lines that follow each other in one split, given whether the first one continues a field."""

    def __init__(self, odd: np.ndarray, blank: np.ndarray, inside: bool):
        self.inside_after = inside ^ (np.cumsum(odd) % 2 == 1)
        inside_before = np.concatenate([[inside], self.inside_after[:-1]]).astype(bool)
        # A blank line between records is none.
        self.keep = inside_before | ~blank
        self.starts = ~inside_before[self.keep]


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[int, int, tuple]]:
    """Slices of a batch that lie in one split, with that split."""
    file, block = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("file", "block"))
    edges = np.flatnonzero((file[1:] != file[:-1]) | (block[1:] != block[:-1])) + 1
    for a, b in zip([0, *edges], [*edges, len(file)], strict=True):
        if b > a:
            yield a, b, (file[a], int(block[a]))


def _flags(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch.column(c).to_numpy(zero_copy_only=False).astype(bool) for c in ("odd", "blank"))


def _splits(lines: DataFrame) -> DataFrame:
    """Per split: whether it starts inside a field (``open``), and how many records of its file begin ``before`` it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odd, blank = _flags(batch)
            for a, b, (file, block) in _stretches(batch):
                outside, inside = (int(Lines(odd[a:b], blank[a:b], way).starts.sum()) for way in (False, True))
                yield pa.RecordBatch.from_pylist([{"file": file, "block": block, "odd": int(odd[a:b].sum()), "outside": outside, "inside": inside}])

    parts = lines.select("file", "block", "odd", "blank").mapInArrow(
        run, "file string, block long, odd long, outside long, inside long").withColumn("part", F.monotonically_increasing_id())
    earlier = Window.partitionBy("file").orderBy("block", "part").rowsBetween(Window.unboundedPreceding, -1)
    chained = parts.withColumn("open", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2 == 1)
    begun = chained.withColumn("begun", F.when(F.col("open"), F.col("inside")).otherwise(F.col("outside")))
    return begun.withColumn("before", F.coalesce(F.sum("begun").over(earlier), F.lit(0))).groupBy("file", "block").agg(
        F.min_by("open", "part").alias("open"), F.min("before").alias("before"), F.sum("begun").alias("begun"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records and, where a batch or split ends within one, parts of records, in order of ``block`` and ``place``."""
    here, inside, number, place = None, False, 0, 0
    for batch in batches:
        odd, blank = _flags(batch)
        for a, b, split in _stretches(batch):
            if split != here:
                here, inside, number, place = split, batch.column("open")[a].as_py(), batch.column("before")[a].as_py(), 0
            lines = Lines(odd[a:b], blank[a:b], inside)
            inside = bool(lines.inside_after[-1])
            if not lines.keep.any():
                continue
            first = np.flatnonzero(lines.starts)
            if not lines.starts[0]:
                first = np.append(0, first)
            last = np.append(first[1:], len(lines.starts)) - 1
            numbers = number + np.cumsum(lines.starts)[first]
            whole = lines.starts[first] & ~lines.inside_after[lines.keep][last]
            values = batch.column("value").slice(a, b - a).filter(pa.array(lines.keep))
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(first, len(values)), pa.int32()), values), b"\n")
            n = len(first)
            yield pa.RecordBatch.from_arrays(
                [pa.array([split[0]] * n, pa.string()), pa.array([split[1]] * n, pa.int64()), pa.array(range(place, place + n), pa.int64()),
                 pa.array(numbers, pa.int64()), pa.array(whole), texts], ["file", "block", "place", "number", "whole", "text"])
            number, place = int(numbers[-1]), place + n


def read_records(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """``_row, text``: every record after its file's header, numbered from 1 in the order of files and lines."""
    lines = _lines(spark, path)
    splits = materialize(_splits(lines), "splits")
    files = splits.groupBy("file").agg((F.sum("begun") - 1).alias("records"))
    before = F.coalesce(F.sum("records").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per split and one per file.
    placed = lines.withColumn("value", F.col("value").cast("binary")).join(F.broadcast(splits.drop("begun")), ["file", "block"])
    pieces = materialize(placed.select("file", "block", "odd", "blank", "open", "before", "value").mapInArrow(
        _pieces, "file string, block long, place long, number long, whole boolean, text binary"), "records")
    parts = F.sort_array(F.collect_list(F.struct("block", "place", "text")))
    joined = pieces.where(~F.col("whole")).groupBy("file", "number").agg(parts.alias("parts")).select(
        "file", "number", F.array_join(F.transform("parts", lambda p: p["text"].cast("string")), "\n").alias("text"))
    every = pieces.where("whole").select("file", "number", F.col("text").cast("string").alias("text")).unionByName(joined)
    # The header is record 1 of each file.
    return every.where("number > 1").join(F.broadcast(files.select("file", before.alias("earlier"))), "file").select(
        (F.col("earlier") + F.col("number") - 1).cast("bigint").alias("_row"), F.rtrim("text", F.lit("\r")).alias("text"))


def read_quoted(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str], options: dict[str, str]) -> DataFrame:
    """``_row`` and the text ``columns`` of CSV files whose quoted fields may hold line breaks."""
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
    return read_records(spark, path).select("_row", F.from_csv("text", schema, options).alias("fields")).select("_row", "fields.*")
