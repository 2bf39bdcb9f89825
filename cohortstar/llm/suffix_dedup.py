"""Removal of long byte strings that repeat anywhere in the corpus.

The method is prefix-free parsing. A rolling value over the text triggers at
content-defined positions and cuts the text into phrases; text that repeats is
cut alike wherever it stands. A suffix of the corpus is then a suffix of a
dictionary phrase followed by a suffix of the parse, and two suffixes agree on
their first ``length`` bytes exactly if both parts do. As only that agreement
matters here, the parts carry equality classes rather than full ranks: phrases
are classed first (`repeats.repeated_windows`), and single suffixes are compared
only inside phrases whose neighbourhood repeats in part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstar.llm.repeats import as_bytes, merged_cover, repeated_windows
from cohortstar.llm.sequences import byte_symbols
from cohortstar.llm.storage import keyed

PHRASE_BYTES = 128


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts elsewhere.

    Returns ``doc_id, kept binary, n_bytes, n_removed, n_spans`` for documents
    that lose bytes; all others stay as they are. Strings are judged on the
    input, overlaps count, and matches never cross documents. Null and short
    texts have no such string. ``doc_id`` must be unique.
    """
    if length < 16:
        raise ValueError("length must be at least 16 bytes")
    grams = length - 7
    found = repeated_windows(docs, byte_symbols, grams, (min(PHRASE_BYTES, grams // 2), 8, 1))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, covered, rows = as_bytes(batch.column("text")), batch.column("covered"), []
            for i, text in enumerate(texts):
                starts, ends = merged_cover(covered, i, length, len(text))
                edges = [0, *np.stack([starts, ends], 1).ravel().tolist(), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((kept, len(text), len(text) - len(kept), len(starts)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(x, t) for x, t in zip(
                        zip(*rows, strict=True), (pa.binary(), pa.int64(), pa.int64(), pa.int64()), strict=True))],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return found.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_bytes_report(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per document: its bytes, how many a repeat covers, in how many runs, and the digest of the rest.

    Every row of ``docs`` counts as a document and gets a row, also where
    ``doc_id`` is null or repeated. Null text counts as empty.
    """
    rows = keyed(docs.select("doc_id", "text")).select("key", "row.*")
    changed = without_repeats(rows.select(F.col("key").alias("doc_id"), "text"), length).select(
        F.col("doc_id").alias("key"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    text = F.coalesce(F.col("text"), F.lit(""))
    every = rows.select("key", "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    return every.join(changed, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"))
