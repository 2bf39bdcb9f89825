"""Removal of word sequences that repeat anywhere in the corpus, by level-wise doubling.

Short windows are counted first. Windows that occur once can't be part of a
longer repeat and end there; those that repeat are extended to twice the length,
until the full window length is reached or no candidate survives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstar.llm.repeats import as_bytes, merged_cover, repeated_windows
from cohortstar.llm.sequences import word_symbols
from cohortstar.llm.storage import keyed

BLANKS = r"[\x20\x09-\x0D]+"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def doubling_widths(length: int) -> tuple[int, ...]:
    """Block sizes whose common cores are a quarter of ``length`` long, then twice that, and so on."""
    core, widths = max(length // 4, 1), []
    while core < length:
        widths.append(length - core + 1)
        core *= 2
    return (*widths, 1)


def _kept_text(text: bytes, edges: list[int]) -> bytes:
    """``text`` from word to word as ``edges`` pair them, each word with the blanks after it."""
    at = [m.start() for m in WORD.finditer(text)] + [len(text)]
    at[0] = 0
    return b"".join(text[at[a]:at[b]] for a, b in zip(edges[::2], edges[1::2], strict=True))


def without_repeated_words(docs: DataFrame, length: int = 35, keep_blanks: bool = False) -> DataFrame:
    """Cut every word covered by ``length`` consecutive words that also start elsewhere.

    Returns ``doc_id, kept string, n_words, n_removed`` for documents that lose
    words, with kept words joined by one space, or by the blanks they had with
    ``keep_blanks``; all others stay as they are.
    Windows are judged on the input and never cross documents. Null and short
    texts have no such window. ``doc_id`` must be unique.
    """
    found = repeated_windows(docs, word_symbols, length, doubling_widths(length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered, rows = batch.column("covered"), []
            for i, text in enumerate(as_bytes(batch.column("text"))):
                words = text.split()
                starts, ends = merged_cover(covered, i, length, len(words))
                edges = [0, *np.stack([starts, ends], 1).ravel().tolist(), len(words)]
                kept = [w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in words[a:b]]
                rest = _kept_text(text, edges) if keep_blanks else b" ".join(kept)
                rows.append((rest.decode(), len(words), len(words) - len(kept)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(x, t) for x, t in zip(
                        zip(*rows, strict=True), (pa.string(), pa.int64(), pa.int64()), strict=True))],
                    ["doc_id", "kept", "n_words", "n_removed"])

    return found.mapInArrow(cut, "doc_id long, kept string, n_words long, n_removed long")


def repeated_words_report(docs: DataFrame, length: int = 35) -> DataFrame:
    """Per document: its words, how many a repeat covers, and the digest of the kept ones.

    Every row of ``docs`` counts as a document and gets a row, also where
    ``doc_id`` is null or repeated. Null text has no words.
    """
    rows = keyed(docs.select("doc_id", "text")).select("key", "row.*")
    changed = without_repeated_words(rows.select(F.col("key").alias("doc_id"), "text"), length).select(
        F.col("doc_id").alias("key"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
    plain = F.trim(F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), BLANKS, " "))
    every = rows.select("key", "doc_id", plain.alias("plain")).select(
        "key", "doc_id", F.when(F.col("plain") == "", 0).otherwise(
            F.octet_length("plain") - F.octet_length(F.replace("plain", F.lit(" "))) + 1).cast("long").alias("n_words"),
        F.sha2("plain", 256).alias("whole"))
    return every.join(changed, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"))
