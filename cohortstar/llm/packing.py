"""Packing documents into fixed windows with lexically related neighbours.

Documents are tokenised, and BM25 weighs their terms by frequencies over the whole
corpus. Sorting documents by their weightiest terms brings those that share rare
ones together, wherever they were read, and cuts the inverted index into shards.
What fills whole windows is placed at once; the rest of a document, its tail, waits
for its shard. There, a window starts with a seed, and BM25 over whole documents
ranks the unused tails as its neighbours. They fill the window greedily; the last is
cut at the window's end and seeds the next, so only a task's last windows are short.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortstar.llm.sequences import layout
from cohortstar.llm.storage import stored

SHARD_TAILS = 1024
CACHED_WORDS = 400_000
# How byte-level vocabularies write a blank.
BLANK = "\u0120"
KEY_TERMS = 8
K1, B = 1.2, 0.75

PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class Encoder:
    """Token ids as little-endian 32-bit bytes, with words encoded once and kept.

    Byte-level BPE never joins a blank to what stands before it, so a text
    without double blanks is the sum of its blank-led words. New words are encoded
    in one line; each starts at the next token that begins with a blank.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        self.leads = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.leads[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith(BLANK)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, text: str) -> bytes:
        if "  " in text:
            return self._encode([text])[0]
        head, *rest = text.split(" ")
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = [w for w in set(rest) if w not in self.words]
        if "" in new:
            # The blank that ends a text.
            new.remove("")
            self.words[""] = self._encode([" "])[0]
        if new:
            line = self._encode([" " + " ".join(new)])[0]
            at = [*(4 * np.flatnonzero(self.leads[np.frombuffer(line, "<u4")])).tolist(), len(line)]
            self.words.update(zip(new, (line[a:b] for a, b in pairwise(at)), strict=True))
        return self._encode([head])[0] + b"".join(map(self.words.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker and tokenizer file."""
    return Encoder(path)


class Corpus(NamedTuple):
    """What BM25 needs to know of all documents: their number, mean length, and how many hold each token id."""

    docs: int
    length: float
    spread: np.ndarray

    def weights(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        spread = self.spread[terms]
        return (np.log1p((self.docs - spread + 0.5) / (spread + 0.5)) * counts * (K1 + 1)
                / (counts + K1 * (1 - B + B * lengths / self.length)))

    def key(self, ids: np.ndarray) -> bytes:
        """The weightiest terms that other documents have too, heaviest first; documents that share them sort together."""
        terms, counts = np.unique(ids, return_counts=True)
        shared = self.spread[terms] > 1
        terms, counts = terms[shared], counts[shared]
        return terms[np.argsort(-self.weights(terms, counts, len(ids)), kind="stable")[:KEY_TERMS]].astype(">u4").tobytes()


def corpus_of(encoded: DataFrame) -> Corpus:
    """Counts over all documents. What reaches the driver is one row for each token id in use."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread, docs, length = np.zeros(0, np.int64), 0, 0
        for batch in batches:
            for planes in batch.column("planes").to_pylist():
                ids = np.frombuffer(joined(planes), "<u4")
                terms = np.unique(ids)
                if terms[-1] >= len(spread):
                    spread = np.append(spread, np.zeros(int(terms[-1]) + 1 - len(spread), np.int64))
                spread[terms] += 1
                docs, length = docs + 1, length + len(ids)
        used = np.flatnonzero(spread)
        yield pa.RecordBatch.from_arrays([pa.array(np.append([-2, -1], used)), pa.array(np.append([docs, length], spread[used]))],
                                         ["term", "n"])

    counts = encoded.select("planes").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n = dict(zip(counts.column("term").to_pylist(), counts.column("n").to_pylist(), strict=True))
    docs, length = n.pop(-2, 0), n.pop(-1, 0)
    spread = np.zeros(max(n, default=0) + 1, np.int64)
    spread[list(n)] = list(n.values())
    return Corpus(docs, length / max(docs, 1), spread)


def split(ids: bytes) -> bytes:
    """Token ids with their first bytes together, then their second and so on, which compresses to half."""
    return np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()


def joined(planes: bytes) -> bytes:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.tobytes()


class Shard:
    """An inverted index over documents' token arrays with BM25 weights, by default those of a corpus of just these."""

    def __init__(self, texts: list[np.ndarray], corpus: Corpus | None = None):
        n, sizes = len(texts), np.array([len(t) for t in texts])
        each = [np.unique(t, return_counts=True) for t in texts]
        terms, counts = (np.concatenate(x).astype(np.int64) for x in zip(*each, strict=True))
        docs = np.repeat(np.arange(n), [len(t) for t, _ in each])
        order = np.argsort(terms, kind="stable")
        terms, counts, self.docs = terms[order], counts[order], docs[order]
        corpus = corpus or Corpus(n, sizes.mean(), np.bincount(terms))
        self.weights = corpus.weights(terms, counts, sizes[self.docs])
        first = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
        spread = np.diff(np.append(first, len(terms)))
        self.first, self.spread, self.n = first, spread, n
        term_of = np.repeat(np.arange(len(first)), spread)
        by_doc = np.argsort(self.docs, kind="stable")
        self.terms, self.at = term_of[by_doc], layout(np.bincount(self.docs, minlength=n))

    def neighbours(self, seed: int) -> np.ndarray:
        """All documents by falling BM25 score for the seed's terms, ties to the earlier one."""
        terms = self.terms[self.at[seed]:self.at[seed + 1]]
        spread = self.spread[terms]
        rows = np.repeat(self.first[terms] - layout(spread)[:-1], spread) + np.arange(spread.sum())
        return np.argsort(-np.bincount(self.docs[rows], self.weights[rows], self.n), kind="stable")


def fill_windows(shard: Shard, tails: list[int], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (tail, start, end) for tails of these lengths; each token is in one, and only the last may be short."""
    begin, unused = [0] * len(tails), np.ones(len(tails), bool)
    seed = 0
    while unused.any():
        if not unused[seed]:
            seed = int(np.argmax(unused))
        order = shard.neighbours(seed)
        room, pieces = window, []
        for one in (seed, *order[unused[order] & (order != seed)].tolist()):
            end = min(tails[one], begin[one] + room)
            pieces.append((one, begin[one], end))
            room -= end - begin[one]
            begin[one] = end
            unused[one] = end < tails[one]
            if not room:
                seed = one
                break
        yield pieces


def pack(docs: DataFrame, tokenizer_path: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    A document is its token ids and ``end_id``; null text counts as empty, so
    every document has at least one token. Rows with a null or repeated
    ``doc_id`` are packed like any other, each on its own. Pieces cover each id once, and the
    pieces of a sequence follow each other from offset 0. Documents are shuffled
    by their weightiest shared terms; a common term is divided by the next ones,
    and copies by their row, so no term has to fit in one task. The tokenizer
    file must be readable on every executor.
    """
    end_bytes = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        for batch in batches:
            planes = [split(encode(text or "") + end_bytes) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(planes, pa.binary())], ["doc_id", "planes"])

    def with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [corpus.key(np.frombuffer(joined(x), "<u4")) for x in batch.column("planes").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], [*batch.schema.names, "key"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], []
        sequence = TaskContext.get().partitionId() << 40

        def place_tails():
            nonlocal sequence
            shard = Shard([np.frombuffer(ids, "<u4") for *_, ids in held], corpus)
            for pieces in fill_windows(shard, [total - start for _, start, total, _ in held], window):
                offset = 0
                for one, a, b in pieces:
                    doc, start, total, ids = held[one]
                    a, b = start + a, start + b
                    rows.append((doc, a, b - a, zlib.crc32(ids[4 * a:4 * b]), total, sequence, offset))
                    offset += b - a
                sequence += 1
            held.clear()

        def batch_of_rows() -> pa.RecordBatch:
            names = [c.split()[0] for c in PIECE.split(", ")]
            out = pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names)
            rows.clear()
            return out

        for batch in batches:
            for doc, planes in zip(batch.column("doc_id").to_pylist(), batch.column("planes").to_pylist(), strict=True):
                ids = joined(planes)
                total = len(ids) // 4
                whole = total - total % window
                for start in range(0, whole, window):
                    rows.append((doc, start, window, zlib.crc32(ids[4 * start:4 * (start + window)]), total, sequence, 0))
                    sequence += 1
                if whole < total:
                    held.append((doc, whole, total, ids))
                if len(held) == SHARD_TAILS:
                    place_tails()
            if rows:
                yield batch_of_rows()
        if held:
            place_tails()
        if rows:
            yield batch_of_rows()

    tokens = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, planes binary"), "tokens")
    corpus = corpus_of(tokens)
    placed = tokens.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        with_key, "doc_id long, planes binary, row long, key binary")
    return placed.repartitionByRange("key", "row").sortWithinPartitions("key", "row").select("doc_id", "planes").mapInArrow(run, PIECE)
