"""Finding benchmark items in a corpus, with a few character edits allowed.

An item with at most e edits, cut into e + 1 pieces, keeps at least one piece
unchanged. One automaton finds all pieces in a single pass over a text, and the
place of each hit is verified with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstar.llm.storage import stored

ITEM_BLOCK_BYTES = 8 << 20


def plain(text: str | None) -> str:
    """Lower case, with every run of white space as one blank."""
    return " ".join((text or "").lower().split())


def edit_search(item: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some stretch of ``text``, and the end of the first such stretch."""
    size = len(item)
    top, full = 1 << (size - 1), (1 << size) - 1
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score, best, end = full, 0, size, size, 0
    for i, c in enumerate(text, 1):
        equal = where.get(c, 0)
        vertical = equal | down
        level = (((equal & up) + up) ^ up) | equal
        rise = down | (full & ~(level | up))
        fall = up & level
        score += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
        if score < best:
            best, end = score, i
    return best, end


class Matcher:
    """Finds items, given as (id, plain text), in plain texts with up to ``error_share`` of their length in edits."""

    def __init__(self, items: list[tuple[int, str]], error_share: float):
        self.items = [(i, text, int(len(text) * error_share)) for i, text in items if text]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, errors) in enumerate(self.items):
            cuts = [len(text) * j // (errors + 1) for j in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[a:b], []).append((k, a))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """Best (edits, end) of each item found, by item id."""
        found: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        if not self.items:
            return found
        for last, (size, uses) in self.automaton.iter(text):
            for k, offset in uses:
                name, item, errors = self.items[k]
                start = last + 1 - size - offset
                if found.get(name, (1, 0))[0] == 0 or (k, start) in tried:
                    continue
                tried.add((k, start))
                if text.startswith(item, max(start, 0)) and start >= 0:
                    found[name] = 0, start + len(item)
                elif errors:
                    begin = max(start - errors, 0)
                    edits, end = edit_search(item, text[begin:start + len(item) + errors])
                    if edits <= errors and (name not in found or edits < found[name][0]):
                        found[name] = edits, begin + end
        return found


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, one at a time."""
    items = items.where("text is not null and item_id is not null").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // ITEM_BLOCK_BYTES + 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        yield sorted((r.item_id, plain(r.text)) for r in rows)


def contaminated(docs: DataFrame, items: DataFrame, error_share: float = 0.05) -> DataFrame:
    """``doc_id, item_id, edits, end``: every benchmark item found in every document.

    Texts are compared in lower case with white space evened out; ``end`` counts
    characters of that form. An item may differ in ``error_share`` of its
    characters. Each item is listed once per doc_id with its fewest edits.
    Null and empty texts and items match nothing. The corpus is read once per
    block of items.
    """
    found = []
    for block in _item_blocks(items):
        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(block, error_share)
            for batch in batches:
                rows = [(doc, item, *hit) for doc, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True)
                        for item, hit in matcher.find(plain(text)).items()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)],
                                                     ["doc_id", "item_id", "edits", "end"])

        found.append(stored(docs.select("doc_id", "text").mapInArrow(
            run, "doc_id long, item_id long, edits long, end long"), "contaminated"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.groupBy("doc_id", "item_id").agg(F.min(F.struct("edits", "end")).alias("best")).select(
        "doc_id", "item_id", "best.edits", "best.end")


def without_contaminated(docs: DataFrame, items: DataFrame, error_share: float = 0.05) -> DataFrame:
    """``docs``, all columns, without the rows in whose text `contaminated` finds an item. Nothing is shuffled."""
    for block in _item_blocks(items):
        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(block, error_share)
            for batch in batches:
                clean = [not matcher.find(plain(text)) for text in batch.column("text").to_pylist()]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
