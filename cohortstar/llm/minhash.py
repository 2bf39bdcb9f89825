"""Document fingerprints by MinHash, and near duplicates found through them.

A fingerprint keeps the smallest value of each of 128 universal hash functions over
a text's word shingles, 16 bits of each. The share of equal values estimates the
Jaccard similarity of two texts. Four values in a row form a band; texts that
share a band are candidates, and their whole shingle sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortstar.llm.components import components
from cohortstar.llm.sequences import U, chunks, layout, mix, word_symbols
from cohortstar.llm.storage import keyed, stored

FUNCTIONS = 128
BAND_VALUES = 4
SHINGLE = 5
GROUP_ROWS = 2000
PARTNERS = 8
# How far an estimate from 128 values may lie below the similarity: five standard deviations at 0.8.
SLACK = 0.18
SLOTS = 1 << 22
_RANDOM = np.random.default_rng(2024)
FACTORS = _RANDOM.integers(0, 2**63, FUNCTIONS).astype(U) * U(2) + U(1)
SHIFTS = _RANDOM.integers(0, 2**63, FUNCTIONS).astype(U)


def shingles(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """One digest per run of ``size`` words, and the offset of each text's; fewer words are one shingle."""
    words, at = word_symbols(texts)
    counts = np.diff(at)
    counts = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    offsets = layout(counts)
    text = np.repeat(np.arange(len(texts)), counts)
    first = at[text] + np.arange(len(text)) - offsets[text]
    padded = np.concatenate([words, np.zeros(size, U)])
    out = np.zeros(len(first), U)
    for k in range(size):
        out = mix(out + np.where(first + k < at[text + 1], padded[first + k], U(k)))
    return out, offsets


def signatures(texts: list[bytes], size: int = SHINGLE) -> np.ndarray:
    """FUNCTIONS values of 16 bits per text; the largest value throughout for a text without words."""
    out = np.full((len(texts), FUNCTIONS), 0xFFFF, np.uint16)
    for a, b in chunks(texts):
        values, at = shingles(texts[a:b], size)
        full = np.flatnonzero(np.diff(at))
        if len(full):
            for k in range(FUNCTIONS):
                least = np.minimum.reduceat(values * FACTORS[k] + SHIFTS[k], at[full])
                out[a + full, k] = mix(least) >> U(48)
    return out


def bands(prints: np.ndarray) -> pa.Array:
    """Fingerprints as lists of 64-bit numbers, each of them one band."""
    return pa.array(list(prints.view(np.int64)), pa.list_(pa.int64()))


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal values of fingerprints: an estimate of the Jaccard similarity."""
    return (a == b).mean(axis=-1)


def hexadecimal(fp: str) -> Column:
    return F.concat_ws("", F.transform(fp, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")))


def digests(texts: list[bytes]) -> pa.Array:
    return pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())


def fingerprints(docs: DataFrame) -> DataFrame:
    """``key, fp, digest``: bands and a 128-bit digest of each ``text``; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), bands(signatures(texts)), digests(texts)], ["key", "fp", "digest"])

    return docs.select("key", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "key long, fp array<long>, digest binary")


def shingle_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key, size, shingles``: the distinct shingles of the texts whose keys ``wanted`` lists, and of a few more.

    Instead of the keys themselves, a table of SLOTS bits travels to the texts, so that these stay where they are.
    """
    taken = np.zeros(SLOTS, bool)
    slots = wanted.select(F.pmod("key", F.lit(SLOTS)).cast("int").alias("slot")).distinct().toArrow().column("slot")
    taken[slots.to_numpy()] = True
    bits = np.packbits(taken)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_slots = np.unpackbits(bits).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(open_slots[batch.column("key").to_numpy() % SLOTS]))
            known = [t.encode() for t in batch.column("text").to_pylist()]
            for a, b in chunks(known):
                values, at = shingles(known[a:b], SHINGLE)
                sets = [np.unique(values[i:j]).view(np.int64) for i, j in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(a, b - a), pa.array(list(map(len, sets)), pa.int32()),
                                                  pa.array(sets, pa.list_(pa.int64()))], ["key", "size", "shingles"])

    return stored(texts.select("key", "text").mapInArrow(run, "key long, size int, shingles array<long>"), "shingles")


def similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs ``a, b`` of keys whose shingle sets have a Jaccard similarity of at least ``least``."""
    sides = pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("key").alias("b"), F.col("shingles").alias("right")), "b")
    both = F.size(F.array_intersect("left", "right"))
    return sides.where(both >= least * (F.size("left") + F.size("right") - both)).select("a", "b")


def _still_apart(members: DataFrame, least: float, most: int) -> DataFrame:
    """Pairs ``a, b`` that share a band but no ``root`` and may be ``least`` alike; the ``most`` likeliest per text and band.

    ``cut`` marks texts with further candidates. Members of a band are compared within cells of
    bounded size; any two share one. What a text shares with another is at most what it
    shares with any (``common`` of its ``size``), which rules out many pairs at once.
    """
    split = F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int")
    open_bands = stored(members.groupBy("band").agg(split.alias("blocks"), F.min("root").alias("low"), F.max("root").alias("high"))
                        .where("low < high").select("band", "blocks"), "open")
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))

    def run(cell: pa.Table) -> pa.Table:
        key, root, size, common = (cell.column(c).to_numpy() for c in ("key", "root", "size", "common"))
        prints = np.array(cell.column("fp").to_pylist(), np.int64).view(np.uint16).reshape(len(key), FUNCTIONS)
        names, counts = np.unique(root, return_counts=True)
        a, b, cut = [], [], []
        # Of two texts that are apart, at least one is outside the largest group.
        for i in np.flatnonzero(root != names[counts.argmax()]):
            shared = np.minimum(common[i], common)
            others = np.flatnonzero((root != root[i]) & (shared >= least * (size[i] + size - shared)))
            like = likeness(prints[others], prints[i])
            near = others[np.lexsort((key[others], -like))[:np.count_nonzero(like >= least - SLACK)]]
            a += np.minimum(key[near[:most]], key[i]).tolist()
            b += np.maximum(key[near[:most]], key[i]).tolist()
            cut += [len(near) > most] * min(len(near), most)
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(cut, pa.bool_())], ["a", "b", "cut"])

    return (members.join(open_bands, "band").select("band", "key", "root", "size", "common", "fp", F.explode(cells).alias("cell"))
            .groupBy("band", "cell").applyInArrow(run, "a long, b long, cut boolean").groupBy("a", "b").agg(F.bool_or("cut").alias("cut")))


def groups(prints: DataFrame, texts: DataFrame, least: float = 0.8) -> DataFrame:
    """``digest, component``: the near-duplicate group of each distinct text of `fingerprints`, named by its smallest key.

    In each band the members are first compared with its smallest one, which joins many
    groups. Texts that are still apart are then compared with their likeliest
    partners in other groups, with more of them in each round, until every candidate in another
    group has been looked at. Two texts of similarity 0.8 share no band with a chance
    of one in twenty million.
    """
    first = F.min(F.struct("key", "fp")).alias("first")
    distinct = stored(prints.groupBy("digest").agg(first).select("digest", "first.*"), "distinct")
    # Dealt out once, for the smallest member of each band and for the join with it.
    cut = distinct.select("key", F.posexplode("fp").alias("place", "value")).select("key", F.xxhash64("place", "value").alias("band")).repartition("band")
    shared = cut.groupBy("band").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = stored(cut.join(shared, "band").select("band", "first", "key"), "shared")
    near = stored(shared.where("key != first").select(F.col("first").alias("a"), F.col("key").alias("b")).distinct(), "pairs")
    sets = shingle_sets(texts, shared.select("key"))
    edges = stored(similar(near, sets, least), "similar")
    members = stored(shared.select("key").distinct(), "members")
    lone = (sets.join(members, "key", "left_semi").select("key", F.explode("shingles").alias("shingle")).groupBy("shingle")
            .agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key")).where("n = 1").groupBy("key").agg(F.count(F.lit(1)).alias("lone")))
    described = stored(members.join(sets.select("key", "size"), "key").join(distinct.select("key", "fp"), "key").join(lone, "key", "left")
                       .select("key", "fp", "size", (F.col("size") - F.coalesce("lone", F.lit(0))).alias("common")), "described")
    most = PARTNERS
    while True:
        roots = stored(components(edges).withColumnRenamed("id", "key"), "roots")
        rooted = described.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
        apart = stored(_still_apart(shared.select("band", "key").join(rooted, "key"), least, most), "apart")
        found = stored(similar(apart.select("a", "b"), sets, least), "more")
        edges = edges.unionByName(found)
        if apart.where("cut").isEmpty():
            break
        most *= PARTNERS
    if not found.isEmpty():
        roots = components(edges).withColumnRenamed("id", "key")
    return distinct.join(roots, "key", "left").select("digest", F.coalesce("root", "key").alias("component"))


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``key, row, component``: every row of ``docs`` (``doc_id, text``) with its near-duplicate group.

    Texts with a Jaccard similarity of at least ``least`` over shingles of five words are
    linked, and linked texts share a group. Null, empty and blank texts have no shingles and
    form one group. Keys are those of `keyed`: the doc_id where it is unique.
    """
    rows = keyed(docs)
    texts = rows.select("key", F.coalesce("row.text", F.lit("")).alias("text"))
    prints = stored(fingerprints(texts), "fingerprints")
    return rows.join(prints.select("key", "digest"), "key").join(groups(prints, texts, least), "digest").select("key", "row", "component")


def in_order(docs: DataFrame) -> DataFrame:
    """``key, doc_id, text`` with keys that follow doc_id, then text where ids are null or repeated."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return rows.select(F.col("doc_id").alias("key"), "doc_id", "text")
    return stored(rows.orderBy("doc_id", "text").select(F.monotonically_increasing_id().alias("key"), "doc_id", "text"), "ordered")


def beside_next(rows: DataFrame) -> DataFrame:
    """Deal rows out in stretches of ``key``, sorted, each stretch followed by a copy of the next one's first row.

    Adds ``stretch`` and ``borrowed``; the last stretch borrows the first row of all.
    """
    n = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.array(rows.agg(F.percentile_approx("key", [i / n for i in range(1, n)])).first()[0] or [], np.int64)

    def stretch_of(bounds: np.ndarray, side: str) -> Column:
        @F.pandas_udf("int")
        def place(key: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(bounds, key.to_numpy(), side), dtype="int32")

        return place("key")

    found = rows.select("key").groupBy(stretch_of(cuts, "left").alias("stretch")).agg(F.min("key").alias("first")).orderBy("stretch").collect()
    firsts = np.array([r["first"] for r in found], np.int64)
    own = rows.withColumn("stretch", stretch_of(firsts[1:], "right")).withColumn("borrowed", F.lit(False))
    before = F.pmod(stretch_of(firsts, "left") - 1, F.lit(max(len(firsts), 1)))
    lent = rows.where(F.col("key").isin(firsts.tolist())).withColumn("stretch", before).withColumn("borrowed", F.lit(True))
    return own.unionByName(lent).repartition("stretch").sortWithinPartitions("stretch", "borrowed", "key")


def edited_pairs(texts: list[str], following: list[str]) -> list[str]:
    """Each text with its last quarter replaced by as much of the start of the one that follows."""
    return [a[:len(a) - len(a) // 4] + b[:len(a) // 4] for a, b in zip(texts, following, strict=True)]


def edit_resistance(rows: DataFrame) -> DataFrame:
    """How like a fingerprint stays when a quarter of the text is edited, and how like the next document's it is.

    ``rows`` come from `in_order`. Returns ``key, doc_id, n_chars, edited_sha256, fp, digest,
    edited_fp, near_edited, near_next``. A quarter is counted in code points, rounded down.
    """
    schema = ("key long, doc_id long, n_chars long, edited_sha256 string, fp array<long>, digest binary, edited_fp array<long>, "
              "near_edited double, near_next double")

    def compared(keys: list, ids: list, texts: list[str], lone: list[bool]) -> pa.RecordBatch:
        """All rows but the last and the borrowed ones, each beside the row after it."""
        own = np.flatnonzero(~np.array(lone[:-1], bool))
        plain = [t.encode() for t in texts]
        edited = [t.encode() for t in edited_pairs([texts[i] for i in own], [texts[i + 1] for i in own])]
        prints, after = signatures(plain), signatures(edited)
        return pa.RecordBatch.from_arrays([
            pa.array([keys[i] for i in own], pa.int64()), pa.array([ids[i] for i in own], pa.int64()),
            pa.array([len(texts[i]) for i in own], pa.int64()), pa.array([hashlib.sha256(t).hexdigest() for t in edited], pa.string()),
            bands(prints[own]), digests([plain[i] for i in own]), bands(after),
            pa.array(likeness(prints[own], after)), pa.array(likeness(prints[own], prints[own + 1]))],
            ["key", "doc_id", "n_chars", "edited_sha256", "fp", "digest", "edited_fp", "near_edited", "near_next"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[], [], [], []]
        for batch in batches:
            columns = [h + batch.column(c).to_pylist() for h, c in zip(held, ("key", "doc_id", "text", "borrowed"), strict=True)]
            if len(columns[0]) > 1:
                yield compared(*columns)
            held = [c[-1:] for c in columns]

    return beside_next(rows).select("key", "doc_id", "text", "borrowed").mapInArrow(run, schema)


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """`edit_resistance` of every document, fingerprints in hexadecimal, with its near-duplicate group.

    ``component_id`` is the smallest doc_id of the group. Rows with null or repeated doc_ids
    are judged one by one, in the order of doc_id and text, nulls first. The only row follows itself.
    """
    rows = in_order(docs)
    measured = stored(edit_resistance(rows), "measured")
    member = groups(measured.select("key", "fp", "digest"), rows)
    names = measured.select(F.col("key").alias("component"), F.col("doc_id").alias("component_id"))
    return measured.join(member.join(names, "component"), "digest").select(
        "doc_id", "n_chars", "edited_sha256", hexadecimal("fp").alias("fingerprint"), hexadecimal("edited_fp").alias("edited_fingerprint"),
        "near_edited", "near_next", "component_id")
