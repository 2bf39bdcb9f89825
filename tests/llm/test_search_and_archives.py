"""Top-k search and benchmark matching against brute force; archives by an exact round trip."""

from __future__ import annotations

import base64
import hashlib
import math
import random

import pytest
import zstandard
from pyspark.sql import functions as F

from cohortstar.llm import decontamination, topk_search, warc


def test_top_k_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "CANDIDATE_BLOCK", 40)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 7)
    rng = random.Random(1)
    rows = [(i, [rng.choice([0.0, rng.gauss(0, 1), -0.5]) for _ in range(8)]) for i in range(200)]
    rows += [(300 + i, rows[i][1]) for i in range(30)] + [(400, [0.0] * 8), (500, [1.0] * 3), (600, [1e10] * 8)]
    odd = [(700, None), (701, [None] + [1.0] * 7), (702, [math.nan] * 8), (703, [math.inf] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    vectors = topk_search.whole_vectors(df, "vec_id", "embedding", 1024)
    got = {}
    for r in topk_search.top_k(vectors, vectors.where(F.col("id") % 10 == 0).where("id != 600"), 5).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    for q in (i for i in whole if i % 10 == 0 and i not in (500, 600)):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items()
                        if i != q and len(v) == len(whole[q]))
        assert got[q] == {k + 1: (i, -s) for k, (s, i) in enumerate(scored[:5])}
    assert 500 not in got


def plain_distance(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edit_search_matches_the_plain_table():
    rng = random.Random(2)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 90))) for _ in range(2))
        edits, end = decontamination.edit_search(item, text)
        assert edits == plain_distance(item, text) == (plain_distance(item, text[:end]) if end else len(item))


@pytest.mark.parametrize("block", [8 << 20, 150])
def test_contaminated_matches_brute_force(spark, monkeypatch, block):
    """Made-up items hidden in made-up texts with edits around the allowed number."""
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", block)
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 6)))
    items = [(i, " ".join(word() for _ in range(20))) for i in range(6)] + [(6, None), (7, " ")]
    docs = [(0, None), (1, ""), (2, items[0][1].upper().replace(" ", "\n  ")), (3, "x" * 50000)]
    for i in range(4, 60):
        text = list(rng.choice(items[:6])[1])
        for _ in range(rng.randint(0, 8)):
            text[rng.randrange(len(text))] = rng.choice(["", "z", "ab"])
        docs.append((i, f"{word()} {word()} {''.join(text)} {word()}"))
    df = spark.createDataFrame([(a, b, "z") for a, b in docs], "doc_id long, text string, item_id string")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontamination.contaminated(df, table, 0.05).collect()}
    want = {}
    for d, text in docs:
        for i, item in items[:6]:
            edits = plain_distance(item, decontamination.plain(text)) if d != 3 else len(item)
            if edits <= int(len(item) * 0.05):
                want[d, i] = edits
    assert got == want and len(want) > 20
    clean = decontamination.without_contaminated(df, table, 0.05)
    assert clean.columns == df.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in docs} - {d for d, _ in want}


def test_archives_give_every_page_back(spark, monkeypatch, scratch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 300)
    monkeypatch.setattr(warc, "BUNDLE_BYTES", 2000)
    texts = ["<p>é</p>" * 20, None, "", "a\r\n\r\nb", "long " * 3000, "x", "x", "x"]
    pages = [(i, f"http://h/{i}\r\nX: y", t) for i, t in enumerate(texts)] + [(20 + i, None, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(df, least_bytes=1, folder=scratch)
    got = {r.page_id: r for r in warc.read_archives(index).collect()}
    assert len(got) == len(pages)
    for i, _, text in pages:
        payload = (text or "").encode()
        last = max(j for j, _, t in pages if (t or "") == (text or ""))
        revisit = len(payload) >= 1 and i != last
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("revisit", last) if revisit else ("response", None))
        assert revisit or bytes(got[i].payload) == payload
    one = index.where("page_id = 24")
    assert [bytes(r.payload) for r in warc.read_archives(one).collect()] == [texts[4].encode()]
    with open(f"{scratch}/{index.first().bundle}", "rb") as f:
        assert zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read().startswith(b"WARC/1.1")


def test_empty_tables(spark):
    vectors = spark.createDataFrame([], "id long, row long, v array<double>")
    assert topk_search.top_k(vectors, vectors).count() == 0
    docs, items = (spark.createDataFrame([], f"{k} long, text string") for k in ("doc_id", "item_id"))
    assert decontamination.contaminated(docs, items).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages)).count() == 0


def test_object_stores_are_found_by_their_hadoop_names():
    assert warc.arrow_address("s3a://bucket/some/folder") == "s3://bucket/some/folder"
    assert warc.arrow_address("file:///some/s3a://folder") == "file:///some/s3a://folder"
