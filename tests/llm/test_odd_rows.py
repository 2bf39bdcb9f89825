"""Null and repeated ids, null and empty texts, and column names that the operators use themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortstar.llm import (
    decontamination,
    html_extraction,
    language_id,
    licenses,
    packing,
    simhash_dedup,
    substring_dedup,
    suffix_dedup,
    topk_search,
    warc,
)

LONG = " ".join(f"w{i}" for i in range(300))
CLASHING = ("key", "row", "kept", "covered", "pending", "fp", "lang_pred", "score", "count", "word", "host", "sha1", "given", "own",
            "core", "blocks", "lo")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, LONG), (1, LONG), (2, LONG), (None, LONG), (None, None), (3, ""), (4, None), (5, "a"), (6, "été déjà vu")]
    return spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"),
        *(F.lit("x").alias(c) for c in CLASHING))


def ids(df, column="doc_id"):
    return sorted((r[column] for r in df.collect()), key=lambda x: (x is not None, x))


EVERY_ID = [None, None, 1, 1, 2, 3, 4, 5, 6]


def test_repeats_are_judged_by_row(docs):
    in_bytes = suffix_dedup.repeated_bytes_report(docs, 400).collect()
    in_words = substring_dedup.repeated_words_report(docs, 35).collect()
    for found, size, unit in ((in_bytes, len(LONG), "n_bytes"), (in_words, 300, "n_words")):
        assert len(found) == len(EVERY_ID)
        assert sorted(r.n_removed for r in found) == [0] * 5 + [size] * 4
        assert all(r.n_removed in (0, r[unit]) for r in found)


def test_near_duplicates_and_languages_keep_every_row(docs):
    assert ids(simhash_dedup.near_duplicate_report(docs)) == EVERY_ID
    assert ids(language_id.identify(docs, language_id.fit(docs))) == EVERY_ID


def test_packing_places_every_row(docs, monkeypatch):
    monkeypatch.setattr(packing, "encoder", lambda path: lambda text: b"\1\0\0\0" * len(text.split()))
    pieces = packing.pack(docs, "unused").collect()
    assert sum(p.length for p in pieces) == 4 * 300 + 1 + 3 + len(EVERY_ID)


def test_items_are_reported_once_per_document_id(spark, docs):
    items = spark.createDataFrame([(1, LONG[:200]), (None, "a"), (2, None), (3, ""), (3, "")], "item_id long, text string")
    assert ids(decontamination.contaminated(docs, items)) == [None, 1, 2]
    assert ids(decontamination.without_contaminated(docs, items)) == [None, 3, 4, 5, 6]


def test_pages_licences_and_archives_keep_every_row(docs):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.col("text").alias("html"), *CLASHING[:11])
    assert ids(html_extraction.main_text(pages), "page_id") == EVERY_ID
    assert ids(warc.read_archives(warc.write_archives(pages)), "page_id") == EVERY_ID
    assert licenses.scan(docs.withColumn("path", F.concat(F.lit("a/"), "doc_id"))).count() == len(EVERY_ID)


def test_vectors_that_share_an_id_all_count(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, []), (100, [0.5, 0.5]),
            (100, [3.0, 0.0]), (200, [float("nan"), 0.0]), (5, [0.0, 1.0]), (5, [0.0, 0.5])]
    vectors = topk_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, v array<float>"), "vec_id", "v", scale=2)
    found = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in topk_search.top_k(vectors, vectors.where("id % 100 = 0"), k=10).collect())
    small = [(1, 1, 6), (2, 1, 6), (3, 100, 6), (4, 5, 2), (5, 5, 1)]
    large = [(1, 1, 12), (2, 1, 12), (3, 100, 6), (4, 5, 0), (5, 5, 0)]
    assert found == sorted((100, *r) for r in small + large)


def test_stages_keep_columns_and_one_row_of_each_group(spark, docs, scratch):
    spark.createDataFrame([(1, LONG[:200])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        left[name] = [(r.doc_id, r.text) for r in kept.collect()]
    assert {text for _, text in left["language"]} == {LONG, "a", "été déjà vu"}
    assert sorted(text or "" for _, text in left["near_duplicates"]) == ["", "a", LONG, "été déjà vu"]
    assert sorted(text or "" for _, text in left["repeats"]) == ["", "", "", "a", "été déjà vu"]
    assert LONG not in {text for _, text in left["benchmark"]}
