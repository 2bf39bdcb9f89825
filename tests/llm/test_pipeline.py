"""The corpus pipeline over small documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from cohortstar.llm.storage import stored


def test_each_stage_acts_and_keeps_clean_documents(spark, scratch):
    rng = random.Random(12)
    english = "the of and to in is that for with was on by are from this have not they which at".split()
    french = "le la les des une dans pour que qui sur est avec pas plus sont aux mais nous vous elle".split()

    def prose(words, n):
        return " ".join("".join(rng.choices("aeioustr", k=3)) + " " + rng.choice(words) for _ in range(n))

    rows = [(i, prose(french if i % 3 == 0 else english, 120), "fr" if i % 3 == 0 else "en") for i in range(60)]
    item, passage = prose(english, 12), "é" + prose(english, 110)
    rows += [(100, rows[1][1], "en"), (101, "123 456", "en"), (102, None, None), (103, "", "en"),
             (104, f"{prose(english, 60)} {item} {prose(english, 60)}", "en"), (105, f"{prose(english, 80)} {passage}", "en"),
             (106, f"{passage} {prose(english, 80)}", "en")]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left, at = {}, spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, at = at.columns, stored(stage(spark, at, scratch), name)
        left[name] = {r.doc_id for r in at.collect()}
        assert name == "packing" or at.columns == before
    everyone = {i for i, *_ in rows}
    assert left["language"] == everyone - {101, 102, 103}
    assert left["near_duplicates"] == left["language"] - {100}
    assert left["repeats"] == left["near_duplicates"]
    assert left["benchmark"] == left["packing"] == left["repeats"] - {104}


def test_repeated_passages_go_and_line_breaks_stay(spark):
    """Made-up texts: 51 words in fewer than 400 bytes, and a text without spaces, each in two documents."""
    rng = random.Random(4)

    def prose(n):
        return " ".join("".join(rng.choices("aeioustr", k=4)) for _ in range(n))

    passage, unspaced = prose(51), "".join(rng.choices("aeioustr", k=500))
    own = [f"{prose(20)}\n{prose(20)}\n\n" for _ in range(5)]
    texts = [own[0] + passage, f"{own[1]}{passage}\n{own[2]}", f"{own[3]}{unspaced}", f"{own[4]}{unspaced}", f"\n{passage}\n"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    left = {r.doc_id: (r.text.rstrip(), r.n_chars - len(r.text)) for r in corpus_pipeline.repeats_removed(spark, docs, "").collect()}
    assert len(passage) < 400
    assert left == {i: (t.rstrip(), 0) for i, t in enumerate([own[0], own[1] + own[2], own[3], own[4]])}


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
