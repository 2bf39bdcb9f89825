"""Packing by an exact round trip; language identification by held-out accuracy."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortstar.llm import language_id, packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_encoder_equals_the_tokenizer():
    rng = random.Random(6)
    plain, encode = Tokenizer.from_file(TOKENIZER), packing.Encoder(TOKENIZER)
    pool = ["a", "The", "the", "'s", "don't", " ", " ", "\n", "\t", "　", "12", "?!", "é", "漢字", "\U0001f600", "  ", "%%%"]
    for _ in range(2000):
        text = "".join(rng.choices(pool, k=rng.randint(0, 30)))
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_every_token_is_packed_once(spark, monkeypatch):
    """Made-up texts, from null to many windows long."""
    rng = random.Random(8)
    words = "river stone cloud maple copper lantern quiet seven".split()
    texts = dict(enumerate([None, "", " ", "one"] + [" ".join(rng.choices(words, k=rng.choice([3, 40, 200, 3000])))
                                                     for _ in range(80)]))
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, start string").repartition(2)
    plain = Tokenizer.from_file(TOKENIZER)
    ids = {k: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for k, t in texts.items()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, TOKENIZER, window=256).collect():
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert zlib.crc32(part.tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        by_doc[r.doc_id].append((r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for spans, sizes in ((by_doc, {k: len(v) for k, v in ids.items()}), (by_sequence, None)):
        for key, parts in spans.items():
            at = 0
            for start, length in sorted(parts):
                assert start == at and length > 0
                at += length
            assert at <= 256 if sizes is None else at == sizes[key]
    assert set(by_doc) == set(texts)
    assert sum(sum(x for _, x in p) < 256 for p in by_sequence.values()) <= 2


def test_neighbours_share_rare_words():
    shard = packing.Shard([np.array(x) for x in ([1, 2, 9], [1, 2, 3], [1, 4, 9], [1, 5, 6])])
    assert shard.neighbours(2)[:2].tolist() == [2, 0]


def test_related_documents_meet_from_anywhere_in_the_corpus(spark):
    """Made-up pairs that share a rare word, 2,000 rows apart, in windows for about two documents."""
    rng, half = random.Random(5), 2000
    common = "river stone cloud maple copper lantern quiet seven".split()
    rare = ["".join(rng.choices("bcdfgklmnprstvz", k=12)) for _ in range(half)]
    texts = [" ".join([*rng.choices(common, k=4), rare[i % half], rare[i % half]]) for i in range(2 * half)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    sequences = defaultdict(set)
    for r in packing.pack(docs, TOKENIZER, window=64).collect():
        sequences[r.sequence_id].add(r.doc_id % half if r.doc_id < half else ~(r.doc_id % half))
    met = {i for held in sequences.values() for i in held if ~i in held and i >= 0}
    assert len(met) > half // 2


def test_weights_count_the_whole_corpus():
    few = [np.array(x) for x in ([1, 2], [1, 3], [2, 3])]
    # Of the whole corpus, most documents hold 1 and few hold 2.
    assert packing.Shard(few, packing.Corpus(100, 2.0, np.array([0, 90, 2, 50]))).neighbours(0)[1] == 2
    assert packing.Shard(few, packing.Corpus(100, 2.0, np.array([0, 2, 90, 50]))).neighbours(0)[1] == 1


def test_held_out_accuracy(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language_id.fit(docs.where(~held))
    rows = language_id.identify(docs.where(held), model).select("lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_and_empty_input(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 %", None), (4, "the cat", "en"), (5, "le chat", "fr"), (6, "é", None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, score int")
    out = {r.doc_id: r for r in language_id.identify(docs, language_id.fit(docs)).collect()}
    assert [out[k].lang_pred == "und" for k in range(1, 7)] == [True, True, True, False, False, False]
    assert out[3].score == 0 and out[4].lang_pred == "en"
    none = language_id.fit(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, none).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), none).count() == 0


def test_languages_made_of_copies_are_learned(spark):
    """One English text 3,000 times beside made-up sentences of French words; copies never exceed the sample."""
    rng = random.Random(9)
    french = "le chat mange une pomme dans la grande maison avec des amis et du fromage rouge".split()
    english = "the quick brown fox jumps over the lazy dog while nobody was watching them"
    rows = [(english, "en")] * 3000 + [(" ".join(rng.choices(french, k=12)), "fr") for _ in range(3000)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    told = language_id.identify(docs, language_id.fit(docs, per_language=100)).groupBy("lang", "lang_pred").count().collect()
    assert {(r.lang, r.lang_pred): r["count"] for r in told} == {("en", "en"): 3000, ("fr", "fr"): 3000}


@pytest.mark.parametrize("texts", [["ab", "", "b"], ["a"], ["", "x y"]])
def test_grams_stay_within_a_text(texts):
    together = language_id.grams(texts)
    for i, text in enumerate(texts):
        alone = language_id.grams([text])
        assert sorted(alone[0]) == sorted(together[0][together[1] == i])
