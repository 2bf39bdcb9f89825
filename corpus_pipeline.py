"""From raw documents to training sequences in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; `run` stores it
as Parquet before the next one reads it, so a lost executor repeats at most one
stage. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstar.llm import decontamination, language_id, packing, simhash_dedup, substring_dedup, suffix_dedup
from cohortstar.llm.storage import keyed, stored

LEAST_SCORE = 0.5


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language is more likely another than the best guess."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    told = language_id.identify(docs.select(others, "text"), language_id.fit(docs))
    kept = told.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return kept.select(*("text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    rows = keyed(docs)
    groups = simhash_dedup.near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"), shingle=4, distance=4)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return rows.join(first, "key", "left_semi").select("row.*")


def _shortened(docs: DataFrame, without: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` with the texts that ``without`` leaves; characters cut in two go whole, and so do documents left empty."""
    rows, kept = keyed(docs), F.col("kept").cast("string")
    whole = F.when(F.is_valid_utf8(kept), kept).otherwise(F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit("")))
    texts = rows.select(F.col("key").alias("doc_id"), "row.text")
    cut = stored(without(texts).select(F.col("doc_id").alias("key"), whole.alias("kept")), "cut")
    now = {"text": F.coalesce("kept", "row.text"), "n_chars": F.coalesce(F.length("kept"), "row.n_chars")}
    return rows.join(cut, "key", "left").where(F.col("kept").isNull() | F.col("kept").rlike(r"[^\x20\x09-\x0D]")).select(
        *(now.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def repeats_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words that occur twice, then 400-byte strings that do, as in scripts without spaces."""
    passages = _shortened(docs, lambda texts: substring_dedup.without_repeated_words(texts, length=35, keep_blanks=True))
    return _shortened(stored(passages, "passages"), lambda texts: suffix_dedup.without_repeats(texts, length=400))


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, up to five percent of its characters edited."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.without_contaminated(docs, items, error_share=0.05)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), window=1024)


STAGES = [
    ("language", identified_language),
    ("near_duplicates", one_of_each_group),
    ("repeats", repeats_removed),
    ("benchmark", decontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
