"""One ready-to-run function per operator: reads its whole table from a folder, returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstar.llm import (
    decontamination,
    html_extraction,
    language_id,
    minhash,
    packing,
    simhash_dedup,
    substring_dedup,
    suffix_dedup,
    topk_search,
    vector_codes,
    vectors,
    warc,
    whitening,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 400-byte strings that occur twice."""
    return suffix_dedup.repeated_bytes_report(table(spark, data_dir, "documents"), length=400)


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 35-word passages that occur twice."""
    return substring_dedup.repeated_words_report(table(spark, data_dir, "documents"), length=35)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicate_report(table(spark, data_dir, "documents"), shingle=4, distance=4)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    whole = topk_search.whole_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=1024)
    return topk_search.top_k(whole, whole.where(F.col("id") % 100 == 0), k=10)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with up to five percent of their characters edited."""
    return decontamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), error_share=0.05)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its archive record gives it back."""
    index = warc.write_archives(table(spark, data_dir, "pages"), least_bytes=0)
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 1,024; the tokenizer is the one in the folder TOKENIZER_DIR names."""
    return packing.pack(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    docs = table(spark, data_dir, "documents").withColumn(
        "held_out", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2)
    model = language_id.fit(docs.where(~F.col("held_out")))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_extraction.main_text(table(spark, data_dir, "pages"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash fingerprint of every document, how well it stands an edit, and the document's near-duplicate group."""
    return minhash.fingerprint_report(table(spark, data_dir, "documents"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of every vector and the error it makes."""
    usable = vectors.usable_vectors(table(spark, data_dir, "embeddings"), "embedding")
    whole = usable.select("vec_id", "label", vectors.whole("embedding", scale=1024).alias("v"))
    return vector_codes.compression_report(whole, "vec_id", "v", "label")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the eight leading principal components, scaled to variance one."""
    usable = vectors.usable_vectors(table(spark, data_dir, "embeddings"), "embedding")
    whole = usable.select("vec_id", vectors.whole("embedding", scale=1024, shift=100000).alias("v"))
    return whitening.whitening_report(whole, "vec_id", "v", components=8)
