"""Jobs over the corpus tables ``documents``, ``labels``, ``pages`` and
``embeddings`` of a data folder. Each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (byte_pairs, fingerprints, mixing, page_text, quality_model, quality_rules, repeats,
                            secrets, simhash, vector_codes, vector_search, web_archive)
from ledgerlens.session import table_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def vocabulary_path() -> str:
    """The ranks file of the multilingual vocabulary in the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id in its group."""
    return simhash.duplicate_groups(_documents(spark, data_dir))


def additive_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited form, and how alike they are."""
    return fingerprints.edited_fingerprints(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mix_sources(_documents(spark, data_dir), carry=["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", "taken")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials."""
    return secrets.scan_texts(_documents(spark, data_dir))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    docs = _documents(spark, data_dir).select("doc_id", "lang", "source", "text")
    judged = quality_rules.judge_texts(docs, carry=["doc_id", "lang", "source"])
    return judged.select(
        "row.doc_id", F.col("m_n_words").alias("n_words"), F.col("m_word_chars").alias("word_chars"),
        F.col("m_n_symbols").alias("n_symbols"), F.col("m_n_dup_lines").alias("n_dup_lines"),
        F.col("m_n_repeat_words").alias("n_repeat_words"), "base_failed", "kept")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's encoding and decoding."""
    return byte_pairs.encode_texts(_documents(spark, data_dir), vocabulary_path())


def repeated_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur again."""
    return repeats.remove_repeats(_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learnt quality score of every document."""
    return quality_model.score_quality(
        _documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_pages(spark.read.parquet(table_path(data_dir, "pages")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as read back from newly written web archives."""
    return web_archive.archive_pages(spark, spark.read.parquet(table_path(data_dir, "pages"))).drop("url")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors to every fiftieth embedding."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return vector_search.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code and quantisation error of every embedding."""
    return vector_codes.compress_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
