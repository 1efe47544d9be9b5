"""Prepare a text corpus for training, one written stage after another.

Each stage takes (spark, docs, data_dir) and returns the table that the next one
reads. All but the last keep the columns of ``documents``:

1. quality rules reject junk and texts that are too short,
2. one document of each near-duplicate group stays,
3. credentials are replaced by a mark,
4. sources are mixed to their target weights, repeating documents if needed,
5. the mixed texts are encoded, which gives token counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import byte_pairs, mixing, quality_rules, secrets, simhash
from ledgerlens.llm.jobs import vocabulary_path
from ledgerlens.session import materialize, table_path


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.keep_good_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return secrets.redact_secrets(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mixed_rows(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return byte_pairs.encode_texts(docs, vocabulary_path())


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_by_source),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
