"""One function of ``(spark, data_dir)`` per corpus query.

Each reads the Parquet tables it needs from ``data_dir`` and applies one operator of this
subpackage to all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import (
    byte_bpe,
    fingerprints,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    sharding,
    toxicity,
    training_order,
    vector_search,
)
from transitlens.plans.workspace import run_dir


def _rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return vector_search.nearest_vectors(vectors, F.col("vec_id") % 50 == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic."""
    return toxicity.score_toxicity(_documents(spark, data_dir), _labels(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality."""
    return quality.score_quality(_documents(spark, data_dir), _labels(spark, data_dir))


def text_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it, with shards of nearly equal bytes."""
    return sharding.assign_shards(_documents(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return byte_bpe.token_digests(_documents(spark, data_dir), _rank_path())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of all sources by weight takes every document."""
    return mixing.mix_sources(_documents(spark, data_dir))


def version_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return fingerprints.fingerprint_versions(_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies: at least 85% of all three-word runs in common."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir), size=3, percent=85)


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier one already has."""
    return repeated_passages.kept_digests(_documents(spark, data_dir))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents written in training order, and where each document is."""
    return training_order.write_training_order(
        _documents(spark, data_dir), run_dir(spark, "training_order"), _rank_path()
    )
