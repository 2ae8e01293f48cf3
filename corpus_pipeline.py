"""Prepare the documents of a folder for language-model training.

``STAGES`` lists the steps in order. Each is a function of ``(spark, docs, data_dir)`` that
works on all documents the step before has kept: toxic documents go, one document of each
group of near copies stays, passages that an earlier document has are cut out, the sources are
mixed to their weights, and the texts become token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm import byte_bpe, mixing, near_duplicates, repeated_passages, toxicity
from transitlens.plans.workspace import run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't predicted toxic."""
    return toxicity.remove_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with at least 80% of their five-word runs in common."""
    return near_duplicates.remove_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 words that earlier ones have."""
    return repeated_passages.remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their share of all words."""
    return mixing.repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
