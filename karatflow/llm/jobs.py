"""The corpus jobs over a folder of tables: each reads its whole table and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatflow.llm import (byte_bpe, contamination, fill_in_middle, near_duplicates, packing, page_text, passages,
                           quality_model, quality_rules, secret_scan, sharding, vector_index)
from karatflow.session import ship_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a public tokenizer's file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and random strings in every document, to mask or review before training."""
    return secret_scan.secret_spans(table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of nearly equal bytes, so that training workers read equal amounts."""
    return sharding.document_shards(table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word runs."""
    return near_duplicates.similar_groups(table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth training on, by rules whose accuracies are estimated from the corpus."""
    return quality_rules.quality_verdicts(table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from those that people have labelled."""
    return quality_model.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector."""
    return vector_index.nearest_neighbours(table(spark, folder, "embeddings"), F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)))


def encode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as checksums."""
    return byte_bpe.token_digests(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.page_texts(table(spark, folder, "pages"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds too, with few words changed."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def pack_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024 tokens."""
    return packing.packed_pieces(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def move_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged so that a model learns to fill in its middle."""
    return fill_in_middle.middle_digests(table(spark, folder, "documents"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, which would spoil its results."""
    return contamination.contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
