"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.llm import exact_dedup, jaccard_join, license_scan, mixing, packing, page_text, quality_classifier, quality_rules, sharding, token_counts, url_filter
from emberlens.llm.common import table


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    judged = quality_rules.judge_quality(table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard if there were one more."""
    return sharding.assign_shards(table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mixing.mix_sources(table(spark, folder, "documents")).select("doc_id", "source", "size", "source_size", "target", "taken")


def find_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of equal texts each document gives way to."""
    return exact_dedup.find_copies(table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of at most 4096."""
    return packing.pack_documents(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.group_near_copies(table(spark, folder, "documents"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return url_filter.judge_urls(table(spark, folder, "pages"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(table(spark, folder, "pages"))


def grade_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good; good ones are kept."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    grades = labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(
        (F.col("toxic") == 0) & (F.col("quality") == 1), 2).alias("grade"))
    return quality_classifier.grade_texts(docs, quality_classifier.train(docs, grades, 3), wanted=2)
