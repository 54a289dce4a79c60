"""Corpus jobs: each reads the tables of a data folder and applies one operator to all of their rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabline.llm import (bpe, embeddings, html_text, languages, licenses, near_duplicates, packing, passages, quality_model,
                         quality_rules, secrets)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it keeps within the limits of its language and source."""
    return quality_rules.rule_report(_table(spark, folder, "documents"))


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence that each document is, and licences that its lines grant."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word phrases."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), n=3, threshold=0.85)


def token_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of both."""
    return bpe.round_trip_digests(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labelled ones."""
    return quality_model.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in every document."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.9."""
    return embeddings.near_vectors(_table(spark, folder, "embeddings"))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from labelled ones."""
    return languages.label_languages(_table(spark, folder, "documents"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that stand more than once, as a digest."""
    left = passages.remove_repeated_passages(_table(spark, folder, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
