"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before kept and the data folder; what it returns is written and read
again before the next one.  ``run`` applies all of them to ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fabline.llm import near_duplicates, packing, quality_model, quality_rules, secrets
from fabline.llm.jobs import tokenizer_file
from fabline.session import materialize


def score_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier scores as poor."""
    return quality_model.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves or are far from usual for their source."""
    return quality_rules.keep_usual(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80% of its five-word phrases."""
    return near_duplicates.drop_near_duplicates(docs, n=5, threshold=0.8)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark."""
    return secrets.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 1024 ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", score_quality),
    ("quality rules", apply_rules),
    ("near duplicates", deduplicate),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
