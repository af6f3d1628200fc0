"""Turns a folder's documents into training sequences: clean, without copies or secrets, and packed.

Each stage gets the documents that the one before kept, and all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockline.llm import exact, jaccard, packing, quality, secrets
from flockline.llm.queries import END_ID
from flockline.llm.storage import written
from flockline.llm.tokens import tokenizer_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules of their language and source reject."""
    return quality.judge(docs).where("kept").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of equal texts."""
    return exact.mark_copies(docs).where("kept").select(*docs.columns)


def keep_one_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group that links of similarity connect."""
    similar = jaccard.components(docs).where("doc_id != component_id").select("doc_id").distinct()
    return jaccard.without_ids(docs, written(similar, "similar"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets by a mark; every document stays."""
    return secrets.redact(docs, written(secrets.scan(docs).where("is_secret"), "secrets"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 1024."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), END_ID)


STAGES = [
    ("quality_rules", keep_good),
    ("exact_dedup", keep_one_copy),
    ("ngram_jaccard_join", keep_one_similar),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
