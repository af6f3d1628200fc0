"""The corpus operators as queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockline.llm import bpe, exact, jaccard, languages, packing, pages, phrases, quality, secrets, token_files, toxicity
from flockline.llm.storage import written
from flockline.llm.tokens import ids_crc32, tokenizer_path
from flockline.session import fresh_path

END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents as files and checks what they hold by document."""
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32(F.col("token_ids")).alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes all documents, decodes the ids again and returns digests of both."""
    texts = bpe.round_trip(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_path("byte_bpe_50k.json"))
    return texts.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences of 1024 tokens and returns where each piece went."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), END_ID)
    return pieces.select("doc_id", "piece", "start", "length", ids_crc32(F.col("token_ids")).alias("ids_crc32"), "sequence_id", "offset")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents of equal text; the one with the largest id stays."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return exact.mark_copies(documents, keep="largest").drop("text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures all documents and keeps those that pass the rules of their language and source."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    metrics = written(quality.with_metrics(documents).drop("text"), "metrics")
    return quality.judged(metrics, quality.thresholds(quality.sketches(metrics))).drop("lang", "source")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return pages.extract(table(spark, folder, "pages").select("page_id", "html")).drop("html")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents with a model of the labelled ones that are not held out."""
    documents, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    known = documents.join(F.broadcast(toxicity.chosen(labels.where(~held_out))), "doc_id")  # a few thousand rows
    scored = toxicity.score(documents, toxicity.train(known))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Finds secrets in all documents; the values themselves are not returned."""
    found = secrets.scan(table(spark, folder, "documents").select("doc_id", "source", "text"))
    return found.select("doc_id", "path", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score", "is_secret")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents that share three quarters of their five-word shingles, directly or over others."""
    return jaccard.components(table(spark, folder, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, by profiles of those with a known language that are not held out."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = languages.identify(documents.select("doc_id", "text"), languages.learn(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words of each language."""
    return phrases.collocations(table(spark, folder, "documents").select("text", "lang"))
