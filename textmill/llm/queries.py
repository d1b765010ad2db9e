"""The operators of this package over whole tables: each query takes a session and the folder of
the tables, and reduces its operator's output to ids, figures and digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm import (
    byte_pairs, centroids, decontamination, importance_sampling, language_model, line_quality, near_duplicates, packing,
    quality_rules, text_search, token_counts, toxicity, web_archive,
)
from textmill.llm.tables import fold


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_json(name: str) -> str:
    """The text of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _scored(documents: DataFrame, held_out, score) -> DataFrame:
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of those outside the held-out seventh."""
    scores = language_model.text_scores(_documents(spark, folder), ~fold(F.col("doc_id"), 7, 2))
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents by BM25 for each document whose id is a multiple of 50."""
    documents = _documents(spark, folder)
    queries = documents.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return text_search.top_documents(documents, queries)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out fifth."""
    documents, held_out = _documents(spark, folder), fold(F.col("doc_id"), 5, 0)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return _scored(documents, held_out, line_quality.quality(documents, labels))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out quarter."""
    documents, held_out = _documents(spark, folder), fold(F.col("doc_id"), 4, 2)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return _scored(documents, held_out, toxicity.toxicity(documents, labels))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and the verdict of the weakly supervised rules."""
    return quality_rules.quality_verdicts(_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to WARC bundles and read back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    place = web_archive.archive_folder(pages)
    return web_archive.read_archive(web_archive.write_archive(pages, place), place).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded with the byte-level vocabulary."""
    return byte_pairs.encoding_digests(_documents(spark, folder), tokenizer_json("byte_bpe_50k.json"))


def redacted_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document before and after its e-mail and internet addresses are removed."""
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    state = token_counts.counted(_documents(spark, folder), tokenizer, token_counts.redactions(F.col("text")))
    return token_counts.recounted(state, tokenizer).select("doc_id", "n_edits", "n_tokens", "new_tokens", "encoded_tokens")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.packed_sequences(_documents(spark, folder), tokenizer_json("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 % alike."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder), shingle_words=4)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with the nearest of eight centroids, after ten rounds of k-means."""
    return centroids.centroid_clusters(spark.read.parquet(f"{folder}/embeddings.parquet")).drop("centroid")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and which items."""
    found = decontamination.contamination(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents drawn by their likeness to the benchmark texts, ranked; the rest without a rank."""
    return importance_sampling.importance_sample(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
