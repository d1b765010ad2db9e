"""Clustering the feature matrix, the analysis the features were built for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators.kmeans import kmeans
from textmill.operators.ranking import top_k_per_group
from textmill.plans.feature_queries import lookup_side, feature_vectors, published_dictionary
from textmill.session import shared_dir


def unit_entries(vectors: DataFrame) -> DataFrame:
    """``doc_id, term_id, value`` of each non-empty vector scaled to unit length."""
    nonempty = vectors.where(F.size("indices") > 0)
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x * x))
    scaled = nonempty.select("doc_id", "indices", F.transform("values", lambda v: v / norm).alias("values"))
    return scaled.select("doc_id", F.explode(F.arrays_zip("indices", "values")).alias("e")).select(
        "doc_id", F.col("e.indices").alias("term_id"), F.col("e.values").alias("value")
    )


def kmeans_page_clusters(spark: SparkSession, folder: str, k: int = 20, seed: int = 0) -> DataFrame:
    """k-means clusters of the documents' unit-length term-count vectors."""
    return kmeans(unit_entries(feature_vectors(spark, folder)), k=k, seed=seed)


def cluster_top_terms(spark: SparkSession, folder: str, k: int = 20, seed: int = 0, top: int = 10) -> DataFrame:
    """Per cluster, the dictionary terms most over-represented in it.

    A term's lift is its share of the cluster's term counts divided by its share
    of all term counts; only terms found in at least two of the cluster's
    documents (or in its only document) are ranked.
    """
    shared_dir(spark)
    vectors = feature_vectors(spark, folder).checkpoint(eager=True)
    clusters = kmeans(unit_entries(vectors), k=k, seed=seed)
    counts = vectors.select("doc_id", F.explode(F.arrays_zip("indices", "values")).alias("e")).select(
        "doc_id", F.col("e.indices").alias("term_id"), F.col("e.values").alias("tf")
    )
    per_term = (
        counts.join(clusters, "doc_id")
        .groupBy("cluster", "term_id")
        .agg(F.sum("tf").alias("ctf"), F.count(F.lit(1)).alias("docs"))
        .checkpoint(eager=True)
    )
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    cluster_tot = per_term.groupBy("cluster").agg(F.sum("ctf").alias("ctot"))
    global_term = per_term.groupBy("term_id").agg(F.sum("ctf").alias("gtf"))
    global_tot = per_term.agg(F.sum("ctf").alias("gtot")).withColumn("_k", F.lit(1))
    scored = (
        per_term.join(sizes, "cluster")
        .join(cluster_tot, "cluster")
        .join(global_term, "term_id")
        .withColumn("_k", F.lit(1))
        .join(F.broadcast(global_tot), "_k")
        .where((F.col("docs") >= 2) | (F.col("size") == 1))
        .select(
            "cluster",
            "term_id",
            "docs",
            ((F.col("ctf") / F.col("ctot")) / (F.col("gtf") / F.col("gtot"))).alias("lift"),
        )
    )
    ranked = top_k_per_group(
        scored, ["cluster"], [F.col("lift").desc(), F.col("term_id").asc()], top, F.col("term_id")
    )
    return ranked.join(lookup_side(published_dictionary(spark, folder)), "term_id", "left").select(
        "cluster", "rank", "term_id", "term", "docs", "lift"
    )
