"""Term weights of the feature matrix and what builds on them: similar pages and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators.neighbours import nearest_neighbours
from textmill.operators.topics import topic_mixtures
from textmill.plans.feature_queries import feature_vectors, published_dictionary
from textmill.session import shared_dir


def tfidf(vectors: DataFrame) -> DataFrame:
    """doc_id, term_id, tf and weight = tf * ln(N / df) of sparse count vectors (doc_id, indices, values).

    N counts all vectors, empty ones too; df counts those with the term.  Counts under 1 are left out.
    The vectors are read twice, so pass a stored table.
    """
    entries = vectors.select("doc_id", F.explode(F.arrays_zip("indices", "values")).alias("e")).select(
        "doc_id", F.col("e.indices").alias("term_id"), F.col("e.values").cast("int").alias("tf")).where("tf >= 1")
    frequency = entries.groupBy("term_id").agg(F.count("*").alias("df"))
    weight = F.col("tf") * F.log(F.lit(vectors.count()) / F.col("df"))
    return entries.join(frequency, "term_id").select("doc_id", "term_id", "tf", weight.alias("weight"))


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every count of the feature matrix weighted by how few documents have the term."""
    shared_dir(spark)
    return tfidf(feature_vectors(spark, folder).checkpoint(eager=True))


def similar_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` documents most similar to each by the cosine of their weighted terms."""
    return nearest_neighbours(tfidf_vectors(spark, folder), k)


def page_topics(spark: SparkSession, folder: str, topics: int = 20) -> DataFrame:
    """doc_id, topic, share and terms: every document with terms as a mixture of topics, whose shares sum to 1.

    ``terms`` names the topic's ten heaviest dictionary terms, the heaviest first.
    """
    mixtures, heaviest = topic_mixtures(feature_vectors(spark, folder), topics)
    named = heaviest.join(published_dictionary(spark, folder).select("term_id", "term"), "term_id", "left")
    ranked = F.array_sort(F.collect_list(F.struct("rank", F.coalesce("term", F.col("term_id").cast("string")).alias("term"))))
    terms = named.groupBy("topic").agg(F.transform(ranked, lambda t: t["term"]).alias("terms"))
    return mixtures.join(F.broadcast(terms), "topic").select("doc_id", "topic", "share", "terms")
