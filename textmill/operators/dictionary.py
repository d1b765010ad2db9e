"""Vocabulary building: document frequency, the rare-term filter and ranking.

Document frequency counts records, not page ids: a term is counted once per
record that contains it, so each record's tokens are deduplicated before they
are exploded, and the count is a partial-then-final hash aggregate, which
keeps frequent terms from piling up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.operators.ranking import dense_ids

DEFAULT_DF_THRESHOLD = 50


def distinct_terms(df: DataFrame, keys: list[str], tokens: str = "tokens") -> DataFrame:
    """One row per record and distinct token: ``*keys, term``."""
    return df.select(*keys, F.explode(F.array_distinct(tokens)).alias("term"))


def document_frequency(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """``term, df``: the number of rows whose token list contains the term."""
    return (
        df.select(F.explode(F.array_distinct(tokens)).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )


def frequent_terms(df_table: DataFrame, df_threshold: int = DEFAULT_DF_THRESHOLD) -> DataFrame:
    """Terms with df strictly above the threshold."""
    return df_table.where(F.col("df") > F.lit(df_threshold))


def rank_terms(freq: DataFrame) -> DataFrame:
    """``term_id, term, df`` with ids 0..n-1 by df descending, then term by code point."""
    ranked = dense_ids(freq.select("term", "df"), [F.col("df").desc(), F.col("term").asc()], "term_id")
    return ranked.select(F.col("term_id").cast("int").alias("term_id"), "term", F.col("df").cast("bigint").alias("df"))


def build_dictionary(df: DataFrame, tokens: str = "tokens", df_threshold: int = DEFAULT_DF_THRESHOLD) -> DataFrame:
    """The ranked vocabulary of a token table, materialised in the shared folder."""
    return rank_terms(frequent_terms(document_frequency(df, tokens), df_threshold))
