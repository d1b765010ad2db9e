"""Approximate corpus statistics with mergeable sketches.

Each estimate is a partial-then-final aggregate, so every task keeps a sketch
of fixed size and the shuffle carries one sketch per task rather than the
values themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.functions import analysis as A
from textmill.plans.text_queries import analyser_tokens, default_token_table, tokenized

QUANTILES = (0.5, 0.9, 0.99)
# Terms that a sketch of the most frequent ones holds.
ITEMS_TRACKED = 400_000


def approx_distinct_terms(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct terms of each analyser."""
    base = default_token_table(spark, folder)
    rows = None
    for analyser in A.ANALYSERS:
        terms = base.select(F.explode(F.array_distinct(analyser_tokens(base, analyser))).alias("term"))
        est = terms.agg(
            F.lit(analyser).alias("analyser"),
            F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms_est"),
        )
        rows = est if rows is None else rows.unionByName(est)
    return rows


def approx_token_count_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Quantiles of the default token count per record (Greenwald-Khanna summaries)."""
    base = tokenized(spark, folder, "default")
    q = base.agg(
        F.percentile_approx(F.size("tokens"), list(QUANTILES), accuracy).alias("q")
    )
    return q.select(
        F.posexplode("q").alias("i", "tokens_est")
    ).select(
        F.element_at(F.array(*[F.lit(p) for p in QUANTILES]), F.col("i") + 1).alias("p"),
        F.col("tokens_est").cast("bigint").alias("tokens_est"),
    )


def approx_top_document_frequency(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` terms found in the most records, with their estimated document frequency.

    Every task keeps a frequent-items sketch of at most ``ITEMS_TRACKED`` terms, and only the sketches
    are merged.  An estimate is off by at most 1 % of the records while these have fewer than 2,900
    distinct terms on average.
    """
    terms = tokenized(spark, folder, "default").select(F.explode(F.array_distinct("tokens")).alias("term"))
    top = terms.agg(F.call_function("approx_top_k", "term", F.lit(k), F.lit(ITEMS_TRACKED)).alias("top"))
    ranked = F.array_sort(F.transform("top", lambda x: F.struct((-x["count"]).alias("n"), x["item"].alias("term"))))
    return top.select(F.posexplode(ranked).alias("i", "x")).select(
        (F.col("i") + 1).alias("rank"), "x.term", (-F.col("x.n")).alias("df_est")
    )
