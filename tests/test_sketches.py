"""Approximate statistics stay within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from textmill.plans import sketch_queries, text_queries


def test_quantiles_and_distinct(spark):
    folder = data_dir("sf0.01")
    tokens = text_queries.tokens_default(spark, folder).select(F.size("tokens").alias("n")).toPandas()["n"]
    n = len(tokens)
    for r in sketch_queries.approx_token_count_quantiles(spark, folder).collect():
        share = (tokens <= r.tokens_est).sum()
        assert (r.p - 0.01) * n <= share <= (r.p + 0.01) * n + 1
    exact = text_queries.document_frequency(spark, folder).count()
    est = {r.analyser: r.distinct_terms_est for r in sketch_queries.approx_distinct_terms(spark, folder).collect()}
    assert abs(est["default"] - exact) <= 0.05 * exact


def test_top_document_frequency(spark):
    folder = data_dir("sf0.01")
    truth = {r.term: r.df for r in text_queries.document_frequency(spark, folder).collect()}
    n = text_queries.tokens_default(spark, folder).count()
    top = sketch_queries.approx_top_document_frequency(spark, folder, k=20).collect()
    assert [r["rank"] for r in top] == list(range(1, 21))
    assert [r.df_est for r in top] == sorted((r.df_est for r in top), reverse=True)
    assert all(abs(r.df_est - truth[r.term]) <= 0.01 * n for r in top)
    kth = sorted(truth.values(), reverse=True)[19]
    assert {t for t, df in truth.items() if df > kth + 0.02 * n} <= {r.term for r in top}
