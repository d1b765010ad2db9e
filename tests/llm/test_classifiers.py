"""Held-out accuracy of the classifiers, and their results for odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from textmill.llm.line_quality import quality
from textmill.llm.tables import fold
from textmill.llm.toxicity import toxicity


@pytest.mark.parametrize("score, label, least", [(quality, "quality", 0.97), (toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, score, label, least):
    documents = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    held_out = fold(F.col("doc_id"), 4, 2)
    column = score(documents, labels.where(~held_out))
    judged = documents.where(held_out).select("doc_id", column.alias("score")).join(labels, "doc_id")
    assert judged.agg(F.avg(((F.col("score") >= 0.3) == (F.col(label) == 1)).cast("int"))).first()[0] >= least


@pytest.mark.parametrize("score, label", [(quality, "quality"), (toxicity, "toxic")])
def test_odd_rows_and_few_labels(spark, docs, no_docs, score, label):
    for rows in ([], [(1, 1)], [(i, i % 2) for i in range(60)] + [(None, 1), (3, None)]):
        labels = spark.createDataFrame(rows, f"doc_id long, {label} int")
        scores = [r[0] for r in docs.select(score(docs, labels)).collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert no_docs.select(score(no_docs, labels)).count() == 0
