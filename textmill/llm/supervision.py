"""What the trained text classifiers share: the labelled sample, calibration and scoring columns."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.wordbatch import split_by_bytes

# Scores are shifted so that this value separates the classes best.
DECISION = 0.3


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int = 4000, max_chars: int = 50_000
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Texts for training (column text), their 0/1 labels, and weights that restore the class shares.

    At most ``per_class`` documents of each class are taken, in the order of a hash of their id, none
    longer than ``max_chars``; so the sample is bounded whatever the size of the tables.  Rows without
    a text, an id or a label are left out.
    """
    truth = labels.select("doc_id", F.col(label).alias("label")).where("label in (0, 1)")
    shares = {r["label"]: r["count"] for r in truth.groupBy("label").count().collect()}
    sized = docs.select("doc_id", F.length("text").alias("chars")).where(F.col("chars") <= max_chars)
    known = sized.select("doc_id").join(truth, "doc_id").distinct()
    first, second = (known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id")).limit(per_class) for c in (0, 1))
    # Texts join the chosen ids, which are few, so that no more texts than needed travel.
    chosen = docs.select("doc_id", "text").where(F.length("text") <= max_chars).join(
        F.broadcast(first.union(second)), "doc_id").dropDuplicates(["doc_id", "label"])
    table = chosen.select("doc_id", "text", F.col("label").cast("int").alias("label")).toArrow().sort_by("doc_id")
    table = table.combine_chunks()
    y = table["label"].to_numpy().astype(float)
    weight = np.ones(len(y))
    for c in (0, 1):
        if (y == c).any():
            weight[y == c] = shares[c] / (y == c).sum()
    batch = table.to_batches()[0] if len(y) else pa.record_batch({"text": pa.array([], pa.string())})
    return batch, y, weight / max(weight.mean() if len(y) else 1.0, 1e-9)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def best_cut(logits: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    """The cut between two neighbouring logits that gives the best mean recall of both classes, in
    the middle of the widest gap when several do; 0 when only one class is present."""
    if not len(y) or y.min() == y.max():
        return 0.0
    order = np.argsort(logits)
    x, y, weight = logits[order], y[order], weight[order]
    good, bad = weight * y, weight * (1 - y)
    gain = np.cumsum(bad)[:-1] / bad.sum() - np.cumsum(good)[:-1] / good.sum()
    gap = np.diff(x)
    best = np.flatnonzero((gain >= gain[gap > 0].max() - 1e-12) & (gap > 0)) if (gap > 0).any() else []
    if not len(best):
        return 0.0
    i = best[np.argmax(gap[best])]
    return float(x[i] + x[i + 1]) / 2


def shifted(logits: np.ndarray, cut: np.ndarray | float) -> np.ndarray:
    """Probabilities in which a logit at ``cut`` becomes the decision value."""
    return sigmoid(logits - cut + np.log(DECISION / (1 - DECISION)))


def score_column(text: Column, score: Callable[[pa.RecordBatch], np.ndarray]) -> Column:
    """A double column: ``score`` of whole texts, called on byte-bounded slices (column text)."""

    def run(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        parts = [score(part) for part in split_by_bytes(batch, "text")]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double")(text)
