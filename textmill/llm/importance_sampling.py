"""Drawing the documents that look most like a target corpus, by importance weights.

Word runs are hashed into buckets.  A bucket's gain is the logarithm of how much more often the target
uses it than the documents do, and a document's weight is the sum of the gains of its runs.  With Gumbel noise
from a hash of the id added, the highest scores are a weighted sample without replacement.

Scores are stored once.  Where the sample ends is found by counting: each job counts the rows below
several values between two bounds and so narrows the bounds, first for the score and then, among the rows that
tie there, for the id.  Only the rows drawn are sorted, over a range partitioning.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.tables import saved
from textmill.llm.wordbatch import Words, batch_mapper, letter_words, split_by_bytes, text_column
from textmill.operators.ranking import dense_ids

BUCKETS = 10_000
# Bounds that one counting job tests; each job narrows the search by this factor.
CUTS = 16


def run_buckets(words: Words, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: the bucket of every run, and the text it is from."""
    single = [w.encode() for w in words.distinct.to_pylist()]
    names, codes, owner = single, words.codes, words.text_of()
    for length in range(1, longest + 1):
        if length > 1:
            inside = owner[: max(len(owner) - length + 1, 0)] == owner[length - 1 :]
            pairs = codes[: len(inside)] * max(len(single), 1) + words.codes[length - 1 :]
            pairs, codes = np.unique(pairs, return_inverse=True)
            names = [names[p // len(single)] + b" " + single[p % len(single)] for p in pairs.tolist()]
        table = np.fromiter(map(zlib.crc32, names), np.int64, len(names)) % buckets
        kept = slice(None) if length == 1 else inside
        yield table[codes][kept], owner[: len(codes)][kept]


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts; every task sends at most one number per bucket."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in split_by_bytes(batch, "text"):
                for bucket, _ in run_buckets(letter_words(text_column(part)), longest, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used), "n": pa.array(total[used])})

    sums = texts.select("text").mapInArrow(work, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down."""
    s, t, buckets = own.astype(float), target.astype(float), len(own)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def _weighted(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = letter_words(text_column(batch))
        features, weight = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
        for bucket, owner in run_buckets(words, longest, len(gains)):
            features += np.bincount(owner, minlength=batch.num_rows)
            sums = np.concatenate((np.zeros(1, np.int64), np.cumsum(gains[bucket])))
            cut = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            weight += sums[cut[1:]] - sums[cut[:-1]]
        return pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(words.counts),
                                "n_features": pa.array(features), "weight": pa.array(weight)})

    return docs.mapInArrow(batch_mapper("text", work), "doc_id long, n_words long, n_features long, weight long")


def value_at(rows: DataFrame, column: str, place: int) -> tuple[int, int]:
    """The value of an integer column at ``place`` (from 1) in ascending order, and how many rows lie below it."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    below = 0
    while low < high:
        step = (high - low) // CUTS + 1
        cuts = list(range(low + step, high + 1, step))
        counts = rows.agg(*(F.count_if(F.col(column) < F.lit(c)) for c in cuts)).first()
        i = sum(n < place for n in counts)
        below = counts[i - 1] if i else below
        low, high = cuts[i - 1] if i else low, cuts[i] - 1 if i < len(cuts) else high
    return low, below


def first_rows(rows: DataFrame, order: list[str], n: int) -> Column:
    """True for the first ``n`` rows in ascending order of integer columns that together are unique.

    Needs 0 < n <= the number of rows.
    """
    chosen, tied = F.lit(False), F.lit(True)
    for column in order:
        value, below = value_at(rows.where(tied), column, n)
        chosen |= tied & (F.col(column) < F.lit(value))
        tied &= F.col(column) == F.lit(value)
        n -= below
    return chosen | tied


def importance_sample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
    buckets: int = BUCKETS, seed: int = 2024,
) -> DataFrame:
    """doc_id, n_features, weight, score and rank, one row per row of ``docs`` (doc_id, text, ...).

    Features are the runs of 1 to ``longest`` words; words are runs of letters, digits and characters
    outside ASCII, A-Z lower-cased.  Of the rows with at least ``least_words`` words, ``percent`` per cent, rounded
    down, are drawn by descending score, ties to the smaller doc_id, and ranked from 1; the others have a null rank.
    Null and blank texts have no features and weight 0.  Repeated rows count and are drawn one by one, in any
    order.  A null doc_id comes after all others that tie and is hashed as empty text.  ``target`` needs a text
    column; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(share)))
    scored = _weighted(docs, gains, longest).select("*", (F.col("weight") + noise).alias("score")).select(
        "*", (-F.col("score")).alias("place"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("named"),
        F.monotonically_increasing_id().alias("row"))
    scored = saved(scored, "importance-scores")

    fit = F.col("n_words") >= least_words
    drawn = percent * scored.where(fit).count() // 100
    out = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*out, F.lit(None).cast("long").alias("rank"))
    order = ["place", "named", "row"]
    chosen = fit & first_rows(scored.where(fit), order, drawn)
    ranked = dense_ids(scored.where(chosen).select(*out, *order), [F.col(c) for c in order], "rank")
    rest = scored.where(~chosen).select(*out, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*out, (F.col("rank") + 1).alias("rank")).unionByName(rest)
