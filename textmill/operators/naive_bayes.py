"""Multinomial naive Bayes over very many classes, exact without scoring every pair.

Class c scores ``ln(n(c)/P) + sum(ln((T(c,t)+1) / (T(c)+V)))`` over the tokens t of a document.  Classes are
tried from the largest T(c) down, one block of bounded size at a time, which goes to all tasks.  For a document of
L tokens, m of them distinct, with the shares p of its own tokens, no class can score more than
``ln(n(c)/P) + L * (ln((T(c)+m) / (T(c)+V)) + sum(p * ln p))``: the sum is greatest where the class has
the tokens in the document's own shares.  The bound falls with T(c), so a document whose best score exceeds the bound
of the largest class left is done.  Small classes, which are the many, are mostly never scored.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.session import shared_dir

# Ship this module's functions by value, so Python workers need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Token counts in one block of classes (16 bytes each); a class is never cut.
BLOCK_COUNTS = 2_000_000
# Classes looked at when a block is chosen.
BLOCK_CLASSES = 4096
# Token and class pairs handled at a time for one document.
PAIRS = 1 << 20
# Scores closer than this share of their size are equal.
TIE = 1e-9

DOCUMENT = "doc_id long, tokens array<long>, counts array<long>, length long, own double"
BEST = "top double, category string, score double"


def class_scores(tokens: np.ndarray, counts: np.ndarray, model: tuple) -> np.ndarray:
    """The score of one document in every class of a block."""
    known, of_class, gain, prior, size = model
    low, high = np.searchsorted(known, tokens), np.searchsorted(known, tokens, "right")
    pairs, score = high - low, prior - counts.sum() * size
    place = np.cumsum(pairs)
    for first in range(0, int(place[-1]) if len(place) else 0, PAIRS):
        a, b = np.searchsorted(place - pairs, first), np.searchsorted(place - pairs, first + PAIRS)
        n = pairs[a:b]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[a:b], n)
        score = score + np.bincount(of_class[at], np.repeat(counts[a:b], n) * gain[at], len(prior))
    return score


def _scorer(shared: Broadcast) -> Callable:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, model = shared.value
        for batch in batches:
            tokens, counts = (np.asarray(batch.column(c).flatten()) for c in ("tokens", "counts"))
            start = np.concatenate(([0], np.cumsum(np.diff(np.asarray(batch.column("tokens").offsets)))))
            best = []
            for i, (top, name, score) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("top", "category", "score")))):
                scores = class_scores(tokens[start[i] : start[i + 1]], counts[start[i] : start[i + 1]], model)
                high = scores.max() if top is None else max(top, scores.max())
                least = high - TIE * abs(high)
                near = np.flatnonzero(scores >= least)
                found = [(names[near[0]], float(scores[near[0]]))] if len(near) else []
                found += [(name, score)] if top is not None and score >= least else []
                best.append((float(high), *min(found)))
            columns = [batch.column(i) for i in range(5)] + [pa.array(c, t) for c, t in zip(zip(*best), (pa.float64(), pa.string(), pa.float64()))]
            if best:
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return work


def _model(counts: DataFrame, block: list, documents: int, vocabulary: int) -> tuple:
    """Class names by code point and their token counts by token."""
    block = sorted(block, key=lambda r: r.category)
    numbered = counts.sparkSession.createDataFrame([(r.category, i) for i, r in enumerate(block)], "category string, number int")
    entries = counts.join(F.broadcast(numbered), "category").select("token", "number", "n").toArrow().sort_by("token")
    return [r.category for r in block], (
        entries["token"].to_numpy(), entries["number"].to_numpy(), np.log1p(entries["n"].to_numpy()),
        np.log(np.array([r.documents / documents for r in block])), np.log(np.array([float(r.total + vocabulary) for r in block])))


def suggest_categories(pages: DataFrame, block_counts: int = BLOCK_COUNTS) -> DataFrame:
    """doc_id, category and score: the likeliest category of every page that has none.

    ``pages`` has doc_id, categories (distinct names) and bag, an array of (value, n): the page's distinct tokens
    with their counts.  Pages with categories teach; tokens that none of them has are skipped.  Of equal scores the
    first category by code point wins.  Without pages that teach there are no rows.  ``pages`` is read several times,
    so pass a stored table.  Tokens are told apart by a 64-bit hash.
    """
    spark = pages.sparkSession
    shared_dir(spark)
    result = "doc_id long, category string, score double"
    taught = pages.where(F.size("categories") > 0)
    documents = taught.count()
    if not documents:
        return spark.createDataFrame([], result)
    token = F.xxhash64("e.value").alias("token")
    counts = taught.select(F.explode("categories").alias("category"), "bag").select("category", F.explode("bag").alias("e")).groupBy(
        "category", token).agg(F.sum("e.n").alias("n")).checkpoint(eager=True)
    vocabulary = counts.select("token").distinct().checkpoint(eager=True)
    distinct = vocabulary.count()
    totals = counts.groupBy("category").agg(F.sum("n").alias("total"), F.count("*").alias("entries"))
    classes = taught.select(F.explode("categories").alias("category")).groupBy("category").agg(F.count("*").alias("documents")).join(
        totals, "category", "left").na.fill(0, ["total", "entries"]).checkpoint(eager=True)

    asked = pages.where(F.size("categories") == 0)
    known = asked.select("doc_id", F.explode("bag").alias("e")).select("doc_id", token, F.col("e.n").alias("n")).join(
        vocabulary, "token", "left_semi").groupBy("doc_id").agg(F.collect_list(F.struct("token", "n")).alias("e"))
    length = F.aggregate("e", F.lit(0).cast("long"), lambda s, x: s + x["n"])
    own = F.aggregate("e", F.lit(0.0), lambda s, x: s + x["n"] * F.log(x["n"] / F.col("length")))
    none = F.array().cast("array<struct<token:long,n:long>>")
    waiting = asked.select("doc_id").join(known, "doc_id", "left").withColumn("e", F.coalesce("e", none)).withColumn("length", length)
    waiting = waiting.select(
        "doc_id", F.transform("e", lambda x: x["token"]).alias("tokens"), F.transform("e", lambda x: x["n"]).alias("counts"), "length",
        own.alias("own"), F.lit(None).cast("double").alias("top"), F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("double").alias("score")).checkpoint(eager=True)

    done = []
    left = classes
    while True:
        head = left.orderBy(F.desc("total"), "category").limit(BLOCK_CLASSES).collect()
        sizes = np.cumsum([r.entries for r in head])
        block = head[: max(1, int((sizes <= block_counts).sum()))]
        shared = spark.sparkContext.broadcast(_model(counts, block, documents, distinct))
        waiting = waiting.mapInArrow(_scorer(shared), f"{DOCUMENT}, {BEST}").checkpoint(eager=True)
        shared.destroy()
        last = block[-1]
        left = classes.where((F.col("total") < last.total) | ((F.col("total") == last.total) & (F.col("category") > last.category)))
        total, most = left.agg(F.max("total"), F.max("documents")).first()
        if total is None:
            break
        fit = F.log((F.lit(float(total)) + F.size("tokens")) / F.lit(float(total + distinct)))
        bound = F.lit(float(np.log(most / documents))) + F.when(F.col("length") == 0, 0.0).otherwise(F.col("length") * fit + F.col("own"))
        open_ = bound >= F.col("top") - 2 * TIE * F.abs("top")
        done.append(waiting.where(~open_))
        waiting = waiting.where(open_)
        if waiting.isEmpty():
            break
    for part in done:
        waiting = waiting.unionByName(part)
    return waiting.select("doc_id", "category", "score")
