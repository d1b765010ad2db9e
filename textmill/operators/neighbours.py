"""The most similar documents of every document by cosine, without comparing all pairs.

A cosine is made up mostly of the terms that weigh most in both documents.  So each document is
entered under its heaviest terms, and documents meet where they share an entry.  A term found in
many documents would bring together too many: its entry is cut by a signature, one bit for the
side of a random plane on which a vector lies, so that similar vectors stay together.  The more
documents a term has, the more bits it uses, and each term starts at another bit.  What is still too
large, such as a crowd of equal vectors, is dealt by a hash.  The work therefore grows in proportion to the
number of documents.

Within a block all true cosines are computed from the whole vectors, so a reported similarity is exact;
only a neighbour that shares none of its blocks can be missed.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.session import shared_dir

# Ship this module's functions by value, so Python workers need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEAVIEST = 16
BLOCK = 256
# Columns of the dense slice in which a block is multiplied at a time.
SLICE = 4096


def signature(terms: pa.Array, weights: pa.Array) -> pa.Array:
    """64 bits per vector: on which side of 64 random planes it lies.

    A plane's coordinate for a term is the sign bit of a hash of both, the same in every task.
    """
    flat, values = np.asarray(terms.flatten()), np.asarray(weights.flatten())
    size = np.diff(np.asarray(terms.offsets))
    known, at = np.unique(flat, return_inverse=True)
    planes = np.array([np.random.default_rng(int(t) & 0xFFFFFFFF).choice((-1.0, 1.0), 64) for t in known]).reshape(-1, 64)
    out = np.zeros(len(terms), np.uint64)
    begin = np.cumsum(size) - size
    for i in np.flatnonzero(size):
        own = slice(begin[i], begin[i] + size[i])
        out[i] = np.packbits(values[own] @ planes[at[own]] > 0).view(">u8")[0]
    return pa.array(out.view(np.int64))


signature.__annotations__ = {"terms": pa.Array, "weights": pa.Array, "return": pa.Array}


def block_neighbours(table: pa.Table, k: int) -> pa.Table:
    """doc_id, similar_id and similarity: the ``k`` nearest of each document of one block."""
    table = table.combine_chunks()
    ids = table["doc_id"].to_numpy()
    terms, weights = table["terms"].combine_chunks(), table["weights"].combine_chunks()
    row = np.repeat(np.arange(len(ids)), np.diff(np.asarray(terms.offsets)))
    columns, column = np.unique(np.asarray(terms.flatten()), return_inverse=True)
    values, order = np.asarray(weights.flatten()), np.argsort(column, kind="stable")
    cosines = np.zeros((len(ids), len(ids)))
    for first in range(0, len(columns), SLICE):
        own = order[np.searchsorted(column[order], first) : np.searchsorted(column[order], first + SLICE)]
        part = np.zeros((len(ids), min(SLICE, len(columns) - first)))
        part[row[own], column[own] - first] = values[own]
        cosines += part @ part.T
    np.fill_diagonal(cosines, 0)
    near = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
    found = np.take_along_axis(cosines, near, axis=1)
    here, there = np.nonzero(found > 0)
    return pa.table({"doc_id": ids[here], "similar_id": ids[near[here, there]], "similarity": np.minimum(found[here, there], 1.0)})


def nearest_neighbours(weights: DataFrame, k: int = 10, heaviest: int = HEAVIEST, block: int = BLOCK) -> DataFrame:
    """doc_id, rank, similar_id and similarity for the ``k`` documents most similar to each.

    ``weights`` has doc_id, term_id and weight, each pair once.  Weights of 0 count for nothing, and
    a document without others is left out.  Equal similarities are ranked by similar_id.  A larger ``heaviest``
    or ``block`` finds more of the true neighbours at a cost in proportion.
    """
    shared_dir(weights.sparkSession)
    entry = F.struct(F.col("weight"), "term_id")
    vectors = weights.where("weight <> 0").groupBy("doc_id").agg(F.sort_array(F.collect_list(entry), asc=False).alias("e"))
    norm = F.sqrt(F.aggregate("e", F.lit(0.0), lambda s, x: s + x["weight"] * x["weight"]))
    vectors = vectors.select("doc_id", F.transform("e", lambda x: x["term_id"]).alias("terms"), "e", norm.alias("norm")).select(
        "doc_id", "terms", F.transform("e", lambda x: x["weight"] / F.col("norm")).alias("weights"))
    vectors = vectors.withColumn("signature", F.arrow_udf(signature, "long")("terms", "weights")).checkpoint(eager=True)

    entries = vectors.select("doc_id", "signature", F.explode(F.slice("terms", 1, heaviest)).alias("term"))
    sizes = entries.groupBy("term").agg(F.count("*").alias("n")).where("n > 1").select(
        "term", F.greatest(F.ceil(F.log2(F.col("n") / block)), F.lit(0)).cast("int").alias("bits"), F.pmod(F.hash("term"), F.lit(64)).alias("turn"))
    turned = F.expr("shiftleft(signature, turn) | shiftrightunsigned(signature, 64 - turn)")
    code = F.when(F.col("bits") == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", turned, 64 - F.col("bits")))
    coded = entries.join(sizes, "term").select("doc_id", "term", code.alias("code")).checkpoint(eager=True)
    parts = coded.groupBy("term", "code").agg(F.count("*").alias("n")).where("n > 1").select(
        "term", "code", F.ceil(F.col("n") / block).alias("parts"))
    dealt = coded.join(parts, ["term", "code"]).select(
        "doc_id", "term", "code", F.pmod(F.xxhash64("doc_id", "term"), F.col("parts")).alias("part"))

    def compare(table: pa.Table) -> pa.Table:
        return block_neighbours(table, k)

    found = dealt.join(vectors.select("doc_id", "terms", "weights"), "doc_id").groupBy("term", "code", "part").applyInArrow(
        compare, "doc_id long, similar_id long, similarity double")
    best = Window.partitionBy("doc_id").orderBy(F.desc("similarity"), "similar_id")
    return (
        found.repartition("doc_id").dropDuplicates(["doc_id", "similar_id"])
        .withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
        .select("doc_id", "rank", "similar_id", "similarity")
    )
