"""Lloyd's k-means on sparse term-count vectors, run to an exact fixed point.

Documents are dealt into parts of bounded size.  In each round a part gets the centroids' entries for its own
terms only, finds the nearest centroid of each of its documents and adds up its members' vectors by cluster.
So what a round moves grows with the entries, not with their products with the clusters, and neither vectors
nor centroids pass through one machine.  A distance is ``|x|^2 - 2 x.c + |c|^2``; ties go to the lower cluster
number, centroids are the means of their members, and iteration stops when no assignment changes.

A large collection starts from the clusters of some of its documents, which leaves fewer rounds over all of them.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.session import shared_dir

# Ship this module's functions by value, so Python workers need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Entries of a part times clusters, about; 8 bytes each.
PART_CELLS = 1 << 21
# Documents that the first clusters of a larger collection are learnt from.
START_DOCS = 20_000
# A row is a document with its cluster, or without a document the sum of a cluster's members for one term.
ASSIGNED = "doc_id long, cluster int, term_id int, value double"


def initial_assignment(vectors: DataFrame, k: int, seed: int) -> DataFrame:
    """``doc_id, cluster`` for ``k`` seed documents, chosen by a seeded hash."""
    order = Window.orderBy("h", "doc_id")
    return _first_documents(vectors, k, seed).select("doc_id", (F.row_number().over(order) - 1).cast("int").alias("cluster"))


def _first_documents(vectors: DataFrame, n: int, seed: int) -> DataFrame:
    hashed = vectors.select("doc_id", F.xxhash64(F.col("doc_id"), F.lit(seed)).alias("h"))
    return hashed.orderBy("h", "doc_id").limit(n)


def centroids(sums: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """``term_id, clusters, means``: the entries of the clusters' mean vectors, one row for each term."""
    n = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("cluster"))
    # Dealt by term once: both groupings and the join with the parts' terms find the rows in place.
    total = sums.repartition("term_id").groupBy("term_id", "cluster").agg(F.sum("value").alias("s"))
    return total.groupBy("term_id").agg(F.collect_list(F.struct("cluster", (F.col("s") / n).alias("mean"))).alias("c")).select(
        "term_id", F.col("c.cluster").alias("clusters"), F.col("c.mean").alias("means"))


def _nearest(k: int, norms: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Assign the documents of a part; ``norms`` has every centroid's squared length, infinite for unused clusters."""

    def work(vectors: pa.Table, cents: pa.Table) -> pa.Table:
        if not vectors.num_rows:
            return pa.Table.from_batches([], pa.schema([
                ("doc_id", pa.int64()), ("cluster", pa.int32()), ("term_id", pa.int32()), ("value", pa.float64())]))
        vectors, cents = vectors.combine_chunks(), cents.combine_chunks()
        length = pc.list_value_length(vectors["terms"]).to_numpy()
        value = pc.list_flatten(vectors["values"]).to_numpy()
        terms, term = np.unique(pc.list_flatten(vectors["terms"]).to_numpy(), return_inverse=True)
        means = np.zeros((len(terms), k))
        row = np.repeat(np.searchsorted(terms, cents["term_id"].to_numpy()), pc.list_value_length(cents["clusters"]).to_numpy())
        means[row, pc.list_flatten(cents["clusters"]).to_numpy()] = pc.list_flatten(cents["means"]).to_numpy()
        dots = np.add.reduceat(means[term] * value[:, None], np.cumsum(length) - length)
        cluster = np.argmin(norms - 2 * dots, axis=1)
        key, at = np.unique(np.repeat(cluster, length) * len(terms) + term, return_inverse=True)
        docs, sums = len(cluster), len(key)
        return pa.table({
            "doc_id": pa.chunked_array([vectors["doc_id"].combine_chunks(), pa.nulls(sums, pa.int64())], pa.int64()),
            "cluster": pa.array(np.concatenate((cluster, key // len(terms))), pa.int32()),
            "term_id": pa.chunked_array([pa.nulls(docs, pa.int32()), pa.array(terms[key % len(terms)], pa.int32())]),
            "value": pa.chunked_array([pa.nulls(docs, pa.float64()), pa.array(np.bincount(at, value, sums))]),
        })

    return work


def _settle(vectors: DataFrame, assignment: DataFrame, k: int, entries: int) -> DataFrame:
    """Iterate from the clusters of some documents until the assignment of all ``vectors`` stays as it is."""
    parts = max(1, -(-entries * k // PART_CELLS))
    dealt = vectors.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")).checkpoint(eager=True)
    wanted = dealt.select(F.col("part").alias("to"), F.explode("terms").alias("term_id")).distinct().checkpoint(eager=True)
    first = vectors.join(assignment, "doc_id").select("cluster", F.explode(F.arrays_zip("terms", "values")).alias("e"))
    sums = first.select("cluster", "e.terms", F.col("e.values").alias("value")).withColumnRenamed("terms", "term_id")
    seen: list[int] = []
    while True:
        sizes = {r.cluster: r.n for r in assignment.groupBy("cluster").agg(F.count("*").alias("n")).collect()}
        cents = centroids(sums, sizes).checkpoint(eager=True)
        norms = np.full(k, np.inf)
        squares = cents.select(F.explode(F.arrays_zip("clusters", "means")).alias("e")).groupBy("e.clusters").agg(
            F.sum(F.col("e.means") * F.col("e.means")).alias("norm"))
        for r in squares.collect():
            norms[r.clusters] = r.norm
        sent = wanted.join(cents, "term_id")
        found = dealt.groupBy("part").cogroup(sent.groupBy("to")).applyInArrow(_nearest(k, norms), ASSIGNED).checkpoint(eager=True)
        assignment = found.where("doc_id is not null").select("doc_id", "cluster")
        sums = found.where("doc_id is null").select("cluster", "term_id", "value")
        state = assignment.agg(F.sum(F.xxhash64("doc_id", "cluster").cast("decimal(38,0)"))).first()[0]
        if seen and state == seen[-1]:
            return assignment
        if state in seen:
            raise RuntimeError("k-means assignments repeat without reaching a fixed point")
        seen.append(state)


def kmeans(entries: DataFrame, k: int = 20, seed: int = 0, start_docs: int = START_DOCS) -> DataFrame:
    """``doc_id, cluster`` at a fixed point of Lloyd's iteration over all documents.

    ``entries`` holds ``doc_id, term_id, value`` with one row per non-zero entry.  More than ``start_docs``
    documents start from the clusters that so many of them settle in.  Should rounding make the assignments
    return to an earlier state without settling, that is an error.
    """
    shared_dir(entries.sparkSession)
    listed = entries.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("term_id", "value"))).alias("e"))
    vectors = listed.select("doc_id", F.col("e.term_id").alias("terms"), F.col("e.value").alias("values")).checkpoint(eager=True)
    size = F.coalesce(F.sum(F.size("terms")), F.lit(0))
    docs, total = vectors.agg(F.count("*"), size).first()
    assignment = initial_assignment(vectors, k, seed).checkpoint(eager=True)
    if not docs:
        return assignment
    if docs > start_docs >= k:
        some = vectors.join(_first_documents(vectors, start_docs, seed), "doc_id", "left_semi").checkpoint(eager=True)
        assignment = _settle(some, assignment, k, some.agg(size).first()[0])
    return _settle(vectors, assignment, k, total)
