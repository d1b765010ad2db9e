"""k-means over integer vectors, with centroids filtered by n-simplex projection.

A few pivot vectors span a simplex.  The distances of a vector to the pivots fix its place above
that simplex: coordinates in the space the pivots span, and one altitude over it.  These are worked
out once per vector and stored beside it.  For two vectors placed so, the Euclidean distance of
their places is a lower bound of their true distance, and with one altitude turned to the other
side it is an upper bound.  In each round a centroid whose lower bound exceeds another's upper bound
cannot be the nearest; the rest are compared exactly, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.tables import saved

SCALE = 1024
PIVOTS = 16
# A pivot closer than this to the span of the earlier ones, as a share of its distance, is left out.
FLATNESS = 0.05
# What rounding may add to a bound, as a share of the distances it is made of.
SLACK = 1e-5
# Squared distances between vectors of smaller components fit 64 bits, for up to 128 components.
LARGEST = 1 << 27


class Simplex:
    """Places vectors by their distances to pivots."""

    def __init__(self, pivots: np.ndarray):
        self.pivots, self.base = pivots[:1].astype(float), np.zeros((1, 0))
        for p in pivots[1:].astype(float):
            place = self.place(p[None])[0]
            if place[-1] > FLATNESS * np.linalg.norm(p - self.pivots[0]):
                self.pivots = np.vstack((self.pivots, p))
                self.base = np.vstack((np.hstack((self.base, np.zeros((len(self.base), 1)))), place))

    def place(self, x: np.ndarray) -> np.ndarray:
        """One row per vector: its coordinates in the span of the pivots and its altitude over it."""
        x = x.astype(float)
        squares = (x**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1) - 2 * x @ self.pivots.T
        out = np.zeros((len(x), len(self.pivots)))
        for i in range(1, len(self.pivots)):
            own = self.base[i]
            product = (squares[:, 0] + own @ own - squares[:, i]) / 2
            out[:, i - 1] = (product - out[:, : i - 1] @ own[: i - 1]) / own[i - 1]
        out[:, -1] = np.sqrt(np.maximum(squares[:, 0] - (out[:, :-1] ** 2).sum(axis=1), 0))
        return out


def candidates(places: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Which centroids (columns) may be the nearest of each vector (row), from places alone."""
    flat = ((places[:, None, :-1] - centres[None, :, :-1]) ** 2).sum(axis=2)
    up, over = places[:, None, -1], centres[None, :, -1]
    slack = SLACK * (np.linalg.norm(places, axis=1)[:, None] + np.linalg.norm(centres, axis=1))
    lower, upper = np.sqrt(flat + (up - over) ** 2) - slack, np.sqrt(flat + (up + over) ** 2) + slack
    return lower <= upper.min(axis=1)[:, None]


def nearest(x: np.ndarray, places: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, ties to the smaller number, and the squared distance.

    A vector with a single candidate has it without a comparison, and -1 for the distance.
    """
    open_ = candidates(places, centres)
    cluster, distance = open_.argmax(axis=1), np.full(len(x), -1)
    contested = open_.sum(axis=1) > 1
    distance[contested] = np.iinfo(np.int64).max
    for c in range(len(centroids)):
        rows = np.flatnonzero(open_[:, c] & contested)
        d = ((x[rows] - centroids[c]) ** 2).sum(axis=1)
        closer = d < distance[rows]
        cluster[rows[closer]], distance[rows[closer]] = c, d[closer]
    return cluster, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), width)


def _placed(vectors: DataFrame, simplex: Simplex, width: int) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            if len(x) and np.abs(x).max() >= LARGEST:
                raise ValueError(f"a component times {SCALE} is beyond {LARGEST}, so squared distances may not fit 64 bits")
            places = simplex.place(x)
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * places.shape[1])
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "vector": batch.column("vector"),
                                   "place": pa.ListArray.from_arrays(offsets, pa.array(places.ravel()))})

    return vectors.mapInArrow(work, "vec_id long, vector array<long>, place array<double>")


def _sums(placed: DataFrame, assign: Callable, clusters: int, width: int) -> np.ndarray:
    """Per cluster, the sum of its vectors and, in the last column, their number."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, width + 1), np.int64)
        for batch in batches:
            x, cluster, _ = assign(batch)
            for c in range(clusters):
                own = cluster == c
                total[c] += np.append(x[own].sum(axis=0), own.sum())
        yield pa.record_batch({"cell": pa.array(np.arange(total.size)), "total": pa.array(total.ravel())})

    cells = placed.mapInArrow(work, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros(clusters * (width + 1), np.int64)
    out[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    return out.reshape(clusters, width + 1)


def centroid_clusters(vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, seed: int = 3) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid, one row per usable row of ``vectors``.

    ``vectors`` has vec_id and embedding.  Rows whose embedding has another number of components than
    ``width``, or one that is null or not finite, are left out.  A component x counts as the integer
    floor(1024 x), at most 2^27 in size.  The first centroids are the vectors with the smallest SHA-256
    of ``<seed>:<vec_id>``; repeated ids are told apart by their components, and null ids come last.
    After ``rounds`` rounds of assignment and floored means, vectors are assigned once more.
    ``distance`` is squared.  An empty cluster keeps its centroid.  Repeated rows count one by one; with
    fewer rows than ``clusters`` each starts a cluster.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where((F.size("embedding") == width) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(draw.asc_nulls_last(), "vector").limit(max(clusters, PIVOTS)).select("vector").collect()
    drawn = np.array([r.vector for r in first], np.int64).reshape(-1, width)
    centroids = drawn[:clusters]
    result = "vec_id long, cluster int, distance long"
    ends = "cluster int, centroid array<long>, centroid_sha256 string"
    if not len(drawn):
        return spark.createDataFrame([], f"{result}, cluster_inertia long, inertia long, {ends.split(', ', 1)[1]}")

    simplex = Simplex(drawn)
    placed = saved(_placed(usable, simplex, width), "placed-vectors")

    def assigner(centroids: np.ndarray) -> Callable:
        centres = simplex.place(centroids)

        def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            x = _matrix(batch.column("vector"), width)
            return x, *nearest(x, _matrix(batch.column("place"), centres.shape[1]), centroids, centres)

        return assign

    for _ in range(rounds):
        sums = _sums(placed, assigner(centroids), len(centroids), width)
        centroids = np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)

    assign = assigner(centroids)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, cluster, _ = assign(batch)
            distance = ((x - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "cluster": pa.array(cluster.astype(np.int32)),
                                   "distance": pa.array(distance)})

    assigned = saved(placed.mapInArrow(finish, result), "assigned-vectors")
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    described = spark.createDataFrame(
        [(c, v, hashlib.sha256(",".join(map(str, v)).encode()).hexdigest(), inertia.get(c, 0), sum(inertia.values()))
         for c, v in enumerate(centroids.tolist())], f"{ends}, cluster_inertia long, inertia long")
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid", "centroid_sha256")
