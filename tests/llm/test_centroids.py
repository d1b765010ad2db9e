"""Centroid clustering against a plain computation in whole numbers, and the projection's bounds."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from tests.llm.test_operators import ordered
from textmill.llm.centroids import Simplex, candidates, centroid_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string, place int"


def vectors(width: int) -> list[tuple]:
    """Groups of vectors with rows of odd shapes, all made up."""
    rng = random.Random(4)
    centres = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in rng.choice(centres)]) for i in range(150)]
    rows += [(i, rows[0][1]) for i in range(200, 260)] + [(7, rows[3][1]), (7, rows[4][1]), (None, rows[5][1])]
    bad = [None, [], [1.0] * (width - 1), [1.0] * (width + 1), [math.nan] * width, [math.inf] + [0.0] * (width - 1), [None] + [0.0] * (width - 1)]
    return rows + [(300 + i, v) for i, v in enumerate(bad)]


def expected(rows: list[tuple], clusters: int, rounds: int, width: int) -> list[tuple]:
    kept = [(i, [math.floor(x * 1024) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    draw = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest() if r[0] is not None else "", r[1]))
    centroids = [v for _, v in draw[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for c, m in zip(centroids, own)]
    placed = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in placed)
    return [(i, c, d, sum(e for _, e, k in placed if k == c), total, centroids[c],
             hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, d, c in placed]


def test_equal_to_whole_numbers(spark):
    for width, clusters, rounds in ((6, 8, 10), (64, 8, 3), (3, 200, 2)):
        rows = vectors(width)
        table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
        got = centroid_clusters(table, clusters, rounds, width).collect()
        assert ordered(got) == ordered(expected(rows, clusters, rounds, width))


def test_empty_and_tiny_tables(spark):
    assert centroid_clusters(spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([(5, [0.5] * 64, "x", 1)], SCHEMA)
    assert [tuple(r)[:5] for r in centroid_clusters(one).collect()] == [(5, 0, 0, 0, 0)]


def test_bounds_keep_the_nearest_and_drop_most():
    rng = np.random.default_rng(1)
    groups = rng.integers(-900, 900, (8, 64))
    x = groups[rng.integers(0, 8, 500)] + rng.integers(-90, 90, (500, 64))
    simplex = Simplex(np.vstack((x[:12], x[:2], x[:1] + 1)))
    open_ = candidates(simplex.place(x), simplex.place(groups))
    best = ((x[:, None] - groups) ** 2).sum(axis=2).argmin(axis=1)
    assert open_[np.arange(500), best].all()
    assert open_.sum() < open_.size / 2
