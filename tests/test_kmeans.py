"""k-means reaches a fixed point: members are nearest to their own cluster's mean."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from textmill.operators.kmeans import centroids, initial_assignment, kmeans
from textmill.plans.cluster_queries import cluster_top_terms, unit_entries
from textmill.plans.feature_queries import feature_vectors


def test_fixed_point(spark):
    entries = unit_entries(feature_vectors(spark, data_dir("sf0.01")))
    result = {r.doc_id: r.cluster for r in kmeans(entries, k=8, seed=3).collect()}
    vecs: dict[int, dict[int, float]] = defaultdict(dict)
    for r in entries.collect():
        vecs[r.doc_id][r.term_id] = r.value
    assert set(result) == set(vecs)
    dims = 1 + max(t for v in vecs.values() for t in v)
    docs = sorted(vecs)
    x = np.zeros((len(docs), dims))
    for i, d in enumerate(docs):
        for t, v in vecs[d].items():
            x[i, t] = v
    labels = np.array([result[d] for d in docs])
    used = sorted(set(labels))
    cents = {c: x[labels == c].mean(axis=0) for c in used}
    for i in range(len(docs)):
        dist = [(float(((x[i] - cents[c]) ** 2).sum()), c) for c in used]
        best = min(dist)
        mine = [d for d in dist if d[1] == labels[i]][0]
        assert mine[0] <= best[0] + 1e-9


def test_identical_documents_share_the_lowest_cluster(spark):
    rows = [(d, 1, 1.0) for d in range(6)] + [(d, 2, 1.0) for d in range(10, 13)]
    result = {r.doc_id: r.cluster for r in kmeans(spark.createDataFrame(rows, "doc_id long, term_id int, value double"), k=4).collect()}
    assert len({result[d] for d in range(6)}) == 1
    assert len({result[d] for d in range(10, 13)}) == 1


def test_a_chain_settles_after_many_rounds(spark):
    rows = [(d, 1, float(d * d)) for d in range(1, 60)]
    result = {r.doc_id: r.cluster for r in kmeans(spark.createDataFrame(rows, "doc_id long, term_id int, value double"), k=3).collect()}
    means = {c: np.mean([d * d for d, x in result.items() if x == c]) for c in set(result.values())}
    for d, c in result.items():
        assert abs(d * d - means[c]) <= min(abs(d * d - m) for m in means.values()) + 1e-9


def test_a_start_from_some_documents_settles_over_all(spark, monkeypatch):
    monkeypatch.setattr("textmill.operators.kmeans.PART_CELLS", 64)
    rng = np.random.default_rng(5)
    x = rng.random((120, 6)) * (rng.random((120, 6)) < 0.5) + np.eye(6)[np.arange(120) % 6]
    rows = [(d, t, float(x[d, t])) for d, t in zip(*(i.tolist() for i in np.nonzero(x)))]
    found = kmeans(spark.createDataFrame(rows, "doc_id long, term_id int, value double"), k=5, start_docs=30).collect()
    labels = np.array([r.cluster for r in sorted(found)])
    used = sorted(set(labels))
    distance = np.stack([((x - x[labels == c].mean(axis=0)) ** 2).sum(axis=1) for c in used], axis=1)
    assert len(found) == 120 and (distance[np.arange(120), np.searchsorted(used, labels)] <= distance.min(axis=1) + 1e-9).all()


def test_a_round_moves_less_than_entries_times_clusters(spark):
    entries = spark.range(400).selectExpr("id as doc_id", "explode(sequence(0, 49)) as n").selectExpr(
        "doc_id", "cast(pmod(xxhash64(doc_id, n), 60) as int) as term_id", "1.0D + n as value").dropDuplicates(["doc_id", "term_id"])
    vectors = entries.groupBy("doc_id").agg(F.collect_list("term_id").alias("terms"), F.collect_list("value").alias("values"))
    start = initial_assignment(vectors, 10, 0)
    sums = entries.join(start, "doc_id").select("cluster", "term_id", "value")
    assert centroids(sums, dict.fromkeys(range(10), 1)).count() <= 60


def test_top_terms_read_the_bags_once(spark, tmp_path):
    bags = [("f", d, d, [d % 2, 3, 2, 1]) for d in range(8)]
    spark.createDataFrame(bags, "file_name string, row_no long, doc_id long, pairs array<int>").write.parquet(f"{tmp_path}/bag_files.parquet")
    lines = [(f"{i}\t{term}\t8",) for i, term in enumerate("abc")]
    spark.createDataFrame(lines, "line string").write.parquet(f"{tmp_path}/dict_lines.parquet")
    top = cluster_top_terms(spark, str(tmp_path), k=2, top=1)
    assert {(r.term, r.docs, round(r.lift, 6)) for r in top.collect()} <= {("a", 4, 2.0), ("b", 4, 2.0), ("c", 8, 1.0), ("a", 4, 1.0)}
    assert not any("bag_files" in name for name in top.inputFiles())
