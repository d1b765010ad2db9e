"""The bag-of-words readers against a direct reading of the rows."""

from __future__ import annotations

from collections import defaultdict

from tests.conftest import data_dir
from textmill.plans import feature_queries, inputs

FOLDER = data_dir("sf0.01")


def _pairs(a):
    out: dict[int, int] = defaultdict(int)
    a = a or []
    for i in range(len(a) // 2):
        if a[2 * i] is not None:
            out[a[2 * i]] += a[2 * i + 1] or 0
    return dict(out)


def test_unflatten_brute_force(spark):
    rows = inputs.bag_files(spark, FOLDER).collect()
    got = {(r.file_name, r.row_no): r.features for r in feature_queries.bags_unflatten(spark, FOLDER).collect()}
    assert got == {(r.file_name, r.row_no): _pairs(r.pairs) for r in rows}


def test_feature_matrix_brute_force(spark):
    rows = sorted(inputs.bag_files(spark, FOLDER).collect(), key=lambda r: (r.file_name, r.row_no))
    last = {}
    for r in rows:
        last[r.doc_id] = r.pairs
    expected = {d: _pairs(p) for d, p in last.items()}
    got = {r.doc_id: r.features for r in feature_queries.load_feature_matrix(spark, FOLDER).collect()}
    assert got == expected
    n = feature_queries.feature_matrix_doc_count(spark, FOLDER).first().n_docs
    assert n == len(expected)
