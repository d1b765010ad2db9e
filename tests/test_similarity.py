"""Similar pages against the cosines of all pairs."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import data_dir
from textmill.operators.neighbours import nearest_neighbours
from textmill.plans.similarity_queries import similar_pages, tfidf_vectors


def check(entries, found, k: int, least: float) -> None:
    """Ranks, true cosines, and at least ``least`` of the similarity that all pairs would give."""
    docs = sorted({r.doc_id for r in entries if r.weight})
    place, terms = {d: i for i, d in enumerate(docs)}, {t: i for i, t in enumerate({r.term_id for r in entries})}
    x = np.zeros((len(docs), len(terms)))
    for r in entries:
        if r.weight:
            x[place[r.doc_id], terms[r.term_id]] = r.weight
    x /= np.linalg.norm(x, axis=1)[:, None]
    cosines = x @ x.T
    np.fill_diagonal(cosines, 0)
    true = -np.sort(-cosines, axis=1)[:, :k].sum()
    by_doc = defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append(r)
        assert r.doc_id != r.similar_id and r.similarity > 0
        assert abs(cosines[place[r.doc_id], place[r.similar_id]] - r.similarity) < 1e-9
    for rows in by_doc.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= k
        assert len({r.similar_id for r in rows}) == len(rows)
        assert all(a.similarity >= b.similarity for a, b in zip(rows, rows[1:]))
    assert sum(r.similarity for r in found) >= least * true


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_most_of_the_true_similarity_is_found(spark, scale):
    folder = data_dir(scale)
    check(tfidf_vectors(spark, folder).collect(), similar_pages(spark, folder).collect(), 10, 0.98)


def test_terms_of_many_documents_are_cut_into_blocks(spark):
    """Made-up vectors in groups that share common terms, and a crowd of equal ones."""
    rng = np.random.default_rng(3)
    rows = []
    for doc in range(600):
        group = doc % 12
        for term in {*rng.choice(20, 8), *(20 + 10 * group + rng.choice(10, 5))}:
            rows.append((doc, int(term), float(rng.uniform(0.5, 2)) * (2 if term >= 20 else 1)))
    rows += [(1000 + doc, term, 1.0) for doc in range(300) for term in (500, 501)] + [(5000, 7, 0.0), (5001, 900, 1.0)]
    entries = spark.createDataFrame(rows, "doc_id long, term_id int, weight double")
    found = nearest_neighbours(entries, 5, block=32).collect()
    check(entries.collect(), found, 5, 0.9)
    assert {r.doc_id for r in found} >= set(range(1000, 1300)) and not {r.doc_id for r in found} & {5000, 5001}


def test_no_documents(spark):
    assert nearest_neighbours(spark.createDataFrame([], "doc_id long, term_id int, weight double")).count() == 0
