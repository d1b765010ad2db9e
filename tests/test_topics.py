"""Planted topics are found again, and every document is a whole mixture."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from textmill.operators.topics import topic_mixtures

SCHEMA = "doc_id long, size int, indices array<int>, values array<double>"


def test_planted_topics_are_found(spark):
    """Made-up documents, each with eight terms of its own topic and two of any."""
    rng = np.random.default_rng(0)
    rows = []
    for doc in range(240):
        terms = sorted({*(rng.choice(15, 8, replace=False) + 15 * (doc % 4)).tolist(), *rng.choice(60, 2).tolist()})
        rows.append((doc, 60, terms, [float(rng.integers(1, 5)) for _ in terms]))
    mixtures, terms = topic_mixtures(spark.createDataFrame([*rows, (999, 60, [], [])], SCHEMA), topics=4)
    shares = defaultdict(dict)
    for r in mixtures.collect():
        shares[r.doc_id][r.topic] = r.share
    assert set(shares) == set(range(240)) and all(len(s) == 4 and abs(sum(s.values()) - 1) < 1e-9 for s in shares.values())
    best = {doc: max(s, key=s.get) for doc, s in shares.items()}
    found = [{best[d] for d in range(planted, 240, 4)} for planted in range(4)]
    assert all(len(f) == 1 for f in found) and len(set.union(*found)) == 4
    for planted, f in enumerate(found):
        own = [r.term_id for r in terms.collect() if r.topic in f]
        assert len(own) == 10 and all(15 * planted <= t < 15 * planted + 15 for t in own)


def test_no_documents(spark):
    assert [d.count() for d in topic_mixtures(spark.createDataFrame([(1, 5, [], [])], SCHEMA))] == [0, 0]
