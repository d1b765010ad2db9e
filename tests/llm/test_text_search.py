"""The index search against scoring every document, with blocks, rare terms and ties that decide ranks."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from textmill.llm import text_search

K = 5


def scored(texts: dict[int, str], asked: list[int]) -> list[tuple[int, int, int, float]]:
    bags = {i: collections.Counter(t.split()) for i, t in texts.items()}
    df = collections.Counter(w for bag in bags.values() for w in bag)
    mean = sum(bag.total() for bag in bags.values()) / len(bags)
    found = []
    for q in asked:
        scores = []
        for i, bag in bags.items():
            norm = 1.2 * (0.25 + 0.75 * bag.total() / mean)
            shared = sorted(set(bags[q]) & set(bag))
            score = sum(math.log1p((len(bags) - df[t] + 0.5) / (df[t] + 0.5)) * bag[t] * 2.2 / (bag[t] + norm) for t in shared)
            if score > 0:
                scores.append((-round(score, 6), i))
        found += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:K])]
    return found


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Made-up texts in two vocabularies with common and rare words; every ninth text has seven copies."""
    rng = random.Random(3)
    words = {side: [f"{side}{i}" for i in range(400)] for side in "ab"}
    made = []
    for n in range(300):
        side = words["ab"[n % 2]]
        made.append(" ".join(side[min(int(rng.paretovariate(0.6)), 399)] for _ in range(rng.randrange(1, 40))))
        made += [made[-1]] * (7 if n % 9 == 0 else 0)
    ids = list(range(len(made)))
    rng.shuffle(ids)
    return dict(zip(ids, made))


@pytest.mark.parametrize("block_rows, common_terms, pass_queries", [(64, 1024, 4096), (4, 12, 20), (1, 0, 4096)])
def test_equals_scoring_every_document(spark, texts, block_rows, common_terms, pass_queries):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    queries = docs.where("doc_id % 9 = 0").select(F.col("doc_id").alias("query_id"), "text")
    got = text_search.top_documents(docs, queries, K, block_rows, common_terms, pass_queries).orderBy("query_id", "rank").collect()
    want = scored(texts, sorted(i for i in texts if i % 9 == 0))
    assert [tuple(r)[:3] for r in got] == [w[:3] for w in want]
    assert np.allclose([r.score for r in got], [w[3] for w in want], atol=2e-6)


def test_index_holds_every_word_of_every_document(spark, texts):
    docs = spark.createDataFrame([*texts.items(), (None, "a1 a2"), (5000, None), (5001, " ")], "doc_id long, text string")
    shards = text_search.inverted_index(docs.repartition(2), 20.0, 8).collect()
    assert sorted(i for s in shards for i in s.doc_ids) == sorted(texts)
    assert sum(len(s.weight) for s in shards) == sum(len(set(t.split())) for t in texts.values())
    for s in shards:
        for entry, highest in enumerate(s.entry_max):
            assert highest == max(s.weight[s.posting_start[entry] : s.posting_start[entry + 1]])


def test_bounds_spare_blocks(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    shard = {name: np.array(value) for name, value in text_search.inverted_index(docs, 20.0, 8).first().asDict().items()}
    query = shard["terms"][shard["entry_term"][:3]].view(np.uint64)
    asked = text_search.Queries(np.array([1]), np.sort(query), np.ones((1, 3)), query[:0], np.zeros(0, int), np.zeros(1, int), np.zeros(0))
    best, names = np.zeros((1, K)), np.full((1, K), np.iinfo(np.int64).max)
    visits = text_search._search_shard(shard, asked, 8, best, names)
    assert 0 < visits < (len(shard["block_start"]) - 1) / 2 and (best > 0).all()
