"""Importance sampling against a plain computation of every weight, score and rank."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tests.llm.test_operators import LOWER, ordered
from textmill.llm.importance_sampling import importance_sample, value_at

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text: str | None, longest: int) -> list[str]:
    w = WORD.findall((text or "").translate(LOWER))
    return [" ".join(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


def expected(rows, target, longest, buckets, percent):
    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in runs(t, longest))

    own, wanted = counts(t for _, t in rows), counts(target)
    s, t = sum(own.values()), sum(wanted.values())
    out = []
    for doc_id, text in rows:
        found = runs(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((own[b] + 1) * (t + buckets))))
                     for b in (zlib.crc32(f.encode()) % buckets for f in found))
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, score, None, len(runs(text, 1))])
    fit = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(fit[: percent * len(fit) // 100], 1):
        row[4] = rank
    return [r[:5] for r in out]


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 55), (1, 100), (1, 1)])
def test_equal_to_a_plain_computation(docs, rows, longest, percent):
    target = [t for _, t in rows[5:15]] + [None]
    table = docs.sparkSession.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    got = importance_sample(docs, table, percent, longest=longest, buckets=500).collect()
    # Rows that repeat an id and a text tie in everything, so either may have the earlier rank.
    assert ordered(got) == ordered(expected(rows, target, longest, 500, percent))


def test_ties_and_empty_tables(spark, no_docs):
    same = spark.createDataFrame([(None, "a " * 30)] * 3 + [(4, "b " * 25)] * 5, "doc_id long, text string")
    ranks = [r["rank"] for r in importance_sample(same, no_docs, 50).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4] and len(ranks) == 8
    assert importance_sample(no_docs, same).count() == 0


def test_value_at_finds_every_place(spark):
    values = sorted([-(2**62), -5, -5, 0, 3, 3, 3, 900, 2**63 - 1])
    table = spark.createDataFrame([(v,) for v in values], "v long")
    for place, value in enumerate(values, 1):
        assert value_at(table, "v", place) == (value, values.index(value))
