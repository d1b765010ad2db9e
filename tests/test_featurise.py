"""The four-analyser job over a small made-up dump: all outputs, the quarantine and a rerun."""

from __future__ import annotations

from collections import Counter

import pytest
from textmill.operators.encoding import encode, keep_known

TEXTS = ["The running runner runs and was not there", "a cat and the cats running", "Cats are in this house for it", "", "the the of", "house running no"]


@pytest.mark.parametrize("limit", [None, 0])
def test_both_ways_of_encoding(spark, limit):
    rows = [(1, ["b", "x", "a", "b"]), (2, []), (3, None), (4, ["x"]), (5, ["é"] * 3 + ["a"])]
    table = spark.createDataFrame(rows, "id int, tokens array<string>").repartition(2)
    terms = spark.createDataFrame([(0, "a"), (1, "b"), (7, "é")], "term_id long, term string")
    got = {r.id: r.term_ids for r in encode(table, terms, ["id"], broadcast_bytes=limit).collect()}
    assert got == {1: [1, 0, 1], 2: [], 3: [], 4: [], 5: [7, 7, 7, 0]}
    got = {r.id: r.tokens for r in keep_known(table, terms, ["id"], broadcast_bytes=limit).collect()}
    assert got == {1: ["b", "a", "b"], 2: [], 3: [], 4: [], 5: ["é", "é", "é", "a"]}
