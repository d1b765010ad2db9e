"""Dictionary, encoding and bags on a small made-up corpus, and the file readers."""

from __future__ import annotations

from pyspark.sql import functions as F

from textmill.functions.analysis import default_tokens
from textmill.functions.bags import bag_to_map, count_values, flat_bag
from textmill.operators.dictionary import build_dictionary
from textmill.operators.encoding import encode
from textmill.plans.feature_queries import feature_matrix, parse_dictionary_lines

# A made-up corpus for the test.
CORPUS = [(1, "The cat saw the dog"), (2, "the dog ran"), (3, "Cat the cat CAT"), (4, "zebra zebra"), (5, "")]


def _tokens(spark):
    df = spark.createDataFrame(CORPUS, "doc_id bigint, text string")
    return df.select("doc_id", default_tokens("text").alias("tokens"))


def test_dictionary_ranks_by_document_frequency(spark):
    d = build_dictionary(_tokens(spark), df_threshold=1).orderBy("term_id").collect()
    assert [(r.term_id, r.term, r.df) for r in d] == [(0, "the", 3), (1, "cat", 2), (2, "dog", 2)]


def test_threshold_is_strict(spark):
    rows = [(i, "alpha beta" if i < 51 else "alpha") for i in range(52)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").select(default_tokens("text").alias("tokens"))
    d = build_dictionary(df, df_threshold=50).collect()
    assert [(r.term, r.df) for r in d] == [("alpha", 52), ("beta", 51)]
    d = build_dictionary(df, df_threshold=51).collect()
    assert [(r.term, r.df) for r in d] == [("alpha", 52)]


def test_encoding_and_bags(spark):
    tokens = _tokens(spark)
    d = build_dictionary(tokens, df_threshold=1)
    enc = encode(tokens, d, ["doc_id"]).select("doc_id", "term_ids", flat_bag("term_ids").alias("bag"))
    got = {r.doc_id: (r.term_ids, r.bag) for r in enc.collect()}
    assert got == {
        1: ([0, 1, 0, 2], [0, 2, 1, 1, 2, 1]),
        2: ([0, 2], [0, 1, 2, 1]),
        3: ([1, 0, 1, 1], [0, 1, 1, 3]),
        4: ([], []),
        5: ([], []),
    }


def test_repeated_records_count_twice(spark):
    rows = [(1, "same words"), (1, "same words")]
    tokens = spark.createDataFrame(rows, "doc_id bigint, text string").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", default_tokens("text").alias("tokens")
    )
    d = build_dictionary(tokens, df_threshold=1)
    assert {r.df for r in d.collect()} == {2}
    assert encode(tokens, d, ["row", "doc_id"]).count() == 2


def test_flat_to_map(spark):
    df = spark.createDataFrame([([3, 1, 3, 2],), ([3, 1, 9],), ([],), (None,)], "a array<int>")
    assert [r.m for r in df.select(bag_to_map("a").alias("m")).collect()] == [{3: 3}, {3: 1}, {}, {}]


def test_count_values(spark):
    df = spark.createDataFrame([([5, 1, 5, 5, 2],), (None,)], "a array<int>")
    got = [[(e.term_id, e.tf) for e in r.c] for r in df.select(count_values("a").alias("c")).collect()]
    assert got == [[(1, 1), (2, 1), (5, 3)], []]


def test_last_record_wins(spark):
    bags = spark.createDataFrame(
        [("part-1", 0, 7, [0, 1]), ("part-2", 0, 7, [2, 5]), ("part-2", 1, 8, None)],
        "file_name string, row_no bigint, doc_id bigint, pairs array<int>",
    )
    got = {r.doc_id: r.features for r in feature_matrix(bags).collect()}
    assert got == {7: {2: 5}, 8: {}}


def test_dictionary_lines(spark):
    # Made-up dictionary lines, some deliberately malformed.
    lines = ["0\tthe\t10\r", "1\tcat\t5", "2\tcat\t4", "x\tdog\t3", "3\t\t2", "4\tpig\t0", "5\tcow\t7\t1", "6\tox\t3"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    valid, quarantine = parse_dictionary_lines(df)
    assert sorted((r.term_id, r.term, r.df) for r in valid.collect()) == [(0, "the", 10), (6, "ox", 3)]
    assert sorted(r.line for r in quarantine.collect()) == sorted(lines[1:7])
