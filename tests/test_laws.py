"""Laws that relate the outputs of the featurisation queries to each other."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_dir
from textmill.functions.bags import flat_bag, flatten_bag, summed_pairs
from textmill.plans import inputs, text_queries
from textmill.sources.records import scan_records

FOLDER = data_dir("sf0.01")


def test_dictionary_ids_are_dense_and_df_never_rises(spark):
    d = sorted((r.term_id, r.df) for r in text_queries.build_dictionary(spark, FOLDER).collect())
    assert [i for i, _ in d] == list(range(len(d)))
    assert all(a[1] >= b[1] for a, b in zip(d, d[1:]))
    assert all(df > 50 for _, df in d)


def test_bags_agree_with_encoding_and_df(spark):
    tokens = text_queries.token_table(spark, FOLDER)
    dictionary = text_queries.dictionary_of(tokens)
    enc = text_queries.encoded_records(tokens, dictionary).select("term_ids", flat_bag("term_ids").alias("bag"))
    df_of = {r.term_id: r.df for r in dictionary.collect()}
    holding: Counter = Counter()
    for r in enc.collect():
        ids, counts = r.bag[0::2], r.bag[1::2]
        assert sum(counts) == len(r.term_ids)
        assert all(a < b for a, b in zip(ids, ids[1:]))
        assert dict(zip(ids, counts)) == dict(Counter(r.term_ids))
        holding.update(ids)
    assert all(holding[t] <= df_of[t] for t in holding)


def test_unflatten_inverts_flatten(spark):
    df = spark.createDataFrame([([4, 1, 1, 4, 4, 9],), ([],), ([7],)], "ids array<int>")
    round_trip = df.select(flatten_bag(summed_pairs(flat_bag("ids"))).alias("a"), flat_bag("ids").alias("b"))
    assert all(r.a == r.b for r in round_trip.collect())


def test_scan_does_not_depend_on_partitioning(spark):
    chunks = inputs.chunks(spark, FOLDER)
    first = {tuple(r) for r in scan_records(chunks).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = {tuple(r) for r in scan_records(chunks.repartition(5, F.rand(7))).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_corpus_profile_agrees_with_the_queries(spark):
    folder = data_dir("sf0.001")
    profile = {r.analyser: r for r in text_queries.corpus_profile(spark, folder).collect()}
    for analyser in ("default", "stemStop"):
        tokens = text_queries.tokenized(spark, folder, analyser)
        encoded = text_queries.encode_documents(spark, folder, analyser)
        expected = (
            tokens.count(),
            tokens.select(F.sum(F.size("tokens"))).first()[0],
            text_queries.document_frequency(spark, folder, analyser).count(),
            text_queries.dictionary_of(tokens).count(),
            encoded.select(F.coalesce(F.sum(F.size("term_ids")), F.lit(0))).first()[0],
            encoded.where(F.size("term_ids") == 0).count(),
        )
        p = profile[analyser]
        assert (p.records, p.tokens, p.distinct_terms, p.dictionary_terms, p.kept_tokens, p.empty_records) == expected


def test_profiles_with_and_without_stop_words_come_from_the_same_counts(spark):
    rows = [("f", 1, 1, ["the", "cat", "cat"]), ("f", 2, 2, ["the"]), ("f", 3, None, ["cat", "dog"])]
    tokens = spark.createDataFrame(rows, "dump_file string, end_offset long, doc_id long, tokens array<string>")
    got = text_queries.profile_tokens(tokens, "default", "stop", df_threshold=1).collect()
    assert [tuple(r) for r in got] == [("default", 3, 6, 3, 2, 4, 0), ("stop", 3, 4, 2, 1, 2, 1)]
