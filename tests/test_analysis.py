"""The four analysers and the stemmer."""

from __future__ import annotations

import os
import sqlite3

from pyspark.sql import functions as F

from tests.conftest import data_dir
from textmill.functions import analysis as A
from textmill.functions.porter import stem
from textmill.plans.text_queries import tokens_long_form, top_terms_per_category

CASES = [
    ("The '''Quick''' [[Brown fox|foxes]] ==History==", "the quick brown fox foxes history"),
    ("O'Reilly AT&T bob@example.com www.example.org", "o'reilly at&t bob@example.com www.example.org"),
    ("3.14 1,000 B-52 well-known", "3.14 1,000 b-52 well known"),
    ("[[Category:Big cats|Lion]] {{cite web}}", "big cats lion cite web"),
    ("<title>A &amp; B</title>", "a amp b"),
    ("U.S.A. Éé Straße 東京 İ ΟΣ", "u.s.a éé straße 東 京 i οσ"),
    ("", ""),
]
SENTENCE = "This was the one being tested and they are running"
VARIANTS = {
    "default": "this was the one being tested and they are running",
    "stem": "thi wa the on be test and thei ar run",
    "stop": "one being tested running",
    "stemStop": "thi wa test thei ar run",
}
STEMS = (
    "caresses caress ponies poni cats cat feed feed agreed agre plastered plaster motoring motor sing sing "
    "hopping hop falling fall filing file happy happi sky sky relational relat conditional condit "
    "possibly possibl its it willing will as as is is generalizations gener archaeology archaeolog"
).split()


def test_default_tokens(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r.x for r in df.select(F.array_join(A.default_tokens("t"), " ").alias("x")).collect()]
    assert got == [e for _, e in CASES]


def test_variants(spark):
    df = spark.createDataFrame([(SENTENCE,)], "t string")
    row = df.select(*[F.array_join(A.analyse("t", a), " ").alias(a) for a in A.ANALYSERS]).first()
    assert row.asDict() == VARIANTS


def test_custom_pattern_skips_empty_matches(spark):
    df = spark.createDataFrame([("The cat's",)], "t string")
    assert df.select(A.pattern_tokens("t", "[a-z]+").alias("x")).first().x == ["the", "cat", "s"]
    assert df.select(A.pattern_tokens("t", "[a-z]*").alias("x")).first().x == ["the", "cat", "s"]


def test_stem_examples():
    pairs = list(zip(STEMS[::2], STEMS[1::2]))
    assert [stem(w) for w, _ in pairs] == [s for _, s in pairs]
    assert stem("ab") == "ab" and stem("a") == "a"


def _sqlite_stems(words):
    con = sqlite3.connect(":memory:")
    con.execute("CREATE VIRTUAL TABLE t USING fts5(x, tokenize='porter ascii')")
    con.execute("CREATE VIRTUAL TABLE v USING fts5vocab(t, 'row')")
    out = {}
    for w in words:
        con.execute("DELETE FROM t")
        con.execute("INSERT INTO t VALUES (?)", (w,))
        out[w] = con.execute("SELECT term FROM v").fetchone()[0]
    return out


def test_stemmer_agrees_with_sqlite_on_corpus_words(spark):
    words = (
        spark.read.parquet(os.path.join(data_dir("sf0.001"), "dump_chunks.parquet"))
        .select(F.explode(F.regexp_extract_all(F.lower("content"), F.lit("[a-z]{3,20}"), 0)).alias("w"))
        .distinct()
        .orderBy("w")
        .limit(3000)
        .toPandas()["w"]
        .tolist()
    )
    ref = _sqlite_stems(words)
    differ = [w for w in words if stem(w) != ref[w]]
    assert len(differ) <= len(words) * 0.01, differ[:20]


def test_stem_analysers_follow_default_tokens(spark):
    from textmill.plans import text_queries

    folder = data_dir("sf0.001")
    default = {(r.dump_file, r.end_offset): r.tokens for r in text_queries.tokens_default(spark, folder).collect()}
    stems = {(r.dump_file, r.end_offset): r.tokens for r in text_queries.tokens_stem(spark, folder).collect()}
    stem_stop = {(r.dump_file, r.end_offset): r.tokens for r in text_queries.tokens_stem_stop(spark, folder).collect()}
    assert default.keys() == stems.keys() == stem_stop.keys()
    for key, tokens in default.items():
        assert stems[key] == [stem(t) for t in tokens]
        assert stem_stop[key] == [s for s in (stem(t) for t in tokens) if s not in A.STOP_WORDS]


def test_stem_groups_brute_force(spark):
    from collections import defaultdict

    from textmill.plans import text_queries

    folder = data_dir("sf0.001")
    records = [set(r.tokens) for r in text_queries.tokens_default(spark, folder).collect()]
    surface = defaultdict(set)
    for terms in records:
        for t in terms:
            surface[stem(t)].add(t)
    expected = {}
    for s, terms in surface.items():
        if len(terms) >= 2:
            expected[s] = (sorted(terms), sum(1 for rec in records if rec & terms))
    got = {r.stem: (list(r.terms), r.df) for r in text_queries.stem_groups(spark, folder).collect()}
    assert got == expected


def test_long_unbroken_strings_do_not_overflow(spark):
    rows = [(i, piece * 10_000) for i, piece in enumerate(("a.", "a'", "1,", "a-", "a@", "a_1."))]
    counts = spark.createDataFrame(rows, "i int, text string").select(F.size(A.default_tokens("text")).alias("n"))
    assert all(r["n"] >= 1 for r in counts.collect())


def test_safe_pattern_finds_the_same_tokens(spark):
    rows = [("a.b-c@d.e-f.org x@y I.B.M. it's o'neil's 1,200.5 AT&T www.a.b. a_b-3/4 -5. é.ü 日本",)]
    df = spark.createDataFrame(rows, "text string")
    plain = F.regexp_extract_all(A.lower_chars("text"), F.lit(A.TOKEN_PATTERN), 0)
    row = df.select(A.default_tokens("text").alias("safe"), plain.alias("plain")).first()
    assert row["safe"] == row["plain"]


def test_exploded_tokens_are_found_once(spark):
    """Each record's text goes through the token pattern once, not again to look for empty records."""
    for query in (tokens_long_form, top_terms_per_category):
        plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract_all(lower(") == 1
