"""The chunked record scan against a direct reading of the joined file text."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from textmill.sources.records import annotate_chunks, records_from_annotated, scan_records

SCHEMA = "dump_file string, chunk_no bigint, loaded_at timestamp, content string"


def expected_records(files: dict[str, str], start: str, end: str) -> set:
    """Records found by walking each file's text from start tag to start tag."""
    out = set()
    for name, text in files.items():
        pos = text.find(start)
        while pos >= 0:
            nxt = text.find(start, pos + 1)
            stop = text.find(end, pos + len(start))
            if stop >= 0 and (nxt < 0 or nxt > stop):
                rec = text[pos : stop + len(end)]
                out.add((name, len(text[: stop + len(end)].encode("utf-8")), rec))
            pos = nxt
    return out


# Made-up dump files for the test, including cut fragments and malformed tags.
FILES = {
    "a.xml": "<mediawiki><siteinfo>x</siteinfo>\n  <page><title>Ünïcode 東京</title><id>1</id></page>\n"
    "  <page><title>B</title><id>2</id><text>tail &amp; more</text></page>\n</mediawiki>",
    "b.xml.xab": "tail</text></page>\n<page><id>3</id>x</page><page><id>777</id>",
    "c.xml": "<page a=\"1\">x</page><<page>y</page><page>a<page>b</page>" + "z" * 50,
    "empty.xml": "",
    "d.xml": "<page>" + "é" * 300 + "</page>" + "<page>  line</page>",
}


@pytest.mark.parametrize("max_len,block", [(3, 1), (7, 2), (40, 3), (500, 4096)])
def test_scan_is_independent_of_chunking(spark, max_len, block):
    rng = random.Random(max_len)
    rows = []
    for name, text in FILES.items():
        if not text:
            rows.append((name, 0, None, ""))
            continue
        cuts = sorted({0, len(text)} | {rng.randrange(1, len(text)) for _ in range(max(1, len(text) // max_len))})
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            rows.append((name, 10 + 3 * i, None, text[a:b]))
            if i % 4 == 1:
                rows.append((name, 10 + 3 * i, None, text[a:b]))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in scan_records(df, block_size=block).collect()}
    assert got == expected_records(FILES, "<page>", "</page>")


def test_other_tags(spark):
    text = "<r>1</r> junk <r>2<r>3</r></r>"
    df = spark.createDataFrame([("f", 0, None, text[:5]), ("f", 1, None, text[5:])], SCHEMA)
    got = {tuple(r) for r in scan_records(df, "<r>", "</r>").collect()}
    assert got == expected_records({"f": text}, "<r>", "</r>")
    assert {r[2] for r in got} == {"<r>1</r>", "<r>3</r>"}


def test_no_records(spark):
    df = spark.createDataFrame([("f", 0, None, '<page a="1">x</page>'), ("g", 0, None, "<page><id>1</id>")], SCHEMA)
    assert scan_records(df).count() == 0


def test_each_step_reads_the_chunk_text_once(spark):
    def text_reads(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return sum("FileScan" in line and "content#" in line for line in plan.split("\n"))

    ann = annotate_chunks(spark.createDataFrame([("f", 0, None, "<page>a"), ("f", 1, None, "b</page>")], SCHEMA))
    assert text_reads(ann) == 1
    # Records inside one chunk and the pieces of the others.
    assert text_reads(records_from_annotated(ann)) == 2


def test_only_records_that_cross_blocks_are_put_together_from_pieces(spark):
    text = "<page>a</page><page>b</page>"
    chunks = spark.createDataFrame([("f", i, None, text[7 * i : 7 * i + 7]) for i in range(4)], SCHEMA)
    whole = "content is not null and end_offset is not null"
    assert annotate_chunks(chunks).where(whole).count() == 2
    assert annotate_chunks(chunks, block_size=3).where(whole).count() == 1


# Made-up texts for the test: fragments of tags, words and non-ASCII letters in random order.
PIECES = ["<page>", "</page>", "<pa", "ge>", "</", "x", "é", "東", " ", "\n", "<id>7</id>", "<page a=\"1\">"]


@settings(max_examples=12, deadline=None)
@given(
    parts=st.lists(st.sampled_from(PIECES), min_size=0, max_size=40),
    cuts=st.lists(st.integers(min_value=1, max_value=400), max_size=12),
    block=st.sampled_from([1, 2, 4096]),
)
def test_scan_matches_direct_reading(spark, parts, cuts, block):
    text = "".join(parts)
    points = sorted({0, len(text)} | {c for c in cuts if c < len(text)})
    rows = [("f", i, None, text[a:b]) for i, (a, b) in enumerate(zip(points, points[1:]))] or [("f", 0, None, "")]
    got = {tuple(r) for r in scan_records(spark.createDataFrame(rows, SCHEMA), block_size=block).collect()}
    assert got == expected_records({"f": text}, "<page>", "</page>")
