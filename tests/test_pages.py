"""Page fields read from raw records by their field patterns."""

from __future__ import annotations

from pyspark.sql import functions as F

from textmill.functions import pages as P

# Made-up page records for the test, some with missing or malformed fields.
RECORDS = [
    "<page><title>Lion</title><id>12</id><revision><id>900</id><timestamp>2012-01-04T10:00:00Z</timestamp>"
    "<contributor><username>Ann</username><id>7</id></contributor><text>[[Category:Cats|Lion]] [[Category:Africa]] "
    "[[Category:Africa]]</text></revision></page>",
    "<page><title>A &amp; B</title><id>13</id><revision><contributor><ip>192.0.2.1</ip></contributor><text>"
    "[[category:x]] [[:Category:Y]]</text></revision></page>",
    "<page><title>Two</title><id>14</id><revision><username>Bo</username></revision><revision><username>Cy</username>"
    "</revision></page>",
    "<page><title>No id</title><text>[[Category:]] x [[Category:B]]</text></page>",
    "<page><title>Big</title><id>99999999999999999999</id></page>",
]


def test_fields(spark):
    df = spark.createDataFrame([(r,) for r in RECORDS], "record string")
    got = df.select(*P.page_fields("record"), P.revision_count("record").alias("rev")).collect()
    assert [(r.doc_id, r.title, r.timestamp, r.author, list(r.categories), r.rev) for r in got] == [
        (12, "Lion", "2012-01-04T10:00:00Z", "Ann", ["Cats|Lion", "Africa", "Africa"], 1),
        (13, "A &amp; B", "", "", [], 1),
        (14, "Two", "", "Bo", [], 2),
        (None, "No id", "", "", ["]] x [[Category:B"], 0),
        (None, "Big", "", "", [], 0),
    ]


def test_revision_blocks(spark):
    df = spark.createDataFrame([(RECORDS[2],)], "record string")
    blocks = df.select(F.explode(P.tagged_blocks("record", "<revision>", "</revision>")).alias("b")).collect()
    assert [b.b for b in blocks] == [
        "<revision><username>Bo</username></revision>",
        "<revision><username>Cy</username></revision>",
    ]
