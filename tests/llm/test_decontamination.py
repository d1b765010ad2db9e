"""Benchmark passages in texts against a search of every window in every text."""

from __future__ import annotations

import random
import re

from tests.llm.test_operators import LOWER, ordered
from textmill.llm.decontamination import contamination, decontaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# All texts are made up for this test.
ITEMS = [
    (1, "The quick, brown fox jumps over 13 lazy dogs while it rains on the plain"),
    (2, "A short item"),
    (10, "the QUICK brown fox jumps over 13 lazy dogs while"),
    (3, "été à la plage avec dix mots de plus que rien du tout"),
    (3, "A short item"),
    (None, "nameless words here"),
    (4, None),
    (5, " .,; "),
    (6, "solo"),
]


def texts() -> list[tuple]:
    rng = random.Random(2)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "Solo!"), (4, "a short  item-a-short ITEM"), (4, "a short  item-a-short ITEM"),
            (None, "nameless words here nameless words"), (6, "ÉTÉ is upper case and no match"), (7, "x " * 4000 + ITEMS[0][1] + " y" * 4000)]
    for i in range(40):
        words = [rng.choice(["fox", "é", "13", "dogs"]) for _ in range(rng.randrange(30))]
        passage = rng.choice(ITEMS[:4])[1].split()
        cut = rng.randrange(len(passage))
        at = rng.randrange(len(words) + 1)
        rows.append((100 + i, ", ".join(words[:at] + (passage[cut:] if i % 2 else passage) + words[at:])))
    return rows


def windows(text: str | None, size: int) -> set[tuple]:
    w = WORD.findall((text or "").translate(LOWER))
    return {tuple(w[i : i + size]) for i in range(max(len(w) - size, 0) + 1)} if w else set()


def expected(rows: list[tuple], size: int) -> list[tuple]:
    out = []
    for doc_id, text in rows:
        found = list(WORD.finditer((text or "").translate(LOWER)))
        words, hit, items = [m.group() for m in found], set(), set()
        for item_id, item in ITEMS:
            for window in windows(item, size):
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i : i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        items.update([] if item_id is None else [str(item_id)])
        firsts = sorted(h for h in hit if h - 1 not in hit)
        lasts = sorted(h for h in hit if h + 1 not in hit)
        spans = [(a, b, found[a].start(), found[b].end()) for a, b in zip(firsts, lasts)]
        out.append((doc_id, text, len(words), len(hit), spans, sorted(items)))
    return out


def test_findings_equal_a_full_search(spark):
    rows = texts()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, found int, spans string").repartition(3)
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    for size, part in ((10, 1 << 20), (10, 150), (4, 1 << 20)):
        got = [(*r[:4], [tuple(s) for s in r.spans], r["items"]) for r in contamination(docs, benchmark, size, part).collect()]
        assert ordered(got) == ordered(expected(rows, size))


def test_spans_or_documents_are_removed(spark):
    rows = texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, found int")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    want, clean = [], []
    for doc_id, text, _, hits, spans, _ in expected(rows, 10):
        for _, _, begin, end in reversed(spans):
            text = text[:begin] + text[end:]
        want.append((doc_id, text, 1))
        clean += [] if hits else [(doc_id, text, 1)]
    assert ordered(decontaminated(docs, benchmark).collect()) == ordered(want)
    assert ordered(decontaminated(docs, benchmark, drop_documents=True).collect()) == ordered(clean)


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), "item_id long, text string"
    assert contamination(docs.limit(0), spark.createDataFrame(ITEMS, none)).count() == 0
    assert [tuple(r)[2:] for r in contamination(docs, spark.createDataFrame([], none)).collect()] == [(3, 0, [], [])]
