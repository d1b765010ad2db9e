"""Link rank against a direct solution, suggested categories against a score of every class, and refreshed bags."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from textmill.operators.naive_bayes import suggest_categories
from textmill.plans.page_analysis import page_link_rank, page_links, page_name
from textmill.operators.link_rank import link_rank
from textmill.plans.page_queries import latest_values
from textmill.plans.inputs import records


def solved(titles: list[str], links: set[tuple[str, str]]) -> dict[str, tuple[int, float]]:
    """The scores as the solution of the equations that define them."""
    place, n = {t: i for i, t in enumerate(titles)}, len(titles)
    out = Counter(a for a, _ in links)
    m = np.zeros((n, n))
    for a, b in links:
        m[place[b], place[a]] = 1 / out[a]
    for t in titles:
        if not out[t]:
            m[:, place[t]] = 1 / n
    score = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    return {t: (out[t], score[place[t]]) for t in titles}


def close(rows, want) -> None:
    assert {r.title for r in rows} == set(want) and len(rows) == len(want)
    for r in rows:
        assert r.links == want[r.title][0] and math.isclose(r.score, want[r.title][1], rel_tol=1e-9)
    assert math.isclose(sum(r.score for r in rows), 1, rel_tol=1e-9)


def test_link_rank_of_the_dump(spark):
    folder = data_dir("sf0.1")

    def name(s: str) -> str:
        s = s.strip(" ")
        return s[:1].upper() + s[1:] if len(s[:1].upper()) == 1 else s

    newest = latest_values(records(spark, folder), text=F.col("record")).collect()
    found = [(name((re.findall("<title>(.+?)</title>", r.text) or [""])[0]), r.text) for r in newest]
    titles = sorted({t for t, _ in found if t})
    targets = re.compile(r"\[\[([^\[\]|#\n]+)(?:[|#][^\[\]\n]*)?\]\]")
    links = {(t, name(x)) for t, text in found if t for x in targets.findall(text)}
    known = set(titles)
    want = solved(titles, {(a, b) for a, b in links if a != b and b in known and not b.startswith("Category:")})
    close(page_link_rank(spark, folder).collect(), want)


def test_link_rank_of_made_up_pages(spark):
    pages = {1: ("a", "[[B]] [[ b |x]] [[a]] [[missing]]"), 2: ("B", "[[c#part]] [[Category:A]]"), 3: ("ßx", ""), 4: ("A", "[[ßx]]"), 5: (" ", "[[A]]"),
             6: ("C", "[[A]] [[B]]"), 7: ("category:A", "[[C]]")}
    rows = [("f", i, f"<page><title>{t}</title><id>{i}</id>{x}</page>") for i, (t, x) in pages.items()]
    table = spark.createDataFrame([*rows, ("f", 99, "<page><title>Q</title></page>")], "dump_file string, end_offset long, record string")
    links = {("A", "B"), ("A", "ßx"), ("B", "C"), ("C", "A"), ("C", "B"), ("Category:A", "C")}
    close(link_rank(*page_links(table)).collect(), solved(["A", "B", "ßx", "C", "Category:A"], links))
    assert link_rank(*page_links(table.limit(0))).count() == 0
    close(link_rank(*page_links(table.where("end_offset in (1, 3)"))).collect(), solved(["A", "ßx"], set()))


def test_first_letters_become_capitals(spark):
    names = ["éa", "ßa", "ǆa", "ᾳa", "ᾀ", "ა", "1a", "", "  x y ", "𐐨b"]
    table = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in table.select(page_name(F.col("n"))).collect()] == ["Éa", "ßa", "Ǆa", "ᾼa", "ᾈ", "Ა", "1a", "", "X y", "𐐀b"]


@pytest.mark.parametrize("block", [1, 40, 1 << 20])
def test_every_category_competes(spark, block):
    """Made-up pages: few large categories, many small ones, ties, and pages with no or unknown tokens."""
    rng = random.Random(6)
    rows = []
    for i in range(160):
        size = rng.choice([0, 1, 2, 5, 40])
        topic = rng.randrange(4)
        bag = Counter(f"w{min(int(rng.expovariate(0.15)), 60) + 20 * topic}" for _ in range(size))
        names = [] if i % 3 == 0 else sorted({f"c{topic}", rng.choice(["z", f"small{rng.randrange(40)}", f"c{topic}"])})
        rows.append((i, names, list(bag.items())))
    rows += [(900, [], [("never seen", 3)]), (901, ["twin b"], [("twin", 5)]), (902, ["twin a"], [("twin", 5)]), (903, [], [("twin", 400)])]
    table = spark.createDataFrame(rows, "doc_id long, categories array<string>, bag array<struct<value:string,n:long>>")
    taught = [r for r in rows if r[1]]
    counts = {}
    for _, names, bag in taught:
        for c in names:
            counts.setdefault(c, Counter()).update(dict(bag))
    known = {t for c in counts.values() for t in c}
    n = Counter(c for _, names, _ in taught for c in names)
    got = {r.doc_id: r for r in suggest_categories(table, block).collect()}
    assert set(got) == {r[0] for r in rows if not r[1]}
    for doc_id, names, bag in rows:
        if names:
            continue
        scores = {c: math.log(n[c] / len(taught)) + sum(k * math.log((t[w] + 1) / (t.total() + len(known))) for w, k in bag if w in known)
                  for c, t in counts.items()}
        top = max(scores.values())
        best = min(c for c, s in scores.items() if s >= top - 1e-9 * abs(top))
        assert got[doc_id].category == best and math.isclose(got[doc_id].score, scores[best], rel_tol=1e-9)
    assert got[903].category == "twin a"
    assert suggest_categories(table.where("size(categories) = 0"), block).count() == 0
