"""Every stage of the corpus pipeline, and the whole run over a small table folder."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from tests.conftest import data_dir
from textmill.llm.near_duplicates import near_duplicate_groups

COLUMNS = "doc_id long, text string, row string, name int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: good prose, junk lines and rude texts, a third labelled by what they are."""
    rng, place = random.Random(7), tmp_path_factory.mktemp("corpus")
    good, junk, rude = ([f"{kind}{i}" for i in range(200)] for kind in ("calm", "@@", "vile"))
    rows, labels = [], []
    for i in range(900):
        kind = i % 3
        lines = [" ".join(rng.choices(good, k=12)) + "." for _ in range(6)]
        if kind == 1:
            lines = [" ".join(rng.choices(junk, k=3)) for _ in range(12)]
        if kind == 2:
            lines[2] = " ".join(rng.choices(rude, k=12))
        rows.append((i, "\n".join(lines), f"r{i}", kind))
        labels.append((i, int(kind != 1), int(kind == 2)))
    rows += [(2000 + i, rows[3 * i][1], "copy", 0) for i in range(20)] + [(None, rows[60][1] + " more", "near", 0), (3000, None, None, None), (3001, "", None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame(labels[:600], "doc_id long, quality int, toxic int").write.parquet(f"{place}/labels.parquet")
    return str(place)


def test_stages_keep_columns_and_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    calm = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert calm.schema == docs.schema
    kinds = [r.name for r in calm.collect()]
    assert kinds.count(2) <= 15 and kinds.count(0) + kinds.count(1) >= 610 and kinds.count(None) == 2
    good = corpus_pipeline.keep_good(spark, calm, folder)
    kinds = [r.name for r in good.collect()]
    assert kinds.count(1) <= 15 and kinds.count(0) >= 310
    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert single.schema == docs.schema
    assert {r["row"] for r in single.collect()} == {f"r{i}" for i in range(900)} | {None} and single.count() == 902


def test_whole_run_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in pieces}
    assert not ids & set(range(2000, 2020)) and 290 <= len(ids) <= 320
    bins = defaultdict(int)
    for r in pieces:
        bins[r.sequence_id] += r.length
    assert max(bins.values()) <= 4096


def test_stages_take_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, none, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_a_near_copy_without_an_id_is_linked(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(None, text + " x"), (5, text), (None, "another text with no copy at all"), (7, text + " y z")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, False), (0, 5, False), (5, 5, True), (7, 5, False)]


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_run_over_the_test_tables(spark, scale):
    assert corpus_pipeline.run(spark, data_dir(scale)).count() > 0
