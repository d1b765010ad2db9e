"""Small documents made up for these tests, with the odd rows every operator must take."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score double, label int"


def make_rows() -> list[tuple]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 120))) for _ in range(60)]
    for i in range(12):  # near copies of the first text, each with a few changed words
        words = (texts[0] + " " + texts[1]).split()
        for _ in range(i):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[3]] * 5 + [texts[4].upper()]
    texts += ["", " \n\t ", "one", "One", "a b c", "<|endoftext|> x", "　 ￿ é", "x" * 5000, "w v " * 6000, "l m n o p\nl m n o p\n\nq"]
    texts += ["- \u00a0 \u00a0 \u00a0 \u00a0 item", "\u00a0 a\u3000\u2003 \n\u0085\tb é  c\u00a0 "]
    rows = [(i, t, "en", "s", 0.5, 1) for i, t in enumerate(texts)]
    return [*rows, rows[2], (7, "another text of a known id", None, None, None, None), (None, texts[5], None, None, None, None), (900, None, None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def rows():
    return [r[:2] for r in make_rows()]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(make_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_text(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
