"""Packing over several merge rounds, of many tiny texts, and the ids of texts cut into parts."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
from tokenizers import Tokenizer

from tests.llm.conftest import tokenizer_text
from textmill.llm import packing
from textmill.llm.packing import WordTable, gathered, in_pieces, packed_sequences
from textmill.llm.wordbatch import split_words

# Made-up characters that tokenizers treat in special ways.
ODD = list("aBzÉéßİΣσ'’.,;:!?-_<|>#019٣½ \t\n 　̸́‍漢字😀=") + ["'s", "'LL", "<|endoftext|>", "<|EndOfText|>", " "]


def test_ids_equal_the_library():
    rng, text = random.Random(8), tokenizer_text("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(text)
    for limit in (10, 1 << 20):
        table = WordTable(tokenizer, limit)
        for _ in range(300):
            texts = ["".join(rng.choices(ODD, k=rng.randrange(40))) for _ in range(rng.randrange(1, 6))]
            words = split_words(in_pieces(pa.array(texts, pa.large_string())))
            numbers = table.numbers(words.distinct)
            ids, begin = gathered(table.ids, table.start, numbers[words.codes])
            bounds = begin[words.start]
            for t, a, b in zip(texts, bounds[:-1], bounds[1:]):
                assert ids[a:b].tolist() == tokenizer.encode(t, add_special_tokens=False).ids


def gapless(rows, capacity: int) -> int:
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for content in bins.values():
        end = 0
        for offset, length in sorted(content):
            assert offset == end
            end += length
        assert end <= capacity
    return len(bins)


def test_several_merge_rounds(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 20)
    rng = random.Random(1)
    # Mostly short texts, so that the sum of lengths is a close bound for the number of sequences.
    rows = [(i, "a " * rng.randrange(0, 20 if i % 50 else 200)) for i in range(2500)]
    got = packed_sequences(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_text("word_bpe_49k.json"), 64).collect()
    lengths = defaultdict(int)
    for r in got:
        lengths[r.doc_id] += r.length
    assert lengths == {i: len(t) // 2 + 1 for i, t in rows}
    assert gapless(got, 64) <= 1.03 * sum(lengths.values()) / 64 + 1


def test_many_empty_texts(spark):
    docs = spark.range(50_000).selectExpr("id AS doc_id", "CAST(NULL AS string) AS text")
    got = packed_sequences(docs, tokenizer_text("word_bpe_49k.json")).select("doc_id", "sequence_id", "offset", "length").collect()
    assert len(got) == 50_000 and gapless(got, 4096) == 13
