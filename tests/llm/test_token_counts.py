"""Close, touching and first-word edits: counts stay those of the library, and little is encoded."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import tokenizer_text
from textmill.llm.token_counts import EDITS, counted, recounted


def test_many_edits_encode_little(spark):
    """Made-up texts with an edit every so many words, and edits at the ends, side by side and beyond the text."""
    rng, text = random.Random(3), tokenizer_text("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(text)
    rows = []
    for i, (words, apart) in enumerate([(10_000, 20), (10_000, 400), (60, 1), (5, 1), (0, 1)]):
        parts = [rng.choice([" word", " été", "\n\nnew", " x.y", "  two"]) for _ in range(words)]
        place = [len("".join(parts[:n])) for n in range(0, words + 1, apart)] if words < 100 else [sum(map(len, parts[:n])) for n in range(0, words, apart)]
        edits = [(a, a + rng.randrange(3), rng.choice(["", " [removed]", "é", None])) for a in place]
        rows.append((i, "".join(parts), edits))
    rows += [(10, "one two", [(0, 3, "1"), (3, 7, None), (7, 7, " end"), (90, 99, "!")]), (11, "a b", []), (12, "c", None)]
    table = spark.createDataFrame(rows, f"doc_id long, text string, edits {EDITS}")
    got = {r.doc_id: r for r in recounted(counted(table, text, F.col("edits")), text).collect()}
    for doc_id, old, edits in rows:
        new = old
        for start, stop, replacement in reversed(edits or []):
            new = new[:start] + (replacement or "") + new[stop:]
        assert got[doc_id].text == new
        assert got[doc_id].new_tokens == len(tokenizer.encode(new, add_special_tokens=False).ids)
    assert got[0].encoded_tokens <= 1.1 * got[0].new_tokens
    assert got[1].encoded_tokens <= 0.2 * got[1].new_tokens
    again = spark.createDataFrame([(got[0].doc_id, got[0].text, [(4, 5, "x")], got[0].new_tokens, got[0].tree)],
                                  f"doc_id long, text string, edits {EDITS}, n_tokens long, tree array<long>")
    assert recounted(again, text).first().encoded_tokens < 300
