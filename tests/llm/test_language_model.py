"""Scores of the pair model against a plain computation with quantised counts."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.test_operators import words
from textmill.llm import language_model
from textmill.llm.language_model import MIXTURES


@pytest.mark.parametrize("common", [40, 1 << 20])
def test_scores_equal_a_plain_computation(docs, rows, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    monkeypatch.setattr(language_model, "BITS_PER_KEY", 400)  # so that false hits do not blur the comparison
    texts = [(i, ["", *words(t), ""]) for i, t in rows]
    taught = [tokens for i, tokens in texts if i is not None and i % 3]
    count = Counter(w for tokens in taught for w in tokens[1:])
    pairs = Counter(p for tokens in taught for p in zip(tokens, tokens[1:]))
    floor = count.total() + len(count) + 1
    # Exact counts are kept for whole steps of an eighth of a doubling, as many as fit.
    steps = Counter(math.floor(8 * math.log2(n)) for n in count.values())
    total, last = 0, 1000
    for step in sorted(steps, reverse=True):
        total += steps[step]
        if total > common:
            break
        last = step
    exact = {w for w, n in count.items() if math.floor(8 * math.log2(n)) >= last}
    least = min(count[w] for w in exact) if len(exact) < len(count) else 1
    assert (least > 1) == (common == 40)

    def lower(n: int) -> int:
        return 1 << (n.bit_length() - 1) if n else 0

    want = []
    for i, tokens in texts:
        logs = []
        for share in MIXTURES:
            log = 0.0
            for a, b in zip(tokens, tokens[1:]):
                before = count[a] if a in exact else least - 1
                alone = count[b] if b in exact else min(lower(count[b]), least - 1)
                after = min(lower(pairs[a, b]), before) / max(before, 1)
                log += math.log10(share * after + (1 - share) * (alone + 1) / floor)
            logs.append(log)
        best = max(logs)
        want.append((repr(i), len(tokens) - 1, best + math.log10(sum(10 ** (x - best) for x in logs) / len(logs))))
    got = [(repr(r.doc_id), r.n_tokens, r.score) for r in language_model.text_scores(docs, F.col("doc_id") % 3 != 0).collect()]
    for g, w in zip(sorted(got), sorted(want), strict=True):
        assert g[:2] == w[:2] and math.isclose(g[2], w[2], rel_tol=1e-9)
