"""Every operator against a plain computation of its result over small and odd rows."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import struct
import zlib

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import tokenizer_text
from textmill.llm import (
    byte_pairs, language_model, near_duplicates, packing, quality_rules, text_search, token_counts, web_archive,
)

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER) if lower else text or "")


def ordered(rows) -> list:
    return sorted((tuple(r) for r in rows), key=repr)


def test_near_duplicates_equal_all_pairs(docs, rows, no_docs):
    sets = []
    for _, text in rows:
        w = words(text)
        sets.append({tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    want = []
    for (doc_id, _), s, g in zip(rows, sets, group):
        ids = [r[0] for r, h in zip(rows, group) if h == g and r[0] is not None]
        first = min(ids) if ids and s else doc_id
        want.append((doc_id, len(s), first, doc_id is not None and doc_id == first))
    assert ordered(near_duplicates.near_duplicate_groups(docs, 4).collect()) == ordered(want)
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_near_duplicate_stage_keeps_every_unique_text(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(2, first + " more"), (1, first), (2, second), (None, third), (None, first), (3, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert ordered(got) == ordered([(1, first), (2, second), (None, third), (3, None)])


def test_packing_is_gapless_and_keeps_all_tokens(docs, rows, no_docs):
    text = tokenizer_text("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(text)
    want = []
    for doc_id, content in rows:
        ids = tokenizer.encode(content or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), 512)):
            cut = ids[at : at + 512]
            want.append((doc_id, piece, at, len(cut), zlib.crc32(struct.pack(f"<{len(cut)}I", *cut))))
    got = packing.packed_sequences(docs, text, 512).collect()
    assert ordered(r[:5] for r in got) == ordered(want)
    bins = collections.defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for content in bins.values():
        end = 0
        for offset, length in sorted(content):
            assert offset == end
            end += length
        assert end <= 512
    assert len(bins) <= math.ceil(sum(w[3] for w in want) / 512) + 1
    assert packing.packed_sequences(no_docs, text).count() == 0


def test_byte_pairs_equal_the_library(docs, rows):
    text = tokenizer_text("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(text)
    want = []
    for doc_id, content in rows:
        ids = tokenizer.encode(content or "", add_special_tokens=False).ids
        plain = tokenizer.decode(ids, skip_special_tokens=False)
        want.append((doc_id, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(plain.encode()).hexdigest()))
    assert ordered(byte_pairs.encoding_digests(docs, text).collect()) == ordered(want)
    assert {r.decoded for r in byte_pairs.encoded(docs, text).collect()} == {t or "" for _, t in rows}


def test_token_counts_follow_edits(docs, rows):
    text = tokenizer_text("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(text)
    edits = F.expr("array(named_struct('start', 3, 'stop', 9, 'replacement', ' é'), named_struct('start', 40, 'stop', 41, 'replacement', string(null)))")
    for r in token_counts.recounted(token_counts.counted(docs, text, edits), text).collect():
        assert r.new_tokens == len(tokenizer.encode(r.text, add_special_tokens=False).ids)
    got = token_counts.recounted(token_counts.counted(docs, text, F.lit(None).cast(token_counts.EDITS)), text)
    assert ordered(got.select("doc_id", "text").collect()) == ordered((i, t or "") for i, t in rows)
    whole = [(i, len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert ordered(got.select("doc_id", "n_tokens").collect()) == ordered(whole)


def test_rules_measure_as_counted_by_hand(docs, rows, no_docs):
    want = []
    for doc_id, text in rows:
        w, text = words(text, lower=False), text or ""
        lines = [x for x in text.split("\n") if words(x)]
        seen = collections.Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {j for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
        failed = len(w) < 10 or 100 * len(covered) > 20 * len(w)
        want.append((doc_id, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed))
    got = quality_rules.quality_verdicts(docs)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert ordered(got.select(columns).collect()) == ordered(want)
    assert got.where("base_failed and kept").count() == 0
    assert quality_rules.quality_verdicts(no_docs).count() == 0


def test_search_equals_scoring_every_document(docs, rows, no_docs):
    bags = [(i, collections.Counter(words(t))) for i, t in rows]
    df = collections.Counter(w for _, bag in bags for w in bag)
    mean = sum(sum(b.values()) for _, b in bags) / len(bags)
    queries = collections.defaultdict(set)
    for i, bag in bags:
        if i is not None and i % 7 == 0:
            queries[i] |= set(bag)
    want = []
    for q, terms in queries.items():
        scores = []
        for i, bag in bags:
            norm = 1.2 * (0.25 + 0.75 * sum(bag.values()) / mean)
            s = sum(math.log1p((len(bags) - df[t] + 0.5) / (df[t] + 0.5)) * bag[t] * 2.2 / (bag[t] + norm) for t in sorted(terms) if t in bag)
            if s > 0 and i is not None:
                scores.append((-round(s, 4), i))
        want += [(q, rank + 1, -s) for rank, (s, _) in enumerate(sorted(scores)[:5])]
    asked = docs.where("doc_id % 7 = 0").select(F.col("doc_id").alias("query_id"), "text")
    got = text_search.top_documents(docs, asked, 5).collect()
    assert sorted((r.query_id, r.rank) for r in got) == sorted(w[:2] for w in want)
    for r, w in zip(sorted(got), sorted(want)):
        assert abs(r.score - w[2]) < 1e-3
    assert text_search.top_documents(no_docs, asked.limit(0)).count() == 0


def test_language_model_base_is_exact_and_pairs_help(docs, rows, no_docs, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 40)  # so that the join for other words works too
    training = [(i, words(t) + [""]) for i, t in rows if i is not None and i % 3]
    counts = collections.Counter(w for _, tokens in training for w in tokens)
    floor = sum(counts.values()) + len(counts) + 1
    want = []
    for i, t in rows:
        tokens = words(t) + [""]
        want.append((i, len(tokens), sum(counts[w] > 0 for w in tokens), round(sum(math.log10((counts[w] + 1) / floor) for w in tokens), 3)))
    got = language_model.text_scores(docs, F.col("doc_id") % 3 != 0, 1 << 20).collect()
    assert ordered((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in got) == ordered(want)
    learnt = [r for r in got if r.training]
    assert sum(r.score for r in learnt) > sum(r.base_score for r in learnt)
    assert language_model.text_scores(no_docs, F.lit(True), 1 << 20).count() == 0


def test_language_model_keeps_all_pairs_in_several_passes(docs):
    def scores(*size):
        return sorted((repr(r.doc_id), r.n_tokens, r.score) for r in language_model.text_scores(docs, F.col("doc_id") % 3 != 0, *size).collect())

    for whole, parts in zip(scores(), scores(4096), strict=True):
        assert whole[:2] == parts[:2] and abs(whole[2] - parts[2]) < 1e-6


def test_archive_round_trip(spark, rows):
    pages = [(i, f"http://a.test/{i}", t, 1) for i, t in rows] + [(2000 + i, None, t, 2) for i, t in rows[:20]]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, digest int")
    folder = web_archive.archive_folder(table)
    got = web_archive.read_archive(web_archive.write_archive(table, folder), folder).collect()
    first: dict[str, int] = {}
    for i, _, t, _ in pages:
        if i is not None and len((t or "").encode()) >= 100:
            first[t] = min(first.get(t, i), i)
    want = []
    for i, _, t, _ in pages:
        payload, origin = (t or "").encode(), first.get(t)
        again = origin is not None and i is not None and i > origin
        want.append((i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", origin if again else None, None if again else payload))
    assert ordered((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in got) == ordered(want)
