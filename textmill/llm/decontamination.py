"""Finding and removing passages of evaluation benchmarks in training texts.

Every run of ten words of a benchmark item is a window.  The windows go to all tasks as a table of
hashes with their words.  A document's windows are hashed in one sweep and looked up there; each hit is
confirmed by comparing the words themselves, so results are exact.  Words inside hits form spans, which
can be cut from the texts, or the documents dropped.

A benchmark too large for one broadcast is dealt into parts of bounded size, and the texts are swept once
for each part.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.tables import saved, unused_name
from textmill.llm.wordbatch import Words, buffer_of, hash_strings, letter_word_bytes, letter_words, split_by_bytes, text_column

WINDOW = 10
# The most bytes of windows that one sweep over the texts broadcasts.
PART_BYTES = 16 << 20
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN = "struct<first:long,last:long,begin:long,end:long>"
FOUND = f"struct<n_words:long,spans:array<{SPAN}>,items:array<string>>"

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_FILTER_BITS = 22


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """window (words joined by spaces) and item_id as text, each pair once.

    An item of fewer words is one window; one without words has none.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.regexp_extract_all(lower, F.lit(WORD), 0).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return items.where(F.size("words") > 0).select(
        "item_id", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("words", i, size), " "))).alias("window")).distinct()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def run_hashes(words: Words, length: int, sums: np.ndarray, back: np.ndarray) -> np.ndarray:
    """The hash of the ``length`` words from each place on that has as many."""
    return (sums[length:] - sums[:-length]) * back[: len(sums) - length]


def _sums(words: Words) -> tuple[np.ndarray, np.ndarray]:
    h = hash_strings(words.distinct)[words.codes]
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(h * _powers(_STEP, len(h))[:-1], dtype=np.uint64))), _powers(_BACK, len(h))


def lookup(windows: pa.Table) -> tuple[dict[int, np.ndarray], np.ndarray, dict[str, tuple]]:
    """Sorted hashes of the windows by their number of words, a coarse filter of all, and the items of each window."""
    items = defaultdict(list)
    for window, item in zip(windows["window"].to_pylist(), windows["item_id"].to_pylist()):
        items[window].append(item)
    by_length = defaultdict(list)
    for window in items:
        by_length[window.count(" ") + 1].append(window)
    hashes, coarse = {}, np.zeros(1 << _FILTER_BITS, bool)
    for length, texts in by_length.items():
        words = letter_words(text_column(pa.record_batch({"text": pa.array(texts)})))
        hashes[length] = np.unique(run_hashes(words, length, *_sums(words))[::length])
        coarse[hashes[length] >> np.uint64(64 - _FILTER_BITS)] = True
    return hashes, coarse, {w: tuple(i for i in ids if i is not None) for w, ids in items.items()}


def _found(batch: pa.RecordBatch, hashes: dict[int, np.ndarray], coarse: np.ndarray, items: dict[str, tuple]) -> pa.Array:
    texts = text_column(batch)
    words = letter_words(texts)
    owner, (sums, back) = words.text_of(), _sums(words)
    runs, named, distinct = defaultdict(list), defaultdict(set), None
    for length, known in hashes.items():
        if len(words.codes) < length:
            continue
        value = run_hashes(words, length, sums, back)
        at = np.flatnonzero(coarse[value >> np.uint64(64 - _FILTER_BITS)])
        at = at[(owner[at] == owner[at + length - 1]) & np.isin(value[at], known)]
        if len(at) and distinct is None:
            distinct = words.distinct.to_pylist()
        for place, text in zip(at.tolist(), owner[at].tolist()):
            window = " ".join(distinct[c] for c in words.codes[place : place + length])
            if window in items:
                runs[text].append((place, place + length))
                named[text].update(items[window])
    raw, offsets = buffer_of(texts)
    spans = []
    for text in range(batch.num_rows):
        spans.append([])
        if text not in runs:
            continue
        own = raw[offsets[text] : offsets[text + 1]]
        begin, end = letter_word_bytes(own)
        chars = np.concatenate(([0], np.cumsum((own & 0xC0) != 0x80)))
        hit = np.zeros(len(begin) + 2, np.int64)
        for a, b in runs[text]:
            hit[a - words.start[text] + 1] += 1
            hit[b - words.start[text] + 1] -= 1
        edges = np.flatnonzero(np.diff((np.cumsum(hit) > 0).astype(np.int8)))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            spans[-1].append({"first": a, "last": b - 1, "begin": int(chars[begin[a]]), "end": int(chars[end[b - 1]])})
    return pa.StructArray.from_arrays(
        [pa.array(words.counts), pa.array(spans, pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "last", "begin", "end")]))),
         pa.array([sorted(named[t]) if t in named else [] for t in range(batch.num_rows)], pa.list_(pa.string()))],
        ["n_words", "spans", "items"])


def _found_column(text: Column, shared: Broadcast) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        parts = [_found(part, *shared.value) for part in split_by_bytes(pa.record_batch({"text": texts}), "text")]
        return pa.concat_arrays(parts) if parts else _found(pa.record_batch({"text": texts}), {}, shared.value[1], {})

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, FOUND)(text)


def _merged(a: Column, b: Column) -> Column:
    """Both parts' findings in one text as one; spans that overlap or touch in words are joined."""

    def join(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], s["last"]).alias("last"),
                          last["begin"].alias("begin"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(F.size(done) == 0, F.array(s)).when(s["first"] > last["last"] + 1, F.array_append(done, s)).otherwise(
            F.array_append(F.slice(done, 1, F.size(done) - 1), longer))

    spans = F.aggregate(F.array_sort(F.concat(a["spans"], b["spans"])), F.array().cast(f"array<{SPAN}>"), join)
    return F.struct(a["n_words"].alias("n_words"), spans.alias("spans"),
                    F.array_sort(F.array_union(a["items"], b["items"])).alias("items"))


def with_findings(docs: DataFrame, benchmark: DataFrame, name: str, size: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with a column ``name``: the text's number of words, its spans and the items found in it."""
    windows = saved(benchmark_windows(benchmark, size), "benchmark-windows")
    total = windows.agg(F.coalesce(F.sum(F.octet_length("window") + F.coalesce(F.octet_length("item_id"), F.lit(0))), F.lit(0))).first()[0]
    parts = total // part_bytes + 1
    context = docs.sparkSession.sparkContext
    dealt = F.pmod(F.xxhash64("window", "item_id"), F.lit(parts))
    found = docs
    for part in range(parts):
        shared = context.broadcast(lookup(windows.where(dealt == part).toArrow()))
        if not part:
            found = docs.withColumn(name, _found_column(F.col("text"), shared))
            continue
        more = unused_name(found, "more")
        found = saved(found, "findings").withColumn(more, _found_column(F.col("text"), shared))
        found = found.withColumn(name, _merged(F.col(name), F.col(more))).drop(more)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """doc_id, text, n_words, n_hit, spans and items, one row per row of ``docs`` (doc_id, text, ...).

    Words are runs of letters, digits and characters outside ASCII, A-Z lower-cased.  n_hit counts the
    words inside any occurrence of ``size`` consecutive words of an item of ``benchmark`` (item_id, text), or
    of a whole shorter item.  A span gives the first and last word (from 0) and the characters from begin up to
    end.  ``items`` lists the ids found, as text, sorted; an item without an id marks words but is not listed.
    Null and blank texts have no words.  Repeated rows are treated one by one; other columns are ignored.
    """
    found = with_findings(docs.select("doc_id", "text"), benchmark, "found", size, part_bytes)
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", "text", "found.n_words", hit.alias("n_hit"), "found.spans", "found.items")


def decontaminated(docs: DataFrame, benchmark: DataFrame, drop_documents: bool = False, size: int = WINDOW) -> DataFrame:
    """``docs`` with all its columns, without what ``benchmark`` has: either the spans are cut from
    ``text``, or every document with one is dropped.  Null texts stay as they are."""
    name = unused_name(docs, "found")
    found = with_findings(docs, benchmark, name, size)
    spans = F.col(name)["spans"]
    if drop_documents:
        return found.where(F.size(spans) == 0).drop(name)
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["begin"]), F.array(F.length("text").cast("long")))
    pieces = F.zip_with(begins, ends, lambda a, b: F.substring("text", (a + 1).cast("int"), (b - a).cast("int")))
    return found.withColumn("text", F.when(F.size(spans) == 0, F.col("text")).otherwise(F.array_join(pieces, ""))).drop(name)
