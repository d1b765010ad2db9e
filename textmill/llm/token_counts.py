"""Token counts that follow edits without encoding whole texts again.

A text is cut before runs of white space, where no token can cross.  Sixteen such stretches make a
leaf, and a segment tree over the leaves keeps sums of characters and tokens.  An edit finds its
leaves by descending the tree and takes in the neighbour on either side as context.  Edits whose leaves
overlap share a region, which is encoded once and cut into leaves again; the sums are corrected on the way
to the root.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.packing import word_ids
from textmill.llm.wordbatch import batch_mapper, buffer_of, from_bytes, space_cuts, text_column

LEAF = 16
EDITS = "array<struct<start:int,stop:int,replacement:string>>"


def tree_of(leaves: np.ndarray) -> np.ndarray:
    """A segment tree as an array: the root at 1, the children of i at 2i and 2i + 1, leaves last.
    ``leaves`` has a row of sums (characters, tokens) for each."""
    size = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = np.zeros((2 * size, 2), np.int64)
    tree[size : size + len(leaves)] = leaves
    while size > 1:
        size //= 2
        tree[size : 2 * size] = tree[2 * size : 4 * size : 2] + tree[2 * size + 1 : 4 * size : 2]
    return tree


def find_leaf(tree: np.ndarray, place: int) -> tuple[int, int]:
    """The node of the leaf that holds the character at ``place``, and the leaf's first character."""
    node, before = 1, 0
    while 2 * node < len(tree):
        node *= 2
        if place >= before + tree[node, 0]:
            before += int(tree[node, 0])
            node += 1
    return node, before


def regions(tree: np.ndarray, text: str, edits: list[dict]) -> list[tuple[int, int, int, int, str]]:
    """What ``edits`` touch: first and last leaf, where their characters begin and end, and their new text."""
    total, found = int(tree[1, 0]), []
    for edit in sorted(edits, key=lambda e: (e["start"], e["stop"])):
        start = min(max(edit["start"], 0), total)
        stop = min(max(edit["stop"], start), total)
        first = last = len(tree) // 2
        low = high = 0
        if total:
            first, low = find_leaf(tree, min(start, total - 1))
            if low:
                first, low = find_leaf(tree, low - 1)
            last, begin = find_leaf(tree, max(stop - 1, min(start, total - 1)))
            high = begin + int(tree[last, 0])
            if high < total:
                last, begin = find_leaf(tree, high)
                high = begin + int(tree[last, 0])
        if found and first <= found[-1][1]:
            found[-1][1], found[-1][3] = max(last, found[-1][1]), max(high, found[-1][3])
        else:
            found.append([first, last, low, high, []])
        found[-1][4].append((start, stop, edit["replacement"] or ""))
    out = []
    for first, last, low, high, changes in found:
        parts, at = [], low
        for start, stop, new in changes:
            parts += text[at:start], new
            at = stop
        out.append((first, last, low, high, "".join([*parts, text[at:high]])))
    return out


def set_leaves(tree: np.ndarray, first: int, last: int, stretches: np.ndarray) -> None:
    """Deal stretches (characters, tokens) evenly to the leaves from ``first`` to ``last`` and correct all sums above."""
    tree[first : last + 1] = 0
    np.add.at(tree, first + np.arange(len(stretches)) * (last + 1 - first) // max(len(stretches), 1), stretches)
    first, last = first // 2, last // 2
    while first:
        nodes = np.arange(first, last + 1)
        tree[nodes] = tree[2 * nodes] + tree[2 * nodes + 1]
        first, last = first // 2, last // 2


def measured(texts: pa.Array, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Characters and tokens of every stretch of all texts, and where each text's stretches begin."""
    raw, offsets = buffer_of(texts)
    cuts = space_cuts(raw, offsets)
    coded = from_bytes(raw, cuts).dictionary_encode()
    tokens = np.diff(word_ids(coded.dictionary, tokenizer)[1])[np.asarray(coded.indices, np.int64)]
    chars = np.diff(np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))[cuts])
    return np.stack((chars, tokens), axis=1), np.searchsorted(cuts, offsets)


def _tokenizer(tokenizer_json: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    return Tokenizer.from_str(tokenizer_json)


def counted(docs: DataFrame, tokenizer_json: str, edits: Column) -> DataFrame:
    """doc_id, text, edits, n_tokens and tree, one row per row of ``docs`` (doc_id, text, ...).

    ``edits`` rides along for ``recounted``.  Null and empty texts have no tokens.
    """

    def run(batches):
        tokenizer = _tokenizer(tokenizer_json)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = text_column(batch)
            stretches, place = measured(texts, tokenizer)
            sums = np.concatenate((np.zeros((1, 2), np.int64), np.cumsum(stretches, axis=0)))
            trees = [tree_of(np.diff(sums[np.append(np.arange(a, b, LEAF), b)], axis=0)).ravel() for a, b in zip(place[:-1], place[1:])]
            return pa.record_batch({
                "doc_id": batch.column("doc_id"), "text": texts.cast(pa.string()), "edits": batch.column("edits"),
                "n_tokens": sums[place[1:], 1] - sums[place[:-1], 1], "tree": pa.array(trees, pa.list_(pa.int64()))})

        yield from batch_mapper("text", work)(batches)

    schema = f"doc_id long, text string, edits {EDITS}, n_tokens long, tree array<long>"
    return docs.select("doc_id", "text", edits.alias("edits")).mapInArrow(run, schema)


def recounted(state: DataFrame, tokenizer_json: str) -> DataFrame:
    """Apply the edits of each row of ``counted``: doc_id, text and tree after them, n_edits, n_tokens
    before, new_tokens after, and encoded_tokens, how many were encoded for it.

    Edits are places in characters of the text before any of them, and must not overlap; places outside
    the text are moved to its ends, a null replacement deletes, and null edits are none.
    """

    def run(batches):
        tokenizer = _tokenizer(tokenizer_json)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            trees = [np.array(t.values, np.int64).reshape(-1, 2) for t in batch.column("tree")]
            edits, texts = (batch.column(c).to_pylist() for c in ("edits", "text"))
            touched = [regions(tree, text, e or []) for tree, text, e in zip(trees, texts, edits)]
            stretches, place = measured(pa.array([r[4] for rows in touched for r in rows], pa.large_string()), tokenizer)
            at, sizes = 0, []
            for i, (tree, text, own) in enumerate(zip(trees, texts, touched)):
                parts, end, encoded = [], 0, 0
                for first, last, low, high, new in own:
                    region = stretches[place[at] : place[at + 1]]
                    set_leaves(tree, first, last, region)
                    parts += text[end:low], new
                    end, at, encoded = high, at + 1, encoded + int(region[:, 1].sum())
                texts[i] = "".join([*parts, text[end:]])
                sizes.append((len(edits[i] or []), int(tree[1, 1]), encoded))
            trees = [t.ravel() for t in trees]
            n_edits, new, encoded = zip(*sizes)
            return pa.record_batch({
                "doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()), "tree": pa.array(trees, pa.list_(pa.int64())),
                "n_edits": pa.array(n_edits, pa.int64()), "n_tokens": batch.column("n_tokens"),
                "new_tokens": pa.array(new, pa.int64()), "encoded_tokens": pa.array(encoded, pa.int64())})

        yield from batch_mapper("text", work)(batches)

    schema = "doc_id long, text string, tree array<long>, n_edits long, n_tokens long, new_tokens long, encoded_tokens long"
    return state.mapInArrow(run, schema)


# An e-mail address, and four numbers that make an internet address.
MAIL, INTERNET = r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+", r"\b\d{1,3}(?:\.\d{1,3}){3}\b"


def redactions(text: Column, replacement: str = "[removed]") -> Column:
    """Edits that replace every e-mail and internet address in ``text``."""

    def run(texts: pa.Array) -> pa.Array:
        internet, either = re.compile(INTERNET), re.compile(f"{MAIL}|{INTERNET}")
        kind = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32(), "replacement": pa.string()}))
        # The search for mail addresses tries every letter, so it is left out where none can be.
        found = ((either if "@" in t else internet).finditer(t) for t in (t.as_py() or "" for t in texts))
        return pa.array([[{"start": m.start(), "stop": m.end(), "replacement": replacement} for m in each] for each in found], kind)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, EDITS)(text)
