"""Vectorised word splitting over Arrow batches of whole texts.

Words are runs of characters other than space, tab, line feed, vertical tab, form
feed and carriage return.  A batch becomes integer word codes plus the distinct
words, so that anything expensive happens once per distinct word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_SHIFTS = tuple(np.uint64(s) for s in (30, 27, 31))
_POWER = np.uint64(0x9E3779B97F4A7C15)
# The UTF-8 bytes of each white-space character outside ASCII, as one number.
_WIDE_SPACES = np.array([int.from_bytes(c.encode(), "big") for c in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))])


@dataclass
class Words:
    """Word codes of several texts in order; text ``i`` owns ``codes[start[i]:start[i + 1]]``."""

    codes: np.ndarray
    start: np.ndarray
    distinct: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.start)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.start) - 1), self.counts)


def split_by_bytes(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text, or of lists of 64-bit numbers;
    one row is never cut."""
    if not batch.num_rows:
        return
    values = batch.column(column)
    sizes = pc.multiply(pc.list_value_length(values), 8) if pa.types.is_list(values.type) else pc.binary_length(values)
    sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [batch.num_rows]))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(int(a), int(b - a))
        pa.default_memory_pool().release_unused()


def text_column(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The texts of a batch with nulls as empty strings, in buffers of their own with 64-bit offsets."""
    return from_bytes(*buffer_of(pc.fill_null(batch.column(column).cast(pa.large_string()), "")))


def from_bytes(raw: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An array of strings that lie one after another in ``raw``."""
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(raw))


def lower_ascii(texts: pa.Array) -> pa.Array:
    raw, offsets = buffer_of(texts)
    return from_bytes(raw + ((raw >= 65) & (raw <= 90)).astype(np.uint8) * np.uint8(32), offsets)


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets where each begins, from 0."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def is_space(raw: np.ndarray) -> np.ndarray:
    return (raw == 32) | ((raw >= 9) & (raw <= 13))


def space_cuts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts begin and end, and where a run of white space begins with an ASCII one.

    White space outside ASCII, such as U+00A0, belongs to the run, so a byte-level tokenizer has no token
    across a cut.
    """
    space = is_space(raw)
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    wide = np.flatnonzero(raw[at - 1] >= 0x80)
    last = raw[at[wide, None] - np.array([3, 2, 1])].astype(np.int64) @ np.array([1 << 16, 1 << 8, 1])
    inside = np.isin(last, _WIDE_SPACES) | np.isin(last & 0xFFFF, _WIDE_SPACES)
    return np.union1d(np.delete(at, wide[inside]), offsets)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text, optionally with A-Z lower-cased (other letters stay as they are)."""
    lists = pc.ascii_split_whitespace(lower_ascii(texts) if lower else texts)
    flat, offsets = lists.flatten(), np.asarray(lists.offsets, dtype=np.int64)
    offsets = offsets - offsets[0]
    full = np.asarray(pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False), dtype=bool)
    if not full.all():  # white space at either end of a text leaves empty strings
        flat = flat.filter(pa.array(full))
        offsets = np.concatenate(([0], np.cumsum(full)))[offsets]
    coded = flat.dictionary_encode()
    return Words(np.asarray(coded.indices, dtype=np.int64), offsets, coded.dictionary)


# Digits and letters as themselves, A-Z in lower case, bytes of characters outside ASCII as they are; the rest is a space.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def letter_words(texts: pa.Array) -> Words:
    """Runs of ASCII letters and digits and of characters outside ASCII, with A-Z lower-cased."""
    raw, offsets = buffer_of(texts)
    return split_words(from_bytes(_LETTERS[raw], offsets))


def letter_word_bytes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte where each word of one text begins and the one after its end, by the rule of ``letter_words``."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], _LETTERS[raw] != 32, [False]))))
    return edges[::2], edges[1::2]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    with np.errstate(over="ignore"):
        x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> _SHIFTS[0])) * _MIX1
        x = (x ^ (x >> _SHIFTS[1])) * _MIX2
        return x ^ (x >> _SHIFTS[2])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string's bytes, the same in every process."""
    if not len(strings):
        return np.zeros(0, np.uint64)
    raw, offsets = buffer_of(strings.cast(pa.large_string()))
    length = np.diff(offsets)
    with np.errstate(over="ignore"):
        place = np.arange(len(raw), dtype=np.int64) - np.repeat(offsets[:-1], length)
        spread = mix((place.astype(np.uint64) << np.uint64(8)) | raw)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)))
        return mix((total[offsets[1:]] - total[offsets[:-1]]) ^ length.astype(np.uint64) * _POWER, 1)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every window of ``size`` words and the text each is from.

    A text with fewer words, but at least one, has its whole word sequence as one window.
    """
    h, n = hash_strings(words.distinct)[words.codes], words.counts
    with np.errstate(over="ignore"):
        if not len(h):
            return h, np.zeros(0, np.int64)
        padded = np.concatenate((h, np.zeros(size, np.uint64)))
        text, place = words.text_of(), np.arange(len(h)) - np.repeat(words.start[:-1], n)
        left = np.repeat(n, n) - place
        value = np.zeros(len(h), np.uint64)
        for k in range(size):
            value = mix(value ^ np.where(left > k, padded[k : k + len(h)], np.uint64(0)), k)
        whole = (left >= size) | (place == 0)
        return value[whole], text[whole]


def distinct_per_text(values: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text in ascending order, and where each text's begin and end."""
    values = values.copy()
    cut = np.searchsorted(text, np.arange(texts + 1))
    for a, b in zip(cut[:-1], cut[1:]):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[cut[:-1][cut[:-1] < len(values)]] = True
    return values[new], np.concatenate(([0], np.cumsum(new)))[cut]


def batch_mapper(column: str, work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """A function for ``DataFrame.mapInArrow`` that applies ``work`` to byte-bounded slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_by_bytes(batch, column):
                yield work(part)

    return run
