"""Packing tokenised documents into fixed-length training sequences.

Each document is its token ids and an end token; only documents longer than a sequence
are cut.  Pieces are packed by hierarchical best fit: every task packs its share, largest
piece first, each into the fullest bin that still holds it.  Nearly full bins are final.
Underfull ones travel on as items, eight tasks' bins to a task of the next round, until one
task is left.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.tables import saved
from textmill.llm.wordbatch import buffer_of, from_bytes, lower_ascii, split_by_bytes, split_words, text_column

SLICE_BYTES = 4 << 20
PIECES_PER_TASK = 200_000
MERGED_TASKS = 8
# Bins with at most this share free are final.
NEARLY_FULL = 0.01
# The emptiest bins of a task that travel on; at most one bin of a task is half empty, so fuller
# ones could only take in single small pieces.  It bounds what a later task reads.
CARRIED = 4096

_ITEM = "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint>"
_BIN = f"bin long, used long, final boolean, items array<{_ITEM}>"


def word_ids(words: pa.Array, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in order, and where each word's ids begin."""
    encoded = [e.ids for e in tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
    start = np.concatenate(([0], np.cumsum([len(e) for e in encoded], dtype=np.int64)))
    return np.fromiter((i for e in encoded for i in e), np.uint32, start[-1]), start


_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_PRINTED = np.array([32 < b < 127 for b in range(256)])


def in_pieces(texts: pa.Array) -> pa.Array:
    """``texts`` in lower case with a space after every run of ASCII letters and every digit that another
    printed ASCII character follows, so that there are fewer distinct words.

    For a tokenizer that lower-cases and cuts words there anyway, ids stay the same.  Texts that may hold its special
    tokens, which are in angle brackets and bars, are left as they are.
    """
    raw, offsets = buffer_of(texts)
    if ((raw[:-1] == ord("<")) & (raw[1:] == ord("|"))).any():
        return texts
    last, next_ = raw[:-1], raw[1:]
    cut = (_LETTER[last] & ~_LETTER[next_] | _DIGIT[last]) & _PRINTED[next_]
    at = np.flatnonzero(cut) + 1
    return lower_ascii(from_bytes(np.insert(raw, at, 32), offsets + np.searchsorted(at, offsets)))


class WordTable:
    """The ids of words met so far; it starts anew when it has grown beyond ``limit`` ids."""

    def __init__(self, tokenizer, limit: int = 4 << 20):
        self.tokenizer, self.limit = tokenizer, limit
        # A special token between words keeps them apart, so that one call encodes many.
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items() if t.special and not (t.lstrip or t.rstrip)}
        self.mark, self.mark_id = next(iter(special.items()), (None, -1))
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.start = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in order, and where each word's ids begin."""
        if self.mark is None or any(self.mark in w for w in words):
            return word_ids(pa.array(words), self.tokenizer)
        text = self.mark.join(words)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        marks = np.flatnonzero(ids == self.mark_id)
        return np.delete(ids, marks), np.concatenate(([0], marks - np.arange(len(marks)), [len(ids) - len(marks)]))

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Each word's place in ``start``, which has where its ids begin in ``ids``."""
        words = words.to_pylist()
        if len(self.ids) > self.limit:
            self.clear()
        new = [w for w in words if w not in self.number]
        if new:
            ids, start = self.encoded(new)
            self.number.update(zip(new, range(len(self.start) - 1, len(self.start) - 1 + len(new))))
            self.start = np.concatenate((self.start, len(self.ids) + start[1:]))
            self.ids = np.concatenate((self.ids, ids))
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))


def gathered(values: np.ndarray, start: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[start[p]:start[p + 1]]`` for each pick, one after another, and where each begins."""
    size = np.diff(start)[picks]
    begin = np.concatenate(([0], np.cumsum(size)))
    return values[np.arange(begin[-1]) + np.repeat(start[picks] - begin[:-1], size)], begin


def pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 of every document's pieces of at most ``capacity`` ids.

    ``tokenizer_json`` is a tokenizer that lower-cases, whose ids of a text are those of its white-space separated
    words in turn, and that cuts a word after ASCII letters and after every digit.  So each distinct part is encoded
    once by a task.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        table = WordTable(Tokenizer.from_str(tokenizer_json))
        for batch in batches:
            for part in split_by_bytes(batch, "text", SLICE_BYTES):
                words = split_words(in_pieces(text_column(part)))
                numbers = table.numbers(words.distinct)
                ids, begin = gathered(table.ids, table.start, numbers[words.codes])
                bounds = begin[words.start]
                rows = []
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), bounds[:-1], bounds[1:]):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for piece, at in enumerate(range(0, len(own), capacity)):
                        cut = own[at : at + capacity]
                        rows.append((doc_id, piece, at, len(cut), zlib.crc32(cut.tobytes())))
                columns = zip(*rows)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        work, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest first, each into the open bin with the least room that suffices."""
    bins = np.zeros(len(sizes), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_, count = 0, 0  # bit r of open_: some bin has r left
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fits = open_ >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            at = room[left].pop()
            if not room[left]:
                open_ ^= 1 << left
        else:
            left, at, count = capacity, count, count + 1
        bins[item] = at
        left -= size
        if left:
            room[left].append(at)
            open_ |= 1 << left
    return bins


def _packed(items: DataFrame, tasks: int, capacity: int, last: bool) -> DataFrame:
    """One round: the rows (used, items) dealt to ``tasks`` tasks and packed in each."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        used = table["used"].to_numpy()
        target = best_fit(used, capacity)
        order = np.argsort(target, kind="stable")
        content = table["items"].take(pa.array(order)).combine_chunks()
        inner = np.asarray(content.offsets, dtype=np.int64)
        total = np.bincount(target, used).astype(np.int64)
        edge = np.concatenate(([0], np.cumsum(np.bincount(target))))
        merged = pa.ListArray.from_arrays(pa.array(inner[edge] - inner[0], pa.int32()), content.flatten())
        final = np.ones(len(total), bool)
        if not last:
            emptiest = np.argsort(total, kind="stable")[:CARRIED]
            final[emptiest] = total[emptiest] >= (1 - NEARLY_FULL) * capacity
        yield pa.record_batch({"bin": np.arange(len(total)), "used": total, "final": final, "items": merged})

    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(items.schema)
    dealt = items.repartition(tasks, F.xxhash64("items")) if tasks > 1 else items.coalesce(1)
    return dealt.mapInArrow(work, _BIN)


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per item of the bins (sequence_id, items), with its offset in the bin."""
    for batch in batches:
        items = batch.column("items")
        inner = np.asarray(items.offsets, np.int64)
        content, size = items.flatten(), np.diff(inner)
        length = content.field("length").to_numpy()
        before = np.cumsum(length) - length
        first = np.repeat(inner[:-1] - inner[0], size)
        columns = {f.name: content.field(i) for i, f in enumerate(content.type)}
        yield pa.record_batch(columns | {
            "sequence_id": pa.array(np.repeat(batch.column("sequence_id").to_numpy(), size)), "offset": pa.array(before - before[first])})


def packed_sequences(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id and offset for every piece of ``docs``.

    A document (doc_id, text, ...) is the ids of its text, then ``end_id``; a null or empty
    text is the end id alone.  Rows that repeat a doc_id are packed one by one.  ``start`` counts the
    document's ids before the piece, ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit
    numbers, and ``offset`` is its gapless place in the sequence.  Other columns are ignored.
    """
    found = saved(pieces(docs, tokenizer_json, capacity, end_id), "pieces")
    item = F.struct("doc_id", "piece", "start", "length", "ids_crc32")
    whole = found.where(F.col("length") == capacity).select(F.array(item).alias("items"))
    items = found.where(F.col("length") < capacity).select(F.col("length").alias("used"), F.array(item).alias("items"))
    tasks = max(1, -(-items.count() // PIECES_PER_TASK))
    done = [whole]
    while True:
        level = saved(_packed(items, tasks, capacity, last=tasks == 1), "bins")
        done.append(level.where("final").select("items"))
        if tasks == 1:
            break
        items, tasks = level.where("not final").select("used", "items"), -(-tasks // MERGED_TASKS)
    bins = done[0]
    for more in done[1:]:
        bins = bins.union(more)
    numbered = bins.select(F.monotonically_increasing_id().alias("sequence_id"), "items")
    return numbered.mapInArrow(_placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
