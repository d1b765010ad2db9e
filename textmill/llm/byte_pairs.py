"""Byte-pair encoding by speculation: guess the tokens, check each neighbouring pair, merge only failures.

A greedy longest match proposes the tokens of a word.  They are what merging would give if
and only if every two neighbours are: a pair stands unless some merge across its border comes
due while both its sides are still edges of the growing tokens.  That check runs for all
pairs of a batch at once in numpy; words with a failing pair are merged exactly.  Every distinct
word of a batch is encoded once.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from textmill.llm.packing import gathered
from textmill.llm.wordbatch import batch_mapper, buffer_of, from_bytes, space_cuts, text_column

# How a text falls into words, each merged by itself.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NEVER = np.int64(2**62)
# Marks the border between words while matching; no token holds it.
_BORDER = "\uffff"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    bytes stand for themselves, the others follow from U+0100 in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class BytePairs:
    """A byte-level vocabulary read from the JSON text of a tokenizer file."""

    def __init__(self, tokenizer_json: str) -> None:
        import ahocorasick

        spec = json.loads(tokenizer_json)
        self.letters = byte_letters()
        vocab: dict[str, int] = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        size = max([*vocab.values(), *self.special.values()]) + 1
        # Parts and rank of the merge that makes each token; single bytes are there from the start.
        self.left, self.right = np.arange(size), np.arange(size)
        self.made = np.full(size, -1, np.int64)
        keys, self.token_of = np.zeros(len(merges), np.int64), np.zeros(len(merges), np.int64)
        for i, (a, b) in enumerate(merges):
            keys[i] = vocab[a] << 32 | vocab[b]
            token = self.token_of[i] = vocab[a + b]
            if self.made[token] < 0:
                self.left[token], self.right[token], self.made[token] = vocab[a], vocab[b], i
        self.letter_id = np.zeros(512, np.int64)
        for letter in self.letters:
            self.letter_id[ord(letter)] = vocab[letter]
        self.pair_order = np.argsort(keys)
        self.pairs = keys[self.pair_order]

        self.matcher = ahocorasick.Automaton()
        for token, i in vocab.items():
            self.matcher.add_word(token, (i, len(token)))
        self.matcher.make_automaton()

        value = {letter: b for b, letter in enumerate(self.letters)}
        spelled = [b""] * size
        for token, i in vocab.items():
            spelled[i] = bytes(value[c] for c in token)
        for token, i in self.special.items():
            spelled[i] = token.encode()
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.byte_start = np.concatenate(([0], np.cumsum([len(s) for s in spelled])))

    def merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a.astype(np.int64) << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_order[at], _NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves tokens ``a`` and ``b`` side by side.

        Time runs backwards: the edge made last is undone first.  A merge of the two edges of one
        moment breaks the pair if it is due before either edge grows on; of two equal merges the left
        one goes first.
        """
        fine = np.ones(len(a), bool)
        at = np.arange(len(a))
        a, b = a.copy(), b.copy()
        grows_a, grows_b = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(at):
            due = self.merge_rank(a, b)
            broken = (due < _NEVER) & (due < grows_a) & (due <= grows_b)
            fine[at[broken]] = False
            made_a, made_b = self.made[a], self.made[b]
            more = ~broken & ((made_a >= 0) | (made_b >= 0))
            undo_a = made_a > made_b
            grows_a, grows_b = np.where(undo_a, made_a, grows_a)[more], np.where(undo_a, grows_b, made_b)[more]
            a, b = np.where(undo_a, self.right[a], a)[more], np.where(undo_a, b, self.left[b])[more]
            at = at[more]
        return fine

    def merged(self, tokens: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of words that start as bytes: again and again each word's pair of the lowest
        rank is merged in all its places, from the left.  Returns the tokens left and their words."""
        done, of = [tokens[:0]], [owner[:0]]
        while len(tokens):
            due = np.full(len(tokens), _NEVER)
            due[:-1] = np.where(owner[1:] == owner[:-1], self.merge_rank(tokens[:-1], tokens[1:]), _NEVER)
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            size = np.diff(np.append(first, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(due, first), size)
            ready = lowest == _NEVER
            done.append(tokens[ready])
            of.append(owner[ready])
            hit = (due == lowest) & ~ready
            # In a run such as "aaaa" every other place merges.
            place = np.arange(len(hit))
            begin = np.maximum.accumulate(np.where(hit & ~np.concatenate(([False], hit[:-1])), place, 0))
            hit &= (place - begin) % 2 == 0
            tokens = np.where(hit, self.token_of[np.where(hit, due, 0)], tokens)
            keep = ~ready & ~np.concatenate(([False], hit[:-1]))
            tokens, owner = tokens[keep], owner[keep]
        tokens, owner = np.concatenate(done), np.concatenate(of)
        order = np.argsort(owner, kind="stable")
        return tokens[order], owner[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given in byte letters, one after another, and where each word's begin."""
        found = list(self.matcher.iter_long(_BORDER.join(words)))
        ids = np.array([v[0] for _, v in found], np.int64)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        owner = np.searchsorted(ends, np.array([e for e, _ in found], np.int64), side="right")
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pair, back = np.unique(ids[inner] << 32 | ids[inner + 1], return_inverse=True)
        bad = ~self.compatible(pair >> 32, pair & 0xFFFFFFFF)[back]
        wrong = np.unique(owner[inner[bad]])
        good = np.ones(len(words), bool)
        good[wrong] = False
        letters = "".join([words[i] for i in wrong.tolist()])
        codes = self.letter_id[np.frombuffer(letters.encode("utf-32-le"), np.uint32)]
        exact, exact_owner = self.merged(codes, np.repeat(wrong, [len(words[i]) for i in wrong.tolist()]))
        ids, owner = np.concatenate((ids[good[owner]], exact)), np.concatenate((owner[good[owner]], exact_owner))
        start = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(words)))))
        return ids[np.argsort(owner, kind="stable")].astype(np.uint32), start

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and where each text's begin.

        A text is cut before runs of white space, never inside one; no word crosses such a cut, so the
        stretches between cuts are encoded by themselves, equal ones once.
        """
        raw, offsets = buffer_of(texts)
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cuts = space_cuts(raw, offsets)
        coded = from_bytes(raw, cuts).dictionary_encode()
        words, pieces = [], []  # the words of all distinct stretches, and how many each has
        fixed: list[tuple[int, int]] = []
        for stretch in coded.dictionary.to_pylist():
            before = len(words)
            if self.special_pattern and "<" in stretch:
                for part in self.special_pattern.split(stretch):
                    if part in self.special:
                        fixed.append((len(words), self.special[part]))
                        words.append("")
                    else:
                        words += WORD_PATTERN.findall(part)
            else:
                words += WORD_PATTERN.findall(stretch)
            pieces.append(len(words) - before)
        kinds = pa.array(words, pa.large_string()).dictionary_encode()
        letters = str.maketrans({chr(b): letter for b, letter in enumerate(self.letters)})
        letters[255] = _BORDER  # a byte that UTF-8 never has
        spelled = b"\xff".join(kinds.dictionary.cast(pa.large_binary()).to_pylist()).decode("latin-1")
        ids, start = gathered(*self.encode_words(spelled.translate(letters).split(_BORDER)), np.asarray(kinds.indices, np.int64))
        if fixed:
            at = start[[w for w, _ in fixed]]
            ids = np.insert(ids, at, [i for _, i in fixed]).astype(np.uint32)
            extra = np.zeros(len(words) + 1, np.int64)
            np.add.at(extra, np.array([w for w, _ in fixed]) + 1, 1)
            start = start + np.cumsum(extra)
        stretch_start = start[np.concatenate(([0], np.cumsum(pieces)))]
        ids, begin = gathered(ids, stretch_start, np.asarray(coded.indices, np.int64))
        return ids, begin[np.searchsorted(cuts, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        return gathered(self.bytes, self.byte_start, ids.astype(np.int64))[0].tobytes()


def encoded(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id, ids and decoded, the text the ids spell, one row per row of ``docs`` (doc_id, text, ...).

    Null and empty texts have no ids and decode to an empty text.  A special token's string in a text
    becomes that token.  Other columns are ignored.
    """
    return _mapped(docs, tokenizer_json, "doc_id long, ids array<int>, decoded string", lambda ids, text: (ids, text.decode("utf-8", "replace")))


def encoding_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 in hexadecimal of the ids (little-endian 32-bit) and of the
    decoded text (UTF-8); texts as in ``encoded``."""

    def digest(ids: np.ndarray, text: bytes) -> tuple[int, str, str]:
        text = text.decode("utf-8", "replace").encode()
        return len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(text).hexdigest()

    return _mapped(docs, tokenizer_json, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _mapped(docs: DataFrame, tokenizer_json: str, schema: str, result) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        pairs = BytePairs(tokenizer_json)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, start = pairs.encode(text_column(batch))
            rows = [result(ids[a:b], pairs.decode(ids[a:b])) for a, b in zip(start[:-1], start[1:])]
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), *(_column(c) for c in zip(*rows))], names)

        yield from batch_mapper("text", work)(batches)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _column(values: tuple) -> pa.Array:
    if isinstance(values[0], np.ndarray):
        return pa.array([v.astype(np.int32) for v in values], pa.list_(pa.int32()))
    return pa.array(values)
