"""Language-model scores from a log-frequency Bloom filter of word-pair counts.

All words and word pairs of the training texts are counted.  A pair's count is quantised to a power
of two, and a pair of level ``q`` enters the filter as the ``q`` keys (pair, 1) to (pair, q); a reader
probes level after level until one is missing.  The filter is made of blocks, each filled by one task
from the pairs that hash to it and as large as its keys need, so it grows with the training texts and
even a pair seen once is in it.  Texts are scored in passes: each broadcasts a run of blocks of
bounded size and adds up the tokens whose pairs belong to them.

A pair's probability is its count over that of its first word, mixed with the second word's own
add-one probability.  How much pairs tell differs from text to text, so a text's probability is the
mean over several mixing weights; it never falls far below that of its words alone.  The most frequent
words have exact counts, which every task gets.  The counts of the others are in the filter too, each in
the block of the pairs that end with the word.  Counts from the filter are taken at the lower edge of their
level, and a first word that is not frequent counts as if it were almost so; so probabilities add up to one
at most, but for the filter's rare false hits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.tables import saved
from textmill.llm.wordbatch import Words, batch_mapper, hash_strings, mix, split_by_bytes, split_words, text_column

# The most bytes of the filter that one pass broadcasts.
PASS_BYTES = 64 << 20
# The least number of blocks, and the training tokens for each in larger corpora.
BLOCKS, BLOCK_TOKENS = 4096, 1 << 15
# Blocks that one task fills together, and n-grams that a task sums before it passes them on.
PART_BLOCKS, HELD_GRAMS = 32, 1 << 21
BITS_PER_KEY, PROBES = 12, 6
KEYS = ("row", "doc_id", "training")
MAX_LEVEL = 40
# The most words whose exact counts are broadcast (16 bytes each).
COMMON_WORDS = 1 << 21
# Weights of the pair model against the word model, all equally likely for a text beforehand.
MIXTURES = (0.0, 0.02, 0.1, 0.5, 0.9)
# The end of a text, also what its first word follows; no word hashes to a chosen number.
END = np.uint64(0x5DEECE66D1234567)
# The bits of a hash below those that choose its block.
_BELOW_BLOCK = np.uint64((1 << 40) - 1)
# Hashes of 56 bits tell n-grams apart and take less room on their way.
_KEPT = np.uint64(2**64 - 256)


def _sequence(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and where each text's begin."""
    hashes = hash_strings(words.distinct)[words.codes]
    start = words.start + np.arange(len(words.start))
    tokens = np.full(start[-1], END)
    tokens[np.arange(len(hashes)) + words.text_of()] = hashes
    return tokens, start


def _joined(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The bits of ``high`` that choose a block, with the rest of ``low``."""
    return (high & ~_BELOW_BLOCK) | (low & _BELOW_BLOCK & _KEPT)


def _pairs(tokens: np.ndarray, start: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; a text's first follows an end.

    Pairs that end with the same ``rare`` word share a block, which also has that word's own count.
    """
    before = np.concatenate((tokens[:1], tokens[:-1]))
    before[start[:-1]] = END
    pairs = mix(tokens ^ mix(before, 11), 12)
    return np.where(rare, _joined(mix(tokens, 13), pairs), pairs & _KEPT)


def _word_grams(words: np.ndarray) -> np.ndarray:
    return _joined(mix(words, 13), mix(words, 14))


def _tokenised(docs: DataFrame) -> DataFrame:
    """doc_id, training, tokens (word hashes and an end) and row, a number of its own for every row."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, start = _sequence(split_words(text_column(batch), lower=True))
        lists = pa.ListArray.from_arrays(pa.array(start, pa.int32()), pa.array(tokens.view(np.int64)))
        return pa.record_batch({"doc_id": batch.column("doc_id"), "training": batch.column("training"), "tokens": lists})

    table = docs.mapInArrow(batch_mapper("text", work), "doc_id long, training boolean, tokens array<long>")
    return saved(table.withColumn("row", F.monotonically_increasing_id()), "tokens")


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all rows, and where each row's begin."""
    lists = batch.column("tokens")
    start = np.asarray(lists.offsets, dtype=np.int64)
    return lists.flatten().to_numpy().view(np.uint64), start - start[0]


def _word_counts(texts: DataFrame) -> DataFrame:
    """gram and n: the words of each slice of the training texts."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        gram, n = np.unique(_tokens(batch)[0], return_counts=True)
        return pa.record_batch({"gram": gram.view(np.int64), "n": n.astype(np.int64)})

    return texts.where("training").select("tokens").mapInArrow(batch_mapper("tokens", work), "gram long, n long")


def level(n: np.ndarray) -> np.ndarray:
    """One more than the whole number of doublings in ``n``."""
    return np.minimum(np.frexp(n)[1], MAX_LEVEL)


def block_of(grams: np.ndarray, blocks: int) -> np.ndarray:
    return (grams >> np.uint64(40)).astype(np.int64) % blocks


def _key(grams: np.ndarray, at_level: int) -> np.ndarray:
    return mix(grams ^ np.uint64(0x1000003 * at_level), 20)


def _bit(keys: np.ndarray, probe: int, size: np.ndarray) -> np.ndarray:
    """The place of a key's bit in a block of ``size`` bytes."""
    step = (keys & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    return (((keys >> np.uint64(32)) + np.uint64(probe) * step) % (8 * size).astype(np.uint64)).astype(np.int64)


@dataclass
class CountFilter:
    """The bytes of some blocks, one after another, and where each begins."""

    content: np.ndarray
    start: np.ndarray

    def counts(self, grams: np.ndarray, block: np.ndarray) -> np.ndarray:
        """The least count that each n-gram's level stands for."""
        found = np.zeros(len(grams), np.int64)
        size = np.diff(self.start)[block]
        at = np.flatnonzero(size)
        for step in range(1, MAX_LEVEL + 1):
            keys = _key(grams[at], step)
            for probe in range(PROBES):
                bit = _bit(keys, probe, size[at])
                hit = (self.content[self.start[block[at]] + (bit >> 3)] >> (bit & 7).astype(np.uint8)) & 1 == 1
                at, keys = at[hit], keys[hit]
            if not len(at):
                break
            found[at] = step
        return np.where(found > 0, 2.0 ** (found - 1), 0)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in order, and the sums of their counts."""
    grams, n = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(grams)
    grams, n = grams[order], n[order]
    first = np.flatnonzero(np.concatenate((grams[:1] == grams[:1], grams[1:] != grams[:-1])))
    return grams[first], np.add.reduceat(n, first) if len(first) else n


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on, which compress well for values in order."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(raw: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(kind).ravel()


def gram_counts(texts: DataFrame, make: Callable[[np.ndarray, np.ndarray], np.ndarray], blocks: int) -> DataFrame:
    """part, grams and counts: the n-grams of the training texts, summed within a task and packed by runs of blocks.

    ``make`` turns tokens and texts' begins into n-grams.
    """

    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        grams, n = _summed(held)
        part = block_of(grams, blocks) // PART_BLOCKS
        order = np.argsort(part, kind="stable")
        own, first = np.unique(part[order], return_index=True)
        cuts = [order[a:b] for a, b in zip(first, [*first[1:], len(order)])]
        return pa.record_batch({"part": own, "grams": [_planes(grams[c]) for c in cuts], "counts": [_planes(n[c].astype(np.uint32)) for c in cuts]})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for slice_ in split_by_bytes(batch, "tokens"):
                held.append(np.unique(make(*_tokens(slice_)), return_counts=True))
                size += len(held[-1][0])
                if size > HELD_GRAMS:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    return texts.where("training").select("tokens").mapInArrow(work, "part long, grams binary, counts binary")


def filter_blocks(counts: DataFrame, blocks: int) -> DataFrame:
    """block, size and content (bytes) of the filter of packed counts, for blocks with keys."""

    def work(table: pa.Table) -> pa.Table:
        grams, n = _summed([(_from_planes(g.as_py(), np.uint64), _from_planes(c.as_py(), np.uint32).astype(np.int64))
                            for g, c in zip(table["grams"], table["counts"])])
        q = level(n)
        own, at = np.unique(block_of(grams, blocks), return_inverse=True)
        size = np.ceil(np.bincount(at, q) * BITS_PER_KEY / 8).astype(np.int64)
        start = np.concatenate(([0], np.cumsum(size)))
        bits = np.zeros(8 * start[-1], bool)
        for step in range(1, int(q.max(initial=0)) + 1):
            high = q >= step
            grams, q, at = grams[high], q[high], at[high]
            keys = _key(grams, step)
            for probe in range(PROBES):
                bits[8 * start[at] + _bit(keys, probe, size[at])] = True
        content = np.packbits(bits, bitorder="little")
        return pa.table({"block": own, "size": size, "content": [content[a:b].tobytes() for a, b in zip(start[:-1], start[1:])]})

    return saved(counts.groupBy("part").applyInArrow(work, "block long, size long, content binary"), "count-filter")


def passes(start: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Runs of blocks of at most ``limit`` bytes, or of one block; ``start`` has where each block begins."""
    cuts = [0]
    while cuts[-1] < len(start) - 1:
        fits = int(np.searchsorted(start, start[cuts[-1]] + limit, side="right")) - 1
        cuts.append(max(fits, cuts[-1] + 1))
    return list(zip(cuts[:-1], cuts[1:]))


def _loaded(stored: DataFrame, start: np.ndarray, first: int, end: int) -> CountFilter:
    """The blocks from ``first`` to before ``end``."""
    result = CountFilter(np.zeros(start[end] - start[first], np.uint8), start[first : end + 1] - start[first])
    table = stored.where((F.col("block") >= first) & (F.col("block") < end)).select("block", "content").toArrow()
    for b, content in zip(table["block"].to_pylist(), table["content"]):
        result.content[result.start[b - first] : result.start[b - first + 1]] = np.frombuffer(content.as_buffer(), np.uint8)
    return result


def _common(vocabulary: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The most frequent words (hashes in order, counts), at most ``most``, and their least count.

    Words are taken by whole steps of an eighth of a doubling in frequency, so the bound follows from
    the sizes of the steps.
    """
    step = F.floor(8 * F.log2("n")).alias("step")
    sizes = sorted(((r["step"], r["count"], r["least"]) for r in vocabulary.groupBy(step).agg(
        F.count("*").alias("count"), F.min("n").alias("least")).collect()), reverse=True)
    total, least = 0, 2**62
    for _, count, smallest in sizes:
        total += count
        if total > most:
            break
        least = smallest
    table = vocabulary.where(F.col("n") >= least).select("gram", "n").toArrow()
    grams, n = table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(grams)
    return grams[order], n[order], least


def _looked_up(grams: np.ndarray, known: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The count of each gram, 0 for those not in ``known`` (in order)."""
    if not len(known):
        return np.zeros(len(grams), np.int64)
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return np.where(known[at] == grams, n[at], 0)


def _rare_sums(texts: DataFrame, rare: DataFrame, common: Broadcast) -> DataFrame:
    """What the words of ``rare`` (gram, n) add to each text's n_known and base_score."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, start = _tokens(batch)
        other = np.flatnonzero(_looked_up(tokens, *common.value) == 0)
        text = pa.array(np.repeat(np.arange(batch.num_rows), np.diff(start))[other])
        return pa.record_batch({c: batch.column(c).take(text) for c in KEYS} | {"gram": tokens[other].view(np.int64)})

    found = texts.select(*KEYS, "tokens").mapInArrow(batch_mapper("tokens", work), "row long, doc_id long, training boolean, gram long")
    return found.join(rare, "gram").groupBy(*KEYS).agg(F.count("*").alias("n_known"), F.sum(F.log10(F.col("n") + 1)).alias("base_score"))


def _pass(
    texts: DataFrame, common: Broadcast, least: int, part: Broadcast, first: int, end: int, blocks: int, floor: int
) -> DataFrame:
    """Sums over those tokens of each text whose pairs belong to the blocks from ``first`` to before ``end``.

    A word that is not common occurs fewer than ``least`` times; n_known and base_score count it as unknown.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, start = _tokens(batch)
        kinds, back = np.unique(tokens, return_inverse=True)
        n = _looked_up(kinds, *common.value)
        count = n[back]
        most = np.where(count > 0, count, least - 1)
        before = np.concatenate((most[:1], most[:-1]))
        before[start[:-1]] = most[-1]  # the last token is an end
        pairs = _pairs(tokens, start, count == 0)
        block = block_of(pairs, blocks)
        own = np.flatnonzero((block >= first) & (block < end))
        stored = CountFilter(*part.value)

        def counted(grams: np.ndarray) -> np.ndarray:
            distinct, place = np.unique(grams, return_inverse=True)
            return stored.counts(distinct, block_of(distinct, blocks) - first)[place]

        pair = counted(pairs[own])
        rare = own[count[own] == 0] if least > 1 else own[:0]
        count = count.astype(float)
        count[rare] = np.minimum(counted(_word_grams(tokens[rare])), least - 1)
        after = np.minimum(pair, before[own]) / np.maximum(before[own], 1)
        alone = (count[own] + 1) / floor
        text = np.repeat(np.arange(batch.num_rows), np.diff(start))[own]
        total = lambda x: np.bincount(text, x, batch.num_rows)
        return pa.record_batch({
            "row": batch.column("row"), "doc_id": batch.column("doc_id"), "training": batch.column("training"),
            "n_tokens": np.bincount(text, minlength=batch.num_rows), "n_known": total(n[back[own]] > 0).astype(np.int64),
            "base_score": total(np.log10((n + 1) / floor)[back[own]]),
            **{f"mixture_{i}": total(np.log10(share * after + (1 - share) * alone)) for i, share in enumerate(MIXTURES)},
        })

    schema = "row long, doc_id long, training boolean, n_tokens long, n_known long, base_score double"
    schema += "".join(f", mixture_{i} double" for i in range(len(MIXTURES)))
    return saved(texts.mapInArrow(batch_mapper("tokens", work), schema), "scores")


def text_scores(docs: DataFrame, training: Column, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, ...) by a model of those for which ``training`` holds.

    Returns doc_id, training, n_tokens (words and one end), n_known (tokens that training has),
    train_tokens, base_score (log10 probability under add-one word frequencies, exact) and score
    (log10 probability under the pair model).  A-Z are lower-cased.  Null, empty and blank texts are
    an end alone.  Repeated rows count and are scored one by one; a null ``training`` is false.  Without
    training texts every word is equally unlikely.  Other columns are ignored.  ``pass_bytes`` bounds what
    of the pair counts is broadcast at a time, and does not change the scores.
    """
    context = docs.sparkSession.sparkContext
    texts = _tokenised(docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training")))
    vocabulary = saved(_word_counts(texts).groupBy("gram").agg(F.sum("n").alias("n")), "vocabulary")
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    grams, counts, least = _common(vocabulary, COMMON_WORDS)
    common = context.broadcast((grams, counts))
    if len(grams) == distinct:
        least = 1

    def model_grams(tokens: np.ndarray, start: np.ndarray) -> np.ndarray:
        kinds, back = np.unique(tokens, return_inverse=True)
        rare = (_looked_up(kinds, *common.value) == 0)[back]
        return np.concatenate((_pairs(tokens, start, rare), _word_grams(tokens[rare])))

    blocks = max(BLOCKS, -(-tokens // BLOCK_TOKENS))
    stored = filter_blocks(gram_counts(texts, model_grams, blocks), blocks)
    sizes = stored.select("block", "size").toArrow()
    size = np.zeros(blocks, np.int64)
    size[sizes["block"].to_numpy()] = sizes["size"].to_numpy()
    start = np.concatenate(([0], np.cumsum(size)))
    scored = None
    for first, end in passes(start, pass_bytes):
        loaded = _loaded(stored, start, first, end)
        part = context.broadcast((loaded.content, loaded.start))
        sums = _pass(texts, common, least, part, first, end, blocks, tokens + distinct + 1)
        part.destroy()
        scored = sums if scored is None else scored.union(sums)

    if least > 1:
        scored = scored.unionByName(_rare_sums(texts, vocabulary.where(F.col("n") < least), common), allowMissingColumns=True)
    scored = scored.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in scored.columns if c not in KEYS))
    each = [F.col(f"mixture_{i}") for i in range(len(MIXTURES))]
    best = F.greatest(*each)
    mean = sum((F.pow(F.lit(10.0), x - best) for x in each), F.lit(0.0)) / len(each)
    return scored.select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score",
        (best + F.log10(mean)).alias("score"))
