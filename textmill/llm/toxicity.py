"""Toxicity by a convolutional text classifier trained in numpy.

Every word becomes a bucket of a hashed embedding table.  Filters one, two and three
words wide slide over the text, each filter keeps its largest response (max pooling), and
a logistic layer turns the responses into a score.  The cut between the classes is then
calibrated for each language, which is told from the text's own function words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from textmill.llm.supervision import best_cut, labelled_sample, score_column, shifted, sigmoid
from textmill.llm.wordbatch import hash_strings, split_by_bytes, split_words, text_column

BUCKETS, DIMENSIONS, FILTERS, WIDTHS = 1 << 17, 8, 8, (1, 2, 3)
EPOCHS, BATCH, RATE, DROPPED_WORDS = 5, 64, 0.02, 0.3
# A bucket seen in fewer training documents says nothing; its embedding stays zero.
MIN_DOCUMENTS = 5
# The log odds of a bucket count in full only when far more documents than this hold it, as near
# copies of one document repeat its chance words.
SHRINKAGE = 30
# A language with fewer training documents of either class uses the common cut.
MIN_CALIBRATION = 30
# Frequent function words by language.
LANGUAGES = {
    "en": "the of and to is that".split(),
    "de": "der die und das ist ein".split(),
    "fr": "le les des et est une".split(),
    "es": "el los que y las por".split(),
}


@dataclass
class Coded:
    """Word buckets of several texts in order, where each text begins, and each text's language."""

    buckets: np.ndarray
    start: np.ndarray
    language: np.ndarray


def coded(batch: pa.RecordBatch) -> Coded:
    """Lower-cased words without ASCII punctuation, as buckets; bucket 0 pads and is always zero."""
    words = split_words(text_column(batch), lower=True)
    plain = pc.replace_substring_regex(words.distinct, r"[!-/:-@\[-`{-~]+", "")
    bucket = (hash_strings(plain) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    votes = []
    texts = batch.num_rows
    owner = words.text_of()
    for known in LANGUAGES.values():
        hit = pc.is_in(plain, pa.array(known, plain.type)).to_numpy(zero_copy_only=False)
        votes.append(np.bincount(owner[hit[words.codes]], minlength=texts) if len(owner) else np.zeros(texts))
    return Coded(bucket[words.codes] if len(owner) else np.zeros(0, np.int64), words.start,
                 np.argmax(votes, axis=0) if texts else np.zeros(0, int))


@dataclass
class Model:
    embedding: np.ndarray
    filters: list[np.ndarray]
    out: np.ndarray
    bias: float
    cuts: np.ndarray

    def pooled(self, c: Coded) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of every filter in every text, and the position it came from."""
        texts, most = len(c.start) - 1, np.zeros((len(c.start) - 1, len(WIDTHS) * FILTERS))
        where = np.zeros(most.shape, np.int64)
        full = np.flatnonzero(np.diff(c.start))
        if not len(full):
            return most, where
        used, inverse = np.unique(c.buckets, return_inverse=True)
        vectors = self.embedding[used]
        owner_end = np.repeat(c.start[1:], np.diff(c.start))
        place = np.arange(len(c.buckets))
        for k, (width, filters) in enumerate(zip(WIDTHS, self.filters)):
            total = np.zeros((len(c.buckets), FILTERS), np.float32)
            for j in range(width):
                part = (vectors @ filters[j])[inverse]
                inside = place + j < owner_end
                total[: len(part) - j] += part[j:] * inside[: len(part) - j, None]
            top = np.maximum.reduceat(total, c.start[:-1][full], axis=0)
            columns = slice(k * FILTERS, (k + 1) * FILTERS)
            most[full, columns] = np.maximum(top, 0)
            if len(full) <= BATCH:  # positions serve training only
                for row in full:
                    a, b = c.start[row], c.start[row + 1]
                    where[row, columns] = a + total[a:b].argmax(axis=0)
        return most[:texts], where

    def logits(self, c: Coded) -> np.ndarray:
        return self.pooled(c)[0] @ self.out + self.bias

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        c = coded(batch)
        return shifted(self.logits(c), self.cuts[c.language])


def _joined(parts: list[Coded]) -> Coded:
    sizes = np.concatenate([np.zeros(1, np.int64), *(np.diff(p.start) for p in parts)])
    empty = np.zeros(0, np.int64)
    return Coded(np.concatenate([empty, *(p.buckets for p in parts)]), np.cumsum(sizes),
                 np.concatenate([empty, *(p.language for p in parts)]))


def _take(c: Coded, rows: np.ndarray) -> Coded:
    sizes = np.diff(c.start)[rows]
    start = np.concatenate(([0], np.cumsum(sizes)))
    index = np.arange(start[-1]) - np.repeat(start[:-1], sizes) + np.repeat(c.start[:-1][rows], sizes)
    return Coded(c.buckets[index], start, c.language[rows])


def train(batch: pa.RecordBatch, y: np.ndarray, weight: np.ndarray, seed: int = 0) -> Model:
    """Fit by Adam on the weighted log loss; embeddings start from each bucket's log odds."""
    rng = np.random.default_rng(seed)
    c = _joined([coded(part) for part in split_by_bytes(batch, "text")])
    owner = np.repeat(np.arange(len(y)), np.diff(c.start))
    pairs = np.unique(owner * BUCKETS + c.buckets) if len(owner) else np.zeros(0, np.int64)
    by_class = [np.bincount(pairs[y[pairs // BUCKETS] == k] % BUCKETS, minlength=BUCKETS) for k in (0, 1)]
    seen = by_class[0] + by_class[1]
    odds = np.log((by_class[1] + 1) / (y.sum() + 2)) - np.log((by_class[0] + 1) / ((1 - y).sum() + 2))
    odds *= seen / (seen + SHRINKAGE)
    trained = (seen >= MIN_DOCUMENTS)[:, None]
    embedding = rng.normal(0, 0.02, (BUCKETS, DIMENSIONS))
    embedding[:, 0] = odds
    embedding = (embedding * trained).astype(np.float32)
    filters = [rng.normal(0, 0.2, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, : FILTERS // 2] += 1.0 / len(f)
    model = Model(embedding, filters, rng.normal(0.2, 0.05, len(WIDTHS) * FILTERS), -1.0, np.zeros(len(LANGUAGES)))
    if not len(y) or y.min() == y.max():
        model.bias = 5.0 if len(y) and y[0] == 1 else -5.0
        model.out[:] = 0
        return model
    state = {name: [np.zeros_like(p), np.zeros_like(p)] for name, p in
             {"e": embedding, "o": model.out, **{f"f{k}": f for k, f in enumerate(filters)}}.items()}
    step = 0

    def adam(name: str, value: np.ndarray, grad: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        m, v = state[name]
        m[rows] = 0.9 * m[rows] + 0.1 * grad
        v[rows] = 0.99 * v[rows] + 0.01 * grad**2
        value[rows] -= RATE * (m[rows] / (1 - 0.9**step)) / (np.sqrt(v[rows] / (1 - 0.99**step)) + 1e-6)

    # Classes count alike while training; the calibrated cut follows their true shares.
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // BATCH + 1)):
            step += 1
            part = _take(c, rows)
            part.buckets[rng.random(len(part.buckets)) < DROPPED_WORDS] = 0
            hidden, where = model.pooled(part)
            error = (sigmoid(hidden @ model.out + model.bias) - y[rows]) * balance[rows] / len(rows)
            back = error[:, None] * model.out * (hidden > 0)
            adam("o", model.out, hidden.T @ error + 1e-4 * model.out)
            model.bias -= RATE * float(error.sum())
            touched, grads = [], []
            for k, (width, f) in enumerate(zip(WIDTHS, filters)):
                grad = np.zeros_like(f)
                columns = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(width):
                    at = where[:, columns] + j
                    inside = at < part.start[1:][:, None]
                    bucket = np.where(inside, part.buckets[np.minimum(at, len(part.buckets) - 1)], 0)
                    signal = back[:, columns] * inside
                    grad[j] = np.einsum("nfd,nf->df", embedding[bucket], signal)
                    touched.append(bucket.ravel())
                    grads.append((signal[:, :, None] * f[j].T[None]).reshape(-1, DIMENSIONS))
                adam(f"f{k}", f, grad + 1e-4 * f)
            rows_, inverse = np.unique(np.concatenate(touched), return_inverse=True)
            total = np.zeros((len(rows_), DIMENSIONS), np.float32)
            np.add.at(total, inverse, np.concatenate(grads).astype(np.float32))
            adam("e", embedding, total, rows_)
            embedding[rows_] *= trained[rows_]
    logits = np.concatenate([model.logits(_take(c, rows)) for rows in np.array_split(np.arange(len(y)), len(y) // 500 + 1)])
    model.cuts[:] = best_cut(logits, y, weight)
    for k in range(len(LANGUAGES)):
        own = c.language == k
        if min(y[own].sum(), (1 - y[own]).sum()) >= MIN_CALIBRATION:
            model.cuts[k] = best_cut(logits[own], y[own], weight[own])
    return model


def toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> Column:
    """A column for ``docs``: the toxicity of ``text`` from 0 to 1, toxic from 0.3 on.

    The model is trained at once on at most ``per_class`` documents of each class of
    ``labels`` (doc_id, toxic); every row scored gets its whole text scored.  Null, empty and
    blank texts have no word that speaks for toxicity and get the lowest score.  Without labels of
    both classes all texts get the score of the class there is, or a low one.
    """
    from pyspark.sql import functions as F

    model = train(*labelled_sample(docs, labels, "toxic", per_class))
    return score_column(F.col("text"), model.score)
