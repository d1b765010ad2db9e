"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its evidence comes from its own measures (symbols, capitals,
digits, punctuation, length, words and lines repeated from earlier in the text) and
those of the lines before and after it; a transition weight ties neighbouring
lines together.  A document's quality is the mean of its lines' forward-backward
marginals, weighted by line length.  Training takes a document's label for each of its lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.supervision import best_cut, labelled_sample, score_column, shifted, sigmoid
from textmill.llm.wordbatch import buffer_of, from_bytes, hash_strings, is_space, split_by_bytes, split_words, text_column, window_hashes

STEPS, RATE, PENALTY = 150, 0.1, 1e-3
# Steps in which a share counts: above each of these a further weight applies.
LEVELS = (0.02, 0.1, 0.3, 0.6)
# Characters that mark broken markup or tables, and sentence punctuation.
SYMBOLS, MARKS = b"#*$%&|<>", b"!?.,;:"


@dataclass
class Lines:
    """Measures of the non-blank lines of several texts, the lines' lengths, and where each text begins."""

    measures: np.ndarray
    length: np.ndarray
    start: np.ndarray


def _repeats(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """True where the same value occurred earlier in the same text."""
    order = np.lexsort((np.arange(len(values)), values, text))
    again = np.zeros(len(values), bool)
    again[order[1:]] = (values[order[1:]] == values[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    return again


def lines_of(batch: pa.RecordBatch) -> Lines:
    raw, offsets = buffer_of(text_column(batch))
    texts = batch.num_rows
    # A line begins at a text's start and after each line feed; blank lines carry no label.
    edge = np.union1d(np.flatnonzero(raw == 10) + 1, offsets)
    begin, end = edge[:-1], edge[1:]
    text = np.searchsorted(offsets, begin, side="right") - 1
    ink = np.concatenate(([0], np.cumsum(~is_space(raw))))
    chars = ink[end] - ink[begin]
    lines = split_words(from_bytes(raw, edge)) if len(begin) else None
    full = chars > 0
    start = np.searchsorted(text[full], np.arange(texts + 1))
    if not full.any():
        return Lines(np.zeros((0, 0)), np.zeros(0), start)
    share = []
    for members in (np.frombuffer(SYMBOLS, np.uint8), np.frombuffer(MARKS, np.uint8),
                    np.arange(65, 91, dtype=np.uint8), np.arange(48, 58, dtype=np.uint8)):
        table = np.zeros(256, np.int64)
        table[members] = 1
        total = np.concatenate(([0], np.cumsum(table[raw])))
        share.append((total[end] - total[begin]) / np.maximum(chars, 1))
    # Three-word windows, by the line that holds their first word.
    owner = lines.text_of()
    joined = type(lines)(lines.codes, np.searchsorted(text[owner], np.arange(texts + 1)), lines.distinct)
    window, of_text = window_hashes(joined, 3)
    n = np.diff(joined.start)
    place = np.arange(len(owner)) - np.repeat(joined.start[:-1], n)
    holds = owner[(np.repeat(n, n) - place >= 3) | (place == 0)]
    words = np.maximum(lines.counts, 1)
    share.append(np.bincount(holds, _repeats(window, of_text), len(begin)) / words)
    repeated = np.zeros(len(begin))
    repeated[full] = _repeats(hash_strings(from_bytes(raw, edge).filter(pa.array(full))), text[full])
    share.append(repeated)
    share = np.stack(share, axis=1)
    measures = np.concatenate(
        [share] + [share > level for level in LEVELS]
        + [np.log1p(chars)[:, None] / 5, (words < 3)[:, None], (words < 10)[:, None], (chars / words > 12)[:, None]], axis=1)[full]
    before, after = np.zeros_like(measures), np.zeros_like(measures)
    same = text[full][1:] == text[full][:-1]
    before[1:][same], after[:-1][same] = measures[:-1][same], measures[1:][same]
    return Lines(np.concatenate([np.ones((len(measures), 1)), measures, before, after], axis=1), chars[full].astype(float), start)


def marginals(evidence: np.ndarray, start: np.ndarray, tie: float) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and that of having the same label as the next line.

    The latter has a value for each line but the last; where a text ends it means nothing.

    ``evidence`` is a line's log odds by itself and ``tie`` the log weight of two neighbours being
    equal.  All texts move forward and back together, one line a step, in log odds.
    """
    size = np.diff(start)
    order = np.argsort(-size, kind="stable")
    longest = size[order]
    first = start[:-1][order]
    forward, backward = np.zeros(len(evidence)), np.zeros(len(evidence))

    def passed(x: np.ndarray) -> np.ndarray:
        return np.logaddexp(x + tie, 0) - np.logaddexp(x, tie)

    active = np.searchsorted(-longest, -np.arange(1, (longest[0] if len(longest) else 0) + 1), side="right")
    for step in range(1, len(active)):
        at = first[: active[step]] + step
        forward[at] = passed(forward[at - 1] + evidence[at - 1])
    last = first + longest - 1
    for step in range(1, len(active)):
        at = last[: active[step]] - step
        backward[at] = passed(backward[at + 1] + evidence[at + 1])
    left, right = (forward + evidence)[:-1], (backward + evidence)[1:]
    agree = sigmoid(tie + np.logaddexp(left + right, 0) - np.logaddexp(left, right))
    return sigmoid(forward + evidence + backward), agree


@dataclass
class Model:
    weights: np.ndarray
    tie: float
    cut: float

    def logits(self, lines: Lines) -> np.ndarray:
        """Log odds of each text's length-weighted marginal; the least for a text without lines."""
        quality = np.zeros(len(lines.start) - 1)
        if len(lines.length):
            evidence = lines.measures @ self.weights if len(self.weights) else np.zeros(len(lines.length))
            good, _ = marginals(evidence, lines.start, self.tie)
            owner = np.repeat(np.arange(len(quality)), np.diff(lines.start))
            total = np.bincount(owner, lines.length, len(quality))
            quality = np.bincount(owner, lines.length * good, len(quality)) / np.maximum(total, 1)
        quality = np.clip(quality, 1e-6, 1 - 1e-6)
        return np.log(quality / (1 - quality))

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        return shifted(self.logits(lines_of(batch)), self.cut)


def gradient(lines: Lines, label: np.ndarray, each: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The slope of the lines' log likelihood in every weight, the last of which ties neighbours.

    It is the observed minus the expected total, the latter from the marginals.  ``label`` and
    ``each``, the weight in the likelihood, are the same for all lines of a text.
    """
    good, agree = marginals(lines.measures @ weights[:-1], lines.start, weights[-1])
    inner = np.ones(len(good), bool)
    inner[lines.start[:-1][np.diff(lines.start) > 0]] = False
    return np.append(lines.measures.T @ (each * (label - good)), (each[1:] * inner[1:] * (1 - agree)).sum())


def train(batch: pa.RecordBatch, y: np.ndarray, weight: np.ndarray) -> Model:
    """Maximise the likelihood of the line labels given the lines, by gradient ascent with Adam.

    Each document counts as much as any other, whatever its number of lines.
    """
    parts = [lines_of(part) for part in split_by_bytes(batch, "text")]
    if not any(len(part.length) for part in parts):
        return Model(np.zeros(0), 0.0, 0.0)
    lines = Lines(np.concatenate([p.measures for p in parts if len(p.length)]), np.concatenate([p.length for p in parts]),
                  np.cumsum(np.concatenate([np.zeros(1, np.int64), *(np.diff(p.start) for p in parts)])))
    if y.min() == y.max():
        return Model(np.zeros(lines.measures.shape[1]), 0.0, -5.0 if len(y) and y[0] == 1 else 0.0)
    owner = np.repeat(np.arange(len(y)), np.diff(lines.start))
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    each = (balance / np.maximum(np.diff(lines.start), 1))[owner]
    each /= each.sum()
    weights = np.zeros(lines.measures.shape[1] + 1)
    m, v = np.zeros(len(weights)), np.zeros(len(weights))
    for step in range(1, STEPS + 1):
        grad = gradient(lines, y[owner], each, weights) - PENALTY * weights
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        weights += RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    model = Model(weights[:-1], float(weights[-1]), 0.0)
    model.cut = best_cut(model.logits(lines), y, weight)
    return model


def quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> Column:
    """A column for ``docs``: the quality of ``text`` from 0 to 1, good from 0.3 on.

    The model is trained at once on at most ``per_class`` documents of each class of
    ``labels`` (doc_id, quality); every row scored gets its whole text scored.  Null, empty and
    blank texts have no line and get the lowest score.  Without labels of both classes the lines
    carry no evidence and all texts with lines get one score.
    """
    model = train(*labelled_sample(docs, labels, "quality", per_class))
    return score_column(F.col("text"), model.score)
