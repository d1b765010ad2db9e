"""Marginals and slopes of the line model against sums over all labelings of short texts."""

from __future__ import annotations

import itertools

import numpy as np

from textmill.llm.line_quality import Lines, gradient, marginals

START = np.array([0, 4, 4, 5, 11])  # the second text has no line


def labelings(evidence: np.ndarray, tie: float):
    """Every labeling of one text's lines with its log weight."""
    for labels in itertools.product((0, 1), repeat=len(evidence)):
        labels = np.array(labels)
        yield labels, labels @ evidence + tie * (labels[1:] == labels[:-1]).sum()


def test_marginals_equal_sums_over_all_labelings():
    evidence = np.random.default_rng(1).normal(size=START[-1]) * 2
    for tie in (-1.0, 0.0, 2.5):
        good, agree = marginals(evidence, START, tie)
        for a, b in zip(START[:-1], START[1:]):
            labels, weight = zip(*labelings(evidence[a:b], tie))
            labels, weight = np.array(labels), np.exp(weight) / np.exp(weight).sum()
            assert np.allclose(good[a:b], weight @ labels)
            assert np.allclose(agree[a : b - 1] if b > a else [], weight @ (labels[:, 1:] == labels[:, :-1]) if b > a else [])


def test_gradient_equals_the_change_of_the_likelihood():
    rng = np.random.default_rng(2)
    lines = Lines(rng.normal(size=(START[-1], 3)), np.ones(START[-1]), START)
    owner = np.repeat(np.arange(4), np.diff(START))
    label, each = np.array([1.0, 0, 0, 1])[owner], np.array([0.3, 1, 0.5, 0.2])[owner]

    def likelihood(weights: np.ndarray) -> float:
        evidence, total = lines.measures @ weights[:-1], 0.0
        for a, b in zip(START[:-1], START[1:]):
            if b > a:
                everything = np.logaddexp.reduce([w for _, w in labelings(evidence[a:b], weights[-1])])
                total += each[a] * (label[a:b] @ evidence[a:b] + weights[-1] * (b - a - 1) - everything)
        return total

    weights = rng.normal(size=4)
    slope = [(likelihood(weights + d) - likelihood(weights - d)) / 2e-5 for d in np.eye(4) * 1e-5]
    assert np.allclose(gradient(lines, label, each, weights), slope, atol=1e-6)
