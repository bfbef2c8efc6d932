"""Linear-chain conditional random fields with two tags, over many sequences at once.

``emissions`` are the log odds of the second tag from each step's own features,
``bounds`` say where each sequence begins, ``transitions[a, b]`` is the log
potential of tag a followed by tag b.
"""

from __future__ import annotations

import numpy as np


def forward_backward(
    emissions: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every step's own odds of the second tag, and its forward and backward odds.

    With two tags, the ratio of the two forward values is all that a step hands
    on, and likewise backward. Texts advance together, one step at a time.
    """
    odds = np.exp(np.clip(emissions, -30, 30))
    t = np.exp(transitions)
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    forward, backward = np.empty_like(odds), np.ones_like(odds)
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    state = np.zeros(0)
    for step, n in enumerate(active.tolist()):
        at = starts[:n] + step
        state = odds[at] if step == 0 else odds[at] * (t[0, 1] + state[:n] * t[1, 1]) / (t[0, 0] + state[:n] * t[1, 0])
        forward[at] = state
    ends = starts + lengths - 1
    state = np.ones(int(active[0]) if len(active) else 0)
    for step, n in enumerate(active[1:].tolist(), start=1):
        at = ends[:n] - step
        ahead = odds[at + 1] * state[:n]
        state = (t[1, 0] + t[1, 1] * ahead) / (t[0, 0] + t[0, 1] * ahead)
        backward[at] = state
    return odds, forward, backward


def marginals(emissions: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probability of the second tag for every step, given its whole text."""
    _, forward, backward = forward_backward(emissions, bounds, transitions)
    return tag_probabilities(forward, backward)


def tag_probabilities(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Marginal probability of the second tag from forward and backward odds."""
    both = forward * backward
    return both / (1 + both)


def transition_slope(
    labels: np.ndarray, odds: np.ndarray, forward: np.ndarray, backward: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Slope of the mean log-likelihood by the potential of each pair of neighbouring tags."""
    inner = np.ones(len(labels), dtype=bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    second = np.flatnonzero(inner)
    one = np.ones(len(second))
    before, after = (one, forward[second - 1]), (one, (odds * backward)[second])
    joint = np.array([[before[a] * np.exp(transitions[a, b]) * after[b] for b in (0, 1)] for a in (0, 1)])
    expected = (joint / joint.sum(axis=(0, 1))).sum(axis=2)
    seen = np.array([[(labels[second - 1] == a) @ (labels[second] == b).astype(float) for b in (0, 1)] for a in (0, 1)])
    return (seen - expected) / len(labels)


def best_tags(emissions: list[float], transitions: np.ndarray) -> list[int]:
    """The most probable tag sequence of one text (Viterbi)."""
    (t00, t01), (t10, t11) = transitions.tolist()
    zero, one, back = 0.0, 0.0, []
    for k, e in enumerate(emissions):
        if k:
            from0, from1 = zero + t01 > one + t11, zero + t00 >= one + t10
            back.append((0 if from1 else 1, 0 if from0 else 1))
            zero, one = max(zero + t00, one + t10), max(zero + t01, one + t11)
        one += e
    if not emissions:
        return []
    tags = [int(one > zero)]
    for step in reversed(back):
        tags.append(step[tags[-1]])
    return tags[::-1]
