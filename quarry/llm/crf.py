"""A linear-chain conditional random field over string features, for many short or long sequences at once.

Sequences lie one after the other in flat arrays.  Every recursion advances all
of them by one token per numpy step, longest first, so none is padded.  State 0
stands for an ordinary token; each sequence starts after an ordinary token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class Steps:
    """The places of the first, second, ... tokens of all sequences."""

    def __init__(self, lengths: np.ndarray):
        lengths = np.asarray(lengths, dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        self.starts = (np.cumsum(lengths) - lengths)[order]
        falling = lengths[order]
        self.longest = int(falling[0]) if len(falling) else 0
        # How many sequences are longer than t.
        self.active = np.searchsorted(-falling, -np.arange(self.longest), side="left")

    def forward(self) -> Iterator[np.ndarray]:
        for t in range(self.longest):
            yield self.starts[: self.active[t]] + t

    def backward(self) -> Iterator[np.ndarray]:
        for t in range(self.longest - 1, -1, -1):
            yield self.starts[: self.active[t]] + t


def marginals(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Forward-backward: state probabilities of every token, expected transitions, and the log normalizer.

    ``scores`` is (tokens, states); ``transitions`` holds the score of each
    state (column) after another (row).
    """
    steps, states = Steps(lengths), len(transitions)
    top = scores.max(axis=1, keepdims=True) if len(scores) else scores
    local, move = np.exp(scores - top), np.exp(transitions)
    before, scale = np.empty_like(local), np.ones(len(local))
    previous = None
    for at in steps.forward():
        arriving = np.broadcast_to(move[0], (len(at), states)) if previous is None else previous[: len(at)] @ move
        value = arriving * local[at]
        total = value.sum(axis=1)
        previous = value / total[:, None]
        before[at], scale[at] = previous, total
    after = np.ones_like(local)
    pairs, following = np.zeros((states, states)), None
    for at in steps.backward():
        if following is not None:
            n = len(following)
            after[at[:n]] = coming = following @ move.T
            pairs += move * (before[at[:n]].T @ following)
        following = after[at] * local[at] / scale[at][:, None]
    if following is not None:
        pairs[0] += move[0] * following.sum(axis=0)
    return before * after, pairs, float(np.log(scale).sum() + top.sum())


def viterbi(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The most probable state of every token, sequence by sequence."""
    steps = Steps(lengths)
    best, back = np.empty_like(scores), np.zeros(scores.shape, dtype=np.int16)
    previous = None
    for at in steps.forward():
        if previous is None:
            value = transitions[0] + scores[at]
        else:
            paths = previous[: len(at), :, None] + transitions
            back[at] = paths.argmax(axis=1)
            value = paths.max(axis=1) + scores[at]
        best[at] = previous = value
    out, state = np.zeros(len(scores), dtype=np.int16), np.zeros(0, dtype=np.int16)
    for at in steps.backward():
        n = len(state)
        chosen = best[at].argmax(axis=1).astype(np.int16)
        if n:
            chosen[:n] = back[at[:n] + 1, state]
        out[at] = state = chosen
    return out


class ChainModel:
    """Feature weights and transition scores of a fitted field."""

    def __init__(self, features: dict[str, int], weights: np.ndarray, transitions: np.ndarray):
        self.features, self.weights, self.transitions = features, weights, transitions

    def score(self, names: list[str]) -> np.ndarray:
        """The state scores of a token with these features; unknown ones add nothing."""
        known = [i for i in map(self.features.get, names) if i is not None]
        return self.weights[known].sum(axis=0)


def fit(tokens: list[list[str]], states: np.ndarray, lengths: np.ndarray, n_states: int, rounds: int = 120, penalty: float = 1e-5) -> ChainModel:
    """Maximum likelihood with an L2 penalty, by Adam over all sequences.

    ``tokens`` holds the features of every token of all sequences in turn,
    ``states`` their true states.
    """
    features: dict[str, int] = {}
    flat = np.fromiter((features.setdefault(f, len(features)) for names in tokens for f in names), np.int64)
    owner = np.repeat(np.arange(len(tokens)), [len(names) for names in tokens])
    size, total = len(features), max(1, len(tokens))
    truth = np.eye(n_states)[states] if len(tokens) else np.zeros((0, n_states))
    first = np.cumsum(lengths) - lengths
    came_from = np.concatenate([[0], states[:-1]]).astype(np.int64) if len(tokens) else np.zeros(0, np.int64)
    came_from[first[lengths > 0]] = 0
    seen_pairs = np.zeros((n_states, n_states))
    np.add.at(seen_pairs, (came_from, states), 1)
    values = np.zeros((size + n_states, n_states))
    speed, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1 if len(tokens) else 1):
        weights, transitions = values[:size], values[size:]
        scores = np.stack([np.bincount(owner, weights[flat, k], minlength=total) for k in range(n_states)], axis=1)
        shares, pairs, _ = marginals(scores, transitions, lengths)
        error = shares - truth
        slope = np.stack([np.bincount(flat, error[owner, k], minlength=size) for k in range(n_states)], axis=1)
        slope = np.concatenate([slope, pairs - seen_pairs]) / total + penalty * values
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values - 0.2 * (speed / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return ChainModel(features, values[:size], values[size:])
