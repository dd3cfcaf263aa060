"""A hidden Markov model over word classes, in numpy.

The functions work on many sequences at once: sequences are ordered by length,
and step t handles the t-th symbol of all that are long enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fleetspark.functions.shipping import ship_by_value

BLOCK = 1 << 15  # steps whose values are held at once


@dataclass
class Model:
    start: np.ndarray  # states
    move: np.ndarray  # states x states
    emit: np.ndarray  # symbols x states


@dataclass
class Counts:
    """Expected counts of the forward-backward pass, and the log10 likelihood."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    likelihood: float = 0.0

    @staticmethod
    def zero(model: Model) -> Counts:
        return Counts(np.zeros_like(model.start), np.zeros_like(model.move), np.zeros_like(model.emit))


def steps(starts: np.ndarray, lengths: np.ndarray, first: int, end: int | None) -> Iterator[np.ndarray]:
    """For each step from ``first`` on, the places of its symbols; sequences are ordered by falling length."""
    active, longest = len(lengths), int(lengths[0]) if len(lengths) else 0
    for t in range(first, longest if end is None else min(end, longest)):
        while lengths[active - 1] <= t:
            active -= 1
        yield starts[:active] + t


def forward(
    model: Model,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    first: int = 0,
    end: int | None = None,
    state: np.ndarray | None = None,
    keep: bool = False,
) -> tuple[np.ndarray, np.ndarray | None, list]:
    """Log10 likelihood of each sequence by the scaled forward recursion.

    Some of the steps can be run alone, from the scaled values (``state``)
    before them. Also returns the last scaled values, and if asked all of them.
    """
    total, kept = np.zeros(len(lengths)), []
    for at in steps(starts, lengths, first, end):
        seen = model.emit[symbols[at]]
        state = seen * (model.start if state is None else state[: len(at)] @ model.move)
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[: len(at)] += np.log10(scale)
        if keep:
            kept.append((at, state, seen / scale[:, None]))
    return total, state, kept


def expect(model: Model, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, into: Counts) -> None:
    """Add the expected counts of some sequences.

    Of long ones, the forward pass keeps only the values before each block of
    steps, and the way back runs each block forward again.
    """
    before, state, kept = [], None, []
    for first in range(0, int(lengths[0]) if len(lengths) else 0, BLOCK):
        before.append(state)
        total, state, kept = forward(model, symbols, starts, lengths, first, first + BLOCK, state, keep=True)
        into.likelihood += float(total.sum())
    back = np.zeros((0, len(model.start)))
    for block in range(len(before) - 1, -1, -1):
        if not kept:
            kept = forward(model, symbols, starts, lengths, block * BLOCK, (block + 1) * BLOCK, before[block], keep=True)[2]
        places, shares, moves = [], [], np.zeros_like(model.move)
        for t in range(len(kept) - 1, -1, -1):
            at, state, seen = kept[t]
            # Sequences that end here start the way back with 1.
            back = np.concatenate([back, np.ones((len(at) - len(back), back.shape[1]))])
            places.append(at)
            shares.append(state * back)
            ahead = seen * back
            earlier = kept[t - 1][1] if t else before[block]
            if earlier is None:
                into.start += shares[-1].sum(axis=0)
            else:
                moves += earlier[: len(at)].T @ ahead
                back = ahead @ model.move.T
        into.move += moves * model.move
        seen, share = symbols[np.concatenate(places)], np.concatenate(shares)
        for k in range(share.shape[1]):
            into.emit[:, k] += np.bincount(seen, share[:, k], minlength=len(into.emit))
        kept = []


def fit(counts: Counts, prior: np.ndarray) -> Model:
    """The model that the counts make most likely; ``prior`` (symbol probabilities) keeps every symbol possible."""
    emit = counts.emit + 10 * prior[:, None]
    move, start = counts.move + 0.1, counts.start + 0.1
    return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


ship_by_value(__name__)
