"""A minimal perfect hash over 64-bit keys.

Level by level, keys that hash to a place of their own set a bit there, and
the others go on to the next, smaller level. A key's number is the count of
bits before its own. That takes about three bits a key, and half as much again
for the running counts, with which a lookup reads one word a level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fleetspark.functions.shipping import ship_by_value
from fleetspark.llm.words import BASE, mix


class Hash(NamedTuple):
    words: np.ndarray  # the bits of all levels, 64 to a word
    before: np.ndarray  # bits set before each word
    starts: np.ndarray  # first word of each level, and the end


def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(keys ^ mix(np.array([level + 1], np.uint64) * BASE)) % np.uint64(size)


def build(keys: np.ndarray) -> Hash:
    """The hash of distinct keys."""
    levels = [np.zeros(0, np.uint64)]
    while len(keys):
        size = -(-len(keys) * 2 // 64) * 64
        at = place(keys, len(levels) - 1, size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        levels.append(np.packbits(alone, bitorder="little").view("<u8"))
        keys = keys[~alone[at]]
    words = np.concatenate(levels)
    counts = np.bitwise_count(words).astype(np.int64)
    return Hash(words, np.cumsum(counts) - counts, np.cumsum([len(level) for level in levels]))


def number(found: Hash, keys: np.ndarray) -> np.ndarray:
    """A number from 0 to n - 1 for each key; any number, or -1, for keys that were not built in."""
    out, left, one = np.full(len(keys), -1, np.int64), np.arange(len(keys)), np.uint64(1)
    for level, (start, end) in enumerate(zip(found.starts[:-1], found.starts[1:])):
        at = place(keys[left], level, (end - start) * 64)
        cell, bit = start + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        word = found.words[cell]
        hit = (word >> bit) & one == one
        rank = found.before[cell] + np.bitwise_count(word & ((one << bit) - one))
        out[left[hit]] = rank[hit]
        left = left[~hit]
    return out


ship_by_value(__name__)
