"""Hashing the words of whole text columns with numpy, inside Arrow steps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fleetspark.functions.shipping import ship_by_value

# Bytes worked on at a time, so that memory stays small however long a text is.
PIECE = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# ASCII other than digits and letters; bytes of other letters are 0x80 and above.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer of SplitMix64: spreads every bit of a 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
    values[0x41:0x5B] = values[0x61:0x7B]  # A-Z count as a-z
    return values


VALUES = byte_values()
POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(POWERS.get("up", ())) < n:
        POWERS["up"] = np.cumprod(np.full(n, BASE))
        POWERS["down"] = np.cumprod(np.full(n, INVERSE))
    return POWERS["up"], POWERS["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column in one array, and where each text starts (one more at the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), edges


def word_spans(data: np.ndarray, edges: np.ndarray, separator: np.ndarray):
    """Per piece of the bytes: its first byte, its bytes, and starts and ends of its words.

    Pieces end at a separator or at the end of a text, so no word is cut.
    """
    at, end = int(edges[0]), int(edges[-1])
    while at < end:
        stop = min(at + PIECE, end)
        edge = int(edges[np.searchsorted(edges, stop)])
        while stop < edge:
            found = np.flatnonzero(separator[data[stop : min(stop + 4096, edge)]])
            if found.size:
                stop += int(found[0])
                break
            stop = min(stop + 4096, edge)
        piece = data[at:stop]
        inside = ~separator[piece]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = edges[np.searchsorted(edges, at, "right") : np.searchsorted(edges, stop)] - at
        cuts = cuts[(cuts > 0) & (cuts < len(piece))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        yield at, piece, np.flatnonzero(first), np.flatnonzero(last) + 1
        at = stop


def hash_words(texts: pa.Array, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a column, A-Z in lower case, and where each text's words start."""
    hashes, starts, _ = place_words(texts, separator)
    return hashes, np.searchsorted(starts, text_bytes(texts)[1])


def place_words(texts: pa.Array, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of a column, and their first byte and the byte after their last.

    A word's hash is its part of one running sum of byte values times powers
    of a base, moved back to the first power.
    """
    data, edges = text_bytes(texts)
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at, piece, first, last in word_spans(data, edges, separator):
        up, down = powers(len(piece) + 1)
        running = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(VALUES[piece] * up[: len(piece)], out=running[1:])
        hashes.append(mix((running[last] - running[first]) * down[first]))
        starts.append(first + at)
        ends.append(last + at)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


ship_by_value(__name__)
