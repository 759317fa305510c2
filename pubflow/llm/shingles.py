"""Hashed word shingles of many texts at once, on their UTF-8 bytes.

A text's words are hashed together with array operations over the whole batch,
so the time per word does not depend on Python. Sums over powers of an odd
number, modulo 2**64, give the hash of any stretch of bytes from two partial sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multipliers: the base of the byte hash, and the constants that spread a hash's bits.
BASE = 0x9E3779B97F4A7C15
SPREAD = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

#: Bytes hashed in one go; a longer text is hashed alone.
BLOCK_BYTES = 1 << 22

_powers: dict[str, np.ndarray] = {}


def spread(h: np.ndarray) -> np.ndarray:
    """Mix every bit of each 64-bit hash into all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(SPREAD[0])
    h = (h ^ (h >> np.uint64(27))) * np.uint64(SPREAD[1])
    return h ^ (h >> np.uint64(31))


def powers(name: str, base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for later calls."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        factors = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        have = _powers[name] = np.multiply.accumulate(factors)
    return have[:n]


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of each word, A-Z read as a-z, and how many words each text has.

    ``data`` holds the texts' bytes one after another, ``ends`` where each one ends.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    lowered = np.arange(256, dtype=np.uint8)
    lowered[65:91] += 32
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    inside = np.concatenate(([False], ~gap, [False]))
    first = np.zeros(len(data) + 2, bool)
    first[np.concatenate(([0], ends[:-1])) + 1] = True
    # A word begins where the byte before is a gap or belongs to another text, and ends likewise.
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[1:-1]))
    text_end = np.zeros(len(data) + 1, bool)
    text_end[ends] = True
    stops = np.flatnonzero(inside[1:-1] & (~inside[2:] | text_end[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lowered[data].astype(np.uint64) + np.uint64(1)) * powers("up", BASE, len(data)), out=sums[1:])
    inverse = powers("down", pow(BASE, -1, 1 << 64), len(data))
    hashes = spread((sums[stops] - sums[starts]) * inverse[starts])
    return hashes, np.diff(np.searchsorted(starts, np.concatenate(([0], ends))))


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts in portions of about ``BLOCK_BYTES``: the first one's number, their bytes, and where each one ends. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at + 1 : to + 1] - offsets[at]
        at = to


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A text with fewer words has one shingle, its whole word sequence. One without
    words, or null, has none.
    """
    sets: list[np.ndarray] = []
    for _, data, ends in blocks(texts):
        words, counts = word_hashes(data, ends)
        joined = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            joined = joined * np.uint64(BASE) + words[k : k + len(joined)]
        joined = spread(joined)
        begin = 0
        for n in counts.tolist():
            if n >= width:
                sets.append(np.unique(joined[begin : begin + n - width + 1]))
            elif n:
                short = np.uint64(n)
                whole = np.array([short], np.uint64)
                for w in words[begin : begin + n]:
                    whole = whole * np.uint64(BASE) + w
                sets.append(spread(whole))
            else:
                sets.append(np.zeros(0, np.uint64))
            begin += n
    return sets
