"""Lines of many texts at once as arrays of word codes.

A word is known by a code of 15 bits, written as one UTF-16 letter. A line is then
a short string whose edit distance counts edited words. Different words with one
code make lines look a little more alike than they are; one pair of words in
32,768 does so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pubflow.llm.shingles import BASE, blocks, powers, spread, word_hashes

#: The first letter that stands for a word; none of the 32,768 from here on is half of a surrogate pair.
FIRST_LETTER = 0x4000

#: Different word codes.
CODES = 1 << 15

#: Lines with more words than this have more in common with strangers, and are told apart by twice as many classes of words.
LONG = 100

#: The columns that tell by classes of words how far lines are apart at least.
SKETCH = ("odd_a", "odd_b", "odd_c", "odd_d")

#: Bits of the keys of neighbouring words.
KEY_BITS = 36


def text_lines(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Each line with a word: the number of its text, and ``place, id, n, odd_a, odd_b, odd_c, odd_d, letters``.

    ``place`` counts the text's lines from 0, ``id`` is a hash of the words in small
    letters, ``n`` their number. ``odd_a`` and ``odd_b`` have a bit for each class of
    words, set if their count is odd, so an edited word changes at most two of them.
    In lines of more than ``LONG`` words about half of these bits are set whatever the
    words are. There ``odd_c`` and ``odd_d`` count only one half of each class; they are
    null in other lines.
    """
    for at, data, ends in blocks(pc.utf8_lower(texts)):
        breaks = np.flatnonzero(data == 10)
        words, counts = word_hashes(data, np.sort(np.concatenate((breaks, ends))))
        lines = np.diff(np.searchsorted(breaks, ends), prepend=0) + 1
        place = np.arange(lines.sum()) - np.repeat(np.cumsum(lines) - lines, lines)
        held = np.flatnonzero(counts)
        if not len(held):
            continue
        n = counts[held]
        stops = np.cumsum(n)
        starts = stops - n
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers("up", BASE, len(words)), out=sums[1:])
        inverse = powers("down", pow(BASE, -1, 1 << 64), len(words))
        ids = spread((sums[stops] - sums[starts]) * inverse[starts] + n.astype(np.uint64))
        bit = np.uint64(1) << (words & np.uint64(63))
        second = (words >> np.uint64(6)) & np.uint64(1) == 1
        counted = [second == half for half in (False, True)]
        split = (words >> np.uint64(7)) & np.uint64(1) == 1
        odd = [
            np.bitwise_xor.reduceat(np.where(chosen, bit, np.uint64(0)), starts).view(np.int64)
            for chosen in (*counted, *(half & split for half in counted))
        ]
        odd = [*map(pa.array, odd[:2]), *(pa.array(half, mask=n <= LONG) for half in odd[2:])]
        letters = ((words >> np.uint64(49)) + np.uint64(FIRST_LETTER)).astype(">u2")
        offsets = np.concatenate(([0], 2 * stops)).astype(np.int32)
        coded = pa.Array.from_buffers(pa.binary(), len(held), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        columns = [pa.array(place[held], pa.int32()), pa.array(ids.view(np.int64)), pa.array(n, pa.int32()), *odd, coded]
        yield at + np.repeat(np.arange(len(ends)), lines)[held], pa.RecordBatch.from_arrays(columns, ["place", "id", "n", *SKETCH, "letters"])


def word_codes(letters: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all lines' words, one line after another, and how many words each line has."""
    offsets = np.frombuffer(letters.buffers()[1], np.int32)[letters.offset : letters.offset + len(letters) + 1] // 2
    codes = np.frombuffer(letters.buffers()[2] or b"", ">u2")[offsets[0] : offsets[-1]].astype(np.uint32) - np.uint32(FIRST_LETTER)
    return codes, np.diff(offsets)


def word_runs(codes: np.ndarray, n: np.ndarray, width: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Where each ``width`` neighbouring words of a line begin among the codes, and the number of their line."""
    line = np.repeat(np.arange(len(n)), n)
    at = np.flatnonzero(line[width - 1 :] == line[: 1 - width])
    return at, line[at]


def different_pairs(letters: pa.Array) -> pa.Array:
    """Each line's different word pairs as numbers."""
    codes, n = word_codes(letters)
    at, line = word_runs(codes, n)
    found = np.unique(line.astype(np.uint64) << np.uint64(32) | codes[at] << np.uint32(15) | codes[at + 1])
    offsets = np.searchsorted(found >> np.uint64(32), np.arange(len(n) + 1, dtype=np.uint64)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.astype(np.uint32).view(np.int32)))


def first_runs(letters: pa.Array, commonness: np.ndarray, width: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the first of each line's different runs of ``width`` words, those of uncommon words first, and the numbers of their lines.

    There are ``percent`` of the line's words, and one more. ``commonness`` gives
    each word code a number below 64.
    """
    codes, n = word_codes(letters)
    at, line = word_runs(codes, n, width)
    run, common = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
    for k in range(width):
        run = run << np.uint64(15) | codes[at + k].astype(np.uint64)
        common += commonness[codes[at + k]]
    keys = (run * np.uint64(BASE)) >> np.uint64(64 - KEY_BITS)
    ordered = np.unique(line.astype(np.uint64) << np.uint64(KEY_BITS + 7) | common * np.uint64(2) // np.uint64(width) << np.uint64(KEY_BITS) | keys)
    line = (ordered >> np.uint64(KEY_BITS + 7)).astype(np.int64)
    first = np.arange(len(line)) - np.searchsorted(line, line) <= n[line] * percent // 100
    return (ordered[first] & np.uint64((1 << KEY_BITS) - 1)).astype(np.int64), line[first]
