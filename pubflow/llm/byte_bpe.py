"""Byte-level byte-pair encoding and decoding with a given table of ranks.

A text is cut into pieces by a fixed pattern, and each piece is encoded alone:
from its single bytes on, the leftmost adjacent pair whose joined bytes have the
lowest rank is merged, until no pair has a rank. A worker process folds these merges
over many different pieces at once and keeps the results for later texts.
Decoding joins the byte strings of the ids.

Token ids are stored as little-endian unsigned 32-bit integers in one binary value.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from itertools import chain
from struct import pack
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubflow.llm.text import whole

#: Pieces: contractions, then letters, digits or other signs with a space before them, then white space.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Different words that a worker process remembers, about. When there are more, it forgets those that it has not met for longest.
REMEMBERED = 200_000

#: Texts encoded together, and the bytes from which a piece is merged alone.
TOGETHER, LONG = 256, 48


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a local file of lines ``base64(token) rank``."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """The ids of one piece.

    Ranked pairs wait in a heap, so a piece of n bytes takes n log n steps. A
    token is known by its first byte's place; a pair that has changed since it
    was put on the heap is passed over.
    """
    if piece in ranks:
        return [ranks[piece]]
    end = list(range(1, len(piece) + 1))
    before = list(range(-1, len(piece) - 1))
    pairs = [(ranks[piece[i : i + 2]], i, i + 1, i + 2) for i in range(len(piece) - 1) if piece[i : i + 2] in ranks]
    heapify(pairs)
    while pairs:
        _, left, middle, right = heappop(pairs)
        if end[left] != middle or end[middle] != right:
            continue
        end[left], end[middle] = right, -1
        if right < len(piece):
            before[right] = left
            if (rank := ranks.get(piece[left : end[right]])) is not None:
                heappush(pairs, (rank, left, right, end[right]))
        if left and (rank := ranks.get(piece[before[left] : right])) is not None:
            heappush(pairs, (rank, before[left], left, right))
    ids, at = [], 0
    while at < len(piece):
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class Encoder:
    """Packed ids of texts. It remembers those of the words, with the signs around them, that it has met lately."""

    def __init__(self, ranks: Mapping[bytes, int]):
        import regex

        self.ranks = ranks
        self.pieces = regex.compile(PIECE).findall
        self.loose = regex.compile(r" \s").search
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.none = max(ranks.values(), default=0) + 1
        self.single = np.array([ranks.get(bytes([b]), self.none) for b in range(256)])
        pairs = {
            ranks[token[:k]] * (self.none + 1) + ranks[token[k:]]: rank
            for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks
        }
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.joined = np.array([*map(pairs.__getitem__, sorted(pairs)), self.none])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours; ``none`` for those that do not merge."""
        keys = left * (self.none + 1) + right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.joined[at], self.none)

    def cut(self, text: str) -> list[str]:
        """Stretches of whole pieces. A space before a word always begins a piece; only runs of white space need the pattern."""
        # Half of a surrogate pair occurs in no text, so it can mark the cuts.
        return self.pieces(text) if self.loose(text) else text.replace(" ", "\ud800 ").split("\ud800")

    def fold(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """The packed ids of different pieces, merged side by side.

        Row by row of a matrix, the best pair of each piece is merged, which makes all
        rows one id shorter; then the pieces that are this short from the start join in.
        """
        found = {p: pack("<I", self.ranks[p]) for p in pieces if p in self.ranks}
        found |= {p: pack(f"<{len(ids := merge(p, self.ranks))}I", *ids) for p in pieces if len(p) > LONG and p not in found}
        waiting: dict[int, list[bytes]] = {}
        for piece in pieces:
            if piece not in found:
                waiting.setdefault(len(piece), []).append(piece)
        longest = max(waiting, default=0)
        # A column without partners at each end spares the ends a treatment of their own.
        rows, ranks, names = np.zeros((0, longest + 2), np.int64), np.zeros((0, longest + 1), np.int64), np.zeros(0, object)
        for size in range(longest, 0, -1):
            if own := waiting.get(size):
                fresh = np.full((len(own), size + 2), self.none)
                fresh[:, 1:-1] = self.single[np.frombuffer(b"".join(own), np.uint8).reshape(-1, size)]
                rows, ranks = np.vstack([rows, fresh]), np.vstack([ranks, self.rank(fresh[:, :-1], fresh[:, 1:])])
                names = np.concatenate([names, np.array(own, object)])
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            done = best == self.none
            packed, width = rows[done, 1:-1].astype("<u4").tobytes(), 4 * size
            found.update((name, packed[k * width : (k + 1) * width]) for k, name in enumerate(names[done]))
            rows, ranks, names, at, best = rows[~done], ranks[~done], names[~done], at[~done], best[~done]
            each = np.arange(len(rows))
            rows[each, at] = best
            stay = np.ones(rows.shape, bool)
            stay[each, at + 1] = False
            rows = rows[stay].reshape(-1, size + 1)
            ranks = ranks[stay[:, 1:]].reshape(-1, size)
            ranks[each, at - 1] = self.rank(rows[each, at - 1], best)
            ranks[each, at] = self.rank(best, rows[each, at + 1])
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [self.cut(text) for text in texts]
        if len(self.known) > REMEMBERED // 2:
            self.known, self.earlier = {}, self.known
        unknown = set(chain.from_iterable(cut)).difference(self.known)
        self.known.update((part, self.earlier[part]) for part in unknown.intersection(self.earlier))
        # Letters alone, with or without a space before them, are one piece.
        new = {
            part: [part.encode()] if part.removeprefix(" ").isalpha() else [p.encode() for p in self.pieces(part)]
            for part in unknown.difference(self.earlier)
        }
        ids = self.fold(list(set(chain.from_iterable(new.values()))))
        self.known.update((part, b"".join(map(ids.__getitem__, pieces))) for part, pieces in new.items())
        return [b"".join(map(self.known.__getitem__, parts)) for parts in cut]


#: The encoders of this process, by the checksum of their ranks.
_encoders: dict[int, Encoder] = {}


def encoder_of(checksum: int, ranks: Mapping[bytes, int]) -> Encoder:
    """This process's encoder for the ranks, which later tasks find again."""
    if checksum not in _encoders:
        _encoders[checksum] = Encoder(ranks)
    return _encoders[checksum]


def by_groups(convert: Callable[[pa.Array], list[bytes]], values: pa.Array) -> pa.Array:
    """``convert`` applied to a few values at a time, so that only these exist as Python objects."""
    groups = (convert(values.slice(k, TOGETHER)) for k in range(0, len(values), TOGETHER))
    return pa.concat_arrays([pa.array([], pa.binary()), *(pa.array(group, pa.binary()) for group in groups)])


def encoder(ranks: Mapping[bytes, int]):
    """A column function from texts to packed ids; empty for null and empty texts.

    Spark may copy an expression to each place that uses its result. It does not
    copy one that counts as non-deterministic, so each text is encoded once.
    """
    checksum = crc32(repr(sorted(ranks.items())).encode())

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = encoder_of(checksum, ranks)
        return by_groups(lambda group: own.encode(group.fill_null("").to_pylist()), texts)

    return encode.asNondeterministic()


def decoder(ranks: Mapping[bytes, int]):
    """A column function from packed ids to the bytes that they stand for."""
    by_id = {number: token for token, number in ranks.items()}

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return by_groups(lambda group: [b"".join(map(by_id.__getitem__, np.frombuffer(x or b"", "<u4").tolist())) for x in group.to_pylist()], ids)

    return decode


def count(ids: Column) -> Column:
    """How many ids a packed value holds."""
    return F.floor(F.octet_length(ids) / 4).cast("long")


def encode_documents(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Every row of ``docs`` with ``ids``, its text's packed ids.

    Null texts count as empty ones. Other columns pass through; one named ``ids``
    is replaced. An empty table gives an empty result.
    """
    return docs.withColumn("ids", encoder(ranks)(whole(F.col("text"))))
