"""Splits whole texts into hashed words with numpy.

Texts arrive as Arrow batches and are worked through in slices of about
:data:`SLICE` bytes, so memory stays bounded however many texts a batch has; a
single text longer than that makes a slice of its own.  Words, shingles and sets
are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20

#: Bytes between words: space, and tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte but digits and letters.
NON_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint64) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_MULTIPLIERS = np.array([pow(0xD1342543DE82EF95, j + 1, 1 << 64) for j in range(64)], np.uint64)


class Words(NamedTuple):
    """Words of some texts; text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (one to one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers: list[np.ndarray] = []


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 2 * SLICE)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            made.append(np.multiply.accumulate(p))
        if size > 8 * SLICE:
            return made
        _powers[:] = made
    return _powers


def text_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), at


def slices(offsets: np.ndarray, times: int = 1) -> Iterator[tuple[int, int]]:
    """Runs of consecutive texts of about ``times`` :data:`SLICE` bytes together."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + times * SLICE, "right")) - 1)
        yield row, min(end, n)
        row = min(end, n)


def find_words(
    data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE, kinds: np.ndarray | None = None
) -> Words:
    """The words of texts, hashed after lower-casing A to Z.  ``offsets`` index ``data``.

    With ``kinds``, a number for each byte value, a word also ends between kinds 1 and 2.
    """
    at = offsets - offsets[0]
    data = data[offsets[0] : offsets[-1]]
    n = len(data)
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = np.concatenate(([False], table[data], [False]))
    edge = np.zeros(n + 2, bool)
    edge[at + 1] = True  # a text's first byte begins a word whatever stands before it
    if kinds is not None:
        kind = kinds[data]
        edge[2 : n + 1] |= kind[1:] * kind[:-1] == 2
    begins = inside[1:-1] & (~inside[:-2] | edge[1 : n + 1])
    stops = inside[1:-1] & (~inside[2:] | edge[2 : n + 2])
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = _powers_to(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LOWER[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(data, starts, ends, np.searchsorted(starts, at), hashes)


def piece_hashes(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each of ``begins`` to the next, or to the end; case counts."""
    up, down = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[np.append(begins[1:], len(data))] - sums[begins]) * down[begins])


def sequence_hashes(words: Words) -> np.ndarray:
    """A hash of all words of each text in their order."""
    up, down = _powers_to(len(words.hashes) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.hashes * up[: len(words.hashes)])))
    return mix((sums[words.first[1:]] - sums[words.first[:-1]]) * down[words.first[:-1]])


def prefix_hashes(words: Words, size: int) -> np.ndarray:
    """A hash of each word's first ``size`` bytes (of all of it, if shorter)."""
    up, down = _powers_to(len(words.data) + 1)
    sums = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(_LOWER[words.data] * up[: len(words.data)], out=sums[1:])
    ends = np.minimum(words.ends, words.starts + size)
    return mix((sums[ends] - sums[words.starts]) * down[words.starts])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs begin.

    A text with fewer words is one run; a text without words has none.
    """
    h, first, counts = words.hashes, words.first, words.counts()
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    left = np.repeat(np.minimum(counts, size), runs)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate((h, np.zeros(size, np.uint64)))
    for j in range(size):
        out += np.where(j < left, padded[at + j] * _MULTIPLIERS[j], np.uint64(0))
    return mix(out + left.astype(np.uint64)), begin


def count_words(texts: pa.Array) -> np.ndarray:
    """Number of words between white space in each text."""
    data, offsets = text_parts(texts)
    out = np.zeros(len(texts), np.int64)
    for lo, hi in slices(offsets):
        piece = data[offsets[lo] : offsets[hi]]
        table = np.ones(256, bool)
        table[list(WHITE_SPACE)] = False
        inside = table[piece]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        at = (offsets[lo : hi + 1] - offsets[lo]).astype(np.int64)
        heads = at[:-1][at[:-1] < at[1:]]
        begins[heads] = inside[heads]
        sums = np.concatenate(([0], np.cumsum(begins)))
        out[lo:hi] = sums[at[1:]] - sums[at[:-1]]
    return out
