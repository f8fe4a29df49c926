"""Word and shingle hashes of many texts at once, as numpy work inside Spark tasks.

A word is a longest run of bytes other than ASCII white space. Its hash is a sum
over its bytes, each with a random factor of its place in the word, so it
depends only on the word's bytes, and no pattern of letters makes two words
agree. All hashes are 64 bits wide: two different words or shingles that meet in
one comparison agree with a chance of about 2**-58.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUE = np.random.default_rng(20240607).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_BYTE_VALUE_FOLDED = _BYTE_VALUE[_LOWER]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FACTOR_BLOCK = 4096


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Factors:
    """A random odd factor for each place in a word, for as many places as the longest word so far has."""

    def __init__(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            places = np.arange(1, max(n, 2 * len(self.known), _FACTOR_BLOCK) + 1, dtype=np.uint64)
            self.known = mix(places * _STEP) | np.uint64(1)
        return self.known


_FACTORS = _Factors()


@dataclass
class Words:
    """The words of consecutive rows: row ``i`` has words ``first[i]`` to ``first[i + 1] - 1``."""

    row: int  # number of the first of these rows in its batch
    data: np.ndarray  # the rows' bytes
    offsets: np.ndarray  # where each row begins in data, and the end
    first: np.ndarray
    start: np.ndarray  # where each word begins in data
    end: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i]:self.first[i + 1]]


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows and their offsets; a null row is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def split_words(column: pa.Array, fold_case: bool = False) -> Iterator[Words]:
    """Split the texts of a column into hashed words, a bounded chunk of rows at a time.

    ``fold_case`` hashes A-Z as a-z. A row longer than a chunk makes a chunk of its own.
    """
    if not len(column):
        return
    data, offsets = _bytes_of(column)
    value = _BYTE_VALUE_FOLDED if fold_case else _BYTE_VALUE
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        own = offsets[row:stop + 1] - offsets[row]
        chunk = data[offsets[row]:offsets[stop]]
        inside = np.zeros(len(chunk) + 2, dtype=bool)
        inside[1:-1] = ~_SPACE[chunk]
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        edges = own[1:-1][(own[1:-1] > 0) & (own[1:-1] < len(chunk))]  # a row's end also ends its last word
        opens[edges] = inside[1:-1][edges]
        closes[edges - 1] = inside[1:-1][edges - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        place = np.arange(len(chunk))
        place -= np.maximum.accumulate(np.where(opens, place, 0))
        place[~inside[1:-1]] = 0
        sums = np.zeros(len(chunk) + 1, dtype=np.uint64)
        np.cumsum(value[chunk] * _FACTORS.upto(int((end - start).max(initial=0)))[place], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) ^ ((end - start).astype(np.uint64) * _STEP))
        yield Words(row, chunk, own, np.searchsorted(start, own), start, end, hashes)
        row = stop


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, one per word it can begin with.

    Runs are put together from shorter ones whose lengths are powers of two.
    """
    n = len(words) - length + 1
    if n < 1:
        return np.zeros(0, dtype=np.uint64)
    runs, have, hashes, done = words, 1, np.zeros(n, dtype=np.uint64), 0
    while True:
        if length & have:
            hashes = mix(hashes * _STEP + runs[done:done + n])
            done += have
        if done == length:
            return hashes
        runs = mix(runs[:-have] * _STEP + runs[have:])
        have *= 2


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text counts as one shingle, one without words as none."""
    if not len(words):
        return np.zeros(0, dtype=np.uint64)
    return np.unique(run_hashes(words, min(length, len(words))))
