"""Hashes of words, word runs and byte windows for many texts at once, in numpy.

A batch of texts is one byte array. Prefix sums of ``table[byte] * BASE**i`` modulo 2**64
give the hash of any stretch with one subtraction and one multiplication, so every window
of every text costs a few vector operations and no Python call. Values are scrambled at
the end; equal stretches have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def forget_powers() -> None:
    """Drop the tables that have grown with the texts seen so far."""
    for base in _powers:
        _powers[base] = np.ones(1, np.uint64)


#: Bytes that part words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 9, 10, 11, 12, 13]] = True


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept and grown as needed."""
    have = _powers[base]
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
        _powers[base] = have
    return have[:n]


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64 (the finaliser of MurmurHash3)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Stretches:
    """Hashes of stretches of a sequence of unsigned 64-bit values."""

    def __init__(self, values: np.ndarray) -> None:
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(BASE, len(values)), out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scramble((self.sums[end] - self.sums[start]) * _power(_INVERSE, len(self.sums))[start])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of this length, by its start."""
        n = max(0, len(self.sums) - length)
        return scramble((self.sums[length:] - self.sums[:n]) * _power(_INVERSE, len(self.sums))[:n])


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTES[data]


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each starts (one more entry for the end). Null: empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def by_size(batch: pa.RecordBatch, column: str, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most`` bytes of text each; a longer text stands alone."""
    if not batch.num_rows:
        return
    _, bounds = flat_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word (a run without white space) and the index of its text."""
    solid = np.zeros(len(data) + 1, bool)
    solid[:-1] = ~SPACE[data]
    begins = solid[:-1].copy()
    begins[1:] &= ~solid[:-2]
    ends = solid[:-1] & ~solid[1:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]  # where two texts touch, a word ends and another begins
    begins[edge] = solid[edge]
    ends[edge - 1] = solid[edge - 1]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(bounds, start, "right") - 1
