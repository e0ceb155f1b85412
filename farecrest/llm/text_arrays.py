"""Texts of Arrow batches as flat byte arrays, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# One random 64-bit value per byte value, and the powers of an odd number and of its inverse.
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a one-to-one map."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def pieces(batch: pa.RecordBatch, column: str = "text", most: int = 1 << 20) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows of a batch in runs of about ``most`` bytes: the rows, their UTF-8 bytes, and each row's offsets.

    NULL counts as empty. A longer text makes a run of its own.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield slice(first, last), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word: a run without bytes of ``between`` that never spans two rows."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = np.unique(cuts[inside[cuts] & inside[cuts + 1]])  # a word right before and after a row boundary
    starts = np.union1d(starts, joined)
    ends = np.union1d(np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1, joined)
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def _powers(of: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, of, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, wherever it stands."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``width`` words; a row with fewer words has one shingle of them all."""
    starts, ends, rows = word_bounds(data, offsets)
    words = span_hashes(LOWER[data], starts, ends)
    if len(words) == 0:
        return words, rows
    count = np.bincount(rows, minlength=len(offsets) - 1)
    left = np.concatenate([[0], np.cumsum(count)])[rows + 1] - np.arange(len(words))  # words of the row from here on
    hashes = np.zeros(len(words), np.uint64)
    for k in range(width):
        following = np.zeros(len(words), np.uint64)
        following[:len(words) - k] = words[k:]
        hashes = mix(hashes * _FACTOR + np.where(left > k, following, 0).astype(np.uint64))
    whole = (left >= width) | ((count[rows] < width) & (left == count[rows]))
    return hashes[whole], rows[whole]
