"""Vectorised views of text columns inside Arrow batches.

A text column is handled as one flat array of UTF-8 bytes plus the offset of
each document.  Words are maximal runs without ASCII white space.  Hashes are
64-bit polynomial sums over byte positions, so any substring's hash comes from
two prefix sums.  A null text counts as an empty one everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Bytes(NamedTuple):
    """Flat bytes of a text column; document i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a text column in order; those of document i are first[i]:first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def documents(self) -> np.ndarray:
        """The document number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def flat_bytes(column: pa.Array) -> Bytes:
    """The UTF-8 bytes of a string column."""
    column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return Bytes(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return Bytes(np.zeros(0, np.uint8), offsets - offsets[0])
    return Bytes(np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into row ranges of about ``limit`` text bytes, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0)
                         .to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < len(ends):
            done = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(row, stop - row)
            row = stop


def split_words(text: Bytes) -> Words:
    """Find the words of every document; no word crosses documents."""
    data, offsets = text
    solid = ~WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts, ends = solid.copy(), solid
    starts[1:] &= ~solid[:-1] | edge[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class SpanHasher:
    """Hashes of byte ranges of one flat array, equal for equal bytes."""

    def __init__(self, data: np.ndarray):
        codes = BYTE_CODES[data]
        codes *= powers(BASE, len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes, out=self.sums[1:])
        self.inverse = powers(BASE_INVERSE, len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start]
                   + (end - start).astype(np.uint64))

    def rolling(self, size: int) -> np.ndarray:
        """Hash of the range of ``size`` bytes from each byte on."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.inverse[:-size] + np.uint64(size))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words of a flat word array."""
    out = hashes[:max(0, len(hashes) - size + 1)].copy()
    for k in range(1, size):
        out = mix(out * np.uint64(BASE) + hashes[k:k + len(out)])
    return out


def full_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Mask over shingle starts: true where the whole window lies in one document."""
    total = int(first[-1])
    good = np.ones(max(0, total - size + 1), bool)
    for k in range(1, size):
        at = first[1:-1] - k
        good[at[(at >= 0) & (at < len(good))]] = False
    return good


def sums_by_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of a per-item array over each document's item range."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
