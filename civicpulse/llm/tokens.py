"""Words of Arrow text columns as numbers, without a Python object for each word.

A block of texts is one array of bytes. Words are cut and hashed by passes over
that array; only the distinct words of a block become strings again. Words
count as equal if their 64-bit hashes are, which a block of some
hundred thousand words gets wrong once in a billion blocks at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from civicpulse.llm.hashing import mix

# Bytes of text that a task looks at together.
BLOCK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@lru_cache(2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about two megabytes of text."""
    for batch in batches:
        block = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False)) // BLOCK_BYTES
        edges = np.r_[0, np.flatnonzero(np.diff(block)) + 1, len(block)]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


class TextBytes:
    """The bytes of a column of texts, with A-Z lower-cased on demand; nulls are not allowed."""

    def __init__(self, column: pa.Array, lower: bool = False) -> None:
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        edges = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
        self.edges = edges - edges[0]
        self.data = np.frombuffer(data or b"", np.uint8)[edges[0]:edges[-1]]
        if lower:
            self.data = LOWER[self.data]
        self.raw = self.data.tobytes()
        size = 1 << len(self.data).bit_length()
        self._down = _powers(pow(_BASE, -1, 1 << 64), size)
        self._total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * _powers(_BASE, size)[:len(self.data)], out=self._total[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch of bytes, the same wherever it stands."""
        return mix((self._total[ends] - self._total[starts]) * self._down[starts])

    def strings(self, starts: np.ndarray, ends: np.ndarray, kind: pa.DataType = pa.string()) -> pa.Array:
        return pa.array([self.raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()).cast(kind)

    def words(self, held: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(starts, ends, owners)`` of the runs of bytes that ``held`` allows, none across two texts."""
        inside, first = np.r_[held[self.data], False], np.zeros(len(self.data) + 1, bool)
        first[self.edges] = True
        starts = np.flatnonzero(inside & (first | ~np.r_[False, inside[:-1]]))
        ends = np.flatnonzero(inside[:-1] & (first[1:] | ~inside[1:])) + 1
        owners = np.repeat(np.arange(len(self.edges) - 1), np.diff(np.searchsorted(starts, self.edges)))
        return starts, ends, owners


def column_hashes(column: pa.Array) -> np.ndarray:
    """The hash of each whole string, as ``TextBytes.hashes`` gives it."""
    texts = TextBytes(column)
    return texts.hashes(texts.edges[:-1], texts.edges[1:])


def numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(codes, places)``: a number for each distinct hash, and where it first stands."""
    codes, distinct = pd.factorize(hashes)
    places = np.empty(len(distinct), np.int64)
    places[codes[::-1]] = np.arange(len(codes))[::-1]
    return codes, places


def rows(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))
