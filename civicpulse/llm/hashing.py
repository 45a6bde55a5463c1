"""Vectorised 64-bit hashes of words, shared by the operators that compare texts.

All arithmetic is modulo 2**64 on numpy arrays, so the hashes of a text of any
length cost a few array passes and are the same on every executor.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective finaliser: every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random 64-bit value for each byte; A-Z share the values of a-z. White space and
# punctuation are 0, so a mark after a word leaves its hash as it is.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[:48] = _BYTE[58:65] = _BYTE[91:97] = _BYTE[123:128] = 0


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the white-space separated words of texts, ignoring A-Z case and marks after words."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(0, np.uint64)

    def spans(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(hashes, starts, ends)`` of the words, in UTF-8 bytes; empty for null or blank."""
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        n = len(data)
        if n + 1 > len(self._up):
            size = max(n + 1, 1 << 16)
            self._up, self._down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        edge = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
        starts, ends = edge[::2], edge[1::2]
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[data] * self._up[:n], out=total[1:])
        return mix((total[ends] - total[starts]) * self._down[starts]), starts, ends

    def positions(self, text: str, places: np.ndarray) -> np.ndarray:
        """Code-point offsets of UTF-8 byte offsets."""
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        return np.r_[0, np.cumsum(data & 0xC0 != 0x80)][places]

    def words(self, text: str | None) -> np.ndarray:
        return self.spans(text)[0]


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` consecutive words; empty below ``k`` words."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, k):
        out = out * _BASE + words[i:i + n]
    return mix(out)


def sequence_hash(words: np.ndarray) -> int:
    """One signed 64-bit hash of all words in their order."""
    placed = mix(words + mix(np.arange(len(words), dtype=np.uint64)))
    return int(mix(placed.sum(keepdims=True)).view(np.int64)[0])
