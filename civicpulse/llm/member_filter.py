"""A filter of fixed size that tells tasks which keys a table may hold.

Counting passes use it to leave out what cannot count before anything is
shuffled. It never misses a key of its table; a few others pass as well, so what
is counted behind it is checked exactly afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.hashing import mix
from civicpulse.llm.tokens import column_hashes, rows

# 4 MB at most, however large the table; beyond about ten million keys it lets more and more through.
MAX_BITS = 1 << 25


def combined(*hashes: np.ndarray | np.uint64) -> np.ndarray:
    """One hash for each row of several hashes, in their order."""
    out = np.uint64(0)
    for part in hashes:
        out = mix(np.atleast_1d(out * np.uint64(0x9E3779B97F4A7C15) + part))
    return out


class MemberFilter:
    """Which of the 64-bit keys in column ``key`` of a table there may be."""

    def __init__(self, keys: DataFrame, n_keys: int, max_bits: int = MAX_BITS) -> None:
        self.bits = min(max_bits, 1 << max(10, (16 * n_keys).bit_length()))
        place = F.col("key").bitwiseAND(F.lit(self.bits - 1))
        words = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(key & 63L as int))")).alias("set")).toPandas()
        self.words = np.zeros(self.bits >> 6, np.uint64)
        self.words[words["word"].to_numpy(np.int64)] = words["set"].to_numpy(np.int64).view(np.uint64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(self.bits - 1)
        return self.words[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1) != 0


def member_filter(members: DataFrame) -> MemberFilter:
    """The filter of a saved table; a row's key combines the hashes of its strings in their order."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield rows(key=combined(*map(column_hashes, batch.columns)).view(np.int64))
    return MemberFilter(members.mapInArrow(keys, "key long"), members.count())
