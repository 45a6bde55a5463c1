"""Row versions: keep one row per key, and find keys another table already has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.session import new_run_dir


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (nulls lowest), then by the whole row.

    Comparing the whole row last makes exact repeats one row and the choice
    deterministic. It is one aggregate of ``max`` over a struct, so repeated
    rows of a hot key are combined map-side before the shuffle.
    """
    cols = df.columns
    ordering = [F.col(c) if isinstance(c, str) else c for c in order]
    best = F.max(F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(ordering)],
                          F.struct(*cols).alias("_row")))
    return df.groupBy(key).agg(best.alias("_best")).select("_best._row.*")


def latest_in_table(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """The rows of ``latest_per_key``, for a large table in which few keys repeat.

    The repeated keys are found from the key column alone and written to a run
    folder, so Spark knows their size in bytes and broadcasts them if it is
    small. Rows of all other keys then pass through without a shuffle.
    """
    once, repeated = _split_repeated(df, key)
    return once.unionByName(latest_per_key(repeated, key, order))


def row_digest(df: DataFrame) -> Column:
    """A 64-bit hash of all columns. Hashing skips nulls, so it also covers which are null."""
    return F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])


def distinct_in_table(df: DataFrame) -> DataFrame:
    """The distinct rows of a large table in which few repeat.

    Rows whose digest occurs once pass through without a shuffle; the others
    are compared in full, so rows that only share a digest all stay.
    """
    once, repeated = _split_repeated(df.withColumn("_digest", row_digest(df)), "_digest")
    return once.unionByName(repeated.distinct()).drop("_digest")


def _split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` occurs once, and all others."""
    path = new_run_dir(df.sparkSession, "repeated-keys")
    df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1") \
        .select("_key").write.parquet(path)
    repeated = df.sparkSession.read.parquet(path)
    same = df[key].eqNullSafe(repeated["_key"])
    return df.join(repeated, same, "left_anti"), df.join(repeated, same, "left_semi")


def key_side(keys: DataFrame, key: str) -> DataFrame:
    """The distinct ``key`` values of ``keys``, for a semi- or anti-join.

    Spark broadcasts them if their size in bytes allows it and shuffles else.
    """
    return keys.select(key).distinct()


def filter_by_keys(df: DataFrame, keys: DataFrame, key: str, keep: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``key`` is (``keep``) or is not among ``keys``."""
    return df.join(key_side(keys, key), key, "left_semi" if keep else "left_anti")


def without_known_keys(candidates: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Candidate rows whose ``key`` does not occur in ``known``.

    ``known`` is typically a whole collection and the candidates a day's
    delta. The collection's keys are first cut to those the candidates have;
    the anti-join then runs on two small sides.
    """
    hits = filter_by_keys(known.select(key), candidates, key)
    return candidates.join(hits.distinct(), key, "left_anti")
