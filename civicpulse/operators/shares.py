"""Pattern shares: how many rows of a group match each text pattern, in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.numbers import percent_scaled_first
from civicpulse.functions.predicates import contains_text

# Description fragments of the two auto-crime patterns, keyed by output prefix.
AUTO_CRIME_PATTERNS = (("stolen", "STOLEN AUTOMOBILE"), ("theft", "THEFT FROM LOCKED AUTO"))


def pattern_counts(df: DataFrame, by: Sequence[str | Column], text: str,
                   patterns: Sequence[tuple[str, str]] = AUTO_CRIME_PATTERNS,
                   ignore_case: bool = False) -> DataFrame:
    """Per group: ``<name>_count`` rows matching each pattern and ``total_count`` rows.

    A row may match several patterns; a null text matches none. All counts
    come from one aggregate, combined map-side before the shuffle.
    """
    aggs = [F.count_if(contains_text(text, fragment, ignore_case)).alias(f"{name}_count")
            for name, fragment in patterns]
    aggs.append(F.count(F.lit(1)).alias("total_count"))
    return df.groupBy(*by).agg(*aggs)


def pattern_share(df: DataFrame, by: Sequence[str | Column], text: str,
                  patterns: Sequence[tuple[str, str]] = AUTO_CRIME_PATTERNS,
                  ignore_case: bool = False) -> DataFrame:
    """``pattern_counts`` plus ``<name>_pct = count * 100 / total``, unrounded."""
    counts = pattern_counts(df, by, text, patterns, ignore_case)
    return counts.withColumns({f"{name}_pct": percent_scaled_first(f"{name}_count", "total_count")
                               for name, _ in patterns})
