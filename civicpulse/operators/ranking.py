"""Leaders and top-k lists per group.

Every ranking counts first (a partial aggregate combines rows map-side, so a
hot key is reduced before the shuffle) and ranks the much smaller count table.
Ties are broken the same way everywhere: count descending, then label
ascending with null last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per combination of ``keys`` (nulls form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_label(counts: DataFrame, by: Sequence[str], label: str, count: str = "count",
              total: str | None = "total_count") -> DataFrame:
    """The leading label per group of ``by`` in a table of counts.

    One aggregate: ``min_by`` over (-count, label is null, label) picks the
    winner, ``max`` gives its count and ``sum`` the group total, so there is
    no window and no self-join.
    """
    order = F.struct((-F.col(count)).alias("c"), F.col(label).isNull().alias("n"),
                     F.col(label).alias("l"))
    aggs = [F.min_by(F.col(label), order).alias(label), F.max(count).alias(count)]
    if total:
        aggs.append(F.sum(count).cast("long").alias(total))
    return counts.groupBy(*by).agg(*aggs)


def top_k(counts: DataFrame, by: Sequence[str], label: str, k: int, count: str = "count",
          rank: str = "rank") -> DataFrame:
    """The ``k`` leading labels per group, numbered 1..k in ``rank``.

    ``row_number`` with a ``rank <= k`` filter is planned as a group limit
    that also trims each map-side partition before the shuffle.
    """
    order = Window.partitionBy(*by).orderBy(F.col(count).desc(), F.col(label).asc_nulls_last())
    return counts.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= k)


def top_k_with_total(rows: DataFrame, by: str, label: str, k: int, count: str = "count",
                     total: str = "total_count", rank: str = "rank") -> DataFrame:
    """The ``k`` leading labels per group of ``rows``, each with the group's row count over all labels.

    Labels and groups are counted in one scan by grouping sets. A group's total
    sorts before its labels, so the same group limit as in ``top_k`` keeps it, and
    only ``k + 1`` rows of a group ever meet in one task.
    """
    counts = rows.groupingSets([[by, label], [by]], by, label).agg(
        F.count(F.lit(1)).alias(count), F.grouping(label).alias("_whole"))
    group = Window.partitionBy(by)
    order = group.orderBy(F.col("_whole").desc(), F.col(count).desc(), F.col(label).asc_nulls_last())
    leading = counts.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k + 1)
    return leading.withColumn(total, F.max(count).over(group)).where(F.col("_whole") == 0).select(
        by, label, count, total, (F.col("_place") - 1).alias(rank))


def ranked_array(fields: Sequence[tuple[str, str]], rank: str = "rank") -> Column:
    """Aggregate expression folding ranked rows into an array of structs in rank order.

    ``fields`` maps output struct field names to columns. Used after ``top_k``,
    so each group's list holds at most k entries.
    """
    packed = F.struct(F.col(rank).alias("_r"), *[F.col(c).alias(n) for n, c in fields])
    ordered = F.array_sort(F.collect_list(packed))
    names = [n for n, _ in fields]
    return F.transform(ordered, lambda s: F.struct(*[s[n].alias(n) for n in names]))
