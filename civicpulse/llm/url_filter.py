"""URL filters: host and path rules, and lists of single URLs behind a Bloom filter."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has at most this many blocks of 64 bits, so its table is below 2 MB for any list.
FILTER_BLOCKS = 1 << 16

# (verdict, host and path): a rule covers the host, its subdomains and every path it begins.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, ``www.``, query, fragment and closing slashes."""
    host, path = url_parts(url)
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that covers a URL, as a struct of ``verdict`` and ``rule``; null if none does."""
    choice = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        choice = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(choice)
    return choice


def _block(url: Column) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(FILTER_BLOCKS)).cast("int")


def _bits(url: Column) -> Column:
    """Four of the 64 bits of a URL's block."""
    picked = F.xxhash64(url, F.lit("bits"))
    places = [F.shiftright(picked, 6 * i).bitwiseAND(63).cast("int") for i in range(4)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in places]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def mark_listed(rows: DataFrame, url: str, listed: DataFrame) -> DataFrame:
    """Add ``is_listed`` to ``rows``: whether column ``url`` is in ``listed (url)``.

    Both hold canonical URLs. Rows that a blocked Bloom filter of the list turns
    down are settled where they are; only possible hits are shuffled, to a join
    that decides them exactly. Null is never listed.
    """
    known = listed.select(F.col("url").alias("listed_url")).where("listed_url is not null").distinct()
    blocks = known.groupBy(_block(F.col("listed_url")).alias("filter_block")).agg(
        F.bit_or(_bits(F.col("listed_url"))).alias("filter_bits"))
    bits = _bits(rows[url])
    probed = rows.join(F.broadcast(blocks), _block(rows[url]) == blocks["filter_block"], "left").withColumn(
        "possible", F.coalesce(F.col("filter_bits").bitwiseAND(bits) == bits, F.lit(False)))
    hits = probed.where("possible").join(known.hint("shuffle_hash"), F.col(url) == F.col("listed_url"), "left")
    return hits.select(*rows.columns, F.col("listed_url").isNotNull().alias("is_listed")).union(
        probed.where("not possible").select(*rows.columns, F.lit(False)))


def judge_urls(pages: DataFrame, blocked: DataFrame, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages (page_id, url)``.

    The longest rule that covers the URL decides. Without one, a URL of
    ``blocked (url)`` is blocked and any other allowed; ``rule`` is then null.
    The list may hold URLs in any form: both sides are made canonical. A null or
    malformed URL has an empty host and path and is allowed. Repeated rows stay,
    and other columns of either table are ignored.
    """
    host, path = url_parts(pages["url"])
    parts = pages.select(pages["page_id"].alias("page_id"), host.alias("host"), path.alias("path"),
                         canonical_url(pages["url"]).alias("canonical"))
    listed = blocked.select(canonical_url(blocked["url"]).alias("url")).where("url != ''")
    marked = mark_listed(parts, "canonical", listed)
    ruled = marked.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    return ruled.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                        F.coalesce("fit.verdict", F.when(F.col("is_listed"), "block").otherwise("allow")).alias("verdict"))
