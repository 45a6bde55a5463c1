"""How the wording of each source differs from other sources and from its language.

Only terms in several documents of a language are compared. They are found by
refining byte prefixes: a prefix in too few documents takes all terms that start
with it out of the next, longer level, until only whole terms are left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.components import save
from civicpulse.llm.member_filter import MemberFilter, combined, member_filter
from civicpulse.llm.tokens import TextBytes, column_hashes, numbered, rows, text_blocks

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Bytes of the first prefixes, and how many times longer those of each next level are.
PREFIX_BYTES = 6
GROWTH = 8
# Counts of terms that a task compares together.
BLOCK_COUNTS = 200_000

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def _count_prefixes(parents: MemberFilter | None, last: int, length: int) -> Callable:
    """Documents of each language that hold a term with the prefix; ``whole`` marks prefixes that are the term itself."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            text = TextBytes(batch["text"], lower=True)
            starts, ends, owners = text.words(_LETTER)
            langs = batch["lang"].dictionary_encode()
            lang_of = langs.indices.to_numpy().astype(np.int64)
            if parents is not None:
                above = text.hashes(starts, np.minimum(starts + last, ends))
                held = (ends - starts >= last) & parents.holds(combined(column_hashes(langs.dictionary)[lang_of[owners]], above))
                starts, ends, owners = starts[held], ends[held], owners[held]
            whole, ends = ends - starts < length, np.minimum(ends, starts + length)
            prefixes, places = numbered(text.hashes(starts, ends) ^ whole)
            once = numbered(owners * len(places) + prefixes)[1]  # each prefix of a text counts once
            items, found = numbered(lang_of[owners[once]] * len(places) + prefixes[once])
            of = once[found]
            yield rows(lang=langs.dictionary.take(pa.array(lang_of[owners[of]])),
                       prefix=text.strings(starts[places], ends[places], pa.binary()).take(pa.array(prefixes[of])),
                       whole=whole[of], n=np.bincount(items, minlength=len(found)))
    return count


def frequent_terms(texts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(lang, term)`` of the terms in at least ``min_documents`` rows of ``texts (lang, text)`` of a language."""
    parents, last, length, kept = None, 0, PREFIX_BYTES, []
    while True:
        counted = texts.select("lang", "text").mapInArrow(
            _count_prefixes(parents, last, length), "lang string, prefix binary, whole boolean, n long")
        level = save(counted.groupBy("lang", "prefix", "whole").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents))
        kept.append(level.where("whole").select("lang", F.col("prefix").cast("string").alias("term")))
        unfinished = level.where("not whole").select("lang", "prefix")
        if unfinished.isEmpty():
            return reduce(DataFrame.union, kept)
        parents, last, length = member_filter(unfinished), length, length * GROWTH


def _count_terms(kept: MemberFilter) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            text = TextBytes(batch["text"], lower=True)
            starts, ends, owners = text.words(_LETTER)
            hashes, langs = text.hashes(starts, ends), column_hashes(batch["lang"])
            held = kept.holds(combined(langs[owners], hashes))
            owners, (terms, places) = owners[held], numbered(hashes[held])
            groups, first = numbered(combined(langs, column_hashes(batch["source"])))
            counted, found = numbered(groups[owners] * len(places) + terms)
            group = pa.array(first[groups[owners[found]]])
            yield rows(lang=batch["lang"].take(group), source=batch["source"].take(group),
                       term=text.strings(starts[held][places], ends[held][places]).take(pa.array(terms[found])),
                       n=np.bincount(counted, minlength=len(found)))
    return count


def _share(n: str) -> Column:
    """One more than the billionths that a count is of its group's total, each term counted once more."""
    return F.expr(f"1 + (cast(1000000000 as decimal(10,0)) * cast({n} + 1 as decimal(18,0))) div "
                  "cast(greatest(total + n_terms, 1) as decimal(18,0))")


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _sums(of: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Exact sums of ``values`` by the sorted group numbers ``of``."""
    running = np.r_[0, np.cumsum(values)]
    return running[np.searchsorted(of, np.arange(n), "right")] - running[np.searchsorted(of, np.arange(n))]


def compare_sources(block: pd.DataFrame) -> pd.DataFrame:
    """For each two sources, the divergence summed over the terms of a block.

    Rows hold ``source, term, p``; a row without a term gives the ``p`` of all
    terms that the source lacks. Only held terms are gone through, for each source once.
    """
    block = block.sort_values("source", ignore_index=True)
    lacking = block[block["term"].isna()]
    sources, rest = lacking["source"].to_numpy(), lacking["p"].to_numpy()
    held = block[block["term"].notna()]
    terms, names = pd.factorize(held["term"])
    of, p = np.searchsorted(sources, held["source"].to_numpy()), held["p"].to_numpy()
    n_terms, sizes, parts = len(names), np.bincount(of, minlength=len(sources)), []
    for i, source in enumerate(sources):
        own = of == i
        shares = np.full(n_terms, rest[i])
        shares[terms[own]] = p[own]
        here = shares[terms]
        values, times = np.unique(shares, return_counts=True)
        # Over all terms as if the other source lacked them, mended where it holds them.
        total = (divergence(values[None, :], rest[:, None]) * times).sum(1)
        total += _sums(of, divergence(here, p) - divergence(here, rest[of]), len(sources))
        parts.append(pd.DataFrame({"source": source, "item": sources, "value": total})[sources != source])
    return pd.concat(parts) if parts else pd.DataFrame({"source": [], "item": [], "value": []})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source within each language of ``docs``.

    ``docs`` has ``text, lang, source``; null counts as empty. Terms are runs of
    letters, with all non-ASCII characters as letters and A-Z as a-z. A term's share
    ``p`` in a group is one more than the billionths of its count there, with one
    added to every count. Part ``pair`` compares a source with every other one of
    its language: ``value`` sums ``(p - q) ** 2 // q`` over all kept terms, ``q``
    being the other's share. Part ``term`` lists up to ``top_terms`` terms that the
    source uses more than the whole language does, by the same measure. Ranks start
    at 1; ties go by the item's bytes. Repeated rows count again; other columns are ignored.
    """
    texts = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = save(frequent_terms(texts, min_documents))
    counts = save(texts.mapInArrow(_count_terms(member_filter(kept)), "lang string, source string, term string, n long")
                  .groupBy("lang", "source", "term").agg(F.sum("n").alias("n")).join(kept, ["lang", "term"], "left_semi"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("n_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = save(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                  .join(sizes, "lang", "left").na.fill(0, ["total", "n_terms"]))
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "term", "n", _share("n").alias("p"))

    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(
        groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("n_terms").alias("n_terms")), "lang").select(
        "lang", "term", _share("n").alias("q"))
    terms = shares.join(in_lang, ["lang", "term"]).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

    blocks = -(-counts.count() // BLOCK_COUNTS) or 1
    lacking = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), _share("0").alias("p"),
                            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    placed = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block")).union(lacking)

    def compare(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return compare_sources(block).assign(lang=key[0])[["lang", "source", "item", "value"]]

    pairs = placed.groupBy("lang", "block").applyInPandas(
        lambda key, block: compare(key, block), "lang string, source string, item string, value long").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))
