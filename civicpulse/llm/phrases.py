"""The strongest phrases of each language, by best-first search.

A phrase of two or three words scores by how much oftener its parts stand
together than alone. Two-word phrases are counted first. As prefixes they bound
the scores of all phrases that extend them, so longer phrases are counted from
the highest bound down, and only until no uncounted one can change the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.components import save
from civicpulse.llm.member_filter import MemberFilter, combined, member_filter
from civicpulse.llm.tokens import TextBytes, column_hashes, numbered, rows, text_blocks

MIN_COUNT = 10
PHRASES = 2000
# A phrase goes if a longer one holds it in this percentage of its places.
COVERED_PERCENT = 50
# Two-word phrases in the first frontier, for each phrase wanted; later frontiers grow by the same factor.
FRONTIER = 4

# Bytes that end a piece of text, and those of words.
_ENDS = np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_WORD = ~_ENDS
_WORD[list(b" \t")] = False


class Words:
    """The words of a block of texts in order: their codes, hashes and languages."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        text = TextBytes(batch["text"], lower=True)
        starts, ends, owners = text.words(_WORD)
        piece = np.r_[0, np.cumsum(_ENDS[text.data])][starts]
        self.hashes = text.hashes(starts, ends)
        self.codes, places = numbered(self.hashes)
        self.vocabulary = text.strings(starts[places], ends[places])
        langs = batch["lang"].dictionary_encode()
        self.langs, self.lang_names = langs.indices.to_numpy()[owners].astype(np.int64), langs.dictionary
        self.lang_hashes = column_hashes(self.lang_names)[self.langs]
        # Whether each word is followed by the next one in the same piece of the same text.
        self.joined = (piece[:-1] == piece[1:]) & (owners[:-1] == owners[1:])

    def pairs(self) -> np.ndarray:
        """A hash of each word with the next one and their language."""
        return combined(self.lang_hashes[:-1], self.hashes[:-1], self.hashes[1:])

    def counts(self, at: np.ndarray, size: int) -> pa.RecordBatch:
        """How often each phrase of ``size`` words begins at the places ``at``."""
        phrases = self.langs[at]
        columns = []
        for k in range(size):
            columns.append(self.codes[at + k])
            phrases = numbered(phrases * len(self.vocabulary) + columns[k])[0]
        _, places = numbered(phrases)
        return rows(lang=self.lang_names.take(pa.array(self.langs[at][places])),
                    **{name: self.vocabulary.take(pa.array(c[places])) for name, c in zip("xyz", columns)},
                    n=np.bincount(phrases, minlength=len(places)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in map(Words, text_blocks(batches)):
        yield words.counts(np.arange(len(words.codes)), 1)


def _count_pair_keys(frequent: MemberFilter) -> Callable:
    """Counts of pairs of frequent words by their hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in map(Words, text_blocks(batches)):
            often = frequent.holds(combined(words.lang_hashes, words.hashes))
            keys = words.pairs()[words.joined & often[:-1] & often[1:]]
            codes, places = numbered(keys)
            yield rows(key=keys[places].view(np.int64), n=np.bincount(codes, minlength=len(places)))
    return count


def _count_pairs(likely: MemberFilter) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in map(Words, text_blocks(batches)):
            yield words.counts(np.flatnonzero(words.joined & likely.holds(words.pairs())), 2)
    return count


def _count_triples(prefixes: MemberFilter, frequent: MemberFilter, leading: MemberFilter) -> Callable:
    """Counts of three-word phrases that extend a prefix of the frontier or end with a leading pair."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in map(Words, text_blocks(batches)):
            pairs = words.pairs()
            often = frequent.holds(pairs) & words.joined
            wanted = often[:-1] & often[1:] & (prefixes.holds(pairs[:-1]) | leading.holds(pairs[1:]))
            yield words.counts(np.flatnonzero(wanted), 3)
    return count


def _counts(texts: DataFrame, count: Callable, *words: str) -> DataFrame:
    schema = "".join(f"{c} string, " for c in ("lang", *words)) + "n long"
    return texts.mapInArrow(count, schema).groupBy("lang", *words).agg(F.sum("n").alias("a"))


def per_million(a: str, b: str, left: str, right: str) -> Column:
    """``floor(1000000 * a * b / (left * right))``, exact for counts of up to 15 digits."""
    a, b, left, right = (f"cast({x} as decimal(15,0))" for x in (a, b, left, right))
    return F.expr(f"(cast(1000000 as decimal(7,0)) * {a} * {b}) div ({left} * {right})")


def _weakest_cut(phrases: DataFrame) -> DataFrame:
    """Three-word phrases with the counts and score of their lowest-scoring cut, the first of equal ones."""
    cuts = [F.struct(per_million("a", "a", left, right).alias("score"), F.lit(k).alias("k"),
                     F.col(left).alias("l"), F.col(right).alias("r"))
            for k, (left, right) in enumerate([("x_count", "yz_count"), ("xy_count", "z_count")])]
    return phrases.withColumn("cut", F.least(*cuts)).select("lang", "x", "y", "z", "a", "cut.l", "cut.r", "cut.score")


def _frontier(pairs: DataFrame, width: int) -> DataFrame:
    """``(lang, level)``: the score of each language's pair number ``width``; 0 if it has fewer."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
    return pairs.select("lang", "score", rank.alias("rank")).where(F.col("rank") <= width).groupBy("lang").agg(
        F.when(F.count("*") == width, F.min("score")).otherwise(0).alias("level"))


def top_phrases(docs: DataFrame, limit: int = PHRASES, min_count: int = MIN_COUNT, frontier: int = FRONTIER) -> DataFrame:
    """The ``limit`` best phrases of each language in ``docs (text, lang)``.

    Returns ``lang, rank, phrase, a, l, r, n, score``. Phrases are two or three
    words within a piece of text, pieces end at ``. , ; : ! ?`` and line breaks,
    and A-Z count as a-z. ``a`` is how often the phrase occurs, ``l`` and ``r`` how
    often its parts do when it is cut where that scores least, ``n`` how many words
    the language has, and ``score`` is ``floor(1000000 * a * a / (l * r))``. Phrases
    under ``min_count`` are left out, and so are those found inside one longer phrase
    half the time or more. Equal scores are ordered by count, then by phrase. Null texts hold
    nothing, null languages count as ``und``, repeated rows count again and
    other columns are ignored.
    """
    texts = docs.select(F.coalesce(docs["lang"], F.lit("und")).alias("lang"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    words = save(_counts(texts, _count_words, "x"))
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    often = words.where(F.col("a") >= min_count)
    # Most pairs are rare. Their hashes are counted first, so that only pairs that may be frequent travel as text.
    likely = save(texts.mapInArrow(_count_pair_keys(member_filter(often.select("lang", "x"))), "key long, n long")
                  .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("key"))
    counted = _counts(texts, _count_pairs(MemberFilter(likely, likely.count())), "x", "y").where(F.col("a") >= min_count)
    pairs = save(counted.join(often.select("lang", "x", F.col("a").alias("l")), ["lang", "x"])
                 .join(often.select("lang", F.col("x").alias("y"), F.col("a").alias("r")), ["lang", "y"])
                 .select("lang", "x", "y", "a", "l", "r", per_million("a", "a", "l", "r").alias("score"),
                         per_million("a", "1", "l", "1").alias("bound")))
    frequent = member_filter(pairs.select("lang", "x", "y"))
    heads = pairs.select("lang", "x", "y", F.col("a").alias("xy_count"), F.col("l").alias("x_count"))
    tails = pairs.select("lang", F.col("x").alias("y"), F.col("y").alias("z"), F.col("a").alias("yz_count"), F.col("r").alias("z_count"))

    left, width, settled = pairs, frontier * limit, []
    while True:
        # No phrase that extends a pair scores above the pair's bound. So once all pairs bounded by
        # ``level`` or more are extended, every phrase that scores that much is known.
        known = save(left.join(_frontier(left, width), "lang"))
        prefixes, leading = known.where("bound >= level"), known.where("score >= level")
        triples = save(_weakest_cut(
            _counts(texts, _count_triples(member_filter(prefixes.select("lang", "x", "y")), frequent, member_filter(leading.select("lang", "x", "y"))), "x", "y", "z")
            .where(F.col("a") >= min_count).join(heads, ["lang", "x", "y"]).join(tails, ["lang", "y", "z"])))
        covered = triples.select("lang", "x", "y", F.col("a").alias("longer")).union(
            triples.select("lang", "y", "z", "a")).groupBy("lang", "x", "y").agg(F.max("longer").alias("longer"))
        kept = leading.join(covered, ["lang", "x", "y"], "left").where(
            F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a")))
        levels = known.select("lang", "level").distinct()
        found = kept.select("lang", "level", F.concat_ws(" ", "x", "y").alias("phrase"), "a", "l", "r", "score").union(
            triples.join(levels, "lang").where("score >= level").select(
                "lang", "level", F.concat_ws(" ", "x", "y", "z"), "a", "l", "r", "score"))
        best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = save(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit))
        done = ranked.groupBy("lang").agg(F.count("*").alias("found"), F.min("level").alias("level"))
        open_langs = levels.where("level > 0").join(done.where(F.col("found") == limit), "lang", "left_anti").select("lang")
        settled.append(ranked.join(open_langs, "lang", "left_anti"))
        if open_langs.isEmpty():
            break
        left, width = save(left.join(open_langs, "lang", "left_semi")), width * frontier
    return reduce(DataFrame.union, settled).join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
