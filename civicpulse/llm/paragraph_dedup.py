"""Passages that repeat across documents, by MinHash over all stretches of 50 and of 25 words.

Every 50 consecutive words count as a paragraph, wherever lines break. While that
window slides over a text, the runs with the least hashes in it seldom change, so
a few rows stand for all its positions. Paragraphs that agree in 80% of their
five-word runs differ in one word at most, so one half of them is equal: the halves
have a band of their own, which such paragraphs always share. Paragraphs that share a
band are compared run by run along their texts, and places that hold are joined into classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.components import connected_components, save
from civicpulse.llm.hashing import WordHasher, mix, shingles
from civicpulse.llm.member_filter import MemberFilter
from civicpulse.llm.near_dedup import sequence_hashes

SHINGLE_WORDS = 5
PASSAGE_WORDS = 50
WINDOW_RUNS = PASSAGE_WORDS - SHINGLE_WORDS + 1
SIMILARITY = 0.8
# Bands of whole paragraphs are rare in other texts, so the first text that has one is seldom unlike the rest.
BANDS = 2
BAND_ROWS = 2
_FACTORS = (mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)).reshape(BANDS, BAND_ROWS)
# The band of a half is its run of 13 words with the least hash.
BAND_WORDS = 13
HALF_WORDS = PASSAGE_WORDS // 2
# Bands are counted by their upper 48 bits, which takes less room in the shuffle; later joins use all 64.
_COUNTED = np.uint64(16)
# Texts are hashed together up to about this many words, so that short ones cost little.
PART_WORDS = 1 << 16
# Places are scattered by a factor, so that among equal runs a window keeps one for long.
_PLACE, _SCATTER, _GATHER = (np.uint64(x) for x in (2**31 - 1, 0x1E3779B1, pow(0x1E3779B1, -1, 2**31)))


def least_places(ranks: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """The place of the least of each ``width`` consecutive ranks."""
    least = ranks & ~_PLACE | places.astype(np.uint64) * _SCATTER & _PLACE
    covered = 1
    while covered < width and len(least):
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return (least * _GATHER & _PLACE).astype(np.int64)


def paragraph_bands(words: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, word, band)`` for each change of a band while windows of 50 and of 25 words slide over texts.

    The words of all texts follow one another; ``lengths`` says how many each has.
    Texts under 50 words have no bands.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    if len(words) >= PASSAGE_WORDS:
        lengths = np.asarray(lengths)
        text = np.repeat(np.arange(len(lengths)), lengths)
        first = np.cumsum(lengths) - lengths
        for window, size, bands in ((PASSAGE_WORDS, SHINGLE_WORDS, _FACTORS), (HALF_WORDS, BAND_WORDS, _FACTORS[:1, :1])):
            runs = shingles(words, size)
            places = (np.arange(len(words)) - first[text])[:len(runs)]
            starts = text[:len(text) - window + 1]
            inside = (starts == text[window - 1:]) & (lengths[starts] >= PASSAGE_WORDS)
            owners = starts[inside]
            for band in bands:
                least = [least_places(runs * factor, places, window - size + 1)[inside] for factor in band]
                change = np.ones(len(owners), bool)
                change[1:] = np.any([x[1:] != x[:-1] for x in (owners, *least)], axis=0)
                at, owner = np.stack([x[change] for x in least], 1), owners[change]
                found.append((owner, at[:, 0], sequence_hashes(runs[at + first[owner][:, None]], np.repeat(band[:1], len(at)))))
    return tuple(np.concatenate(x) for x in zip(*found))


def _parts(batch: pd.DataFrame, hasher: WordHasher) -> Iterator[tuple]:
    """Some texts at a time with their words, and ``(text, word, band)`` of all their bands."""
    part, size = [], 0
    for i, (doc_id, text) in enumerate(zip(batch["doc_id"], batch["text"]), 1):
        part.append((doc_id, text, *hasher.spans(text)))
        size += len(part[-1][2])
        if size >= PART_WORDS or i == len(batch):
            yield part, *paragraph_bands(np.concatenate([row[2] for row in part]), [len(row[2]) for row in part])
            part, size = [], 0


def _all_bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = WordHasher()
    for batch in batches:
        for *_, band in _parts(batch, hasher):
            yield pd.DataFrame({"key": (band >> _COUNTED).view(np.int64)})


def _band_places(repeated: MemberFilter) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Repeated bands with their word, and the characters from 50 words before it to 50 after its run."""
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        for batch in batches:
            for part, text_of, at, band in _parts(batch, hasher):
                held = np.flatnonzero(repeated.holds(band >> _COUNTED))
                held = held[np.argsort(text_of[held], kind="stable")]
                out = [np.zeros((0, 5), np.int64)]
                for rows in np.split(held, np.flatnonzero(np.diff(text_of[held])) + 1) if len(held) else []:
                    doc_id, text, words, starts, ends = part[text_of[rows[0]]]
                    first = starts[np.maximum(at[rows] - PASSAGE_WORDS, 0)]
                    last = ends[np.minimum(at[rows] + BAND_WORDS + PASSAGE_WORDS, len(words)) - 1]
                    out.append(np.stack([np.full(len(rows), doc_id), at[rows],
                                         *hasher.positions(text, np.stack([first, last])), band[rows].view(np.int64)], 1))
                yield pd.DataFrame(np.concatenate(out), columns=["doc_id", "at", "start", "end", "band"])
    return places


def compared_texts(texts: DataFrame, chains: DataFrame) -> DataFrame:
    """Rows of ``texts`` that ``chains`` name as ``doc_id`` or ``lead_id``, with a few others."""
    ids = chains.select(F.explode(F.array("doc_id", "lead_id")).alias("doc_id"))
    named = MemberFilter(ids.select(F.xxhash64("doc_id").alias("key")), 2 * chains.count())

    @F.pandas_udf("boolean")
    def is_named(key: pd.Series) -> pd.Series:
        return pd.Series(named.holds(key.to_numpy(np.int64).view(np.uint64)))

    return texts.where(is_named(F.xxhash64("doc_id")))


def shared_stretches(a: np.ndarray, b: np.ndarray, shift: int) -> list[tuple[int, int, int, int]]:
    """``(first, last, first in b, last in b)``: word ranges of ``a`` that stand in ``b``, about ``shift`` words earlier.

    They are made of 50-word windows with a similarity of 0.8 or more over their
    five-word runs, begin and end with an equal run and have 50 words at least.
    A run can lie one word off, as words can be added or missing.
    """
    runs, others = shingles(a, SHINGLE_WORDS), shingles(b, SHINGLE_WORDS)
    if min(len(runs), len(others)) < WINDOW_RUNS:
        return []
    there = np.full(len(runs), -1)
    for off in (shift - 1, shift + 1, shift):
        low, high = max(0, off), min(len(runs), len(others) + off)
        if low < high:
            equal = np.flatnonzero(runs[low:high] == others[low - off:high - off]) + low
            there[equal] = equal - off
    total = np.r_[0, np.cumsum(there >= 0)]
    common = total[WINDOW_RUNS:] - total[:-WINDOW_RUNS]
    alike = np.flatnonzero(common >= SIMILARITY * (2 * WINDOW_RUNS - common))
    if not len(alike):
        return []
    breaks = np.flatnonzero(np.diff(alike) > WINDOW_RUNS)
    found = []
    for first, last in zip(alike[np.r_[0, breaks + 1]], alike[np.r_[breaks, len(alike) - 1]] + WINDOW_RUNS):
        places = np.flatnonzero(there[first:last] >= 0) + first
        ends = places[0], places[-1] + SHINGLE_WORDS, there[places[0]], there[places[-1]] + SHINGLE_WORDS
        if min(ends[1] - ends[0], ends[3] - ends[2]) >= PASSAGE_WORDS:
            found.append(tuple(map(int, ends)))
    return found


def _verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Both places of each passage that a document shares with an earlier one."""
    hasher = WordHasher()
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            words, starts, ends = hasher.spans(row.body)
            lead_words, lead_starts, lead_ends = hasher.spans(row.lead_body)
            first, lead_first = max(row.at - PASSAGE_WORDS, 0), max(row.at - row.shift - PASSAGE_WORDS, 0)
            shift = row.shift - first + lead_first
            for low, high, lead_low, lead_high in shared_stretches(words, lead_words, shift):
                here = hasher.positions(row.body, np.array([starts[low], ends[high - 1]])) + row.start
                there = hasher.positions(
                    row.lead_body, np.array([lead_starts[lead_low], lead_ends[lead_high - 1]])) + row.lead_start
                out.append((row.doc_id, *here, first + low, first + high,
                            row.lead_id, *there, lead_first + lead_low, lead_first + lead_high))
        yield pd.DataFrame(out, columns=[f"{side}_{name}" for side in "ab" for name in _SPAN])


_SPAN = ("doc_id", "start", "end", "first", "last")


def _placed(spans: DataFrame) -> DataFrame:
    """Where the place begins that each span belongs to: overlapping spans are one place.

    ``place`` is that of the spans with the same ``remove``, ``stretch`` that of both kinds.
    """
    # One row per start bounds what a document gathers by its own length.
    spans = spans.groupBy("doc_id", "remove", "start", "first").agg(F.max("end").alias("end"), F.max("last").alias("last"))

    for name, keys in (("place", ["doc_id", "remove"]), ("stretch", ["doc_id"])):
        order = Window.partitionBy(*keys).orderBy("start", "remove")
        reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
        fresh = F.when(F.col("start") >= F.coalesce(reached, F.lit(0)), F.col("start"))
        spans = spans.withColumn(name, fresh).withColumn(name, F.max(name).over(order))
    return spans.withColumn("stretch", F.xxhash64("doc_id", "stretch"))


def shared_spans(docs: DataFrame) -> DataFrame:
    """Pairs of places: a passage (``a_``) and where an earlier document has it (``b_``).

    A band links its documents to the first of them, not to one another, so the
    candidates never outnumber the bands, however many documents share a passage.
    Two documents that are both unlike the first one of every band they share are not joined.
    """
    texts = docs.where(docs["doc_id"].isNotNull() & docs["text"].isNotNull()).select(
        docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    repeated = save(texts.mapInPandas(_all_bands, "key long").groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    # Bands that only one document has can pass the filter, but find no other document to lead them.
    known = MemberFilter(repeated, repeated.count())
    bands = save(texts.mapInPandas(_band_places(known), "doc_id long, at int, start int, end int, band long"))
    # Saved, so that both sides of the join are plain shuffles and Spark can split a frequent band.
    leaders = save(bands.groupBy("band").agg(
        F.min(F.struct("doc_id", "at", "start", "end")).alias("lead"), F.max("doc_id").alias("top")).where(
        "top > lead.doc_id").drop("top"))
    # Hits at one distance between two texts are verified together.
    chains = save(bands.join(leaders, "band").where("doc_id > lead.doc_id")
              .groupBy("doc_id", F.col("lead.doc_id").alias("lead_id"), (F.col("at") - F.col("lead.at")).alias("shift"))
              .agg(F.min("at").alias("at"), F.min("start").alias("start"), F.max("end").alias("end"),
                   F.min("lead.start").alias("lead_start"), F.max("lead.end").alias("lead_end")))

    def cut(text: str, start: str, end: str) -> Column:
        return F.substring(text, F.col(start) + 1, F.col(end) - F.col(start))

    texts = compared_texts(texts, chains)
    own = chains.join(texts, "doc_id").withColumn("body", cut("text", "start", "end")).drop("text", "end")
    # The texts keep their column names, so both joins read one shuffle of them.
    both = own.alias("own").join(texts.alias("lead"), F.col("own.lead_id") == F.col("lead.doc_id")).select(
        "own.*", cut("lead.text", "lead_start", "lead_end").alias("lead_body")).drop("lead_end")
    types = ", ".join(f"{side}_{name} long" for side in "ab" for name in _SPAN)
    return both.mapInPandas(_verified, types)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every place of every passage of 50 words or more that two or more of ``docs (doc_id, text)`` share.

    Returns ``doc_id, start, end`` (code points, end exclusive), ``n_words``,
    ``passage_id`` (one for each class of places joined by shared passages),
    ``n_places`` and ``remove``: true where a document with a smaller id has the
    passage. What is left after removal holds every passage once. Copies may
    differ in case, spacing, line breaks and marks, and in words as long as
    80% of the five-word runs in each 50 words agree. A place that later
    documents repeat has ``remove`` false; it can overlap one with true if its
    document repeats an earlier one there. Rows without a ``doc_id`` or a text have no result
    rows, and repeats within one ``doc_id`` don't count; other columns are ignored.
    """
    spans = save(shared_spans(docs))
    sides = [spans.select(*[F.col(f"{side}_{name}").alias(name) for name in _SPAN], F.lit(side == "a").alias("remove"))
             for side in "ab"]
    placed = save(_placed(sides[0].union(sides[1])))
    linked = spans
    for side in "ab":
        linked = linked.join(placed.where(F.col("remove") == (side == "a")).select(
            F.col("doc_id").alias(f"{side}_doc_id"), F.col("start").alias(f"{side}_start"), F.col("stretch").alias(side)),
            [f"{side}_doc_id", f"{side}_start"])
    # A document's two kinds of place belong together where they overlap, as one stretch.
    roots = connected_components(linked.select("a", "b"))
    places = placed.groupBy("doc_id", "remove", F.col("place").alias("start")).agg(
        F.max("end").alias("end"), (F.max("last") - F.min("first")).alias("n_words"), F.min("stretch").alias("node"))
    classed = places.join(roots, "node").withColumnRenamed("root", "passage_id")
    sizes = classed.groupBy("passage_id").agg(F.count("*").alias("n_places"))
    return classed.join(sizes, "passage_id").select("doc_id", "start", "end", "n_words", "passage_id", "n_places", "remove")
