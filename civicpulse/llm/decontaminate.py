"""Benchmark passages in training documents, found by spaced seeds.

A mask reads some words of a window and ignores the others, so a passage with
replaced words still gives equal hashes where the changes fall in the gaps.
Hashes that documents and benchmark items share are checked on the diagonal
they lie on: enough words must agree around the hit, whatever replaced the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.components import save
from civicpulse.llm.hashing import WordHasher, mix, sequence_hash

# Word positions that count (1) and that are ignored (0). Together they hit every stretch of
# 13 equal words or more in which at least 80% of the words are equal, wherever the others stand.
MASKS = ("11111111", "1110010111", "1110010000111", "1101000011011", "1110101011", "10111111")
SPAN = max(map(len, MASKS))
MIN_WORDS = 13
IDENTITY = 0.8
# Words kept on each side of a stretch of hits, for the check.
REACH = 32
# Size of the filter that documents are held against before any join: 2**25 bits are 4 MB.
FILTER_BITS = 25


def seed_hashes(words: np.ndarray, masks: tuple[str, ...] = MASKS) -> list[np.ndarray]:
    """For each mask, the hash at every position where it fits."""
    found = []
    for number, mask in enumerate(masks, 1):
        n = max(0, len(words) - len(mask) + 1)
        out = np.full(n, number, np.uint64)
        for i, read in enumerate(mask):
            if read == "1":
                out *= np.uint64(0x9E3779B97F4A7C15)
                out += words[i:i + n]
        found.append(mix(out))
    return found


def agreement(doc: np.ndarray, item: np.ndarray, shift: int) -> int:
    """Most equal words of a stretch on one diagonal in which 80% agree.

    ``item[i]`` stands against ``doc[i + shift]``. The stretch begins and ends
    with an equal word; 0 if there is none.
    """
    low, high = max(0, -shift), min(len(item), len(doc) - shift)
    if high <= low:
        return 0
    same = item[low:high] == doc[low + shift:high + shift]
    # A stretch from i to j agrees enough when the running surplus at j is not below that before i.
    surplus = np.r_[0.0, np.cumsum(np.where(same, 1 - IDENTITY, -IDENTITY))]
    count = np.r_[0, np.cumsum(same)]
    reach = np.maximum.accumulate(surplus[::-1])[::-1]
    best = 0
    for i in np.flatnonzero(same):
        j = np.searchsorted(-reach, -(surplus[i] - 1e-9), side="right") - 1
        best = max(best, int(count[j] - count[i]))
    return best


def _item_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = WordHasher()
    for batch in batches:
        for item, text in zip(batch["item_key"], batch["text"]):
            words = hasher.words(text)
            for seeds in seed_hashes(words):
                yield pd.DataFrame({"seed": seeds.view(np.int64), "item_key": item, "item_at": np.arange(len(seeds))})


def _find_passages(bits: np.ndarray):
    """Stretches of documents where seeds pass the filter, with the words around them."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()
        mask = np.uint64(len(bits) * 8 - 1)
        for batch in batches:
            found = []
            for key, text in zip(batch["text_key"], batch["text"]):
                words = hasher.words(text)
                seeds = seed_hashes(words)
                at = [np.flatnonzero(bits[(s & mask) >> np.uint64(3)] >> (s & np.uint64(7)).astype(np.uint8) & 1)
                      for s in seeds]
                hits = np.concatenate([s[i] for s, i in zip(seeds, at)])
                if not len(hits):
                    continue
                place = np.concatenate(at)
                order = np.argsort(place, kind="stable")
                hits, place = hits[order], place[order]
                for part in np.split(np.arange(len(place)), np.flatnonzero(np.diff(place) > REACH) + 1):
                    begin = max(0, place[part[0]] - REACH)
                    near = words[begin:place[part[-1]] + SPAN + REACH]
                    found.append((key, sequence_hash(near), near.view(np.int64),
                                  hits[part].view(np.int64), place[part] - begin))
            yield pd.DataFrame(found, columns=["text_key", "passage", "words", "seeds", "places"])
    return rows


def _checked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hasher = WordHasher()
    for batch in batches:
        items = {text: hasher.words(text).view(np.int64) for text in batch["item_text"].unique()}
        equal = np.array([agreement(doc, items[text], shift) for doc, text, shift in zip(
            batch["words"], batch["item_text"], batch["shift"])], int)
        least = np.array([min(MIN_WORDS, len(items[text])) for text in batch["item_text"]], int)
        batch["n_words"] = equal
        yield batch.loc[equal >= least, ["passage", "item_key", "n_words"]]


def contaminated_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(text_key, item_key, n_words)``: texts that hold a passage of a benchmark text.

    Keys are ``xxhash64`` of the texts. ``n_words`` is the longest agreement.
    """
    items = benchmark.where(benchmark["text"].isNotNull()).select(
        F.xxhash64(benchmark["text"]).alias("item_key"), benchmark["text"].alias("text")).dropDuplicates(["item_key"])
    seeds = save(items.mapInPandas(_item_rows, "seed long, item_key long, item_at long"))
    # The filter has one bit for each seed, in a table of fixed size; a full one only passes more to the join.
    slot = F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1)
    filled = seeds.select(F.shiftright(slot, 3).alias("byte"), F.expr("shiftleft(1, cast(seed & 7 as int))").alias("bit")) \
        .groupBy("byte").agg(F.bit_or("bit").cast("short").alias("bits")).toPandas()
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    bits[filled["byte"].to_numpy(int)] = filled["bits"].to_numpy(np.uint8)
    passages = save(
        docs.where(docs["text"].isNotNull())
        .select(F.xxhash64(docs["text"]).alias("text_key"), docs["text"].alias("text"))
        .mapInPandas(_find_passages(bits), "text_key long, passage long, words array<long>, seeds array<long>, places array<long>"))
    near = passages.groupBy("passage").agg(F.first("words").alias("words"), F.first("seeds").alias("seeds"),
                                           F.first("places").alias("places"))
    hits = near.select("passage", F.inline(F.arrays_zip("seeds", "places")))
    diagonals = hits.join(seeds, hits["seeds"] == seeds["seed"]).select(
        "passage", "item_key", (F.col("places") - F.col("item_at")).alias("shift")).distinct()
    found = (diagonals.join(near.select("passage", "words"), "passage")
             .join(items.withColumnRenamed("text", "item_text"), "item_key")
             .mapInPandas(_checked, "passage long, item_key long, n_words long")
             .groupBy("passage", "item_key").agg(F.max("n_words").alias("n_words")))
    return passages.select("text_key", "passage").distinct().join(found, "passage").groupBy(
        "text_key", "item_key").agg(F.max("n_words").alias("n_words"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, n_words`` for each document that holds a passage of a benchmark item.

    A passage is a stretch of words, in place order, of which at least 80%
    equal those of the item (case and marks after words ignored) and at least
    13 do, or all of an item shorter than that but of eight words or more.
    Null and shorter texts match nothing. Repeated rows give repeated results,
    null ids are returned as they are, and other columns are ignored.
    """
    found = contaminated_texts(docs, benchmark)
    ids = docs.select("doc_id", F.xxhash64(docs["text"]).alias("text_key"))
    items = benchmark.where(benchmark["text"].isNotNull()).select("item_id", F.xxhash64(benchmark["text"]).alias("item_key"))
    return ids.join(found, "text_key").join(items, "item_key").select("doc_id", "item_id", "n_words")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, all columns unchanged."""
    found = contaminated_texts(docs, benchmark).select(F.col("text_key").alias("found_key")).distinct()
    return docs.join(found, F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == found["found_key"], "left_anti")
