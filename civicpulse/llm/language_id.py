"""Language identification by averaged subword embeddings.

Every run of one to four letters of a word is hashed to an embedding; the mean of a text's
embeddings goes through a linear softmax. Both are trained together by stochastic
gradient descent on a bounded sample. Documents set aside from it calibrate the
scores and the score below which a prediction should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.hashing import mix

UNKNOWN = "und"
SAMPLE_ROWS = 2_000
BUCKETS = 1 << 14
DIMENSIONS = 16
LONGEST_RUN = 4
EPOCHS = 10
BATCH = 32
# Share of right predictions that the accepted ones should reach on the calibration documents.
PRECISION = 0.99
# Letters of a text that are hashed at once.
BLOCK_CHARS = 1 << 20

_LETTER = np.array([chr(i).isalpha() for i in range(1 << 16)])


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def subword_counts(text: str | None) -> np.ndarray:
    """How often each bucket is hit by the letter runs of a text's words; word edges count as letters."""
    counts = np.zeros(BUCKETS, np.int64)
    letters = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letters = np.where(_LETTER[np.minimum(letters, 0xFFFF)] | (letters > 0xFFFF), letters, 0)
    letters = np.r_[np.uint32(0), letters[(letters != 0) | np.r_[True, letters[:-1] != 0]], np.uint32(0)]
    for start in range(0, len(letters), BLOCK_CHARS):
        block = letters[start:start + BLOCK_CHARS + LONGEST_RUN - 1].astype(np.uint64)
        runs, inside = np.zeros(len(block), np.uint64), np.ones(len(block), bool)
        for size in range(1, LONGEST_RUN + 1):
            n = min(len(block) - size + 1, BLOCK_CHARS)
            if n <= 0:
                break
            # A word edge can only be a run's first or last letter.
            if size > 2:
                inside = inside[:n] & (block[size - 2:size - 2 + n] != 0)
            runs = runs[:n] * np.uint64(0x9E3779B97F4A7C15) + block[size - 1:size - 1 + n]
            kept = runs[inside[:n] & (runs != 0)]
            counts += np.bincount((mix(kept + np.uint64(size)) >> np.uint64(50)).astype(np.int64), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """``logits`` holds each bucket's share in each label's logit: its embedding times the softmax weights."""

    labels: list[str]
    logits: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    threshold: float = 0.0

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Probability of each label."""
        logits = self.sharpness * (counts @ self.logits / max(counts.sum(), 1) + self.bias)
        return _softmax(logits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def fit(counts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, priors: dict[str, float]) -> LanguageModel:
    """Train on texts given as ``(buckets, counts)``; every fifth one calibrates.

    The sample holds each label about equally often; ``priors`` are the labels'
    true shares, which the bias is set back to.
    """
    names = sorted(set(map(str, labels)))
    if not names:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1)), np.zeros(1))
    wanted = np.searchsorted(names, labels)
    pick = np.random.default_rng(0)
    table = pick.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = np.zeros((DIMENSIONS, len(names))), np.zeros(len(names))
    weights += pick.normal(0, 0.1, weights.shape)
    training = np.flatnonzero(np.arange(len(labels)) % 5 != 4)
    for epoch in range(EPOCHS):
        rate = 1 - epoch / EPOCHS
        for batch in np.array_split(pick.permutation(training), -(-len(training) // BATCH)):
            texts = [counts[i] for i in batch]
            shares = [n / max(n.sum(), 1) for _, n in texts]
            means = np.stack([s @ table[b] for (b, _), s in zip(texts, shares)])
            errors = _softmax(means @ weights + bias)
            errors[np.arange(len(batch)), wanted[batch]] -= 1
            slopes = errors @ weights.T
            weights -= rate * means.T @ errors / len(batch)
            bias -= rate * 0.1 * errors.mean(0)
            # Each text touches its own buckets only; the step allows for the share of a bucket being small.
            for (buckets, _), s, slope in zip(texts, shares, slopes):
                table[buckets] -= rate * 10 / len(batch) * np.outer(s * len(s) ** 0.5, slope)
    sampled = np.bincount(wanted, minlength=len(names)) / len(wanted)
    bias += np.log([priors[name] for name in names]) - np.log(sampled)
    return calibrate(LanguageModel(names, table @ weights, bias), [counts[i] for i in range(4, len(labels), 5)], wanted[4::5])


def calibrate(model: LanguageModel, counts: list[tuple[np.ndarray, np.ndarray]], wanted: np.ndarray) -> LanguageModel:
    """Set the sharpness that makes ``wanted`` likeliest, then the lowest score whose predictions are right enough."""
    if not len(wanted):
        return model
    logits = np.stack([n @ model.logits[b] / max(n.sum(), 1) for b, n in counts]) + model.bias
    at = np.arange(len(wanted))
    # As if one more text had been predicted wrongly, so that a faultless sample claims no certainty.
    doubt = 1 / (len(wanted) + 2)

    def likelihood(sharpness: float) -> float:
        right = _softmax(sharpness * logits)[at, wanted]
        return float(((1 - doubt) * np.log(right + 1e-12) + doubt * np.log(1 - right + 1e-12)).sum())

    model.sharpness = float(max(np.geomspace(0.1, 10, 41), key=likelihood))
    scores = _softmax(model.sharpness * logits)
    best, order = scores.max(1), np.argsort(-scores.max(1), kind="stable")
    precise = np.cumsum((scores.argmax(1) == wanted)[order]) >= PRECISION * (at + 1)
    model.threshold = float(best[order][np.flatnonzero(precise).max()]) if precise.any() else 1.0
    return model


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on at most ``sample_rows`` rows of ``docs (doc_id, text, lang)`` with a language and a letter.

    They are picked by a hash of their id, so that every language has about as
    many. Only counts of buckets reach the driver.
    """
    known = docs.where(docs["lang"].isNotNull() & docs["text"].rlike(r"\p{L}")).select("doc_id", "text", "lang")
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)).cast("double")
    picked = known.select("doc_id", "lang").where("doc_id is not null").join(sizes, "lang").orderBy(
        chance * F.col("size"), "doc_id").select("doc_id").limit(sample_rows).distinct()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [subword_counts(t) for t in batch["text"]]
            buckets = [np.flatnonzero(c) for c in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"], "buckets": [b.astype("<u2").tobytes() for b in buckets],
                                "counts": [c[b].astype("<u4").tobytes() for c, b in zip(found, buckets)]})

    kind = known.schema["doc_id"].dataType.simpleString()
    sample = known.join(F.broadcast(picked), "doc_id", "left_semi").mapInPandas(
        rows, f"doc_id {kind}, lang string, buckets binary, counts binary").limit(sample_rows).toPandas()
    sample = sample.sort_values(["doc_id", "lang"], ignore_index=True)
    total = {r["lang"]: r["size"] for r in sizes.join(F.broadcast(known.sparkSession.createDataFrame(
        [(x,) for x in sorted(set(sample["lang"]))], "lang string")), "lang", "left_semi").collect()}
    counts = [(np.frombuffer(b, "<u2").astype(int), np.frombuffer(n, "<u4").astype(float)) for b, n in zip(sample["buckets"], sample["counts"])]
    return fit(counts, sample["lang"].to_numpy(str), {lang: n / sum(total.values()) for lang, n in total.items()})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted`` for column ``text``.

    ``score`` is the calibrated probability of the predicted language, and a
    prediction is ``accepted`` from the score on at which nearly all are right.
    Null texts and texts without a letter are ``und`` with score 0. All rows and
    columns stay; columns of the same names are replaced.
    """
    def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            out = []
            for text in batch:
                scores = model.scores(subword_counts(text)) if has_letter(text) else None
                out.append((UNKNOWN, 0.0, False) if scores is None else (
                    model.labels[scores.argmax()], float(scores.max()), bool(scores.max() >= model.threshold)))
            yield pd.DataFrame(out, columns=["lang_pred", "score", "accepted"])

    found = F.pandas_udf(predicted, "lang_pred string, score double, accepted boolean")
    names = ("lang_pred", "score", "accepted")
    return docs.select(*[docs[c] for c in docs.columns if c.lower() not in names], found(docs["text"]).alias("_found")).select(
        *[c for c in docs.columns if c.lower() not in names], *[F.col(f"_found.{c}") for c in names])


def fold(doc_id: Column, folds: int = 4) -> Column:
    """Fixed fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
