"""A text-quality classifier learned from good examples and unlabelled text alone.

No bad examples are needed: the risk over negatives is what the unlabelled texts
cost less the share of it that positives explain, held at zero or above so that
the model can't fit noise. That share, the class prior, is estimated first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
THRESHOLD = 0.3
BINS = 10

_CLASSES = np.zeros((256, 8), np.float32)
for _column, _bytes in enumerate((
        range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:'\"()-?", b"#*$%&|<>!@^~=+_{}[]\\/`",
        range(128, 256))):
    _CLASSES[list(_bytes), _column] = 1


def text_features(text: str | None) -> np.ndarray:
    """Length, kinds of characters and repetition of a text; all zero for null or blank."""
    words = (text or "").split()
    if not words:
        return np.zeros(18, np.float32)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shares = np.bincount(data, minlength=256) @ _CLASSES / len(data)
    lines = [line for line in text.split("\n") if line.strip()]
    n = len(words)
    again = sum(map(str.__eq__, words, words[1:]))
    pairs = set(zip(words, words[1:]))
    plain = sum(map(str.isalpha, words))
    return np.array([
        *shares, shares[1] / (shares[0] + shares[1] + 1e-3), np.log1p(n), len(data) / n, len(set(words)) / n,
        again / n, (len(pairs) + 1) / n, plain / n, len(set(lines)) / len(lines), np.log1p(n / len(lines)),
        sum(map(str.isupper, words)) / n], np.float32)


@dataclass
class QualityModel:
    """An additive model: each feature adds the weight of the bin it falls in."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Index of each feature's weight."""
        bins = np.stack([np.searchsorted(e, f) for e, f in zip(self.edges, features.T)], 1)
        return bins + np.arange(features.shape[1]) * (self.edges.shape[1] + 1)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[self.inputs(features)].sum(1) + self.bias)))


def _descend(model: QualityModel, positive: np.ndarray, unlabelled: np.ndarray, gradient, steps: int = 600) -> None:
    """Adam on the whole sample; ``gradient`` gives the slopes of the risk at each row's logit."""
    p, u = model.inputs(positive), model.inputs(unlabelled)
    n = len(model.weights)
    first, second = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        slopes_p, slopes_u = gradient(model.weights[p].sum(1) + model.bias, model.weights[u].sum(1) + model.bias)
        slope = np.bincount(p.ravel(), np.repeat(slopes_p, p.shape[1]), n) + np.bincount(
            u.ravel(), np.repeat(slopes_u, u.shape[1]), n) + 1e-4 * model.weights
        slope = np.append(slope, slopes_p.sum() + slopes_u.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        model.weights, model.bias = model.weights - move[:-1], model.bias - move[-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among unlabelled rows, from scores that tell the two samples apart.

    Above any threshold, unlabelled rows are at least the prior times as common
    as positives; the threshold with the least ratio, allowing for the error of
    small counts, is nearest to the prior.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.9, 181))
    above_p = 1 - np.searchsorted(np.sort(positive), cuts) / len(positive)
    above_u = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    error = np.sqrt(1 / len(positive)) + np.sqrt(1 / len(unlabelled))
    best = np.argmin((above_u + error) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.01, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Minimise the non-negative unbiased risk. Without positives every text scores 0.5."""
    width = unlabelled.shape[1] if len(unlabelled) else positive.shape[1]
    everything = np.concatenate([positive.reshape(-1, width), unlabelled.reshape(-1, width)])
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros((width, 1)), np.zeros(2 * width), 0.0, 0.5)
    edges = np.quantile(everything, np.r_[0.005, 0.02, np.linspace(0, 1, BINS + 1)[1:-1], 0.98, 0.995], axis=0).T
    new = lambda prior: QualityModel(edges, np.zeros(width * (edges.shape[1] + 1)), 0.0, prior)

    half = len(positive) // 2
    apart = new(0.5)
    if half:
        _descend(apart, positive[:half], unlabelled, lambda p, u: (-_sigmoid(-p) / len(p), _sigmoid(u) / len(u)), 200)
    model = new(estimate_prior(apart.score(positive[half:]), apart.score(unlabelled)))

    def slopes(p: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        as_positive = -model.prior * _sigmoid(-p) / len(p)
        negative_risk = np.logaddexp(0, u).mean() - model.prior * np.logaddexp(0, p).mean()
        from_p, from_u = -model.prior * _sigmoid(p) / len(p), _sigmoid(u) / len(u)
        if negative_risk >= 0:
            return as_positive + from_p, from_u
        return -from_p, -from_u  # step back until the risk is one that data can have

    _descend(model, positive, unlabelled, slopes)
    return model


def _features(docs: DataFrame) -> np.ndarray:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"features": [text_features(t) for t in batch["text"]]})
    found = docs.select("text").mapInPandas(rows, "features array<float>").toPandas()["features"]
    return np.array(found.tolist(), np.float32).reshape(len(found), 18)


def train(docs: DataFrame, positives: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` documents of each kind, picked by a hash of their id.

    ``docs (doc_id, text)`` are the unlabelled texts and ``positives (doc_id)``
    names the good ones among them. Only feature vectors reach the driver.
    """
    def some(ids: DataFrame) -> DataFrame:
        picked = ids.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
        return F.broadcast(picked.limit(sample_rows))  # bounded, so the texts need no shuffle
    texts = docs.select("doc_id", "text")
    return fit(_features(texts.join(some(positives), "doc_id", "left_semi")),
               _features(texts.join(some(texts), "doc_id", "left_semi")))


def score_documents(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for column ``text``.

    All rows and columns stay; null counts as empty. Columns of the same names
    are replaced.
    """
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            features = np.stack([text_features(t) for t in batch]) if len(batch) else np.zeros((0, 18), np.float32)
            yield pd.Series(model.score(features), dtype="float64")
    score = F.pandas_udf(scored, "double")
    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_rejected(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score below ``threshold``, all columns unchanged."""
    rows = docs.select(docs["text"].alias("text"), F.struct(*[docs[c] for c in docs.columns]).alias("kept"))
    return score_documents(rows, model, threshold).where("predicted = 1").select("kept.*")


def fold(doc_id: Column, folds: int = 5) -> Column:
    """Fixed fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
