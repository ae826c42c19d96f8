"""Text quality learned from trusted positives and unlabelled web text.

Each text becomes a handful of shape measures (case, punctuation, repetition,
word lengths), cut into bins. A linear model over the bins minimises the
non-negative unbiased risk of positive-unlabelled learning: the risk of the
unseen negatives is what the unlabelled text costs as negatives, less the
positives' expected part of it, and never below zero. The share of good text
among the unlabelled is estimated from the same two samples.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField

from fareflow.llm import text as tx

MEASURES = (
    "upper-case words",
    "letters per character",
    "digits per character",
    "sentence marks per word",
    "other marks per word",
    "words that repeat the word before",
    "distinct words among windows of 64",
    "mean word length",
    "words without a letter",
    "log words",
)
#: Quantiles that cut each measure into bins; odd text sits in the tails.
CUTS = (0.01, 0.03, 0.06, 0.1, 0.2, 0.5, 0.8, 0.9, 0.94, 0.97, 0.99)


def measure(text: str) -> list[float]:
    """Shape measures of one whole text, in the order of ``MEASURES``."""
    words = text.split()
    count = max(1, len(words))
    solid = sum(map(len, words))
    size = max(1, solid)
    letters = len(text) - len(text.translate(_NO_LETTERS)) if text.isascii() else sum(map(str.isalpha, text))
    upper = sum(map(str.isupper, words)) if letters else 0
    digits = sum(map(text.count, "0123456789"))
    sentence = sum(map(text.count, ".,;:'\"()"))
    windows = range(0, len(words), 64)
    distinct = sum(len(set(words[at : at + 64])) for at in windows)
    return [
        upper / count,
        letters / size,
        digits / size,
        sentence / count,
        max(0, solid - letters - digits - sentence) / count,
        sum(map(eq, words, words[1:])) / count,
        distinct / count,
        solid / count,
        sum(1 for word in words if not any(map(str.isalpha, word))) / count,
        float(np.log1p(len(words))),
    ]


_NO_LETTERS = {point: None for point in range(128) if chr(point).isalpha()}


@dataclass(frozen=True)
class QualityModel:
    """``edges`` cut each measure into bins; ``weights`` has one value per measure and bin."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, measures: np.ndarray) -> np.ndarray:
        return _sigmoid(_margins(_bins(self.edges, measures), self.weights, self.bias))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(values, -40, 40)))


def _bins(edges: np.ndarray, measures: np.ndarray) -> np.ndarray:
    """Flat index of the bin of every measure: row by measure."""
    wide = edges.shape[1] + 1
    return np.stack(
        [np.searchsorted(cut, measures[:, at], side="right") + at * wide for at, cut in enumerate(edges)], axis=1
    )


def _margins(bins: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    return weights[bins].sum(axis=1) + bias


def _minimise(positive: np.ndarray, unlabelled: np.ndarray, size: int, prior: float | None, steps: int, decay: float):
    """Adam on the PU risk with logistic loss; without a prior, on positives against unlabelled rows."""
    weights = np.zeros(size + 1)
    mean, square = np.zeros(size + 1), np.zeros(size + 1)

    def gradient(bins: np.ndarray, slope: np.ndarray) -> np.ndarray:
        flat = np.bincount(bins.ravel(), np.repeat(slope, bins.shape[1]), minlength=size) / len(bins)
        return np.append(flat, slope.mean())

    for step in range(1, steps + 1):
        p = _sigmoid(_margins(positive, weights[:-1], weights[-1]))
        u = _sigmoid(_margins(unlabelled, weights[:-1], weights[-1]))
        if prior is None:
            slope = gradient(positive, p - 1) + gradient(unlabelled, u)
        else:
            negative_risk = -np.log(1 - u + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
            negative = gradient(unlabelled, u) - prior * gradient(positive, p)
            # A negative risk below zero is overfitting: step back from it alone.
            slope = prior * gradient(positive, p - 1) + negative if negative_risk >= 0 else -negative
        slope = slope + decay * np.append(weights[:-1], 0.0)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among unlabelled rows, from the scores of both samples.

    Positives fill at most the part of the unlabelled sample that any score
    range holds, so the smallest ratio of the two shares over all upper ranges
    bounds the prior.
    """
    cuts = np.quantile(positive, np.linspace(0.0, 0.9, 46))
    p = 1.0 - np.searchsorted(np.sort(positive), cuts, side="left") / len(positive)
    u = 1.0 - np.searchsorted(np.sort(unlabelled), cuts, side="left") / len(unlabelled)
    return float(np.clip((u / np.maximum(p, 1e-9)).min(), 0.01, 0.99))


def _estimated_prior(known: np.ndarray, unknown: np.ndarray, size: int, steps: int, decay: float) -> float:
    """Mean prior of two halves, each scored by a model that saw only the other."""
    halves = []
    for half in (0, 1):
        weights, bias = _minimise(known[half::2], unknown[half::2], size, None, steps, decay)
        scores = [_margins(rows[1 - half :: 2], weights, bias) for rows in (known, unknown)]
        if all(map(len, scores)):
            halves.append(estimate_prior(*scores))
    return float(np.mean(halves)) if halves else 0.5


def fit_quality_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    text: str = "text",
    prior: float | None = None,
    max_positives: int = 10_000,
    max_unlabelled: int = 20_000,
    steps: int = 400,
    decay: float = 1e-3,
) -> QualityModel:
    """Fit on trusted good texts and on unlabelled text; no negative label is needed.

    ``max_positives`` and ``max_unlabelled`` bound the samples that a hash of
    the whole row chooses. With either sample empty every score is the prior (one
    half if none is given).
    """

    def sample(rows: DataFrame, at_most: int) -> np.ndarray:
        chosen = tx.bounded_sample(rows, tx.row_hash(rows), at_most).select(F.col(text).alias("text"))
        found = add_measures(chosen).select("measures").toArrow().column("measures").to_pylist()
        return np.array(found, dtype=float).reshape(-1, len(MEASURES))

    good, web = sample(positives, max_positives), sample(unlabelled, max_unlabelled)
    if not len(good) or not len(web):
        guess = 0.5 if prior is None else prior
        return QualityModel(np.zeros((len(MEASURES), 0)), np.zeros(len(MEASURES)), float(np.log(guess / (1 - guess))), guess)
    edges = np.quantile(np.concatenate((good, web)), CUTS, axis=0).T
    size = len(MEASURES) * (len(CUTS) + 1)
    known, unknown = _bins(edges, good), _bins(edges, web)
    if prior is None:
        prior = _estimated_prior(known, unknown, size, steps, decay)
    weights, bias = _minimise(known, unknown, size, prior, steps, decay)
    return QualityModel(edges, weights, bias, prior)


def add_measures(frame: DataFrame, text: str = "text") -> DataFrame:
    """Add ``measures``, the shape measures of each text."""
    fields = [StructField("measures", ArrayType(FloatType()))]
    return tx.append_columns(frame, text, fields, lambda texts: [[measure(value) for value in texts]])


def add_quality(frame: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from one half up)."""
    shared = frame.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[str]) -> list:
        rows = np.array([measure(value) for value in texts], dtype=np.float32).astype(float)
        scores = shared.value.scores(rows)
        return [scores, (scores >= 0.5).astype(np.int32)]

    return tx.append_columns(frame, text, [StructField("score", DoubleType()), StructField("predicted", IntegerType())], compute)
