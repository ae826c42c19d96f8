"""Language identification by multinomial naive Bayes over hashed character n-grams.

The model is one matrix of log probabilities, language by n-gram bucket,
broadcast to the workers. They score whole texts: every n-gram of a text looks
up its bucket and numpy sums the row segments of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from fareflow.llm import text as tx

UNDETERMINED = "und"
ORDERS = (1, 2, 3)


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs`` has one row per label and one column per bucket; ``priors`` are log shares."""

    labels: tuple[str, ...]
    priors: np.ndarray
    log_probs: np.ndarray


def ngram_buckets(codes: np.ndarray, order: int, buckets: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each position (``buckets`` is a power of two)."""
    length = len(codes) - order + 1
    mixed = np.full(length, order, dtype=np.uint32)
    for offset in range(order):
        mixed = (mixed ^ codes[offset : offset + length].astype(np.uint32)) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
    return mixed & np.uint32(buckets - 1)


def fit_language_model(
    rows: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_documents: int = 20_000,
    buckets: int = 1 << 16,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Learn from rows with a non-null label.

    ``max_documents`` bounds the fitting sample, which a hash of the
    whole row chooses; with fewer rows all are used. Without any labelled row the
    model has no labels and every text is undetermined.
    """
    known = rows.where(F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).alias("label"), tx.row_hash(rows).alias("row"))
    sample = tx.bounded_sample(known, F.col("row"), max_documents)

    def count(batches: Iterator) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            names = batch.column("label").to_pylist()
            done = 0
            for part, texts in tx.slices(batch, "text"):
                codes, starts, ends = tx.letter_codes(texts)
                own = np.array(names[done : done + part.num_rows], dtype=object)
                done += part.num_rows
                for name in set(own):
                    chosen = own == name
                    documents[name] = documents.get(name, 0) + int(chosen.sum())
                    steps = np.zeros(len(codes) + 1, dtype=np.int8)
                    np.add.at(steps, starts[chosen], 1)
                    np.add.at(steps, ends[chosen], -1)
                    inside = np.cumsum(steps[:-1]).astype(bool)
                    seen = totals.setdefault(name, np.zeros(buckets, dtype=np.int64))
                    for order in ORDERS:
                        grams = ngram_buckets(codes, order, buckets)
                        seen += np.bincount(grams[inside[: len(grams)]], minlength=buckets)
        import pyarrow as pa

        yield pa.RecordBatch.from_pydict(
            {
                "label": pa.array(list(totals), pa.string()),
                "documents": pa.array([documents[name] for name in totals], pa.int64()),
                "counts": pa.array([value.tobytes() for value in totals.values()], pa.binary()),
            }
        )

    def add(group: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(value, dtype=np.int64) for value in group["counts"])
        return pd.DataFrame(
            {"label": group["label"].iloc[:1], "documents": group["documents"].sum(), "counts": [counts.tobytes()]}
        )

    # The sample is bounded, so a fixed number of tasks holds it and each label has that many partial counts.
    schema = "label string, documents long, counts binary"
    parts = sample.repartition(12, "row").mapInArrow(count, schema)
    fitted = sorted(parts.groupBy("label").applyInPandas(add, schema).collect(), key=lambda row: row["label"])
    labels = tuple(row["label"] for row in fitted)
    if not labels:
        return LanguageModel((), np.zeros(0), np.zeros((0, buckets), dtype=np.float32))
    counts = np.stack([np.frombuffer(row["counts"], dtype=np.int64) for row in fitted]) + smoothing
    shares = np.array([row["documents"] for row in fitted], dtype=float)
    log_probs = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(labels, np.log(shares / shares.sum()), log_probs)


def predict_languages(model: LanguageModel, texts: list[str]) -> tuple[list[str], list[float]]:
    """Most probable label and its probability for each text.

    A text without a letter is ``und`` with score 0. Ties go to the label that
    sorts first. The n-gram orders overlap, so their sum is divided by the
    number of orders before it is turned into a probability.
    """
    codes, starts, ends = tx.letter_codes(texts)
    labels = len(model.labels)
    if not labels:
        return [UNDETERMINED] * len(texts), [0.0] * len(texts)
    totals = np.zeros((len(texts), labels))
    for order in ORDERS:
        grams = ngram_buckets(codes, order, model.log_probs.shape[1])
        for row in range(labels):
            totals[:, row] += tx.sums_per_part(model.log_probs[row][grams], starts, ends)
    totals = totals / len(ORDERS) + model.priors
    odds = np.exp(totals - totals.max(axis=1, keepdims=True))
    scores = odds.max(axis=1) / odds.sum(axis=1)
    lettered = tx.sums_per_part((codes != tx.SPACE).astype(np.float32), starts, ends) > 0
    best = totals.argmax(axis=1)
    return (
        [model.labels[at] if known else UNDETERMINED for at, known in zip(best, lettered, strict=True)],
        np.where(lettered, scores, 0.0).tolist(),
    )


def add_language(frame: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` from the whole of ``text``; null text is undetermined."""
    shared = frame.sparkSession.sparkContext.broadcast(model)
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return tx.append_columns(frame, text, fields, lambda texts: list(predict_languages(shared.value, texts)))
