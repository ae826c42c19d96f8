"""Toxicity from the nearest labelled examples by exact TF-IDF cosine.

Terms are runs of five characters, word edges included, so a stem is found
under any ending. Labelled rows choose the terms (those tied to the toxic label
beyond chance); document frequencies are counted over the whole corpus. The
labelled examples form an inverted index cut into blocks, and each term keeps
its largest weight per block: a block whose bound cannot reach the k nearest
found so far is skipped, which leaves the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField

from fareflow.llm import text as tx

GRAM = 5
BLOCK = 64
FILTER_BITS = 20


def gram_keys(codes: np.ndarray) -> np.ndarray:
    """64-bit key of the ``GRAM`` characters that start at each position."""
    length = len(codes) - GRAM + 1
    mixed = np.zeros(length, dtype=np.uint64)
    for offset in range(GRAM):
        mixed = (mixed + codes[offset : offset + length]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


@dataclass(frozen=True)
class Terms:
    """Sorted term keys and a bit per key prefix that skips most other n-grams."""

    keys: np.ndarray
    prefixes: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Terms:
        keys = np.sort(keys.astype(np.uint64))
        prefixes = np.zeros(1 << FILTER_BITS, dtype=bool)
        prefixes[(keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
        return cls(keys, prefixes)

    def counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Non-zero (row, term, count) of the texts, ordered by row and term."""
        codes, starts, ends = tx.letter_codes(texts)
        grams = gram_keys(codes.astype(np.uint64))
        at = np.flatnonzero(self.prefixes[(grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        term = np.searchsorted(self.keys, grams[at])
        hit = self.keys[np.minimum(term, len(self.keys) - 1)] == grams[at] if len(self.keys) else np.zeros(0, bool)
        at, term = at[hit], term[hit]
        row = np.searchsorted(starts, at, side="right") - 1
        inside = at < ends[row]
        cells, counts = np.unique(row[inside] * max(1, len(self.keys)) + term[inside], return_counts=True)
        return cells // max(1, len(self.keys)), cells % max(1, len(self.keys)), counts


class ExampleIndex:
    """Block-max inverted index over labelled unit vectors.

    ``rows``/``terms``/``weights`` are the non-zero cells of the examples,
    which are numbered so that similar ones share a block.
    """

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, cells: tuple, terms: int, neighbours: int, prior: float):
        rows, term, weight = cells
        self.neighbours, self.prior = neighbours, prior
        strongest = np.full(len(ids), -1)
        order = np.argsort(weight, kind="stable")
        strongest[rows[order]] = term[order]
        rank = np.lexsort((ids, strongest))
        place = np.empty(len(ids), dtype=np.int64)
        place[rank] = np.arange(len(ids))
        self.ids, self.toxic = ids[rank], toxic[rank]
        self.blocks = max(1, -(-len(ids) // BLOCK))
        rows = place[rows]
        order = np.lexsort((rows, term))
        self.rows, self.weights = rows[order], weight[order]
        cell = term[order] * self.blocks + self.rows // BLOCK
        self.first = np.searchsorted(cell, np.arange(terms * self.blocks + 1))
        self.largest = np.zeros(terms * self.blocks)
        np.maximum.at(self.largest, cell, self.weights)
        self.largest = self.largest.reshape(terms, self.blocks)

    def _scores(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cosines of the examples in ``blocks`` that share a term with the query."""
        cells = (terms[:, None] * self.blocks + blocks).ravel()
        sizes = self.first[cells + 1] - self.first[cells]
        at = np.repeat(self.first[cells] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        share = np.repeat(np.repeat(weights, len(blocks)), sizes)
        found, slot = np.unique(self.rows[at], return_inverse=True)
        return found, np.bincount(slot, self.weights[at] * share, minlength=len(found))

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k nearest examples, best first; ties go to the lower place."""
        bounds = weights @ self.largest[terms]
        order = np.argsort(-bounds, kind="stable")
        found, scores = self._scores(terms, weights, order[:4])
        floor = np.partition(scores, -self.neighbours)[-self.neighbours] if len(scores) >= self.neighbours else 0.0
        rest = order[4:]
        rest = rest[bounds[rest] > max(floor - 1e-9, 0.0)]
        if len(rest):
            more, their = self._scores(terms, weights, rest)
            found, scores = np.concatenate((found, more)), np.concatenate((scores, their))
        best = np.lexsort((found, -np.round(scores, 9)))[: self.neighbours]
        return found[best], scores[best]


@dataclass(frozen=True)
class ToxicityModel:
    terms: Terms
    idf: np.ndarray
    index: ExampleIndex


def _unit_rows(rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, idf: np.ndarray, size: int) -> np.ndarray:
    weights = (1.0 + np.log(counts)) * idf[terms]
    return weights / np.sqrt(np.bincount(rows, weights**2, minlength=size))[rows]


def _choose_terms(sample: DataFrame, toxic: int, clean: int, max_terms: int, least_chi2: float) -> np.ndarray:
    """Keys of the n-grams found in toxic examples beyond chance, strongest first up to ``max_terms``."""

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags, done = np.array(batch.column("toxic").to_pylist(), dtype=np.int64), 0
            for part, texts in tx.slices(batch, "text", 4 * tx.SLICE_CHARS):
                codes, starts, ends = tx.letter_codes(texts)
                grams = gram_keys(codes.astype(np.uint64))
                own = [np.unique(grams[start:end]) for start, end in zip(starts, ends, strict=True)]
                marks = np.repeat(flags[done : done + part.num_rows], [len(keys) for keys in own])
                done += part.num_rows
                keys, slot = np.unique(np.concatenate(own), return_inverse=True)
                bad = np.bincount(slot, marks, minlength=len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {"gram": keys.astype(np.int64), "bad": bad, "good": np.bincount(slot, minlength=len(keys)) - bad}
                )

    a, b = F.sum("bad").cast("double"), F.sum("good").cast("double")
    c, d = F.lit(float(toxic)) - a, F.lit(float(clean)) - b
    total = float(toxic + clean)
    chi2 = F.lit(total) * F.pow(a * d - b * c, 2) / ((a + b) * (c + d) * toxic * clean + 1e-9)
    chosen = (
        sample.mapInArrow(presence, "gram long, bad long, good long")
        .groupBy("gram")
        .agg(chi2.alias("chi2"), a.alias("a"), b.alias("b"))
        .where((F.col("chi2") >= least_chi2) & (F.col("a") * clean > F.col("b") * toxic) & (F.col("a") >= 0.01 * toxic))
        .orderBy(F.desc("chi2"), "gram")
        .limit(max_terms)
    )
    return np.array([row["gram"] for row in chosen.collect()], dtype=np.int64).astype(np.uint64)


def fit_toxicity_model(
    corpus: DataFrame,
    labelled: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2_048,
    neighbours: int = 15,
    least_chi2: float = 25.0,
) -> ToxicityModel:
    """Index labelled examples against the term statistics of ``corpus``.

    ``corpus`` has ``text``; ``labelled`` has ``id``, ``text`` and ``toxic``
    (0 or 1; other values are left out). ``max_examples`` bounds the examples,
    ``max_terms`` their vocabulary, so the broadcast index is bounded too.
    Near copies would vote more than once and pass off their whole wording as
    telling, so examples that share two minimum n-gram hashes count once.
    With one class missing there are no terms, and every score is the prior.
    """
    spark = corpus.sparkSession
    known = labelled.where(F.col("toxic").isin(0, 1)).select("id", F.coalesce("text", F.lit("")).alias("text"), "toxic")
    sample = tx.bounded_sample(known, F.col("id"), max_examples)

    def sketch(texts: list[str]) -> list[list[int]]:
        codes, starts, ends = tx.letter_codes(texts)
        grams = gram_keys(codes.astype(np.uint64))
        other = grams * np.uint64(0xD6E8FEB86659FD93)
        keys = []
        for start, end in zip(starts, ends, strict=True):
            keys.append((int(grams[start:end].min()) ^ int(other[start:end].min())) >> 1)
        return [keys]

    sample = tx.append_columns(sample, "text", [StructField("sketch", LongType())], sketch)
    sample = sample.groupBy("sketch").agg(F.min_by(F.struct("id", "text", "toxic"), F.struct("id", "text")).alias("one"))
    sample = sample.select("one.*").checkpoint()
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    keys = _choose_terms(sample, bad, good, max_terms, least_chi2) if bad and good else np.zeros(0, dtype=np.uint64)
    terms = spark.sparkContext.broadcast(Terms.of(keys))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents = np.zeros(len(keys) + 1, dtype=np.int64), 0
        for batch in batches:
            documents += batch.num_rows
            for _, texts in tx.slices(batch, "text"):
                seen += np.bincount(terms.value.counts(texts)[1], minlength=len(keys) + 1)
        seen[-1] = documents
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"term": at.astype(np.int32), "documents": seen[at]})

    counted = corpus.select("text").mapInArrow(frequencies, "term int, documents long")
    found = {row["term"]: row["n"] for row in counted.groupBy("term").agg(F.sum("documents").alias("n")).collect()}
    frequency = np.array([found.get(term, 0) for term in range(len(keys))], dtype=float)
    idf = np.log((1.0 + found.get(len(keys), 0)) / (1.0 + frequency)) + 1.0

    fields = [StructField("terms", ArrayType(IntegerType())), StructField("counts", ArrayType(IntegerType()))]

    def vectors(texts: list[str]) -> list[list[np.ndarray]]:
        rows, term, count = terms.value.counts(texts)
        cuts = np.searchsorted(rows, np.arange(1, len(texts)))
        return [np.split(term.astype(np.int32), cuts), np.split(count.astype(np.int32), cuts)]

    examples = tx.append_columns(sample, "text", fields, vectors).select("id", "toxic", "terms", "counts").toArrow()
    ids = np.array([-1 if value is None else value for value in examples.column("id").to_pylist()], dtype=np.int64)
    toxic = np.array(examples.column("toxic").to_pylist(), dtype=float)
    per_row = examples.column("terms").to_pylist()
    rows = np.repeat(np.arange(len(ids)), [len(value) for value in per_row]).astype(np.int64)
    flat = np.array([x for value in per_row for x in value], dtype=np.int64)
    count = np.array([x for value in examples.column("counts").to_pylist() for x in value], dtype=float)
    weights = _unit_rows(rows, flat, count, idf, len(ids))
    silent = np.bincount(rows, minlength=len(ids)) == 0
    prior = (toxic[silent].sum() + toxic.mean()) / (silent.sum() + 1.0) if len(ids) else 0.0
    index = ExampleIndex(ids, toxic, (rows, flat, weights), len(keys), neighbours, float(prior))
    return ToxicityModel(terms.value, idf, index)


def score_toxicity(model: ToxicityModel, texts: list[str]) -> tuple[list[float], list[np.ndarray], list[np.ndarray]]:
    """Score, example ids and their cosines for each text.

    The score is the cosine-weighted share of toxic examples among the nearest,
    with the prior counting as one weak vote. A text without any term is as
    likely toxic as the examples without any, and has no evidence.
    """
    rows, term, count = model.terms.counts(texts)
    weights = _unit_rows(rows, term, count, model.idf, len(texts))
    cuts = np.searchsorted(rows, np.arange(len(texts) + 1))
    index, weak = model.index, 0.1
    scores, ids, cosines = [], [], []
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        if start == end:
            near, near_cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        else:
            near, near_cosines = index.nearest(term[start:end], weights[start:end])
        votes = (near_cosines * index.toxic[near]).sum() + weak * index.prior
        scores.append(float(min(1.0, votes / (near_cosines.sum() + weak))))
        ids.append(index.ids[near])
        cosines.append(near_cosines)
    return scores, ids, cosines


def add_toxicity(frame: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, ``predicted`` and the evidence: ``nearest_ids`` with ``nearest_cosines``."""
    shared = frame.sparkSession.sparkContext.broadcast(model)
    fields = [
        StructField("score", DoubleType()),
        StructField("predicted", IntegerType()),
        StructField("nearest_ids", ArrayType(LongType())),
        StructField("nearest_cosines", ArrayType(DoubleType())),
    ]

    def compute(texts: list[str]) -> list:
        scores, ids, cosines = score_toxicity(shared.value, texts)
        return [scores, [int(score >= 0.5) for score in scores], ids, cosines]

    return tx.append_columns(frame, text, fields, compute)
