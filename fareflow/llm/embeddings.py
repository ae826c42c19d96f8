"""Near-duplicate embeddings by an inverted multi-index.

Each half of the unit vectors has its own codebook; pairs of codewords form a
grid of cells. A vector is held by its own cell and visits others in the order
of how near they can be, until neighbours at the threshold similarity are
covered with the target recall. Held and visiting vectors of a cell are then
compared exactly, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm import text as tx
from fareflow.operators.graph import connected_components
from fareflow.workspace import shared_root

#: Rows of a cell that one task compares with as many others.
BLOCK = 2048


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, without overflow on the way."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _codebook(points: np.ndarray, words: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Centres of ``points`` by Lloyd's method; one without entries where the points have none."""
    if not points.shape[1]:
        return np.zeros((1, 0))
    centres = points[rng.choice(len(points), min(words, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = (-2 * points @ centres.T + (centres**2).sum(axis=1)).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, minlength=len(centres)) for column in points.T], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return np.unique(centres, axis=0)


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves and the bound at which a search stops."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.books[0].shape[1]
        return vectors[:, :cut], vectors[:, cut:]

    def bounds(self, half: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Own codeword of each row, and how near the region of every other codeword can be (squared)."""
        distances = (half**2).sum(axis=1)[:, None] - 2 * half @ book.T + (book**2).sum(axis=1)
        own = distances.argmin(axis=1)
        apart = np.sqrt(np.maximum(((book[:, None] - book[None]) ** 2).sum(axis=2), 1e-30))
        gap = distances - distances[np.arange(len(half)), own][:, None]
        return own, np.maximum(gap / (2 * apart[own]), 0.0) ** 2

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = (self.bounds(half, book)[0] for half, book in zip(self.halves(vectors), self.books, strict=True))
        return left * len(self.books[1]) + right

    def visits(self, vectors: np.ndarray) -> Iterator[list[int]]:
        """Cells that each vector visits, nearest first.

        Both halves' codewords are sorted by their bounds; a queue walks the
        grid of the two sequences in the order of the sums.
        """
        sides = [self.bounds(half, book)[1] for half, book in zip(self.halves(vectors), self.books, strict=True)]
        orders = [np.argsort(side, axis=1, kind="stable") for side in sides]
        sorted_sides = [np.take_along_axis(side, order, axis=1) for side, order in zip(sides, orders, strict=True)]
        within = [(side <= self.reach).sum(axis=1) for side in sorted_sides]
        wide = len(self.books[1])
        for row in range(len(vectors)):
            a, b = sorted_sides[0][row, : within[0][row]].tolist(), sorted_sides[1][row, : within[1][row]].tolist()
            left, right = orders[0][row], orders[1][row]
            queue, found = [(a[0] + b[0], 0, 0)], []
            while queue:
                bound, i, j = heappop(queue)
                if bound > self.reach:
                    break
                found.append(int(left[i]) * wide + int(right[j]))
                if j + 1 < len(b):
                    heappush(queue, (a[i] + b[j + 1], i, j + 1))
                if j == 0 and i + 1 < len(a):
                    heappush(queue, (a[i + 1] + b[0], i + 1, 0))
            yield found


def fit_index(vectors: np.ndarray, codewords: int, threshold: float, recall: float, seed: int = 5) -> MultiIndex:
    """Learn the codebooks and the reach from a sample of unit vectors.

    The reach is the bound under which ``recall`` of simulated neighbours lie:
    sample vectors moved to the threshold similarity, half of them in random
    directions and half along differences between sample vectors.
    """
    rng = np.random.default_rng(seed)
    cut = max(1, vectors.shape[1] // 2)
    index = MultiIndex((_codebook(vectors[:, :cut], codewords, rng), _codebook(vectors[:, cut:], codewords, rng)))
    base = vectors[rng.integers(0, len(vectors), 20_000)]
    moves = rng.normal(size=base.shape)
    moves[::2] = base[rng.permutation(len(base))][::2] - base[::2] + 1e-9 * moves[::2]
    moves -= (moves * base).sum(axis=1, keepdims=True) * base
    moves /= np.sqrt((moves**2).sum(axis=1, keepdims=True)) + 1e-30
    moved = threshold * base + np.sqrt(1 - threshold**2) * moves
    bound = np.zeros(len(base))
    for half, other, book in zip(index.halves(base), index.halves(moved), index.books, strict=True):
        bound += index.bounds(half, book)[1][np.arange(len(base)), index.bounds(other, book)[0]]
    return MultiIndex(index.books, float(np.quantile(bound, recall)))


def _linked_groups(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every row and column of a boolean matrix, connected by its true cells."""
    rows, columns = links.shape
    of_row, none = np.arange(rows), rows
    while True:
        of_column = np.where(links, of_row[:, None], none).min(axis=0, initial=none)
        lower = np.minimum(of_row, np.where(links, of_column, none).min(axis=1, initial=none))
        if (lower == of_row).all():
            return of_row, of_column
        of_row = lower


def _links_of_length(classes: DataFrame, length: int, count: int, threshold: float, recall: float, sample_size: int,
                     rows_per_cell: int) -> DataFrame:
    """Links among ``count`` different vectors of one ``length``: ``node``, ``root`` of its group, number of ``links``."""
    kind = classes.schema["node"].dataType.simpleString()
    sample = tx.bounded_sample(classes.select("node", "vector"), F.col("node"), sample_size).select("vector").toArrow()
    points = sample.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, length)
    codewords = int(np.ceil(np.sqrt(count / rows_per_cell))) + 1
    index = classes.sparkSession.sparkContext.broadcast(fit_index(unit_rows(points), codewords, threshold, recall))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = unit_rows(batch.column("vector").flatten().to_numpy().reshape(-1, length))
            visits = list(index.value.visits(points))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(index.value.cells(points)), pa.array(visits, pa.list_(pa.int64()))],
                names=["node", "vector", "copies", "cell", "visits"],
            )

    placed = classes.select("node", "vector", "copies").mapInArrow(
        place, f"node {kind}, vector array<double>, copies long, cell long, visits array<long>"
    ).checkpoint()
    held_sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("deals"))
    seekers = placed.select("node", "vector", "copies", F.explode("visits").alias("cell"))
    asked_sizes = seekers.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("asks"))
    cells = held_sizes.join(asked_sizes, "cell").checkpoint()
    own = F.xxhash64("node")
    columns = ["cell", "deal", "ask", "node", "vector", "copies", "asked"]

    def dealt(frame: DataFrame, asked: bool) -> DataFrame:
        mine, theirs, size, spread = ("ask", "deal", "asks", "deals") if asked else ("deal", "ask", "deals", "asks")
        joined = frame.select("node", "vector", "copies", "cell").join(cells, "cell")
        return joined.withColumns({"asked": F.lit(asked), mine: F.pmod(own, size), theirs: F.explode(F.sequence(F.lit(0), F.col(spread) - 1))}).select(columns)

    def compare(group: pa.Table) -> pa.Table:
        asked = group.column("asked").combine_chunks().to_numpy(zero_copy_only=False)
        points = unit_rows(group.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, length))
        copies, node = group.column("copies").to_numpy(), group.column("node").combine_chunks()
        names = node.dictionary_encode().indices.to_numpy()
        queries, others = np.flatnonzero(asked), np.flatnonzero(~asked)
        links = points[queries] @ points[others].T >= threshold
        links &= names[queries][:, None] != names[others]
        queries, others, links = queries[links.any(axis=1)], others[links.any(axis=0)], links[links.any(axis=1)][:, links.any(axis=0)]
        of_query, of_other = _linked_groups(links)
        at = np.concatenate((queries, others))
        root = queries[np.concatenate((of_query, of_other))]
        counts = np.concatenate((links @ copies[others], np.zeros(len(others), dtype=np.int64)))
        return pa.table({"node": node.take(pa.array(at)), "root": node.take(pa.array(root)), "links": pa.array(counts, pa.int64())})

    return (
        dealt(placed, False).union(dealt(seekers, True)).groupBy("cell", "deal", "ask")
        .applyInArrow(compare, f"node {kind}, root {kind}, links long").groupBy("node", "root").agg(F.sum("links").alias("links"))
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    embedding: str = "embedding",
    threshold: float = 0.95,
    recall: float = 0.999,
    sample_size: int = 20_000,
    rows_per_cell: int = 256,
) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold``: ``key``, ``n_links``, ``component_id``, ``kept``.

    The codebooks are fitted on about ``sample_size`` vectors; all are indexed and
    all search. Every link is confirmed in double precision; ``recall`` is the
    share of links at the threshold that the search aims to meet, and closer ones
    are met more often. Equal vectors are searched once. Vectors that are null,
    zero or not finite throughout link with nothing, as do rows without a key.
    """
    shared_root(vectors.sparkSession)  # names the checkpoint folder where a local session has none
    rows = vectors.select(F.col(key).alias("id"), F.col(embedding).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("id").isNotNull() & F.coalesce(sound, F.lit(False)))
    classes = usable.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")).checkpoint()
    lengths = classes.groupBy(F.size("vector").alias("length")).count().orderBy("length").collect()
    alone = rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if not lengths:
        return alone
    # Vectors of different lengths have no cosine, so each length has an index of its own.
    parts = [
        _links_of_length(classes.where(F.size("vector") == length), length, count, threshold, recall, sample_size, rows_per_cell)
        for length, count in lengths
    ]
    found = reduce(DataFrame.unionByName, parts).checkpoint()
    groups = connected_components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        classes.join(counts, "node", "left").join(groups, "node", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("component"))
    )
    keyed = rows.withColumn("vector", F.when(F.col("id").isNotNull(), F.col("vector")))
    component = F.coalesce("component", "id")
    return keyed.join(named, "vector", "left").select(
        F.col("id").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
