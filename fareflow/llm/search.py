"""Ranked search for the documents that share the most telling words with a text.

Tasks cut their documents into blocks and lay each block out as a grid: one row per
searched term, one column per document, and in each cell the term's impact on that
document's score. The grid is kept as a compressed quadtree whose nodes hold the
largest impact below them. An item's terms descend together, always into the document
ranges whose summed maxima are highest, and stop when no range can reach the ten best
documents found so far. Those carry over from block to block of a task, so later
blocks are mostly skipped.

Scores are whole numbers: rare terms weigh more, repeats count less and less, and long
documents are discounted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm import text as tx

BEST = 10
BLOCK_DOCUMENTS = 1 << 14
BLOCK_CELLS = 1 << 20
#: Terms of the items that one pass over the documents searches for.
PASS_TERMS = 1 << 18

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z is lower-cased.
_FOLD = bytes(point + 32 if 65 <= point <= 90 else point if point >= 128 or chr(point).isalnum() else 32
              for point in range(256))
_BITS = np.array([bin(mask).count("1") for mask in range(16)])


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in order, as UTF-8; none of a null text."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def term_counts(texts: list[str], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Length of every text in terms; text, number and occurrences of each known term in it."""
    words: list[bytes] = []
    sizes = np.empty(len(texts), dtype=np.int64)
    for at, text in enumerate(texts):
        held = len(words)
        words.extend(terms(text))
        sizes[at] = len(words) - held
    codes = np.fromiter(map(numbers.get, words, repeat(-1)), dtype=np.int64, count=len(words))
    cells = np.repeat(np.arange(len(texts)), sizes) * len(numbers) + codes
    cells, counts = np.unique(cells[codes >= 0], return_counts=True)
    return sizes, *np.divmod(cells, max(1, len(numbers))), counts


# ---------------------------------------------------------------- quadtree


def _interleave(row: np.ndarray, column: np.ndarray, levels: int) -> np.ndarray:
    code = np.zeros(len(row), dtype=np.int64)
    for bit in range(levels):
        code |= ((row >> bit & 1) << (2 * bit + 1)) | ((column >> bit & 1) << (2 * bit))
    return code


class ImpactTree:
    """Quadtree over a square grid: per node the largest impact, its children's mask and its first child.

    Only occupied cells have nodes, and a child's place follows from the mask. Node 0 is the root.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray, levels: int):
        code = _interleave(row, column, levels)
        order = np.argsort(code)
        code, highest = code[order], impact[order]
        kept = [(highest, np.zeros(len(code), dtype=np.int64), np.zeros(len(code), dtype=np.int64))]
        for _ in range(levels):
            parent = code >> 2
            first = np.flatnonzero(np.concatenate(([True], parent[1:] != parent[:-1])))
            mask = np.bitwise_or.reduceat(1 << (code & 3), first)
            highest = np.maximum.reduceat(highest, first)
            kept.append((highest, mask, first))
            code = parent[first]
        kept.reverse()
        below = np.cumsum([len(part[0]) for part in kept])
        self.highest = np.concatenate([part[0] for part in kept])
        self.mask = np.concatenate([part[1] for part in kept])
        self.first = np.concatenate([part[2] + start for part, start in zip(kept, below, strict=True)])


@dataclass
class Paths:
    """An item's rows on every level of the tree: how many terms each path carries and where it goes on.

    Path 0 holds all terms; ``lower`` and ``upper`` are the paths into either half of the rows, or -1.
    """

    terms: np.ndarray
    lower: np.ndarray
    upper: np.ndarray


def paths_of(rows: np.ndarray, levels: int) -> Paths:
    """Join the sorted rows of an item's terms into paths from the root."""
    parts, start = [], 0
    for level in range(levels, -1, -1):
        prefixes, counts = np.unique(rows >> level, return_counts=True)
        if level:
            below = np.unique(rows >> (level - 1))
            after = start + len(prefixes)
            halves = []
            for half in (0, 1):
                at = np.minimum(np.searchsorted(below, 2 * prefixes + half), len(below) - 1)
                halves.append(np.where(below[at] == 2 * prefixes + half, after + at, -1))
        else:
            halves = [np.full(len(prefixes), -1)] * 2
        parts.append((counts, *halves))
        start += len(prefixes)
    return Paths(*(np.concatenate(column) for column in zip(*parts, strict=True)))


@dataclass
class Ranking:
    """The best documents of one item so far, by falling score and then rising id."""

    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        order = np.lexsort((ids, -scores))[:BEST]
        self.scores, self.ids = scores[order], ids[order]

    def may_enter(self, bounds: np.ndarray, least_ids: np.ndarray) -> np.ndarray:
        """Whether a document of at most this score and at least this id could still be among the best."""
        if len(self.scores) < BEST:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (least_ids < self.ids[-1]))


def search_block(tree: ImpactTree, ids: np.ndarray, levels: int, paths: Paths, best: Ranking) -> None:
    """Bring ``best`` up to date with a block's documents, whose ``ids`` rise with their columns.

    The frontier is a set of document ranges; each has the tree nodes that the item's paths reach over it.
    Every step opens the ranges with the highest bounds, twice as many as the step before.
    """
    level, start, bound = np.array([levels]), np.array([0]), np.array([np.inf])
    owner, path, node = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
    opened = 8
    while len(level):
        alive = best.may_enter(bound, ids[start])
        chosen = alive
        if np.count_nonzero(alive) > opened:
            limit = np.partition(bound[alive], -opened)[-opened]
            chosen = alive & (bound >= limit)
        opened *= 2
        waiting = alive & ~chosen
        here = chosen[owner]
        new_level, new_start = np.repeat(level[chosen] - 1, 2), np.repeat(start[chosen], 2)
        new_start[1::2] += 1 << new_level[1::2]
        place = np.cumsum(chosen) - 1
        new_owner, new_path, new_node = _descend(tree, paths, 2 * place[owner[here]], path[here], node[here])
        new_bound = np.bincount(new_owner, paths.terms[new_path] * tree.highest[new_node], len(new_level))
        done = (new_level == 0) & (new_bound > 0)
        if done.any():
            best.add(new_bound[done], ids[new_start[done]])
        open_ = (new_level > 0) & (new_bound > 0)
        left, right = waiting[owner], open_[new_owner]
        kept = np.count_nonzero(waiting)
        owner = np.concatenate(((np.cumsum(waiting) - 1)[owner[left]], kept + (np.cumsum(open_) - 1)[new_owner[right]]))
        path = np.concatenate((path[left], new_path[right]))
        node = np.concatenate((node[left], new_node[right]))
        level = np.concatenate((level[waiting], new_level[open_]))
        start = np.concatenate((start[waiting], new_start[open_]))
        bound = np.concatenate((bound[waiting], new_bound[open_]))


def _descend(tree: ImpactTree, paths: Paths, owner: np.ndarray, path: np.ndarray,
             node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Follow paths one level down into both halves of their document ranges, where there are cells."""
    found = []
    mask, first = tree.mask[node], tree.first[node]
    for upper, below in enumerate((paths.lower[path], paths.upper[path])):
        for right in (0, 1):
            quarter = 2 * upper + right
            there = np.flatnonzero((below >= 0) & (mask >> quarter & 1 == 1))
            child = first[there] + _BITS[mask[there] & ((1 << quarter) - 1)]
            found.append((owner[there] + right, below[there], child))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


# ------------------------------------------------------------------ search


@dataclass
class Search:
    """What tasks need to search a block of items: terms in row order with their weights, and all paths."""

    numbers: dict[bytes, int]
    items: pa.Array
    paths: list[Paths]
    levels: int
    block: int
    weights: np.ndarray | None = None
    documents: int = 0
    words: int = 0

    def impacts(self, term: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Share of each term in the score of a document with ``sizes`` terms."""
        discount = np.array([10 + 90 * int(size) * self.documents // self.words for size in sizes], dtype=np.int64)
        return self.weights[term] * (1_000_000_000 * counts // (1000 * counts + 8 * discount))


def _prepare(items: list[tuple[object, set[bytes]]], kind: pa.DataType, block: int) -> Search:
    numbers: dict[bytes, int] = {}
    for _, found in items:  # terms of one item get neighbouring rows and so share most of their paths
        for term in sorted(found):
            numbers.setdefault(term, len(numbers))
    levels = max(len(numbers), block).bit_length()
    rows = [np.array(sorted(numbers[term] for term in found)) for _, found in items]
    return Search(numbers, pa.array([item for item, _ in items], kind), [paths_of(r, levels) for r in rows], levels, block)


def _count(documents: DataFrame, search: Search) -> None:
    """Fill in the statistics over all documents: their number, their terms and the weight of each searched term."""
    shared = documents.sparkSession.sparkContext.broadcast(search.numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        holders = np.zeros(len(numbers) + 2, dtype=np.int64)
        for batch in batches:
            for _, texts in tx.slices(batch, "text"):
                sizes, _, term, _ = term_counts(texts, numbers)
                holders[:-2] += np.bincount(term, minlength=len(numbers))
                holders[-2:] += np.count_nonzero(sizes), sizes.sum()
        row = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(holders[row])], names=["term", "total"])

    totals = np.zeros(len(search.numbers) + 2, dtype=np.int64)
    found = documents.select("text").mapInArrow(count, "term long, total long").groupBy("term").agg(F.sum("total"))
    for term, total in found.collect():
        totals[term] = total
    search.documents, search.words = int(totals[-2]), int(totals[-1])
    search.weights = np.array([math.floor(1000 * math.log((2 * search.documents + 2) / (2 * int(held) + 1)))
                               for held in totals[:-2]], dtype=np.int64)


def _ranked_blocks(documents: DataFrame, search: Search, item_type: str) -> DataFrame:
    """The best documents of each task for every item of a search."""
    shared = documents.sparkSession.sparkContext.broadcast(search)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = shared.value
        best = [Ranking() for _ in search.paths]
        for ids, sizes, owner, term, counts in _blocks(batches, search.numbers, search.block):
            order = np.argsort(ids, kind="stable")
            column = np.empty(len(ids), dtype=np.int64)
            column[order] = np.arange(len(ids))
            impact = search.impacts(term, counts, sizes[owner])
            telling = impact > 0
            if not telling.any():
                continue
            tree = ImpactTree(term[telling], column[owner[telling]], impact[telling], search.levels)
            padded = np.full(1 << search.levels, np.iinfo(np.int64).max)
            padded[: len(ids)] = ids[order]
            for paths, ranking in zip(search.paths, best, strict=True):
                search_block(tree, padded, search.levels, paths, ranking)
        item = np.repeat(np.arange(len(best)), [len(ranking.ids) for ranking in best])
        yield pa.RecordBatch.from_arrays([
            search.items.take(pa.array(item)),
            pa.array(np.concatenate([ranking.ids for ranking in best]), pa.int64()),
            pa.array(np.concatenate([ranking.scores for ranking in best]).astype(np.int64)),
        ], names=["item", "document", "score"])

    return documents.where(F.col("id").isNotNull()).mapInArrow(
        rank, f"item {item_type}, document long, score long")


def _blocks(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int],
            size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Gather up to ``size`` documents into a block: ids and lengths; document, term and count of each cell."""
    held: list[tuple[np.ndarray, ...]] = []
    documents = cells = 0

    def together() -> tuple[np.ndarray, ...]:
        return tuple(np.concatenate(column) for column in zip(*held, strict=True))

    for batch in batches:
        for rows, texts in tx.slices(batch, "text"):
            sizes, owner, term, counts = term_counts(texts, numbers)
            for start in range(0, len(texts), size):
                end = min(start + size, len(texts))
                low, high = np.searchsorted(owner, [start, end])
                if documents and (documents + end - start > size or cells + high - low > BLOCK_CELLS):
                    yield together()
                    held, documents, cells = [], 0, 0
                ids = rows.column("id").to_numpy(zero_copy_only=False)[start:end]
                held.append((ids, sizes[start:end], owner[low:high] - start + documents, term[low:high],
                             counts[low:high]))
                documents, cells = documents + end - start, cells + high - low
    if documents:
        yield together()


def _passes(items: Iterable, limit: int) -> Iterator[list[tuple[object, set[bytes]]]]:
    """Cut items into lists of about ``limit`` terms; items without terms are left out."""
    held, size = [], 0
    for item, texts in items:
        found = {term for text in texts for term in terms(text)}
        if not found:
            continue
        if held and size + len(found) > limit:
            yield held
            held, size = [], 0
        held.append((item, found))
        size += len(found)
    if held:
        yield held


def search_documents(documents: DataFrame, items: DataFrame, document_key: str = "doc_id", item_key: str = "item_id",
                     text: str = "text", pass_terms: int = PASS_TERMS, block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """The ten documents that score highest for each item: ``item_key``, ``rank``, ``document_key``, ``score``.

    Both tables have their words in ``text``. Equal scores rank by rising key; documents that score 0 are left
    out, so an item may have fewer rows or none. Rows of one item key are one item with the terms of all. Null
    and empty texts match nothing and do not count as documents. Documents without a key count in the
    statistics but are not ranked; repeated ones are ranked one by one.

    Items are searched in passes of about ``pass_terms`` terms over all documents, which tasks index in blocks
    of at most ``block``.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    rows = documents.select(F.col(f"`{document_key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    asked = items.groupBy(F.col(f"`{item_key}`").alias("item")).agg(F.collect_set(f"`{text}`").alias("texts"))
    kind = asked.schema["item"].dataType
    ranked = rows.sparkSession.createDataFrame([], f"item {kind.simpleString()}, document long, score long")
    for part in _passes(asked.toLocalIterator(), pass_terms):
        search = _prepare(part, to_arrow_type(kind), block)
        _count(rows, search)
        if search.words:
            ranked = ranked.unionByName(_ranked_blocks(rows, search, kind.simpleString()))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "document")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST).select(
        F.col("item").alias(item_key), F.col("rank").cast("int").alias("rank"), F.col("document").alias(document_key), "score")
