"""Ranked search against a plain scoring of all documents.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from fareflow.llm import search

DOCUMENTS = "doc_id long, text string, score string"
ITEMS = "item_id long, text string, rank string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def plain(documents, items):
    counts = [(key, Counter(words(text))) for key, text in documents]
    held = Counter(term for _, found in counts for term in found)
    number, total = sum(1 for _, found in counts if found), sum(sum(found.values()) for _, found in counts)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(words(text))
    result = {}
    for item, found in asked.items():
        scored = []
        for key, terms in counts:
            discount = 10 + 90 * sum(terms.values()) * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held[term] + 1)))
                        * (10**9 * terms[term] // (1000 * terms[term] + 8 * discount)) for term in found if terms[term])
            if score and key is not None:
                scored.append((-score, key))
        for rank, (score, key) in enumerate(sorted(scored)[:10], 1):
            result[item, rank] = (key, -score)
    return result


def test_search_equals_plain_scoring(spark):
    rng = random.Random(4)
    vocabulary = [f"w{at}" for at in range(300)] + ["Überzug", "ñandú", "a b", "x_y"]
    weights = [1 / (at + 1) for at in range(len(vocabulary))]

    def text(size):
        return rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, weights, k=size))

    documents = [(at, text(rng.randrange(1, 80))) for at in range(700)]
    documents += [(at, documents[5][1]) for at in range(700, 900)]  # ties
    documents += [(900, None), (901, ""), (902, "... !"), (903, "W1 " * 5000), (None, documents[7][1]), (5, documents[5][1])]
    rng.shuffle(documents)
    items = [(at, text(rng.randrange(1, 30))) for at in range(40)]
    items += [(40, documents[9][1]), (41, None), (42, "unknownword"), (43, "W7"), (43, "w8"), (43, "w8"), (None, "w9 w2")]
    frame = spark.createDataFrame([(*row, "kept") for row in documents], DOCUMENTS).repartition(3)
    asked = spark.createDataFrame([(*row, "kept") for row in items], ITEMS)
    expected = plain(documents, items)
    for block, passes in ((1 << 14, 1 << 18), (64, 200)):
        found = search.search_documents(frame, asked, pass_terms=passes, block=block)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        rows = found.collect()
        assert {(row.item_id, row.rank): (row.doc_id, row.score) for row in rows} == expected
        assert len(rows) == len(expected)


def test_search_of_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words", None)], DOCUMENTS)
    items = spark.createDataFrame([(1, "some", None)], ITEMS)
    assert search.search_documents(documents.limit(0), items).collect() == []
    assert search.search_documents(documents, items.limit(0)).collect() == []


def test_tree_holds_every_cell():
    rng = np.random.default_rng(3)
    cells = np.unique(rng.integers(0, 32 * 32, 200))
    impact = rng.integers(1, 99, len(cells))
    tree = search.ImpactTree(cells // 32, cells % 32, impact, 5)
    assert tree.highest[0] == impact.max()
    for row in range(32):
        paths = search.paths_of(np.array([row]), 5)
        best = search.Ranking()
        search.search_block(tree, np.arange(32), 5, paths, best)
        expected = sorted((-value, cell % 32) for cell, value in zip(cells, impact) if cell // 32 == row)[:10]
        assert [(-score, key) for score, key in zip(best.scores, best.ids)] == expected
