"""Removal of repeated passages against a search of every run of words. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from fareflow.llm import lines


def words_left(texts: dict[int, str], width: int) -> dict[int, list[str]]:
    """Words outside every run of ``width`` words that an earlier text has, or the same text without overlap."""
    seen, left = set(), {}
    for key in sorted(texts):
        words, own, gone = texts[key].split(), {}, set()
        for at in range(len(words) - width + 1):
            run = tuple(words[at : at + width])
            if run in seen or at - own.setdefault(run, at) >= width:
                gone.update(range(at, at + width))
        seen.update(own)
        left[key] = [word for at, word in enumerate(words) if at not in gone]
    return left


@pytest.mark.parametrize("width", [40, 13, 5])
def test_every_repeat_goes_and_nothing_else(spark, width):
    rng = random.Random(width)
    passages = [[f"p{rng.randrange(3000)}" for _ in range(rng.randrange(width - 3, 4 * width))] for _ in range(12)]
    passages += [["same"] * 3 * width, ["a", "b", "c"] * width]
    texts = {}
    for key in range(150):
        words = []
        for passage in rng.choices(passages, k=rng.randrange(5)):
            part = list(passage)
            if rng.random() < 0.4:  # an edited copy
                part[rng.randrange(len(part))] = f"e{rng.randrange(3)}"
            start = rng.randrange(len(part) // 2) if rng.random() < 0.3 else 0
            words += [*(f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(30))), *part[start:]]
        texts[key] = "".join(word + rng.choice([" ", " ", "  ", "\n"]) for word in words)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {row.doc_id: row.text.split() for row in lines.drop_repeated_passages(frame, min_words=width).collect()}
    assert found == words_left(texts, width)
