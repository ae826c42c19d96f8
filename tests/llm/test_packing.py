"""Packed sequences: every token once and in order, no padding, few documents cut.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareflow.llm import packing


def histogram(lengths, capacity):
    sizes, counts = np.unique(packing.in_steps(lengths % capacity, capacity), return_counts=True)
    return {int(size): int(count) for size, count in zip(sizes, counts) if size}


def check_rows(rows, lengths, capacity):
    """Pieces cover each document and each sequence without gap or overlap, and nothing is padded."""
    for own, begin in (("document", "start"), ("sequence", "offset")):
        ends = {}
        for row in sorted(rows, key=lambda row: (row[own], row[begin])):
            assert row["length"] > 0 and row[begin] == ends.get(row[own], 0)
            ends[row[own]] = row[begin] + row["length"]
        if own == "document":
            assert ends == {at: length for at, length in enumerate(lengths) if length}
        else:
            assert all(size == capacity or (size < capacity and size & (size - 1) == 0) for size in ends.values())


CASES = {
    "mixed": lambda rng: np.minimum(rng.lognormal(4, 1.2, 3000).astype(int) + 1, 5000),
    "alike": lambda rng: np.full(500, 190),
    "short": lambda rng: np.full(3000, 1),
    "full": lambda rng: np.array([256, 512, 0, 255, 1]),
    "one": lambda rng: np.array([5]),
    "none": lambda rng: np.array([], dtype=int),
}


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("share", [1.0, 0.3])
def test_every_token_is_placed_once(case, share):
    lengths = CASES[case](np.random.default_rng(1))
    found = packing.pack(lengths, packing.cutting_patterns(histogram(lengths, 256)), share, 256)
    names = ("document", "start", "length", "sequence", "offset")
    rows = [dict(zip(names, row)) for row in zip(*(getattr(found, name).tolist() for name in names))]
    check_rows(rows, lengths.tolist(), 256)


def test_few_documents_are_cut():
    lengths = np.minimum(np.random.default_rng(2).lognormal(6, 1, 20_000).astype(int) + 1, 20_000)
    found = packing.pack(lengths, packing.cutting_patterns(histogram(lengths, 4096)))
    pieces = np.bincount(found.document, minlength=len(lengths))
    assert (pieces > -(-lengths // 4096)).mean() < 0.03


def test_patterns_reach_the_best_known_plan():
    # Pieces of 45, 36, 31 and 14 steps on rolls of 100: the linear program's optimum is 452.25 rolls.
    found = packing.cutting_patterns({45: 97, 36: 610, 31: 395, 14: 211}, capacity=100, tolerance=1e-9)
    assert sum(pattern.sequences for pattern in found) == pytest.approx(452.25)


def test_best_pattern_equals_full_search():
    rng = np.random.default_rng(4)
    for _ in range(20):
        sizes = np.sort(rng.choice(np.arange(3, 20), 4, replace=False))
        prices = rng.random(4) * sizes
        grid = np.stack(np.meshgrid(*[np.arange(30 // 3 + 1)] * 4), -1).reshape(-1, 4)
        most = (grid[grid @ sizes <= 30] @ prices).max()
        pattern = packing.best_pattern(sizes, prices, 30)
        assert pattern @ sizes <= 30 and pattern @ prices == pytest.approx(most)


@pytest.fixture
def encoder():
    return packing.WordEncoder(Path(packing.default_tokenizer_path()).read_text(encoding="utf-8"))


def test_a_word_is_encoded_once_for_all_its_capitals_and_marks(encoder, monkeypatch):
    encoded, encode = [], encoder._raw
    monkeypatch.setattr(encoder, "_raw", lambda texts: encoded.extend(texts) or encode(texts))
    found = encoder.encode(pa.array(["Harbour harbour, HARBOUR%", "harbour) (harbour harbour"])).to_pylist()
    assert " ".join(encoded).split().count("harbour") == 1
    assert found == encode(["Harbour harbour, HARBOUR%", "harbour) (harbour harbour"])


def test_words_with_odd_letters_have_the_ids_of_the_tokenizer(encoder):
    # Letters that lower case or normal form change in unusual ways, each before a mark, and all white space.
    texts = ["İ, I\u0307.", "\u0958. \u0915\u093c!", "J\u030c. \u01f0;", "ΟΔΟΣ. Σ,", "a\x0bb.\x0c\x85c,\xa0d\u2028e!\r\n", "", " ",
             "<|ENDOFTEXT|> a<|endoftext|>.", "dogs' 'tis it's."]
    assert encoder.encode(pa.array(texts)).to_pylist() == encoder._raw(texts)
    assert encoder.encode(pa.array(texts), b"end.").to_pylist() == [own + b"end." for own in encoder._raw(texts)]
    assert encoder.encode(pa.array(texts[:0], pa.string())).to_pylist() == []


def test_packed_documents_hold_the_tokens_of_the_tokenizer(spark):
    texts = ["Hello World, it's 1984!", None, "", "don't\tstop here  <|endoftext|> é\n\n", "long words " * 9000,
             "Größe, ÑANDÚ. ΟΔΟΣ; cafe\u0301! e.g., 'S don't?! ... a,b \u00a0x\u0301, 한국어. ١٢, \u1100\u1161 end."]
    rows = [(at % 40, texts[at % 6], "kept") for at in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    tokens = packing.tokenize(frame).checkpoint()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {text: [*model.encode(text or "", add_special_tokens=False).ids, 2] for text in texts}
    assert sorted(np.frombuffer(row.ids, "<u4").tolist() for row in tokens.collect()) == sorted(expected[row[1]] for row in rows)

    unique = spark.createDataFrame([(at, text) for at, text in enumerate(texts)], "doc_id long, text string")
    packed = packing.packed_sequences(packing.tokenize(unique).checkpoint())
    assert packed.columns == ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    found = packed.orderBy("doc_id", "start").collect()
    for at, text in enumerate(texts):
        own = [row for row in found if row.doc_id == at]
        assert np.frombuffer(b"".join(row.ids for row in own), "<u4").tolist() == expected[text]
        assert {row.doc_tokens for row in own} == {len(expected[text])}
    check_rows([{"document": row.doc_id, "start": row.start, "length": row.length, "sequence": row.sequence_id,
                 "offset": row.offset} for row in found], [len(expected[text]) for text in texts], 4096)
    repeated = packing.packed_sequences(tokens).agg(F.sum("length")).first()[0]
    assert repeated == sum(len(expected[row[1]]) for row in rows)
    assert packing.packed_sequences(tokens.limit(0)).collect() == []
