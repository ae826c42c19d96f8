"""Packing of tokenised documents into training sequences of a fixed length.

Most documents should stay whole and no place should be wasted. What a document has
beyond full sequences of its own is cut off; the lengths of these rests, in steps of
1/256 of a sequence, form a small histogram. A linear program over patterns - sets of
lengths that fit together - covers it with the fewest sequences; new patterns come from
a knapsack whose values are the program's prices.

Tasks then deal their documents, ranked by length, to their share of the patterns.
Steps and rounding leave gaps. The emptiest patterns are given up until their documents
fill the gaps of all others, so only these few documents are cut.
"""

from __future__ import annotations

import json
import os
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm import text as tx

CAPACITY = 4096
STEPS = 256
END_OF_DOCUMENT = 2
#: Tokens that one task packs at a time.
PART_TOKENS = 8_000_000
#: The linear program stops when no pattern can improve it by more than this share.
TOLERANCE = 1e-3
REMEMBERED_WORDS = 600_000
#: New words that the tokenizer gets as one text.
JOINED_WORDS = 200
#: Characters that are encoded at a time: the more, the fewer words are looked up again.
ENCODED_CHARS = 4_000_000
#: Marks that may follow a word.
MARKS = string.punctuation


# ------------------------------------------------------------------ tokens


class WordEncoder:
    """Token ids of texts as little-endian 32-bit numbers; each word is encoded once and remembered.

    Words of letters are remembered in lower case and without the marks after them. Only for tokenizers that
    ignore case and encode words and marks apart; others get whole texts.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[str, bytes] = {}
        model = json.loads(definition)["model"]
        suffix = model.get("end_of_word_suffix")
        self._last = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        if suffix and isinstance(model["vocab"], dict):
            self._last[[at for piece, at in model["vocab"].items() if piece.endswith(suffix)]] = True
        probe = self._raw([f"one Two,\n 3 end{MARKS}"])[0]
        self._apart = probe == b"".join(self._raw(["one", "two", ",", "3", "end", MARKS]))

    def _raw(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, dtype="<u4").tobytes() for one in found]

    def _joined(self, words: list[str]) -> list[bytes]:
        """Encode words of letters many to a text, which saves most of the work, and cut it after their last tokens."""
        raw = b"".join(self._raw([" ".join(words[at : at + JOINED_WORDS]) for at in range(0, len(words), JOINED_WORDS)]))
        ends = (4 * (np.flatnonzero(self._last[np.frombuffer(raw, dtype="<u4")]) + 1)).tolist()
        if len(ends) != len(words):
            return self._raw(words)
        return [raw[start:end] for start, end in zip([0, *ends], ends, strict=False)]

    def _look_up(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words; those not met before are encoded."""
        known = self._known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        fresh = [word for word in words if word not in known]
        letters, others = [word for word in fresh if word.isalpha()], [word for word in fresh if not word.isalpha()]
        for some, encode in ((letters, self._joined), (others, self._raw)):
            known.update(zip(some, encode(some), strict=True))
        return [known[word] for word in words]

    def encode(self, texts: pa.Array, end: bytes = b"") -> pa.Array:
        """Ids of every text, followed by ``end``; no text may be null."""
        if not self._apart:
            return pa.array([own + end for own in self._raw(texts.to_pylist())], pa.binary())
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        heads, marked, marks = without_marks(coded.dictionary)
        parts = pa.concat_arrays([heads, marks]).dictionary_encode()
        ids = self._look_up(parts.dictionary.to_pylist())
        # Every word has two parts, its letters and its marks; the row after the last word ends a text.
        nothing, last = len(ids), len(ids) + 1
        pairs = np.full((len(heads) + 1, 2), nothing)
        part = parts.indices.to_numpy()
        pairs[:-1, 0], pairs[marked, 1], pairs[-1, 0] = part[: len(heads)], part[len(heads) :], last
        stops = np.cumsum(pc.list_value_length(words).to_numpy())
        order = pairs[np.insert(coded.indices.to_numpy(), stops, len(heads))].ravel()
        placed = pa.array([*ids, b"", end], pa.binary()).take(pa.array(order))
        # The ids now lie one after another in the order of the texts, so only the texts' borders are left to set.
        borders = np.frombuffer(placed.buffers()[1], dtype=np.int32)
        borders = borders[np.concatenate(([0], 2 * (stops + np.arange(1, len(stops) + 1))))]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(borders), placed.buffers()[2]])


@cache
def split_letters() -> str:
    """Pattern of the letters that normal form or lower case turn into a letter and an accent.

    A tokenizer takes such an accent together with the marks after it.
    """
    letters = map(chr, np.flatnonzero(tx.letters()).tolist())
    return f"[{''.join(one for one in letters if not unicodedata.normalize('NFC', one).lower().isalpha())}]"


def without_marks(words: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Words of letters in lower case and without the marks after them, other words as they are.

    Also returns which words have lost marks, by their places, and these marks.
    """
    lowered = pc.ascii_lower(words)
    heads = pc.ascii_rtrim(lowered, characters=MARKS)
    letters = pc.and_not(pc.utf8_is_alpha(heads), pc.match_substring_regex(heads, split_letters()))
    shorter = pc.and_(letters, pc.less(pc.binary_length(heads), pc.binary_length(lowered)))
    marks = [word[len(head) :] for word, head
             in zip(lowered.filter(shorter).to_pylist(), heads.filter(shorter).to_pylist(), strict=True)]
    return pc.if_else(letters, heads, words), np.flatnonzero(shorter), pa.array(marks, words.type)


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer's definition; a worker keeps its words from task to task."""
    return WordEncoder(definition)


def default_tokenizer_path() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize(documents: DataFrame, key: str = "doc_id", text: str = "text", tokenizer_path: str | None = None,
             end: int = END_OF_DOCUMENT) -> DataFrame:
    """``key`` and ``ids`` of every document: its token ids as 32-bit little-endian numbers, then ``end``.

    The driver reads the tokenizer's file once. Null and empty texts have only ``end``.
    """
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    last = np.array([end], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        encoder = word_encoder(definition.value)
        for batch in batches:
            for part, _ in tx.slices(batch, "text", ENCODED_CHARS):
                ids = encoder.encode(pc.fill_null(part.column("text"), ""), last)
                yield pa.RecordBatch.from_arrays([part.column("key"), ids], names=["key", "ids"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, ids binary").withColumnRenamed("key", key)


# ---------------------------------------------------------------- patterns


@dataclass
class Pattern:
    """Pieces of each length, in steps, that share a sequence, and how many such sequences to make."""

    pieces: dict[int, int]
    sequences: float


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Number of pieces per size that fits into ``capacity`` at the highest total price."""
    value = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        count = fitting[room]
        if count:
            worth = prices[:count] + value[room - sizes[:count]]
            top = int(worth.argmax())
            if worth[top] > value[room] + 1e-12:
                value[room], taken[room] = worth[top], top
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return pattern


def cutting_patterns(histogram: dict[int, int], capacity: int = STEPS, tolerance: float = TOLERANCE) -> list[Pattern]:
    """Patterns that hold all pieces of a histogram in nearly the fewest sequences, most used first.

    The linear program starts with one size to a pattern. Its prices say what a piece of each size costs; a
    pattern worth more than one sequence enters and replaces the one that runs out first.
    """
    sizes = np.array(sorted(histogram), dtype=np.int64)
    if not len(sizes):
        return []
    needed = np.array([histogram[size] for size in sizes], dtype=np.float64)
    needed /= needed.sum()
    basis = np.diag((capacity // sizes).astype(np.float64))
    inverse = np.diag(1 / np.diag(basis))
    cost = np.ones(len(sizes))
    amounts = inverse @ needed
    for _ in range(STEPS * len(sizes)):  # every basis on the way is a valid answer
        prices = cost @ inverse
        lowest = int(prices.argmin())
        if prices[lowest] < -1e-9:  # more pieces of this size than needed are allowed
            column, price = np.zeros(len(sizes)), 0.0
            column[lowest] = -1
        else:
            column, price = best_pattern(sizes, prices, capacity), 1.0
            if prices @ column <= 1 + tolerance:
                break
        change = inverse @ column
        falling = np.flatnonzero(change > 1e-9)
        # Among those that run out together, the largest change keeps the inverse accurate.
        ratios = np.maximum(amounts[falling], 0) / change[falling]
        ties = falling[ratios <= ratios.min() + 1e-15]
        leaving = int(ties[change[ties].argmax()])
        basis[:, leaving], cost[leaving] = column, price
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
        amounts = inverse @ needed
    total = sum(histogram.values())
    found = [Pattern({int(size): int(n) for size, n in zip(sizes, basis[:, at]) if n > 0}, amounts[at] * total)
             for at in range(len(sizes)) if cost[at] and amounts[at] > 1e-12]
    return sorted(found, key=lambda pattern: -pattern.sequences)


# ----------------------------------------------------------------- pieces


@dataclass
class Pieces:
    """Where the tokens of some documents go: one entry per piece."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def in_steps(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Lengths in steps of the histogram, rounded up."""
    return -(-lengths * STEPS // capacity)


def _deal(rests: np.ndarray, patterns: list[Pattern], share: float, capacity: int) -> tuple[np.ndarray, int]:
    """Sequence of every rest by its size and rank, or -1; and the number of sequences."""
    size = in_steps(rests, capacity)
    ranked = np.lexsort((-rests, size))
    ranked = ranked[size[ranked] > 0]
    edges = np.searchsorted(size[ranked], np.arange(STEPS + 2))
    places: dict[int, list[np.ndarray]] = {}
    sequences = 0
    for pattern in patterns:
        copies = int(np.ceil(pattern.sequences * share))
        for piece, count in pattern.pieces.items():
            places.setdefault(piece, []).append(np.repeat(np.arange(sequences, sequences + copies), count))
        sequences += copies
    sequence = np.full(len(rests), -1)
    for piece, parts in places.items():
        own, place = ranked[edges[piece] : edges[piece + 1]], np.concatenate(parts)
        count = min(len(own), len(place))
        sequence[own[:count]] = place[:count]
    return sequence, sequences


def pack(lengths: np.ndarray, patterns: list[Pattern], share: float = 1.0, capacity: int = CAPACITY) -> Pieces:
    """Place every token of documents of these lengths; ``share`` is their part of all documents.

    All sequences are full but for the last tokens, which fill sequences whose lengths are powers of two.
    """
    whole, rests = lengths // capacity, lengths % capacity
    own = np.repeat(np.arange(len(lengths)), whole)
    at = np.arange(len(own)) - np.repeat(np.cumsum(whole) - whole, whole)
    full = len(own)
    sequence, count = _deal(rests, patterns, share, capacity)
    placed = sequence >= 0
    filled = np.bincount(sequence[placed], rests[placed], count).astype(np.int64)
    final = int(rests.sum()) // capacity
    kept = np.argsort(-filled, kind="stable")[:final]
    number = np.full(count + 1, -1)
    number[kept] = np.arange(len(kept))
    sequence = number[sequence]  # -1 finds the last entry, -1
    tail = int(rests.sum()) % capacity
    powers = [1 << bit for bit in range(tail.bit_length() - 1, -1, -1) if tail >> bit & 1]
    gaps = np.concatenate((capacity - filled[kept], np.full(final - len(kept), capacity), powers)).astype(np.int64)
    together = np.flatnonzero(sequence >= 0)
    together = together[np.argsort(sequence[together], kind="stable")]
    before = np.cumsum(rests[together]) - rests[together]
    begins = np.searchsorted(sequence[together], sequence[together])
    loose = np.flatnonzero((sequence < 0) & (rests > 0))
    # Loose documents and gaps are two divisions of the same tokens; pieces end wherever either does.
    ends, gap_ends = np.cumsum(rests[loose]), np.cumsum(gaps)
    cuts = np.unique(np.concatenate((ends, gap_ends)))
    cuts = cuts[cuts > 0]
    starts = np.concatenate(([0], cuts[:-1])).astype(np.int64)[: len(cuts)]
    source = np.searchsorted(ends, starts, side="right")
    target = np.searchsorted(gap_ends, starts, side="right")
    used = np.concatenate((filled[kept], np.zeros(len(gaps) - len(kept), dtype=np.int64)))
    return Pieces(
        np.concatenate((own, together, loose[source])),
        np.concatenate((at * capacity, whole[together] * capacity,
                        whole[loose[source]] * capacity + starts - (ends - rests[loose])[source])),
        np.concatenate((np.full(full, capacity), rests[together], cuts - starts)),
        np.concatenate((np.arange(full), full + sequence[together], full + target)),
        np.concatenate((np.zeros(full, dtype=np.int64), before - before[begins] if len(together) else before,
                        used[target] + starts - (gap_ends - gaps)[target])),
    )


def packed_sequences(tokens: DataFrame, key: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Pack documents into sequences of ``capacity`` tokens, one row per piece of a document.

    ``tokens`` has ``key`` and ``ids`` as :func:`tokenize` gives them and is read twice, so store it first.
    Returns ``key``, ``start`` (the document's tokens before the piece), ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. Every token lies in exactly one piece. A part of about
    ``PART_TOKENS`` tokens is packed by one task; its last tokens fill sequences whose lengths are powers of
    two, and there is no padding. Rows with the same key are packed one by one; null or empty ids have no piece.
    """
    size = F.octet_length("ids") / 4
    rows = tokens.select(F.col(f"`{key}`").alias("key"), "ids").where(F.octet_length("ids") > 0)
    step = F.ceil((size % capacity) * STEPS / capacity).cast("int")
    counts = rows.groupBy(step.alias("step")).agg(F.count("*").alias("pieces"), F.sum(size).cast("long").alias("tokens"))
    counts = counts.collect()
    patterns = cutting_patterns({row["step"]: row["pieces"] for row in counts if row["step"]})
    parts = -(-sum(row["tokens"] for row in counts) // PART_TOKENS)
    kind = rows.schema["key"].dataType.simpleString()

    def place(group: pa.Table) -> pa.Table:
        part = group.column("part")[0].as_py()
        group = group.combine_chunks()
        ids = group.column("ids").to_pylist()
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        found = pack(lengths, patterns, 1 / parts, capacity)
        pieces = [ids[document][4 * start : 4 * (start + length)] for document, start, length
                  in zip(found.document.tolist(), found.start.tolist(), found.length.tolist(), strict=True)]
        return pa.table({
            "key": group.column("key").take(pa.array(found.document)),
            "start": found.start, "length": found.length, "ids": pa.array(pieces, pa.binary()),
            "doc_tokens": lengths[found.document], "sequence_id": (part << 32) + found.sequence, "offset": found.offset,
        })

    # Rows are dealt by their place in the table, so equal documents spread over all parts.
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(max(1, parts)))
    found = rows.withColumn("part", part).groupBy("part").applyInArrow(
        place, f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return found.withColumnRenamed("key", key)
