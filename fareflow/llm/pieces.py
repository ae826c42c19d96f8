"""SentencePiece encoding and decoding with a given BPE model, by batched Viterbi search.

BPE merges the best-ranked neighbours first. Its result is the one path
through a text on which every piece is itself a result of BPE and no two
neighbours would have merged across their border earlier; so a left-to-right
search that keeps one last piece per position finds it. Text is first cut
wherever no piece spans two characters, which leaves word-sized parts that
repeat a lot: each is searched once, and parts of one length advance together.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField

from fareflow.llm import text as tx

MARK = "▁"
PAIR_BITS = 20
#: Parts longer than this are searched one by one; they are rare and all differ.
LONG_PART = 64
#: Parts that a worker remembers at a time.
MEMORY = 300_000


def _pair_slots(codes: np.ndarray) -> np.ndarray:
    """Slot of each two neighbouring characters in the table of pairs that occur inside pieces."""
    mixed = codes[:-1].astype(np.uint32) * np.uint32(0x9E3779B1) ^ codes[1:].astype(np.uint32) * np.uint32(0x85EBCA6B)
    return (mixed ^ mixed >> np.uint32(15)) >> np.uint32(32 - PAIR_BITS)


def _steps(codes: np.ndarray) -> np.ndarray:
    """Per character, its factor in the sums that identify substrings."""
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(31)


BASE = np.uint64(0x100000001B3)


@dataclass
class PieceModel:
    """A vocabulary and what the search needs of it; ``rank`` is the merge order, lowest first."""

    pieces: list[str]
    rank: np.ndarray
    byte_ids: list[int]
    dummy_prefix: bool
    keys: np.ndarray
    key_ids: np.ndarray
    longest: int
    left: np.ndarray
    right: np.ndarray
    joins: np.ndarray
    join_ranks: np.ndarray
    spans: np.ndarray
    bytes_of: list[bytes]
    ids: dict[str, int]
    known: dict[str, tuple[int, ...]] = field(default_factory=dict)
    fits: dict[tuple[int, int], bool] = field(default_factory=dict)

    def clash(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether BPE would have merged across the border of each two neighbouring pieces.

        The merges that made the two are undone, latest first; each state in
        between must have had no better merge across the border than the one undone.
        """
        size = len(self.pieces)
        clash = np.zeros(len(first), dtype=bool)
        at, x, y = np.arange(len(first)), first.copy(), second.copy()
        limit = np.full(len(first), np.inf)
        while len(at):
            pair = x * size + y
            slot = np.minimum(np.searchsorted(self.joins, pair), len(self.joins) - 1)
            better = (self.joins[slot] == pair) & (self.join_ranks[slot] < limit)
            clash[at[better]] = True
            go = ~better & ((self.left[x] >= 0) | (self.left[y] >= 0))
            at, x, y = at[go], x[go], y[go]
            rank_x, rank_y = self.rank[x], self.rank[y]
            undo_y = rank_y >= rank_x
            # On equal ranks the leftmost merge comes first: the border lies left of y's merge, right of x's.
            limit = np.where(undo_y, np.nextafter(rank_y, np.inf), rank_x)
            x, y = np.where(undo_y, x, self.right[x]), np.where(undo_y, self.left[y], y)
        return clash

    def search(self, parts: list[str]) -> list[tuple[int, ...]]:
        """Pieces of parts that all have the same length."""
        count, length = len(parts), len(parts[0])
        codes = tx.code_points("".join(parts)).reshape(count, length)
        sums = np.zeros((count, length + 1), dtype=np.uint64)
        for at in range(length):
            sums[:, at + 1] = sums[:, at] * BASE + _steps(codes[:, at])
        powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(self.longest, BASE))), dtype=np.uint64)
        last = np.full((count, length + 1), -1, dtype=np.int64)
        back = np.zeros((count, length + 1), dtype=np.int64)
        for end in range(1, length + 1):
            for size in range(min(end, self.longest), 0, -1):
                open_rows = np.flatnonzero((last[:, end] < 0) & ((last[:, end - size] >= 0) | (size == end)))
                key = sums[open_rows, end] - sums[open_rows, end - size] * powers[size]
                slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                hit = self.keys[slot] == key
                rows, piece = open_rows[hit], self.key_ids[slot[hit]]
                if size < end and len(rows):
                    fine = ~self.clash(last[rows, end - size], piece)
                    rows, piece = rows[fine], piece[fine]
                last[rows, end], back[rows, end] = piece, size
        if (last[:, length] < 0).any():
            raise ValueError("the vocabulary cannot spell a part it should cover")
        found = []
        for row, sizes in zip(last.tolist(), back.tolist(), strict=True):
            ids, at = [], length
            while at:
                ids.append(row[at])
                at -= sizes[at]
            found.append(tuple(reversed(ids)))
        return found

    def search_long(self, part: str) -> tuple[int, ...]:
        """The same search for a single part of any length."""
        last, back = [-1] * (len(part) + 1), [0] * (len(part) + 1)
        for end in range(1, len(part) + 1):
            for size in range(min(end, self.longest), 0, -1):
                piece, before = self.ids.get(part[end - size : end], -1), last[end - size]
                if piece < 0 or (size < end and before < 0):
                    continue
                if size < end:
                    fine = self.fits.get((before, piece))
                    if fine is None:
                        fine = self.fits[before, piece] = not self.clash(np.array([before]), np.array([piece]))[0]
                    if not fine:
                        continue
                last[end], back[end] = piece, size
                break
        ids, at = [], len(part)
        while at:
            ids.append(last[at])
            at -= back[at]
        return tuple(reversed(ids))

    def learn(self, parts: set[str]) -> None:
        """Search parts not met before; a character outside the vocabulary becomes its bytes."""
        by_length: dict[int, list[str]] = {}
        for part in parts:
            if len(part) == 1:
                own = self.ids.get(part)
                self.known[part] = (own,) if own is not None else tuple(self.byte_ids[x] for x in part.encode("utf-8", "replace"))
            elif len(part) > LONG_PART:
                self.known[part] = self.search_long(part)
            else:
                by_length.setdefault(len(part), []).append(part)
        for same in by_length.values():
            for start in range(0, len(same), 20_000):
                batch = same[start : start + 20_000]
                self.known.update(zip(batch, self.search(batch), strict=True))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text; an empty text has none. A literal U+2581 reads as a space."""
        prefix = MARK if self.dummy_prefix else ""
        marked = [prefix + text.replace(" ", MARK) if text else "" for text in texts]
        whole = "".join(marked)
        if not whole:
            return [[] for _ in texts]
        codes = tx.code_points(whole)
        cut = np.ones(len(codes) + 1, dtype=bool)
        cut[1:-1] = ~self.spans[_pair_slots(codes)]
        ends = np.cumsum([len(text) for text in marked])
        cut[ends] = True
        edges = np.flatnonzero(cut)
        bounds = edges.tolist()
        parts = [whole[start:end] for start, end in zip(bounds, bounds[1:])]
        if len(self.known) > MEMORY:
            self.known.clear()
            self.fits.clear()
        self.learn(set(parts) - self.known.keys())
        stops = np.searchsorted(edges, ends).tolist()
        look = self.known.__getitem__
        return [list(chain.from_iterable(map(look, parts[a:b]))) for a, b in zip([0, *stops], stops)]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text


def _splits(pieces: list[str], ids: dict[str, int], rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, set[int]]:
    """For each longer piece the two pieces of its last merge, and the pieces that BPE never yields."""
    left, right = np.full(len(pieces), -1), np.full(len(pieces), -1)
    never = set()
    for piece, own in ids.items():
        symbols = list(piece)
        while len(symbols) > 1:
            joined = [(rank[ids[x + y]], at) for at, (x, y) in enumerate(zip(symbols, symbols[1:])) if x + y in ids]
            if not joined:
                never.add(own)
                break
            at = min(joined)[1]
            if len(symbols) == 2:
                left[own], right[own] = ids.get(symbols[0], -1), ids.get(symbols[1], -1)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
    return left, right, never


def load_model(path: str) -> PieceModel:
    """Read the vocabulary of a SentencePiece BPE model with byte fallback and identity normalisation."""
    import sentencepiece

    source = sentencepiece.SentencePieceProcessor(model_file=path)
    size = source.vocab_size()
    pieces = [source.id_to_piece(at) for at in range(size)]
    plain = [at for at in range(size) if not (source.is_control(at) or source.is_unknown(at) or source.is_byte(at) or source.is_unused(at))]
    byte_ids = [source.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    ids = {pieces[at]: at for at in plain}
    rank = np.array([-source.get_score(at) if len(pieces[at]) > 1 else -np.inf for at in range(size)])
    left, right, never = _splits(pieces, ids, rank)
    joins = {}
    for piece in ids:
        for at in range(1, len(piece)):
            if (x := ids.get(piece[:at])) is not None and (y := ids.get(piece[at:])) is not None:
                joins[x * size + y] = rank[ids[piece]]
    pairs = np.array(sorted(joins), dtype=np.int64)
    ids = {piece: at for piece, at in ids.items() if at not in never}
    spans = np.zeros(1 << PAIR_BITS, dtype=bool)
    keys = np.zeros(len(ids), dtype=np.uint64)
    for row, piece in enumerate(ids):
        codes = tx.code_points(piece)
        if len(piece) > 1:
            spans[_pair_slots(codes)] = True
        key = np.zeros(1, dtype=np.uint64)
        for step in _steps(codes):
            key = key * BASE + step
        keys[row] = key[0]
    order = np.argsort(keys)
    special = {at for at in range(size) if source.is_control(at) or source.is_unknown(at)}
    bytes_of = [b"" if at in special else pieces[at].replace(MARK, " ").encode() for at in range(size)]
    for value, at in enumerate(byte_ids):
        bytes_of[at] = bytes([value])
    return PieceModel(
        pieces, rank, byte_ids, source.encode("a", out_type=str)[0].startswith(MARK), keys[order],
        np.array(list(ids.values()), dtype=np.int64)[order], max(map(len, ids)), left, right,
        pairs, np.array([joins[x] for x in pairs]), spans, bytes_of, ids,
    )


def default_model_path() -> str:
    """The BPE model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(frame: DataFrame, model_path: str | None = None, text: str = "text") -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``restored``: whether decoding gives the text back.

    The driver reads the model once and broadcasts it. Null text has no tokens.
    """
    model = frame.sparkSession.sparkContext.broadcast(load_model(model_path or default_model_path()))

    def compute(texts: list[str]) -> list:
        ids = model.value.encode(texts)
        same = [model.value.decode(own) == value for own, value in zip(ids, texts, strict=True)]
        return [ids, list(map(len, ids)), same]

    fields = [StructField("token_ids", ArrayType(IntegerType())), StructField("n_tokens", LongType()), StructField("restored", BooleanType())]
    # Large slices hold more new parts of each length, which then advance together.
    return tx.append_columns(frame, text, fields, compute, chars=5 * tx.SLICE_CHARS)


def decode_texts(frame: DataFrame, model_path: str | None = None, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text that the ids of each row spell; null ids give null."""
    from pyspark.sql import functions as F

    model = frame.sparkSession.sparkContext.broadcast(load_model(model_path or default_model_path()))

    @F.pandas_udf(StringType())
    def decode(rows):
        return rows.map(lambda own: None if own is None else model.value.decode([int(at) for at in own]))

    return frame.withColumn("decoded", decode(F.col(ids)))
