"""Document fingerprints from Lempel-Ziv phrases.

Parsing a text into phrases, each one character longer than any before it,
gives the dictionary a compressor would build. Texts that compress well
together share phrases, so minimum hashes of the phrase sets estimate how
alike two texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm import text as tx
from fareflow.llm.minhash import HASHES, minimum_hashes

_EMPTY = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
LOWEST = -(1 << 63)


def parse(text: str, phrases: set[str], open_phrase: str = "") -> str:
    """Add the phrases of ``text`` to ``phrases``; returns the phrase still open at its end."""
    for character in text:
        open_phrase += character
        if open_phrase not in phrases:
            phrases.add(open_phrase)
            open_phrase = ""
    return open_phrase


def minima(phrases: set[str]) -> np.ndarray:
    """Minimum hashes of a phrase set."""
    if not phrases:
        return _EMPTY
    codes = np.fromiter((crc32(phrase.encode("utf-8", "replace")) for phrase in phrases), np.uint64, len(phrases))
    mixed = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return minimum_hashes(mixed ^ mixed >> np.uint64(31))


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Share of equal minimum hashes: about the shared part of both phrase sets."""
    return float(np.mean(left >> np.uint32(16) == right >> np.uint32(16)))


def as_text(hashes: np.ndarray) -> str:
    """Upper halves of the hashes in hexadecimal."""
    return (hashes >> np.uint32(16)).astype(">u2").tobytes().hex()


class Fingerprinted:
    """A document with the fingerprint of its whole text; its first three quarters are kept apart for edits."""

    def __init__(self, key: int | None, text: str):
        self.key, self.text = key, text
        self.kept = len(text) - len(text) // 4
        self.phrases: set[str] = set()
        self.open_phrase = parse(text[: self.kept], self.phrases)
        self.start = minima(self.phrases)
        self.hashes = self.continued(text[self.kept :])

    def continued(self, tail: str) -> np.ndarray:
        """Fingerprint of the kept part followed by ``tail``."""
        phrases = self.phrases.copy()
        parse(tail, phrases, self.open_phrase)
        return np.minimum(self.start, minima(phrases - self.phrases))


def fingerprint(text: str) -> str:
    """Fingerprint of one text; equal texts have equal fingerprints."""
    return as_text(Fingerprinted(None, text).hashes)


def _ranges(keys: DataFrame, rows_per_range: int) -> list[int]:
    """Lower bounds of key ranges of about ``rows_per_range`` rows, at most 10,000 of them."""
    count = min(10_000, keys.count() // rows_per_range + 1)
    if count < 2:
        return []
    cuts = keys.agg(F.percentile_approx("key", [at / count for at in range(1, count)], 20 * count)).first()[0]
    return sorted(set(cuts))


def compare_with_edits(documents: DataFrame, key: str = "doc_id", text: str = "text", rows_per_range: int = 2_000) -> DataFrame:
    """Fingerprint every text, an edited version of it, and compare both and the next document.

    The edit replaces the last quarter of a text by the start of the next
    document's in ascending key order (after the last, the first; null keys come
    first, and equal keys are ordered by a hash of the text). Null text reads as
    empty. Returns ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    Keys must be whole numbers. Rows are dealt by ranges of the key, and each
    range also gets the first row of the next one, so neighbours meet in one
    shuffle and no task sees more than its ranges.
    """
    rows = documents.select(
        F.col(key).alias("id"), F.coalesce(F.col(key).cast("long"), F.lit(LOWEST)).alias("key"), F.coalesce(text, F.lit("")).alias("text")
    ).withColumn("version", F.xxhash64("text"))
    bounds = np.array(_ranges(rows.select("key"), rows_per_range), dtype=np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.searchsorted(bounds, batch.column("key").to_numpy(), side="right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part.astype(np.int32))], names=[*batch.schema.names, "range"])

    order = F.struct("key", "version")
    heads = rows.select("key", "version").mapInArrow(place, "key long, version long, range int").groupBy("range").agg(F.min(order).alias("head"))
    firsts = sorted((row["range"], *row["head"]) for row in heads.collect())
    # The first row of each range also closes the range before it, and the very first row the last.
    closes: dict[tuple[int, int], int] = {(k, v): firsts[at - 1][0] for at, (_, k, v) in enumerate(firsts)}
    head_keys = np.array(sorted({k for k, _ in closes}), dtype=np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in place(batches):
            yield batch.append_column("closing", pa.array(np.zeros(batch.num_rows, dtype=bool)))
            keys, versions = batch.column("key").to_numpy(), batch.column("version").to_numpy()
            at = np.flatnonzero(np.isin(keys, head_keys))
            at = [row for row in at if (int(keys[row]), int(versions[row])) in closes]
            if at:
                copies = batch.take(pa.array(at))
                to = pa.array([closes[int(keys[row]), int(versions[row])] for row in at], pa.int32())
                copies = copies.set_column(batch.schema.names.index("range"), "range", to)
                yield copies.append_column("closing", pa.array(np.ones(len(at), dtype=bool)))

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: Fingerprinted | None = None
        last_range = None
        for batch in batches:
            for part, texts in tx.slices(batch, "text"):
                made = []
                columns = (part.column(name).to_pylist() for name in ("id", "range", "closing"))
                for own, where, closing, value in zip(*columns, texts, strict=True):
                    if closing and (last is None or where != last_range):
                        continue  # a repeated head row: its range is closed already
                    now = Fingerprinted(own, value)
                    if last is not None and where == last_range:
                        made.append(_compared(last, now))
                    last, last_range = (None if closing else now), where
                if made:
                    yield pa.RecordBatch.from_pylist(made, schema=arrow)

    kind = rows.schema["id"].dataType.simpleString()
    from pyspark.sql.pandas.types import to_arrow_type

    arrow = pa.schema(
        [("id", to_arrow_type(rows.schema["id"].dataType)), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
         ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
    )
    dealt = rows.mapInArrow(deal, f"id {kind}, key long, text string, version long, range int, closing boolean")
    ordered = dealt.repartition("range").sortWithinPartitions("range", "closing", "key", "version")
    result = ordered.mapInArrow(
        fingerprints,
        f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
    return result.withColumnRenamed("id", key)


def _compared(own: Fingerprinted, following: Fingerprinted) -> dict:
    tail = following.text[: len(own.text) - own.kept]
    edited = own.continued(tail)
    return {
        "id": own.key,
        "n_chars": len(own.text),
        "edited_sha256": sha256((own.text[: own.kept] + tail).encode("utf-8", "replace")).hexdigest(),
        "fingerprint": as_text(own.hashes),
        "edited_fingerprint": as_text(edited),
        "near_edited": likeness(own.hashes, edited),
        "near_next": likeness(own.hashes, following.hashes),
    }
