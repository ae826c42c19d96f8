"""Removal of passages that recur across documents, found by rolling hashes over words.

A word goes if it lies in a run of ``min_words`` words that stood in the corpus
before. The content cuts each text into chunks of such runs: the seed with the
least hash in a run names it, and neighbouring runs with one seed form a chunk.
Equal runs so always fall under the same seed, wherever they stand, and most
repeats show as equal chunks, one row each. Only where chunks under one seed
differ, at the edges of passages and edits, are their runs compared one by one,
and only in the first document that has each chunk.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fareflow.llm import text as tx
from fareflow.workspace import StepTables, fresh_area, stored

SEED_WORDS = 12
#: Odd multipliers of the rolling hashes: over characters, seeds and both digests of a run.
CHARACTER, SEED, RUN, CHECK = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93


@cache
def spaces() -> np.ndarray:
    """For every code point, whether it parts words."""
    return np.fromiter((chr(point).isspace() for point in range(0x110000)), dtype=bool, count=0x110000)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(RUN)
    return values ^ (values >> np.uint64(29))


def rolled(words: np.ndarray, width: int, factor: int) -> np.ndarray:
    """Hash of the ``width`` words from each place on."""
    total = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for step in range(width):
        total *= np.uint64(factor)
        total += words[step : step + len(total)]
    return mixed(total)


def extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest of the ``width`` values from each place on."""
    found = values[: max(len(values) - width + 1, 0)].copy()
    for step in range(1, width):
        pick(found, values[step : step + len(found)], out=found)
    return found


class Words:
    """Hashes of the words of several texts in one array, and the text that each belongs to."""

    def __init__(self, texts: list[str], width: int):
        codes = tx.code_points("".join(f"{text}\n" for text in texts))
        edges = np.flatnonzero(np.diff(spaces()[codes], prepend=True))
        starts, ends = edges[::2], edges[1::2]
        powers = np.full(len(codes), CHARACTER, np.uint64).cumprod()
        sums = np.concatenate((np.zeros(1, np.uint64), ((codes + np.uint64(1)) * powers).cumsum()))
        back = np.full(len(codes), pow(CHARACTER, -1, 1 << 64), np.uint64).cumprod()
        self.hashes = mixed((sums[ends] - sums[starts]) * back[starts])
        stops = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        self.bounds = np.concatenate(([0], np.searchsorted(starts, stops)))
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.width = width
        count = max(len(starts) - width + 1, 0)
        #: Whether the run from each place on lies in one text.
        self.whole = self.owner[:count] == self.owner[len(starts) - count :]

    def first_places(self, digests: np.ndarray) -> np.ndarray:
        """For each place, the first one in the same text with an equal digest."""
        own = digests + self.owner[: len(digests)].astype(np.uint64) * np.uint64(CHECK)
        _, first, group = np.unique(own, return_index=True, return_inverse=True)
        return first[group]

    def repeated(self, digests: np.ndarray, marked: np.ndarray) -> np.ndarray:
        """Whether each word lies in a run that is ``marked`` or, without overlap, stood in its text before."""
        if not len(self.whole):
            return np.zeros(len(self.hashes), bool)
        gone = self.whole & (marked | (np.arange(len(digests)) - self.first_places(digests) >= self.width))
        edge = np.zeros(self.width, np.int64)
        before = np.cumsum(np.concatenate((edge, gone, edge[1:])))
        return before[self.width :] > before[: -self.width]


class Chunks:
    """Neighbouring runs of ``words`` that have the same least seed, over all its texts."""

    def __init__(self, words: Words):
        size = min(SEED_WORDS, words.width)
        self.runs = rolled(words.hashes, words.width, RUN)
        least = extreme(rolled(words.hashes, size, SEED), words.width - size + 1, np.minimum)
        least = np.where(words.whole, least, np.uint64(0))
        owner = words.owner[: len(least)]
        cut = np.ones(len(least), bool)
        cut[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
        starts = np.flatnonzero(cut)
        #: The chunk of each run; per chunk its text, its seed and the sum of its runs' digests.
        self.of_run = np.cumsum(cut) - 1
        self.owner, self.seeds, self.whole = owner[starts], least[starts], words.whole[starts]
        self.digests = np.add.reduceat(self.runs, starts) if len(starts) else self.runs

    def runs_in(self, listed: pa.Array) -> np.ndarray:
        """Whether each run lies in a chunk whose digest is ``listed`` for its text."""
        texts = np.repeat(np.arange(len(listed)), list_sizes(listed)).astype(np.uint64)
        wanted = listed.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) + texts * np.uint64(CHECK)
        found = np.isin(self.digests + self.owner.astype(np.uint64) * np.uint64(CHECK), wanted)
        return (found & self.whole)[self.of_run]


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Length of each list; null counts as empty."""
    return pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy(zero_copy_only=False)


def without_words_in_line(line: str, gone: np.ndarray) -> str:
    """The line without the words that are ``gone``; what stays keeps its spacing."""
    spans = [found.span() for found in re.finditer(r"\S+", line)]
    befores = [0, *(end for _, end in spans)]
    left = "".join(line[before:end] for before, (_, end), out in zip(befores, spans, gone, strict=False) if not out)
    return left.lstrip() if gone[0] else left


def without_words(text: str, gone: np.ndarray) -> tuple[str, int]:
    """The text without the words that are ``gone``, and the number of lines of which nothing is left."""
    lines = text.split("\n")
    if gone.all():
        return "", len(lines)
    kept, at = [], 0
    for line in lines:
        count = len(line.split())
        own = gone[at : at + count] if count else gone[max(at - 1, 0) : at + 1]
        at += count
        if not own.any() or not count and not own.all():
            kept.append(line)
        elif not own.all():
            kept.append(without_words_in_line(line, own))
    return "\n".join(kept), len(lines) - len(kept)


def drop_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 40) -> DataFrame:
    """Remove from ``text`` every passage of at least ``min_words`` words that stood in the corpus before.

    The first occurrence, by ``key`` (null first) and place, stays, and so do shorter
    repeats such as headings and licence lines. A passage may begin and end inside a
    line, and spacing does not count. Adds ``removed_lines``, the number of lines of
    which nothing is left; null text stays null, and rows that agree in key and text
    count as one document.
    """
    original = [name for name in documents.columns if name.lower() != "removed_lines"]
    documents, apart = tx.set_apart(documents.select(*(F.col(f"`{name}`") for name in original)))
    key, text, names = apart[key], apart[text], documents.columns
    rows = documents.select(F.col(key).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("body"))
    chunked = f"id {rows.schema['id'].dataType.simpleString()}, version long, seeds array<long>, chunks array<long>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in tx.slices(batch, "body"):
                chunks = Chunks(Words(texts, min_words))
                ends = np.searchsorted(chunks.owner[chunks.whole], np.arange(len(texts) + 1)).astype(np.int32)
                lists = [
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values[chunks.whole].view(np.int64)))
                    for values in (chunks.seeds, chunks.digests)
                ]
                arrays = [part.column("id"), part.column("version"), *lists]
                yield pa.RecordBatch.from_arrays(arrays, names=["id", "version", "seeds", "chunks"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in tx.slices(batch, "body"):
                words = Words(texts, min_words)
                chunks = Chunks(words)
                at = np.flatnonzero(chunks.runs_in(part.column("open")))
                check = rolled(words.hashes, min_words, CHECK)[at].astype(np.uint32).view(np.int32)
                document = part.column("document").take(pa.array(words.owner[at]))
                place = (at - words.bounds[words.owner[at]]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [document, pa.array(place), pa.array(chunks.runs[at].view(np.int64)), pa.array(check)],
                    names=["document", "place", "digest", "check"],
                )

    def same(left: str, right: str) -> list[Column]:
        return [F.col(f"{left}.id").eqNullSafe(F.col(f"{right}.id")), F.col(f"{left}.version") == F.col(f"{right}.version")]

    with StepTables(documents.sparkSession, "repeated_passages") as steps:
        found = steps.store(rows.mapInArrow(cut, chunked).where(F.size("seeds") > 0))
        # Numbers in the order of the keys stand for the documents, so the many chunks stay small.
        numbers = found.select("id", "version").distinct().orderBy("id", "version")
        numbers = steps.store(numbers.withColumn("document", F.monotonically_increasing_id()))
        pairs = F.inline(F.arrays_zip("seeds", "chunks")).alias("seed", "chunk")
        shared = (
            found.select(pairs)
            .groupBy("seed")
            .agg(F.count("*").alias("chunks"), (F.min("chunk") != F.max("chunk")).alias("differ"))
            .where("chunks > 1")
            .select("seed", "differ")
        )
        numbered = found.alias("f").join(numbers.alias("n"), same("f", "n")).select("document", pairs)
        numbered = steps.store(numbered.join(shared, "seed"))
        firsts = numbered.groupBy("seed", "chunk").agg(F.min("document").alias("first"))
        marks = (
            numbered.join(firsts, ["seed", "chunk"])
            .where("document > first OR differ")
            .groupBy("document")
            .agg(
                F.collect_set(F.when(F.col("document") > F.col("first"), F.col("chunk"))).alias("seen"),
                F.collect_set(F.when(F.col("document") == F.col("first"), F.col("chunk"))).alias("open"),
            )
        )
        marks = steps.store(marks.join(numbers, "document"))
        compared = steps.store(
            rows.alias("d")
            .join(marks.where(F.size("open") > 0).alias("m"), same("d", "m"))
            .select("m.document", "d.body", "m.open")
            .mapInArrow(runs, "document long, place int, digest long, check int")
        )
        firsts = (
            compared.groupBy("digest", "check")
            .agg(F.min("document").alias("first"), F.max("document").alias("last"))
            .where("first < last")
            .drop("last")
        )
        places = (
            compared.join(firsts, ["digest", "check"])
            .where("document > first")
            .groupBy("document")
            .agg(F.collect_set("place").alias("repeated"))
        )
        copies = stored(
            marks.join(places, "document", "left")
            .where((F.size("seen") > 0) | F.col("repeated").isNotNull())
            .select("id", "version", "seen", "repeated"),
            fresh_area(documents.sparkSession, "repeated_places"),
        )
    schema = StructType([*documents.schema.fields, StructField("removed_lines", LongType())])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in tx.slices(batch, text):
                words = Words(texts, min_words)
                chunks = Chunks(words)
                marked = chunks.runs_in(part.column("seen"))
                places = part.column("repeated")
                marked[places.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(words.bounds[:-1], list_sizes(places))] = True
                gone = words.repeated(chunks.runs, marked)
                touched = set(words.owner[gone].tolist())
                kept, removed = list(texts), [0] * len(texts)
                for row in touched:
                    kept[row], removed[row] = without_words(texts[row], gone[words.bounds[row] : words.bounds[row + 1]])
                column = pa.array(kept, pa.string())
                column = pa.compute.if_else(part.column(text).is_null(), pa.scalar(None, pa.string()), column)
                arrays = [column if name == text else part.column(name) for name in names]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(removed, pa.int64())], names=[*names, "removed_lines"])

    joined = (
        documents.withColumn("_version", F.xxhash64(text))
        .join(copies, F.col(key).eqNullSafe(copies["id"]) & (F.col("_version") == copies["version"]), "left")
        .select(*(documents[f"`{name}`"] for name in names), "seen", "repeated")
    )
    return joined.mapInArrow(clean, schema).toDF(*original, "removed_lines")
