"""Near-duplicate documents: MinHash bands, Bayesian pruning of candidates, exact verification.

Documents with equal shingle sets form one class. Classes that share a band of
their signatures are candidates. Signatures are compared in batches: once the
posterior of the similarity given the matches so far puts the threshold out of
reach, the pair is dropped; the few survivors are verified on the full sets.

A band may hold a large group of copies, so its members are not all paired.
First each is compared with one pivot of its band. What that leaves apart is
compared block by block inside tasks, and only promising pairs between
different components leave them: at first the best one of each document, then,
between what is still apart, all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm import text as tx
from fareflow.operators.graph import connected_components
from fareflow.workspace import StepTables, fresh_area, stored

BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
BATCH = 32
#: Rows of a band that one task compares with as many others.
BLOCK = 1024
#: Bands of more rows verify their pairs where they are compared; those of small bands are sent on.
SMALL = 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTORS = (np.random.default_rng(7).integers(1, 1 << 31, HASHES, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
_OFFSETS = np.random.default_rng(11).integers(0, 1 << 32, HASHES, dtype=np.uint32)
_BYTE_VALUES = np.random.default_rng(13).integers(0, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(29)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def shingle_hashes(texts: list[str], width: int) -> list[np.ndarray]:
    """Distinct 64-bit hashes of each text's shingles of ``width`` words.

    Words are runs of anything but ASCII white space, with A to Z in lower
    case. A text of fewer words has them all as its only shingle.
    """
    raw = [text.encode("utf-8", "surrogatepass") for text in texts]
    joined = _LOWER[np.frombuffer(b" " + b" ".join(raw) + b" ", dtype=np.uint8)]
    ends = np.cumsum([len(text) + 1 for text in raw])
    blank = _SPACE[joined]
    first = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    last = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    up, down = _powers(1 << int(len(joined)).bit_length())
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE_VALUES[joined] * up[: len(joined)], dtype=np.uint64)))
    words = _mix((sums[last] - sums[first]) * down[first])
    cuts = np.searchsorted(first, np.concatenate(([0], ends)), side="right")
    rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for at in range(width):
        rolled = _mix(rolled * np.uint64(31) + words[at : at + len(rolled)])
    found = []
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        if end - start >= width:
            found.append(np.unique(rolled[start : end - width + 1]))
        elif end > start:
            whole = np.zeros(1, dtype=np.uint64)
            for word in words[start:end]:
                whole = _mix(whole * np.uint64(31) + word)
            found.append(_mix(whole + np.uint64(end - start)))
        else:
            found.append(np.zeros(0, dtype=np.uint64))
    return found


def minimum_hashes(shingles: np.ndarray) -> np.ndarray:
    """``HASHES`` minimum hashes of a non-empty set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32) ^ shingles.astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 2048):
        part = low[at : at + 2048]
        np.minimum(least, ((part[:, None] ^ _OFFSETS) * _FACTORS).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of ``ROWS`` minimum hashes."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for at in range(ROWS):
        keys = _mix(keys * np.uint64(31) + least.reshape(BANDS, ROWS)[:, at])
    return keys


@cache
def least_matches(threshold: float, miss: float) -> tuple[int, ...]:
    """Fewest matches after each batch at which the similarity may still reach ``threshold``.

    With a uniform prior the posterior after m of n matches is Beta(m + 1, n - m + 1);
    its tail above the threshold is a binomial sum. A pair is dropped when that
    tail is below ``miss``.
    """
    least = []
    for seen in range(BATCH, HASHES + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(seen + 1, m) * threshold**m * (1 - threshold) ** (seen + 1 - m)
        least.append(m)
    return tuple(least)


def _sketches(documents: DataFrame, width: int) -> DataFrame:
    """Per document its set size, a 128-bit digest of the set, its band keys and its signature.

    The signature keeps the last byte of each minimum hash. Different hashes
    agree in it once in 256 times, which can only send a few more pairs on to
    verification.
    """
    from hashlib import blake2b

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in tx.slices(batch, "text"):
                sets = shingle_hashes(texts, width)
                least = [minimum_hashes(own) if len(own) else None for own in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        part.column("version"),
                        pa.array([len(own) for own in sets], pa.int64()),
                        pa.array([blake2b(own.tobytes(), digest_size=16).digest() for own in sets], pa.binary()),
                        pa.array([None if own is None else band_keys(own).tobytes() for own in least], pa.binary()),
                        pa.array([None if own is None else own.astype(np.uint8).tobytes() for own in least], pa.binary()),
                    ],
                    names=["id", "version", "n_shingles", "digest", "bands", "signature"],
                )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(sketch, f"id {kind}, version long, n_shingles long, digest binary, bands binary, signature binary")


def _band_keys(classes: DataFrame) -> DataFrame:
    """One row per class and band: ``band`` (its key), ``place`` (which of the bands) and ``node``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column("bands").to_pylist()), dtype=np.int64)
            node = pa.array(np.repeat(np.arange(batch.num_rows), BANDS))
            place = pa.array(np.tile(np.arange(BANDS, dtype=np.int32), batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), place, batch.column("node").take(node)], names=["band", "place", "node"]
            )

    kind = classes.schema["node"].dataType.simpleString()
    return classes.select("node", "bands").mapInArrow(keys, f"band long, place int, node {kind}")


def _signatures(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, HASHES)


def _promising(pairs: DataFrame, classes: DataFrame, threshold: float, miss: float) -> DataFrame:
    """Pairs that sequential comparison of the signatures does not rule out."""
    needed = least_matches(threshold, miss)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = _signatures(batch.column("left")), _signatures(batch.column("right"))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
            for step, least in enumerate(needed):
                part = slice(step * BATCH, (step + 1) * BATCH)
                matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= least]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    one = classes.select(F.col("node").alias("a"), F.col("signature").alias("left"), F.col("n_shingles").alias("size_a"))
    other = classes.select(F.col("node").alias("b"), F.col("signature").alias("right"), F.col("n_shingles").alias("size_b"))
    close = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * (threshold - 1e-9)
    joined = pairs.join(one, "a").join(other, "b").where(close).select("a", "b", "left", "right")
    return joined.mapInArrow(compare, pairs.select("a", "b").schema)


def _shingles(documents: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Full sets of the given classes: ``node`` and ``shingles``, their sorted hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in tx.slices(batch, "text"):
                found = pa.array([own.tobytes() for own in shingle_hashes(texts, width)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), found], names=["node", "shingles"])

    kind = documents.schema["id"].dataType.simpleString()
    rows = documents.join(nodes.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
    # A repeated key may have several texts; any of them stands for its node.
    return rows.mapInArrow(sets, f"node {kind}, shingles binary").groupBy("node").agg(F.max("shingles").alias("shingles"))


def _alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` hundredths of their union."""
    both = np.concatenate((left, right))
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def _across(
    members: DataFrame, classes: DataFrame, documents: DataFrame, width: int, percent: int, miss: float, best_only: bool, steps: StepTables
) -> tuple[DataFrame, DataFrame]:
    """Pairs between different components of a band: those still to verify, and verified links.

    Members outside the band's largest component are its queries. Queries and
    members are dealt into blocks of about ``BLOCK`` rows, and each task
    compares one block with another. With ``best_only`` a query keeps the
    partner with most matches of each block, else all that are not ruled out.
    Their number may grow with the square of a large band, so there the task
    has the full sets, verifies, and keeps one link per query and component.
    """
    needed = least_matches(percent / 100, miss)
    sizes = members.groupBy("band", "component").agg(F.count("*").alias("n"))
    bands = (
        sizes.groupBy("band")
        .agg(F.sum("n").alias("n"), F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("most"))
        .where("n > most")
        .select("band", "main", (F.lit(not best_only) & (F.col("n") > SMALL)).alias("large"), F.ceil(F.col("n") / BLOCK).alias("deals"), F.ceil((F.col("n") - F.col("most")) / BLOCK).alias("asks"))
    )
    rows = steps.store(members.join(bands, "band"))
    own = F.xxhash64("node")
    held = rows.withColumns({"asked": F.lit(False), "deal": F.pmod(own, "deals"), "ask": F.explode(F.sequence(F.lit(0), F.col("asks") - 1))})
    asked = rows.where("component != main").withColumns(
        {"asked": F.lit(True), "ask": F.pmod(own, "asks"), "deal": F.explode(F.sequence(F.lit(0), F.col("deals") - 1))}
    )
    columns = ["band", "deal", "ask", "place", "node", "component", "asked", "large"]
    known = classes.select("node", "signature", F.lit(None).cast("binary").alias("bands") if best_only else "bands")
    dealt = held.select(columns).union(asked.select(columns)).join(known, "node")
    if best_only:
        dealt = dealt.withColumn("shingles", F.lit(None).cast("binary"))
    else:
        sets = _shingles(documents, rows.where("large"), width).select(F.col("node").alias("_node"), "shingles")
        dealt = dealt.join(sets, (F.col("node") == F.col("_node")) & F.col("large"), "left").drop("_node")

    def compare(group: pa.Table) -> pa.Table:
        asked = np.array(group.column("asked").to_pylist())
        signatures = _signatures(group.column("signature"))
        components = group.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
        queries, others = np.flatnonzero(asked), np.flatnonzero(~asked)
        place, large = group.column("place")[0].as_py(), group.column("large")[0].as_py()
        sets = [np.frombuffer(own, dtype=np.uint64) for own in group.column("shingles").to_pylist()] if large else []
        keys = None if best_only else np.frombuffer(b"".join(group.column("bands").to_pylist()), dtype=np.int64).reshape(-1, BANDS)
        left, right = [], []
        for start in range(0, len(queries), 32):
            some = queries[start : start + 32]
            matches = (signatures[some][:, None, :BATCH] == signatures[others][None, :, :BATCH]).sum(axis=2)
            a, b = np.nonzero((matches >= needed[0]) & (components[some][:, None] != components[others]))
            matches, a, b = matches[a, b], some[a], others[b]
            for step, least in enumerate(needed[1:], 1):
                part = slice(step * BATCH, (step + 1) * BATCH)
                matches = matches + (signatures[a, part] == signatures[b, part]).sum(axis=1)
                alive = matches >= least
                matches, a, b = matches[alive], a[alive], b[alive]
            if best_only:
                order = np.lexsort((b, -matches, a))
                first = np.unique(a[order], return_index=True)[1]
                a, b = a[order][first], b[order][first]
            elif place:
                # A pair that shares an earlier band is found there.
                new = (keys[a, :place] != keys[b, :place]).all(axis=1)
                a, b = a[new], b[new]
            if large:
                linked = np.fromiter((_alike(sets[x], sets[y], percent) for x, y in zip(a, b, strict=True)), bool, len(a))
                a, b = a[linked], b[linked]
                first = np.unique(a * len(components) + components[b], return_index=True)[1]
                a, b = a[first], b[first]
            left.append(a)
            right.append(b)
        node = group.column("node")
        pick = [np.concatenate(side) if side else np.zeros(0, dtype=np.int64) for side in (left, right)]
        sure = pa.array(np.full(len(pick[0]), large))
        return pa.table({"a": node.take(pa.array(pick[0])), "b": node.take(pa.array(pick[1])), "sure": sure})

    kind = members.schema["node"].dataType.simpleString()
    found = dealt.groupBy("band", "deal", "ask").applyInArrow(compare, f"a {kind}, b {kind}, sure boolean")
    found = steps.store(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "sure").where("a != b").distinct())
    return found.where("NOT sure").drop("sure"), found.where("sure").drop("sure")


def _verified(pairs: DataFrame, documents: DataFrame, width: int, percent: int, steps: StepTables) -> DataFrame:
    """Pairs whose full shingle sets are at least ``percent`` of their union alike."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in tx.slices(batch, "left"):
                rights = [text or "" for text in part.column("right").to_pylist()]
                keep = []
                for row, (left, right) in enumerate(zip(*(shingle_hashes(side, width) for side in (texts, rights)), strict=True)):
                    if _alike(left, right, percent):
                        keep.append(row)
                yield part.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = steps.store(documents.join(wanted, "id", "left_semi").distinct())
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("right"))
    return steps.store(pairs.join(left, "a").join(right, "b").mapInArrow(compare, pairs.select("a", "b").schema).distinct())


def _merged(groups: DataFrame, links: DataFrame, steps: StepTables) -> DataFrame:
    """``node`` and ``component`` after ``links`` have joined some of the components."""
    one, other = groups.toDF("a", "src"), groups.toDF("b", "dst")
    roots = connected_components(links.join(one, "a").join(other, "b").select("src", "dst")).toDF("component", "root")
    return steps.store(groups.join(roots, "component", "left").select("node", F.coalesce("root", "component").alias("component")))


def _components(rows: DataFrame, sketches: DataFrame, width: int, percent: int, miss: float, steps: StepTables) -> DataFrame:
    """``digest`` and ``component`` of every distinct shingle set."""
    threshold = percent / 100
    classes = steps.store(
        sketches.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("id").alias("node"), *(F.first(name).alias(name) for name in ("n_shingles", "bands", "signature")))
    )
    members = _band_keys(classes)
    pivots = members.groupBy("band").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot != last")
    members = steps.store(members.join(pivots.drop("last"), "band"))
    pairs = members.where("node != pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    # Only texts that share a band are read again, so they are set apart once.
    rows = steps.store(rows.join(members.select(F.col("node").alias("id")).distinct(), "id", "left_semi"))
    links = _verified(steps.store(_promising(pairs, classes, threshold, miss)), rows, width, percent, steps)
    members = members.drop("pivot")
    groups = _merged(classes.select("node", F.col("node").alias("component")), links, steps)
    for best_only in (True, False):
        placed = steps.store(members.join(groups, "node").select("band", "place", "node", "component"))
        open_pairs, sure = _across(placed, classes, rows, width, percent, miss, best_only, steps)
        groups = _merged(groups, sure.union(_verified(open_pairs, rows, width, percent, steps)), steps)
    return classes.select("digest", "node").join(groups, "node").select("digest", "component")


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80, miss: float = 1e-5
) -> DataFrame:
    """Groups of near-duplicate documents: ``key``, ``n_shingles``, ``component_id``, ``kept``, ``version``.

    Documents are linked when their sets of ``width``-word shingles have at least
    ``percent`` hundredths of their union in common. ``component_id`` is the
    smallest key reachable over links; that document alone is ``kept``. ``miss``
    is the chance at which a pair may be pruned although it reaches the
    threshold. A text without words is linked with nothing, and so is a row
    without a key. Rows that share a key are grouped each by its own text, which
    ``version``, a hash of it, tells apart.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketches = stored(_sketches(rows.withColumn("version", F.xxhash64("text")), width), fresh_area(spark, "text_sketches"))
    with StepTables(spark, "near_duplicate_steps") as steps:
        named = stored(_components(rows, sketches, width, percent, miss, steps), fresh_area(spark, "near_duplicates"))
    return (
        sketches.join(named, "digest", "left")
        .withColumn("component", F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id")))
        .select(
            F.col("id").alias(key), "n_shingles", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"), "version"
        )
    )


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Keep one document of each group of :func:`near_duplicates`, the one with the smallest key.

    Rows that repeat both key and text count as one.
    """
    groups = near_duplicates(documents, key, text, **options).where("kept").select(F.col(key).alias("_kept"), F.col("version").alias("_kept_version"))
    rows = documents.withColumn("_version", F.xxhash64(text)).dropDuplicates([key, "_version"])
    same = F.col(key).eqNullSafe(F.col("_kept")) & (F.col("_version") == F.col("_kept_version"))
    return rows.join(groups, same, "left_semi").select(*(f"`{name}`" for name in documents.columns))
