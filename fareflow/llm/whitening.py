"""Whitening of embeddings: decorrelated components of unit variance.

Vectors are put on a grid of 1/256 and the model is fitted on the distinct grid
vectors, so copies carry no extra weight. Tasks reduce their centred rows to one
triangular factor R each, and the factors are merged a few at a time. The last R,
one small square matrix, is brought to bidiagonal form with Householder
reflections; the dqds algorithm finds its singular values and twisted
factorisations the directions. No covariance matrix is formed, which would
square the condition number.

Vectors of different lengths cannot share a model: each length has its own. All
models together hold a few numbers per entry of one vector of every length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.workspace import StepTables

STEPS_PER_UNIT = 256
COMPONENTS = 4
MERGED_FACTORS = 16
_EPS = np.finfo(np.float64).eps
_WIDE = 2.0**62


@dataclass
class Centre:
    """Number and sum of the fitted vectors of one length; sums are kept modulo 2**64 and as doubles."""

    count: int
    wrapped: np.ndarray
    sums: np.ndarray


@dataclass
class Whitening:
    """Fitted model of one vector length: one column of ``directions`` per component."""

    centre: Centre
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0


# ---------------------------------------------------------------- vectors


def is_complete(vector: Column) -> Column:
    """Whether a vector exists and all its entries are finite numbers."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def grid(vector: Column) -> Column:
    """Entries as whole steps of the grid, rounded down."""
    return F.transform(vector, lambda v: F.floor(v.cast("double") * STEPS_PER_UNIT))


def runs(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, np.ndarray]]:
    """Cut a batch into runs of rows with vectors of one length: first row and matrix."""
    vectors = batch.column(column)
    offsets = vectors.offsets.to_numpy()
    values = vectors.values.to_numpy(zero_copy_only=False)
    widths = np.diff(offsets)
    starts = np.flatnonzero(np.concatenate(([True], widths[1:] != widths[:-1]))) if len(widths) else []
    for start, end in zip(starts, [*starts[1:], len(widths)], strict=True):
        yield int(start), values[offsets[start] : offsets[end]].reshape(end - start, widths[start])


def centred(steps: np.ndarray, centre: Centre) -> tuple[np.ndarray, np.ndarray]:
    """``count * steps - sums`` as wrapped integers and as doubles.

    The integers are exact where the result fits in 64 bits, whatever overflowed on the way.
    """
    rough = centre.count * steps.astype(np.float64) - centre.sums
    with np.errstate(over="ignore"):
        exact = np.int64(centre.count) * steps - centre.wrapped
    return exact, np.where(np.abs(rough) < _WIDE, exact.astype(np.float64), rough)


# ------------------------------------------------------ sums and factors


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector length and position: rows and sum, the latter in two halves that cannot overflow."""
    totals: dict[int, list] = {}
    for batch in batches:
        for _, steps in runs(batch, "steps"):
            held = totals.setdefault(steps.shape[1], [0, 0, 0])
            held[0] += len(steps)
            held[1] = held[1] + (steps >> 20).sum(axis=0)
            held[2] = held[2] + (steps & 0xFFFFF).sum(axis=0)
    for width, (rows, high, low) in totals.items():
        columns = [np.full(width, width), np.arange(width), np.full(width, rows), high, low]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         names=["width", "position", "rows", "high", "low"])


def centres(distinct: DataFrame) -> dict[int, Centre]:
    """Exact count and sums of the vectors of every length."""
    parts = distinct.select("steps").mapInArrow(
        _sum_batches, "width long, position long, rows long, high long, low long")
    total = (F.sum(F.col("high").cast("decimal(20,0)")) * (1 << 20) + F.sum(F.col("low").cast("decimal(20,0)")))
    found: dict[int, list] = {}
    for row in parts.groupBy("width", "position").agg(F.sum("rows").alias("rows"), total.alias("total")).collect():
        found.setdefault(row["width"], []).append((row["position"], row["rows"], int(row["total"])))
    result = {}
    for width, entries in found.items():
        sums = [total for _, _, total in sorted(entries)]
        wrapped = np.array([total % (1 << 64) for total in sums], dtype=np.uint64).astype(np.int64)
        result[width] = Centre(entries[0][1], wrapped, np.array(sums, dtype=np.float64))
    return result


_FACTOR = "width long, part long, factor array<double>"


def _factor_rows(found: Iterator[tuple[int, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for width, part, factor in found:
        yield pa.RecordBatch.from_arrays(
            [pa.array([width], pa.int64()), pa.array([part], pa.int64()),
             pa.array([factor.ravel()], pa.list_(pa.float64()))], names=["width", "part", "factor"])


def _triangle(rows: np.ndarray) -> np.ndarray:
    """Upper triangular factor of ``rows``, always square."""
    factor = np.linalg.qr(rows, mode="r")
    missing = rows.shape[1] - len(factor)
    return np.vstack([factor, np.zeros((missing, rows.shape[1]))]) if missing else factor


def triangular_factors(distinct: DataFrame, middle: dict[int, Centre]) -> DataFrame:
    """One triangular factor of the centred vectors per length: ``width``, ``part`` 0, ``factor``.

    A task holds the factor of one length at a time, as its rows are sorted by length.
    """
    shared = distinct.sparkSession.sparkContext.broadcast(middle)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()

        def factors():
            factor = None
            for batch in batches:
                for _, steps in runs(batch, "steps"):
                    width = steps.shape[1]
                    centre = shared.value[width]
                    if factor is not None and factor.shape[1] != width:
                        yield factor.shape[1], part, factor
                        factor = None
                    for start in range(0, len(steps), 4 * width):
                        rows = centred(steps[start : start + 4 * width], centre)[1] / centre.count
                        factor = _triangle(rows if factor is None else np.vstack([factor, rows]))
            if factor is not None:
                yield factor.shape[1], part, factor

        yield from _factor_rows(factors())

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        width, part = (value.as_py() for value in key)
        factor = None
        for other in table.column("factor"):
            rows = other.values.to_numpy().reshape(width, width)
            factor = rows if factor is None else _triangle(np.vstack([factor, rows]))
        return pa.Table.from_batches(_factor_rows(iter([(width, part, factor)])))

    ordered = distinct.sortWithinPartitions(F.size("steps"))
    parts = ordered.rdd.getNumPartitions()
    found = ordered.select("steps").mapInArrow(reduce, _FACTOR)
    while parts > 1:
        target = F.floor(F.col("part") / MERGED_FACTORS).alias("part")
        found = found.select("width", target, "factor").groupBy("width", "part").applyInArrow(merge, _FACTOR)
        parts = -(-parts // MERGED_FACTORS)
    return found


# -------------------------------------------------- singular directions


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, upper diagonal and right reflectors of the bidiagonal form of a square matrix."""
    work = matrix.copy()
    size = len(work)
    reflectors = []
    for k in range(size):
        left = _reflector(work[k:, k])
        work[k:, k:] -= np.outer(left, 2 * (left @ work[k:, k:]))
        if k < size - 2:
            right = _reflector(work[k, k + 1 :])
            work[k:, k + 1 :] -= np.outer(2 * (work[k:, k + 1 :] @ right), right)
            reflectors.append(right)
    return np.diagonal(work).copy(), np.diagonal(work, 1).copy(), reflectors


def _reflector(column: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection maps ``column`` to its first axis; zeros if it is there already."""
    top = np.abs(column).max()
    if top == 0 or not column[1:].any():
        return np.zeros_like(column)
    vector = column / top
    vector[0] += np.copysign(np.linalg.norm(vector), vector[0])
    return vector / np.linalg.norm(vector)


def _qd_pass(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform with a shift; also its running differences."""
    new_q, new_e, differences = [], [], []
    d = q[0] - shift
    for i in range(len(e)):
        differences.append(d)
        head = d + e[i]
        ratio = q[i + 1] / head if head else 0.0
        new_q.append(head)
        new_e.append(e[i] * ratio)
        d = (d * ratio if head else q[i + 1]) - shift
    return [*new_q, d], new_e, [*differences, d]


def singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Singular values of an upper bidiagonal matrix, falling, by the dqds algorithm.

    Differences of a pass without a shift are the reciprocals of the inverse's diagonal. One over the
    sum of reciprocals is thus a shift that never exceeds the least value.
    """
    scale = max(np.abs(diagonal).max(initial=0.0), np.abs(upper).max(initial=0.0))
    if scale == 0:
        return np.zeros(len(diagonal))
    q = [float(v) for v in (diagonal / scale) ** 2]
    e = [float(v) for v in (upper / scale) ** 2]
    found, total = [], 0.0
    pending = [(q, e, total)]
    while pending:
        q, e, total = pending.pop()
        while len(q) > 1:
            cut = next((i for i in range(len(e) - 1, -1, -1)
                        if e[i] <= _EPS * _EPS * (total + min(q[i], q[i + 1])) or e[i] < 1e-290), None)
            if cut is not None:
                pending.append((q[: cut + 1], e[:cut], total))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            q, e, differences = _qd_pass(q, e, 0.0)
            if min(differences) <= 0:
                continue
            shift = (1 - 1e-12 * len(q)) / sum(1 / d for d in differences)
            trial = _qd_pass(q, e, shift)
            if min(trial[2]) >= 0:
                q, e, total = trial[0], trial[1], total + shift
        found.append(total + q[0])
    return scale * np.sqrt(np.sort(np.maximum(found, 0.0))[::-1])


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """Right singular vector of a bidiagonal matrix for a singular value.

    The shifted product is factored from the top and from the bottom; the vector starts where both meet
    with the least remainder.
    """
    size, shift = len(diagonal), value * value
    q, e, cross = diagonal**2, upper**2, diagonal[:-1] * upper
    tiny = _EPS * _EPS * max(shift, 1e-290)
    top, down, s = np.empty(size), np.empty(size - 1), -shift
    for i in range(size - 1):
        top[i] = s
        pivot = (s + q[i]) or tiny
        down[i] = cross[i] / pivot
        s = e[i] * s / pivot - shift
    top[size - 1] = s
    bottom, up, p = np.empty(size), np.empty(size - 1), q[size - 1] - shift
    bottom[size - 1] = p
    for i in range(size - 2, -1, -1):
        pivot = (e[i] + p) or tiny
        up[i] = cross[i] / pivot
        p = p * q[i] / pivot - shift
        bottom[i] = p
    vector = np.zeros(size)
    start = int(np.argmin(np.abs(top + bottom + shift)))
    vector[start] = 1.0
    for i in range(start - 1, -1, -1):
        vector[i] = -down[i] * vector[i + 1]
    for i in range(start, size - 1):
        vector[i + 1] = -up[i] * vector[i]
    return vector / np.linalg.norm(vector)


def leading_directions(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest singular values of a square matrix and their right directions as columns.

    Values that are zero to rounding have no direction. Where values are so close that their vectors
    coincide, inverse iteration with the found ones removed gives the others.
    """
    diagonal, upper, reflectors = bidiagonal(matrix)
    values = singular_values(diagonal, upper)
    values = values[:wanted][values[:wanted] > len(matrix) * _EPS * values[0]]
    found = np.zeros((len(matrix), 0))
    for value in values:
        vector = twisted_vector(diagonal, upper, value)
        image = diagonal * vector + np.append(upper * vector[1:], 0.0)
        astray = abs(np.linalg.norm(image) - value) > 1e-10 * value
        if astray or np.abs(found.T @ vector).max(initial=0.0) > 1e-9:
            vector = _next_in_cluster(diagonal, upper, value, found)
        found = np.column_stack([found, vector])
    for k in range(len(reflectors) - 1, -1, -1):
        found[k + 1 :] -= np.outer(reflectors[k], 2 * (reflectors[k] @ found[k + 1 :]))
    return values, found


def _next_in_cluster(diagonal: np.ndarray, upper: np.ndarray, value: float, found: np.ndarray) -> np.ndarray:
    size = len(diagonal)
    form = np.diag(diagonal) + np.diag(upper, 1)
    shifted = form.T @ form - np.eye(size) * value * value * (1 + 1e-14)
    vector = np.random.default_rng(size).standard_normal(size)
    for _ in range(4):
        for _ in range(2):
            vector -= found @ (found.T @ vector)
        vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
    for _ in range(2):
        vector -= found @ (found.T @ vector)
    return vector / np.linalg.norm(vector)


# ------------------------------------------------------------------ model


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Fit the leading ``components`` on the distinct grid vectors, one model per vector length.

    Vectors that are null, empty or not finite are left out. A length whose vectors are all equal has a
    model without components.
    """
    vector = F.col(f"`{column}`")
    steps = vectors.where(is_complete(vector) & (F.size(vector) > 0)).select(grid(vector).alias("steps"))
    models = {}
    with StepTables(vectors.sparkSession, "whitening") as tables:
        distinct = tables.store(steps.distinct())
        middle = centres(distinct)
        for row in triangular_factors(distinct, middle).toLocalIterator():
            width = row["width"]
            factor = np.array(row["factor"]).reshape(width, width)
            values, directions = leading_directions(factor, components)
            total = (factor**2).sum()
            models[width] = Whitening(middle[width], directions, values / np.sqrt(middle[width].count),
                                      values**2 / total if total else values)
        _measure(distinct, models)
    return models


def project(steps: np.ndarray, model: Whitening) -> np.ndarray:
    """Whitened components of grid vectors, one row per vector."""
    return centred(steps, model.centre)[1] / model.centre.count @ model.directions / model.deviations


def _measure(distinct: DataFrame, models: dict[int, Whitening]) -> None:
    """Set each model's largest difference between the covariance of whitened vectors and the identity."""
    shared = distinct.sparkSession.sparkContext.broadcast(models)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, steps in runs(batch, "steps"):
                width = steps.shape[1]
                white = project(steps, shared.value[width])
                white = np.column_stack([np.ones(len(white)), white])
                held[width] = held.get(width, 0.0) + white.T @ white
        for width, moment in held.items():
            cells = np.arange(moment.size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(moment.size, width)), pa.array(cells), pa.array(moment.ravel())],
                names=["width", "cell", "moment"])

    sums = distinct.select("steps").mapInArrow(moments, "width long, cell long, moment double")
    rows = sums.groupBy("width", "cell").agg(F.sum("moment").alias("moment")).collect()
    for width, model in models.items():
        size = len(model.deviations) + 1
        moment = np.array([m for _, m in sorted((r["cell"], r["moment"]) for r in rows if r["width"] == width)])
        moment = moment.reshape(size, size) / model.centre.count
        covariance = moment[1:, 1:] - np.outer(moment[0, 1:], moment[0, 1:])
        model.identity_error = float(np.abs(covariance - np.eye(size - 1)).max(initial=0.0))


def whitened_vectors(vectors: DataFrame, key: str, column: str, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every vector that is complete.

    Returns one row per vector and component: ``key``, ``component`` (from 1, by falling variance), ``n``
    (distinct grid vectors fitted), ``deviation`` (sum of squares of ``n * steps - sums``, null beyond 64
    bits), ``whitened``, ``explained`` (share of the total variance) and ``identity_error``. Vectors that are
    null, empty or hold null or non-finite entries have no row; neither has a component without variance, so
    vectors that are all equal give an empty result. Repeated keys and vectors each keep their rows.
    """
    models = fit_whitening(vectors, column, components)
    shared = vectors.sparkSession.sparkContext.broadcast(models)
    vector = F.col(f"`{column}`")
    steps = vectors.where(is_complete(vector) & (F.size(vector) > 0)).select(
        F.col(f"`{key}`").alias("key"), grid(vector).alias("steps"))
    kind = steps.schema["key"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, matrix in runs(batch, "steps"):
                model = shared.value[matrix.shape[1]]
                exact, rough = centred(matrix, model.centre)
                fits = (rough**2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                with np.errstate(over="ignore"):
                    deviation = (exact * exact).sum(axis=1)
                white = project(matrix, model)
                rows, count = white.shape
                repeat = np.repeat(np.arange(rows), count)
                yield pa.RecordBatch.from_arrays([
                    batch.column("key").slice(start, rows).take(pa.array(repeat)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, model.centre.count)),
                    pa.array(deviation[repeat], mask=~fits[repeat]),
                    pa.array(white.ravel()),
                    pa.array(np.tile(model.explained, rows)),
                    pa.array(np.full(rows * count, model.identity_error)),
                ], names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    found = steps.mapInArrow(apply, f"key {kind}, component int, n long, deviation long, whitened double, "
                                    "explained double, identity_error double")
    return found.withColumnRenamed("key", key)
