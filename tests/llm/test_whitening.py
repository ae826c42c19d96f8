"""Whitened embeddings against a dense eigendecomposition, with odd vectors.

All vectors here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest

from fareflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def expected(vectors):
    steps = [[int(np.floor(256 * np.float64(np.float32(v)))) for v in vector] for vector in vectors]
    fitted = np.array(sorted({tuple(row) for row in steps}), dtype=object)
    count, sums = len(fitted), fitted.sum(axis=0)
    middle = (fitted - sums / count).astype(float)
    values, directions = np.linalg.eigh(middle.T @ middle / count)
    order = np.argsort(-values)[:4]
    order = order[values[order] > 1e-9 * values.sum()]
    white = (np.array(steps, dtype=float) - (sums / count).astype(float)) @ directions[:, order] / np.sqrt(values[order])
    deviations = [sum(int(count * x - s) ** 2 for x, s in zip(row, sums)) for row in steps]
    return count, white, deviations, values[order] / values.sum()


def check(rows, ids, vectors):
    count, white, deviations, explained = expected(vectors)
    found = {(row.vec_id, row.component): row for row in rows if row.vec_id in set(ids)}
    assert len(found) == len(ids) * white.shape[1]
    for component in range(white.shape[1]):
        column = np.array([found[key, component + 1].whitened for key in ids])
        sign = np.sign(column @ white[:, component])
        assert np.allclose(sign * column, white[:, component], atol=1e-8)
        for key, deviation in zip(ids, deviations):
            row = found[key, component + 1]
            assert (row.n, row.deviation) == (count, deviation)
            assert row.explained == pytest.approx(explained[component], rel=1e-9)
            assert row.identity_error < 1e-9


def test_whitened_vectors_equal_dense_solution(spark):
    rng = np.random.default_rng(5)
    mixing = rng.standard_normal((7, 7)) * np.logspace(0, -2, 7)
    long = (rng.standard_normal((400, 7)) @ mixing + 30).tolist()
    long += [long[0]] * 150  # copies carry no extra weight
    short = rng.standard_normal((40, 3)).tolist()
    rows = [(at, vector, "kept") for at, vector in enumerate(long + short)]
    bad = [None, [], [1.0, None, 2.0], [float("nan")] * 7, [float("inf")] * 3]
    rows += [(10_000 + at, vector, None) for at, vector in enumerate(bad)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(20)
    found = whitening.whitened_vectors(frame, "vec_id", "embedding").collect()
    assert len(found) == 4 * len(long) + 3 * len(short)
    check(found, list(range(len(long))), long)
    check(found, list(range(len(long), len(long) + len(short))), short)


def test_factors_of_many_tasks_are_merged(spark):
    rng = np.random.default_rng(6)
    steps = [rng.integers(-500, 500, width).tolist() for width in (2, 5) for _ in range(400)]
    frame = spark.createDataFrame([(row,) for row in steps], "steps array<long>").repartition(40).checkpoint()
    middle = whitening.centres(frame)
    factors = {row.width: np.array(row.factor).reshape(row.width, -1) for row in whitening.triangular_factors(frame, middle).collect()}
    for width in (2, 5):
        rows = np.array([row for row in steps if len(row) == width], dtype=float)
        rows -= rows.mean(axis=0)
        assert np.allclose(factors[width].T @ factors[width], rows.T @ rows)


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25], None), (2, [0.5, 0.25], None)], SCHEMA)
    assert whitening.whitened_vectors(same, "vec_id", "embedding").collect() == []
    assert whitening.whitened_vectors(same.limit(0), "vec_id", "embedding").collect() == []
    line = spark.createDataFrame([(at, [float(at), 2.0 * at, 1.0], None) for at in range(5)], SCHEMA)
    found = whitening.whitened_vectors(line, "vec_id", "embedding").collect()
    assert [row.component for row in found] == [1] * 5
    assert found[0].explained == pytest.approx(1)


@pytest.mark.parametrize("kind", ["random", "equal values", "graded", "zero"])
def test_directions_of_small_matrices(kind):
    rng = np.random.default_rng(2)
    for size in (1, 2, 3, 6, 30):
        matrix = np.triu(rng.standard_normal((size, size)))
        if kind == "equal values":
            turned = np.linalg.qr(rng.standard_normal((size, size)))[0]
            matrix = np.linalg.qr(np.diag([5.0] * min(size, 3) + [1.0] * max(0, size - 3)) @ turned, mode="r")
        elif kind == "graded":
            matrix *= np.logspace(0, -12, size)[:, None]
        elif kind == "zero":
            matrix *= 0
        values, directions = whitening.leading_directions(matrix, 4)
        dense = np.linalg.svd(matrix, compute_uv=False)
        assert np.allclose(values, dense[: len(values)], rtol=1e-12)
        assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix.T @ matrix @ directions, directions * values**2, atol=1e-12 * (dense[0] or 1) ** 2)
