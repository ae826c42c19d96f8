"""Graph iterations against brute force, and streaming ingest across files and restarts."""

from __future__ import annotations

import numpy as np
import pytest

from fareflow.operators.graph import connected_components, damped_flow_rank

EDGES = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 2.0), (3, 3, 1.0), (4, 1, 1.0), (1, 5, 1.0), (7, 8, 2.0)]


def brute_force_rank(edges, damping=0.85):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[ix[s], ix[d]] += x
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[:, i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    # Solve score = (1 - d) / n + d * M score directly.
    score = np.linalg.solve(np.eye(n) - damping * m, np.full(n, (1 - damping) / n))
    return {node: score[ix[node]] for node in nodes}


def test_flow_rank_matches_linear_solve(spark):
    edges = spark.createDataFrame(EDGES, "src int, dst int, weight double")
    got = {r.node: r.score for r in damped_flow_rank(edges).collect()}
    want = brute_force_rank(EDGES)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark):
    edges = spark.createDataFrame(EDGES, "src int, dst int, weight double")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 7: 7, 8: 7}


RAW = ("VendorID double, lpep_pickup_datetime string, total_amount double, PULocationID bigint")


def _deliver(spark, folder, batches):
    for rows in batches:
        spark.createDataFrame(rows, RAW).coalesce(1).write.mode("append").parquet(folder)
