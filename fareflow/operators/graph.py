"""Iterative graph algorithms over edge DataFrames.

Both algorithms keep one row per node and one row per edge and iterate with
joins and aggregations.  Each iteration's tables are written to the session's
checkpoint folder, which cuts the lineage so that plans stay flat and a lost
executor only recomputes one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.workspace import StepTables, fresh_area, shared_root, stored


def _cut(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)  # names the checkpoint folder where a local session has none
    return df.checkpoint(eager=True)


def damped_flow_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """Random-walk score of every node of a weighted directed graph.

    ``edges`` has ``src``, ``dst`` and ``weight``.  Nodes are every ``src`` and
    ``dst``.  A walker follows an out-edge with probability proportional to
    its weight, jumps to a uniform node with probability ``1 - damping``, and
    jumps uniformly from nodes without out-edges.  Scores sum to 1.  Iterates
    until the L1 change is below ``tolerance``; each step shrinks the change at
    least by the factor ``damping``, which must be below 1.  A tolerance under
    the rounding error of a sum of doubles, about 1e-14, may never be reached
    and is refused.  Returns ``node, score``.
    """
    if not 0 <= damping < 1 or tolerance < 1e-14:
        raise ValueError("damping must be in [0, 1) and tolerance at least 1e-14")
    edges = _cut(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = _cut(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(None).cast("double"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    transitions = _cut(
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))
    )
    dangling = _cut(nodes.join(out_weight.select(F.col("src").alias("node")), "node", "left_anti"))
    ranks = _cut(nodes.withColumn("score", F.lit(1.0 / n)))
    teleport = (1.0 - damping) / n
    while True:
        flow = transitions.join(ranks.select(F.col("node").alias("src"), "score"), "src").groupBy("dst").agg(
            F.sum(F.col("score") * F.col("p")).alias("_in")
        )
        lost = ranks.join(dangling, "node").agg(F.coalesce(F.sum("score"), F.lit(0.0))).scalar()
        new = nodes.join(flow.select(F.col("dst").alias("node"), "_in"), "node", "left").select(
            "node",
            (F.lit(teleport) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + lost / F.lit(n))).alias("score"),
        )
        new = _cut(new)
        change = new.join(ranks.withColumnRenamed("score", "_old"), "node").agg(
            F.sum(F.abs(F.col("score") - F.col("_old")))
        ).first()[0]
        ranks = new
        if change < tolerance:
            return ranks


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected connected components: ``node, component`` for every node of ``edges``.

    ``edges`` has ``src`` and ``dst``; edges with a null end are left out.  The
    component is the smallest node id in it.  Every round hangs each node below
    its smallest neighbour, follows these pointers to their roots (doubling
    the step each time) and carries on with the edges between roots, until no
    edge is left.  Rounds grow with the logarithm of the number of nodes, also
    on long chains.
    """
    spark = edges.sparkSession
    with StepTables(spark, "component_steps") as steps:
        ends = steps.store(edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst"))
        labels = ends.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("component", F.col("node"))
        links = ends.where("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
        links = steps.store(links)
        while not links.isEmpty():
            roots = _roots(links, steps)
            root_of = roots.select(F.col("node").alias("component"), "root")
            labels = steps.store(labels.join(root_of, "component", "left").select("node", F.coalesce("root", "component").alias("component")))
            source = roots.select(F.col("node").alias("src"), F.col("root").alias("_src"))
            target = roots.select(F.col("node").alias("dst"), F.col("root").alias("_dst"))
            links = steps.store(
                links.join(source, "src").join(target, "dst").where("_src != _dst")
                .select(F.least("_src", "_dst").alias("src"), F.greatest("_src", "_dst").alias("dst")).distinct()
            )
        return stored(labels, fresh_area(spark, "components"))


def _roots(links: DataFrame, steps: StepTables) -> DataFrame:
    """``node`` and ``root``: where the pointers to each node's smallest neighbour end."""
    neighbours = links.union(links.select("dst", "src"))
    roots = steps.store(neighbours.groupBy("src").agg(F.least("src", F.min("dst")).alias("root")).withColumnRenamed("src", "node"))
    while True:
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("_above"))
        lifted = steps.store(roots.join(above, "root").select("node", F.col("_above").alias("root"), (F.col("_above") != F.col("root")).alias("_moved")))
        roots = lifted.drop("_moved")
        if lifted.where("_moved").isEmpty():
            return roots
