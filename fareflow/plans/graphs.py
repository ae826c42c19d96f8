"""The zone-to-zone trip graph: flow rank and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.operators.graph import connected_components, damped_flow_rank
from fareflow.plans import star


def trip_graph(trips: DataFrame) -> DataFrame:
    """Edges ``src -> dst`` weighted by the number of trips (self-trips included).

    Trips are reduced to one row per zone pair before any iteration, so the
    graph has at most zones squared edges.
    """
    return trips.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped random-walk score of every zone over the trip graph, with its rank."""
    scores = damped_flow_rank(trip_graph(star.clean_trips_of(spark, tables_dir)))
    # One row per zone: a small table, ranked globally.
    order = Window.orderBy(F.col("score").desc(), F.col("node").asc())
    return scores.select(
        F.col("node").cast("int").alias("zone_id"), "score", F.row_number().over(order).cast("int").alias("rank")
    )


def zone_flow_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the trip graph, ignoring direction."""
    labels = connected_components(trip_graph(star.clean_trips_of(spark, tables_dir)))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").cast("int").alias("zone_id"), F.col("component").cast("int"), "component_size"
    )
