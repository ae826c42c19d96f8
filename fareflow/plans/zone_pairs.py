"""Zone pairs that come into use and fall out of use, estimated from small monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow import workspace
from fareflow.functions.columns import month_text
from fareflow.plans import star
from fareflow.sources import versions

#: Base-2 logarithm of the entries of a sketch: estimates stay within some 2 % of the pairs of both months.
SKETCH_SIZE = 14


def summarize_pairs(trips: DataFrame) -> DataFrame:
    """One theta sketch of the (pickup, drop-off) pairs per month: ``month``, ``pairs``."""
    pair = F.shiftleft(F.col("PULocationID").cast("long"), 32) + F.col("DOLocationID")
    return trips.groupBy(month_text(F.col("pickup_time")).alias("month")).agg(
        F.theta_sketch_agg(pair, SKETCH_SIZE).alias("pairs"))


def changed_pairs(summaries: DataFrame) -> DataFrame:
    """Estimated pairs of each month that the month before lacks, and the other way round.

    Reads only the summaries, of which there is one per month with trips. The first month has only new pairs.
    """
    months = Window.orderBy("month")
    both = summaries.select("month", "pairs", F.lag("month").over(months).alias("previous_month"),
                            F.lag("pairs").over(months).alias("previous"))

    def only_in(sketch: str, other: str):
        return F.theta_sketch_estimate(F.theta_difference(sketch, other))

    return both.select(
        "month", "previous_month",
        F.coalesce(only_in("pairs", "previous"), F.theta_sketch_estimate("pairs")).alias("new_pairs"),
        F.coalesce(only_in("previous", "pairs"), F.lit(0)).cast("long").alias("gone_pairs"),
    )


def zone_pair_changes(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Estimated zone pairs that came into use and fell out of use each month.

    The monthly summaries are kept under ``base``; in a new folder by default.
    """
    base = base or workspace.fresh_area(spark, "zone_pairs")
    summaries = summarize_pairs(star.clean_trips_of(spark, tables_dir))
    path = versions.publish(spark, base, lambda folder: summaries.write.parquet(folder))
    return changed_pairs(spark.read.parquet(path))
