"""Where a trip will end, from what is known when it starts.

The model is a table of probabilities. Counts of a narrow context - a pickup zone at a
time of day - are few, so each context borrows from the next wider one: it counts as if
it had also seen ``MASS`` trips spread as that one expects. The widest expectation mixes
the zones in which trips end anywhere with the chance that a trip ends where it began.

Trips are counted once. All further work is on zone pairs, whose number does not grow
with the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow import workspace
from fareflow.operators.relational import bounded_broadcast
from fareflow.plans import star

MASS = 200.0
HOURS_PER_BAND = 6


def _most_likely() -> Column:
    """The zone of the highest probability; ties go to the lower id."""
    return F.max(F.struct("p", (-F.col("zone")).alias("minus")))


def _refined(counts: DataFrame, context: list[str], expected: DataFrame) -> DataFrame:
    """Probability ``p`` of zones per ``context``, from its counts and what the wider context expects.

    ``counts`` has the trips ``n`` per context and zone, also 0 where a zone only may be the best. Zones without
    trips keep the wider context's order, so no others than its best one can win and the rest need no row.
    """
    total = F.sum("n").over(Window.partitionBy(*context))
    wider = [name for name in expected.columns if name != "p"]
    return counts.withColumn("total", total).join(expected, wider).select(
        *context, "zone", ((F.col("n") + MASS * F.col("p")) / (F.col("total") + MASS)).alias("p"))


def dropoff_table(training: DataFrame, contexts: DataFrame) -> DataFrame:
    """The most likely drop-off ``zone`` and its probability ``p`` for every ``pickup`` and ``band`` of ``contexts``.

    ``training`` has ``pickup``, ``band`` and ``zone`` per trip. Contexts without training trips are answered
    from wider ones; without any training trip the table is empty.
    """
    spark = training.sparkSession
    with workspace.StepTables(spark, "dropoff_model") as tables:
        cells = tables.store(training.groupBy("pickup", "band", "zone").agg(F.count("*").alias("n")))
        contexts = tables.store(contexts.distinct())
        pickups = contexts.select("pickup").distinct()
        back = F.sum(F.when(F.col("pickup") == F.col("zone"), F.col("n")).otherwise(0))
        trips, returning = cells.agg(F.sum("n"), back).first()
        if not trips:
            return spark.createDataFrame([], "pickup int, band int, zone int, p double")
        returns = returning / (trips + 1)  # below 1, so that every zone stays possible
        zones = tables.store(cells.groupBy("zone").agg((F.sum("n") / trips).alias("share")))
        best = -zones.select(F.col("share").alias("p"), "zone").agg(_most_likely().alias("top")).first()["top"]["minus"]

        seen = cells.select("pickup", "zone", "n").unionByName(
            pickups.select("pickup", F.explode(F.array("pickup", F.lit(best))).alias("zone"), F.lit(0).alias("n"))
        ).groupBy("pickup", "zone").agg(F.sum("n").alias("n"))
        stays = F.when(F.col("pickup") == F.col("zone"), F.lit(returns)).otherwise(0.0)
        prior = seen.join(zones, "zone").select("pickup", "zone", ((1 - returns) * F.col("share") + stays).alias("p"))
        by_pickup = tables.store(_refined(seen, ["pickup"], prior))

        likely = by_pickup.groupBy("pickup").agg(_most_likely().alias("top"))
        candidates = contexts.join(likely, "pickup").select(
            "pickup", "band", (-F.col("top.minus")).alias("zone"), F.lit(0).alias("n"))
        seen = cells.unionByName(candidates).groupBy("pickup", "band", "zone").agg(F.sum("n").alias("n"))
        answers = _refined(seen, ["pickup", "band"], by_pickup).groupBy("pickup", "band").agg(_most_likely().alias("top"))
        answers = answers.select("pickup", "band", (-F.col("top.minus")).alias("zone"), "top.p")
        return workspace.stored(answers, workspace.fresh_area(spark, "dropoff_table"))


def dropoff_zone_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most likely drop-off zone of each test trip, from its pickup zone and time, with its probability.

    Every fifth trip by ``TripID`` is a test trip; the others train the model.
    """
    trips = star.keyed_trips_of(spark, tables_dir).select(
        "TripID", F.col("PULocationID").alias("pickup"), F.col("DOLocationID").alias("zone"),
        F.floor(F.hour("pickup_time") / HOURS_PER_BAND).cast("int").alias("band"))
    tests = F.col("TripID") % 5 == 0
    table = dropoff_table(trips.where(~tests), trips.select("pickup", "band"))
    return trips.where(tests).drop("zone").join(bounded_broadcast(table), ["pickup", "band"]).select(
        "TripID", F.col("zone").alias("predicted_zone_id"), F.col("p").alias("probability"))
