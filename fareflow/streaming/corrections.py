"""A trips table kept current by a stream of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import workspace
from fareflow.plans.deliveries import DELIVERY_TABLE
from fareflow.sources.ledger import Ledger
from fareflow.streaming.jobs import table_stream


def _fold(rows: DataFrame) -> DataFrame:
    """Latest delivery and number of deliveries per trip. Folding in any order or twice over gives the same."""
    return rows.groupBy("trip_ref").agg(F.max("latest").alias("latest"), F.sum("deliveries").alias("deliveries"))


def current_trips(spark: SparkSession, base: str) -> DataFrame | None:
    """The table under ``base``: each trip's latest delivery whole, and how often it was delivered."""
    stored = Ledger(spark, base).read("trips")
    return None if stored is None else _fold(stored).select("trip_ref", "latest.*", "deliveries")


def apply_corrections(deliveries: DataFrame, base: str, checkpoint: str) -> None:
    """Bring the trips table under ``base`` up to date with all that the stream ``deliveries`` has to offer.

    Each micro-batch is reduced to one row per trip and committed under its number. A restart goes on after
    the last finished batch, and a batch that was committed just before a stop is not counted again. The
    latest delivery wins whatever batch brings it, so late and tied ones need no special care.
    """
    values = [name for name in deliveries.columns if name not in ("trip_ref", "delivered_at", "delivery_id")]

    def write(batch: DataFrame, number: int) -> None:
        ledger = Ledger(batch.sparkSession, base)
        latest = F.struct("delivered_at", "delivery_id", *(f"`{name}`" for name in values))
        rows = _fold(batch.select("trip_ref", latest.alias("latest"), F.lit(1).cast("long").alias("deliveries")))
        ledger.commit(number, number, lambda path: rows.write.parquet(f"{path}/trips"))
        ledger.merge({"trips": _fold})

    query = deliveries.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    query.awaitTermination()


def streaming_trip_corrections(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Stream ``trip_deliveries`` into a table of current trips, voided ones included.

    Goes on with the table under ``base``; a new one by default.
    """
    base = base or workspace.fresh_area(spark, "streaming", "trip_corrections")
    stream = table_stream(spark, tables_dir, DELIVERY_TABLE)
    apply_corrections(stream, f"{base}/table", f"{base}/checkpoint")
    found = current_trips(spark, f"{base}/table")
    if found is None:
        found = spark.createDataFrame([], stream.schema.add("deliveries", "long"))
    names = [name for name in stream.columns if name not in ("trip_ref", "delivery_id", "delivered_at")]
    return found.select("trip_ref", "delivery_id", "delivered_at", *names, "deliveries")
