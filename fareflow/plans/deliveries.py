"""Tables kept current from a feed in which trips are resent, corrected and voided.

A delivery carries a whole trip record. The latest one counts: the one with the latest
``delivered_at``, and among those the highest ``delivery_id``. A load is the deliveries
of one calendar date. Each job stores what it needs of earlier loads, so that a new one
is applied without reading the old deliveries again; several waiting loads are applied
together and give the same rows as one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow import workspace
from fareflow.functions.columns import parse_wallclock
from fareflow.operators.keys import add_surrogate_key
from fareflow.operators.relational import bounded_broadcast
from fareflow.sources.ledger import Ledger
from fareflow.sources.tables import read_table

DELIVERY_TABLE = "trip_deliveries"
#: Hour of the next day at which the dashboard first shows a date.
DASHBOARD_HOUR = 7


def load_number() -> Column:
    """The load that a delivery belongs to: its date as days since 1970."""
    return F.unix_date(F.to_date("delivered_at"))


def waiting_loads(deliveries: DataFrame, ledger: Ledger) -> tuple[DataFrame, int, int] | None:
    """Deliveries of the loads that ``ledger`` lacks, with the first and last number; None if there are none.

    The bound is a plain comparison of ``delivered_at``, which Parquet files use to skip older rows.
    """
    applied = ledger.last()
    if applied is not None:
        start = F.date_from_unix_date(F.lit(applied + 1)).cast("timestamp_ntz")
        deliveries = deliveries.where(F.col("delivered_at") >= start)
    waiting = deliveries.withColumn("load", load_number())
    first, last = waiting.agg(F.min("load"), F.max("load")).first()
    return None if first is None else (waiting, first, last)


def deliveries_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DELIVERY_TABLE)


# ------------------------------------------------------------- restatement


def revenue_restatement(deliveries: DataFrame, hour: int = DASHBOARD_HOUR) -> DataFrame:
    """Trips and revenue of each pickup date as first shown, and after all deliveries.

    A delivery holds from its arrival until the trip's next one. It counts in the first showing of its own
    pickup date if that moment lies in between, so one pass over each trip's few deliveries answers for all
    dates; no date is joined with earlier deliveries.
    """
    arrivals = Window.partitionBy("trip_ref").orderBy("delivered_at", "delivery_id")
    states = deliveries.select(
        F.to_date(parse_wallclock(F.col("lpep_pickup_datetime"))).alias("pickup_date"),
        F.coalesce("total_amount", F.lit(0.0)).alias("amount"), "delivered_at",
        F.lead("delivered_at").over(arrivals).alias("until"),
    )
    shown = F.date_add("pickup_date", 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hour))
    first = (F.col("delivered_at") <= shown) & (F.col("until").isNull() | (F.col("until") > shown))
    final = F.col("until").isNull()

    def revenue(counted: Column) -> Column:
        return F.sum(F.when(counted, F.col("amount")).otherwise(0.0))

    return states.where(first | final).groupBy("pickup_date").agg(
        F.count_if(first).alias("first_trips"), revenue(first).alias("first_revenue"),
        F.count_if(final).alias("final_trips"), revenue(final).alias("final_revenue"),
    )


def dashboard_restatement_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pickup date's trips and revenue at 07:00 the next day, and after late and corrected deliveries."""
    return revenue_restatement(deliveries_of(spark, tables_dir))


# ------------------------------------------------------------- stable keys


def extend_trip_keys(deliveries: DataFrame, base: str) -> DataFrame:
    """Give every trip of the waiting loads that has no ``TripID`` the next free one; return all keys.

    New trips are numbered by first load and then by lowest delivery in it. Stored keys are never rewritten:
    they are only scanned for the trips that the loads bring, and the new ones are added beside them.
    """
    spark = deliveries.sparkSession
    ledger = Ledger(spark, base)
    waiting = waiting_loads(deliveries, ledger)
    if waiting is not None:
        rows, first, last = waiting
        with workspace.StepTables(spark, "trip_keys") as tables:
            trips = tables.store(rows.groupBy("trip_ref").agg(F.min(F.struct("load", "delivery_id")).alias("first")))
            known, free = ledger.read("keys"), 0
            if known is not None:
                free = known.agg(F.max("TripID")).first()[0] + 1
                resent = known.join(bounded_broadcast(trips.select("trip_ref")), "trip_ref", "left_semi")
                trips = trips.join(resent.select("trip_ref"), "trip_ref", "left_anti")
            fresh = trips.select("trip_ref", "first.load", "first.delivery_id")
            keyed = add_surrogate_key(fresh, "position", ["load", "delivery_id", "trip_ref"], tables.path())
            keys = keyed.select("trip_ref", (F.col("position") + free).alias("TripID"),
                                F.date_from_unix_date("load").alias("first_load"))
            ledger.commit(first, last, lambda path: keys.write.parquet(f"{path}/keys"))
    keys = ledger.read("keys")
    return spark.createDataFrame([], "trip_ref long, TripID long, first_load date") if keys is None else keys


def stable_trip_keys(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """The lasting ``TripID`` of every delivered trip. Extends the keys under ``base``; new ones by default."""
    return extend_trip_keys(deliveries_of(spark, tables_dir), base or workspace.fresh_area(spark, "trip_keys"))


# ------------------------------------------------------------ zone revenue


def _latest_per_trip(trips: DataFrame) -> DataFrame:
    latest = F.max(F.struct("load", "zone", "amount")).alias("latest")
    return trips.groupBy("trip_ref").agg(latest).select("trip_ref", "latest.*")


def update_zone_revenue(deliveries: DataFrame, base: str) -> DataFrame:
    """Apply the waiting loads to the zone totals and return those of every load so far.

    After a load, each of its trips leaves the zone where it counted and enters the one that its latest
    delivery names. These signed changes are summed per load and zone and added to the stored totals. Only
    the stored trips that a load brings again are looked up. Amounts are summed as decimals, so adding and
    taking away leaves no rounding errors.
    """
    spark = deliveries.sparkSession
    ledger = Ledger(spark, base)
    waiting = waiting_loads(deliveries, ledger)
    if waiting is not None:
        rows, first, last = waiting
        known, totals = ledger.read("trips"), ledger.read("totals")
        amount = F.coalesce(F.nanvl("total_amount", F.lit(None).cast("double")), F.lit(0.0)).cast("decimal(20,6)")
        order = F.struct("delivered_at", "delivery_id", F.col("PULocationID").alias("zone"), amount.alias("amount"))
        trips = rows.groupBy("trip_ref", "load").agg(F.max(order).alias("state")).select(
            "trip_ref", "load", "state.zone", "state.amount")

        def write(path: str) -> None:
            trips.write.parquet(f"{path}/trips")
            states = brought = spark.read.parquet(f"{path}/trips")
            if known is not None:
                again = bounded_broadcast(brought.select("trip_ref").distinct(), base=brought)
                states = states.unionByName(_latest_per_trip(known.join(again, "trip_ref", "left_semi")))
            before = Window.partitionBy("trip_ref").orderBy("load")
            changed = states.withColumn("old", F.lag(F.struct("zone", "amount")).over(before)).where(F.col("load") >= first)
            changes = changed.select("load", F.explode(F.array(
                F.struct("zone", F.lit(1).alias("trips"), "amount"),
                F.struct(F.col("old.zone").alias("zone"), F.lit(-1).alias("trips"), (-F.col("old.amount")).alias("amount")),
            )).alias("change")).select("load", "change.*").where(F.col("zone").isNotNull())
            daily = changes.groupBy("load", "zone").agg(F.sum("trips").alias("trips"),
                                                        F.sum("amount").cast("decimal(30,6)").alias("amount"))
            if totals is not None:
                latest = F.max(F.struct("load", "trips", "amount")).alias("latest")
                daily = daily.unionByName(totals.groupBy("zone").agg(latest).select("zone", "latest.*"))
            # One row per zone and load: as many as there are days, however many trips.
            so_far = Window.partitionBy("zone").orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
            daily.select("load", "zone", F.sum("trips").over(so_far).alias("trips"),
                         F.sum("amount").over(so_far).cast("decimal(30,6)").alias("amount")
                         ).where(F.col("load") >= first).write.parquet(f"{path}/totals")

        ledger.commit(first, last, write)
        ledger.merge({"trips": _latest_per_trip, "totals": lambda rows: rows})
    totals = ledger.read("totals")
    if totals is None:
        return spark.createDataFrame([], "load_date date, pickup_zone_id long, trips long, revenue double")
    return totals.select(F.date_from_unix_date("load").alias("load_date"), F.col("zone").alias("pickup_zone_id"), "trips",
                         F.round("amount", 2).cast("double").alias("revenue"))


def incremental_zone_revenue(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Trips and revenue of each pickup zone after every load that touched it.

    Goes on with the totals under ``base``; new ones by default.
    """
    return update_zone_revenue(deliveries_of(spark, tables_dir), base or workspace.fresh_area(spark, "zone_revenue"))


# ---------------------------------------------------------- distinct trips


def summarize_received_trips(deliveries: DataFrame, keys: DataFrame, base: str) -> DataFrame:
    """Store which trips each waiting load delivered, as bitmaps of their ids; return the summaries of all loads.

    Ids rise with the first load, so a date's new trips fill few bitmaps.
    """
    ledger = Ledger(deliveries.sparkSession, base)
    waiting = waiting_loads(deliveries, ledger)
    if waiting is not None:
        rows, first, last = waiting
        number = F.col("TripID") + 1
        bits = rows.select("load", "trip_ref").join(keys.select("trip_ref", "TripID"), "trip_ref").groupBy(
            "load", F.bitmap_bucket_number(number).alias("bucket")
        ).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("trips"))
        ledger.commit(first, last, lambda path: bits.write.parquet(f"{path}/received"))
    summaries = ledger.read("received")
    return summaries if summaries is not None else deliveries.sparkSession.createDataFrame(
        [], "load int, bucket long, trips binary")


def distinct_trips_in_ranges(summaries: DataFrame, days: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct trips received in the last ``days`` up to each date with deliveries: ``trips_<n>d`` for each range.

    Reads only the stored bitmaps. Each joins the ranges of the dates that follow it.
    """
    dates = bounded_broadcast(summaries.select(F.col("load").alias("date")).distinct())
    spread = summaries.select("bucket", "trips", F.posexplode(
        F.sequence("load", F.col("load") + max(days) - 1)).alias("age", "date")).join(dates, "date")
    joined = spread.groupBy("date", "bucket").agg(*(
        F.bitmap_count(F.bitmap_or_agg(F.when(F.col("age") < n, F.col("trips")).otherwise(F.lit(b"")))).alias(f"_{n}")
        for n in days))
    return joined.groupBy("date").agg(*(F.sum(f"_{n}").alias(f"trips_{n}d") for n in days)).select(
        F.date_from_unix_date("date").alias("delivery_date"), *(f"trips_{n}d" for n in days))


def distinct_trips_received(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Exact number of different trips delivered on each date, and in the 7 and 28 days up to it.

    Goes on with the keys and summaries under ``base``; new ones by default.
    """
    base = base or workspace.fresh_area(spark, "received_trips")
    deliveries = deliveries_of(spark, tables_dir)
    keys = extend_trip_keys(deliveries, f"{base}/keys")
    return distinct_trips_in_ranges(summarize_received_trips(deliveries, keys, f"{base}/summaries"))
