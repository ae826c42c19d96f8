"""Analytic reports over the trips.

Reports that only aggregate read the clean trips: they are the same rows as
the keyed trips, and the surrogate key is not needed to group them, so no
global sort runs.  Reports that return ``TripID`` read the keyed trips.

Every aggregation groups on the trip side first (Spark combines partial
results in each task before the shuffle, so a busy zone costs no more than a
quiet one) and joins the small zone or label lookups by broadcast.  Windows
only run over aggregated rows whose group size is bounded by the calendar or
by the number of zones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.functions.columns import great_circle_miles, hour_floor, month_text
from fareflow.operators.relational import bounded_broadcast
from fareflow.plans import star
from fareflow.plans.lookups import code_labels, known_zone_flag, label_of, zone_attribute

SERVICE_YEAR = 2020


def _minutes(start: str = "pickup_time", end: str = "dropoff_time") -> Column:
    return F.timestamp_diff("SECOND", F.col(start), F.col(end)) / 60.0


def _seconds(start: str = "pickup_time", end: str = "dropoff_time") -> Column:
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.clean_trips_of(spark, tables_dir)


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.clean_zones_of(spark, tables_dir)


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part / whole)


# ------------------------------------------------------------ revenue


def revenue_by_zone_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, tips and trips per pickup zone and month (months outside 2020 kept)."""
    return zone_month_revenue(_trips(spark, tables_dir), _zones(spark, tables_dir))


def zone_month_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    agg = (
        trips
        .groupBy(F.col("PULocationID").alias("pickup_zone_id"), month_text(F.col("pickup_time")).alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"), F.sum("tip_amount").alias("tips"))
    )
    named = zone_attribute(agg, zones, "pickup_zone_id", "Zone", "pickup_zone")
    return named.select("pickup_zone_id", "pickup_zone", "month", "trips", "revenue", "tips")


def revenue_by_borough_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue and trips per pickup borough (null borough for unknown zones)."""
    return borough_day_revenue(_trips(spark, tables_dir), _zones(spark, tables_dir))


def borough_day_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    trips = zone_attribute(trips, zones, "PULocationID", "Borough", "borough")
    return (
        trips.groupBy("borough", F.to_date("pickup_time").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
        .withColumn("avg_total", F.col("revenue") / F.col("trips"))
    )


def cumulative_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue with its running total over all earlier dates.

    The running total is a window over the daily rows: one row per calendar
    date with trips, a bounded table however many trips there are.
    """
    daily = (
        _trips(spark, tables_dir)
        .groupBy(F.to_date("pickup_time").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    running = Window.orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_revenue", F.sum("revenue").over(running))


def payment_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trips by payment type per month, with the payment type's label."""
    return month_payment_mix(_trips(spark, tables_dir), code_labels(spark, tables_dir))


def month_payment_mix(trips: DataFrame, labels: DataFrame) -> DataFrame:
    agg = (
        trips
        .groupBy(month_text(F.col("pickup_time")).alias("month"), "payment_type")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    month_total = F.sum("trips").over(Window.partitionBy("month"))
    agg = agg.withColumn("share", F.col("trips") / month_total)
    labelled = label_of(agg, labels, "payment_type", "payment_type", "label")
    return labelled.select("month", "payment_type", "label", "trips", "share", "revenue")


def tip_rate_by_pickup_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card tip rate per pickup zone: tips as a share of fares."""
    agg = (
        _trips(spark, tables_dir)
        .where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
        .groupBy(F.col("PULocationID").alias("pickup_zone_id"))
        .agg(
            F.count(F.lit(1)).alias("card_trips"),
            F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
            (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate"),
        )
    )
    named = zone_attribute(agg, _zones(spark, tables_dir), "pickup_zone_id", "Zone", "pickup_zone")
    return named.select("pickup_zone_id", "pickup_zone", "card_trips", "tipped_trips", "tip_rate")


def airport_trip_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of trips billed at an airport rate (rate codes 2 and 3)."""
    airport = F.col("RatecodeID").isin(2, 3)
    return (
        _trips(spark, tables_dir)
        .groupBy(month_text(F.col("pickup_time")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(airport).alias("airport_trips"),
            F.coalesce(F.sum(F.when(airport, F.col("total_amount"))), F.lit(0.0)).alias("airport_revenue"),
        )
        .select("month", "trips", "airport_trips", (F.col("airport_trips") / F.col("trips")).alias("share"),
                "airport_revenue")
    )


def congestion_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Congestion surcharge collected per month and drop-off borough."""
    trips = zone_attribute(_trips(spark, tables_dir), _zones(spark, tables_dir), "DOLocationID", "Borough",
                           "dropoff_borough")
    return trips.groupBy(month_text(F.col("pickup_time")).alias("month"), "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("congestion_surcharge") > 0).alias("surcharged_trips"),
        F.sum("congestion_surcharge").alias("surcharge"),
    )


def borough_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean distance from each pickup borough to each drop-off borough."""
    zones = _zones(spark, tables_dir)
    trips = zone_attribute(_trips(spark, tables_dir), zones, "PULocationID", "Borough", "pickup_borough")
    trips = zone_attribute(trips, zones, "DOLocationID", "Borough", "dropoff_borough")
    return trips.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"), F.avg("distance").alias("avg_distance")
    )


def night_trip_share_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trips picked up between 00:00 and 05:59, per pickup borough and month."""
    trips = zone_attribute(_trips(spark, tables_dir), _zones(spark, tables_dir), "PULocationID", "Borough", "borough")
    night = F.hour("pickup_time") <= 5
    return (
        trips.groupBy("borough", month_text(F.col("pickup_time")).alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(night).alias("night_trips"))
        .withColumn("night_share", F.col("night_trips") / F.col("trips"))
    )


def vendor_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips, revenue and store-and-forward share per record provider."""
    return vendor_days(_trips(spark, tables_dir), code_labels(spark, tables_dir))


def vendor_days(trips: DataFrame, labels: DataFrame) -> DataFrame:
    agg = (
        trips
        .groupBy("VendorID", F.to_date("pickup_time").alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.avg(F.when(F.col("store_and_fwd") == "Y", 1.0).otherwise(0.0)).alias("stored_share"),
        )
    )
    labelled = label_of(agg, labels, "VendorID", "VendorID", "vendor_name")
    return labelled.select("VendorID", "vendor_name", "pickup_date", "trips", "revenue", "stored_share")


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue over pickup borough x payment type x month with every subtotal.

    The trips are first reduced to one row per (pickup zone, payment type,
    month); the cube's eight groupings then expand only those rows.
    ``grouping_id`` has bit 4 for a totalled borough, 2 for payment type and 1
    for month.
    """
    base = (
        _trips(spark, tables_dir)
        .groupBy("PULocationID", "payment_type", month_text(F.col("pickup_time")).alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    base = zone_attribute(base, _zones(spark, tables_dir), "PULocationID", "Borough", "borough")
    return base.cube("borough", "payment_type", "month").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("revenue").alias("revenue"),
    ).select("borough", "payment_type", "month", "grouping_id", "trips", "revenue")


def revenue_rollup_borough_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue rolled up from pickup zone to borough to the grand total (known zones only)."""
    base = (
        _trips(spark, tables_dir)
        .groupBy("PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    zones = _zones(spark, tables_dir).select("LocationID", "Borough").distinct()
    zones = bounded_broadcast(zones)
    base = base.join(zones, base["PULocationID"] == zones["LocationID"], "inner")
    rolled = base.rollup("Borough", "PULocationID").agg(
        F.grouping_id().alias("_g"), F.sum("trips").cast("bigint").alias("trips"), F.sum("revenue").alias("revenue")
    )
    level = F.when(F.col("_g") == 0, "zone").when(F.col("_g") == 1, "borough").otherwise("total")
    return rolled.select(
        level.alias("level"), F.col("Borough").alias("borough"), F.col("PULocationID").alias("pickup_zone_id"),
        "trips", "revenue",
    )


def zone_revenue_rank_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five pickup zones by revenue within each borough (known zones only)."""
    per_zone = (
        _trips(spark, tables_dir)
        .groupBy("PULocationID")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    zones = _zones(spark, tables_dir).select("LocationID", "Borough", "Zone")
    zones = bounded_broadcast(zones)
    ranked = per_zone.join(zones, per_zone["PULocationID"] == zones["LocationID"], "inner")
    by_borough = Window.partitionBy("Borough")
    order = Window.partitionBy("Borough").orderBy(F.col("revenue").desc(), F.col("PULocationID").asc())
    ranked = ranked.withColumn("_total", F.sum("revenue").over(by_borough)).withColumn(
        "rank", F.row_number().over(order)
    )
    return ranked.where(F.col("rank") <= 5).select(
        F.col("Borough").alias("borough"), F.col("rank").cast("int"), F.col("PULocationID").alias("pickup_zone_id"),
        F.col("Zone").alias("pickup_zone"), "revenue", _share(F.col("revenue"), F.col("_total")).alias("revenue_share"),
    )


# ---------------------------------------------------------------- time


def hourly_trip_series(spark: SparkSession, tables_dir: str, year: int = SERVICE_YEAR) -> DataFrame:
    """One row per hour of the service year, empty hours with 0 trips and 0.0 revenue."""
    start, end = f"{year}-01-01 00:00:00", f"{year + 1}-01-01 00:00:00"
    trips = _trips(spark, tables_dir).where(
        (F.col("pickup_time") >= F.lit(start).cast("timestamp_ntz")) & (F.col("pickup_time") < F.lit(end).cast("timestamp_ntz"))
    )
    hourly = trips.groupBy(hour_floor(F.col("pickup_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    hours = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start).cast("timestamp_ntz"), F.lit(f"{year}-12-31 23:00:00").cast("timestamp_ntz"),
                       F.expr("INTERVAL 1 HOUR"))
        ).alias("hour_start")
    )
    return hours.join(hourly, "hour_start", "left").select(
        "hour_start", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def trips_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean distance by weekday (1 Monday .. 7 Sunday) and hour; all 168 cells."""
    agg = (
        _trips(spark, tables_dir)
        .groupBy((F.weekday("pickup_time") + 1).alias("weekday"), F.hour("pickup_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("distance").alias("avg_distance"))
    )
    cells = spark.range(168).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    return cells.join(agg, ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), "avg_distance"
    )


def zone_demand_rolling_7d(spark: SparkSession, tables_dir: str, year: int = SERVICE_YEAR) -> DataFrame:
    """Daily pickups per zone over every date of the year, with the trailing 7-day mean.

    Each zone's dates are generated from a date sequence (no join of all
    pairs), and the rolling window runs per zone over at most 366 rows.
    """
    daily = (
        _trips(spark, tables_dir)
        .where(F.year("pickup_time") == year)
        .groupBy(F.col("PULocationID").alias("pickup_zone_id"), F.to_date("pickup_time").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("pickups"))
    )
    zones = daily.select("pickup_zone_id").distinct()
    grid = zones.select(
        "pickup_zone_id",
        F.explode(F.sequence(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date"))).alias("pickup_date"),
    )
    dense = grid.join(daily, ["pickup_zone_id", "pickup_date"], "left").withColumn(
        "pickups", F.coalesce("pickups", F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("pickup_zone_id").orderBy("pickup_date").rowsBetween(-6, 0)
    return dense.withColumn("avg_7d", F.avg("pickups").over(w))


def zone_net_flow_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-offs minus pickups per zone and day.

    Pickups and drop-offs become one stream of (zone, day, +1/-1) rows and a
    single aggregation sums them; no join of two trip-sized sides.
    """
    trips = _trips(spark, tables_dir)
    ups = trips.select(F.col("PULocationID").alias("zone_id"), F.to_date("pickup_time").alias("day"),
                       F.lit(1).alias("p"), F.lit(0).alias("d"))
    downs = trips.select(F.col("DOLocationID").alias("zone_id"), F.to_date("dropoff_time").alias("day"),
                         F.lit(0).alias("p"), F.lit(1).alias("d"))
    return (
        ups.unionByName(downs)
        .groupBy("zone_id", "day")
        .agg(F.sum("p").cast("bigint").alias("pickups"), F.sum("d").cast("bigint").alias("dropoffs"))
        .withColumn("net", F.col("dropoffs") - F.col("pickups"))
    )


def zone_pickup_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest and mean wait between successive pickups per zone and day.

    Pickup times have whole seconds, so the trips are first reduced to one row
    per distinct (zone, day, second) with a count; equal times contribute gaps
    of 0.  The gap window then runs over at most 86,400 rows per zone and day,
    however busy the zone.  The mean gap telescopes to (last - first) / (n - 1).
    """
    per_second = (
        _trips(spark, tables_dir)
        .groupBy(F.col("PULocationID").alias("pickup_zone_id"), F.to_date("pickup_time").alias("pickup_date"),
                 "pickup_time")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("pickup_zone_id", "pickup_date").orderBy("pickup_time")
    gaps = per_second.withColumn(
        "gap", F.timestamp_diff("SECOND", F.lag("pickup_time").over(w), F.col("pickup_time"))
    )
    return gaps.groupBy("pickup_zone_id", "pickup_date").agg(
        F.sum("n").cast("bigint").alias("pickups"),
        F.max(F.when(F.col("n") > 1, F.greatest(F.coalesce("gap", F.lit(0)), F.lit(0))).otherwise(F.col("gap")))
        .cast("bigint").alias("max_gap_seconds"),
        F.min("pickup_time").alias("_first"),
        F.max("pickup_time").alias("_last"),
    ).select(
        "pickup_zone_id", "pickup_date", "pickups", "max_gap_seconds",
        F.when(F.col("pickups") > 1,
               F.timestamp_diff("SECOND", F.col("_first"), F.col("_last")) / (F.col("pickups") - 1)).alias("avg_gap_seconds"),
    )


def first_last_trip_per_zone_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last pickup of each day in each zone, with their trip ids.

    A plain aggregation: the smallest (time, id) and the largest (time, -id)
    pairs give the earliest and latest trips, lowest id first among equal times.
    """
    keyed = star.keyed_trips_of(spark, tables_dir)
    agg = keyed.groupBy(F.col("PULocationID").alias("pickup_zone_id"), F.to_date("pickup_time").alias("pickup_date")).agg(
        F.min(F.struct("pickup_time", "TripID")).alias("_first"),
        F.max(F.struct(F.col("pickup_time"), (-F.col("TripID")).alias("neg"))).alias("_last"),
    )
    return agg.select(
        "pickup_zone_id", "pickup_date",
        F.col("_first.pickup_time").alias("first_pickup"), F.col("_last.pickup_time").alias("last_pickup"),
        F.col("_first.TripID").alias("first_trip_id"), (-F.col("_last.neg")).alias("last_trip_id"),
    )


# ------------------------------------------------------------ zones & hours


def trip_duration_by_zone_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration statistics per pickup zone and hour; mph over trips with positive duration."""
    return zone_hour_durations(_trips(spark, tables_dir))


def zone_hour_durations(trips: DataFrame) -> DataFrame:
    trips = trips.withColumn("minutes", _minutes())
    positive = F.col("minutes") > 0
    return trips.groupBy(F.col("PULocationID").alias("pickup_zone_id"), F.hour("pickup_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("minutes").alias("avg_minutes"),
        F.min("minutes").alias("min_minutes"),
        F.max("minutes").alias("max_minutes"),
        (F.sum(F.when(positive, F.col("distance"))) / F.sum(F.when(positive, F.col("minutes") / 60.0))).alias("avg_mph"),
    )


def busiest_zones_by_hour(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` busiest pickup zones per hour of day; ties go to the lower zone id."""
    return hour_top_zones(_trips(spark, tables_dir), top)


def hour_top_zones(trips: DataFrame, top: int = 5) -> DataFrame:
    counts = trips.groupBy(
        F.hour("pickup_time").alias("hour"), F.col("PULocationID").alias("pickup_zone_id")
    ).agg(F.count(F.lit(1)).alias("trips"))
    order = Window.partitionBy("hour").orderBy(F.col("trips").desc(), F.col("pickup_zone_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("hour", F.col("rank").cast("int"), "pickup_zone_id", "trips")


def top_zone_pairs(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` most travelled (pickup, drop-off) zone pairs with mean distance and revenue."""
    pairs = _trips(spark, tables_dir).groupBy(
        F.col("PULocationID").alias("pickup_zone_id"), F.col("DOLocationID").alias("dropoff_zone_id")
    ).agg(F.count(F.lit(1)).alias("trips"), F.avg("distance").alias("avg_distance"),
          F.sum("total_amount").alias("revenue"))
    order = [F.col("trips").desc(), F.col("pickup_zone_id").asc(), F.col("dropoff_zone_id").asc()]
    best = pairs.orderBy(*order).limit(top)
    # ``best`` has at most ``top`` rows, so numbering them in one window is cheap.
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "pickup_zone_id", "dropoff_zone_id", "trips", "avg_distance", "revenue"
    )


def most_likely_dropoff_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent drop-off zone per pickup zone and hour (ties to the lower id).

    Two aggregations and no window: counts per (pickup, hour, drop-off), then
    per (pickup, hour) the largest (count, -drop-off id) pair.
    """
    counts = _trips(spark, tables_dir).groupBy(
        F.col("PULocationID").alias("pickup_zone_id"), F.hour("pickup_time").alias("hour"), "DOLocationID"
    ).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("pickup_zone_id", "hour").agg(
        F.sum("n").alias("trips"), F.max(F.struct(F.col("n"), (-F.col("DOLocationID")).alias("neg"))).alias("_top")
    )
    return best.select(
        "pickup_zone_id", "hour", (-F.col("_top.neg")).cast("int").alias("dropoff_zone_id"),
        F.col("trips").cast("bigint").alias("trips"), F.col("_top.n").alias("top_trips"),
        (F.col("_top.n") / F.col("trips")).alias("top_share"),
    )


def passenger_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips by trip type and reported passenger count, with the share within the trip type."""
    agg = _trips(spark, tables_dir).groupBy("trip_type", "passengers").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total")
    )
    total = F.sum("trips").over(Window.partitionBy("trip_type"))
    return agg.select("trip_type", "passengers", "trips", (F.col("trips") / total).alias("share"), "avg_total")


# Distance bands in miles: (name, lower bound); each band runs to the next bound.
DISTANCE_BANDS = [("[0,1)", 0.0), ("[1,2)", 1.0), ("[2,5)", 2.0), ("[5,10)", 5.0), ("[10,20)", 10.0),
                  ("[20,50)", 20.0), ("[50, infinity)", 50.0)]


def distance_band_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean fare and mean total per distance band; negative distances in ``below_0``."""
    d = F.col("distance")
    band = F.when(d < 0, F.lit("below_0"))
    start = F.when(d < 0, F.lit(None).cast("double"))
    for i, (name, lo) in enumerate(DISTANCE_BANDS):
        hi = DISTANCE_BANDS[i + 1][1] if i + 1 < len(DISTANCE_BANDS) else None
        cond = (d >= lo) if hi is None else ((d >= lo) & (d < hi))
        band = band.when(cond, F.lit(name))
        start = start.when(cond, F.lit(lo))
    return _trips(spark, tables_dir).groupBy(band.alias("band"), start.alias("band_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare"), F.avg("total_amount").alias("avg_total")
    ).where(F.col("band").isNotNull())


def fare_percentiles_by_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank fare percentiles (25, 50, 90, 99) per rate code.

    The trips are reduced to one row per (rate code, fare) with a count, so
    the running count window only sees distinct fares - amounts in cents form
    a bounded set - not trips; a rate code holding most trips stays cheap.
    """
    counts = _trips(spark, tables_dir).groupBy("RatecodeID", "fare_amount").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("RatecodeID").orderBy("fare_amount").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("cum", F.sum("n").over(running)).withColumn(
        "total", F.sum("n").over(Window.partitionBy("RatecodeID"))
    )
    pcts = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    aggs = [F.first("total").alias("trips")]
    for name, p in pcts.items():
        # The fare at rank ceil(p*n) is the smallest whose running count reaches it.
        aggs.append(F.min(F.when(F.col("cum") >= F.ceil(F.lit(p) * F.col("total")), F.col("fare_amount"))).alias(name))
    return cum.groupBy("RatecodeID").agg(*aggs).select(
        "RatecodeID", F.col("trips").cast("bigint"), *pcts.keys()
    )


def approx_duration_quantiles_by_zone(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile duration per pickup zone.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (rank
    error about 1/``accuracy``), combined across tasks like a sum.
    """
    trips = _trips(spark, tables_dir).withColumn("minutes", _minutes())
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return trips.groupBy(F.col("PULocationID").alias("pickup_zone_id")).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("_q")
    ).select("pickup_zone_id", "trips", F.col("_q")[0].alias("p50_minutes"), F.col("_q")[1].alias("p90_minutes"))


def approx_distinct_zone_pairs_by_month(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact trips and an estimate of distinct zone pairs per month (HyperLogLog++)."""
    pair = F.col("PULocationID").cast("bigint") * 1_000_000 + F.col("DOLocationID").cast("bigint")
    return _trips(spark, tables_dir).groupBy(month_text(F.col("pickup_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(pair, rsd).cast("bigint").alias("pairs")
    )


def approx_top_zone_pairs(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Zone pairs carrying more than ``support`` of all trips.

    Zone pairs form a bounded key space (zones squared), so one aggregation
    with map-side combining counts them exactly in a single pass over the
    trips; the counts are therefore within any error bound and never low.
    """
    trips = _trips(spark, tables_dir)
    counts = trips.groupBy(
        F.col("PULocationID").alias("pickup_zone_id"), F.col("DOLocationID").alias("dropoff_zone_id")
    ).agg(F.count(F.lit(1)).alias("est_trips"))
    total = counts.agg(F.sum("est_trips")).scalar()
    return counts.where(F.col("est_trips") > F.lit(support) * total)


# ----------------------------------------------------------- trip checks


def trip_speed_outliers(spark: SparkSession, tables_dir: str, max_mph: float = 100.0) -> DataFrame:
    """Trips with distance but no elapsed time, or faster than ``max_mph``."""
    keyed = star.keyed_trips_of(spark, tables_dir).withColumn("seconds", _seconds())
    mph = F.when(F.col("seconds") > 0, F.col("distance") / (F.col("seconds") / 3600.0))
    kind = F.when(F.col("seconds") <= 0, "no_time").when(mph > max_mph, "too_fast")
    return keyed.where(F.col("distance") > 0).select(
        "TripID", "distance", "seconds", mph.alias("mph"), kind.alias("kind")
    ).where(F.col("kind").isNotNull())


def fare_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose total differs from the sum of its parts by more than half a cent."""
    keyed = star.keyed_trips_of(spark, tables_dir)
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
             "congestion_surcharge"]
    total = F.lit(0.0)
    for p in parts:
        total = total + F.col(p)
    out = keyed.select("TripID", "total_amount", F.round(total, 2).alias("parts_sum"))
    return out.where(F.abs(F.col("total_amount") - F.col("parts_sum")) > 0.005).withColumn(
        "difference", F.round(F.col("total_amount") - F.col("parts_sum"), 2)
    )


def trip_anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of trips breaking each plausibility rule, in one aggregation, eight rows."""
    zones = _zones(spark, tables_dir)
    trips = known_zone_flag(_trips(spark, tables_dir), zones, "PULocationID", "_pu_known")
    trips = known_zone_flag(trips, zones, "DOLocationID", "_do_known")
    seconds = _seconds()
    rules = {
        "pickup_outside_2020": (F.col("pickup_time") < F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"))
        | (F.col("pickup_time") >= F.lit("2021-01-01 00:00:00").cast("timestamp_ntz")),
        "dropoff_before_pickup": F.col("dropoff_time") < F.col("pickup_time"),
        "zero_duration": F.col("dropoff_time") == F.col("pickup_time"),
        "over_24_hours": seconds > 24 * 3600,
        "zero_distance": F.col("distance") == 0,
        "negative_total": F.col("total_amount") < 0,
        "zero_total": F.col("total_amount") == 0,
        "unknown_zone": ~F.col("_pu_known") | ~F.col("_do_known"),
    }
    wide = trips.agg(F.count(F.lit(1)).alias("_all"), *[F.count_if(c).alias(n) for n, c in rules.items()])
    rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("trips")) for n in rules])
    return wide.select(F.col("_all"), F.explode(rows).alias("r")).select(
        F.col("r.rule").alias("rule"), F.col("r.trips").cast("bigint").alias("trips"),
        F.coalesce(F.col("r.trips") / F.when(F.col("_all") > 0, F.col("_all")), F.lit(0.0)).alias("share"),
    )


def zone_straight_line_check(spark: SparkSession, tables_dir: str, ratio: float = 0.9) -> DataFrame:
    """Trips shorter than ``ratio`` times the great-circle distance between their zones' points."""
    keyed = star.keyed_trips_of(spark, tables_dir).where(F.col("PULocationID") != F.col("DOLocationID"))
    zones = _zones(spark, tables_dir)
    t = zone_attribute(keyed, zones, "PULocationID", "latitude", "_lat1")
    t = zone_attribute(t, zones, "PULocationID", "longitude", "_lon1")
    t = zone_attribute(t, zones, "DOLocationID", "latitude", "_lat2")
    t = zone_attribute(t, zones, "DOLocationID", "longitude", "_lon2")
    t = t.where(F.col("_lat1").isNotNull() & F.col("_lat2").isNotNull())
    miles = great_circle_miles(F.col("_lat1"), F.col("_lon1"), F.col("_lat2"), F.col("_lon2"))
    return t.select(
        "TripID", F.col("PULocationID").alias("pickup_zone_id"), F.col("DOLocationID").alias("dropoff_zone_id"),
        "distance", miles.alias("straight_miles"),
    ).where(F.col("distance") < F.lit(ratio) * F.col("straight_miles"))


def decoded_trip_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed trips with each coded attribute replaced by its label."""
    labels = code_labels(spark, tables_dir)
    t = star.keyed_trips_of(spark, tables_dir)
    t = label_of(t, labels, "VendorID", "VendorID", "vendor")
    t = label_of(t, labels, "RatecodeID", "RatecodeID", "rate")
    t = label_of(t, labels, "payment_type", "payment_type", "payment")
    t = label_of(t, labels, "trip_type", "trip_type", "trip_kind")
    stored = F.when(F.col("store_and_fwd") == "Y", True).when(F.col("store_and_fwd") == "N", False)
    return t.select("TripID", "vendor", "rate", "payment", "trip_kind", stored.alias("stored"))


def stratified_trip_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible ``fraction`` sample of clean trips, taken within each month and pickup borough.

    Each trip is kept when a seeded hash of all its values falls below the
    fraction, so every stratum is sampled at the same rate. The trip with the
    smallest hash of its stratum always stays, so small strata are represented
    too. The same input always gives the same sample, and no stratum is gathered.
    """
    trips = _trips(spark, tables_dir)
    cols = trips.columns
    trips = zone_attribute(trips, _zones(spark, tables_dir), "PULocationID", "Borough", "pickup_borough")
    steps = 1 << 40
    trips = trips.withColumns({
        "month": month_text(F.col("pickup_time")),
        "_draw": F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(steps)),
    })
    least = trips.groupBy(F.col("month").alias("_month"), F.col("pickup_borough").alias("_borough")).agg(F.min("_draw").alias("_least"))
    same = F.col("month").eqNullSafe(F.col("_month")) & F.col("pickup_borough").eqNullSafe(F.col("_borough"))
    chosen = (F.col("_draw") < F.lit(int(fraction * steps))) | (F.col("_draw") == F.col("_least"))
    return trips.join(least, same).where(chosen).select("month", "pickup_borough", *cols)
