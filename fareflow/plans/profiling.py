"""Profiles, data dictionaries and duplicate finders over the raw and clean inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.relational import bounded_broadcast
from fareflow.operators.profile import data_dictionary, profile_dataset, profile_nulls
from fareflow.plans import star
from fareflow.plans.lookups import code_labels
from fareflow.plans.schemas import RAW_TRIP_COLUMNS
from fareflow.sources.tables import spread


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape, any missing cell and any repeated row of the raw and clean trips and zones."""
    raw_t = star.raw_trips(spark, tables_dir)
    raw_z = star.raw_zones(spark, tables_dir)
    parts = [
        profile_dataset(raw_t, "raw_trips"),
        profile_dataset(star.clean_trips(raw_t), "clean_trips"),
        profile_dataset(raw_z, "raw_zones"),
        profile_dataset(star.clean_zones(raw_z), "clean_zones"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per column of the raw trip and zone tables."""
    return profile_nulls(star.raw_trips(spark, tables_dir), star.TRIP_TABLE).unionByName(
        profile_nulls(star.raw_zones(spark, tables_dir), star.ZONE_TABLE)
    )


def trip_data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, distinct values, missing cells, minimum and maximum of every raw column."""
    return data_dictionary(star.raw_trips(spark, tables_dir), star.TRIP_TABLE).unionByName(
        data_dictionary(star.raw_zones(spark, tables_dir), star.ZONE_TABLE)
    )


def approx_data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact missing cells and estimated distinct values of every raw trip column, in one pass."""
    return data_dictionary(star.raw_trips(spark, tables_dir), star.TRIP_TABLE, approximate=True)


def duplicate_trip_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip records submitted more than once, with their number of copies.

    A grouping on all 20 columns; partial aggregation collapses copies inside
    each task first, so a record sent many times is not a hot shuffle key.
    """
    raw = spread(star.raw_trips(spark, tables_dir))
    return raw.groupBy(*RAW_TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


# Columns that identify a trip whatever its amounts say.
TRIP_IDENTITY = ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
                 "trip_distance"]


def near_duplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips resubmitted with other values: same provider, times, zones and distance."""
    distinct = spread(star.raw_trips(spark, tables_dir)).dropDuplicates()
    return (
        distinct.groupBy(*TRIP_IDENTITY)
        .agg(F.count(F.lit(1)).alias("variants"), F.min("total_amount").alias("min_total"),
             F.max("total_amount").alias("max_total"))
        .where(F.col("variants") >= 2)
    )


# Coded raw columns and the code set that describes each.
CODED_COLUMNS = ["VendorID", "RatecodeID", "payment_type", "trip_type"]


def unlabelled_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code values in the raw trips that the code dictionary does not describe.

    The four coded columns are counted per value first (a few dozen rows),
    then anti-joined with the labels; a fractional value never matches.
    """
    raw = star.raw_trips(spark, tables_dir)
    cells = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("code_set"), F.col(c).cast("double").alias("code"))
                            for c in CODED_COLUMNS])).alias("x")
    ).select("x.*").where(F.col("code").isNotNull() & ~F.isnan("code"))
    counts = cells.groupBy("code_set", "code").agg(F.count(F.lit(1)).alias("trips"))
    labels = code_labels(spark, tables_dir).select("code_set", F.col("code").cast("double").alias("_code")).distinct()
    return counts.join(
        bounded_broadcast(labels),
        (counts["code_set"] == labels["code_set"]) & (counts["code"] == labels["_code"]),
        "left_anti",
    )
