"""Column layouts of the raw inputs and the star schema."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 20 columns of a raw trip record, in delivery order.
RAW_TRIP_COLUMNS = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type", "congestion_surcharge",
]

# Short names given to five raw columns by cleaning.
TRIP_RENAMES = {
    "lpep_pickup_datetime": "pickup_time",
    "lpep_dropoff_datetime": "dropoff_time",
    "store_and_fwd_flag": "store_and_fwd",
    "passenger_count": "passengers",
    "trip_distance": "distance",
}

TRIP_TIME_COLUMNS = ["pickup_time", "dropoff_time"]

# Coded columns narrowed to int by cleaning (fractions truncate).
TRIP_INT_COLUMNS = ["VendorID", "RatecodeID", "PULocationID", "DOLocationID", "passengers", "payment_type", "trip_type"]

AMOUNT_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]


def _struct(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in spec])


# Clean trips, with ehail_fee dropped as it is always empty.
CLEAN_TRIP_SCHEMA = _struct([
    ("VendorID", IntegerType()),
    ("pickup_time", TimestampNTZType()),
    ("dropoff_time", TimestampNTZType()),
    ("store_and_fwd", StringType()),
    ("RatecodeID", IntegerType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("passengers", IntegerType()),
    ("distance", DoubleType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("payment_type", IntegerType()),
    ("trip_type", IntegerType()),
    ("congestion_surcharge", DoubleType()),
])

ZONE_SCHEMA = _struct([
    ("LocationID", IntegerType()),
    ("Borough", StringType()),
    ("Zone", StringType()),
    ("service_zone", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
])

ZONE_COLUMNS = [f.name for f in ZONE_SCHEMA.fields]

ADMIN_COLUMNS = ["TripID", "VendorID", "store_and_fwd", "RatecodeID"]

PAYMENT_COLUMNS = [
    "TripID", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type", "congestion_surcharge",
]

TRIPS_DIM_COLUMNS = [
    "TripID", "pickup_time", "dropoff_time", "pickup_location", "dropoff_location",
    "distance", "passengers", "trip_type",
]

LONG_TRIP_COLUMNS = ["TripID", "pickup_location", "dropoff_location", "distance", "total_amount"]

# Columns every keyed-trips table and every locations table must carry.
REQUIRED_TRIP_COLUMNS = ["TripID", "pickup_time", "dropoff_time", "PULocationID", "DOLocationID", "fare_amount", "total_amount"]
REQUIRED_ZONE_COLUMNS = ["LocationID", "Zone", "longitude", "latitude"]
