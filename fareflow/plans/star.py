"""The trip star schema: clean inputs, keyed trips and the four star tables.

Model (one row per clean trip unless noted)::

    payments  (fact)       TripID, eight amounts, payment_type, trip_type
    admin     (dimension)  TripID, VendorID, store_and_fwd, RatecodeID
    trips     (dimension)  TripID, times, pickup/drop-off zone names, distance,
                           passengers, trip_type - only trips whose two zones are known
    locations (dimension)  one row per clean zone

All four derive from the keyed trips: the clean trips with a dense,
reproducible ``TripID``.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import workspace
from fareflow.functions.columns import ISO_SECONDS_PATTERN, to_int_truncating
from fareflow.operators.clean import (
    cast_columns,
    drop_duplicate_rows,
    drop_empty_columns,
    drop_null_rows,
    missing_columns,
    parse_timestamps,
    rename_columns,
)
from fareflow.operators.keys import add_surrogate_key
from fareflow.operators.relational import (
    bounded_broadcast,
    filter_greater,
    join_fact_dimension,
    limit_rows,
    lookup_roles,
)
from fareflow.plans.schemas import (
    ADMIN_COLUMNS,
    LONG_TRIP_COLUMNS,
    PAYMENT_COLUMNS,
    TRIP_INT_COLUMNS,
    TRIP_RENAMES,
    TRIP_TIME_COLUMNS,
    TRIPS_DIM_COLUMNS,
    ZONE_COLUMNS,
)
from fareflow.sources.tables import read_table

TRIP_TABLE = "trip_records"
ZONE_TABLE = "zone_lookup"

# Distance, in miles, above which a trip counts as long.
LONG_TRIP_MILES = 10.0


# ---------------------------------------------------------------- cleaning


#: Holds, until copies are removed, what narrowing a trip's codes and times would lose.
_AS_SUBMITTED = "_as_submitted"
#: Most rows that one task compares or sorts at a time, so that its memory does not grow with the table.
ROWS_PER_TASK = 500_000


def _clean_with_copies(raw: DataFrame, time_format: str, strict: bool) -> tuple[DataFrame, int]:
    """Steps 2 to 6 of :func:`clean_trips`, and the number of tasks to remove the copies in.

    Two rows are copies if they are equal in all columns, ``_AS_SUBMITTED`` among them. That is null where the
    clean values tell all about the raw ones.
    """
    empty, rows = missing_columns(raw)
    df = drop_null_rows(drop_empty_columns(raw, empty))
    df = rename_columns(df, TRIP_RENAMES)
    codes = [c for c in TRIP_INT_COLUMNS if c in df.columns]
    if strict and time_format == ISO_SECONDS_PATTERN:  # one text per time
        kept = codes
        changed = reduce(or_, [to_int_truncating(df, c).cast(df.schema[c].dataType) != F.col(c) for c in codes], F.lit(False))
    else:
        kept, changed = [*codes, *(c for c in TRIP_TIME_COLUMNS if c in df.columns)], F.lit(True)
    submitted = df.withColumn(_AS_SUBMITTED, F.when(changed, F.struct(*kept)))
    narrowed = cast_columns(parse_timestamps(submitted, TRIP_TIME_COLUMNS, time_format, strict), {c: "int" for c in TRIP_INT_COLUMNS})
    usual = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return narrowed, max(usual, math.ceil(rows / ROWS_PER_TASK))


def clean_trips(raw: DataFrame, time_format: str = ISO_SECONDS_PATTERN, strict: bool = True) -> DataFrame:
    """Clean raw trip records as if in this order.

    1. remove repeated rows (nulls equal, one copy kept);
    2. drop columns in which every value is null or NaN (``ehail_fee``);
    3. drop rows with a null or NaN anywhere else;
    4. rename the five long column names;
    5. parse both times as zone-less wall-clock timestamps (bad text fails
       the job unless ``strict`` is off);
    6. narrow the codes, zone ids and passenger count to int, truncating.

    Dropping empty columns before null rows matters: the other way round
    every trip would go.  Which columns are empty is decided with one
    aggregation over the raw rows, which deduplication cannot change.
    Repeated rows go last, since clean rows are fewer and smaller to shuffle;
    trips that only narrowing makes equal all stay.
    Amounts are not range-checked; zero, negative and inconsistent values
    stay.
    """
    df, tasks = _clean_with_copies(raw, time_format, strict)
    return drop_duplicate_rows(df.repartition(tasks, *df.columns)).drop(_AS_SUBMITTED)


def clean_zones(raw: DataFrame) -> DataFrame:
    """Zones without any null or NaN; ``LocationID`` as int; not deduplicated."""
    df = drop_null_rows(raw.select(*ZONE_COLUMNS))
    return cast_columns(df, {"LocationID": "int"}).select(*ZONE_COLUMNS)


# The name the star build uses for cleaning the zone lookup.
clean_locations = clean_zones


def trip_sort_order(clean: DataFrame) -> list[str]:
    """Pickup time first, then every other clean column in column order."""
    return ["pickup_time", *[c for c in clean.columns if c != "pickup_time"]]


def key_trips(clean: DataFrame, stage_dir: str | None = None, partitions: int | None = None) -> DataFrame:
    """Clean trips with ``TripID`` first: the trip's zero-based position in pickup order.

    Ties on pickup time are broken by the other clean columns, so the id does
    not depend on file order or partitioning; fully equal trips get
    consecutive ids.
    """
    spark = clean.sparkSession
    stage = stage_dir or workspace.fresh_area(spark, "keyed_trips")
    return add_surrogate_key(clean, "TripID", trip_sort_order(clean), stage, partitions)


def clean_keyed_trips(raw: DataFrame, stage_dir: str | None = None) -> DataFrame:
    """:func:`key_trips` of :func:`clean_trips`, with one shuffle of the trips instead of two.

    Copies are equal in the sort key, so the tasks that sort the trips have them together.
    """
    spark = raw.sparkSession
    df, tasks = _clean_with_copies(raw, ISO_SECONDS_PATTERN, True)
    order = trip_sort_order(df.drop(_AS_SUBMITTED))
    stage = stage_dir or workspace.fresh_area(spark, "keyed_trips")
    return add_surrogate_key(df, "TripID", order, stage, tasks, distinct=True).drop(_AS_SUBMITTED)


# ------------------------------------------------------------- star tables


def admin_table(keyed: DataFrame) -> DataFrame:
    """Administrative dimension.  ``TripID`` is unique, so no distinct is needed."""
    return keyed.select(*ADMIN_COLUMNS)


def payments_table(keyed: DataFrame) -> DataFrame:
    """Payments fact: every amount as recorded, one row per keyed trip."""
    return keyed.select(*PAYMENT_COLUMNS)


def locations_table(zones: DataFrame) -> DataFrame:
    """Locations dimension: the six zone columns, rows as they are."""
    return zones.select(*ZONE_COLUMNS)


def zone_names(zones: DataFrame) -> DataFrame:
    """Distinct ``(LocationID, Zone)`` pairs of the zone table (small)."""
    return zones.select("LocationID", "Zone").distinct()


def trips_table(keyed: DataFrame, zones: DataFrame, how: str = "inner") -> DataFrame:
    """Trips dimension with the pickup and drop-off zone names.

    Both zone ids are looked up in the (broadcast, size-checked) zone table;
    with ``how='inner'`` trips in an unknown zone are left out.  A zone id
    with several names gives one row per combination.  Because ``TripID`` is
    unique, removing repeated ``(LocationID, Zone)`` pairs from the small zone
    side is the same as a ``DISTINCT`` over the whole result, without
    shuffling the trips.
    """
    joined = lookup_roles(
        keyed,
        zone_names(zones),
        "LocationID",
        "Zone",
        {"PULocationID": "pickup_location", "DOLocationID": "dropoff_location"},
        how,
    )
    return joined.select(*TRIPS_DIM_COLUMNS)


def long_trips(payments: DataFrame, trips: DataFrame, min_distance: float = LONG_TRIP_MILES,
               limit: int | None = None) -> DataFrame:
    """Trips longer than ``min_distance`` with their zones and total paid.

    The general form, for any payments and trips tables: an equi-join on
    ``TripID``, a strict distance filter and, with ``limit``, the rows with
    the lowest ``TripID``.
    """
    joined = join_fact_dimension(payments.select("TripID", "total_amount"),
                                 filter_greater(trips, "distance", min_distance), "TripID")
    out = joined.select(*LONG_TRIP_COLUMNS)
    return limit_rows(out, limit, ["TripID"]) if limit is not None else out


def long_trips_from_keyed(keyed: DataFrame, zones: DataFrame, min_distance: float = LONG_TRIP_MILES,
                          limit: int | None = None) -> DataFrame:
    """:func:`long_trips` for payments and trips built from the same keyed trips.

    Payments hold exactly one row per keyed trip, so joining them back to the
    trips dimension on ``TripID`` only re-attaches ``total_amount``.  Taking it
    straight from the keyed trips gives the same rows without a shuffle join
    of two trip-sized tables: the filter runs first, then the two broadcast
    zone lookups.
    """
    long = filter_greater(keyed, "distance", min_distance)
    named = lookup_roles(
        long,
        zone_names(zones),
        "LocationID",
        "Zone",
        {"PULocationID": "pickup_location", "DOLocationID": "dropoff_location"},
    )
    out = named.select(*LONG_TRIP_COLUMNS)
    return limit_rows(out, limit, ["TripID"]) if limit is not None else out


def unmatched_zone_trips(keyed: DataFrame, zones: DataFrame) -> DataFrame:
    """Keyed trips left out of the trips dimension, with the side that failed."""
    ids = bounded_broadcast(zones.select("LocationID").distinct(), base=zones)
    pu = ids.select(F.col("LocationID").alias("_pu"))
    do = ids.select(F.col("LocationID").alias("_do"))
    marked = (
        keyed.select("TripID", "PULocationID", "DOLocationID")
        .join(pu, F.col("PULocationID") == F.col("_pu"), "left")
        .join(do, F.col("DOLocationID") == F.col("_do"), "left")
    )
    side = (
        F.when(F.col("_pu").isNull() & F.col("_do").isNull(), "both")
        .when(F.col("_pu").isNull(), "pickup")
        .when(F.col("_do").isNull(), "dropoff")
    )
    return marked.select("TripID", "PULocationID", "DOLocationID", side.alias("side")).where(F.col("side").isNotNull())


# ------------------------------------------------------------------- inputs


def raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRIP_TABLE)


def raw_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ZONE_TABLE)


def clean_trips_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips of the ``trip_records`` table in ``tables_dir``."""
    return clean_trips(raw_trips(spark, tables_dir))


def clean_zones_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean zones of the ``zone_lookup`` table in ``tables_dir``."""
    return clean_zones(raw_zones(spark, tables_dir))


def keyed_trips_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed trips of the ``trip_records`` table in ``tables_dir``."""
    return clean_keyed_trips(raw_trips(spark, tables_dir))
