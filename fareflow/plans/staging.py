"""Jobs that build, stage, reload, check and query the star schema.

Staged and star datasets are written under the shared folder of the session
(``spark.checkpoint.dir``) as versioned datasets: each run writes a new
version and then makes it current, so a stopped run leaves nothing visible
and a rerun replaces the output whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareflow import workspace
from fareflow.functions.columns import is_missing, row_digest
from fareflow.operators.profile import profile_columns
from fareflow.operators.relational import limit_rows
from fareflow.operators.quality import (
    check_not_empty,
    check_not_null,
    check_required_columns,
    check_unique,
    enforce,
    union_reports,
)
from fareflow.plans import star
from fareflow.plans.schemas import (
    CLEAN_TRIP_SCHEMA,
    PAYMENT_COLUMNS,
    REQUIRED_TRIP_COLUMNS,
    REQUIRED_ZONE_COLUMNS,
    TRIP_RENAMES,
    ZONE_SCHEMA,
)
from fareflow.sources import versions
from fareflow.sources.files import read_csv_typed, read_json_records, write_csv, write_json_records

STAGED_TRIPS = ("staging", "trips_csv")
STAGED_ZONES = ("staging", "zones_json")
STAR = "star"


# ------------------------------------------------------------------ staging


@dataclass
class StageReport:
    """What one staging run did."""

    path: str
    rows_before: int
    rows_after: int
    profile: DataFrame
    staged: DataFrame
    distinct_before: int | None = None


def stage_clean_trips(spark: SparkSession, raw: DataFrame, base: str | None = None) -> StageReport:
    """Clean raw trips and publish them as a new version: gzipped CSV files with a header.

    Returns the staged folder and trips, the row counts before cleaning (all
    rows and distinct rows, from one aggregation) and after it, and the stored
    profile of the staged trips: shape, missing cells per column, any repeated row.
    """
    base = base or workspace.area(spark, *STAGED_TRIPS)
    clean = star.clean_trips(raw)
    path = versions.publish(spark, base, lambda p: write_csv(clean, p, compression="gzip"))
    staged = read_staged_trips(spark, path, clean.schema)
    # The staged trips are the distinct rows without gaps, so only those with gaps are left to compare.
    columns = [c for c in raw.columns if TRIP_RENAMES.get(c, c) in clean.columns]
    gaps = reduce(or_, [is_missing(raw, c) for c in columns])
    before = raw.agg(F.count(F.lit(1)).alias("n"),
                     F.count_distinct(*(F.when(gaps, part) for part in row_digest(raw.columns))).alias("d")).first()
    profile = _stored_profile(spark, staged, "clean_trips", base)
    after = int(profile.first()["rows"])
    return StageReport(path, int(before["n"]), after, profile, staged, after + int(before["d"]))


def _stored_profile(spark: SparkSession, staged: DataFrame, name: str, base: str) -> DataFrame:
    """Profile the staged rows once, keep the result beside them and return it."""
    profile = profile_columns(staged, name)
    path = versions.publish(spark, f"{base}/profile", lambda p: profile.coalesce(1).write.parquet(p))
    return spark.read.parquet(path)


def read_staged_trips(spark: SparkSession, path: str, schema: StructType = CLEAN_TRIP_SCHEMA) -> DataFrame:
    """Staged trip CSV read back against the schema of the clean trips.

    Which columns those have depends on the data: one without any value is
    dropped by cleaning, so pass the schema that was written.

    ``multiLine`` keeps any quoted line break inside a field; Spark then reads
    each part file in one task, and there are as many part files as writing
    tasks.
    """
    return read_csv_typed(spark, path, schema, multiline=True)


def stage_clean_zones(spark: SparkSession, raw: DataFrame, base: str | None = None) -> StageReport:
    """Clean the zone lookup and publish it as a new JSON-records version."""
    base = base or workspace.area(spark, *STAGED_ZONES)
    clean = star.clean_zones(raw)
    path = versions.publish(spark, base, lambda p: write_json_records(clean, p))
    staged = read_staged_zones(spark, path)
    profile = _stored_profile(spark, staged, "clean_zones", base)
    return StageReport(path, raw.count(), int(profile.first()["rows"]), profile, staged)


def read_staged_zones(spark: SparkSession, path: str) -> DataFrame:
    """Staged zone records read back with the fixed six-column schema."""
    return read_json_records(spark, path, ZONE_SCHEMA).select(*[f.name for f in ZONE_SCHEMA.fields])


def clean_stage_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ``trip_records`` and stage the clean trips as CSV; returns the staged trips."""
    return stage_clean_trips(spark, star.raw_trips(spark, tables_dir)).staged


def clean_stage_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ``zone_lookup`` and stage it as JSON records; returns the staged zones."""
    report = stage_clean_zones(spark, star.raw_zones(spark, tables_dir))
    return read_staged_zones(spark, report.path)


def clean_dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and stage trips and zones, and return the profile stored beside each: one row per column."""
    trips = stage_clean_trips(spark, star.raw_trips(spark, tables_dir))
    return trips.profile.unionByName(stage_clean_zones(spark, star.raw_zones(spark, tables_dir)).profile)


def staged_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean trips as CSV to a new folder and read them back with their schema."""
    clean = star.clean_trips_of(spark, tables_dir)
    path = workspace.fresh_area(spark, "roundtrip", "trips_csv")
    write_csv(clean, path)
    return read_staged_trips(spark, path, clean.schema)


def staged_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean zones as JSON records to a new folder and read them back."""
    clean = star.clean_zones_of(spark, tables_dir)
    path = workspace.fresh_area(spark, "roundtrip", "zones_json")
    write_json_records(clean, path)
    return read_staged_zones(spark, path)


# -------------------------------------------------------------- star tables


def write_star_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as a new Parquet version of star table ``name``; return it read back."""
    base = workspace.area(spark, STAR, name)
    path = versions.publish(spark, base, lambda p: df.write.parquet(p, compression="zstd"))
    return spark.read.parquet(path)


def keyed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips with their dense, reproducible ``TripID``."""
    return star.keyed_trips_of(spark, tables_dir)


def locations_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations dimension, built from the staged zone records read back with a fixed schema."""
    report = stage_clean_zones(spark, star.raw_zones(spark, tables_dir))
    return write_star_table(spark, "locations", star.locations_table(read_staged_zones(spark, report.path)))


def admin_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Administrative dimension: provider, store-and-forward flag, rate code per trip."""
    return write_star_table(spark, "admin", star.admin_table(keyed_trips(spark, tables_dir)))


def payments_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments fact: every amount and payment attribute per trip."""
    return write_star_table(spark, "payments", star.payments_table(keyed_trips(spark, tables_dir)))


def trips_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips dimension with pickup and drop-off zone names."""
    zones = star.clean_zones_of(spark, tables_dir)
    return write_star_table(spark, "trips", star.trips_table(keyed_trips(spark, tables_dir), zones))


def unmatched_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed trips missing from the trips dimension because a zone id is unknown."""
    return star.unmatched_zone_trips(keyed_trips(spark, tables_dir), star.clean_zones_of(spark, tables_dir))


def long_trips_all(spark: SparkSession, tables_dir: str, min_distance: float = star.LONG_TRIP_MILES) -> DataFrame:
    """Every trip longer than ``min_distance`` miles with its zones and total paid."""
    return star.long_trips_from_keyed(
        keyed_trips(spark, tables_dir), star.clean_zones_of(spark, tables_dir), min_distance
    )


def long_trips_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: the ten lowest-id trips longer than 10 miles, with zones and total paid."""
    return star.long_trips_from_keyed(
        keyed_trips(spark, tables_dir), star.clean_zones_of(spark, tables_dir), star.LONG_TRIP_MILES, limit=10
    )


# ------------------------------------------------------------------ checks


def quality_report(
    spark: SparkSession,
    keyed: DataFrame,
    locations: DataFrame,
    trips: DataFrame,
    payments: DataFrame,
    admin: DataFrame,
) -> DataFrame:
    """The 24 checks of the star schema as report rows."""
    return union_reports([
        check_required_columns(spark, keyed, "keyed_trips", REQUIRED_TRIP_COLUMNS),
        check_required_columns(spark, locations, "locations", REQUIRED_ZONE_COLUMNS),
        check_unique(trips, "trips", "TripID"),
        check_unique(locations, "locations", "LocationID"),
        check_not_null(keyed, "keyed_trips", REQUIRED_TRIP_COLUMNS),
        check_not_empty({"payments": payments, "trips": trips, "locations": locations, "admin": admin}),
    ])


def star_quality_report(spark: SparkSession, tables_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Build the star tables and report their data-quality checks as rows."""
    keyed = keyed_trips(spark, tables_dir)
    zones = star.clean_zones_of(spark, tables_dir)
    report = quality_report(
        spark, keyed, star.locations_table(zones), star.trips_table(keyed, zones),
        star.payments_table(keyed), star.admin_table(keyed),
    )
    return enforce(report) if fail_on_error else report


def star_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-count invariants between the clean trips and the star tables."""
    keyed = keyed_trips(spark, tables_dir)
    zones = star.clean_zones_of(spark, tables_dir)
    clean = star.clean_trips_of(spark, tables_dir)
    counts = {
        "clean": clean.count(),
        "payments": star.payments_table(keyed).count(),
        "admin": star.admin_table(keyed).count(),
        "trips": star.trips_table(keyed, zones).count(),
        "unmatched": star.unmatched_zone_trips(keyed, zones).count(),
    }
    top = keyed.agg(F.coalesce(F.max("TripID") + 1, F.lit(0)).alias("n"), F.count(F.lit(1)).alias("k")).first()
    rows = [
        ("payments_vs_clean", counts["payments"], counts["clean"]),
        ("admin_vs_clean", counts["admin"], counts["clean"]),
        ("trips_plus_unmatched_vs_payments", counts["trips"] + counts["unmatched"], counts["payments"]),
        ("dense_trip_ids", int(top["n"]), int(top["k"])),
    ]
    return spark.createDataFrame(
        [(name, left, right, left == right) for name, left, right in rows],
        "invariant string, left_count bigint, right_count bigint, passed boolean",
    )


# ------------------------------------------------------------- whole run


@dataclass
class RefreshResult:
    """Everything one refresh produced."""

    stages: DataFrame
    tables: dict[str, DataFrame]
    trip_profile: DataFrame
    zone_profile: DataFrame
    quality: DataFrame
    long_trips: DataFrame


def run_refresh(spark: SparkSession, raw_trips: DataFrame, raw_zones: DataFrame,
                fail_on_error: bool = False) -> RefreshResult:
    """Clean, stage, reload, model, check and query in one run.

    Each output is published as a new version, so a rerun (or a run after a
    stop) leaves every output whole and replaced.
    """
    trips_stage = stage_clean_trips(spark, raw_trips)
    zones_stage = stage_clean_zones(spark, raw_zones)
    staged_trips, staged_zones = trips_stage.staged, zones_stage.staged

    # The keyed trips are written once, by the key assignment itself.
    keyed = star.key_trips(staged_trips)
    tables = {
        "locations": write_star_table(spark, "locations", star.locations_table(staged_zones)),
        "payments": write_star_table(spark, "payments", star.payments_table(keyed)),
        "admin": write_star_table(spark, "admin", star.admin_table(keyed)),
        "trips": write_star_table(spark, "trips", star.trips_table(keyed, staged_zones)),
    }
    report = write_star_table(
        spark, "quality_report",
        quality_report(spark, keyed, tables["locations"], tables["trips"], tables["payments"], tables["admin"]),
    )
    if fail_on_error:
        enforce(report)
    # Payments are one row per keyed trip, so joining them to the trips table
    # only re-attaches total_amount: take it from the keyed trips instead of
    # shuffling two trip-sized tables.
    long_all = star.long_trips_from_keyed(keyed, staged_zones)
    sample = write_star_table(spark, "long_trips_sample", limit_rows(long_all, 10, ["TripID"]))
    counts = [
        ("raw_trips", trips_stage.rows_before),
        ("deduplicated_trips", trips_stage.distinct_before),
        ("clean_trips", trips_stage.rows_after),
        ("raw_zones", zones_stage.rows_before),
        ("clean_zones", zones_stage.rows_after),
        ("payments", tables["payments"].count()),
        ("admin", tables["admin"].count()),
        ("trips", tables["trips"].count()),
        ("long_trips", long_all.count()),
    ]
    stages = spark.createDataFrame(counts, "stage string, rows bigint")
    return RefreshResult(stages, tables, trips_stage.profile, zones_stage.profile, report, sample)


def star_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry point of the batch refresh; returns the row count of every stage."""
    result = run_refresh(spark, star.raw_trips(spark, tables_dir), star.raw_zones(spark, tables_dir))
    return result.stages


# --------------------------------------------------------------------- SQL

# An analyst's question over the star views: what tolls does each provider pass on, and on which trips?
TOLLS_BY_PROVIDER_SQL = """
SELECT VendorID, count(*) AS toll_trips, sum(tolls_amount) AS tolls, avg(distance) AS mean_miles
FROM admin_view JOIN payments_view USING (TripID) JOIN trips_view USING (TripID)
WHERE tolls_amount > 0
GROUP BY VendorID
"""


def query_views(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register each table as a temporary view (replacing earlier ones) and run ``sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def sql_view_query(spark: SparkSession, tables_dir: str, sql: str = TOLLS_BY_PROVIDER_SQL) -> DataFrame:
    """Register the star tables as views and run analyst SQL over them."""
    keyed = keyed_trips(spark, tables_dir)
    zones = star.clean_zones_of(spark, tables_dir)
    views = {
        "payments_view": star.payments_table(keyed),
        "admin_view": star.admin_table(keyed),
        "trips_view": star.trips_table(keyed, zones),
        "locations_view": star.locations_table(zones),
        "keyed_trips_view": keyed,
    }
    return query_views(spark, views, sql)


# ------------------------------------------------------- daily partitions


def refresh_daily_partitions(spark: SparkSession, keyed: DataFrame, table: str) -> DataFrame:
    """Write the payments of ``keyed`` trips into ``table``, partitioned by pickup date.

    Only the dates present in this load are replaced: Spark's dynamic
    partition overwrite swaps each loaded date's partition whole through its
    commit protocol and leaves other dates' files alone.  Rerunning the same
    load rewrites the same partitions, so a run that stopped half way is
    repaired by running it again.  The rows are rebalanced on the date before
    writing: adaptive execution splits a busy date over several tasks and
    merges quiet ones, so no task writes a third of the data and no date
    scatters into one file per task.  Returns one row per date of the whole
    table: trips and total amount.
    """
    dated = keyed.select(*PAYMENT_COLUMNS, F.to_date("pickup_time").alias("pickup_date"))
    (
        dated.hint("rebalance", "pickup_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("pickup_date").parquet(table)
    )
    return spark.read.parquet(table).groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount")
    )


def daily_partition_refresh(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Load the payments fact into a table partitioned by pickup date (only loaded dates replaced).

    ``base`` is the table's folder, to load into the same table again; a new one by default.
    """
    return refresh_daily_partitions(spark, keyed_trips(spark, tables_dir),
                                    base or workspace.fresh_area(spark, STAR, "payments_by_date"))
