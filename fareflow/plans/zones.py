"""Zone lookup jobs: revisions, history, upserts, diffs and zone checks.

Zone revisions arrive as column-oriented JSON files ``{column: {row_label:
value}}``.  They are turned into rows with ``from_json`` and two explodes,
then regrouped by file and row label; every later step is a join, a window
over one zone's revisions (bounded by the number of files) or an
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow import workspace
from fareflow.functions.columns import double_text
from fareflow.operators.relational import bounded_broadcast
from fareflow.plans import star
from fareflow.plans.schemas import ZONE_SCHEMA
from fareflow.sources import versions
from fareflow.sources.files import columnar_json_rows as columnar_json_rows_of
from fareflow.sources.tables import read_table

REVISIONS_TABLE = "zone_json_files"
ATTRIBUTES = ["Borough", "Zone", "service_zone", "latitude", "longitude"]
_DOUBLE_COLUMNS = {"latitude", "longitude"}


def columnar_json_rows(files: DataFrame, file_col: str = "file_name", body_col: str = "body") -> DataFrame:
    """Zone revision bodies as rows: one per file and row label, six zone columns."""
    return columnar_json_rows_of(files, ZONE_SCHEMA, file_col, body_col)


def revision_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REVISIONS_TABLE)


def read_zone_json_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered zone revision as rows: one per file and row label."""
    return columnar_json_rows(revision_files(spark, tables_dir))


def _latest_row_per_zone(revisions: DataFrame, files: DataFrame) -> DataFrame:
    """One row per (file, LocationID): the highest row label wins; null ids skipped."""
    rows = revisions.where(F.col("LocationID").isNotNull())
    best = rows.groupBy("file_name", "LocationID").agg(
        F.max(F.struct("row_label", *ATTRIBUTES)).alias("_r")
    )
    best = best.select("file_name", "LocationID", *[F.col(f"_r.{a}").alias(a) for a in ATTRIBUTES])
    order = files.select("file_name", "received_at")
    return best.join(bounded_broadcast(order), "file_name")


def _file_sequence(files: DataFrame) -> DataFrame:
    """Files numbered in ``received_at`` order (one row per file, a small table)."""
    w = Window.orderBy("received_at", "file_name")
    return files.select("file_name", "received_at").withColumn("file_seq", F.row_number().over(w))


def zone_history(revisions: DataFrame, files: DataFrame) -> DataFrame:
    """Type-2 history: one row per zone version with ``valid_from``/``valid_to``.

    A version opens at the first file in which the id appears with those
    exact values (nulls equal) and closes at the next file in which the id
    has other values or is absent.  The window runs per zone over its
    appearances, at most one per file.
    """
    seq = _file_sequence(files)
    rows = _latest_row_per_zone(revisions, files).join(bounded_broadcast(seq.drop("received_at")), "file_name")
    w = Window.partitionBy("LocationID").orderBy("file_seq")
    same = F.lit(True)
    for a in ATTRIBUTES:
        same = same & F.lag(F.col(a)).over(w).eqNullSafe(F.col(a))
    starts = rows.withColumn(
        "_new", F.when((F.lag("file_seq").over(w) == F.col("file_seq") - 1) & same, 0).otherwise(1)
    ).withColumn("_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions_ = starts.groupBy("LocationID", "_version").agg(
        F.min(F.struct("file_seq", "received_at", *ATTRIBUTES)).alias("_first"),
        F.max("file_seq").alias("_last_seq"),
    )
    closing = seq.select((F.col("file_seq") - 1).alias("_last_seq"), F.col("received_at").alias("valid_to"))
    out = versions_.join(bounded_broadcast(closing), "_last_seq", "left")
    return out.select(
        "LocationID", *[F.col(f"_first.{a}").alias(a) for a in ATTRIBUTES],
        F.col("_first.received_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def _applied_log(spark: SparkSession, base: str) -> DataFrame | None:
    path = versions.current_path(spark, f"{base}/applied")
    return None if path is None else spark.read.parquet(path)


def apply_revisions(spark: SparkSession, files: DataFrame, base: str) -> DataFrame:
    """Add revision files to the persistent log at ``base``; a file already there is ignored.

    Returns the whole log (one row per applied file).  Applying the same file
    again changes nothing.
    """
    log = _applied_log(spark, base)
    incoming = files.select("file_name", "received_at", "body")
    merged = incoming if log is None else log.unionByName(incoming.join(log.select("file_name"), "file_name", "left_anti"))
    merged = merged.dropDuplicates(["file_name"])
    path = versions.publish(spark, f"{base}/applied", lambda p: merged.write.parquet(p))
    return spark.read.parquet(path)


def merge_zone_history(spark: SparkSession, files: DataFrame, base: str) -> DataFrame:
    """Merge revision files into the persistent history table at ``base`` and return it."""
    applied = apply_revisions(spark, files, base)
    history = zone_history(columnar_json_rows(applied), applied)
    path = versions.publish(spark, f"{base}/history", lambda p: history.write.parquet(p))
    return spark.read.parquet(path)


def zone_history_merge(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Type-2 zone history from every delivered revision file, merged into the table under ``base`` (a new one by default)."""
    return merge_zone_history(spark, revision_files(spark, tables_dir), base or workspace.fresh_area(spark, "zones", "history"))


def revenue_by_zone_version(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone id and the name the zone had at pickup.

    The versions of one id do not overlap, so each trip meets at most one; a
    trip without a valid version counts under a null name. The history is small
    and broadcast behind a size check, so trips are only shuffled as sums.
    """
    versions_ = bounded_broadcast(
        history.select(F.col("LocationID").alias("_id"), F.col("Zone").alias("pickup_zone"), "valid_from", "valid_to"), base=history
    )
    valid = (
        (F.col("PULocationID") == F.col("_id")) & (F.col("pickup_time") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("pickup_time") < F.col("valid_to")))
    )
    return trips.join(versions_, valid, "left").groupBy(F.col("PULocationID").alias("pickup_zone_id"), "pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )


def zone_trip_revenue_by_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per pickup zone under the name it had when each trip happened."""
    return revenue_by_zone_version(star.clean_trips_of(spark, tables_dir), zone_history_merge(spark, tables_dir))


def latest_zones(revisions: DataFrame, files: DataFrame) -> DataFrame:
    """Per zone id ever seen, the values of the latest file that contains it."""
    rows = _latest_row_per_zone(revisions, files)
    best = rows.groupBy("LocationID").agg(F.max(F.struct("received_at", "file_name", *ATTRIBUTES)).alias("_r"))
    return best.select("LocationID", *[F.col(f"_r.{a}").alias(a) for a in ATTRIBUTES],
                       F.col("_r.file_name").alias("last_file"))


def upsert_latest_zones(spark: SparkSession, files: DataFrame, base: str) -> DataFrame:
    """Upsert revision files into the persistent current-zones table at ``base`` and return it."""
    applied = apply_revisions(spark, files, base)
    current = latest_zones(columnar_json_rows(applied), applied)
    path = versions.publish(spark, f"{base}/current", lambda p: current.write.parquet(p))
    return spark.read.parquet(path)


def zone_upsert_latest(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Current locations after upserting every revision file into the table under ``base`` (a new one by default)."""
    return upsert_latest_zones(spark, revision_files(spark, tables_dir), base or workspace.fresh_area(spark, "zones", "current"))


def _as_text(name: str, c: Column) -> Column:
    return double_text(c) if name in _DOUBLE_COLUMNS else c.cast("string")


def zone_revision_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone attribute that changed between consecutive revision files.

    Each file is matched with its predecessor (by ``received_at``) on
    ``LocationID``; added and removed ids give one ``LocationID`` row each.
    """
    files = revision_files(spark, tables_dir)
    seq = _file_sequence(files)
    rows = _latest_row_per_zone(read_zone_json_revisions(spark, tables_dir), files).join(
        bounded_broadcast(seq.drop("received_at")), "file_name"
    )
    cur = rows.select("LocationID", "file_seq", "file_name", *[F.col(a).alias(f"n_{a}") for a in ATTRIBUTES])
    prev = rows.select(
        "LocationID", (F.col("file_seq") + 1).alias("file_seq"), F.col("file_name").alias("previous_file"),
        *[F.col(a).alias(f"o_{a}") for a in ATTRIBUTES],
    )
    pairs = seq.where(F.col("file_seq") > 1).select(
        "file_seq", "file_name",
    ).join(seq.select((F.col("file_seq") + 1).alias("file_seq"), F.col("file_name").alias("previous_file")), "file_seq")
    changes = []
    for a in ATTRIBUTES:
        differs = F.col("_in_old") & F.col("_in_new") & ~F.col(f"o_{a}").eqNullSafe(F.col(f"n_{a}"))
        changes.append(F.when(differs, F.struct(F.lit(a).alias("column_name"),
                                                 _as_text(a, F.col(f"o_{a}")).alias("old_value"),
                                                 _as_text(a, F.col(f"n_{a}")).alias("new_value"))))
    id_text = F.col("LocationID").cast("string")
    changes.append(F.when(~F.col("_in_old"), F.struct(F.lit("LocationID").alias("column_name"),
                                                       F.lit(None).cast("string").alias("old_value"),
                                                       id_text.alias("new_value"))))
    changes.append(F.when(~F.col("_in_new"), F.struct(F.lit("LocationID").alias("column_name"),
                                                       id_text.alias("old_value"),
                                                       F.lit(None).cast("string").alias("new_value"))))
    marked = cur.withColumn("_in_new", F.lit(True)).join(
        prev.withColumn("_in_old", F.lit(True)), ["LocationID", "file_seq"], "full_outer"
    ).drop("file_name", "previous_file").join(bounded_broadcast(pairs), "file_seq").withColumn(
        "_in_new", F.coalesce("_in_new", F.lit(False))
    ).withColumn("_in_old", F.coalesce("_in_old", F.lit(False)))
    exploded = marked.select("file_name", "previous_file", "LocationID",
                             F.explode(F.filter(F.array(*changes), lambda x: x.isNotNull())).alias("c"))
    return exploded.select("file_name", "previous_file", "LocationID", "c.column_name", "c.old_value", "c.new_value")


# --------------------------------------------------------------- zone checks


def zone_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone names held by two or more clean zone ids (they make name joins fan out)."""
    zones = star.clean_zones_of(spark, tables_dir)
    return (
        zones.groupBy("Zone")
        .agg(F.array_sort(F.collect_set("LocationID")).alias("zone_ids"))
        .withColumn("ids", F.size("zone_ids").cast("int"))
        .where(F.col("ids") >= 2)
    )


def zone_coordinate_outliers(spark: SparkSession, tables_dir: str, max_degrees: float = 1.0) -> DataFrame:
    """Clean zones whose point lies more than ``max_degrees`` from the median point."""
    zones = star.clean_zones_of(spark, tables_dir)
    # Exact medians (the mean of the two middle values for an even count): two numbers.
    centre = zones.agg(F.percentile("latitude", 0.5).alias("lat"), F.percentile("longitude", 0.5).alias("lon")).first()
    if centre is None or centre["lat"] is None:
        return zones.select("LocationID", "Zone", "latitude", "longitude",
                            F.lit(None).cast("double").alias("offset_degrees")).limit(0)
    offset = F.sqrt(F.pow(F.col("latitude") - F.lit(centre["lat"]), 2) + F.pow(F.col("longitude") - F.lit(centre["lon"]), 2))
    return zones.select(
        "LocationID", "Zone", "latitude", "longitude", offset.alias("offset_degrees")
    ).where(F.col("offset_degrees") > max_degrees)
