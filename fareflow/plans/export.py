"""Export of the star tables for a warehouse: Parquet, with the trip-sized ones bucketed by ``TripID``.

Equal ids lie in equal buckets of payments, admin and trips, so Spark joins the
exported tables on ``TripID`` without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import workspace
from fareflow.plans import star


def export_star_tables(
    tables: dict[str, DataFrame], base: str, key: str = "TripID", buckets: int | None = None, prefix: str = "star_"
) -> dict[str, DataFrame]:
    """Write each table to its folder under ``base``, name it in the catalog, and return it as read from there.

    Tables with the column ``key`` get ``buckets`` buckets, by default as many as
    the session has shuffle partitions; the others are written as they are. A
    rerun with the same ``base`` replaces each table's files whole, also those
    that a stopped run left.
    """
    exported = {}
    for name, table in tables.items():
        spark = table.sparkSession
        count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        bucketed = key in table.columns
        # Dealt like the buckets, each task writes one file instead of one per bucket.
        rows = table.repartition(count, key) if bucketed else table
        writer = rows.write.format("parquet").mode("overwrite").option("path", f"{base}/{name}")
        (writer.bucketBy(count, key).sortBy(key) if bucketed else writer).saveAsTable(f"{prefix}{name}")
        exported[name] = spark.table(f"{prefix}{name}")
    return exported


def star_tables_parquet_export(spark: SparkSession, tables_dir: str, base: str | None = None, buckets: int | None = None) -> DataFrame:
    """Export the four star tables to ``base`` (a new folder by default); rows and distinct keys of each, as written."""
    keyed, zones = star.keyed_trips_of(spark, tables_dir), star.clean_zones_of(spark, tables_dir)
    tables = {
        "payments": star.payments_table(keyed),
        "admin": star.admin_table(keyed),
        "trips": star.trips_table(keyed, zones),
        "locations": star.locations_table(zones),
    }
    report = None
    for name, table in export_star_tables(tables, base or workspace.fresh_area(spark, "star_export"), buckets=buckets).items():
        bucket = "TripID" if "TripID" in table.columns else None
        measured = table.agg(F.count("*").alias("rows"), F.count_distinct(bucket or "LocationID").alias("distinct_keys")).select(
            F.lit(name).alias("table_name"), F.lit(bucket).cast("string").alias("bucket_column"), "rows", "distinct_keys"
        )
        report = measured if report is None else report.union(measured)
    return report
