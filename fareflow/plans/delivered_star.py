"""The star built from files as they are delivered: trip CSV files and the newest zone JSON file.

Lines that are no trip records go to quarantine with a reason. The star tables, the
quarantine and the quality report of a run become current together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import workspace
from fareflow.operators.relational import join_fact_dimension
from fareflow.plans import csv_ingest, staging, star, zones
from fareflow.plans.schemas import RAW_TRIP_COLUMNS, TRIPS_DIM_COLUMNS
from fareflow.sources.ledger import Ledger


def trips_as_submitted(records: DataFrame) -> DataFrame:
    """Ingested records in the layout of raw trips: without their place in a file, times as text."""
    return records.select(*(
        F.col(name).cast("string").alias(name) if name.endswith("_datetime") else name for name in RAW_TRIP_COLUMNS))


def newest_zones(files: DataFrame) -> DataFrame:
    """Rows of the zone file received last; of several at once, the one with the highest name."""
    return zones.columnar_json_rows(files.orderBy(F.desc("received_at"), F.desc("file_name")).limit(1))


def build_star(lines: DataFrame, zone_files: DataFrame, base: str) -> Ledger:
    """Build the star from delivered ``lines`` and ``zone_files`` and make it current under ``base``.

    The run holds the tables payments, admin, trips, locations, quarantine and quality_report.
    """
    spark = lines.sparkSession
    ledger = Ledger(spark, base)
    run = (ledger.last() or 0) + 1

    def write(path: str) -> None:
        with workspace.StepTables(spark, "delivered_star") as steps:
            classified = csv_ingest.store_classified(lines, steps.path())
            csv_ingest.quarantined_lines(classified).write.parquet(f"{path}/quarantine")
            trips = star.clean_trips(trips_as_submitted(csv_ingest.trip_records_of_lines(classified)))
            keyed = star.key_trips(trips, steps.path())
            clean_zones = steps.store(star.clean_zones(newest_zones(zone_files)))
            built = {
                "locations": star.locations_table(clean_zones),
                "trips": star.trips_table(keyed, clean_zones),
                "payments": star.payments_table(keyed),
                "admin": star.admin_table(keyed),
            }
            for name, table in built.items():
                table.write.parquet(f"{path}/{name}")
            stored = {name: spark.read.parquet(f"{path}/{name}") for name in built}
            staging.quality_report(spark, keyed, **stored).write.parquet(f"{path}/quality_report")

    ledger.commit(run, run, write)
    return ledger


def delivered_files_star_build(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Every trip of the delivered files with its zones, payment type and total paid.

    ``base`` is the star's folder, in which a run replaces the earlier one; a new one by default.
    """
    ledger = build_star(csv_ingest.lines_of(spark, tables_dir), zones.revision_files(spark, tables_dir),
                        base or workspace.fresh_area(spark, "delivered_star"))
    paid = ledger.read_last("payments").select("TripID", "payment_type", "total_amount")
    return join_fact_dimension(paid, ledger.read_last("trips"), "TripID").select(
        *TRIPS_DIM_COLUMNS, "payment_type", "total_amount")
