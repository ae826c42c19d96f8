"""The dashboard's reports, refreshed together.

A run cleans the trips once, stores them with the zones, and builds every report from
these stored tables. All of a run's tables become current with one ledger row: readers
see six reports of the same trips, and a run that stops half way leaves the earlier six.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import workspace
from fareflow.plans import reports, star
from fareflow.plans.lookups import code_labels
from fareflow.sources.ledger import Ledger

# What each report computes from trips, zones and code labels.
REPORTS: dict[str, Callable[[DataFrame, DataFrame, DataFrame], DataFrame]] = {
    "revenue_by_borough_day": lambda trips, zones, labels: reports.borough_day_revenue(trips, zones),
    "revenue_by_zone_month": lambda trips, zones, labels: reports.zone_month_revenue(trips, zones),
    "payment_mix_by_month": lambda trips, zones, labels: reports.month_payment_mix(trips, labels),
    "vendor_daily_summary": lambda trips, zones, labels: reports.vendor_days(trips, labels),
    "busiest_zones_by_hour": lambda trips, zones, labels: reports.hour_top_zones(trips),
    "trip_duration_by_zone_hour": lambda trips, zones, labels: reports.zone_hour_durations(trips),
}


def refresh_reports(raw_trips: DataFrame, raw_zones: DataFrame, labels: DataFrame, base: str) -> Ledger:
    """Clean and key the trips, build all reports from them and make the run current under ``base``."""
    spark = raw_trips.sparkSession
    ledger = Ledger(spark, base)
    run = (ledger.last() or 0) + 1

    def write(path: str) -> None:
        with workspace.StepTables(spark, "dashboard_keys") as tables:
            star.key_trips(star.clean_trips(raw_trips), tables.path()).write.parquet(f"{path}/keyed_trips")
        star.clean_zones(raw_zones).write.parquet(f"{path}/clean_zones")
        trips, zones = (spark.read.parquet(f"{path}/{name}") for name in ("keyed_trips", "clean_zones"))
        for name, build in REPORTS.items():
            build(trips, zones, labels).write.parquet(f"{path}/{name}")

    ledger.commit(run, run, write)
    return ledger


def dashboard_refresh_run(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Refresh all reports and return the rows and trips of each.

    ``base`` is the dashboard's folder, in which a run replaces the earlier one; a new one by default.
    """
    base = base or workspace.fresh_area(spark, "dashboard")
    ledger = refresh_reports(star.raw_trips(spark, tables_dir), star.raw_zones(spark, tables_dir),
                             code_labels(spark, tables_dir), base)
    counts = None
    for name in REPORTS:
        found = ledger.read_last(name).agg(F.lit(name).alias("report"), F.count("*").alias("rows"),
                                           F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"))
        counts = found if counts is None else counts.unionByName(found)
    return counts
