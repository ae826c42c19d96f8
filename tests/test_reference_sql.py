"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import duckdb
import pytest

from fareflow.plans import profiling, reports, staging, zones
from fareflow.plans.reference_sql import BY_QUERY
from frames import assert_same_rows, rows_of

TABLES = ["trip_records", "zone_lookup", "code_labels", "trip_csv_lines", "zone_json_files"]

JOBS = {
    **{n: getattr(staging, n) for n in [
        "clean_stage_trips", "clean_stage_zones", "locations_table", "keyed_trips", "admin_table", "payments_table",
        "trips_table", "unmatched_zone_trips", "long_trips_all", "long_trips_sample"]},
    **{n: getattr(reports, n) for n in [
        "revenue_by_zone_month", "revenue_by_borough_day", "cumulative_revenue_by_day", "payment_mix_by_month",
        "tip_rate_by_pickup_zone", "airport_trip_share_by_month", "congestion_revenue_by_month",
        "borough_flow_matrix", "night_trip_share_by_borough", "vendor_daily_summary", "hourly_trip_series",
        "trips_by_weekday_hour", "zone_net_flow_by_day", "first_last_trip_per_zone_day", "zone_pickup_gaps",
        "trip_duration_by_zone_hour", "busiest_zones_by_hour", "top_zone_pairs", "most_likely_dropoff_zone",
        "passenger_count_distribution", "distance_band_histogram", "fare_percentiles_by_rate",
        "trip_speed_outliers", "fare_total_mismatch", "decoded_trip_codes", "revenue_rollup_borough_zone",
        "revenue_cube", "zone_revenue_rank_by_borough", "zone_demand_rolling_7d", "trip_anomaly_summary",
        "zone_straight_line_check"]},
    **{n: getattr(profiling, n) for n in [
        "duplicate_trip_groups", "near_duplicate_trips", "unlabelled_codes", "null_profile"]},
    "zone_name_collisions": zones.zone_name_collisions,
}


def _duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, odd, name):
    result = JOBS[name](spark, odd)
    expected = _duck(odd).execute(BY_QUERY[name]).fetchdf()
    assert list(expected.columns) == result.columns
    assert_same_rows(rows_of(result.toPandas()), rows_of(expected))
