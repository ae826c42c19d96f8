"""Cleaning, keys and checks on small inputs built here, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareflow.functions.columns import parse_wallclock
from fareflow.operators.clean import drop_duplicate_rows, drop_empty_columns, empty_columns
from fareflow.operators.quality import (
    QualityCheckFailed,
    check_not_empty,
    check_not_null,
    check_required_columns,
    check_unique,
    enforce,
)
from fareflow.plans import star
from fareflow.plans.schemas import RAW_TRIP_COLUMNS

RAW_DDL = ", ".join(
    f"{c} {t}" for c, t in zip(
        RAW_TRIP_COLUMNS,
        ["double", "string", "string", "string", "double", "bigint", "bigint", "double", "double", "double",
         "double", "double", "double", "double", "double", "double", "double", "double", "double", "double"],
    )
)


def trip(pickup="2020-01-01 10:00:00", dropoff="2020-01-01 10:10:00", pu=1, do=2, passengers=1.0, dist=2.5,
         total=12.0, vendor=2.0, ehail=None):
    return (vendor, pickup, dropoff, "N", 1.0, pu, do, passengers, dist, 9.0, 0.5, 0.5, 1.0, 0.0, ehail, 0.3,
            total, 1.0, 1.0, 0.75)


def test_identical_rows_with_a_null_collapse(spark):
    df = spark.createDataFrame([trip(vendor=None), trip(vendor=None)], RAW_DDL)
    assert drop_duplicate_rows(df).count() == 1


def test_rows_differing_in_fractional_passengers_both_survive(spark, tmp_path):
    raw = spark.createDataFrame([trip(passengers=1.2), trip(passengers=1.7)], RAW_DDL)
    clean = star.clean_trips(raw)
    assert [r.passengers for r in clean.collect()] == [1, 1]
    keyed = star.key_trips(clean, str(tmp_path / "keys")).collect()
    assert sorted(r.TripID for r in keyed) == [0, 1]


def test_empty_column_dropped_rows_kept(spark):
    raw = spark.createDataFrame([trip(), trip(pickup="2020-01-02 10:00:00")], RAW_DDL)
    clean = star.clean_trips(raw)
    assert "ehail_fee" not in clean.columns and clean.count() == 2


def test_nan_only_column_counts_as_empty(spark):
    df = spark.createDataFrame([(float("nan"), 1), (None, 2)], "a double, b int")
    assert empty_columns(df) == ["a"]
    assert drop_empty_columns(df).columns == ["b"]


def test_single_value_keeps_column_and_drops_other_rows(spark):
    raw = spark.createDataFrame([trip(ehail=1.0), trip(pickup="2020-01-02 10:00:00")], RAW_DDL)
    clean = star.clean_trips(raw)
    assert "ehail_fee" in clean.columns and clean.count() == 1


def test_no_rows_keeps_schema(spark):
    raw = spark.createDataFrame([], RAW_DDL)
    clean = star.clean_trips(raw)
    assert clean.count() == 0 and len(clean.columns) == 20
    report = check_not_empty({"payments": clean}).first()
    assert report.observed == 0 and report.passed is False
    assert all(r.observed == 0 for r in check_not_null(clean, "t", ["VendorID"]).collect())


def test_skipped_wall_clock_time_is_unchanged(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        raw = spark.createDataFrame([trip(pickup="2020-03-08 02:30:00", dropoff="2020-03-08 02:40:00")], RAW_DDL)
        row = star.clean_trips(raw).first()
        assert row.pickup_time == dt.datetime(2020, 3, 8, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_unparseable_time_fails_strict_and_nulls_lenient(spark):
    raw = spark.createDataFrame([trip(pickup="03/08/2020 02:30")], RAW_DDL)
    with pytest.raises(Exception, match="unparseable"):
        star.clean_trips(raw).collect()
    assert star.clean_trips(raw, strict=False).first().pickup_time is None


def test_keys_do_not_depend_on_partitioning(spark, tmp_path):
    rows = [trip(pickup=f"2020-01-{1 + i % 28:02d} {i % 24:02d}:00:00", pu=1 + i % 7, total=float(i))
            for i in range(300)]
    raw = spark.createDataFrame(rows, RAW_DDL)
    clean = star.clean_trips(raw)
    one = star.key_trips(clean.coalesce(1), str(tmp_path / "a"), partitions=1)
    seven = star.key_trips(clean.repartition(7), str(tmp_path / "b"), partitions=7)
    a = {(r.TripID, r.total_amount) for r in one.collect()}
    b = {(r.TripID, r.total_amount) for r in seven.collect()}
    assert a == b and sorted(t for t, _ in a) == list(range(300))
    # The key is the position in pickup order, then the other columns.
    expected = sorted(clean.collect(), key=lambda r: (r.pickup_time, *[r[c] for c in clean.columns if c != "pickup_time"]))
    assert [r.total_amount for r in expected] == [t for _, t in sorted(a)]


def test_unknown_zones_leave_trips_but_not_payments(spark, tmp_path):
    zones = spark.createDataFrame([(1, "B", "Zone one", "S", 40.0, -73.0), (2, "B", "Zone two", "S", 40.1, -73.1)],
                                  "LocationID int, Borough string, Zone string, service_zone string, "
                                  "latitude double, longitude double")
    raw = spark.createDataFrame([trip(pu=1, do=1), trip(pu=1, do=264, total=5.0), trip(pu=265, do=2, total=6.0)],
                                RAW_DDL)
    keyed = star.key_trips(star.clean_trips(raw), str(tmp_path / "k"))
    trips = star.trips_table(keyed, zones).collect()
    assert len(trips) == 1 and trips[0].pickup_location == trips[0].dropoff_location == "Zone one"
    assert star.payments_table(keyed).count() == 3
    sides = {r.side for r in star.unmatched_zone_trips(keyed, zones).collect()}
    assert sides == {"dropoff", "pickup"}


def test_repeated_location_id_fans_out_and_fails_uniqueness(spark, tmp_path):
    schema = "LocationID int, Borough string, Zone string, service_zone string, latitude double, longitude double"
    zones = spark.createDataFrame([(1, "B", "A", "S", 40.0, -73.0), (1, "B", "B", "S", 40.0, -73.0),
                                   (2, "B", "C", "S", 40.0, -73.0)], schema)
    keyed = star.key_trips(star.clean_trips(spark.createDataFrame([trip(pu=1, do=2)], RAW_DDL)), str(tmp_path / "k"))
    trips = star.trips_table(keyed, zones)
    assert trips.count() == 2
    assert check_unique(trips, "trips", "TripID").first().passed is False
    assert check_unique(zones, "locations", "LocationID").first().observed == 1
    same = spark.createDataFrame([(1, "B", "A", "S", 40.0, -73.0), (1, "B", "A", "S", 40.0, -73.0),
                                  (2, "B", "C", "S", 40.0, -73.0)], schema)
    assert star.trips_table(keyed, same).count() == 1
    assert check_unique(same, "locations", "LocationID").first().passed is False


def test_uniqueness_counts_null_as_one_value(spark):
    one = spark.createDataFrame([(1,), (None,)], "k int")
    two = spark.createDataFrame([(1,), (None,), (None,)], "k int")
    assert check_unique(one, "t", "k").first().passed is True
    assert check_unique(two, "t", "k").first().passed is False


def test_required_columns_are_case_sensitive(spark):
    df = spark.createDataFrame([(1,)], "tripid int")
    report = check_required_columns(spark, df, "keyed_trips", ["TripID"]).first()
    assert report.observed == 1 and report.passed is False
    with pytest.raises(QualityCheckFailed):
        enforce(check_required_columns(spark, df, "keyed_trips", ["TripID"]))


def test_long_trips_are_strictly_longer(spark, tmp_path):
    zones = spark.createDataFrame([(1, "B", "Z", "S", 40.0, -73.0)],
                                  "LocationID int, Borough string, Zone string, service_zone string, "
                                  "latitude double, longitude double")
    raw = spark.createDataFrame([trip(pu=1, do=1, dist=d, pickup=f"2020-01-0{i + 1} 00:00:00")
                                 for i, d in enumerate([9.5, 10.0, 10.4])], RAW_DDL)
    keyed = star.key_trips(star.clean_trips(raw), str(tmp_path / "k"))
    assert [r.distance for r in star.long_trips_from_keyed(keyed, zones).collect()] == [10.4]
    general = star.long_trips(star.payments_table(keyed), star.trips_table(keyed, zones))
    assert [r.distance for r in general.collect()] == [10.4]


def test_negative_tax_and_zero_total_are_kept(spark):
    raw = spark.createDataFrame([trip(total=0.0)], RAW_DDL).withColumn("mta_tax", F.lit(-0.5))
    row = star.clean_trips(raw).first()
    assert row.total_amount == 0.0 and row.mta_tax == -0.5


def test_profiles_compare_rows_by_digest(spark):
    from fareflow.operators.profile import profile_columns, profile_dataset

    # The rows differ only in which cell is missing.
    gaps = spark.createDataFrame([(1.0, None), (None, 1.0), (float("nan"), 1.0)], "a double, b double")
    for rows, repeated in ((gaps, False), (gaps.union(gaps.limit(1)), True), (gaps.limit(0), False)):
        whole, columns = profile_dataset(rows, "gaps"), profile_columns(rows, "gaps")
        assert whole.first().any_repeated is repeated
        assert [(r.column_name, r.rows, r.missing, r.any_repeated) for r in columns.collect()] == [
            (c, rows.count(), rows.where(f"{c} IS NULL OR isnan({c})").count(), repeated) for c in "ab"]
        for profile in (whole, columns):
            assert "distinct struct" not in profile._jdf.queryExecution().analyzed().toString()
            assert "xxhash64" in profile._jdf.queryExecution().analyzed().toString()


def test_copies_go_before_and_after_keys_but_trips_equal_by_narrowing_stay(spark, tmp_path):
    # Made-up trips: a copy, and one that only truncation makes equal.
    row = trip()
    at = [field.split()[0] for field in RAW_DDL.split(",")].index("passenger_count")
    other = (*row[:at], row[at] + 0.5, *row[at + 1 :])
    raw = spark.createDataFrame([row, row, other, other], RAW_DDL).repartition(4)
    assert star.clean_trips(raw).count() == 2
    keyed = star.clean_keyed_trips(raw, str(tmp_path / "keys"))
    assert sorted(r.TripID for r in keyed.collect()) == [0, 1]
    assert keyed.columns == ["TripID", *star.clean_trips(raw).columns]


def test_no_task_gathers_the_trips_of_a_whole_file_to_find_copies(spark):
    plan = star.clean_trips(spark.createDataFrame([trip()], RAW_DDL))._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.index("Exchange") :]
    assert "Aggregate" in plan and "Aggregate" not in before_shuffle and plan.count("Exchange") == 1


def test_each_time_is_parsed_once(spark):
    times = spark.createDataFrame([("2020-01-01 00:00:05",)], "at string").select(parse_wallclock(F.col("at")).alias("at"))
    plan = times._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1 and str(times.first()["at"]) == "2020-01-01 00:00:05"
