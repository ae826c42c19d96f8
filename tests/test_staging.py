"""Staging keeps every clean schema, and jobs with state keep it apart per folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from fareflow.operators.graph import connected_components
from fareflow.operators.profile import profile_columns
from fareflow.plans import staging, star, zones


def test_staged_trips_keep_a_filled_fee_column(spark, tiny, tmp_path):
    raw = star.raw_trips(spark, tiny).withColumn("ehail_fee", F.lit(1.5))
    report = staging.stage_clean_trips(spark, raw, str(tmp_path / "filled"))
    clean = star.clean_trips(raw)
    assert report.staged.columns == clean.columns and "ehail_fee" in clean.columns
    assert report.staged.exceptAll(clean).isEmpty() and report.rows_after == clean.count()
    assert report.profile.first()["rows"] == report.rows_after


def test_staging_an_empty_table(spark, tiny, tmp_path):
    raw = star.raw_trips(spark, tiny).where("false")
    report = staging.stage_clean_trips(spark, raw, str(tmp_path / "empty"))
    assert report.rows_after == 0 and report.staged.count() == 0


def test_tolls_by_provider_over_views(spark, tiny):
    found = {row["VendorID"]: row["toll_trips"] for row in staging.sql_view_query(spark, tiny).collect()}
    keyed = staging.keyed_trips(spark, tiny)
    lost = staging.unmatched_zone_trips(spark, tiny).select("TripID")
    expected = keyed.join(lost, "TripID", "left_anti").where("tolls_amount > 0").groupBy("VendorID").count().collect()
    assert found == {row["VendorID"]: row["count"] for row in expected}


def test_zone_tables_of_two_inputs_stay_apart(spark, tiny, tmp_path):
    all_zones = zones.zone_upsert_latest(spark, tiny).count()
    body = '{"LocationID":{"0":7},"Zone":{"0":"Only"},"Borough":{"0":"N"}}'
    files = spark.read.parquet(f"{tiny}/zone_json_files.parquet").withColumn("body", F.lit(body))
    files.write.parquet(str(tmp_path / "zone_json_files.parquet"))
    assert zones.zone_upsert_latest(spark, str(tmp_path)).count() == 1
    assert zones.zone_upsert_latest(spark, tiny).count() == all_zones


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 3000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    apart = spark.createDataFrame([(9001, 9001), (9002, 9003), (None, 5)], "src long, dst long")
    found = {tuple(row) for row in connected_components(chain.union(apart)).groupBy("component").count().collect()}
    assert found == {(1, 3000), (9001, 1), (9002, 2)}


def test_stored_profile_has_every_column(spark, odd):
    found = {(row.dataset, row.column_name): row for row in staging.clean_dataset_profile(spark, odd).collect()}
    for name, frame in (("clean_trips", star.clean_trips_of(spark, odd)), ("clean_zones", star.clean_zones_of(spark, odd))):
        cells = frame.toPandas()
        assert [key for key in found if key[0] == name] == [(name, column) for column in cells.columns]
        for position, column in enumerate(cells.columns, 1):
            row, missing = found[name, column], int(cells[column].isna().sum())
            assert tuple(row)[2:] == (position, len(cells), missing, missing > 0, bool(cells.duplicated().any()))


def test_profile_of_a_table_without_rows(spark):
    rows = profile_columns(spark.createDataFrame([], "a int, b double"), "none").collect()
    assert [tuple(row) for row in rows] == [("none", "a", 1, 0, 0, False, False), ("none", "b", 2, 0, 0, False, False)]


def test_staged_trips_are_compressed(spark, tmp_path):
    from fareflow.plans.schemas import RAW_TRIP_COLUMNS
    from fareflow.plans.staging import stage_clean_trips

    # One made-up trip, delivered twice.
    texts = {"lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag"}
    schema = ", ".join(f"{c} {'string' if c in texts else 'double'}" for c in RAW_TRIP_COLUMNS)
    trip = tuple("2020-01-05 10:15:00" if c.endswith("datetime") else "N" if c in texts else 1.0 for c in RAW_TRIP_COLUMNS)
    report = stage_clean_trips(spark, spark.createDataFrame([trip, trip], schema), str(tmp_path))
    assert (report.rows_before, report.distinct_before, report.rows_after, report.staged.count()) == (2, 1, 1, 1)
    assert all(path.endswith(".csv.gz") for path in report.staged.inputFiles())


def test_distinct_raw_trips_are_those_kept_and_those_with_gaps(spark, tmp_path):
    from fareflow.plans.schemas import RAW_TRIP_COLUMNS

    # Made-up trips: one complete, one without a total; each comes twice, and the second also with another fare.
    texts = {"lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag"}
    schema = ", ".join(f"{c} {'string' if c in texts else 'double'}" for c in RAW_TRIP_COLUMNS)
    whole = {c: "2020-01-05 10:15:00" if c.endswith("datetime") else "N" if c in texts else 1.0 for c in RAW_TRIP_COLUMNS}
    gap = whole | {"total_amount": None}
    trips = [tuple(trip.values()) for trip in (whole, whole, gap, gap, gap | {"fare_amount": 2.0})]
    report = staging.stage_clean_trips(spark, spark.createDataFrame(trips, schema), str(tmp_path))
    assert (report.rows_before, report.distinct_before, report.rows_after) == (5, 3, 1)


def test_star_tables_and_keyed_trips_are_written_with_zstd(spark, tiny):
    for table in (staging.admin_table(spark, tiny), staging.keyed_trips(spark, tiny)):
        assert all(path.endswith(".zstd.parquet") for path in table.inputFiles())
