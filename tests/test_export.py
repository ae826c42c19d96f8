"""The exported star tables hold the rows of the star, join without a shuffle and are replaced by a rerun."""

from __future__ import annotations

from pathlib import Path

from fareflow.plans import export, star


def test_export_holds_the_star_and_a_rerun_replaces_it(spark, odd, tmp_path):
    base = str(tmp_path / "star")
    trips = star.clean_trips_of(spark, odd).count()
    for _ in range(2):
        report = {r.table_name: r for r in export.star_tables_parquet_export(spark, odd, base, buckets=3).collect()}
        assert {name: r.bucket_column for name, r in report.items()} == {
            "payments": "TripID", "admin": "TripID", "trips": "TripID", "locations": None}
        assert all(report[name].rows == report[name].distinct_keys == trips for name in ("payments", "admin"))
        assert 0 < report["trips"].distinct_keys <= trips
        assert report["locations"].rows == star.clean_zones_of(spark, odd).count()
        assert len(list(Path(base, "payments").glob("*.parquet"))) <= 3
    joined = spark.table("star_payments").hint("merge").join(spark.table("star_trips"), "TripID")
    assert joined.count() == report["trips"].rows
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_exported_rows_equal_the_tables(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (2, "a"), (2, "a")], "TripID long, note string")
    empty = rows.where("TripID > 5")
    found = export.export_star_tables({"some": rows, "none": empty}, str(tmp_path), buckets=2, prefix="made_up_")
    assert sorted(found["some"].collect(), key=str) == sorted(rows.collect(), key=str)
    assert found["none"].schema == empty.schema and found["none"].count() == 0
