"""Readers and writers: exact round trips and the column-oriented zone JSON."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from fareflow.plans.zones import columnar_json_rows
from fareflow.sources import versions
from fareflow.sources.files import (
    publish_datasets,
    read_csv_inferred,
    read_json_columnar,
    read_csv_typed,
    read_json_records,
    write_csv,
    write_json_records,
)
from fareflow.plans.schemas import ZONE_SCHEMA


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    rows = [("a,b", 'say "hi"', 1.1), ("line\nbreak", "  outer  ", -0.000123), ("", "plain", 1e-7), (None, "null", 2.0),
            ("\\N", "\\\\N", 3.0), ("\\", "a\\N", 4.0)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    write_csv(df, str(tmp_path / "csv"))
    back = read_csv_typed(spark, str(tmp_path / "csv"), df.schema, multiline=True)
    assert {tuple(r) for r in back.collect()} == set(rows)


def test_csv_missing_tokens_and_whole_float_codes(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text("code,amount,when\n1.0,NA,2020-01-01 00:00:00\n2,NaN,\n,3.5,2020-01-02 00:00:00\n")
    df = read_csv_inferred(spark, str(path))
    types = dict(df.dtypes)
    assert types == {"code": "double", "amount": "double", "when": "timestamp_ntz"}
    rows = sorted(df.collect(), key=lambda r: str(r.code))
    assert [r.amount for r in rows].count(None) == 2


def test_json_records_round_trip_exact_text(spark, tmp_path):
    rows = [(1, "B", "O'Neil / Park  ", "S", 40.1, -73.2), (2, "Bé", "Café (North)", "S", 40.0, -74.0)]
    df = spark.createDataFrame(rows, ZONE_SCHEMA)
    write_json_records(df, str(tmp_path / "j"))
    back = read_json_records(spark, str(tmp_path / "j"), ZONE_SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_json_array_and_lines_read_the_same(spark, tmp_path):
    recs = [{"LocationID": 1, "Zone": "A", "extra": 5}, {"LocationID": 2, "Borough": "B"}]
    (tmp_path / "arr.json").write_text(json.dumps(recs))
    (tmp_path / "lines.json").write_text("\n".join(json.dumps(r) for r in recs))
    a = read_json_records(spark, str(tmp_path / "arr.json"), ZONE_SCHEMA).collect()
    b = read_json_records(spark, str(tmp_path / "lines.json"), ZONE_SCHEMA).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert len(a) == 2 and "extra" not in a[0].asDict()


def test_columnar_json_missing_label_gives_null(spark):
    # A made-up revision file: label "1" lacks a Zone and labels are out of order.
    body = ('{"LocationID":{"1":2,"0":1},"Borough":{"0":"North","1":"South"},'
            '"Zone":{"0":"Caf\\u00e9 \\/ Row"},"service_zone":{"0":null,"1":"S"},'
            '"latitude":{"0":40.5,"1":40.25},"longitude":{"0":-73.5,"1":-73.75},"ignored":{"0":1}}')
    files = spark.createDataFrame([("f.json", body)], "file_name string, body string")
    rows = {r.row_label: r for r in columnar_json_rows(files).collect()}
    assert rows[0].Zone == "Café / Row" and rows[0].service_zone is None
    assert rows[1].Zone is None and rows[1].LocationID == 2 and rows[1].latitude == 40.25


def test_versions_publish_replaces_whole(spark, tmp_path):
    base = str(tmp_path / "v")
    assert versions.current_path(spark, base) is None
    versions.publish(spark, base, lambda p: spark.range(3).write.parquet(p))
    versions.publish(spark, base, lambda p: spark.range(5).write.parquet(p))
    assert versions.read_current(spark, base, spark.read.parquet).count() == 5
    assert spark.read.parquet(versions.current_path(spark, base)).agg(F.max("id")).first()[0] == 4


def test_read_json_columnar_from_files(spark, tmp_path):
    # Two made-up zone files whose labels both start at "0".
    (tmp_path / "z").mkdir()
    (tmp_path / "z" / "a.json").write_text('{"LocationID":{"0":1,"1":2},"Zone":{"0":"A","1":"B"}}')
    (tmp_path / "z" / "b.json").write_text('{"LocationID":{"0":3.0},"Zone":{"0":"C"},"latitude":{"0":1.5}}')
    rows = sorted(tuple(r) for r in read_json_columnar(spark, str(tmp_path / "z"), ZONE_SCHEMA).collect())
    assert rows == [("a.json", 0, 1, None, "A", None, None, None), ("a.json", 1, 2, None, "B", None, None, None),
                    ("b.json", 0, 3, None, "C", None, 1.5, None)]


def test_publish_datasets_in_several_formats(spark, tmp_path):
    zones = spark.createDataFrame([(1, "B", "Z", "S", 40.0, -73.0)], ZONE_SCHEMA)
    written = publish_datasets(spark, {"locations": zones, "copy": zones}, str(tmp_path / "pub"),
                               {"locations": "json"})
    assert read_json_records(spark, written["locations"], ZONE_SCHEMA).collect() == zones.collect()
    assert spark.read.parquet(written["copy"]).collect() == zones.collect()
