"""CSV line validation, zone history and upserts, on small inputs built here."""

from __future__ import annotations

import datetime as dt
from fareflow.plans.zones import columnar_json_rows, latest_zones, revenue_by_zone_version, zone_history

HEADER = ("VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,store_and_fwd_flag,RatecodeID,PULocationID,"
          "DOLocationID,passenger_count,trip_distance,fare_amount,extra,mta_tax,tip_amount,tolls_amount,ehail_fee,"
          "improvement_surcharge,total_amount,payment_type,trip_type,congestion_surcharge")
GOOD = '2,2020-01-01 00:06:11,2020-01-01 00:17:52,"N",1,82,220,1,1.48,12.0,0.0,0.5,0.0,0.0,,0.3,12.8,2,1,0.0'


def lines_df(spark, files):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _revision(spark, files):
    """Made-up zone revision files as (name, received_at, body)."""
    return spark.createDataFrame(files, "file_name string, received_at timestamp_ntz, body string")


def test_history_opens_and_closes_versions(spark):
    t1, t2, t3 = dt.datetime(2020, 1, 1), dt.datetime(2020, 6, 1), dt.datetime(2021, 1, 1)
    f1 = '{"LocationID":{"0":1,"1":2,"2":null},"Zone":{"0":"A","1":"B","2":"X"},"Borough":{"0":"N","1":"N"}}'
    f2 = '{"LocationID":{"0":1,"1":1},"Zone":{"0":"old","1":"A"},"Borough":{"0":"N","1":"N"}}'
    f3 = '{"LocationID":{"0":1,"1":2},"Zone":{"0":"A2","1":"B"},"Borough":{"0":"N","1":"N"}}'
    files = _revision(spark, [("f3", t3, f3), ("f1", t1, f1), ("f2", t2, f2)])
    hist = sorted((r.LocationID, r.Zone, r.valid_from, r.valid_to, r.is_current)
                  for r in zone_history(columnar_json_rows(files), files).collect())
    assert hist == [
        (1, "A", t1, t3, False),      # unchanged in f2 (the higher label wins), changed in f3
        (1, "A2", t3, None, True),
        (2, "B", t1, t2, False),      # absent from f2
        (2, "B", t3, None, True),     # returns: a new version
    ]
    latest = {r.LocationID: (r.Zone, r.last_file) for r in latest_zones(columnar_json_rows(files), files).collect()}
    assert latest == {1: ("A2", "f3"), 2: ("B", "f3")}


def test_trips_count_under_the_zone_name_valid_at_pickup(spark):
    day = [dt.datetime(2020, 1, d) for d in range(1, 8)]
    history = spark.createDataFrame(
        [(1, "A", day[1], day[2]), (1, "B", day[2], day[3]), (1, "A", day[4], None), (2, None, day[0], None)],
        "LocationID int, Zone string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    trips = spark.createDataFrame(
        [(1, day[0], 1.0), (1, day[1], 2.0), (1, day[2], 4.0), (1, day[3], 8.0), (1, day[4], 16.0), (1, day[6], -1.0),
         (2, day[1], 3.0), (9, day[1], 5.0)],
        "PULocationID int, pickup_time timestamp_ntz, total_amount double")
    found = {tuple(r) for r in revenue_by_zone_version(trips, history).collect()}
    assert found == {(1, None, 2, 9.0), (1, "A", 3, 17.0), (1, "B", 1, 4.0), (2, None, 1, 3.0), (9, None, 1, 5.0)}
