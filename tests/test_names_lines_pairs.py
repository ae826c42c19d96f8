"""Zone names, monthly zone pairs, numbered lines and drop-off probabilities against plain versions.

All names, lines and trips here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from fareflow.plans import dropoffs, star, zone_names, zone_pairs
from frames import assert_same_rows


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_resolve_as_by_comparing_all_pairs(spark):
    rng = random.Random(6)
    known = [(at, "".join(rng.choices("abé ", k=rng.randrange(1, 24)))) for at in range(150)]
    known += [(200, "Forest Hill's"), (201, "Forest Hill's"), (202, "Forest Hills"), (203, ""), (204, None)]
    names = [None, "", " ", "forest  HILLs ", "Forest Hill's", "unrelated place", "x", "a" * 300]
    for _, name in known[:150]:
        letters = list(name)
        for _ in range(rng.randrange(5)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "a", "bé", "z"])
        names.append("".join(letters))
    plain = lambda name: re.sub(" +", " ", name).strip(" ").lower()
    expected = []
    for name in set(names) - {None}:
        found = [(edits(plain(name), plain(zone)), at) for at, zone in known if zone is not None]
        found = [(d, at) for d, at in found for zone in [dict(known)[at]] if 5 * d <= max(len(plain(name)), len(plain(zone)))]
        least = min(found, default=(None,))[0]
        expected.append((name, tuple(sorted(at for d, at in found if d == least)), least))
    result = zone_names.resolve_names(spark.createDataFrame([(name,) for name in names * 2], "zone_name string"),
                                      spark.createDataFrame(known, "LocationID int, Zone string"))
    assert_same_rows([(row.zone_name, tuple(row.zone_ids), row.distance) for row in result.collect()], expected)


def test_pair_changes_are_close_to_exact_ones(spark):
    rng = random.Random(7)
    used = {}
    for month in (1, 2, 5):
        pairs = {(rng.randrange(260), rng.randrange(260)) for _ in range(20_000)}
        used[f"2020-{month:02}"] = pairs | {pair for pair in used.get("2020-01", ()) if pair[0] < 130}
    rows = [(dt.datetime.fromisoformat(f"{month}-03"), *pair) for month, pairs in used.items() for pair in pairs]
    trips = spark.createDataFrame(rows, "pickup_time timestamp_ntz, PULocationID int, DOLocationID int")
    found = zone_pairs.changed_pairs(zone_pairs.summarize_pairs(trips)).orderBy("month").collect()
    assert [(row.month, row.previous_month) for row in found] == [("2020-01", None), ("2020-02", "2020-01"), ("2020-05", "2020-02")]
    for row in found:
        now, before = used[row.month], used.get(row.previous_month, set())
        assert abs(row.new_pairs - len(now - before)) <= 0.05 * len(now | before)
        assert abs(row.gone_pairs - len(before - now)) <= 0.05 * len(now | before)


def test_dropoffs_equal_the_best_of_all_zones(spark):
    rng = random.Random(9)
    trips = [(rng.randrange(12), rng.randrange(4), min(int(rng.expovariate(0.3)), 14)) for _ in range(3000)]
    trips = [(pickup, band, pickup if rng.random() < 0.2 else zone) for pickup, band, zone in trips if pickup != 5]
    asked = [(pickup, band) for pickup in (*range(12), 99) for band in range(4)]
    found = dropoffs.dropoff_table(spark.createDataFrame(trips, "pickup int, band int, zone int"),
                                   spark.createDataFrame(asked * 2, "pickup int, band int")).collect()
    zones = {zone for *_, zone in trips}
    returns = sum(pickup == zone for pickup, _, zone in trips) / (len(trips) + 1)

    def chance(pickup, band, zone):
        p = (1 - returns) * sum(z == zone for *_, z in trips) / len(trips) + returns * (pickup == zone)
        for context in ([t for t in trips if t[0] == pickup], [t for t in trips if t[:2] == (pickup, band)]):
            p = (sum(t[2] == zone for t in context) + dropoffs.MASS * p) / (len(context) + dropoffs.MASS)
        return p

    assert sorted((row.pickup, row.band) for row in found) == asked
    for row in found:
        best = max(zones, key=lambda zone: (round(chance(row.pickup, row.band, zone), 12), -zone))
        assert row.zone == best and row.p == pytest.approx(chance(row.pickup, row.band, best))


def test_dropoff_model_beats_the_most_frequent_zone(spark, sf001):
    trips = star.keyed_trips_of(spark, sf001).select("TripID", "DOLocationID")
    usual = trips.where("TripID % 5 <> 0").groupBy("DOLocationID").count().orderBy(F.desc("count"), "DOLocationID").first()[0]
    tests = trips.where("TripID % 5 = 0")
    found = dropoffs.dropoff_zone_model(spark, sf001)
    right, naive, rows = found.join(tests, "TripID").agg(
        F.count_if(F.col("predicted_zone_id") == F.col("DOLocationID")), F.count_if(F.col("DOLocationID") == usual), F.count("*")).first()
    assert rows == tests.count() == found.count() and right > naive
