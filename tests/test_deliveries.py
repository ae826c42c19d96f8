"""Jobs over trip deliveries against plain recomputation, applied at once, load by load and again.

The deliveries here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fareflow.plans import deliveries as jobs
from fareflow.sources.ledger import Ledger
from fareflow.streaming import corrections
from frames import assert_same_rows

SCHEMA = ("delivery_id long, delivered_at timestamp_ntz, trip_ref long, lpep_pickup_datetime string, "
          "PULocationID long, total_amount double, payment_type double")
START = dt.datetime(2020, 3, 1)


def feed(seed=1, trips=60):
    """Trips delivered up to five times: unchanged, corrected, re-dated, voided, and twice at one moment."""
    rng = random.Random(seed)
    rows = []
    for trip in rng.sample(range(1, 10**6), trips):
        pickup = START + dt.timedelta(minutes=rng.randrange(12 * 1440))
        arrived = pickup + dt.timedelta(minutes=rng.choice([5, 30, 600, 3000]))
        zone, amount = rng.randrange(1, 6), rng.choice([None, float("nan"), 10.1, 7.35, -3.0])
        amount = None if amount is None or amount != amount else amount
        for _ in range(rng.choice([1, 1, 2, 3, 5])):
            rows.append([arrived, trip, pickup.strftime("%Y-%m-%d %H:%M:%S"), zone, amount, 1.0])
            arrived += dt.timedelta(minutes=rng.choice([0, 0, 60, 900, 4000]))
            change = rng.randrange(4)
            if change == 0:
                zone = rng.randrange(1, 6)
            elif change == 1:
                amount = round(rng.random() * 30, 2)
            elif change == 2:
                pickup += dt.timedelta(days=rng.choice([-1, 1]))
    ids = rng.sample(range(10**6), len(rows))
    return [(number, *row) for number, row in zip(ids, rows)]


def days_of(rows):
    return sorted({row[1].date() for row in rows})


def latest(rows):
    found = {}
    for row in sorted(rows, key=lambda row: (row[1], row[0])):
        found[row[2]] = row
    return found


@pytest.fixture(scope="module")
def rows():
    return feed()


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def in_steps(spark, rows, steps, apply):
    """Apply growing parts of the feed, each twice, and return the last result."""
    days = days_of(rows)
    for end in [days[len(days) * step // steps - 1] for step in range(1, steps + 1)]:
        part = spark.createDataFrame([row for row in rows if row[1].date() <= end], SCHEMA)
        apply(part)
        result = apply(part)
    return result


def test_restatement_equals_states_at_both_moments(rows, frame):
    expected = {}
    dates = {dt.datetime.fromisoformat(row[3]).date() for row in rows}
    for at, moment in [(0, None), (1, dt.datetime.max)]:
        for date in dates:
            shown = moment or dt.datetime.combine(date, dt.time(7)) + dt.timedelta(days=1)
            for row in latest([row for row in rows if row[1] <= shown]).values():
                if row[3][:10] == str(date):
                    counts = expected.setdefault(date, [0, 0.0, 0, 0.0])
                    counts[2 * at] += 1
                    counts[2 * at + 1] += row[5] or 0.0
    found = jobs.revenue_restatement(frame)
    assert found.columns == ["pickup_date", "first_trips", "first_revenue", "final_trips", "final_revenue"]
    assert_same_rows([tuple(row) for row in found.collect()], [(date, *counts) for date, counts in expected.items()])


def expected_keys(rows):
    keys = {}
    for day in days_of(rows):
        new = {}
        for row in rows:
            if row[1].date() == day and row[2] not in keys:
                new[row[2]] = min(row[0], new.get(row[2], row[0]))
        for trip in sorted(new, key=new.get):
            keys[trip] = (len(keys), day)
    return keys


@pytest.mark.parametrize("steps", [1, 4])
def test_trip_keys_never_change(spark, rows, tmp_path, steps):
    found = in_steps(spark, rows, steps, lambda part: jobs.extend_trip_keys(part, str(tmp_path / "keys"))).collect()
    assert len(found) == len({row[2] for row in rows})
    assert {row.trip_ref: (row.TripID, row.first_load) for row in found} == expected_keys(rows)


def test_trip_keys_survive_a_stopped_load(spark, rows, tmp_path):
    base, days = str(tmp_path / "keys"), days_of(rows)
    early = spark.createDataFrame([row for row in rows if row[1].date() <= days[3]], SCHEMA)
    jobs.extend_trip_keys(early, base)
    with pytest.raises(ZeroDivisionError):  # a load that wrote its keys but stopped before it was committed
        Ledger(spark, base).commit(10**6, 10**6, lambda path: (early.write.parquet(f"{path}/keys"), 1 / 0))
    found = jobs.extend_trip_keys(spark.createDataFrame(rows, SCHEMA), base).collect()
    assert {row.trip_ref: (row.TripID, row.first_load) for row in found} == expected_keys(rows)


@pytest.mark.parametrize("steps", [1, 9])
def test_zone_revenue_equals_recomputation_after_each_load(spark, rows, tmp_path, steps):
    expected = []
    for day in days_of(rows):
        before = latest([row for row in rows if row[1].date() < day])
        after = latest([row for row in rows if row[1].date() <= day])
        brought = {row[2] for row in rows if row[1].date() == day}
        zones = {states[trip][4] for states in (before, after) for trip in brought if trip in states}
        for zone in zones:
            amounts = [row[5] or 0.0 for row in after.values() if row[4] == zone]
            expected.append((day, zone, len(amounts), round(sum(amounts), 2)))
    found = in_steps(spark, rows, steps, lambda part: jobs.update_zone_revenue(part, str(tmp_path / "zones")))
    assert_same_rows([tuple(row) for row in found.collect()], expected)


def test_distinct_trips_in_ranges_of_days(spark, rows, tmp_path):
    def apply(part):
        keys = jobs.extend_trip_keys(part, str(tmp_path / "keys"))
        return jobs.distinct_trips_in_ranges(jobs.summarize_received_trips(part, keys, str(tmp_path / "received")))

    expected = []
    for day in days_of(rows):
        ages = [(row[2], (day - row[1].date()).days) for row in rows]
        expected.append((day, *(len({trip for trip, age in ages if 0 <= age < n}) for n in (1, 7, 28))))
    found = in_steps(spark, rows, 3, apply)
    assert found.columns == ["delivery_date", "trips_1d", "trips_7d", "trips_28d"]
    assert_same_rows([tuple(row) for row in found.collect()], expected)


def test_jobs_run_on_stored_tables(spark, tiny):
    trips = jobs.deliveries_of(spark, tiny).agg(F.count_distinct("trip_ref")).first()[0]
    assert corrections.streaming_trip_corrections(spark, tiny).count() == trips
    assert jobs.dashboard_restatement_by_day(spark, tiny).agg(F.sum("final_trips")).first()[0] == trips
    assert jobs.stable_trip_keys(spark, tiny).agg(F.max("TripID")).first()[0] == trips - 1
    assert jobs.distinct_trips_received(spark, tiny).count() == jobs.incremental_zone_revenue(spark, tiny).select(
        "load_date").distinct().count()


def test_jobs_on_an_empty_feed(spark, frame, tmp_path):
    empty = frame.limit(0)
    assert jobs.revenue_restatement(empty).collect() == []
    assert jobs.extend_trip_keys(empty, str(tmp_path / "a")).collect() == []
    assert jobs.update_zone_revenue(empty, str(tmp_path / "b")).collect() == []
    keys = jobs.extend_trip_keys(empty, str(tmp_path / "a"))
    assert jobs.distinct_trips_in_ranges(jobs.summarize_received_trips(empty, keys, str(tmp_path / "c"))).collect() == []
