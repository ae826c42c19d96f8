"""Learning jobs evaluated on held-out rows: each must beat the baseline it replaces."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from fareflow.plans import models, star


def _minutes():
    return F.timestamp_diff("SECOND", F.col("pickup_time"), F.col("dropoff_time")) / 60.0


def test_duration_and_fare_models_beat_the_median(spark, sf001):
    keyed = star.keyed_trips_of(spark, sf001).withColumn("m", _minutes()).cache()
    pred = models.trip_duration_model(spark, sf001).toPandas()
    rows = keyed.where((F.col("m") > 0) & (F.col("m") <= 180)).select("TripID", "m").toPandas()
    train, test = rows[rows.TripID % 5 != 0], rows[rows.TripID % 5 == 0].merge(pred, on="TripID")
    assert len(test) == (rows.TripID % 5 == 0).sum() and pred.predicted_minutes.notna().all()
    assert (test.m - test.predicted_minutes).abs().mean() <= 0.8 * (test.m - train.m.median()).abs().mean()

    pred = models.fare_estimate_model(spark, sf001).toPandas()
    rows = keyed.where((F.col("RatecodeID") == 1) & (F.col("fare_amount") > 0)).select("TripID", "fare_amount").toPandas()
    train, test = rows[rows.TripID % 5 != 0], rows[rows.TripID % 5 == 0].merge(pred, on="TripID")
    assert len(test) == (rows.TripID % 5 == 0).sum() and pred.predicted_fare.notna().all()
    base = (test.fare_amount - train.fare_amount.median()).abs().mean()
    assert (test.fare_amount - test.predicted_fare).abs().mean() <= 0.5 * base


def test_payment_classifier_is_at_least_the_majority_rule(spark, sf001):
    keyed = star.keyed_trips_of(spark, sf001)
    pred = models.payment_type_classifier(spark, sf001).toPandas()
    rows = keyed.where(F.col("payment_type").isin(1, 2)).select("TripID", "payment_type").toPandas()
    train, test = rows[rows.TripID % 5 != 0], rows[rows.TripID % 5 == 0].merge(pred, on="TripID")
    majority = train.payment_type.mode()[0]
    assert pred.card_probability.between(0, 1).all() and set(pred.predicted_payment_type) <= {1, 2}
    assert (test.payment_type == test.predicted_payment_type).mean() >= (test.payment_type == majority).mean() - 0.005


def test_demand_forecast_beats_last_week(spark, sf001):
    pred = models.zone_demand_forecast(spark, sf001).toPandas()
    daily = models.daily_zone_pickups(star.clean_trips_of(spark, sf001)).toPandas()
    daily["pickup_date"] = pd.to_datetime(daily.pickup_date)
    pred["pickup_date"] = pd.to_datetime(pred.pickup_date)
    week = daily.assign(pickup_date=daily.pickup_date + pd.Timedelta(days=7)).rename(columns={"pickups": "lag7"})
    both = pred.merge(daily, on=["pickup_zone_id", "pickup_date"]).merge(
        week, on=["pickup_zone_id", "pickup_date"], how="left").fillna({"lag7": 0})
    zones = daily.pickup_zone_id.nunique()
    assert len(pred) == zones * 61 and (pred.forecast >= 0).all()
    assert (both.pickups - both.forecast).abs().mean() <= (both.pickups - both.lag7).abs().mean()


def test_clusters_cover_every_zone(spark, tiny):
    out = models.zone_demand_clusters(spark, tiny).toPandas()
    trips = star.clean_trips_of(spark, tiny)
    assert set(out.zone_id) == {r[0] for r in trips.select("PULocationID").distinct().collect()}
    assert out.pickups.sum() == trips.count()


def test_demand_forecast_cleans_the_trips_once(spark, tmp_path):
    from datetime import date, timedelta

    from fareflow.plans import models
    from fareflow.plans.schemas import RAW_TRIP_COLUMNS

    # Made-up trips: zone 1 has one pickup a day, zone 2 two.
    texts = {"lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag"}
    schema = ", ".join(f"{c} {'string' if c in texts else 'double'}" for c in RAW_TRIP_COLUMNS)
    trips = []
    for day in range(366):
        for zone, minute in ((1, 0), (2, 0), (2, 30)):
            at = f"{date(2020, 1, 1) + timedelta(day)} 08:{minute:02d}:00"
            trips.append(tuple(at if c.endswith("datetime") else "N" if c in texts else float(zone) for c in RAW_TRIP_COLUMNS))
    spark.createDataFrame(trips, schema).write.parquet(str(tmp_path / "trip_records.parquet"))
    forecast = models.zone_demand_forecast(spark, str(tmp_path))
    assert forecast.count() == 2 * 61
    assert not [path for path in forecast.inputFiles() if "trip_records" in path]


def test_fares_on_a_straight_tariff_are_met_nearly_exactly(spark):
    from datetime import datetime, timedelta

    # Made-up trips at 3 dollars and 2 a mile.
    start = datetime(2020, 1, 1)
    trips = [(i, start + timedelta(minutes=i), start + timedelta(minutes=i + 5 + i % 7), 1 + i % 3, 1 + i % 4, miles, 3 + 2 * miles)
             for i in range(1000) for miles in [0.5 + i * 7919 % 1000 / 100]]
    trips = spark.createDataFrame(trips, "TripID long, pickup_time timestamp_ntz, dropoff_time timestamp_ntz, PULocationID int, "
                                         "DOLocationID int, distance double, fare_amount double")
    worst = models.predict_fares(trips).agg(F.max(F.abs(F.col("fare_amount") - F.col("predicted_fare")))).first()[0]
    assert worst < 0.05
