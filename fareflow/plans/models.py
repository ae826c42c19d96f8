"""Learning jobs: trip duration, fare, payment type and zone demand.

Durations and fares are linear models that each task sums up in numpy; the
others run on Spark ML (linear regression, a random forest, k-means) with
features from DataFrame expressions.  Train and test rows are split by
``TripID % 5`` (test when 0), so the split is reproducible and independent of
partitioning.  The demand forecast is split by date instead, and keeps last
week's count where that does better.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow import workspace
from fareflow.operators.regression import Features, bent, fit_linear, one_of, predict_linear
from fareflow.operators.relational import bounded_broadcast
from fareflow.plans import star

SEED = 7


def _minutes() -> Column:
    return F.timestamp_diff("SECOND", F.col("pickup_time"), F.col("dropoff_time")) / 60.0


def _time_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "hour": F.hour("pickup_time").cast("double"),
        "weekday": F.weekday("pickup_time").cast("double"),
        "month": F.month("pickup_time").cast("double"),
    })


MILES = [0.2, 0.5, 1, 2, 3, 5, 8, 12, 20, 40]
MINUTES = [1, 3, 5, 10, 15, 20, 30, 45, 60, 90, 180]
#: So many average trips are added to those of a zone or zone pair before their mean is taken.
PRIOR_TRIPS = 20


def train_test_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows and test rows."""
    return df.where(F.col("TripID") % 5 != 0), df.where(F.col("TripID") % 5 == 0)


def _mae(df: DataFrame, label: str, prediction: Column) -> float:
    value = df.agg(F.avg(F.abs(F.col(label) - prediction))).first()[0]
    return float(value) if value is not None else 0.0


def _with_zone_means(df: DataFrame, label: str) -> tuple[DataFrame, list[str]]:
    """Add the mean ``label`` of the training trips from the same zone, to the same zone, and between both.

    A training trip gets the means of the other three of four parts, so its own label is not in them.  Means of
    few trips are drawn to the wider mean.  The sums are four rows per zone pair at most, stored once.
    """
    spark, ends, part = df.sparkSession, ["PULocationID", "DOLocationID"], (F.col("TripID") % 5).cast("int")
    pairs = workspace.stored(
        train_test_split(df)[0].groupBy(*ends, part.alias("part")).agg(F.sum(label).alias("total"), F.count(F.lit(1)).alias("trips")),
        workspace.fresh_area(spark, "zone_means"))
    # Entry k holds the sum without part k; test trips are part 0, which has no sums.
    merged = [F.array(*(F.sum(F.when(F.col("part") != k, F.col(c)).otherwise(0)) for k in range(5))).alias(c)
              for c in ("total", "trips")]
    everywhere = pairs.agg(*merged).first()
    mean = F.lit(everywhere["total"][0] / everywhere["trips"][0])

    def drawn_to(prior: Column) -> Column:
        total, trips = (F.coalesce(F.get(c, part), F.lit(0)) for c in ("total", "trips"))
        return (total + PRIOR_TRIPS * prior) / (trips + PRIOR_TRIPS)

    names = ["_from_mean", "_to_mean", "_pair_mean"]
    for name, keys in zip(names, ([ends[0]], [ends[1]], ends), strict=True):
        sums = bounded_broadcast(pairs.groupBy(*keys).agg(*merged), base=pairs)
        prior = (F.col(names[0]) + F.col(names[1])) / 2 if len(keys) == 2 else mean
        df = df.join(sums, keys, "left").withColumn(name, drawn_to(prior)).drop("total", "trips")
    return df, names


def _regress(df: DataFrame, inputs: dict[str, Column], features: Features, label: str, out: str) -> DataFrame:
    """Fit a linear model of the ``features`` of ``inputs`` on all training rows; the test rows with their ``label`` and the prediction ``out``.

    The fit solves the normal equations, which one pass over the rows sums up, so its time and memory per row
    do not depend on how many there are.  The zones enter by their :func:`_with_zone_means`.
    """
    df, means = _with_zone_means(df, label)

    def with_means(at: dict[str, np.ndarray]) -> list[np.ndarray]:
        return [*features(at), *(at[name][:, None] for name in means)]

    train, test = train_test_split(df.select("TripID", label, *(c.alias(name) for name, c in inputs.items()), *means))
    weights = fit_linear(train.drop("TripID"), with_means, label)
    return predict_linear(test, with_means, weights, ["TripID", label], out)


def duration_rows(keyed: DataFrame) -> DataFrame:
    """Trips of 0 to 180 minutes with their ``minutes``."""
    timed = keyed.withColumn("minutes", _minutes())
    return timed.where((F.col("minutes") > 0) & (F.col("minutes") <= 180))


def predict_durations(trips: DataFrame) -> DataFrame:
    """``predicted_minutes`` of the test rows among :func:`duration_rows`."""
    inputs = {"hour": F.hour("pickup_time"), "weekday": F.weekday("pickup_time"), "month": F.month("pickup_time"),
              **{c: F.col(c) for c in ("distance", "RatecodeID", "trip_type", "passengers")}}

    def features(at: dict[str, np.ndarray]) -> list[np.ndarray]:
        # Miles take longer at some times of the day.
        speeds = bent(at["distance"], [12]) * one_of(at["hour"] // 3, range(1, 8))
        return [bent(at["distance"], MILES), speeds, one_of(at["hour"], range(1, 24)), one_of(at["weekday"], range(1, 7)),
                one_of(at["month"], range(2, 13)), one_of(at["RatecodeID"], range(2, 7)), one_of(at["trip_type"], range(2, 3)),
                bent(at["passengers"], [1, 6])]

    return _regress(trips, inputs, features, "minutes", "predicted_minutes")


def trip_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted duration in minutes for each test trip (trips of 0 to 180 minutes)."""
    return predict_durations(duration_rows(star.keyed_trips_of(spark, tables_dir))).drop("minutes")


def fare_rows(keyed: DataFrame) -> DataFrame:
    """Standard-rate trips with a fare."""
    return keyed.where((F.col("RatecodeID") == 1) & (F.col("fare_amount") > 0))


def predict_fares(trips: DataFrame) -> DataFrame:
    """``predicted_fare`` of the test rows among :func:`fare_rows`."""
    inputs = {"hour": F.hour("pickup_time"), "weekday": F.weekday("pickup_time"), "distance": F.col("distance"), "duration": _minutes()}

    def features(at: dict[str, np.ndarray]) -> list[np.ndarray]:
        return [bent(at["distance"], MILES), bent(at["duration"], MINUTES), one_of(at["hour"], range(1, 24)),
                one_of(at["weekday"], range(1, 7))]

    return _regress(trips, inputs, features, "fare_amount", "predicted_fare")


def fare_estimate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated metered fare of each standard-rate test trip, from distance, time and zones."""
    return predict_fares(fare_rows(star.keyed_trips_of(spark, tables_dir))).drop("fare_amount")


def card_or_cash_rows(keyed: DataFrame) -> DataFrame:
    """Trips paid by card (1) or in cash (2)."""
    return keyed.where(F.col("payment_type").isin(1, 2))


def predict_payment_types(trips: DataFrame) -> DataFrame:
    """``predicted_payment_type`` and ``card_probability`` of the test rows among :func:`card_or_cash_rows`.

    Tips and totals reveal the answer and are not used.  Leaves of many trips
    keep the probabilities near the overall share where the features say little.
    """
    rows = _time_features(trips).withColumns({
        "duration": _minutes(),
        "label": (F.col("payment_type") == 1).cast("double"),
        **{c: F.col(c).cast("double") for c in ["PULocationID", "DOLocationID", "passengers", "VendorID",
                                               "RatecodeID"]},
    })
    features = ["PULocationID", "DOLocationID", "hour", "weekday", "distance", "duration", "passengers",
                "VendorID", "RatecodeID", "fare_amount"]
    train, test = train_test_split(rows)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_x", handleInvalid="keep"),
        RandomForestClassifier(featuresCol="_x", labelCol="label", numTrees=40, maxDepth=6, maxBins=64,
                               minInstancesPerNode=50,
                               subsamplingRate=0.7, seed=SEED, probabilityCol="_prob", rawPredictionCol="_raw",
                               predictionCol="_pred"),
    ])

    p = vector_to_array(F.col("_prob"))[1]
    return model.fit(train).transform(test).select(
        "TripID", "payment_type", F.when(p >= 0.5, 1).otherwise(2).cast("int").alias("predicted_payment_type"),
        p.alias("card_probability"),
    )


def payment_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card (1) or cash (2) prediction with the card probability, per test trip."""
    return predict_payment_types(card_or_cash_rows(star.keyed_trips_of(spark, tables_dir))).drop("payment_type")


# -------------------------------------------------------------- zone demand

FORECAST_YEAR = 2020
TRAIN_END = "2020-10-31"
_LAGS = [1, 2, 7, 14, 21, 28]


def daily_zone_pickups(trips: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """Pickups per zone and date of ``year``; every date for every zone with a pickup that year."""
    daily = trips.where(F.year("pickup_time") == year).groupBy(
        F.col("PULocationID").alias("pickup_zone_id"), F.to_date("pickup_time").alias("pickup_date")
    ).agg(F.count(F.lit(1)).alias("pickups"))
    grid = daily.select("pickup_zone_id").distinct().select(
        "pickup_zone_id",
        F.explode(F.sequence(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date"))).alias("pickup_date"),
    )
    return grid.join(daily, ["pickup_zone_id", "pickup_date"], "left").withColumn(
        "pickups", F.coalesce("pickups", F.lit(0)).cast("double")
    )


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of daily pickups per zone for November and December.

    Features are earlier counts of the same zone only (1, 2, 7, 14, 21 and 28
    days before, and the mean of the previous seven days).  A linear model
    fitted up to September is checked on October against the count seven days
    earlier; if it does better, it is fitted again up to October and used.  The
    windows run per zone over at most 366 rows.
    """
    # Fitting and checking read the counts many times: store them, so that the trips are cleaned once.
    daily = workspace.stored(daily_zone_pickups(star.clean_trips_of(spark, tables_dir)),
                             workspace.fresh_area(spark, "daily_zone_pickups"))
    w = Window.partitionBy("pickup_zone_id").orderBy("pickup_date")
    feats = daily
    for k in _LAGS:
        feats = feats.withColumn(f"lag{k}", F.coalesce(F.lag("pickups", k).over(w), F.lit(0.0)))
    feats = feats.withColumn("mean7", F.coalesce(F.avg("pickups").over(w.rowsBetween(-7, -1)), F.lit(0.0)))
    names = [f"lag{k}" for k in _LAGS] + ["mean7"]
    train = feats.where(F.col("pickup_date") <= F.lit(TRAIN_END).cast("date"))
    test = feats.where(F.col("pickup_date") > F.lit(TRAIN_END).cast("date"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="_x"),
        LinearRegression(featuresCol="_x", labelCol="pickups", predictionCol="_p", regParam=0.01),
    ])
    fit_part = train.where(F.col("pickup_date") <= F.lit("2020-09-30").cast("date"))
    valid = train.where(F.col("pickup_date") > F.lit("2020-09-30").cast("date"))
    fitted = model.fit(fit_part)
    model_mae = _mae(fitted.transform(valid), "pickups", F.greatest(F.col("_p"), F.lit(0.0)))
    naive_mae = _mae(valid, "pickups", F.col("lag7"))
    if model_mae < naive_mae:
        scored = model.fit(train).transform(test)
        forecast = F.greatest(F.coalesce(F.col("_p"), F.col("lag7")), F.lit(0.0))
    else:
        scored, forecast = test, F.col("lag7")
    return scored.select("pickup_zone_id", "pickup_date", forecast.alias("forecast"))


def zone_demand_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Zones clustered (k-means) by their share of pickups in each of the 168 hours of the week."""
    trips = star.clean_trips_of(spark, tables_dir)
    how = (F.weekday("pickup_time") * 24 + F.hour("pickup_time")).alias("how")
    counts = trips.groupBy(F.col("PULocationID").alias("zone_id"), how).agg(F.count(F.lit(1)).alias("n"))
    # One row per zone holding its 168 counts as an array (hours without pickups are 0).
    cells = counts.groupBy("zone_id").agg(F.map_from_entries(F.collect_list(F.struct("how", "n"))).alias("_m"))
    arr = F.transform(F.sequence(F.lit(0), F.lit(167)), lambda h: F.coalesce(F.col("_m")[h], F.lit(0)).cast("double"))
    profile = cells.select("zone_id", arr.alias("_counts")).withColumn(
        "pickups", F.aggregate("_counts", F.lit(0.0), lambda acc, x: acc + x)
    ).withColumn("_x", array_to_vector(F.transform("_counts", lambda x: x / F.col("pickups"))))
    # k-means passes over its input many times; the profiles are one small row
    # per zone, so they are written once to the checkpoint folder first.
    profile = profile.checkpoint(eager=True)
    zones = profile.count()
    kmeans = KMeans(featuresCol="_x", predictionCol="cluster", k=max(1, min(k, zones)), seed=SEED)
    clustered = kmeans.fit(profile).transform(profile)
    return clustered.select(F.col("zone_id").cast("int"), F.col("cluster").cast("int"),
                            F.col("pickups").cast("bigint"))
