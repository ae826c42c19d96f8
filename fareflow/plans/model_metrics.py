"""Held-out error of the trip models in one report, kept from run to run.

Each model is judged on the trips it did not learn from, beside the simplest
answer to the same question: the median, or the more frequent payment type.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow import workspace
from fareflow.plans import models, star

REPORT = "model string, metric string, train_rows long, test_rows long, model_value double, baseline_value double, passed boolean"


@dataclass(frozen=True)
class Judged:
    """A model, the trips it is for, and how far from the baseline it must stay."""

    rows: Callable[[DataFrame], DataFrame]
    predict: Callable[[DataFrame], DataFrame]
    label: str
    prediction: str
    passes: Callable[[float, float], bool]
    classes: bool = False


MODELS = {
    "trip_duration_model": Judged(
        models.duration_rows, models.predict_durations, "minutes", "predicted_minutes", lambda own, base: own <= 0.8 * base),
    "fare_estimate_model": Judged(
        models.fare_rows, models.predict_fares, "fare_amount", "predicted_fare", lambda own, base: own <= 0.5 * base),
    "payment_type_classifier": Judged(
        models.card_or_cash_rows, models.predict_payment_types, "payment_type", "predicted_payment_type",
        lambda own, base: own >= base - 0.005, classes=True),
}


def judge(name: str, model: Judged, keyed: DataFrame) -> tuple:
    """Report row of one model; without training or test rows its values are null."""
    rows = model.rows(keyed)
    metric = "accuracy" if model.classes else "mean_absolute_error"
    train, test = models.train_test_split(rows)
    sizes = train.count(), test.count()
    if not all(sizes):
        return name, metric, *sizes, None, None, None
    label = F.col(model.label)
    if model.classes:
        usual = train.groupBy(label).count().orderBy(F.desc("count"), label).first()[0]
    else:
        usual = train.agg(F.median(label)).first()[0]

    def value(answer: Column) -> Column:
        return F.avg((label == answer).cast("double") if model.classes else F.abs(label - answer))

    own, base = model.predict(rows).agg(value(F.col(model.prediction)), value(F.lit(usual))).first()
    return name, metric, *sizes, own, base, model.passes(own, base)


def judge_models(keyed: DataFrame, history: str) -> DataFrame:
    """Fit and judge every model on ``keyed`` trips, and append the report with its time to ``history``."""
    report = keyed.sparkSession.createDataFrame([judge(name, model, keyed) for name, model in MODELS.items()], REPORT)
    report.withColumn("run_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(history)
    return report


def trip_duration_model_metrics(spark: SparkSession, tables_dir: str, history: str | None = None) -> DataFrame:
    """Held-out error of the duration, fare and payment models beside their baselines.

    ``history`` is the folder that keeps the reports of all runs; one in the shared folder by default.
    """
    return judge_models(star.keyed_trips_of(spark, tables_dir), history or workspace.area(spark, "model_metrics"))
