"""The star of delivered files against the records the files hold, and the report on the trip models."""

from __future__ import annotations

import pandas as pd
import pytest

from fareflow.plans import model_metrics, star


def test_report_on_models_equals_their_predictions_and_history_grows(spark, tiny, tmp_path):
    keyed = star.keyed_trips_of(spark, tiny)
    report = model_metrics.judge_models(keyed, str(tmp_path)).toPandas().set_index("model")
    rows = keyed.where("RatecodeID = 1 AND fare_amount > 0").select("TripID", "fare_amount").toPandas()
    train, test = rows[rows.TripID % 5 != 0], rows[rows.TripID % 5 == 0]
    fares = report.loc["fare_estimate_model"]
    assert (fares.train_rows, fares.test_rows) == (len(train), len(test))
    assert fares.baseline_value == pytest.approx((test.fare_amount - train.fare_amount.median()).abs().mean())
    assert fares.passed == (fares.model_value <= 0.5 * fares.baseline_value)
    assert 0.5 <= report.loc["payment_type_classifier"].baseline_value <= 1

    empty = model_metrics.judge_models(keyed.where("TripID % 5 = 0"), str(tmp_path)).toPandas()
    assert (empty.train_rows == 0).all() and empty[["model_value", "baseline_value", "passed"]].isna().all(axis=None)
    history = spark.read.parquet(str(tmp_path)).toPandas()
    assert len(history) == 6 and history.run_at.nunique() == 2
    assert pd.Series(history.model.value_counts()).eq(2).all()
