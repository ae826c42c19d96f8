"""Physical plans have the intended shape: broadcast lookups, no Python, no global trip windows."""

from __future__ import annotations

import re

import pytest

from fareflow.plans import reports, staging, star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_lookups_are_broadcast(spark, tiny):
    keyed = star.keyed_trips_of(spark, tiny)
    plan = _plan(star.trips_table(keyed, star.clean_zones_of(spark, tiny)))
    # Two zone lookups and the per-partition key offsets; the trips are never shuffled for a join.
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


@pytest.mark.parametrize("job", [
    reports.revenue_by_zone_month, reports.revenue_cube, reports.zone_pickup_gaps, reports.fare_percentiles_by_rate,
    reports.busiest_zones_by_hour, reports.most_likely_dropoff_zone, reports.hourly_trip_series,
    reports.trip_anomaly_summary, staging.long_trips_sample,
])
def test_no_python_and_no_global_window_over_trips(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert not re.search(r"PythonUDF|ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas", plan)
    # A window without partitioning keys sits on a single-partition exchange: one task.
    # That is only allowed over aggregated rows (groups such as dates or range partitions).
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window [" in line:
            j, below = next(((k, x) for k, x in enumerate(lines[i + 1:], i + 1) if "Exchange" in x), (0, ""))
            if "SinglePartition" in below:
                assert "HashAggregate" in lines[j + 1], line


def test_daily_running_total_is_the_only_global_window(spark, tiny):
    plan = _plan(reports.cumulative_revenue_by_day(spark, tiny))
    lines = plan.splitlines()
    window = next(i for i, x in enumerate(lines) if "Window [" in x)
    # Its input is one row per pickup date, produced by an aggregation below the exchange.
    assert "HashAggregate" in "\n".join(lines[window:])
