"""One refresh writes six reports of the same trips, all of them or none."""

from __future__ import annotations

import pytest

from fareflow.plans import dashboard, reports, star
from fareflow.plans.lookups import code_labels
from frames import assert_same_rows


def rows_of(frame):
    return [tuple(row) for row in frame.collect()]


def test_reports_equal_their_queries_and_survive_a_stopped_run(spark, odd, tmp_path, monkeypatch):
    base = str(tmp_path / "dashboard")
    counts = dashboard.dashboard_refresh_run(spark, odd, base)
    assert counts.columns == ["report", "rows", "trips"]
    found = {row.report: (row.rows, row.trips) for row in counts.collect()}
    ledger = dashboard.Ledger(spark, base)
    trips = ledger.read_last("keyed_trips").count()
    for name in dashboard.REPORTS:
        written = ledger.read_last(name)
        expected = getattr(reports, name)(spark, odd)
        assert written.columns == expected.columns
        assert_same_rows(rows_of(written), rows_of(expected))
        assert found[name][0] == written.count()
        assert found[name][1] == trips if name != "busiest_zones_by_hour" else found[name][1] <= trips

    cleanings = []
    clean = star.clean_trips
    monkeypatch.setattr(star, "clean_trips", lambda raw: cleanings.append(raw) or clean(raw))
    with monkeypatch.context() as stopped:
        stopped.setitem(dashboard.REPORTS, "busiest_zones_by_hour", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            dashboard.dashboard_refresh_run(spark, odd, base)
    assert ledger.last() == 1 and ledger.read_last("busiest_zones_by_hour").count() == found["busiest_zones_by_hour"][0]
    assert_same_rows(rows_of(dashboard.dashboard_refresh_run(spark, odd, base)), [(k, *v) for k, v in found.items()])
    assert ledger.last() == 2 and len(cleanings) == 2


def test_reports_without_trips(spark, odd, tmp_path):
    none = star.raw_trips(spark, odd).limit(0)
    ledger = dashboard.refresh_reports(none, star.raw_zones(spark, odd), code_labels(spark, odd), str(tmp_path / "d"))
    assert all(ledger.read_last(name).count() == 0 for name in dashboard.REPORTS)
