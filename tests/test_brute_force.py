"""Queries without reference SQL, checked against plain-Python or DuckDB brute force on the odd tables."""

from __future__ import annotations

import json
import math

import duckdb

from fareflow.plans import profiling, reports, zones

COLS = ["LocationID", "Borough", "Zone", "service_zone", "latitude", "longitude"]


def _revisions(tables_dir):
    files = duckdb.connect().execute(
        f"SELECT file_name, received_at, body FROM '{tables_dir}/zone_json_files.parquet' ORDER BY received_at"
    ).fetchall()
    out = []
    for name, ts, body in files:
        doc = json.loads(body)
        labels = set().union(*[set(doc.get(c, {})) for c in COLS])
        rows = {}
        for label in sorted(labels, key=int):
            row = {c: doc.get(c, {}).get(label) for c in COLS}
            if row["LocationID"] is not None:
                rows[int(row["LocationID"])] = row
        out.append((name, ts, rows))
    return out


def _text(c, v):
    if v is None:
        return None
    return repr(float(v)) if c in ("latitude", "longitude") else str(v)


def test_zone_revision_jobs_match_brute_force(spark, odd):
    revs = _revisions(odd)
    diff = set()
    for (pn, _, prev), (fn, _, cur) in zip(revs, revs[1:]):
        for i in set(prev) | set(cur):
            if i not in prev:
                diff.add((fn, pn, i, "LocationID", None, str(i)))
            elif i not in cur:
                diff.add((fn, pn, i, "LocationID", str(i), None))
            else:
                diff |= {(fn, pn, i, c, _text(c, prev[i][c]), _text(c, cur[i][c]))
                         for c in COLS[1:] if prev[i][c] != cur[i][c]}
    assert {tuple(r) for r in zones.zone_revision_diff(spark, odd).collect()} == diff

    history = set()
    for i in set().union(*[set(r) for _, _, r in revs]):
        open_version = None
        for _, ts, rows in revs:
            values = tuple(rows[i][c] for c in COLS[1:]) if i in rows else None
            if open_version and open_version[0] != values:
                history.add((i, *open_version[0], open_version[1], ts, False))
                open_version = None
            if values is not None and open_version is None:
                open_version = (values, ts)
        if open_version:
            history.add((i, *open_version[0], open_version[1], None, True))
    assert {tuple(r) for r in zones.zone_history_merge(spark, odd).collect()} == history

    latest = {}
    for fn, _, rows in revs:
        for i, r in rows.items():
            latest[i] = (i, *[r[c] for c in COLS[1:]], fn)
    assert {tuple(r) for r in zones.zone_upsert_latest(spark, odd).collect()} == set(latest.values())
    # Applying the same files again changes nothing.
    assert {tuple(r) for r in zones.zone_upsert_latest(spark, odd).collect()} == set(latest.values())


def test_data_dictionary_matches_duckdb(spark, odd):
    con = duckdb.connect()
    got = {(r.table_name, r.column_name): r for r in profiling.trip_data_dictionary(spark, odd).collect()}
    for table in ("trip_records", "zone_lookup"):
        desc = con.execute(f"DESCRIBE SELECT * FROM '{odd}/{table}.parquet'").fetchall()
        for name, kind, *_ in desc:
            is_float = kind == "DOUBLE"
            present = f"CASE WHEN NOT isnan({name}) THEN {name} END" if is_float else name
            distinct, missing = con.execute(
                f"SELECT count(DISTINCT {present}), count(*) FILTER (WHERE {present} IS NULL) "
                f"FROM '{odd}/{table}.parquet'").fetchone()
            row = got[(table, name)]
            assert row.missing == missing
            assert row.distinct_values == distinct + (1 if missing else 0)
            if is_float and row.min_value is not None:
                lo = con.execute(f"SELECT min({present}) FROM '{odd}/{table}.parquet'").fetchone()[0]
                assert math.isclose(float(row.min_value), lo)


def test_approximate_dictionary_is_within_five_percent(spark, odd):
    exact = {r.column_name: r for r in profiling.trip_data_dictionary(spark, odd).collect()
             if r.table_name == "trip_records"}
    for r in profiling.approx_data_dictionary(spark, odd).collect():
        e = exact[r.column_name]
        true = e.distinct_values - (1 if e.missing else 0)
        assert r.missing == e.missing
        assert abs(r.approx_distinct - true) <= 0.05 * max(true, 1)


def test_dataset_profile_matches_duckdb(spark, odd):
    got = {r.dataset: r for r in profiling.dataset_profile(spark, odd).collect()}
    con = duckdb.connect()
    rows, distinct = con.execute(
        f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM '{odd}/trip_records.parquet')) "
        f"FROM '{odd}/trip_records.parquet'").fetchone()
    assert got["raw_trips"].rows == rows and got["raw_trips"].any_repeated == (rows > distinct)
    assert got["raw_trips"].any_null and not got["clean_trips"].any_null
    clean_zones = con.execute(
        f"SELECT count(*) FROM '{odd}/zone_lookup.parquet' WHERE LocationID IS NOT NULL AND Borough IS NOT NULL "
        "AND Zone IS NOT NULL AND service_zone IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude) "
        "AND longitude IS NOT NULL AND NOT isnan(longitude)").fetchone()[0]
    assert got["clean_zones"].rows == clean_zones and got["clean_zones"].columns == 6


def test_refresh_run_stage_counts_match_reference_sql(spark, odd):
    from fareflow.plans import reference_sql, staging

    con = duckdb.connect()
    for t in ("trip_records", "zone_lookup"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd}/{t}.parquet'")

    def count(sql):
        return con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]

    expected = {
        "raw_trips": count("SELECT * FROM trip_records"),
        "deduplicated_trips": count("SELECT DISTINCT * FROM trip_records"),
        "clean_trips": count(reference_sql.CLEAN_STAGE_TRIPS),
        "raw_zones": count("SELECT * FROM zone_lookup"),
        "clean_zones": count(reference_sql.CLEAN_STAGE_ZONES),
        "payments": count(reference_sql.PAYMENTS_TABLE),
        "admin": count(reference_sql.ADMIN_TABLE),
        "trips": count(reference_sql.TRIPS_TABLE),
        "long_trips": count(reference_sql.LONG_TRIPS_ALL),
    }
    got = {r.stage: r.rows for r in staging.star_refresh_run(spark, odd).collect()}
    assert got == expected
    # A second run publishes new versions and reports the same counts.
    assert {r.stage: r.rows for r in staging.star_refresh_run(spark, odd).collect()} == expected


def test_sample_has_every_stratum_and_is_reproducible(spark, odd):
    every = [tuple(row) for row in reports.stratified_trip_sample(spark, odd, fraction=1.0).collect()]
    sample = [tuple(row) for row in reports.stratified_trip_sample(spark, odd).collect()]
    again = [tuple(row) for row in reports.stratified_trip_sample(spark, odd).collect()]
    strata = {row[:2] for row in every}
    assert {row[:2] for row in sample} == strata
    assert set(sample) <= set(every) and len(set(sample)) == len(sample)
    assert len(sample) <= len(strata) + 0.03 * len(every)
    assert set(again) == set(sample)
