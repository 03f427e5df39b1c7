"""Timetable and map exports, and transfers between lines, against reference SQL and known answers."""

from __future__ import annotations

import json

import pytest

from fleetlens.plans import connections
from fleetlens.sources.tables import REPORT_SCHEMA, STOP_SCHEMA, vehicle_reports


def _reports(spark, rows):
    """Made-up active reports from (id, line, stop, milliseconds after 2026-03-02 23:59 UTC, lng)."""
    start = 1_772_495_940_000
    given = [dict(id=v, lineid=line, laststopid=stop, lastupdate=start + ms, lng=lng, lat=50.0, objectid=i, snapshot_id=i,
                  isinactive="false", finalstopid="9", vtype=1) for i, (v, line, stop, ms, lng) in enumerate(rows)]
    return spark.createDataFrame([[g.get(f.name) for f in REPORT_SCHEMA.fields] for g in given], REPORT_SCHEMA)


def _stops(spark):
    rows = [(1, ' Main, "east"', None, 50.0, 14.0, None), (2, "Main", None, 50.0, 14.1, 1), (3, "Nowhere", None, None, None, None)]
    return spark.createDataFrame(rows, STOP_SCHEMA)


def test_transfers_count_the_next_other_vehicle_of_each_line(spark):
    reports = _reports(spark, [
        ("a", "1", 1, 0, 1.0), ("b", "2", 2, 0, 1.0),  # the same instant, another platform
        ("c", "3", 1, 900_000, 1.0), ("d", "3", 1, 900_001, 1.0),
        ("e", "4", 1, 5_000_000, 1.0), ("e", "5", 2, 5_001_000, 1.0), ("f", "5", 1, 5_004_000, 1.0),  # e cannot change into itself
    ])
    for stretch in (1000, 900_000, 10 ** 9):
        got = connections.transfer_waits_at_stations(reports, _stops(spark), stretch_ms=stretch).collect()
        assert {(r.from_line, r.to_line): (r.station_id, r.arrivals, r.connected, r.mean_wait_s) for r in got} == {
            ("1", "2"): (1, 1, 1, 0.0), ("2", "1"): (1, 1, 1, 0.0), ("1", "3"): (1, 1, 1, 900.0), ("2", "3"): (1, 1, 1, 900.0),
            ("4", "5"): (1, 1, 1, 4.0)}


def test_only_stretches_with_several_lines_are_searched(spark):
    placed = spark.createDataFrame([(1, 0, "1", 5), (1, 0, "2", 6), (1, 0, "1", 5), (1, 1, "1", 7), (2, 0, "2", 8), (2, 0, "2", 9)],
                                   "station_id long, stretch long, lineid string, lastupdate long")
    assert sorted(map(tuple, connections.where_lines_meet(placed).collect())) == [(1, 0, "1", 5), (1, 0, "1", 5), (1, 0, "2", 6)]


def test_waits_and_totals_share_one_pass_over_the_archive(spark):
    reports = _reports(spark, [("a", "1", 1, 0, 1.0), ("b", "2", 1, 0, 1.0), ("c", None, 1, 0, 1.0)])
    waits = connections.transfer_waits_at_stations(reports, _stops(spark))
    assert "WindowGroupLimit" not in waits._jdf.queryExecution().executedPlan().toString()  # the archive's copies were dropped before
    assert sorted(map(tuple, waits.collect())) == [(1, "1", "2", 1, 1, 0.0), (1, "2", "1", 1, 1, 0.0)]
    assert connections.transfer_waits_at_stations(reports.limit(0), _stops(spark)).collect() == []
