"""The fleet reports on a small hand-built set of reports with known answers.

The 17 reports below are made up for the test.  Each exercises an edge:
boundary bearings, millisecond truncation, ties in time and delay, a null
time, a null flag, a null or out-of-range type, a type change, an inactive
newest report.  Times are 1700000000000 + dt ms (2023-11-14 22:13:20 UTC).
"""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.plans import reports as R
from fleetlens.sources.tables import REPORT_SCHEMA

T0 = 1_700_000_000_000

# objectid, id, vtype, dt, lat, lng, bearing, delay, laststopid, isinactive
ROWS = [
    (1, "A", 1, 0, 49.20, 16.60, 180.0, 9, 10, "false"),
    (2, "A", 1, 10999, 49.19, 16.61, 135.0, 8, 11, "false"),
    (3, "A", 1, 20000, 49.21, 16.61, 0.0, 1, 12, "false"),
    (4, "A", 1, 30000, 49.00, 16.00, 270.0, 99, 13, "true"),
    (5, "B", 2, 0, 49.30, 16.70, 225.0, 7, 12, "false"),
    (6, "C", 0, 0, 49.10, 16.50, 315.0, -2, 20, "false"),
    (7, "C", 0, 10000, None, 16.49, 360.0, None, 21, "false"),
    (8, "C", 0, 20000, 49.05, 16.49, 45.0, 0, None, "false"),
    (9, "D", 6, 0, 49.00, 16.00, 180.0, 50, 12, "false"),
    (10, "E", 5, 0, 49.40, 16.80, -1.0, None, 30, "false"),
    (11, "F", 4, 0, 49.50, 16.90, 90.0, 3, 30, "false"),
    (12, "F", 4, 0, 49.49, 16.90, None, 3, 31, "false"),
    (13, "G", 1, 0, 49.60, 16.40, 361.0, 3, 40, "false"),
    (14, "G", 3, 10000, 49.60, 16.40, 200.0, 2, 41, "false"),
    (15, "H", 1, 0, 49.00, 16.00, 180.0, 60, 50, None),
    (16, "I", None, 0, 49.00, 16.00, 180.0, 70, 50, "false"),
    (17, "J", 1, None, 49.70, 16.30, 170.0, -1, 60, "false"),
]


def _reports(spark, rows=ROWS):
    out = []
    for oid, vid, vtype, delta, lat, lng, bearing, delay, stop, flag in rows:
        out.append((vid, vtype, None, lat, lng, bearing, None, None, None, None, None, delay, stop, None,
                    flag, None if delta is None else T0 + delta, oid, None, 1,
                    dt.datetime(2023, 11, 14, 22, 20, tzinfo=dt.timezone.utc)))
    return spark.createDataFrame(out, REPORT_SCHEMA)


def _ts(seconds_after: int):
    return dt.datetime(2023, 11, 14, 22, 13, 20) + dt.timedelta(seconds=seconds_after)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _same(df, expected):
    assert _rows(df) == sorted((tuple(r) for r in expected), key=repr)


@pytest.fixture(scope="module")
def reports(spark):
    return _reports(spark)


def test_southbound_by_bearing(reports):
    _same(R.southbound_by_bearing(reports),
          [("A", _ts(10), 1, 135.0), ("B", _ts(0), 2, 225.0), ("G", _ts(10), 3, 200.0), ("J", None, 1, 170.0)])


def test_southbound_by_movement(reports):
    _same(R.southbound_by_movement(reports),
          [("A", _ts(10), 1, 49.19, 135.0), ("F", _ts(0), 4, 49.49, None)])


def test_direction_counts(reports):
    assert tuple(R.direction_counts_by_bearing(reports).first()) == (4, 2, 2, 3)
    assert tuple(R.direction_counts_by_movement(reports).first()) == (2, 1, 1, 1)
    assert tuple(R.direction_counts_latest_bearing(reports).first()) == (3, 2, 1, 1)
    assert tuple(R.direction_counts_last_step(reports).first()) == (1, 1, 0, 0)
    assert tuple(R.southbound_count_latest(reports).first()) == (3,)


def test_tram_last_stop(reports):
    _same(R.tram_last_stop(reports), [("A", _ts(20), 12), ("G", _ts(0), 40), ("J", None, 60)])


def test_delays(reports):
    assert [tuple(r) for r in R.top_delayed_vehicles(reports).collect()] == [
        ("A", 9, 1), ("B", 7, 2), ("F", 3, 4), ("G", 3, 1), ("C", 0, 0)]
    assert [tuple(r) for r in R.top_delay_reports(reports).collect()] == [
        ("A", 9, 1), ("A", 8, 1), ("B", 7, 2), ("F", 3, 4), ("F", 3, 4)]
    _same(R.avg_delay_by_type(reports), [(0, -1.0), (1, 4.0), (2, 7.0), (3, 2.0), (4, 3.0), (5, None)])


def test_stop_lists(reports):
    _same(R.vehicles_by_last_stop(reports),
          [(12, ["A", "A", "A", "B"]), (30, ["E"]), (31, ["F", "F"]), (41, ["G", "G"]), (60, ["J"]),
           (None, ["C", "C", "C"])])
    _same(R.distinct_vehicles_by_last_stop(reports),
          [(12, ["A", "B"]), (30, ["E"]), (31, ["F"]), (41, ["G"]), (60, ["J"]), (None, ["C"])])


def test_southbound_by_last_step(reports):
    _same(R.southbound_by_last_step(reports), [("F", _ts(0), 4, 49.49, None)])


def test_empty_input(spark):
    empty = spark.createDataFrame([], REPORT_SCHEMA)
    for fn in (R.direction_counts_by_bearing, R.direction_counts_by_movement,
               R.direction_counts_latest_bearing, R.direction_counts_last_step):
        assert tuple(fn(empty).first()) == (0, 0, 0, 0)
    assert tuple(R.southbound_count_latest(empty).first()) == (0,)
    for fn in (R.southbound_by_bearing, R.southbound_by_movement, R.tram_last_stop, R.top_delayed_vehicles,
               R.vehicles_by_last_stop, R.avg_delay_by_type, R.southbound_by_last_step, R.top_delay_reports,
               R.distinct_vehicles_by_last_stop):
        assert fn(empty).count() == 0


def test_null_id_is_one_vehicle(spark):
    rows = [r if r[1] != "B" else (r[0], None, *r[2:]) for r in ROWS]
    reports = _reports(spark, rows)
    assert tuple(R.direction_counts_by_bearing(reports).first()) == (4, 2, 2, 3)
    stop12 = [r["vehicle_at_stop"] for r in R.vehicles_by_last_stop(reports).collect() if r["last_stop"] == 12]
    assert stop12 == [["A", "A", "A"]]
