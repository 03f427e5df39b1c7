"""Speed map, earliest arrivals and realtime messages against reference SQL, brute force and an independent reader."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens.plans import reach, realtime, speeds
from fleetlens.sources.tables import REPORT_SCHEMA, STOP_SCHEMA, vehicle_reports
from tests.oracle import assert_same, duck

START_MS = 1_772_694_000_000  # 2026-03-05 07:00 UTC


def _reports(spark, rows):
    """Made-up reports: active bus reports but for the given columns."""
    usual = dict(isinactive="false", finalstopid="9", vtype=3, lineid="1", laststopid=1, lat=50.0, lng=14.0,
                 fetched_at=dt.datetime(2026, 3, 5, 7))
    given = [usual | dict(objectid=i, snapshot_id=i) | row for i, row in enumerate(rows)]
    return spark.createDataFrame([[g.get(f.name) for f in REPORT_SCHEMA.fields] for g in given], REPORT_SCHEMA)


def test_speed_map_matches_sql(spark, table_sets):
    for tables_dir in table_sets:
        assert_same(speeds.run_travel_speed_map(spark, tables_dir), speeds.TRAVEL_SPEED_MAP_SQL, tables_dir)


def test_a_leg_is_shared_among_its_cells(spark):
    rows = [dict(id="a", lastupdate=START_MS, lat=50.005, lng=14.005), dict(id="a", lastupdate=START_MS + 60_000, lat=50.005, lng=14.025),
            dict(id="a", lastupdate=START_MS + 70_000, lat=0.0, lng=0.0),  # no fix
            dict(id="a", lastupdate=START_MS + 100_000, lat=50.005, lng=14.025)]
    got = {r["cell_lng"]: r for r in speeds.travel_speed_map(_reports(spark, rows)).collect()}
    assert {c: round(r["seconds"], 6) for c, r in got.items()} == {1400: 15.0, 1401: 30.0, 1402: 55.0}
    assert got[1401]["km"] == pytest.approx(2 * got[1400]["km"]) and {r["hour"] for r in got.values()} == {7}


def _brute_force(calls, start, start_ms):
    """Ride every trip from its first call that can be caught until nothing is reached earlier."""
    best, before = {start: start_ms}, None
    while best != before:
        before, riding = dict(best), None
        for vehicle, trip, _, station, arrived, departed in sorted(calls, key=lambda c: c[:3]):
            if riding == (vehicle, trip):
                best[station] = min(best.get(station, arrived), arrived)
            elif station in best and departed >= best[station]:
                riding = (vehicle, trip)
    return best


def test_earliest_arrivals_equal_brute_force(spark, table_sets):
    for tables_dir in table_sets:
        calls = duck(tables_dir).execute(reach.TRIP_CALLS_SQL).fetchall()
        got = {r["station_id"]: round(r["travel_s"] * 1000) + START_MS for r in reach.run_earliest_arrivals_from_stop(spark, tables_dir).collect()}
        assert got == _brute_force(calls, 1000, START_MS)


def test_changes_of_vehicle(spark):
    def call(vehicle, stop, seconds):
        return dict(id=vehicle, laststopid=stop, lastupdate=START_MS + seconds * 1000)

    rows = [call("a", 1, -60), call("a", 1, 0), call("a", 2, 100), call("a", 3, 900),  # still there at the start
            call("b", 4, 50), call("b", 5, 100), call("b", 3, 300),  # from the platform of stop 2, at the instant a arrives
            call("c", 1, -10), call("c", 6, 10)]  # has left
    places = spark.createDataFrame([(1, "A", None, None, None, None), (2, "B", None, None, None, None), (5, "B", None, None, None, 2)], STOP_SCHEMA)
    got = reach.earliest_arrivals_from_stop(_reports(spark, rows), places, start_stop=1).collect()
    assert {r["station_id"]: r["travel_s"] for r in got} == {1: 0.0, 2: 100.0, 3: 300.0}
    assert reach.earliest_arrivals_from_stop(_reports(spark, []), places, start_stop=5).collect()[0]["station_id"] == 2


def _feed_reader():
    """The parts of the GTFS-realtime schema that the export uses, for the protobuf library."""
    descriptor_pb2 = pytest.importorskip("google.protobuf.descriptor_pb2")
    from google.protobuf import descriptor_pool, message_factory
    kinds = {"string": 9, "uint64": 4, "float": 2, "int32": 5}
    schema = {
        "Trip": [("route_id", 5, "string")], "Vehicle": [("id", 1, "string")],
        "Position": [("latitude", 1, "float"), ("longitude", 2, "float"), ("bearing", 3, "float")],
        "VehiclePosition": [("trip", 1, "Trip"), ("position", 2, "Position"), ("timestamp", 5, "uint64"), ("vehicle", 8, "Vehicle")],
        "Header": [("gtfs_realtime_version", 1, "string"), ("incrementality", 2, "int32"), ("timestamp", 3, "uint64")],
        "Entity": [("id", 1, "string"), ("vehicle", 4, "VehiclePosition")],
        "Feed": [("header", 1, "Header"), ("entity", 2, "Entity")],
    }
    file = descriptor_pb2.FileDescriptorProto(name="feed.proto", package="feed", syntax="proto2")
    for name, fields in schema.items():
        message = file.message_type.add(name=name)
        for field, number, kind in fields:
            message.field.add(name=field, number=number, label=3 if field == "entity" else 1, type=kinds.get(kind, 11),
                              type_name=None if kind in kinds else f".feed.{kind}")
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("feed.Feed"))


def test_realtime_messages_can_be_read(spark):
    feed = _feed_reader()
    rows = [dict(id="7 ", lastupdate=START_MS + 1_999, bearing=360.0, lineid="Žižkov"), dict(id="7 ", lastupdate=START_MS, lat=51.0),
            dict(id="8", lastupdate=5, bearing=-1.0, lineid=None), dict(id=None, lastupdate=START_MS), dict(id="9", lat=0.0, lng=0.0)]
    rows = [row | dict(snapshot_id=1) for row in rows] + [dict(id="7", isinactive="true", snapshot_id=2)]
    got = {r["snapshot_id"]: r for r in realtime.export_realtime_feed(_reports(spark, rows)).collect()}
    first, second = (feed.FromString(bytes(got[i]["message"])) for i in (1, 2))
    assert (got[1]["vehicles"], got[2]["vehicles"], len(second.entity)) == (2, 0, 0)
    assert (second.header.gtfs_realtime_version, second.header.incrementality, second.header.timestamp) == ("2.0", 0, START_MS // 1000)
    seven, eight = sorted(first.entity, key=lambda e: e.id)
    assert (seven.id, seven.vehicle.vehicle.id, seven.vehicle.trip.route_id) == ("7 ", "7 ", "Žižkov")
    assert (seven.vehicle.timestamp, seven.vehicle.position.latitude, seven.vehicle.position.bearing) == (START_MS // 1000 + 1, 50.0, 360.0)
    assert not (eight.vehicle.HasField("timestamp") or eight.vehicle.HasField("trip") or eight.vehicle.position.HasField("bearing"))


def test_every_download_gives_a_message(spark, table_sets):
    for tables_dir in table_sets:
        want = duck(tables_dir).execute("""SELECT snapshot_id, count(DISTINCT id) FILTER (
            isinactive = 'false' AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0))
            FROM vehicle_reports GROUP BY snapshot_id""").fetchall()
        got = realtime.run_export_realtime_feed(spark, tables_dir).select("snapshot_id", "vehicles").collect()
        assert sorted(map(tuple, got)) == sorted(want)


def test_python_never_holds_a_download_at_once(spark, tables_small):
    plan = realtime.run_export_realtime_feed(spark, tables_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "ArrowEvalPython" in plan and "collect_list" not in plan
