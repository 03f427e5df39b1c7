"""Downloads as GTFS-realtime messages, so that passenger apps can replay them."""

from __future__ import annotations

import struct

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from fleetlens.functions.columns import is_active
from fleetlens.plans.runner import reads
from fleetlens.plans.service import END_MS, FIRST_MS


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, content: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(content)) + content


def _float(field: int, value: float) -> bytes:
    return _varint(field << 3 | 5) + struct.pack("<f", value)


def vehicle_entity(vehicle: str, lat: float, lng: float, bearing: float | None, line: str | None, seconds: int | None) -> bytes:
    """A feed message's entity with one vehicle position."""
    name = vehicle.encode()
    position = _float(1, lat) + _float(2, lng) + (b"" if pd.isna(bearing) else _float(3, bearing))
    trip = b"" if line is None else _block(1, _block(5, line.encode()))
    time = b"" if pd.isna(seconds) else _number(5, int(seconds))
    return _block(2, _block(1, name) + _block(4, trip + _block(2, position) + time + _block(8, _block(1, name))))


def feed_header(seconds: int) -> bytes:
    """The start of a feed message, which its entities follow: version 2.0, full dataset."""
    return _block(1, _block(1, b"2.0") + _number(2, 0) + _number(3, seconds))


@F.pandas_udf(BinaryType())
def _entities(vehicle: pd.Series, lat: pd.Series, lng: pd.Series, bearing: pd.Series, line: pd.Series, seconds: pd.Series) -> pd.Series:
    rows = zip(vehicle, lat, lng, bearing, line, seconds)
    return pd.Series([None if pd.isna(row[1]) else vehicle_entity(*row) for row in rows], dtype=object)


@F.pandas_udf(BinaryType())
def _headers(seconds: pd.Series) -> pd.Series:
    return pd.Series([feed_header(int(s)) for s in seconds], dtype=object)


def export_realtime_feed(reports: DataFrame) -> DataFrame:
    """One feed message per download, with the newest usable position of each active vehicle.

    A download without any gives a message without entities.  A message holds
    as many entities as the fleet has vehicles; Spark joins them, so that Python
    only ever holds single entities and headers.
    """
    lat, lng, bearing, time = (F.col(c) for c in ("lat", "lng", "bearing", "lastupdate"))
    usable = is_active() & F.col("id").isNotNull() & lat.between(-90, 90) & lng.between(-180, 180) & ~((lat == 0) & (lng == 0))
    report = F.struct("lastupdate", "objectid", "lat", "lng", F.when(bearing.between(0, 360), bearing).alias("bearing"), "lineid",
                      F.when((time >= FIRST_MS) & (time < END_MS), F.floor(time / 1000)).alias("seconds"))
    newest = reports.groupBy("snapshot_id", "id").agg(F.max(F.when(usable, report)).alias("newest"), F.max("fetched_at").alias("fetched_at"))
    entity = _entities("id", *[f"newest.{c}" for c in ("lat", "lng", "bearing", "lineid", "seconds")])
    feeds = newest.select("snapshot_id", "fetched_at", entity.alias("entity")).groupBy("snapshot_id").agg(
        F.unix_seconds(F.max("fetched_at")).alias("seconds"), F.count("entity").alias("vehicles"), F.listagg("entity").alias("entities"))
    message = F.concat(_headers("seconds"), F.coalesce("entities", F.lit(b"")))
    return feeds.select("snapshot_id", "vehicles", message.alias("message"))


run_export_realtime_feed = reads("reports")(export_realtime_feed)
