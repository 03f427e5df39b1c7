"""Filters, bearing sectors, movement flags and time conversions.

Everything here returns a ``Column`` built from built-in functions, so it
stays inside whole-stage code generation and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vehicle type codes of the feed: 0 unknown, 1 tram, 2 trolleybus, 3 bus,
# 4 boat, 5 train.  Other codes occur in the data and count as unknown types.
KNOWN_TYPES = (0, 1, 2, 3, 4, 5)
TRAM = 1

# Compass sectors of the reported bearing, in degrees clockwise from north.
# Both ends are included, so 45, 135, 225 and 315 lie in two sectors, and
# north wraps around 0 as two ranges.  Bearings outside 0..360 are in none.
SECTORS = {
    "south": ((135, 225),),
    "north": ((315, 360), (0, 45)),
    "west": ((225, 315),),
    "east": ((45, 135),),
}
DIRECTIONS = tuple(SECTORS)

# A step between two consecutive reports moves the way its coordinate
# changes: (coordinate, sign of previous minus current).
STEPS = {
    "south": ("lat", 1),
    "north": ("lat", -1),
    "west": ("lng", 1),
    "east": ("lng", -1),
}


def is_active(flag: str = "isinactive") -> Column:
    """The feed's active flag, compared exactly: only 'false' is active."""
    return F.col(flag) == F.lit("false")


def is_known_type(vtype: str = "vtype") -> Column:
    return F.col(vtype).isin(*KNOWN_TYPES)


def active_known(df):
    """Rows every fleet report starts from: active, with a listed type."""
    return df.where(is_active() & is_known_type())


def heading(direction: str, bearing: str = "bearing") -> Column:
    """True when the bearing lies in the direction's sector (null if null)."""
    cond = None
    for lo, hi in SECTORS[direction]:
        part = F.col(bearing).between(lo, hi)
        cond = part if cond is None else cond | part
    return cond


def stepped(direction: str, prev: Column, cur: Column) -> Column:
    """True when the coordinate moved that way; False when either is null."""
    _, sign = STEPS[direction]
    moved = prev > cur if sign > 0 else prev < cur
    return F.coalesce(moved, F.lit(False))


def step_flags(prev_lat: Column, prev_lng: Column, lat: str = "lat", lng: str = "lng") -> dict[str, Column]:
    cur = {"lat": F.col(lat), "lng": F.col(lng)}
    prev = {"lat": prev_lat, "lng": prev_lng}
    return {d: stepped(d, prev[c], cur[c]) for d, (c, _) in STEPS.items()}


def seconds_timestamp(ms: str = "lastupdate") -> Column:
    """Epoch milliseconds cut down to whole seconds, as a UTC timestamp."""
    return F.timestamp_seconds(F.floor(F.col(ms) / F.lit(1000)))


def millis_timestamp(ms: str = "lastupdate") -> Column:
    """Epoch milliseconds as a UTC timestamp, milliseconds kept."""
    return F.timestamp_millis(F.col(ms))


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def utc_day(ms: str = "lastupdate") -> Column:
    return F.to_date(F.timestamp_millis(F.col(ms)))


def utc_hour(ms: str = "lastupdate") -> Column:
    return F.date_trunc("hour", F.timestamp_millis(F.col(ms)))


def newest_first(time: str = "lastupdate", tie: str = "objectid",
                 download: str | None = None) -> list[Column]:
    """Order that puts a vehicle's newest report first.

    Greatest report time first, unknown times last, then the greatest feature
    id.  Copies of one report share both; the download number, when given,
    settles them in favour of the latest download.
    """
    order = [F.col(time).desc_nulls_last(), F.col(tie).desc()]
    if download:
        order.append(F.col(download).desc_nulls_last())
    return order


def newest_order(df, time: str = "lastupdate", tie: str = "objectid") -> list[Column]:
    """:func:`newest_first` with the download tiebreak if ``df`` has one."""
    return newest_first(time, tie, "snapshot_id" if "snapshot_id" in df.columns else None)


def oldest_first(time: str = "lastupdate", tie: str = "objectid") -> list[Column]:
    """The exact reverse of :func:`newest_first`."""
    return [F.col(time).asc_nulls_first(), F.col(tie).asc()]
