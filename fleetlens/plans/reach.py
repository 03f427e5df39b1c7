"""How far passengers get: earliest arrivals over the trips that vehicles really made."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.barrier import store
from fleetlens.operators.sequence import DEFAULT_BUCKET_MS, run_summaries, time_bucket
from fleetlens.plans import service
from fleetlens.plans.runner import reads

START_STOP = 1000
START_TIME = dt.datetime(2026, 3, 5, 7, tzinfo=dt.timezone.utc)


def trip_calls(reports: DataFrame, stops: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Calls of all trips: id, trip_no, call_no, station_id, and arrived and departed in epoch milliseconds."""
    rows = service.trip_reports(reports, bucket_ms=bucket_ms)
    calls = run_summaries(rows, ["id", "trip_no"], ["lastupdate", "objectid"], time_bucket("lastupdate", bucket_ms), [
        ("arrived", F.min("lastupdate"), "min"), ("departed", F.max("lastupdate"), "max"), ("stop_id", F.min("laststopid"), "min")],
        same=["laststopid"], name="call_no")
    return calls.join(stops.select("stop_id", "parent_stop_id"), "stop_id", "left").select(
        "id", "trip_no", "call_no", F.coalesce("parent_stop_id", "stop_id").alias("station_id"), "arrived", "departed")


def earliest_arrivals_from_stop(reports: DataFrame, stops: DataFrame, start_stop: int = START_STOP, start_time: dt.datetime = START_TIME,
                                bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """The earliest arrival at every station for a passenger who is at a stop at a time (with a time zone).

    Each round boards, at the stations reached earlier than known before, every
    trip at its first call that can still be caught, and notes the trip's later
    arrivals.  It ends when no station is reached earlier, after one round more
    than changes of vehicle help.  Only a row per station goes from round to round.
    """
    start_ms = round(start_time.timestamp() * 1000)
    calls = store(trip_calls(reports, stops, bucket_ms).where(F.col("departed") >= start_ms), "trip-calls")
    station = stops.where(F.col("stop_id") == start_stop).agg(F.coalesce(F.max("parent_stop_id"), F.lit(start_stop).cast("long")).alias("station_id"))
    reached = store(station.select("station_id", F.lit(start_ms).cast("long").alias("at"), F.lit(True).alias("earlier")), "reached-stations")
    while not reached.where("earlier").isEmpty():
        boarded = (calls.join(reached.where("earlier").select("station_id", "at"), "station_id").where("departed >= at")
                        .groupBy("id", "trip_no").agg(F.min("call_no").alias("boarded")))
        arrivals = (calls.join(boarded, ["id", "trip_no"]).where("call_no > boarded")
                         .groupBy("station_id").agg(F.min("arrived").alias("at")))
        known = reached.select("station_id", "at", F.col("at").alias("before"))
        both = known.unionByName(arrivals.withColumn("before", F.lit(None).cast("long")))
        best = both.groupBy("station_id").agg(F.min("at").alias("at"), F.max("before").alias("before"))
        reached = store(best.select("station_id", "at", (F.col("before").isNull() | (F.col("at") < F.col("before"))).alias("earlier")),
                        "reached-stations")
    return reached.select("station_id", F.timestamp_millis("at").alias("arrival"), ((F.col("at") - start_ms) / 1000).alias("travel_s"))


run_earliest_arrivals_from_stop = reads("reports", "stops")(earliest_arrivals_from_stop)


# Reference SQL (DuckDB) for the calls; arrivals need repeated passes over them

TRIP_CALLS_SQL = f"""WITH {service.TRIPS},
changes AS (
  SELECT *, CAST(laststopid IS DISTINCT FROM lag(laststopid) OVER w AS INT) AS changed
  FROM numbered WINDOW w AS (PARTITION BY id, trip_no ORDER BY lastupdate, objectid)),
calls AS (
  SELECT *, CAST(sum(changed) OVER (PARTITION BY id, trip_no ORDER BY lastupdate, objectid) AS BIGINT) AS call_no FROM changes)
SELECT id, trip_no, call_no, coalesce(any_value(parent_stop_id), any_value(laststopid)) AS station_id,
       min(lastupdate) AS arrived, max(lastupdate) AS departed
FROM calls LEFT JOIN stops ON stop_id = laststopid GROUP BY id, trip_no, call_no"""
