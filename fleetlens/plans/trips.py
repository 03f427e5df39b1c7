"""Per-vehicle sequences: visits, sessions, stints, legs and transitions.

Everything here orders a vehicle's reports in time and looks at neighbours
or runs of equal values.  The ordering work goes through
:mod:`fleetlens.operators.sequence`, which splits each vehicle's sequence
into time buckets, so a vehicle sending a third of all reports is spread
over many tasks.  Runs (visits, sessions, stints, periods) are numbered
and summarised there (rows shuffled once); neighbouring runs are paired by
an equi-join on (vehicle, number), never by a window over a whole vehicle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import is_active, millis_timestamp, utc_day
from fleetlens.functions.geo import EARTH_RADIUS_M, haversine
from fleetlens.operators.barrier import store
from fleetlens.operators.sequence import (
    DEFAULT_BUCKET_MS, RUN_PREV, deal, run_summaries, time_bucket, with_previous,
)
from fleetlens.operators.versioned import VersionedTable
from fleetlens.plans import sql as Q
from fleetlens.plans.reports import distinct_reports, latest_copies
from fleetlens.plans.runner import reads
from fleetlens.session import fresh_dir
from fleetlens.sources import tables

MAX_TRANSITION_S = 1800.0


def _order(df: DataFrame) -> list[str]:
    """Time order of a vehicle's rows; copies settle by download number."""
    return ["lastupdate", "objectid"] + (["snapshot_id"] if "snapshot_id" in df.columns else [])


# --------------------------------------------------------------------------
# Visits and transitions


def visits(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Maximal runs of a vehicle's consecutive active reports at one stop.

    Besides the visit columns this keeps the times in epoch milliseconds and
    the delays of the first and last report, which transitions use.
    """
    rows = reports.where(is_active() & F.col("id").isNotNull() & F.col("lastupdate").isNotNull()
                         & F.col("laststopid").isNotNull())
    order = _order(rows)
    first = F.min(F.struct(*order, "lineid", "delay"))
    last = F.max(F.struct(*order, "delay"))
    runs = run_summaries(rows, ["id"], order, time_bucket("lastupdate", bucket_ms), [
        ("stop_id", F.min("laststopid"), "min"),
        ("_first", first, "min"),
        ("_last", last, "max"),
        ("first_ms", F.min("lastupdate"), "min"),
        ("last_ms", F.max("lastupdate"), "max"),
        ("reports", F.count(F.lit(1)), "sum"),
    ], same=["laststopid"], name="visit_no", most_rows=reports.count())
    return runs.select("id", "visit_no", "stop_id", F.col("_first.lineid").alias("lineid"), "first_ms",
                       "last_ms", "reports", F.col("_first.delay").alias("first_delay"),
                       F.col("_last.delay").alias("last_delay"))


def stop_visits(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Each vehicle's visits to stops, with arrival and departure times."""
    return visits(reports, bucket_ms).select(
        "id", "visit_no", "stop_id", "lineid",
        F.timestamp_millis("first_ms").alias("first_seen"),
        F.timestamp_millis("last_ms").alias("last_seen"), "reports")


def stored_visits(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """:func:`visits` as a stored table, for steps that read them several times."""
    return store(visits(reports, bucket_ms), "visits")


def transitions(visit_rows: DataFrame, max_gap_s: float = MAX_TRANSITION_S) -> DataFrame:
    """Consecutive visits of a vehicle, paired by an equi-join on the number.

    gap_s is the time from leaving one stop to reaching the next; longer
    gaps (vehicle out of service) are dropped.  ``visit_rows`` are counted, to
    set the number of tasks, and read twice: give :func:`stored_visits`.
    """
    count = visit_rows.count()
    a = visit_rows.select("id", "visit_no", F.col("stop_id").alias("from_stop"), F.col("lineid").alias("from_line"),
                          F.col("last_ms").alias("_left_ms"), F.col("last_delay").alias("_left_delay"))
    b = visit_rows.select("id", (F.col("visit_no") - 1).alias("visit_no"),
                          F.col("stop_id").alias("to_stop"), F.col("lineid").alias("to_line"),
                          F.col("first_ms").alias("_arrive_ms"),
                          F.col("first_delay").alias("_arrive_delay"))
    pairs = deal(a, count, "id", "visit_no").join(deal(b, count, "id", "visit_no"), ["id", "visit_no"])
    gap = (F.col("_arrive_ms") - F.col("_left_ms")) / 1000.0
    return (pairs.withColumn("gap_s", gap).where(F.col("gap_s") <= max_gap_s)
                 .withColumn("delay_change", F.col("_arrive_delay") - F.col("_left_delay")))


def stop_to_stop_travel_times(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Observed travel times per ordered stop pair."""
    moves = transitions(stored_visits(reports, bucket_ms))
    return moves.groupBy("from_stop", "to_stop").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.avg("gap_s").alias("mean_s"), F.min("gap_s").alias("min_s"), F.max("gap_s").alias("max_s"))


def delay_change_per_segment(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Mean and largest change of delay between consecutive stops."""
    moves = transitions(stored_visits(reports, bucket_ms)).where(F.col("delay_change").isNotNull())
    return moves.groupBy("from_stop", "to_stop").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.avg("delay_change").alias("mean_change"),
        F.max("delay_change").alias("max_change"))


def stop_dwell_times(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """How long vehicles stay at each stop, per stop and hour of arrival.

    A visit's dwell is the time from its first to its last report at the
    stop; slow boarding points and terminal layovers show up as long
    dwells.
    """
    v = visits(reports, bucket_ms).select("stop_id", F.date_trunc("hour", F.timestamp_millis("first_ms")).alias("hour"), "id",
                                          ((F.col("last_ms") - F.col("first_ms")) / 1000.0).alias("_dwell"))
    return deal(v, reports.count(), "stop_id", "hour").groupBy("stop_id", "hour").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("id").alias("vehicles"),
        F.avg("_dwell").alias("mean_dwell_s"),
        F.max("_dwell").alias("max_dwell_s"))


# Punctuality band of an arrival's reported delay: from this early to this
# late (feed delay units) counts as on time.
ON_TIME_EARLIEST = -1
ON_TIME_LATEST = 3


def line_punctuality_by_stop(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per stop and line: arrivals with a delay, and how many were on time.

    An arrival is a visit with a line (as in headways); its delay is the one
    reported on arriving (first report of the visit).
    """
    v = visits(reports, bucket_ms).where(F.col("lineid").isNotNull() & F.col("first_delay").isNotNull())
    d = F.col("first_delay")
    return (v.groupBy("stop_id", "lineid").agg(
                F.count(F.lit(1)).alias("arrivals"),
                F.count_if(d.between(ON_TIME_EARLIEST, ON_TIME_LATEST)).alias("on_time"),
                F.count_if(d < ON_TIME_EARLIEST).alias("early"),
                F.count_if(d > ON_TIME_LATEST).alias("late"))
             .withColumn("on_time_share", F.col("on_time") / F.col("arrivals")))


def _arrivals(reports: DataFrame, bucket_ms: int) -> DataFrame:
    return (visits(reports, bucket_ms).where(F.col("lineid").isNotNull())
            .select("stop_id", "lineid", "id", "first_ms"))


def headways_at_stop(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per stop and line: arrivals and the intervals between successive ones.

    A headway only joins arrivals of the same UTC day, so the day is part of
    the sequence key; a busy stop is further split into time buckets.
    """
    arr = _arrivals(reports, bucket_ms).withColumn("_day", utc_day("first_ms"))
    seq = with_previous(arr, ["stop_id", "lineid", "_day"], ["first_ms", "id"], ["first_ms"],
                        time_bucket("first_ms", bucket_ms), "_prev", most_rows=reports.count())
    gap = (F.col("first_ms") - F.col("_prev.first_ms")) / 1000.0
    return seq.withColumn("_h", gap).groupBy("stop_id", "lineid").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count("_h").alias("headways"),
        F.avg("_h").alias("mean_headway_s"),
        F.max("_h").alias("max_headway_s"))


def bunching_events(reports: DataFrame, within_s: float = 60.0,
                    bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Consecutive arrivals of different vehicles of a line at a stop within a minute."""
    arr = _arrivals(reports, bucket_ms)
    seq = with_previous(arr, ["stop_id", "lineid"], ["first_ms", "id"], ["first_ms", "id"],
                        time_bucket("first_ms", bucket_ms), "_prev", most_rows=reports.count())
    gap = (F.col("first_ms") - F.col("_prev.first_ms")) / 1000.0
    return (seq.withColumn("gap_s", gap)
               .where((F.col("_prev.id") != F.col("id")) & (F.col("gap_s") <= within_s))
               .select("stop_id", "lineid", F.col("_prev.id").alias("leader_id"),
                       F.col("id").alias("follower_id"),
                       F.timestamp_millis("_prev.first_ms").alias("leader_arrival"),
                       F.timestamp_millis("first_ms").alias("follower_arrival"), "gap_s"))


# --------------------------------------------------------------------------
# Sessions, periods, still runs, stints


def vehicle_sessions(reports: DataFrame, silence_ms: int = 900_000,
                     bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Service sessions: runs of reports without a silence over ``silence_ms``."""
    rows = distinct_reports(reports).where(
        is_active() & F.col("id").isNotNull() & F.col("lastupdate").isNotNull())
    starts = F.col(RUN_PREV).isNull() | (F.col("lastupdate") - F.col(f"{RUN_PREV}.lastupdate") > silence_ms)
    runs = run_summaries(rows, ["id"], ["lastupdate", "objectid"], time_bucket("lastupdate", bucket_ms), [
        ("_from", F.min("lastupdate"), "min"),
        ("_to", F.max("lastupdate"), "max"),
        ("reports", F.count(F.lit(1)), "sum"),
        ("_stops", F.collect_set("laststopid"), "union"),
    ], starts=starts, name="session_no")
    return runs.select("id", "session_no", F.timestamp_millis("_from").alias("session_start"),
                       F.timestamp_millis("_to").alias("session_end"), "reports",
                       F.size("_stops").cast("long").alias("stops"))


def vehicle_utilisation_daily(reports: DataFrame, silence_ms: int = 900_000,
                              bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per vehicle and UTC day: sessions and time in service; a session that passes midnight is split there."""
    sessions = vehicle_sessions(reports, silence_ms, bucket_ms)
    days = F.sequence(F.to_date("session_start"), F.to_date("session_end"))
    parts = sessions.select("id", "session_start", "session_end", F.explode(days).alias("day")).select(
        "id", "day", F.greatest("session_start", F.col("day").cast("timestamp")).alias("_from"),
        F.least("session_end", F.date_add("day", 1).cast("timestamp")).alias("_to"))
    return parts.groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.sum(F.unix_millis("_to") - F.unix_millis("_from")) / 1000.0).alias("service_s"),
        F.min("_from").alias("first_seen"),
        F.max("_to").alias("last_seen"))


def inactive_periods(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Periods in which a vehicle's consecutive reports flagged it inactive.

    Only reports flagged exactly 'true' or 'false' take part.  The running
    count of period starts (an inactive report after an active one or at the
    beginning) numbers the periods directly; active reports that follow a
    period share its number and are left out of its figures.
    """
    rows = distinct_reports(reports).where(
        F.col("id").isNotNull() & F.col("lastupdate").isNotNull()
        & F.col("isinactive").isin("true", "false"))
    inactive = F.col("isinactive") == "true"
    starts = inactive & (F.col(RUN_PREV).isNull() | (F.col(f"{RUN_PREV}.isinactive") != "true"))
    when_inactive = F.when(inactive, F.col("lastupdate"))
    runs = run_summaries(rows, ["id"], ["lastupdate", "objectid"], time_bucket("lastupdate", bucket_ms), [
        ("_from", F.min(when_inactive), "min"),
        ("_to", F.max(when_inactive), "max"),
        ("reports", F.count_if(inactive), "sum"),
    ], starts=starts, carry=["isinactive"], name="period_no")
    return (runs.where(F.col("reports") > 0)
                .select("id", "period_no", F.timestamp_millis("_from").alias("period_start"),
                        F.timestamp_millis("_to").alias("period_end"), "reports"))


def idle_vehicles(reports: DataFrame, min_ms: int = 600_000,
                  bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Runs of at least ``min_ms`` in which a vehicle reported one position."""
    rows = distinct_reports(reports).where(
        is_active() & F.col("id").isNotNull() & F.col("lastupdate").isNotNull()
        & F.col("lat").isNotNull() & F.col("lng").isNotNull())
    runs = run_summaries(rows, ["id"], ["lastupdate", "objectid"], time_bucket("lastupdate", bucket_ms), [
        ("_from", F.min("lastupdate"), "min"),
        ("_to", F.max("lastupdate"), "max"),
        ("lat", F.min("lat"), "min"),
        ("lng", F.min("lng"), "min"),
        ("reports", F.count(F.lit(1)), "sum"),
        ("_first", F.min(F.struct("lastupdate", "objectid", "laststopid")), "min"),
    ], same=["lat", "lng"], name="_run")
    return (runs.where(F.col("_to") - F.col("_from") >= min_ms)
                .select("id", F.timestamp_millis("_from").alias("run_start"),
                        F.timestamp_millis("_to").alias("run_end"), "lat", "lng", "reports",
                        F.col("_first.laststopid").alias("laststopid")))


HISTORY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("stint_no", T.LongType()),
    T.StructField("lineid", T.StringType()), T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()), T.StructField("is_current", T.BooleanType()),
    T.StructField("first_objectid", T.LongType()),
])
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields[:-1]]


def _stints(rows: DataFrame, bucket_ms: int) -> DataFrame:
    """Stints of rows (id, lastupdate, objectid, lineid), one per report."""
    stints = run_summaries(rows, ["id"], ["lastupdate", "objectid"], time_bucket("lastupdate", bucket_ms), [
        ("lineid", F.min("lineid"), "min"),
        ("_first", F.min(F.struct("lastupdate", "objectid")), "min"),
    ], same=["lineid"], name="stint_no")
    following = stints.select("id", (F.col("stint_no") - 1).alias("stint_no"),
                              F.col("_first.lastupdate").alias("_to"))
    joined = stints.join(following, ["id", "stint_no"], "left")
    return joined.select("id", "stint_no", "lineid",
                         F.timestamp_millis("_first.lastupdate").alias("valid_from"),
                         F.timestamp_millis("_to").alias("valid_to"),
                         F.col("_to").isNull().alias("is_current"),
                         F.col("_first.objectid").alias("first_objectid"))


def _line_rows(reports: DataFrame) -> DataFrame:
    return (latest_copies(reports, ["objectid"])
            .where(F.col("id").isNotNull() & F.col("lastupdate").isNotNull() & F.col("lineid").isNotNull())
            .select("id", "lastupdate", "objectid", "lineid"))


def line_assignment_history(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Which line each vehicle served, one row per stint, the last one open."""
    return _stints(_line_rows(reports), bucket_ms).select(*HISTORY_COLUMNS)


class LineHistory(VersionedTable):
    """The stint history as a versioned table that later runs bring up to date.

    The reports behind it are kept next to it, reduced to what stints need.
    Every run adds its reports and works the stints out again from all of them,
    so late reports correct stored stints, and neither the order of the runs nor
    a repeated one makes a difference.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, HISTORY_SCHEMA)

    def extend(self, reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
        stored = f"{self.path}/reports"
        new = latest_copies(reports, ["objectid"]).select("id", "lastupdate", "objectid", "lineid", "snapshot_id")
        new.write.mode("append").parquet(stored)
        known = self.spark.read.schema(new.schema).parquet(stored)
        return self.write_next(_stints(_line_rows(known), bucket_ms)).select(*HISTORY_COLUMNS)


def write_line_history(reports: DataFrame, output: str) -> DataFrame:
    """Extend the history table under ``output`` with ``reports``."""
    return LineHistory(reports.sparkSession, output).extend(reports)


# --------------------------------------------------------------------------
# Legs between consecutive positions


def _positions(reports: DataFrame) -> DataFrame:
    return distinct_reports(reports).where(
        F.col("id").isNotNull() & F.col("lastupdate").isNotNull()
        & F.col("lat").isNotNull() & F.col("lng").isNotNull())


def distance_travelled_per_vehicle_day(reports: DataFrame,
                                       bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Kilometres per vehicle and day over straight legs between reports."""
    rows = (_positions(reports)
            .where(is_active() & ~((F.col("lat") == 0) & (F.col("lng") == 0)))
            .withColumn("day", utc_day()))
    seq = with_previous(rows, ["id", "day"], ["lastupdate", "objectid"], ["lat", "lng"],
                        time_bucket("lastupdate", bucket_ms), "_prev")
    leg = haversine(F.col("_prev.lat"), F.col("_prev.lng"), F.col("lat"), F.col("lng"),
                    EARTH_RADIUS_M / 1000.0)
    return seq.withColumn("_leg", leg).groupBy("id", "day").agg(
        F.coalesce(F.sum("_leg"), F.lit(0.0)).alias("km"), F.count("_leg").alias("legs"))


def speed_anomalies(reports: DataFrame, max_kmh: float = 120.0,
                    bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Consecutive positions of a vehicle implying more than ``max_kmh``."""
    rows = _positions(reports)
    seq = with_previous(rows, ["id"], ["lastupdate", "objectid"], ["lat", "lng", "lastupdate", "objectid"],
                        time_bucket("lastupdate", bucket_ms), "_prev")
    meters = haversine(F.col("_prev.lat"), F.col("_prev.lng"), F.col("lat"), F.col("lng"), EARTH_RADIUS_M)
    seconds = (F.col("lastupdate") - F.col("_prev.lastupdate")) / 1000.0
    pairs = (seq.where(F.col("_prev").isNotNull() & (F.col("lastupdate") != F.col("_prev.lastupdate")))
                .select("id", "objectid", F.col("_prev.objectid").alias("prev_objectid"),
                        meters.alias("meters"), seconds.alias("seconds")))
    kmh = F.col("meters") / F.col("seconds") * 3.6
    return pairs.withColumn("kmh", kmh).where(F.col("kmh") > max_kmh)


run_stop_visits = reads("reports")(stop_visits)
run_stop_to_stop_travel_times = reads("reports")(stop_to_stop_travel_times)
run_delay_change_per_segment = reads("reports")(delay_change_per_segment)
run_headways_at_stop = reads("reports")(headways_at_stop)
run_bunching_events = reads("reports")(bunching_events)
run_vehicle_sessions = reads("reports")(vehicle_sessions)
run_stop_dwell_times = reads("reports")(stop_dwell_times)
run_line_punctuality_by_stop = reads("reports")(line_punctuality_by_stop)
run_vehicle_utilisation_daily = reads("reports")(vehicle_utilisation_daily)
run_inactive_periods = reads("reports")(inactive_periods)
run_idle_vehicles = reads("reports")(idle_vehicles)
run_distance_travelled_per_vehicle_day = reads("reports")(distance_travelled_per_vehicle_day)
run_speed_anomalies = reads("reports")(speed_anomalies)


def run_line_assignment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stint history to a fresh folder and return it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return write_line_history(tables.vehicle_reports(spark, tables_dir), fresh_dir(spark, "line-history"))


# Reference SQL (DuckDB)

_VISITS = f"""
visits AS (
  SELECT id, visit_no, any_value(laststopid) AS stop_id,
         arg_min_null(lineid, (lastupdate, objectid, snapshot_id)) AS lineid,
         min(lastupdate) AS first_ms, max(lastupdate) AS last_ms, count(*) AS reports,
         arg_min_null(delay, (lastupdate, objectid, snapshot_id)) AS first_delay,
         arg_max_null(delay, (lastupdate, objectid, snapshot_id)) AS last_delay
  FROM (SELECT *, sum(s) OVER (PARTITION BY id ORDER BY lastupdate, objectid, snapshot_id
                               ROWS UNBOUNDED PRECEDING) AS visit_no
        FROM (SELECT *, CASE WHEN laststopid IS DISTINCT FROM lag(laststopid) OVER w
                             OR lag(laststopid) OVER w IS NULL THEN 1 ELSE 0 END AS s
              FROM ({Q.ACTIVE}) WHERE id IS NOT NULL AND lastupdate IS NOT NULL AND laststopid IS NOT NULL
              WINDOW w AS (PARTITION BY id ORDER BY lastupdate, objectid, snapshot_id)))
  GROUP BY id, visit_no),
moves AS (
  SELECT a.stop_id AS from_stop, b.stop_id AS to_stop, (b.first_ms - a.last_ms) / 1000.0 AS gap_s,
         b.first_delay - a.last_delay AS change
  FROM visits a JOIN visits b ON a.id = b.id AND b.visit_no = a.visit_no + 1
  WHERE (b.first_ms - a.last_ms) / 1000.0 <= 1800)"""

STOP_VISITS_SQL = f"""WITH {_VISITS}
SELECT id, visit_no, stop_id, lineid, {Q.millis('first_ms')} AS first_seen, {Q.millis('last_ms')} AS last_seen,
       reports FROM visits"""

STOP_TO_STOP_TRAVEL_TIMES_SQL = f"""WITH {_VISITS}
SELECT from_stop, to_stop, count(*) AS transitions, avg(gap_s) AS mean_s, min(gap_s) AS min_s,
       max(gap_s) AS max_s FROM moves GROUP BY ALL"""

DELAY_CHANGE_PER_SEGMENT_SQL = f"""WITH {_VISITS}
SELECT from_stop, to_stop, count(*) AS transitions, avg(change) AS mean_change, max(change) AS max_change
FROM moves WHERE change IS NOT NULL GROUP BY ALL"""

STOP_DWELL_TIMES_SQL = f"""WITH {_VISITS}
SELECT stop_id, date_trunc('hour', epoch_ms(first_ms)) AS hour, count(*) AS visits,
       count(DISTINCT id) AS vehicles, avg((last_ms - first_ms) / 1000.0) AS mean_dwell_s,
       max((last_ms - first_ms) / 1000.0) AS max_dwell_s
FROM visits GROUP BY ALL"""

LINE_PUNCTUALITY_BY_STOP_SQL = f"""WITH {_VISITS}
SELECT stop_id, lineid, count(*) AS arrivals, count(*) FILTER (first_delay BETWEEN -1 AND 3) AS on_time,
       count(*) FILTER (first_delay < -1) AS early, count(*) FILTER (first_delay > 3) AS late,
       count(*) FILTER (first_delay BETWEEN -1 AND 3) / count(*) AS on_time_share
FROM visits WHERE lineid IS NOT NULL AND first_delay IS NOT NULL GROUP BY ALL"""

HEADWAYS_AT_STOP_SQL = f"""WITH {_VISITS},
arr AS (SELECT stop_id, lineid, id, first_ms, CAST(epoch_ms(first_ms) AS DATE) AS d FROM visits
        WHERE lineid IS NOT NULL),
h AS (SELECT *, (first_ms - lag(first_ms) OVER (PARTITION BY stop_id, lineid, d ORDER BY first_ms, id))
                / 1000.0 AS hw FROM arr)
SELECT stop_id, lineid, count(*) AS arrivals, count(hw) AS headways, avg(hw) AS mean_headway_s,
       max(hw) AS max_headway_s FROM h GROUP BY ALL"""

BUNCHING_EVENTS_SQL = f"""WITH {_VISITS},
arr AS (SELECT stop_id, lineid, id, first_ms,
               lag(id) OVER w AS pid, lag(first_ms) OVER w AS pms FROM visits WHERE lineid IS NOT NULL
        WINDOW w AS (PARTITION BY stop_id, lineid ORDER BY first_ms, id))
SELECT stop_id, lineid, pid AS leader_id, id AS follower_id, {Q.millis('pms')} AS leader_arrival,
       {Q.millis('first_ms')} AS follower_arrival, (first_ms - pms) / 1000.0 AS gap_s
FROM arr WHERE pid <> id AND (first_ms - pms) / 1000.0 <= 60"""

VEHICLE_SESSIONS_SQL = f"""
SELECT id, session_no, {Q.millis('min(lastupdate)')} AS session_start, {Q.millis('max(lastupdate)')} AS session_end,
       count(*) AS reports, count(DISTINCT laststopid) AS stops
FROM (SELECT *, sum(s) OVER (PARTITION BY id ORDER BY lastupdate, objectid ROWS UNBOUNDED PRECEDING) AS session_no
      FROM (SELECT *, CASE WHEN lag(lastupdate) OVER w IS NULL OR lastupdate - lag(lastupdate) OVER w > 900000
                           THEN 1 ELSE 0 END AS s
            FROM ({Q.DISTINCT_ACTIVE}) WHERE id IS NOT NULL AND lastupdate IS NOT NULL
            WINDOW w AS (PARTITION BY id ORDER BY lastupdate, objectid)))
GROUP BY id, session_no"""

VEHICLE_UTILISATION_DAILY_SQL = f"""
SELECT id, CAST(d AS DATE) AS day, count(*) AS sessions,
       sum(epoch_ms(least(session_end, d + INTERVAL 1 DAY)) - epoch_ms(greatest(session_start, d))) / 1000.0 AS service_s,
       min(greatest(session_start, d)) AS first_seen, max(least(session_end, d + INTERVAL 1 DAY)) AS last_seen
FROM (SELECT id, session_start, session_end,
             unnest(generate_series(CAST(CAST(session_start AS DATE) AS TIMESTAMP), session_end, INTERVAL 1 DAY)) AS d
      FROM ({VEHICLE_SESSIONS_SQL})) GROUP BY ALL"""

INACTIVE_PERIODS_SQL = f"""
SELECT id, period_no, {Q.millis('min(lastupdate)')} AS period_start, {Q.millis('max(lastupdate)')} AS period_end,
       count(*) AS reports
FROM (SELECT *, sum(s) OVER (PARTITION BY id ORDER BY lastupdate, objectid ROWS UNBOUNDED PRECEDING) AS period_no
      FROM (SELECT *, CASE WHEN isinactive = 'true' AND coalesce(lag(isinactive) OVER w, '') <> 'true'
                           THEN 1 ELSE 0 END AS s
            FROM ({Q.DISTINCT}) WHERE id IS NOT NULL AND lastupdate IS NOT NULL
              AND isinactive IN ('true', 'false')
            WINDOW w AS (PARTITION BY id ORDER BY lastupdate, objectid)))
WHERE isinactive = 'true' GROUP BY id, period_no"""

IDLE_VEHICLES_SQL = f"""
SELECT id, {Q.millis('min(lastupdate)')} AS run_start, {Q.millis('max(lastupdate)')} AS run_end,
       any_value(lat) AS lat, any_value(lng) AS lng, count(*) AS reports,
       arg_min_null(laststopid, (lastupdate, objectid)) AS laststopid
FROM (SELECT *, sum(s) OVER (PARTITION BY id ORDER BY lastupdate, objectid ROWS UNBOUNDED PRECEDING) AS r
      FROM (SELECT *, CASE WHEN lag(lat) OVER w IS NULL OR lat <> lag(lat) OVER w OR lng <> lag(lng) OVER w
                           THEN 1 ELSE 0 END AS s
            FROM ({Q.DISTINCT_ACTIVE}) WHERE id IS NOT NULL AND lastupdate IS NOT NULL
              AND lat IS NOT NULL AND lng IS NOT NULL
            WINDOW w AS (PARTITION BY id ORDER BY lastupdate, objectid)))
GROUP BY id, r HAVING max(lastupdate) - min(lastupdate) >= 600000"""

LINE_ASSIGNMENT_HISTORY_SQL = f"""
WITH st AS (
  SELECT id, stint_no, any_value(lineid) AS lineid, min(lastupdate) AS f
  FROM (SELECT *, sum(s) OVER (PARTITION BY id ORDER BY lastupdate, objectid ROWS UNBOUNDED PRECEDING) AS stint_no
        FROM (SELECT *, CASE WHEN lineid IS DISTINCT FROM lag(lineid) OVER w OR lag(lineid) OVER w IS NULL
                             THEN 1 ELSE 0 END AS s
              FROM ({Q.LATEST_COPY}) WHERE id IS NOT NULL AND lastupdate IS NOT NULL AND lineid IS NOT NULL
              WINDOW w AS (PARTITION BY id ORDER BY lastupdate, objectid)))
  GROUP BY id, stint_no)
SELECT a.id, a.stint_no, a.lineid, {Q.millis('a.f')} AS valid_from, {Q.millis('b.f')} AS valid_to,
       b.f IS NULL AS is_current
FROM st a LEFT JOIN st b ON a.id = b.id AND b.stint_no = a.stint_no + 1"""

_LEGS = """2 * {r} * asin(least(1, sqrt(pow(sin(radians(lat - plat) / 2), 2)
             + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lng - plng) / 2), 2))))"""

DISTANCE_TRAVELLED_PER_VEHICLE_DAY_SQL = f"""
SELECT id, day, coalesce(sum(leg), 0.0) AS km, count(leg) AS legs
FROM (SELECT id, day, {_LEGS.format(r=6371.0088)} AS leg
      FROM (SELECT *, lag(lat) OVER w AS plat, lag(lng) OVER w AS plng
            FROM (SELECT *, {Q.day('lastupdate')} AS day FROM ({Q.DISTINCT_ACTIVE})
                  WHERE id IS NOT NULL AND lastupdate IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
                    AND NOT (lat = 0 AND lng = 0))
            WINDOW w AS (PARTITION BY id, day ORDER BY lastupdate, objectid)))
GROUP BY id, day"""

SPEED_ANOMALIES_SQL = f"""
SELECT id, objectid, pid AS prev_objectid, m AS meters, sec AS seconds, m / sec * 3.6 AS kmh
FROM (SELECT id, objectid, pid, {_LEGS.format(r=6371008.8)} AS m, (lastupdate - pt) / 1000.0 AS sec
      FROM (SELECT *, lag(lat) OVER w AS plat, lag(lng) OVER w AS plng, lag(lastupdate) OVER w AS pt,
                   lag(objectid) OVER w AS pid
            FROM ({Q.DISTINCT}) WHERE id IS NOT NULL AND lastupdate IS NOT NULL
              AND lat IS NOT NULL AND lng IS NOT NULL
            WINDOW w AS (PARTITION BY id ORDER BY lastupdate, objectid))
      WHERE pid IS NOT NULL AND lastupdate <> pt)
WHERE m / sec * 3.6 > 120"""
