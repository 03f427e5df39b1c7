"""The six fleet reports and their documented variants.

Every report starts from the rows a fleet question is about: active reports
(``isinactive`` exactly 'false') of a listed vehicle type.  Inactive and
unlisted rows are removed before any window, so a vehicle that is inactive
now still shows its last active report.  Ids are compared as exact text and a
null id is one vehicle.

Which vehicles head which way is answered in two ways: by the reported
bearing (sectors with both ends included) and by movement (the sign of the
coordinate change since the vehicle's previous report).  "Ever" reports keep
every vehicle that was once seen heading that way; "latest" reports look at
the newest report (or the last step) only.

Each function takes the flat reports table (the archive, or flattened feed
downloads) and returns a DataFrame.  The ``*_SQL`` constants state the same
results in DuckDB SQL over a ``vehicle_reports`` view, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    DIRECTIONS, TRAM, active_known, heading, is_active, newest_order,
    seconds_timestamp, step_flags,
)
from fleetlens.operators.latest import first_per_key, top_per_key
from fleetlens.operators.sequence import DEFAULT_BUCKET_MS, time_bucket, with_previous
from fleetlens.plans.runner import reads

# --------------------------------------------------------------------------
# Building blocks


def newest_per_vehicle(rows: DataFrame) -> DataFrame:
    """Each id's newest row: greatest lastupdate (unknown last), then objectid."""
    return first_per_key(rows, ["id"], newest_order(rows))


def distinct_reports(rows: DataFrame) -> DataFrame:
    """One row per report (objectid).

    The feed repeats a report, with its objectid, in several downloads and
    sometimes loads a download twice.  The copy from the earliest download
    is kept, so the choice is the same on every run even where copies
    disagree.  A shuffle on objectid, which is never hot (a report has at
    most a handful of copies), with a partial top-1 before it.
    """
    if "snapshot_id" not in rows.columns:
        return rows.dropDuplicates(["objectid"])
    return first_per_key(rows, ["objectid"], [F.col("snapshot_id").asc_nulls_last()])


def latest_copies(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per report with the values of its latest download."""
    if "snapshot_id" not in rows.columns:
        return rows.dropDuplicates(keys)
    return first_per_key(rows, keys, [F.col("snapshot_id").desc_nulls_last()])


def last_steps(rows: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Each vehicle's newest report with the step from its previous report.

    Copies of the newest report would otherwise be each other's previous
    row and hide the vehicle's last movement, so the step is taken between
    the last two distinct reports.
    """
    last_two = top_per_key(latest_copies(rows, ["id", "objectid"]), ["id"], newest_order(rows), 2)
    return newest_per_vehicle(with_steps(last_two, bucket_ms))


def with_steps(rows: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add prev_lat, prev_lng and step_south/north/west/east to each row.

    The previous row is the one before in (lastupdate nulls first, objectid)
    order of the same id; a flag is false when either side is null.  Copies
    of one report are adjacent; the download number, when present, orders
    them so that the earliest download follows the previous report.
    """
    order = ["lastupdate", "objectid"] + (["snapshot_id"] if "snapshot_id" in rows.columns else [])
    stepped = with_previous(rows, ["id"], order, ["lat", "lng"],
                            time_bucket("lastupdate", bucket_ms), "_prev")
    flags = step_flags(F.col("_prev.lat"), F.col("_prev.lng"))
    return (stepped
            .withColumn("prev_lat", F.col("_prev.lat"))
            .withColumn("prev_lng", F.col("_prev.lng"))
            .select("*", *[flags[d].alias(f"step_{d}") for d in DIRECTIONS])
            .drop("_prev"))


def _count_vehicles_ever(flagged: DataFrame) -> DataFrame:
    """One row: per direction column, the ids with at least one true flag.

    Grouping by id first (a partial aggregate, so a hot id is reduced
    map-side) keeps the null id as one vehicle, which a distinct count
    would drop.
    """
    per_vehicle = flagged.groupBy("id").agg(
        *[F.max(F.coalesce(F.col(d), F.lit(False))).alias(d) for d in DIRECTIONS])
    return per_vehicle.agg(*[F.count_if(F.col(d)).alias(d) for d in DIRECTIONS])


def _count_rows(flagged: DataFrame) -> DataFrame:
    return flagged.agg(*[F.count_if(F.coalesce(F.col(d), F.lit(False))).alias(d)
                         for d in DIRECTIONS])


# --------------------------------------------------------------------------
# Heading by reported bearing


def heading_by_bearing(reports: DataFrame, direction: str = "south") -> DataFrame:
    """Per vehicle, its newest active report whose bearing points that way."""
    rows = active_known(reports).where(heading(direction))
    return newest_per_vehicle(rows).select(
        "id", seconds_timestamp().alias("lastupdate"), "vtype", "bearing")


def southbound_by_bearing(reports: DataFrame) -> DataFrame:
    """Task 1: per vehicle, the newest report with a southern bearing (any report counts)."""
    return heading_by_bearing(reports, "south")


def direction_counts_by_bearing(reports: DataFrame) -> DataFrame:
    """Task 2: vehicles ever seen in each bearing sector (any report counts).

    One scan and conditional aggregation instead of four filtered branches
    joined together.
    """
    flagged = active_known(reports).select("id", *[heading(d).alias(d) for d in DIRECTIONS])
    return _count_vehicles_ever(flagged)


def southbound_count_latest(reports: DataFrame) -> DataFrame:
    """Task 1, newest-report reading: vehicles whose newest report heads south."""
    newest = newest_per_vehicle(active_known(reports))
    return newest.agg(F.count_if(F.coalesce(heading("south"), F.lit(False))).alias("south"))


def direction_counts_latest_bearing(reports: DataFrame) -> DataFrame:
    """Task 2, newest-report reading: sectors of each vehicle's newest bearing."""
    newest = newest_per_vehicle(active_known(reports))
    return _count_rows(newest.select(*[heading(d).alias(d) for d in DIRECTIONS]))


def heading_by_bearing_all_directions(reports: DataFrame) -> DataFrame:
    """For every direction, each vehicle's newest report heading that way.

    Rows are tagged with their sectors (a boundary bearing gets two tags),
    exploded, and reduced to the newest row per (direction, id) in one
    shuffle.
    """
    tags = F.array(*[F.when(heading(d), F.lit(d)) for d in DIRECTIONS])
    tagged = (active_known(reports)
              .select("*", F.explode(tags).alias("direction"))
              .where(F.col("direction").isNotNull()))
    newest = first_per_key(tagged, ["direction", "id"], newest_order(tagged))
    return newest.select("direction", "id", seconds_timestamp().alias("lastupdate"),
                         "vtype", "bearing")


def direction_by_type_rollup(reports: DataFrame) -> DataFrame:
    """Vehicles ever heading each way, per type and in total, in one pass.

    Grouping sets (vtype, id) and (id) reduce the rows to one flag set per
    vehicle and type and one per vehicle; a second aggregate counts them.
    The total counts each vehicle once even if it changed type.
    """
    flagged = active_known(reports).select(
        "id", "vtype", *[F.coalesce(heading(d), F.lit(False)).alias(d) for d in DIRECTIONS])
    per_vehicle = (flagged.groupingSets([["vtype", "id"], ["id"]], "vtype", "id")
                          .agg(*[F.max(d).alias(d) for d in DIRECTIONS],
                               F.grouping("vtype").alias("_total")))
    nothing = reports.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("id"), F.lit(None).cast("long").alias("vtype"),
        *[F.lit(False).alias(d) for d in DIRECTIONS], F.lit(1).cast("tinyint").alias("_total"))
    # The total row is there even if no report is.
    return (per_vehicle.unionByName(nothing).groupBy("vtype", (F.col("_total") == 1).alias("is_total"))
                       .agg(*[F.count_if(F.col(d)).alias(d) for d in DIRECTIONS]))


# --------------------------------------------------------------------------
# Heading by movement


def report_step_directions(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Every active report with the previous position and four step flags."""
    steps = with_steps(active_known(reports), bucket_ms)
    return steps.select("snapshot_id", "objectid", "id", "lastupdate", "prev_lat", "prev_lng",
                        *[f"step_{d}" for d in DIRECTIONS])


def southbound_by_movement(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per vehicle, its newest report whose latitude dropped since the previous."""
    steps = with_steps(active_known(reports), bucket_ms).where("step_south")
    return newest_per_vehicle(steps).select(
        "id", seconds_timestamp().alias("lastupdate"), "vtype", "lat", "bearing")


def direction_counts_by_movement(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Vehicles that ever stepped each way between consecutive reports."""
    steps = with_steps(active_known(reports), bucket_ms)
    return _count_vehicles_ever(steps.select("id", *[F.col(f"step_{d}").alias(d) for d in DIRECTIONS]))


def southbound_by_last_step(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Vehicles whose last two active reports show a drop in latitude."""
    newest = last_steps(active_known(reports), bucket_ms)
    return newest.where("step_south").select(
        "id", seconds_timestamp().alias("lastupdate"), "vtype", "lat", "bearing")


def direction_counts_last_step(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Direction counts from the step into each vehicle's newest report."""
    newest = last_steps(active_known(reports), bucket_ms)
    return _count_rows(newest.select(*[F.col(f"step_{d}").alias(d) for d in DIRECTIONS]))


def heading_by_movement_all_directions(reports: DataFrame,
                                       bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """For every direction, each vehicle's newest report that moved that way."""
    steps = with_steps(active_known(reports), bucket_ms)
    tags = F.array(*[F.when(F.col(f"step_{d}"), F.lit(d)) for d in DIRECTIONS])
    tagged = steps.select("*", F.explode(tags).alias("direction")).where(F.col("direction").isNotNull())
    newest = first_per_key(tagged, ["direction", "id"], newest_order(tagged))
    return newest.select("direction", "id", seconds_timestamp().alias("lastupdate"),
                         "vtype", "lat", "lng", "bearing")


def bearing_movement_agreement(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Per type, how often a moving vehicle's bearing matches its step."""
    steps = with_steps(active_known(reports), bucket_ms)
    moved = None
    agrees = None
    for d in DIRECTIONS:
        flag = F.col(f"step_{d}")
        both = flag & F.coalesce(heading(d), F.lit(False))
        moved = flag if moved is None else moved | flag
        agrees = both if agrees is None else agrees | both
    considered = steps.where(moved & F.col("bearing").between(0, 360))
    return (considered.groupBy("vtype")
                      .agg(F.count(F.lit(1)).alias("moves"), F.count_if(agrees).alias("agreeing"))
                      .withColumn("share", F.col("agreeing") / F.col("moves")))


# --------------------------------------------------------------------------
# Stops, delays, types


def tram_last_stop(reports: DataFrame) -> DataFrame:
    """Task 3: stop and time of each vehicle's newest active tram report."""
    rows = reports.where(is_active() & (F.col("vtype") == TRAM))
    return newest_per_vehicle(rows).select(
        F.col("id").alias("vehicle_id"), seconds_timestamp().alias("lastupdate"), "laststopid")


def peak_delay_per_vehicle(reports: DataFrame) -> DataFrame:
    """Each vehicle's worst delay among active reports; ties go to the newest."""
    peak = first_per_key(active_known(reports), ["id"],
                         [F.col("delay").desc_nulls_last(), *newest_order(reports)])
    return peak.select("id", "delay", "vtype", "laststopid",
                       seconds_timestamp().alias("lastupdate"))


def top_delayed_vehicles(reports: DataFrame, k: int = 5) -> DataFrame:
    """Task 4: the k different vehicles with the highest peak delay."""
    peak = peak_delay_per_vehicle(reports)
    return (peak.orderBy(F.col("delay").desc_nulls_last(), F.col("id").asc_nulls_last())
                .limit(k).select("id", "delay", "vtype"))


def top_delay_reports(reports: DataFrame, k: int = 5) -> DataFrame:
    """Task 4, per-report reading: the k highest delays; a vehicle may repeat."""
    return (active_known(reports)
            .orderBy(F.col("delay").desc_nulls_last(), F.col("id").asc_nulls_last(), *newest_order(reports))
            .limit(k).select("id", "delay", "vtype"))


def vehicles_by_last_stop(reports: DataFrame) -> DataFrame:
    """Task 5: per last stop, each vehicle listed once per report it sent.

    A vehicle's last stop is that of its newest kept row.  Each vehicle is
    first reduced to (last stop, report count) in one aggregate; the stop
    lists are then built from those pairs, so the sort touches one entry per
    vehicle and the repetition is only expanded in the final row.
    """
    tie = ["snapshot_id"] if "snapshot_id" in reports.columns else []
    newest = F.struct("lastupdate", "objectid", *tie, "laststopid")
    per_vehicle = (active_known(reports).groupBy("id")
                   .agg(F.max(newest).getField("laststopid").alias("last_stop"),
                        F.count(F.lit(1)).cast("int").alias("n")))
    pairs = per_vehicle.groupBy("last_stop").agg(
        F.sort_array(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("id", "n"))))
         .alias("_pairs"))
    return pairs.select(
        "last_stop",
        F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["id"], p["n"])))
         .alias("vehicle_at_stop"))


def distinct_vehicles_by_last_stop(reports: DataFrame) -> DataFrame:
    """Task 5, once-per-vehicle reading: per stop, the vehicles last seen there."""
    newest = newest_per_vehicle(active_known(reports))
    return (newest.groupBy(F.col("laststopid").alias("last_stop"))
                  .agg(F.sort_array(F.collect_list("id")).alias("vehicle_at_stop")))


def avg_delay_by_type(reports: DataFrame) -> DataFrame:
    """Task 6: mean delay per type over all active reports, per report."""
    return active_known(reports).groupBy("vtype").agg(F.avg("delay").alias("avg_delay"))


def latest_report_per_vehicle(reports: DataFrame) -> DataFrame:
    """Each vehicle's newest report, active or not, and its row count.

    One aggregate computes both: the newest row as the maximum of a struct
    that leads with (lastupdate, objectid), and the count.  Partial
    aggregation keeps a hot vehicle from landing in one task.
    """
    cols = ["vtype", "lat", "lng", "bearing", "delay", "laststopid", "isinactive"]
    tie = ["snapshot_id"] if "snapshot_id" in reports.columns else []
    newest = F.max(F.struct("lastupdate", "objectid", *tie, *cols)).alias("_n")
    per_vehicle = reports.groupBy("id").agg(newest, F.count(F.lit(1)).alias("reports"))
    return per_vehicle.select(
        "id", *[F.col(f"_n.{c}").alias(c) for c in cols],
        F.timestamp_seconds(F.floor(F.col("_n.lastupdate") / 1000)).alias("lastupdate"),
        F.col("_n.objectid").alias("objectid"), "reports")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), over a view named vehicle_reports

_KNOWN = ("SELECT * FROM vehicle_reports WHERE isinactive = 'false' "
          "AND vtype IN (0, 1, 2, 3, 4, 5)")
_NEWEST = ("row_number() OVER (PARTITION BY id ORDER BY lastupdate DESC NULLS LAST, objectid DESC, "
           "snapshot_id DESC)")
_SECONDS = "epoch_ms(lastupdate // 1000 * 1000)"
_SECTOR = {
    "south": "bearing BETWEEN 135 AND 225",
    "north": "(bearing BETWEEN 315 AND 360 OR bearing BETWEEN 0 AND 45)",
    "west": "bearing BETWEEN 225 AND 315",
    "east": "bearing BETWEEN 45 AND 135",
}
_STEPS = f"""
steps AS (
  SELECT *, coalesce(prev_lat > lat, false) AS step_south, coalesce(prev_lat < lat, false) AS step_north,
         coalesce(prev_lng > lng, false) AS step_west, coalesce(prev_lng < lng, false) AS step_east
  FROM (SELECT *, lag(lat) OVER w AS prev_lat, lag(lng) OVER w AS prev_lng FROM ({_KNOWN})
        WINDOW w AS (PARTITION BY id ORDER BY lastupdate ASC NULLS FIRST, objectid ASC, snapshot_id ASC)))"""

SOUTHBOUND_BY_BEARING_SQL = f"""
SELECT id, {_SECONDS} AS lastupdate, vtype, bearing FROM ({_KNOWN})
WHERE {_SECTOR['south']} QUALIFY {_NEWEST} = 1"""

DIRECTION_COUNTS_BY_BEARING_SQL = "SELECT " + ", ".join(
    f"(SELECT count(*) FROM (SELECT DISTINCT id FROM ({_KNOWN}) WHERE {c})) AS {d}"
    for d, c in _SECTOR.items())

SOUTHBOUND_COUNT_LATEST_SQL = f"""
SELECT count(*) FILTER ({_SECTOR['south']}) AS south
FROM (SELECT * FROM ({_KNOWN}) QUALIFY {_NEWEST} = 1)"""

DIRECTION_COUNTS_LATEST_BEARING_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER ({c}) AS {d}" for d, c in _SECTOR.items()) + \
    f" FROM (SELECT * FROM ({_KNOWN}) QUALIFY {_NEWEST} = 1)"

HEADING_BY_BEARING_ALL_DIRECTIONS_SQL = " UNION ALL ".join(
    f"""(SELECT '{d}' AS direction, id, {_SECONDS} AS lastupdate, vtype, bearing FROM ({_KNOWN})
        WHERE {c} QUALIFY {_NEWEST} = 1)""" for d, c in _SECTOR.items())

DIRECTION_BY_TYPE_ROLLUP_SQL = "SELECT vtype, false AS is_total, " + ", ".join(
    f"count(DISTINCT coalesce(id, '<null>')) FILTER ({c}) AS {d}" for d, c in _SECTOR.items()) + \
    f" FROM ({_KNOWN}) GROUP BY vtype UNION ALL SELECT NULL, true, " + ", ".join(
    f"count(DISTINCT coalesce(id, '<null>')) FILTER ({c})" for c in _SECTOR.values()) + \
    f" FROM ({_KNOWN})"

REPORT_STEP_DIRECTIONS_SQL = f"""WITH {_STEPS}
SELECT snapshot_id, objectid, id, lastupdate, prev_lat, prev_lng,
       step_south, step_north, step_west, step_east FROM steps"""

SOUTHBOUND_BY_MOVEMENT_SQL = f"""WITH {_STEPS}
SELECT id, {_SECONDS} AS lastupdate, vtype, lat, bearing FROM steps WHERE step_south
QUALIFY {_NEWEST} = 1"""

DIRECTION_COUNTS_BY_MOVEMENT_SQL = f"WITH {_STEPS} SELECT " + ", ".join(
    f"(SELECT count(*) FROM (SELECT DISTINCT id FROM steps WHERE step_{d})) AS {d}"
    for d in DIRECTIONS)

_LAST_STEPS = _STEPS.replace(
    f"FROM ({_KNOWN})",
    f"FROM ({_KNOWN} QUALIFY row_number() OVER (PARTITION BY id, objectid ORDER BY snapshot_id DESC) = 1)")

SOUTHBOUND_BY_LAST_STEP_SQL = f"""WITH {_LAST_STEPS}
SELECT id, {_SECONDS} AS lastupdate, vtype, lat, bearing
FROM (SELECT * FROM steps QUALIFY {_NEWEST} = 1) WHERE step_south"""

DIRECTION_COUNTS_LAST_STEP_SQL = f"WITH {_LAST_STEPS} SELECT " + ", ".join(
    f"count(*) FILTER (step_{d}) AS {d}" for d in DIRECTIONS) + \
    f" FROM (SELECT * FROM steps QUALIFY {_NEWEST} = 1)"

HEADING_BY_MOVEMENT_ALL_DIRECTIONS_SQL = f"WITH {_STEPS} " + " UNION ALL ".join(
    f"""(SELECT '{d}' AS direction, id, {_SECONDS} AS lastupdate, vtype, lat, lng, bearing
        FROM steps WHERE step_{d} QUALIFY {_NEWEST} = 1)""" for d in DIRECTIONS)

BEARING_MOVEMENT_AGREEMENT_SQL = f"""WITH {_STEPS}
SELECT vtype, count(*) AS moves,
       count(*) FILTER ({' OR '.join(f"(step_{d} AND coalesce({c}, false))" for d, c in _SECTOR.items())}) AS agreeing,
       agreeing / moves AS share
FROM steps WHERE (step_south OR step_north OR step_west OR step_east) AND bearing BETWEEN 0 AND 360
GROUP BY vtype"""

TRAM_LAST_STOP_SQL = f"""
SELECT id AS vehicle_id, {_SECONDS} AS lastupdate, laststopid
FROM vehicle_reports WHERE isinactive = 'false' AND vtype = 1 QUALIFY {_NEWEST} = 1"""

PEAK_DELAY_PER_VEHICLE_SQL = f"""
SELECT id, delay, vtype, laststopid, {_SECONDS} AS lastupdate FROM ({_KNOWN})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delay DESC NULLS LAST,
                           lastupdate DESC NULLS LAST, objectid DESC, snapshot_id DESC) = 1"""

TOP_DELAYED_VEHICLES_SQL = f"""
SELECT id, delay, vtype FROM ({PEAK_DELAY_PER_VEHICLE_SQL})
ORDER BY delay DESC NULLS LAST, id ASC NULLS LAST LIMIT 5"""

TOP_DELAY_REPORTS_SQL = f"""
SELECT id, delay, vtype FROM ({_KNOWN})
ORDER BY delay DESC NULLS LAST, id ASC NULLS LAST, lastupdate DESC NULLS LAST, objectid DESC,
         snapshot_id DESC LIMIT 5"""

VEHICLES_BY_LAST_STOP_SQL = f"""
SELECT last_stop, coalesce(list(id ORDER BY id) FILTER (id IS NOT NULL), []) AS vehicle_at_stop
FROM (SELECT id, first_value(laststopid) OVER (PARTITION BY id ORDER BY lastupdate DESC NULLS LAST,
                                               objectid DESC, snapshot_id DESC) AS last_stop FROM ({_KNOWN}))
GROUP BY last_stop"""

DISTINCT_VEHICLES_BY_LAST_STOP_SQL = f"""
SELECT laststopid AS last_stop, coalesce(list(id ORDER BY id) FILTER (id IS NOT NULL), []) AS vehicle_at_stop
FROM (SELECT * FROM ({_KNOWN}) QUALIFY {_NEWEST} = 1) GROUP BY laststopid"""

AVG_DELAY_BY_TYPE_SQL = f"SELECT vtype, avg(delay) AS avg_delay FROM ({_KNOWN}) GROUP BY vtype"

LATEST_REPORT_PER_VEHICLE_SQL = f"""
SELECT id, vtype, lat, lng, bearing, delay, laststopid, isinactive, {_SECONDS} AS lastupdate,
       objectid, count(*) OVER (PARTITION BY id) AS reports
FROM vehicle_reports QUALIFY {_NEWEST} = 1"""


# --------------------------------------------------------------------------
# Runners over a tables folder

run_southbound_by_bearing = reads("reports")(southbound_by_bearing)
run_direction_counts_by_bearing = reads("reports")(direction_counts_by_bearing)
run_southbound_count_latest = reads("reports")(southbound_count_latest)
run_direction_counts_latest_bearing = reads("reports")(direction_counts_latest_bearing)
run_heading_by_bearing_all_directions = reads("reports")(heading_by_bearing_all_directions)
run_direction_by_type_rollup = reads("reports")(direction_by_type_rollup)
run_report_step_directions = reads("reports")(report_step_directions)
run_southbound_by_movement = reads("reports")(southbound_by_movement)
run_direction_counts_by_movement = reads("reports")(direction_counts_by_movement)
run_southbound_by_last_step = reads("reports")(southbound_by_last_step)
run_direction_counts_last_step = reads("reports")(direction_counts_last_step)
run_heading_by_movement_all_directions = reads("reports")(heading_by_movement_all_directions)
run_bearing_movement_agreement = reads("reports")(bearing_movement_agreement)
run_tram_last_stop = reads("reports")(tram_last_stop)
run_peak_delay_per_vehicle = reads("reports")(peak_delay_per_vehicle)
run_top_delayed_vehicles = reads("reports")(top_delayed_vehicles)
run_top_delay_reports = reads("reports")(top_delay_reports)
run_vehicles_by_last_stop = reads("reports")(vehicles_by_last_stop)
run_distinct_vehicles_by_last_stop = reads("reports")(distinct_vehicles_by_last_stop)
run_avg_delay_by_type = reads("reports")(avg_delay_by_type)
run_latest_report_per_vehicle = reads("reports")(latest_report_per_vehicle)
