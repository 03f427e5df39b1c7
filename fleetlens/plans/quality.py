"""Archive quality and maintenance: rule checks, deduplication, download
accounting, day partitioning.

The archive lands one row per report per download, so it repeats unchanged
reports and sometimes whole downloads.  These jobs measure and undo that,
and check each row against the feed's rules.  Jobs that persist a table take
an output folder; their runners write under a fresh folder of the session's
shared folder and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import KNOWN_TYPES
from fleetlens.operators.barrier import store
from fleetlens.operators.sequence import with_previous
from fleetlens.session import fresh_dir
from fleetlens.sources import tables

# Valid report times: 2000-01-01 to 2100-01-01 (UTC), as epoch milliseconds.
MIN_TIME_MS = 946_684_800_000
MAX_TIME_MS = 4_102_444_800_000

RULES = ("bad_id", "bad_type", "bad_flag", "bad_time", "bad_position", "bad_bearing", "bad_delay")


def _only_digits(col: str) -> F.Column:
    return F.col(col).rlike("^[0-9]+$")


def _zero_fix() -> F.Column:
    return (F.col("lat") == 0) & (F.col("lng") == 0)


def _invalid_value(col: str) -> F.Column | None:
    """True when a non-null value of ``col`` breaks the column's rule."""
    c = F.col(col)
    rules = {
        "id": ~_only_digits(col),
        "vtype": ~c.isin(*KNOWN_TYPES),
        "isinactive": ~c.isin("true", "false"),
        "lastupdate": ~c.between(MIN_TIME_MS, MAX_TIME_MS),
        "lat": ~c.between(-90, 90) | F.coalesce(_zero_fix(), F.lit(False)),
        "lng": ~c.between(-180, 180) | F.coalesce(_zero_fix(), F.lit(False)),
        "bearing": ~c.between(0, 360),
    }
    return rules.get(col)


def rule_flags(reports: DataFrame) -> dict[str, F.Column]:
    """The seven rule columns, each true when the row breaks that rule."""
    lat, lng = F.col("lat"), F.col("lng")
    return {
        "bad_id": F.col("id").isNull() | ~_only_digits("id"),
        "bad_type": F.col("vtype").isNull() | ~F.col("vtype").isin(*KNOWN_TYPES),
        "bad_flag": F.coalesce(~F.col("isinactive").isin("true", "false"), F.lit(True)),
        "bad_time": F.coalesce(~F.col("lastupdate").between(MIN_TIME_MS, MAX_TIME_MS), F.lit(True)),
        "bad_position": F.coalesce(lat.isNull() | lng.isNull() | _zero_fix()
                                   | ~lat.between(-90, 90) | ~lng.between(-180, 180), F.lit(True)),
        "bad_bearing": F.coalesce(~F.col("bearing").between(0, 360), F.lit(False)),
        "bad_delay": F.col("delay").isNull(),
    }


def data_quality_summary(reports: DataFrame) -> DataFrame:
    """Per archive column: rows, missing values and rule-breaking values.

    One global aggregate computes all counters in a single scan; the
    one-row result is then unpivoted to a row per column.
    """
    counters = [F.count(F.lit(1)).alias("_rows")]
    for name in reports.columns:
        counters.append(F.count_if(F.col(name).isNull()).alias(f"n_{name}"))
        rule = _invalid_value(name)
        invalid = F.count_if(F.col(name).isNotNull() & rule) if rule is not None else F.lit(0).cast("long")
        counters.append(invalid.alias(f"i_{name}"))
    wide = reports.agg(*counters)
    entries = [F.struct(F.lit(name).alias("column_name"), F.col(f"n_{name}").alias("nulls"),
                        F.col(f"i_{name}").alias("invalid")) for name in reports.columns]
    long = wide.select("_rows", F.explode(F.array(*entries)).alias("_c"))
    return long.select("_c.column_name", F.col("_rows").alias("rows"), "_c.nulls", "_c.invalid")


def flag_reports(reports: DataFrame) -> DataFrame:
    """Every row with its seven rule columns and ``clean`` (breaks none)."""
    flags = rule_flags(reports)
    broken = None
    for name in RULES:
        broken = flags[name] if broken is None else broken | flags[name]
    return reports.select("*", *[flags[n].alias(n) for n in RULES], (~broken).alias("clean"))


def validate_vehicle_reports(reports: DataFrame, output: str) -> DataFrame:
    """Split the archive into clean and flagged rows and write both tables.

    ``<output>/set=clean`` holds rows breaking no rule and
    ``<output>/set=quarantine`` the others, both with their rule columns.
    The archive is scanned once: the split is a single write partitioned by
    the outcome.  ``output`` must not exist yet.  Returns the quarantine
    table as written: snapshot_id, objectid and the seven rule columns.
    """
    flagged = flag_reports(reports).withColumn(
        "set", F.when(F.col("clean"), F.lit("clean")).otherwise(F.lit("quarantine"))).drop("clean")
    flagged.write.mode("errorifexists").partitionBy("set").parquet(output)
    split = reports.sparkSession.read.schema(flagged.schema).parquet(output)
    return (split.where(F.col("set") == "quarantine")
                 .select("snapshot_id", "objectid", *RULES))


def dedupe_repeated_reports(reports: DataFrame) -> DataFrame:
    """One row per report with first sighting, downloads and copies.

    A single aggregate by objectid: the feed values come from the copy of
    the earliest download (the minimum of a struct leading with the download
    number).
    """
    values = ["id", "vtype", "lat", "lng", "bearing", "delay", "laststopid", "isinactive", "lastupdate"]
    first = F.min(F.struct("snapshot_id", *values)).alias("_v")
    grouped = reports.groupBy("objectid").agg(
        first, F.min("fetched_at").alias("first_seen"),
        F.count_distinct("snapshot_id").alias("downloads"),
        F.count(F.lit(1)).alias("copies"))
    return grouped.select("objectid", *[F.col(f"_v.{c}").alias(c) for c in values],
                          "first_seen", "downloads", "copies")


def write_deduplicated(reports: DataFrame, output: str) -> DataFrame:
    """Write the deduplicated archive as Parquet and return it read back."""
    dedupe_repeated_reports(reports).write.mode("errorifexists").parquet(output)
    return reports.sparkSession.read.parquet(output)


def partition_archive_by_day(reports: DataFrame, output: str) -> DataFrame:
    """Write distinct reports partitioned by UTC day of first sighting.

    A run replaces the days that it covers and keeps the others.  A report
    that the table already holds under a day it does not cover stays there, so
    running a single day again, whose downloads repeat reports of the day
    before, leaves every report in the table once.  Returns, per day partition
    of the table: reports, vehicles and the report time range.
    """
    deduped = store(dedupe_repeated_reports(reports).withColumn("day", F.to_date("first_seen")), "distinct-reports")
    deduped.where("false").write.mode("append").partitionBy("day").parquet(output)  # the first run finds no table
    stored = reports.sparkSession.read.schema(deduped.schema).parquet(output).select("objectid", "day")
    elsewhere = stored.join(deduped.select("day").distinct(), "day", "left_anti").select("objectid")
    # The table that is read here is also the one written, so the new rows are stored before.
    (store(deduped.join(elsewhere, "objectid", "left_anti"), "new-reports")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(output))
    written = reports.sparkSession.read.schema(deduped.schema).parquet(output)
    return (written.groupBy("day").agg(
        F.count_distinct("objectid").alias("reports"),
        F.count_distinct("id").alias("vehicles"),
        F.min("lastupdate").alias("min_lastupdate"),
        F.max("lastupdate").alias("max_lastupdate")))


def snapshot_summary(reports: DataFrame) -> DataFrame:
    """Per download: size, vehicles, active share and repeated reports.

    A report is repeated in a download when it already appeared in an
    earlier one: its first download is found per objectid (never a hot key)
    and compared with each (download, report) pair.
    """
    per_download = reports.groupBy("snapshot_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("vehicles"),
        (F.count_if(F.col("isinactive") == "false") / F.count(F.lit(1))).alias("active_share"))
    pairs = reports.select("snapshot_id", "objectid").distinct()
    first = reports.groupBy("objectid").agg(F.min("snapshot_id").alias("_first"))
    repeats = (pairs.join(first, "objectid").groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("snapshot_id") > F.col("_first")).alias("repeated")))
    return (per_download.join(repeats, "snapshot_id")
            .select("snapshot_id", "fetched_at", "rows", "reports", "vehicles", "active_share",
                    "repeated"))


def missing_downloads(reports: DataFrame, bucket_size: int = 100_000) -> DataFrame:
    """Runs of download numbers absent from the archive, with their neighbours.

    The download numbers form one global sequence; it is split into ranges
    of ``bucket_size`` numbers so the previous-number lookup never runs in a
    single task.
    """
    snaps = (reports.groupBy("snapshot_id").agg(F.min("fetched_at").alias("fetched_at"))
                    .withColumn("_all", F.lit(0)))
    bucket = F.floor(F.col("snapshot_id") / F.lit(bucket_size))
    seq = with_previous(snaps, ["_all"], ["snapshot_id"], ["snapshot_id", "fetched_at"], bucket, "_prev")
    gaps = seq.where(F.col("snapshot_id") - F.col("_prev.snapshot_id") > 1)
    return gaps.select(
        (F.col("_prev.snapshot_id") + 1).alias("gap_first"),
        (F.col("snapshot_id") - 1).alias("gap_last"),
        (F.col("snapshot_id") - F.col("_prev.snapshot_id") - 1).alias("missing"),
        F.col("_prev.fetched_at").alias("before"),
        F.col("fetched_at").alias("after"))


def feed_latency_by_hour(reports: DataFrame, late_s: float = 600.0) -> DataFrame:
    """Per download hour: rows, how old the published reports were, late rows."""
    latency = (F.unix_millis("fetched_at") - F.col("lastupdate")) / 1000.0
    rows = reports.select(F.date_trunc("hour", "fetched_at").alias("hour"), latency.alias("_lat"))
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_lat").alias("timed"),
        F.avg("_lat").alias("avg_latency_s"),
        F.max("_lat").alias("max_latency_s"),
        F.count_if(F.col("_lat") > late_s).alias("late"))


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return tables.vehicle_reports(spark, tables_dir)


def run_data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_quality_summary(_archive(spark, tables_dir))


def run_validate_vehicle_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the archive into a fresh folder; return the quarantine table."""
    return validate_vehicle_reports(_archive(spark, tables_dir), fresh_dir(spark, "validated"))


def run_dedupe_repeated_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated archive to a fresh folder and return it."""
    return write_deduplicated(_archive(spark, tables_dir), fresh_dir(spark, "deduplicated"))


def run_partition_archive_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_archive_by_day(_archive(spark, tables_dir), fresh_dir(spark, "by-day"))


def run_snapshot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_summary(_archive(spark, tables_dir))


def run_missing_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_downloads(_archive(spark, tables_dir))


def run_feed_latency_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_latency_by_hour(_archive(spark, tables_dir))


# Reference SQL (DuckDB)

_DIGITS = "regexp_full_match(id, '[0-9]+')"
_ZERO = "(lat = 0 AND lng = 0)"
_INVALID = {
    "id": f"NOT {_DIGITS}",
    "vtype": "vtype NOT IN (0, 1, 2, 3, 4, 5)",
    "isinactive": "isinactive NOT IN ('true', 'false')",
    "lastupdate": f"lastupdate NOT BETWEEN {MIN_TIME_MS} AND {MAX_TIME_MS}",
    "lat": f"(lat NOT BETWEEN -90 AND 90 OR coalesce({_ZERO}, false))",
    "lng": f"(lng NOT BETWEEN -180 AND 180 OR coalesce({_ZERO}, false))",
    "bearing": "bearing NOT BETWEEN 0 AND 360",
}
_COLUMNS = [f.name for f in tables.REPORT_SCHEMA.fields]

DATA_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER ({c} IS NULL) AS nulls, "
    f"count(*) FILTER ({c} IS NOT NULL AND {_INVALID.get(c, 'false')}) AS invalid FROM vehicle_reports"
    for c in _COLUMNS)

VALIDATE_VEHICLE_REPORTS_SQL = f"""
SELECT * FROM (
  SELECT snapshot_id, objectid,
         id IS NULL OR NOT {_DIGITS} AS bad_id,
         vtype IS NULL OR vtype NOT IN (0, 1, 2, 3, 4, 5) AS bad_type,
         coalesce(isinactive NOT IN ('true', 'false'), true) AS bad_flag,
         coalesce(lastupdate NOT BETWEEN {MIN_TIME_MS} AND {MAX_TIME_MS}, true) AS bad_time,
         coalesce(lat IS NULL OR lng IS NULL OR {_ZERO} OR lat NOT BETWEEN -90 AND 90
                  OR lng NOT BETWEEN -180 AND 180, true) AS bad_position,
         coalesce(bearing NOT BETWEEN 0 AND 360, false) AS bad_bearing,
         delay IS NULL AS bad_delay
  FROM vehicle_reports)
WHERE bad_id OR bad_type OR bad_flag OR bad_time OR bad_position OR bad_bearing OR bad_delay"""

DEDUPE_REPEATED_REPORTS_SQL = """
SELECT objectid, arg_min_null(id, snapshot_id) AS id, arg_min_null(vtype, snapshot_id) AS vtype,
       arg_min_null(lat, snapshot_id) AS lat, arg_min_null(lng, snapshot_id) AS lng,
       arg_min_null(bearing, snapshot_id) AS bearing, arg_min_null(delay, snapshot_id) AS delay,
       arg_min_null(laststopid, snapshot_id) AS laststopid, arg_min_null(isinactive, snapshot_id) AS isinactive,
       arg_min_null(lastupdate, snapshot_id) AS lastupdate, min(fetched_at AT TIME ZONE 'UTC') AS first_seen,
       count(DISTINCT snapshot_id) AS downloads, count(*) AS copies
FROM vehicle_reports GROUP BY objectid"""

PARTITION_ARCHIVE_BY_DAY_SQL = """
SELECT day, count(DISTINCT objectid) AS reports, count(DISTINCT id) AS vehicles,
       min(lastupdate) AS min_lastupdate, max(lastupdate) AS max_lastupdate
FROM (SELECT objectid, CAST(min(fetched_at AT TIME ZONE 'UTC') AS DATE) AS day, arg_min_null(id, snapshot_id) AS id,
             arg_min_null(lastupdate, snapshot_id) AS lastupdate FROM vehicle_reports GROUP BY objectid)
GROUP BY day"""

SNAPSHOT_SUMMARY_SQL = """
WITH first AS (SELECT objectid, min(snapshot_id) AS f FROM vehicle_reports GROUP BY objectid),
     pairs AS (SELECT DISTINCT snapshot_id, objectid FROM vehicle_reports)
SELECT s.snapshot_id, s.fetched_at, s.rows, p.reports, s.vehicles, s.active_share, p.repeated
FROM (SELECT snapshot_id, min(fetched_at AT TIME ZONE 'UTC') AS fetched_at, count(*) AS rows, count(DISTINCT id) AS vehicles,
             count(*) FILTER (isinactive = 'false') / count(*) AS active_share
      FROM vehicle_reports GROUP BY snapshot_id) s
JOIN (SELECT snapshot_id, count(*) AS reports, count(*) FILTER (snapshot_id > f) AS repeated
      FROM pairs JOIN first USING (objectid) GROUP BY snapshot_id) p USING (snapshot_id)"""

MISSING_DOWNLOADS_SQL = """
WITH s AS (SELECT snapshot_id, min(fetched_at AT TIME ZONE 'UTC') AS fetched_at FROM vehicle_reports GROUP BY snapshot_id),
     q AS (SELECT snapshot_id, fetched_at, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS ps,
                  lag(fetched_at) OVER (ORDER BY snapshot_id) AS pf FROM s)
SELECT ps + 1 AS gap_first, snapshot_id - 1 AS gap_last, snapshot_id - ps - 1 AS missing,
       pf AS before, fetched_at AS after
FROM q WHERE snapshot_id - ps > 1"""

FEED_LATENCY_BY_HOUR_SQL = """
SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour, count(*) AS rows, count(lat_s) AS timed,
       avg(lat_s) AS avg_latency_s, max(lat_s) AS max_latency_s, count(*) FILTER (lat_s > 600) AS late
FROM (SELECT fetched_at, (epoch_ms(fetched_at) - lastupdate) / 1000.0 AS lat_s FROM vehicle_reports)
GROUP BY 1"""
