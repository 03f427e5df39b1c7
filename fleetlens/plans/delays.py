"""Delay figures: per line, per type, per hour, distributions and outliers.

Most of these count each report once (one row per objectid), because the
feed repeats unchanged reports in later downloads; the per-type summary
follows the fleet reports and counts every active row.  All are aggregates
with map-side partial aggregation, so a hot line, type or vehicle is reduced
before the shuffle; joins with per-group statistics join a table of one row
per group.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    KNOWN_TYPES, active_known, is_active, millis_timestamp, utc_hour,
)
from fleetlens.plans import sql as Q
from fleetlens.plans.reports import distinct_reports
from fleetlens.plans.runner import reads

# Delay buckets of the histogram: label, lower bound, upper bound (inclusive).
DELAY_BUCKETS = [
    ("early", None, -1),
    ("0", 0, 0),
    ("1-2", 1, 2),
    ("3-5", 3, 5),
    ("6-10", 6, 10),
    ("11-30", 11, 30),
    ("31+", 31, None),
]


def _newest_value(col: str):
    """The value of ``col`` on the group's newest report, as an aggregate."""
    return F.max(F.struct("lastupdate", "objectid", col)).getField(col)


def delay_by_line(reports: DataFrame) -> DataFrame:
    """Per line: its current name, vehicles, reports, mean and worst delay."""
    rows = distinct_reports(reports).where(is_active())
    return rows.groupBy("lineid").agg(
        _newest_value("linename").alias("linename"),
        F.count_distinct("id").alias("vehicles"),
        F.count(F.lit(1)).alias("reports"),
        F.avg("delay").alias("avg_delay"),
        F.max("delay").alias("max_delay"))


def hourly_delay_by_type(reports: DataFrame) -> DataFrame:
    """Per clock hour and type: vehicles reporting, reports, mean and worst delay."""
    rows = active_known(distinct_reports(reports)).where(F.col("lastupdate").isNotNull())
    return rows.groupBy(utc_hour().alias("hour"), "vtype").agg(
        F.count_distinct("id").alias("vehicles"),
        F.count(F.lit(1)).alias("reports"),
        F.avg("delay").alias("avg_delay"),
        F.max("delay").alias("max_delay"))


def vehicle_type_summary(reports: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Per type code found in active rows, with its label and delay figures.

    Aggregated first, so the label lookup joins one row per code.
    """
    per_type = reports.where(is_active()).groupBy("vtype").agg(
        F.count_distinct("id").alias("vehicles"),
        F.count(F.lit(1)).alias("reports"),
        F.avg("delay").alias("avg_delay"),
        F.max("delay").alias("max_delay"),
        F.count_if(F.col("delay").isNull()).alias("null_delays"))
    labels = vehicle_types.select("vtype", "label")
    return (per_type.join(labels, "vtype", "left")
                    .select("vtype", "label", "vehicles", "reports", "avg_delay",
                            "max_delay", "null_delays"))


def delay_bucket() -> F.Column:
    """Histogram bucket of the delay column; 'none' for a missing delay."""
    expr = F.when(F.col("delay").isNull(), F.lit("none"))
    for label, lo, hi in DELAY_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("delay") >= lo)
        if hi is not None:
            cond = cond & (F.col("delay") <= hi)
        expr = expr.when(cond, F.lit(label))
    return expr


def delay_histogram_by_type(reports: DataFrame) -> DataFrame:
    """Reports per type and delay bucket, with the bucket's share of the type."""
    rows = active_known(distinct_reports(reports))
    counts = rows.groupBy("vtype", delay_bucket().alias("bucket")).agg(
        F.count(F.lit(1)).alias("reports"))
    total = F.sum("reports").over(Window.partitionBy("vtype"))
    return counts.withColumn("share", F.col("reports") / total)


def delay_pivot_type_by_hour(reports: DataFrame) -> DataFrame:
    """Mean delay by hour of day (24 rows, always), one column per type."""
    rows = (distinct_reports(reports)
            .where(is_active() & F.col("lastupdate").isNotNull() & F.col("delay").isNotNull()))
    hour = F.hour(millis_timestamp()).alias("hour_of_day")
    pivot = rows.groupBy(hour).pivot("vtype", list(KNOWN_TYPES)).agg(F.avg("delay"))
    spark = reports.sparkSession
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    return hours.join(pivot, "hour_of_day", "left").select(
        "hour_of_day", *[F.col(f"`{t}`").alias(f"t{t}") for t in KNOWN_TYPES])


def delay_outlier_reports(reports: DataFrame, z: float = 3.0) -> DataFrame:
    """Reports more than ``z`` population deviations above their line's mean.

    The statistics are one row per line; the reports join them on the line,
    null line included, instead of a window that would send a busy line to
    one task.
    """
    rows = distinct_reports(reports).where(is_active() & F.col("delay").isNotNull())
    stats = rows.groupBy("lineid").agg(F.avg("delay").alias("_mean"),
                                       F.stddev_pop("delay").alias("_sd"))
    stats = stats.where(F.col("_sd") > 0).withColumnRenamed("lineid", "_line")
    joined = rows.join(stats, rows["lineid"].eqNullSafe(stats["_line"]))
    zscore = (F.col("delay") - F.col("_mean")) / F.col("_sd")
    return (joined.where(F.col("delay") > F.col("_mean") + F.lit(z) * F.col("_sd"))
                  .select("objectid", "id", "lineid", "delay", zscore.alias("zscore")))


def top3_delayed_per_type(reports: DataFrame, k: int = 3) -> DataFrame:
    """Per type, the vehicles ranked 1..k by peak delay, ties kept."""
    rows = active_known(reports).where(F.col("id").isNotNull() & F.col("delay").isNotNull())
    peaks = rows.groupBy("vtype", "id").agg(F.max("delay").alias("peak_delay"))
    w = Window.partitionBy("vtype").orderBy(F.col("peak_delay").desc())
    return (peaks.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
                 .select("vtype", "id", "peak_delay", F.col("rank").cast("int")))


def approx_delay_quantiles_by_type(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per type.

    ``percentile_approx`` keeps a bounded summary per group and merges them
    across partitions; its rank error is at most 1/accuracy of the group.
    """
    rows = active_known(distinct_reports(reports)).where(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("vtype").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                .select("vtype", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                        F.col("_q")[2].alias("p99")))


def rolling_delay_by_line(reports: DataFrame, length: str = "30 minutes",
                          step: str = "5 minutes") -> DataFrame:
    """Mean delay per line over sliding windows (each report in several).

    Reports are first summed up per vehicle and piece of time that no window
    cuts, so only these sums are repeated for each window.  A vehicle counts in
    the windows of a piece that its piece before is not in, so a window's
    vehicles are counted without keeping their ids.
    """
    length_ms, step_ms = (pd.Timedelta(t) // pd.Timedelta(milliseconds=1) for t in (length, step))
    if not 0 < step_ms <= length_ms:
        raise ValueError("step must be positive and at most length")
    piece_ms = math.gcd(length_ms, step_ms)
    rows = distinct_reports(reports).where(is_active() & F.col("lastupdate").isNotNull())
    pieces = rows.groupBy("lineid", "id", (F.floor(F.col("lastupdate") / piece_ms) * piece_ms).alias("_at")).agg(
        F.count(F.lit(1)).alias("_reports"), F.count("delay").alias("_delays"), F.sum(F.col("delay").cast("double")).alias("_delay"))
    first, last = F.floor((F.col("_at") - length_ms) / step_ms) + 1, F.floor(F.col("_at") / step_ms)
    before = F.lag(last).over(Window.partitionBy("lineid", "id").orderBy("_at"))
    windows = pieces.withColumn("_before", before).withColumn("_window", F.explode(F.sequence(first, last)))
    is_new = F.col("id").isNotNull() & (F.col("_before").isNull() | (F.col("_window") > F.col("_before")))
    return (windows.groupBy("_window", "lineid")
                   .agg(F.sum("_reports").alias("reports"), F.count_if(is_new).alias("vehicles"),
                        F.try_divide(F.sum("_delay"), F.sum("_delays")).alias("avg_delay"))
                   .select(F.timestamp_millis(F.col("_window") * step_ms).alias("window_start"), "lineid", "reports", "vehicles", "avg_delay"))


run_delay_by_line = reads("reports")(delay_by_line)
run_hourly_delay_by_type = reads("reports")(hourly_delay_by_type)
run_vehicle_type_summary = reads("reports", "types")(vehicle_type_summary)
run_delay_histogram_by_type = reads("reports")(delay_histogram_by_type)
run_delay_pivot_type_by_hour = reads("reports")(delay_pivot_type_by_hour)
run_delay_outlier_reports = reads("reports")(delay_outlier_reports)
run_top3_delayed_per_type = reads("reports")(top3_delayed_per_type)
run_approx_delay_quantiles_by_type = reads("reports")(approx_delay_quantiles_by_type)
run_rolling_delay_by_line_30min = reads("reports")(rolling_delay_by_line)


# Reference SQL (DuckDB)

DELAY_BY_LINE_SQL = f"""
SELECT lineid, arg_max(linename, (coalesce(lastupdate, -9223372036854775808), objectid)) AS linename,
       count(DISTINCT id) AS vehicles, count(*) AS reports, avg(delay) AS avg_delay,
       max(delay) AS max_delay
FROM ({Q.DISTINCT_ACTIVE}) GROUP BY lineid"""

HOURLY_DELAY_BY_TYPE_SQL = f"""
SELECT {Q.hour('lastupdate')} AS hour, vtype, count(DISTINCT id) AS vehicles, count(*) AS reports,
       avg(delay) AS avg_delay, max(delay) AS max_delay
FROM ({Q.DISTINCT_KNOWN}) WHERE lastupdate IS NOT NULL GROUP BY ALL"""

VEHICLE_TYPE_SUMMARY_SQL = f"""
SELECT r.vtype, t.label, count(DISTINCT id) AS vehicles, count(*) AS reports,
       avg(delay) AS avg_delay, max(delay) AS max_delay, count(*) FILTER (delay IS NULL) AS null_delays
FROM ({Q.ACTIVE}) r LEFT JOIN vehicle_types t ON r.vtype = t.vtype GROUP BY r.vtype, t.label"""

DELAY_HISTOGRAM_BY_TYPE_SQL = f"""
SELECT vtype, bucket, count(*) AS reports, count(*) / sum(count(*)) OVER (PARTITION BY vtype) AS share
FROM (SELECT vtype, CASE WHEN delay IS NULL THEN 'none' WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN '0'
                         WHEN delay <= 2 THEN '1-2' WHEN delay <= 5 THEN '3-5' WHEN delay <= 10 THEN '6-10'
                         WHEN delay <= 30 THEN '11-30' ELSE '31+' END AS bucket
      FROM ({Q.DISTINCT_KNOWN}))
GROUP BY vtype, bucket"""

DELAY_PIVOT_TYPE_BY_HOUR_SQL = f"""
SELECT CAST(h.h AS INTEGER) AS hour_of_day,
       """ + ",\n       ".join(
    f"avg(delay) FILTER (vtype = {t}) AS t{t}" for t in KNOWN_TYPES) + f"""
FROM range(24) h(h) LEFT JOIN (SELECT * FROM ({Q.DISTINCT_ACTIVE}) WHERE lastupdate IS NOT NULL
                               AND delay IS NOT NULL) r
  ON hour(epoch_ms(r.lastupdate)) = h.h
GROUP BY h.h"""

DELAY_OUTLIER_REPORTS_SQL = f"""
WITH r AS (SELECT * FROM ({Q.DISTINCT_ACTIVE}) WHERE delay IS NOT NULL),
     s AS (SELECT lineid, avg(delay) AS m, stddev_pop(delay) AS sd FROM r GROUP BY lineid)
SELECT objectid, id, r.lineid, delay, (delay - m) / sd AS zscore
FROM r JOIN s ON r.lineid IS NOT DISTINCT FROM s.lineid
WHERE sd > 0 AND delay > m + 3 * sd"""

TOP3_DELAYED_PER_TYPE_SQL = f"""
SELECT vtype, id, peak_delay, CAST(rank AS INTEGER) AS rank FROM (
  SELECT vtype, id, max(delay) AS peak_delay, rank() OVER (PARTITION BY vtype ORDER BY max(delay) DESC) AS rank
  FROM ({Q.KNOWN}) WHERE id IS NOT NULL AND delay IS NOT NULL GROUP BY vtype, id)
WHERE rank <= 3"""

ROLLING_DELAY_BY_LINE_30MIN_SQL = f"""
SELECT epoch_ms(w * 300000) AS window_start, lineid, count(*) AS reports,
       count(DISTINCT id) AS vehicles, avg(delay) AS avg_delay
FROM (SELECT *, unnest(range(lastupdate // 300000 - 5, lastupdate // 300000 + 1)) AS w
      FROM ({Q.DISTINCT_ACTIVE}) WHERE lastupdate IS NOT NULL)
GROUP BY w, lineid"""
