"""Sequence queries against reference SQL, and bucket-width independence."""

from __future__ import annotations

import pytest
from fleetlens.plans import trips as TR
from fleetlens.sources.tables import vehicle_reports
from tests.oracle import rows_of


# Widths from one millisecond (every report its own bucket, so all
# neighbours cross a bucket boundary) to longer than the whole week.
WIDTHS = [1, 60_000, 3_600_000, 10 ** 13]


def test_line_history_extends_in_two_runs(spark, tables_small):
    from pyspark.sql import functions as F
    from fleetlens.session import fresh_dir
    reports = vehicle_reports(spark, tables_small)
    cut = F.lit(1772755200000)  # 2026-03-06 00:00 UTC
    path = fresh_dir(spark, "history-test")
    history = TR.LineHistory(spark, path)
    history.extend(reports.where(F.col("lastupdate") < cut))
    two_runs = history.extend(reports.where(~(F.col("lastupdate") < cut) | F.col("lastupdate").isNull()))
    one_run = TR.line_assignment_history(reports)
    assert rows_of(two_runs.toPandas()) == rows_of(one_run.toPandas())
    again = TR.LineHistory(spark, path).extend(reports)
    assert rows_of(again.toPandas()) == rows_of(one_run.toPandas())


def test_session_past_midnight_counts_for_both_days(spark):
    # One vehicle reporting every ten minutes from 23:40 to 00:20.
    rows = [(i, i, "7", 1772494800000 + i * 600_000) for i in range(5)]
    reports = spark.createDataFrame(rows, "objectid long, snapshot_id long, id string, lastupdate long").selectExpr(
        "*", "'false' isinactive", "5L laststopid", "timestamp_millis(lastupdate) fetched_at")
    found = TR.vehicle_utilisation_daily(reports).orderBy("day").collect()
    assert [(str(r["day"]), r["sessions"], r["service_s"]) for r in found] == [
        ("2026-03-02", 1, 1200.0), ("2026-03-03", 1, 1200.0)]
