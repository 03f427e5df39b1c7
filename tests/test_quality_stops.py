"""Quality, maintenance and stop queries against reference SQL."""

from __future__ import annotations

import os

import pytest

from fleetlens.plans import quality as QA


def test_validation_writes_both_sets(spark, tables_small):
    from fleetlens.session import fresh_dir
    from fleetlens.sources.tables import vehicle_reports
    out = fresh_dir(spark, "validate-test")
    reports = vehicle_reports(spark, tables_small)
    flagged = QA.validate_vehicle_reports(reports, out).count()
    clean = spark.read.parquet(out).where("set = 'clean'").count()
    assert flagged + clean == reports.count()
    assert os.path.isdir(out.replace("file:", "") + "/set=quarantine")


def test_partition_rerun_replaces_only_its_days(spark, tables_small):
    from pyspark.sql import functions as F
    from fleetlens.session import fresh_dir
    from fleetlens.sources.tables import vehicle_reports
    out = fresh_dir(spark, "by-day-test")
    reports = vehicle_reports(spark, tables_small)
    full = {r["day"]: r["reports"] for r in QA.partition_archive_by_day(reports, out).collect()}
    first_day = min(full)
    one_day = reports.where(F.to_date("fetched_at") == F.lit(first_day))
    again = {r["day"]: r["reports"] for r in QA.partition_archive_by_day(one_day, out).collect()}
    assert set(again) == set(full)
    for day, n in full.items():
        if day != first_day:
            assert again[day] == n


def test_partition_rerun_of_any_day_keeps_each_report_once(spark):
    from fleetlens.session import fresh_dir
    columns = "objectid long, snapshot_id long, fetched_at string, id string, lastupdate long"
    # Report 1 is seen on both sides of midnight.
    reports = spark.createDataFrame([(1, 1, "2026-03-02 23:59:50", "7", 10), (1, 2, "2026-03-03 00:00:10", "7", 10),
                                     (2, 2, "2026-03-03 00:00:10", "8", 20), (3, 3, "2026-03-04 12:00:00", "7", 30)], columns)
    reports = reports.selectExpr("* except (fetched_at)", "timestamp(fetched_at) fetched_at", "1L vtype", "0D lat", "0D lng",
                                 "0D bearing", "0L delay", "5L laststopid", "'false' isinactive")
    out = fresh_dir(spark, "by-day-test")
    QA.partition_archive_by_day(reports, out)
    for day in ("2026-03-03", "2026-03-02", "2026-03-04", "2026-03-03"):
        days = QA.partition_archive_by_day(reports.where(f"date(fetched_at) = '{day}'"), out).collect()
        assert {str(r["day"]): r["reports"] for r in days} == {"2026-03-02": 1, "2026-03-03": 1, "2026-03-04": 1}
        assert sorted(r["objectid"] for r in spark.read.parquet(out).collect()) == [1, 2, 3]
