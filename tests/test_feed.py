"""Feed downloads: the Spark parser against a plain-Python reading of every
body, and the jobs that write results."""

from __future__ import annotations

import json
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from fleetlens.plans import jobs
from fleetlens.plans import reports as R
from fleetlens.session import fresh_dir
from fleetlens.sources import tables
from tests.oracle import rows_of


def kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def test_reports_on_archive_round_trip(spark, tables_odd):
    out = fresh_dir(spark, "archive-six-test")
    archive = tables.vehicle_reports(spark, tables_odd)
    result = {r["task"]: r["rows"] for r in jobs.run_reports_on_archive(archive, out).collect()}
    for task, name, report, schema in jobs.TASKS:
        written = spark.read.schema(schema).json(f"{out}/{task}")
        assert rows_of(written.toPandas()) == rows_of(report(archive).toPandas()), task
        assert result[task] == written.count()


def test_empty_input_gives_one_count_row(spark):
    empty = spark.createDataFrame([], tables.REPORT_SCHEMA)
    out = fresh_dir(spark, "empty-six-test")
    result = {r["task"]: r["rows"] for r in jobs.run_reports_on_archive(empty, out).collect()}
    assert result == {"task1": 0, "task2": 1, "task3": 0, "task4": 0, "task5": 0, "task6": 0}
    assert R.direction_counts_by_bearing(empty).collect()[0].asDict() == dict(south=0, north=0, west=0, east=0)


def test_current_positions_reopens_latest_version(spark, tables_small):
    path = fresh_dir(spark, "current-reopen")
    archive = tables.vehicle_reports(spark, tables_small)
    first = jobs.CurrentPositions(spark, path)
    first.merge(archive, "archive")
    reopened = jobs.CurrentPositions(spark, path)
    assert reopened.version == 1
    assert reopened.table().count() == first.table().count()


def test_a_small_load_does_not_shuffle_the_archive(spark, tables_medium):
    stored = tables.vehicle_reports(spark, tables_medium)
    found = jobs.already_stored(stored.limit(50), stored)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
