"""Operator behaviour that matters at scale: evaluate-once columns, unfinished
table versions, and results that hold when there is no input."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from fleetlens.operators import sequence
from fleetlens.operators.barrier import BATCH_ROWS, evaluate_once, store
from fleetlens.operators.versioned import VersionedTable
from fleetlens.plans import jobs, network, reports, trips
from fleetlens.session import fresh_dir
from fleetlens.sources import tables
from tests.oracle import rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_evaluate_once_keeps_rows_and_values(spark):
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    once = evaluate_once(df, y=F.col("x") + 1).where(F.col("y") > 5)
    assert sorted(r["y"] for r in once.collect()) == [7, 9, 11, 13, 15, 17, 19]
    assert "Generate" in _plan(once)


def test_unfinished_version_is_ignored(spark):
    path = fresh_dir(spark, "versions-test")
    one = spark.range(3)
    VersionedTable(spark, path, one.schema).write_next(one)
    one.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/v000002")
    table = VersionedTable(spark, path, one.schema)
    assert table.table().count() == 3
    assert table.write_next(spark.range(5)).count() == 5 and table.version == 3


def test_empty_input_gives_the_fixed_rows(spark, tables_small):
    nothing = tables.feed_documents(spark, tables_small).limit(0)
    counts = {r.task: r.rows for r in jobs.run_all_reports(nothing, fresh_dir(spark, "empty-test")).collect()}
    assert counts == {f"task{i}": int(i == 2) for i in range(1, 7)}
    total = reports.direction_by_type_rollup(tables.vehicle_reports(spark, tables_small).limit(0)).collect()
    assert [tuple(r) for r in total] == [(None, True, 0, 0, 0, 0)]


def test_branching_line_lists_every_stop_once():
    edges = pd.DataFrame([("7", 1, 2, 9), ("7", 2, 3, 9), ("7", 2, 4, 5), ("7", 4, 5, 5), ("7", 8, 9, 1)],
                         columns=["lineid", "from_stop", "to_stop", "n"])
    assert network._order_line(edges)["stop_id"].tolist() == [1, 2, 3, 4, 5, 8, 9]


def test_late_report_splits_a_stored_stint(spark, tables_small):
    blank = {f.name: None for f in tables.REPORT_SCHEMA.fields}
    rows = [tuple((blank | {"id": "v", "lineid": line, "lastupdate": t, "objectid": t, "snapshot_id": t}).values())
            for t, line in ((1, "A"), (2, "A"), (5, "A"), (4, "B"))]
    history = trips.LineHistory(spark, fresh_dir(spark, "late-test"))
    history.extend(spark.createDataFrame(rows[:3], tables.REPORT_SCHEMA))
    got = history.extend(spark.createDataFrame(rows[3:], tables.REPORT_SCHEMA))
    assert [r.lineid for r in got.orderBy("stint_no").collect()] == ["A", "B", "A"]


def test_runs_sort_their_rows_once_for_both_windows(spark, tables_small, monkeypatch):
    stored = []
    monkeypatch.setattr(sequence, "store", lambda df, purpose: stored.append(df) or store(df, purpose))
    visits = trips.visits(tables.vehicle_reports(spark, tables_small))
    pieces = _plan(stored[0]).split("== Initial Plan ==")[0]
    assert pieces.count("Window [") == 2 and pieces.count("Sort [") == 2  # one for the windows, one for the aggregate
    assert "ShuffledHashJoin" in _plan(visits)


def test_python_gets_few_texts_at_a_time_while_they_are_stored(spark):
    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    usual = spark.conf.get(BATCH_ROWS)
    sizes = store(spark.range(1000, numPartitions=1).mapInArrow(count, "n long"), "batch-sizes", batch_rows=300)
    assert sorted(r["n"] for r in sizes.collect()) == [100, 300, 300, 300]
    assert spark.conf.get(BATCH_ROWS) == usual


def test_more_reports_make_more_tasks_of_visits_not_larger_ones(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(sequence, "store", lambda df, purpose: stored.append(store(df, purpose)) or stored[-1])
    monkeypatch.setattr(sequence, "TASK_ROWS", 50)
    archive = spark.range(1000).selectExpr("string(id div 1000) id", "'false' isinactive", "id * 60000 lastupdate", "id objectid", "id div 7 laststopid",
                                           "'1' lineid", "0L delay")
    found = trips.visits(archive).select("visit_no", "stop_id", "reports").collect()
    assert sorted(map(tuple, found)) == [(i + 1, i, min(7, 1000 - 7 * i)) for i in range(143)]
    assert len(stored[0].inputFiles()) == 21  # a file per task


def _one_vehicle(spark):
    """A made-up vehicle that reports every minute and is at the next stop after seven reports."""
    return spark.range(1000).selectExpr("'a' id", "'false' isinactive", "id * 60000 lastupdate", "id objectid", "id div 7 laststopid", "'1' lineid", "0L delay")


def _tasks(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_more_visits_make_more_tasks_that_pair_them(spark, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 5)
    moves = trips.transitions(trips.stored_visits(_one_vehicle(spark)))
    assert sorted(map(tuple, moves.select("from_stop", "to_stop", "gap_s").collect())) == [(i, i + 1, 60.0) for i in range(142)]
    assert _tasks(moves) > 8  # Spark's number of shuffle partitions here


def test_more_arrivals_make_more_tasks_that_order_them(spark, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 50)
    rows = spark.range(1000).selectExpr("id % 100 k", "id t")
    steps = sequence.with_previous(rows, ["k"], ["t"], ["t"], sequence.time_bucket("t", 500), "p", most_rows=1000)
    assert sorted((r.t, r.p and r.p.t) for r in steps.collect()) == [(t, t - 100 if t >= 100 else None) for t in range(1000)]
    assert _tasks(steps) > 16  # two parts of Spark's number of shuffle partitions


def test_rows_are_shuffled_without_a_copy_of_their_columns(spark):
    rows = spark.createDataFrame([(None, 1), (None, 900), ("a", 2), (None, 3), ("a", None)], "k string, t long")
    steps = sequence.with_previous(rows, ["k"], ["t"], ["t"], sequence.time_bucket("t", 500), "p")
    assert "struct(" not in _plan(steps).rsplit("Exchange", 1)[1]
    assert {(r.k, r.t, r.p and r.p.t) for r in steps.collect()} == {(None, 1, None), (None, 3, 1), (None, 900, 3), ("a", None, None), ("a", 2, None)}
    assert [r.p for r in steps.where("k = 'a' AND t = 2").collect()] == [(None,)]  # after a row without a time


def test_more_visits_make_more_tasks_that_sum_up_their_hours(spark, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 20)
    hours = trips.stop_dwell_times(_one_vehicle(spark))
    assert {(r.visits, r.vehicles) for r in hours.collect()} == {(1, 1)} and hours.count() == 143
    assert _tasks(hours) > 8
