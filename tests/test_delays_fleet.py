"""Delay and fleet queries against reference SQL, and the approximate ones
against exact answers within their stated error."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import delays as D
from fleetlens.plans import sql as Q
from tests.oracle import duck


@pytest.mark.parametrize("length,step", [(30, 5), (25, 10), (10, 10)])
def test_rolling_delay_repeats_sums_not_reports(spark, length, step):
    # Reports made up for the test: a vehicle that pauses, one without id, one without delays.
    minutes = {"a": [0, 1, 4, 12, 13, 47, 90], None: [3, 14, 15], "b": [2, 29, 30, 31]}
    rows = [(vehicle, "7", at * 60_000, None if vehicle == "b" else at) for vehicle, times in minutes.items() for at in times]
    reports = spark.createDataFrame([(*r, i, 1, "false") for i, r in enumerate(rows)],
                                    "id string, lineid string, lastupdate long, delay long, objectid long, snapshot_id long, isinactive string")
    found = D.rolling_delay_by_line(reports, f"{length} minutes", f"{step} minutes")
    expected = {}
    for start in range(-length // step * step, 100, step):
        inside = [r for r in rows if start <= r[2] // 60_000 < start + length]
        delays = [r[3] for r in inside if r[3] is not None]
        if inside:
            expected[start * 60] = (len(inside), len({r[0] for r in inside} - {None}), sum(delays) / len(delays) if delays else None)
    assert {r["s"]: (r["reports"], r["vehicles"], r["avg_delay"])
            for r in found.withColumn("s", F.unix_seconds("window_start")).collect()} == expected
    # Copies of every report for each of its windows would be an Expand below the counts by vehicle.
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()


def test_quantiles_within_rank_error(spark, table_sets):
    for tables_dir in table_sets:
        got = {r["vtype"]: r for r in D.run_approx_delay_quantiles_by_type(spark, tables_dir).collect()}
        con = duck(tables_dir)
        groups = con.execute(
            f"SELECT vtype, list(delay ORDER BY delay) FROM ({Q.DISTINCT_KNOWN}) "
            "WHERE delay IS NOT NULL GROUP BY vtype").fetchall()
        assert set(got) == {g[0] for g in groups}
        for vtype, values in groups:
            n = len(values)
            assert got[vtype]["n"] == n
            for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                v = got[vtype][col]
                positions = [i + 1 for i, x in enumerate(values) if x == v]
                assert positions, (vtype, col, v)
                target = math.ceil(q * n)
                assert positions[0] <= target + 0.01 * n and positions[-1] >= target - 0.01 * n


def _exact_hourly(spark, tables_dir):
    from pyspark.sql import functions as F
    from fleetlens.functions.columns import active_known, utc_hour
    from fleetlens.sources.tables import vehicle_reports
    rows = active_known(vehicle_reports(spark, tables_dir)).where(F.col("lastupdate").isNotNull())
    return rows.groupBy(utc_hour().alias("hour"), "vtype").agg(F.count_distinct("id").alias("vehicles"))
