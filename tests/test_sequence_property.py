"""The sequence operators against a brute-force version on random inputs.

Rows are made up for the test: a few keys (one of them null), times with
ties and nulls, and values that repeat, so runs, bucket boundaries and
null handling are all exercised.  Bucket widths range from one millisecond
(every row its own bucket) to more than the whole span.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.operators.sequence import RUN_PREV, run_summaries, time_bucket, with_previous
from fleetlens.sources.tables import REPORT_SCHEMA, vehicle_reports

ROW = st.tuples(
    st.sampled_from(["a", "b", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=40)),
    st.sampled_from([1, 2, None]),
)


def _in_order(rows, key):
    return sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or 0, r[3]))


def _runs(rows, starts):
    """(key, run number) -> ids of its rows, with ``starts(previous row or None, row)``."""
    out = {}
    for key in {r[0] for r in rows}:
        run, prev = 0, None
        for r in _in_order(rows, key):
            run += starts(prev, r)
            out.setdefault((key, run), set()).add(r[3])
            prev = r
    return out


def _summarised(df, bucket, **rule):
    runs = run_summaries(df, ["k"], ["t", "oid"], bucket, [
        ("n", F.count(F.lit(1)), "sum"), ("ids", F.collect_set("oid"), "union")], name="run", **rule).collect()
    assert all(r["n"] == len(r["ids"]) for r in runs)
    found = {(r["k"], r["run"]): set(r["ids"]) for r in runs}
    assert len(found) == len(runs)
    return found


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=30), width=st.sampled_from([1, 3, 10, 1000]))
def test_previous_and_runs_match_brute_force(spark, rows, width):
    data = [(k, t, v, oid) for oid, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t long, v long, oid long")
    bucket = time_bucket("t", width)
    prev = with_previous(df, ["k"], ["t", "oid"], ["v"], bucket, "p").select("oid", "p").collect()
    expected = {}
    for key in {r[0] for r in data}:
        seq = _in_order(data, key)
        expected |= {r[3]: (before and (before[2],)) for before, r in zip([None, *seq], seq)}
    assert len(prev) == len(data)
    assert {r["oid"]: r["p"] and tuple(r["p"]) for r in prev} == expected

    assert _summarised(df, bucket, same=["v"]) == _runs(data, lambda p, r: p is None or p[2] != r[2])
    # Only a 1 after something else starts a run, so a key may open with rows that belong to none.
    ones = (F.col("v") == 1) & (F.col(RUN_PREV).isNull() | ~F.col(f"{RUN_PREV}.v").eqNullSafe(F.lit(1)))
    assert _summarised(df, bucket, starts=ones, carry=["v"]) == _runs(
        data, lambda p, r: r[2] == 1 and (p is None or p[2] != 1))


def test_runs_read_their_input_once(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(100).selectExpr("'a' k", "id t", "id div 7 v", "id oid").write.parquet(path)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    df = spark.read.parquet(path)
    found = _summarised(df.mapInArrow(counted, df.schema), time_bucket("t", 10), same=["v"])
    assert len(found) == 15 and read.value == 100


def test_previous_rows_share_one_scan_and_shuffle(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(100).selectExpr("'a' k", "id t", "id * 2 v", "id oid").write.parquet(path)
    steps = with_previous(spark.read.parquet(path), ["k"], ["t", "oid"], ["v"], time_bucket("t", 10), "p")
    total = steps.groupBy().agg(F.sum(F.col("v") - F.col("p.v")).alias("total"))
    assert total.collect()[0]["total"] == 198
    final = total._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final and final.count("FileScan") == 1
