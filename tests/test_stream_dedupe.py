"""Stream deduplication on small, uneven micro-batches."""

from __future__ import annotations

import datetime as dt

from fleetlens.session import fresh_dir
from fleetlens.sources import tables
from fleetlens.streaming import jobs as S

START = dt.datetime(2026, 3, 2, 12)


def test_polls_split_over_files_lose_no_report(spark):
    blank = {f.name: None for f in tables.REPORT_SCHEMA.fields}
    landing = fresh_dir(spark, "uneven-landing")

    def land(name, minute, objectids):
        rows = [tuple((blank | {"objectid": o, "snapshot_id": minute, "fetched_at": START + dt.timedelta(minutes=minute)}).values())
                for o in objectids]
        spark.createDataFrame(rows, tables.REPORT_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")

    # One poll in four files, a repeat within ten minutes, and one after them.
    for i, part in enumerate([[1, 2], [3], [4, 5, 6, None], [7, 8, 8]]):
        land(f"a{i}", 0, part)
    land("b", 5, [1, 9, None])
    land("c", 20, [1, 2])
    out, checkpoint = fresh_dir(spark, "uneven-out"), fresh_dir(spark, "uneven-checkpoint")
    stream = S.archive_stream(spark, f"{landing}/*", files_per_batch=1)
    S.start_append(S.dedupe_reports(stream, buckets=3), out, checkpoint, {"availableNow": True}).awaitTermination()
    got = [(r["objectid"], r["fetched_at"]) for r in spark.read.schema(S.DEDUPE_SCHEMA).parquet(out).collect()]
    late = START + dt.timedelta(minutes=20)
    expected = [(o, START) for o in [None, *range(1, 9)]] + [(9, START + dt.timedelta(minutes=5)), (1, late), (2, late)]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
