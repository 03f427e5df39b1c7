"""Day files with one download per line, in the library and from the command line."""

from __future__ import annotations

import json
import subprocess
import sys

from fleetlens.plans import jobs


def _download(*ids, **more):
    """A made-up download with a southbound report for each id."""
    features = [{"attributes": {"id": i, "vtype": 1, "bearing": 180, "isinactive": "false", "lastupdate": 1, "objectid": i, **more}} for i in ids]
    return json.dumps({"features": features}, ensure_ascii=False)


def test_only_line_feeds_end_lines_and_bad_lines_harm_no_other(spark, tmp_path):
    days = tmp_path / "days"
    days.mkdir()
    lines = [_download(1, linename="a\u2028b\x85"), '{"features": [', _download(2) + "\r", _download(3).replace("}, ", "},\r "), _download(4, 5)]
    (days / "2026-03-02.json").write_bytes("\n".join(lines).encode())
    (days / "2026-03-03.json").write_bytes((_download(6) + "\n" + _download(6) + "\n").encode())
    (days / "2026-03-04.json").write_bytes(b"")
    got = jobs.ingest_appended_downloads(spark, str(days), str(tmp_path / "out")).collect()
    assert sorted((str(r.day), r.id) for r in got) == [*(("2026-03-02", str(i)) for i in range(1, 6)), *[("2026-03-03", "6")] * 2]
    assert [r.linename for r in got if r.id == "1"] == ["a\u2028b\x85"]
    bad = spark.read.parquet(str(tmp_path / "out")).where("outcome = 'quarantine'").collect()
    assert [(r.body, r.reason, r.file_name.endswith("2026-03-02.json")) for r in bad] == [(lines[1], "unparseable", True)]

    rows = {(str(r.day), r.task): r.rows for r in jobs.run_reports_on_day_files(spark, str(days), str(tmp_path / "all")).collect()}
    assert len(rows) == 18 and rows["2026-03-02", "task1"] == 5 and rows["2026-03-03", "task1"] == 1
    assert [rows["2026-03-04", f"task{i}"] for i in range(1, 7)] == [0, 1, 0, 0, 0, 0]


def test_command_line_reads_one_download_per_line(tmp_path):
    path = tmp_path / "2026-03-02.json"
    path.write_text("\n".join([_download(1), "no download", _download(2)]), encoding="utf-8")
    command = [sys.executable, "-m", "fleetlens", "reports", "--day-files", str(path), "--output", str(tmp_path / "out"),
               "--conf", "spark.master=local[2]", "--conf", "spark.sql.shuffle.partitions=2"]
    subprocess.run(command, check=True, timeout=300, capture_output=True)
    written = [json.loads(line) for part in (tmp_path / "out/2026-03-02/task1").glob("part-*") for line in part.read_text().splitlines()]
    assert sorted(r["id"] for r in written) == ["1", "2"]
