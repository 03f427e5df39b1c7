"""Answers and predictions of the next-stop model."""

from __future__ import annotations

from fleetlens.plans import next_stop
from fleetlens.session import fresh_dir
from fleetlens.sources.tables import vehicle_reports


def test_model_beats_the_median_and_can_be_reused(spark, tables_medium):
    reports, output = vehicle_reports(spark, tables_medium), fresh_dir(spark, "test-next-stop")
    got = {r.objectid: r.predicted_s for r in next_stop.next_stop_arrival_model(reports, output).collect()}
    metrics = spark.read.json(f"{output}/metrics").first()
    assert metrics.test_reports >= 1000 and metrics.test_mae < metrics.baseline_mae
    assert min(got.values()) >= 0
    again = {r.objectid: r.predicted_s for r in next_stop.predict_next_stop_arrivals(reports, output).collect()}
    assert all(again[i] == p for i, p in got.items())
