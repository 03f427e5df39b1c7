"""Learned models: held-out error against the stated baselines, and the
hotspot assignment against a brute-force nearest-centre search."""

from __future__ import annotations

import numpy as np

from fleetlens.plans import models as M
from fleetlens.session import fresh_dir
from fleetlens.sources.tables import vehicle_reports


def test_delay_forecast_beats_line_mean(spark, tables_medium):
    out = fresh_dir(spark, "forecast-test")
    scored = M.delay_forecast_model(vehicle_reports(spark, tables_medium), out)
    assert scored.columns == ["objectid", "predicted_delay"]
    metrics = spark.read.json(f"{out}/metrics").first()
    assert metrics["test_reports"] == scored.count() > 0
    assert metrics["test_mae"] < metrics["baseline_mae"]
    reloaded = {r["objectid"]: r["predicted_delay"] for r in M.predict_delays(vehicle_reports(spark, tables_medium), out).collect()}
    assert all(abs(reloaded[r["objectid"]] - r["predicted_delay"]) < 1e-6 for r in scored.collect())


def test_type_classifier_beats_majority(spark, tables_medium):
    out = fresh_dir(spark, "classifier-test")
    scored = M.vehicle_type_classifier(vehicle_reports(spark, tables_medium), out)
    assert scored.columns == ["id", "day", "predicted_vtype"]
    metrics = spark.read.json(f"{out}/metrics").first()
    assert metrics["test_examples"] == scored.count() > 0
    assert metrics["accuracy"] > metrics["majority_share"]


def test_hotspots_assign_nearest_centre(spark, tables_small):
    assigned = M.hotspot_assignments(vehicle_reports(spark, tables_small), k=6).toPandas()
    centres = assigned.groupby("cluster")[["x", "y"]].mean()
    pts = assigned[["x", "y"]].to_numpy()
    d = ((pts[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    nearest = centres.index.to_numpy()[d.argmin(axis=1)]
    assert (nearest == assigned["cluster"].to_numpy()).mean() > 0.99
    summary = M.position_hotspot_clusters(vehicle_reports(spark, tables_small), k=6).collect()
    assert sum(r["reports"] for r in summary) == len(assigned)
