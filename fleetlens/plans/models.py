"""Learned models: delay forecast, vehicle-type classifier, position hotspots.

Training and scoring run as Spark ML pipelines over features built with
DataFrame operations; a vehicle's history comes from the skew-safe
sequence operators.  Models and their error figures are saved under an
output folder for reuse.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import is_active, millis_timestamp, utc_day
from fleetlens.functions.geo import EARTH_RADIUS_M, haversine
from fleetlens.operators.barrier import store
from fleetlens.operators.latest import first_per_key
from fleetlens.operators.sequence import DEFAULT_BUCKET_MS, time_bucket, with_previous
from fleetlens.plans.reports import distinct_reports
from fleetlens.plans.runner import reads
from fleetlens.plans.trips import distance_travelled_per_vehicle_day
from fleetlens.session import fresh_dir
from fleetlens.sources import tables

FORECAST_DAY = "2026-03-08"
CLASSIFIER_TEST_FROM = "2026-03-07"


def _ms(day: str) -> int:
    return int(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


# --------------------------------------------------------------------------
# Delay forecast


def delay_features(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Distinct active reports with a delay and their forecast features.

    History features come from the same vehicle's latest earlier instant
    (strictly smaller lastupdate): its mean delay and the time since it.
    Reports sharing an instant are reduced to one instant first, so a
    report never sees another report of the same moment.
    """
    rows = distinct_reports(reports).where(
        is_active() & F.col("delay").isNotNull() & F.col("lastupdate").isNotNull())
    instants = (rows.where(F.col("id").isNotNull())
                    .groupBy("id", "lastupdate").agg(F.avg("delay").alias("_d")))
    history = with_previous(instants, ["id"], ["lastupdate"], ["lastupdate", "_d"],
                            time_bucket("lastupdate", bucket_ms), "_prev")
    history = history.select("id", "lastupdate", F.col("_prev._d").alias("prev_delay"),
                             ((F.col("lastupdate") - F.col("_prev.lastupdate")) / 60000.0).alias("gap_min"))
    ts = millis_timestamp()
    feats = (rows.join(history, ["id", "lastupdate"], "left")
                 .withColumn("hour", F.hour(ts).cast("double"))
                 .withColumn("dow", F.dayofweek(ts).cast("double"))
                 .withColumn("has_prev", F.col("prev_delay").isNotNull().cast("double"))
                 .withColumn("prev_delay_f", F.coalesce("prev_delay", F.lit(0.0)))
                 .withColumn("gap_f", F.coalesce("gap_min", F.lit(-1.0)))
                 .withColumn("vtype_f", F.coalesce(F.col("vtype").cast("double"), F.lit(-1.0)))
                 .withColumn("line_key", F.coalesce("lineid", F.lit("<none>"))))
    return feats


def _line_means(train: DataFrame) -> DataFrame:
    """Mean delay per line; reports without a line have none of their own."""
    return train.where(F.col("lineid").isNotNull()).groupBy("line_key").agg(F.avg("delay").alias("line_mean"))


def delay_forecast_model(reports: DataFrame, output: str, test_day: str = FORECAST_DAY,
                         bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Train on reports before ``test_day``, predict that day's delays.

    Gradient-boosted trees (absolute loss) over hour, weekday, type, the
    line's training mean delay and the vehicle's previous delay and the time
    since it.  The
    fitted pipeline is saved to ``<output>/model``; the test error and the
    line-mean baseline's error to ``<output>/metrics``.
    """
    start, end = _ms(test_day), _ms(test_day) + 86_400_000
    feats = store(delay_features(reports, bucket_ms), "delay-features")
    train = feats.where(F.col("lastupdate") < start)
    test = feats.where((F.col("lastupdate") >= start) & (F.col("lastupdate") < end))
    overall = train.agg(F.avg("delay")).first()[0] or 0.0
    # A reloaded model needs these to score new reports; the row without a line is for all others.
    known = _line_means(train).unionByName(train.sparkSession.createDataFrame([(None, overall)], "line_key string, line_mean double"))
    known.write.mode("errorifexists").parquet(f"{output}/line_means")
    means = train.sparkSession.read.parquet(f"{output}/line_means").where("line_key is not null")
    train = train.join(means, "line_key", "left").withColumn("line_mean", F.coalesce("line_mean", F.lit(overall)))
    test = test.join(means, "line_key", "left").withColumn("line_mean", F.coalesce("line_mean", F.lit(overall)))
    assembler = VectorAssembler(
        inputCols=["prev_delay_f", "has_prev", "gap_f", "hour", "dow", "vtype_f", "line_mean"],
        outputCol="features")
    # Absolute loss: the score is mean absolute error, and delays have a long
    # tail, so the conditional median is the better target than the mean.
    gbt = GBTRegressor(featuresCol="features", labelCol="delay", lossType="absolute", maxIter=40,
                       maxDepth=5, seed=7)
    model = Pipeline(stages=[assembler, gbt]).fit(train.withColumn("delay", F.col("delay").cast("double")))
    model.write().save(f"{output}/model")
    scored = model.transform(test).select("objectid", "delay", "line_mean",
                                          F.col("prediction").alias("predicted_delay"))
    scored.write.mode("errorifexists").parquet(f"{output}/scored")
    scored = reports.sparkSession.read.parquet(f"{output}/scored")
    (scored.agg(F.avg(F.abs(F.col("predicted_delay") - F.col("delay"))).alias("test_mae"),
                F.avg(F.abs(F.col("line_mean") - F.col("delay"))).alias("baseline_mae"),
                F.count(F.lit(1)).alias("test_reports"))
           .write.mode("errorifexists").json(f"{output}/metrics"))
    return scored.select("objectid", "predicted_delay")


def predict_delays(reports: DataFrame, model_dir: str, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Delays of ``reports`` as the model saved by :func:`delay_forecast_model` predicts them.

    ``reports`` should reach back to each vehicle's previous report, whose delay is a feature.
    """
    known = reports.sparkSession.read.parquet(f"{model_dir}/line_means")
    overall = known.where("line_key is null").first()["line_mean"]
    feats = (delay_features(reports, bucket_ms).join(known.where("line_key is not null"), "line_key", "left")
             .withColumn("line_mean", F.coalesce("line_mean", F.lit(overall))))
    return PipelineModel.load(f"{model_dir}/model").transform(feats).select(
        "objectid", F.col("prediction").alias("predicted_delay"))


# --------------------------------------------------------------------------
# Vehicle type from daily movement


def daily_movement_features(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One example per (vehicle, UTC day) with movement features and label.

    label: the day's most frequent type code among 1..5 (ties to the smaller
    code), null when the day has none.  No feature reads the type.
    """
    rows = distinct_reports(reports).where(
        F.col("id").isNotNull() & F.col("lastupdate").isNotNull()
        & F.col("lat").isNotNull() & F.col("lng").isNotNull()).withColumn("day", utc_day())
    base = rows.groupBy("id", "day").agg(
        F.count(F.lit(1)).cast("double").alias("reports"),
        F.size(F.collect_set("laststopid")).cast("double").alias("stops"),
        F.size(F.collect_set("lineid")).cast("double").alias("lines"),
        F.avg("lat").alias("lat_mean"), F.avg("lng").alias("lng_mean"),
        F.coalesce(F.stddev_pop("lat"), F.lit(0.0)).alias("lat_sd"),
        F.coalesce(F.stddev_pop("lng"), F.lit(0.0)).alias("lng_sd"),
        F.coalesce(F.avg("delay"), F.lit(0.0)).alias("delay_mean"),
        F.coalesce(F.max("delay").cast("double"), F.lit(0.0)).alias("delay_max"))
    line_counts = (rows.where(F.col("lineid").isNotNull())
                       .groupBy("id", "day", "lineid").agg(F.count(F.lit(1)).alias("_n")))
    main_line = first_per_key(line_counts, ["id", "day"], [F.col("_n").desc(), F.col("lineid").asc()])
    type_counts = (rows.where(F.col("vtype").between(1, 5))
                       .groupBy("id", "day", "vtype").agg(F.count(F.lit(1)).alias("_n")))
    label = first_per_key(type_counts, ["id", "day"], [F.col("_n").desc(), F.col("vtype").asc()])
    km = distance_travelled_per_vehicle_day(reports, bucket_ms).select("id", "day", "km", "legs")
    return (base.join(main_line.select("id", "day", F.col("lineid").alias("main_line")), ["id", "day"], "left")
                .join(label.select("id", "day", F.col("vtype").alias("label")), ["id", "day"], "left")
                .join(km, ["id", "day"], "left")
                .withColumn("main_line", F.coalesce("main_line", F.lit("<none>")))
                .withColumn("km", F.coalesce("km", F.lit(0.0)))
                .withColumn("legs", F.coalesce(F.col("legs").cast("double"), F.lit(0.0))))


def vehicle_type_classifier(reports: DataFrame, output: str, test_from: str = CLASSIFIER_TEST_FROM,
                            bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Learn a vehicle's type from its daily movement; predict later days.

    A random forest over the day's main line (as a category), counts of
    reports, stops and lines, position spread, delays and distance.  Trained
    on labelled days before ``test_from``, evaluated on labelled days from
    it; model and accuracy figures are saved under ``output``.
    """
    cutoff = F.to_date(F.lit(test_from))
    examples = store(daily_movement_features(reports, bucket_ms).where(F.col("label").isNotNull()), "movement-features")
    train = examples.where(F.col("day") < cutoff)
    test = examples.where(F.col("day") >= cutoff)
    indexer = StringIndexer(inputCol="main_line", outputCol="line_ix", handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["line_ix", "reports", "stops", "lines", "lat_mean", "lng_mean", "lat_sd", "lng_sd",
                   "delay_mean", "delay_max", "km", "legs"], outputCol="features")
    # One bin per category: the lines of the training days and one for unseen ones.
    lines = train.agg(F.count_distinct("main_line")).first()[0]
    forest = RandomForestClassifier(featuresCol="features", labelCol="label_f", numTrees=60, maxDepth=10,
                                    maxBins=max(32, lines + 1), seed=11)
    model = Pipeline(stages=[indexer, assembler, forest]).fit(
        train.withColumn("label_f", F.col("label").cast("double")))
    model.write().save(f"{output}/model")
    scored = model.transform(test).select("id", "day", "label",
                                          F.col("prediction").cast("long").alias("predicted_vtype"))
    scored.write.mode("errorifexists").parquet(f"{output}/scored")
    scored = reports.sparkSession.read.parquet(f"{output}/scored")
    majority = (train.groupBy("label").count().orderBy(F.col("count").desc(), F.col("label")).first())
    majority_label = majority["label"] if majority else None
    (scored.agg(F.avg((F.col("predicted_vtype") == F.col("label")).cast("double")).alias("accuracy"),
                F.avg((F.col("label") == F.lit(majority_label)).cast("double")).alias("majority_share"),
                F.count(F.lit(1)).alias("test_examples"))
           .write.mode("errorifexists").json(f"{output}/metrics"))
    return scored.select("id", "day", "predicted_vtype")


# --------------------------------------------------------------------------
# Spatial hotspots


def hotspot_assignments(reports: DataFrame, k: int = 12, seed: int = 5) -> DataFrame:
    """Each valid distinct active position with its k-means hotspot.

    Positions are projected to a local plane (longitude scaled by the
    cosine of the mean latitude) so distances are comparable in both
    directions.  Columns: objectid, id, lat, lng, cluster, x, y (projected).
    """
    lat, lng = F.col("lat"), F.col("lng")
    rows = distinct_reports(reports).where(
        is_active() & lat.isNotNull() & lng.isNotNull() & ~((lat == 0) & (lng == 0))
        & lat.between(-90, 90) & lng.between(-180, 180))
    mean_lat = rows.agg(F.avg("lat")).first()[0] or 0.0
    scale = math.cos(math.radians(mean_lat))
    points = rows.select("objectid", "id", "lat", "lng", (F.col("lng") * F.lit(scale)).alias("x"),
                         F.col("lat").alias("y"))
    features = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=100,
                   tol=1e-9).fit(features)
    return model.transform(features).drop("features")


def position_hotspot_clusters(reports: DataFrame, k: int = 12, seed: int = 5) -> DataFrame:
    """Group valid reported positions into ``k`` hotspots with k-means.

    One row per hotspot: centre, reports, vehicles and mean distance of its
    reports to the centre.
    """
    assigned = hotspot_assignments(reports, k, seed)
    centres = assigned.groupBy("cluster").agg(F.avg("lat").alias("center_lat"), F.avg("lng").alias("center_lng"))
    with_centre = assigned.join(centres, "cluster")
    dist = haversine(F.col("lat"), F.col("lng"), F.col("center_lat"), F.col("center_lng"), EARTH_RADIUS_M)
    return (with_centre.groupBy("cluster", "center_lat", "center_lng")
                       .agg(F.count(F.lit(1)).alias("reports"), F.count_distinct("id").alias("vehicles"),
                            F.avg(dist).alias("mean_distance_m"))
                       .select(F.col("cluster").cast("long"), "center_lat", "center_lng", "reports",
                               "vehicles", "mean_distance_m"))


run_position_hotspot_clusters = reads("reports")(position_hotspot_clusters)


def run_delay_forecast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save and score the delay model into a fresh folder."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return delay_forecast_model(tables.vehicle_reports(spark, tables_dir), fresh_dir(spark, "delay-model"))


def run_vehicle_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save and score the type classifier into a fresh folder."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return vehicle_type_classifier(tables.vehicle_reports(spark, tables_dir), fresh_dir(spark, "type-model"))
