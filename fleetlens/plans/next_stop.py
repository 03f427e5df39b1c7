"""Predict how soon vehicles reach their next stop, for displays at stops.

A report's answer is the time to the first later report of its trip that names another
stop.  Predictions use the report, when its vehicle came to the stop it is at and to the
one before, and what this vehicle, its line and its stop usually take.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.barrier import store
from fleetlens.operators.sequence import DEFAULT_BUCKET_MS, RUN_PREV, time_bucket, with_run_numbers
from fleetlens.plans import service
from fleetlens.plans.models import FORECAST_DAY, _ms
from fleetlens.session import fresh_dir
from fleetlens.sources import tables

#: What answers are summarised by, and the column that names it.
USUAL_BY = {"vehicle": "id", "line": "lineid", "stop": "laststopid"}
FEATURES = [*[f"usual_{kind}" for kind in USUAL_BY], "waited_s", "last_s", "hour", "weekday", "type", "late"]
USUAL_SCHEMA = "kind string, key string, usual_s double, answers long"
#: Answers that the median of all weighs against those of one vehicle, line or stop.
PRIOR_ANSWERS = 20


def next_stop_features(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Every report of a trip with its features and, where the trip goes on, ``answer_s`` and when that was known."""
    order = ["lastupdate", "objectid"]
    calls = with_run_numbers(service.trip_rows(reports).select("id", *order, "laststopid", *service.TRIP_FIELDS, "vtype", "delay"), ["id"], order,
                             time_bucket("lastupdate", bucket_ms), same=[*service.TRIP_FIELDS, "laststopid"], starts=service.starts_trip(),
                             name="call_no")
    rows = store(calls, "reports-at-stops")
    seen = F.struct(*order, "laststopid", *service.TRIP_FIELDS)
    at_stops = rows.groupBy("id", "call_no").agg(F.min(seen).alias("came"), F.max(seen).alias("left"))
    # A call belongs to the trip of the one before it unless its first report starts another.
    following = F.lead("came").over(Window.partitionBy("id").orderBy("call_no"))
    earlier = F.lag("came").over(Window.partitionBy("id").orderBy("call_no"))
    calls = at_stops.withColumns({"_next": following, "_earlier": earlier}).withColumnRenamed("left", RUN_PREV)
    new_trip = F.lit(False)
    for name in service.TRIP_FIELDS:
        new_trip = new_trip | ~F.col(f"_next.{name}").eqNullSafe(F.col(f"{RUN_PREV}.{name}"))
    ended = F.col(f"{RUN_PREV}.laststopid").cast("string") == F.col(f"{RUN_PREV}.finalstopid")
    silent = F.col("_next.lastupdate") - F.col(f"{RUN_PREV}.lastupdate") > service.MAX_SILENCE_MS
    same_trip = ~(new_trip | F.coalesce(ended, F.lit(False)) | silent) & (F.col("_next.laststopid") != F.col(f"{RUN_PREV}.laststopid"))
    answers = calls.select("id", "call_no", F.col("came.lastupdate").alias("came_ms"),
                           (F.col("came.lastupdate") - F.col("_earlier.lastupdate")).alias("last_ms"), F.when(same_trip, F.col("_next.lastupdate")).alias("known_ms"))
    time = F.timestamp_millis("lastupdate")
    return rows.join(answers, ["id", "call_no"]).select(
        "objectid", "lastupdate", "id", "lineid", "laststopid", "known_ms", ((F.col("known_ms") - F.col("lastupdate")) / 1000).alias("answer_s"),
        ((F.col("lastupdate") - F.col("came_ms")) / 1000).alias("waited_s"), F.hour(time).cast("double").alias("hour"),
        F.coalesce(F.col("last_ms") / 1000, F.lit(-1.0)).alias("last_s"), F.dayofweek(time).cast("double").alias("weekday"), F.coalesce("vtype", F.lit(-1)).cast("double").alias("type"),
        F.coalesce("delay", F.lit(0)).cast("double").alias("late"))


def _usual_times(train: DataFrame) -> DataFrame:
    """Median answer and number of answers per vehicle, line and stop, and of all."""
    figures = F.percentile_approx("answer_s", 0.5, 1000).alias("usual_s"), F.count("*").alias("answers")
    usual = train.agg(*figures).select(F.lit("all").alias("kind"), F.lit("").alias("key"), "usual_s", "answers")
    for kind, column in USUAL_BY.items():
        known = train.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("key")).agg(*figures)
        usual = usual.unionByName(known.select(F.lit(kind).alias("kind"), "key", "usual_s", "answers"))
    return usual


def _with_usual_times(rows: DataFrame, usual: DataFrame) -> DataFrame:
    """Add a feature per kind: the usual time, drawn towards that of all where there are few answers."""
    overall = float(usual.where("kind = 'all'").first()["usual_s"] or 0.0)
    for kind, column in USUAL_BY.items():
        drawn = (F.col("usual_s") * F.col("answers") + overall * PRIOR_ANSWERS) / (F.col("answers") + PRIOR_ANSWERS)
        known = usual.where(F.col("kind") == kind).select(F.col("key").alias("_key"), drawn.alias(f"usual_{kind}"))
        rows = rows.join(known, F.col(column).cast("string") == F.col("_key"), "left").drop("_key").fillna(overall, [f"usual_{kind}"])
    return rows


def next_stop_arrival_model(reports: DataFrame, output: str, test_day: str = FORECAST_DAY, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Learn from answers known before ``test_day`` and predict for that day's reports.

    The model is saved to ``<output>/model`` and ``<output>/usual_times``, its
    error and that of always giving the median answer to ``<output>/metrics``.
    """
    spark, start = reports.sparkSession, _ms(test_day)
    rows = store(next_stop_features(reports, bucket_ms), "next-stop-features")
    train = rows.where((F.col("lastupdate") < start) & (F.col("known_ms") < start))
    _usual_times(train).write.mode("errorifexists").parquet(f"{output}/usual_times")
    usual = spark.read.schema(USUAL_SCHEMA).parquet(f"{output}/usual_times")
    # Absolute loss moves a prediction by a tenth at most per tree, which suits logarithms, not seconds.
    trees = GBTRegressor(featuresCol="features", labelCol="log_answer", lossType="absolute", maxIter=30, maxDepth=5, minInstancesPerNode=20, seed=7)
    examples = _with_usual_times(train, usual).withColumn("log_answer", F.log1p("answer_s"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(examples)
    model.write().save(f"{output}/model")
    test = rows.where((F.col("lastupdate") >= start) & (F.col("lastupdate") < start + 86_400_000))
    scored = store(_predict(model, usual, test), "next-stop-predictions")
    median = float(usual.where("kind = 'all'").first()["usual_s"])
    (scored.where("answer_s is not null")
           .agg(F.avg(F.abs(F.col("predicted_s") - F.col("answer_s"))).alias("test_mae"),
                F.avg(F.abs(F.lit(median) - F.col("answer_s"))).alias("baseline_mae"), F.count("*").alias("test_reports"))
           .write.mode("errorifexists").json(f"{output}/metrics"))
    return scored.select("objectid", "predicted_s")


def _predict(model: PipelineModel, usual: DataFrame, rows: DataFrame) -> DataFrame:
    return model.transform(_with_usual_times(rows, usual)).select(
        "objectid", "answer_s", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_s"))


def predict_next_stop_arrivals(reports: DataFrame, model_dir: str, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Seconds to the next stop for each report, by a saved model; ``reports`` should reach back to the last arrival."""
    usual = reports.sparkSession.read.schema(USUAL_SCHEMA).parquet(f"{model_dir}/usual_times")
    return _predict(PipelineModel.load(f"{model_dir}/model"), usual, next_stop_features(reports, bucket_ms)).drop("answer_s")


def run_next_stop_arrival_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the first days and predict the last day's arrivals."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return next_stop_arrival_model(tables.vehicle_reports(spark, tables_dir), fresh_dir(spark, "next-stop"))
