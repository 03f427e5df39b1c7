"""Structured Streaming versions of the continuous jobs.

Every job takes a streaming DataFrame (for example a file source over the
folder where the collector lands new archive files or downloads) and starts a
query with a checkpoint location, so a stopped job resumes where it left
off.  ``trigger`` is passed through to ``DataStreamWriter.trigger``: use
``{"processingTime": "1 minute"}`` for a long-running job or
``{"availableNow": True}`` to process what has landed and stop.

Lateness is decided per row from the data itself (a report downloaded more
than 30 minutes after its time is late), so the results do not depend on
how the input is split into micro-batches.  The watermark is set a second
longer than that rule, so a row that is not late is never dropped by it as
long as downloads land in order; it only bounds how long window state is
kept.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from fleetlens.plans.jobs import CurrentPositions
from fleetlens.sources import feed, tables

LATE_AFTER = "30 minutes"
WATERMARK_DELAY = "1801 seconds"

REPORT_VALUE_COLUMNS = ["id", "vtype", "lat", "lng", "bearing", "delay", "laststopid", "isinactive",
                        "lastupdate", "objectid"]


def _landing(spark: SparkSession, schema: T.StructType, path: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)


def archive_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Archive files landing under ``path`` (a folder or glob), oldest first."""
    return _landing(spark, tables.REPORT_SCHEMA, path, files_per_batch)


def documents_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Saved downloads landing under ``path`` (a folder or glob), oldest first."""
    return _landing(spark, tables.DOCUMENT_SCHEMA, path, files_per_batch)


def _timed(stream: DataFrame) -> DataFrame:
    """Rows with an event time, the watermark, and late rows removed."""
    event_time = F.timestamp_millis("lastupdate")
    timed = (stream.where(F.col("lastupdate").isNotNull())
                   .withColumn("event_time", event_time)
                   .withWatermark("event_time", WATERMARK_DELAY))
    return timed.where(F.col("fetched_at") <= F.col("event_time") + F.expr(f"INTERVAL {LATE_AFTER}"))


def active_vehicles_by_window(stream: DataFrame, length: str = "5 minutes") -> DataFrame:
    """Active vehicles and reports per event-time window and type.

    Distinct vehicles are the size of the window's id set (state per window
    is bounded by the fleet).  In append mode each window is emitted once,
    when the watermark passes its end.
    """
    rows = _timed(stream).where(F.col("isinactive") == "false")
    agg = rows.groupBy(F.window("event_time", length), "vtype").agg(
        F.size(F.collect_set("id")).cast("long").alias("vehicles"),
        F.count(F.lit(1)).alias("reports"))
    return agg.select(F.col("window.start").alias("window_start"), "vtype", "vehicles", "reports")


def delay_alerts(stream: DataFrame, length: str = "10 minutes", threshold: float = 10.0) -> DataFrame:
    """Lines whose mean delay over an event-time window exceeds ``threshold``."""
    rows = _timed(stream).where((F.col("isinactive") == "false") & F.col("delay").isNotNull())
    agg = rows.groupBy(F.window("event_time", length), "lineid").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("delay").alias("avg_delay"),
        F.size(F.collect_set("id")).cast("long").alias("vehicles"))
    return (agg.where(F.col("avg_delay") > threshold)
               .select(F.col("window.start").alias("window_start"), "lineid", "reports", "avg_delay",
                       "vehicles"))


def start_append(frame: DataFrame, output: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append the stream's final rows to Parquet files under ``output``."""
    return (frame.writeStream.outputMode("append").format("parquet")
                 .option("path", output).option("checkpointLocation", checkpoint)
                 .trigger(**trigger).start())


# --------------------------------------------------------------------------
# Deduplication with bounded state

DEDUPE_COLUMNS = ["objectid", "id", "vtype", "lat", "lng", "bearing", "delay", "laststopid",
                  "isinactive", "lastupdate", "fetched_at"]
DEDUPE_SCHEMA = T.StructType([
    T.StructField("objectid", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("vtype", T.LongType()), T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()), T.StructField("bearing", T.DoubleType()),
    T.StructField("delay", T.LongType()), T.StructField("laststopid", T.LongType()),
    T.StructField("isinactive", T.StringType()), T.StructField("lastupdate", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])
_DEDUPE_STATE = T.StructType([T.StructField("objectids", T.ArrayType(T.LongType())),
                              T.StructField("last_emitted_us", T.ArrayType(T.LongType()))])


def _dedupe_bucket(window_us: int):
    def emit(key, batches, state):
        last = dict(zip(*state.get)) if state.exists else {}
        parts = [] if state.hasTimedOut else list(batches)
        out = None
        if parts:
            rows = pd.concat(parts, ignore_index=True)
            rows["_us"] = pd.to_datetime(rows["fetched_at"], utc=True).astype("int64") // 1000
            rows = rows.sort_values(["_us", "snapshot_id"], kind="stable")
            keep = []
            for i, objectid, us in zip(rows.index, rows["objectid"].tolist(), rows["_us"].tolist()):
                report = None if pd.isna(objectid) else int(objectid)
                if report not in last or us - last[report] > window_us:
                    keep.append(i)
                    last[report] = us
            out = rows.loc[keep, DEDUPE_COLUMNS]
        open_from = state.getCurrentWatermarkMs() * 1000 - window_us
        last = {report: us for report, us in last.items() if us >= open_from}
        if last:
            state.update((list(last), list(last.values())))
            state.setTimeoutTimestamp((max(last.values()) + window_us) // 1000 + 1)
        elif state.exists:
            state.remove()
        if out is not None and len(out):
            yield out
    return emit


def dedupe_reports(stream: DataFrame, window_us: int = 600_000_000, delay: str = "5 minutes",
                   buckets: int = 1024) -> DataFrame:
    """Pass each report on once per ``window_us`` of download time.

    All vehicles of a poll share one fetched_at, and its files may arrive in
    several micro-batches, so rows up to ``delay`` behind the newest download
    are taken; choose it longer than the polls' interval.

    A row is emitted unless a row with its objectid was emitted at most
    ``window_us`` earlier (by fetched_at).  Reports are dealt to ``buckets``
    by a hash of their objectid, and each bucket is handled in one call per
    micro-batch; a busier feed needs more of them.  A bucket's state is the
    time of each report's last emitted row.  Times that the watermark on
    fetched_at has passed by ``window_us`` are dropped, so state stays bounded
    by the reports of the last ``window_us`` and ``delay``.  The number of
    buckets must stay the same for a checkpoint's lifetime.
    """
    bucket = F.when(F.col("objectid").isNull(), -1).otherwise(F.pmod(F.xxhash64("objectid"), F.lit(buckets)))
    keyed = stream.withWatermark("fetched_at", delay).withColumn("_bucket", bucket)
    return keyed.groupBy("_bucket").applyInPandasWithState(
        _dedupe_bucket(window_us), DEDUPE_SCHEMA, _DEDUPE_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)


# --------------------------------------------------------------------------
# Current positions and feed ingestion (micro-batch writers)

def newest_reports_by_vehicle(stream: DataFrame) -> DataFrame:
    """Running newest report per vehicle (update mode: changed vehicles only).

    The newest report is the maximum of a struct leading with
    (lastupdate, objectid, download number); a null time orders first, so
    late and repeated rows never displace a newer report.
    """
    tie = ["snapshot_id"] if "snapshot_id" in stream.columns else []
    newest = F.max(F.struct("lastupdate", "objectid", *tie, *[c for c in REPORT_VALUE_COLUMNS
                                                               if c not in ("lastupdate", "objectid", "id")]))
    agg = stream.where(F.col("id").isNotNull()).groupBy("id").agg(newest.alias("_n"))
    return agg.select("id", *[F.col(f"_n.{c}").alias(c) for c in REPORT_VALUE_COLUMNS if c != "id"])


def start_current_positions(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict,
                            source: str = "stream") -> StreamingQuery:
    """Keep a table of each vehicle's newest report up to date.

    Each micro-batch's changed vehicles are merged into the versioned table
    (newer report wins, a tie keeps the stored row), which makes a replayed
    batch harmless.
    """
    spark = stream.sparkSession
    table = CurrentPositions(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, source)

    return (newest_reports_by_vehicle(stream).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).foreachBatch(merge).trigger(**trigger).start())


def start_feed_ingest(stream: DataFrame, output: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Flatten landing downloads under ``output`` and quarantine bad ones there.

    Each body is parsed once.  A micro-batch writes to a folder named after
    its batch id, parted by outcome, and replaces it, so a batch replayed
    after a failure leaves exactly one copy.
    """
    def ingest(batch: DataFrame, batch_id: int) -> None:
        (feed.split_outcomes(feed.classify_documents(batch))
             .write.mode("overwrite").partitionBy("outcome").parquet(f"{output}/batch={batch_id}"))

    return (stream.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(ingest).trigger(**trigger).start())


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """The flattened reports written so far by :func:`start_feed_ingest`."""
    return spark.read.parquet(output).where(F.col("outcome") == "reports").select(*feed.FLAT_COLUMNS)
