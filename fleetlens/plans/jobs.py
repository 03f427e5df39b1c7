"""Batch jobs that write results: the six-report job and table maintenance.

``run_six_reports`` is the project's main job: compute the six fleet
reports from one set of flattened reports and write each to
``<output>/task1`` .. ``task6`` as JSON lines, replacing earlier content.
The input is produced once (feed downloads flattened into a Parquet table,
or the archive projected to the columns the reports use) and read by all six
reports; a written table, unlike a cache, survives the loss of an executor.

``CurrentPositions`` maintains a table with each vehicle's newest report.
Every merge writes a new version of the table; a version is never modified
in place, so a failed merge leaves the previous version intact.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import active_known, newest_order
from fleetlens.operators.barrier import store
from fleetlens.operators.latest import first_per_key
from fleetlens.operators.versioned import VersionedTable
from fleetlens.plans import reports as R
from fleetlens.session import fresh_dir
from fleetlens.sources import feed, tables

# The six tasks: folder, report name, report function and the schema its
# JSON output is read back with.
TASKS = [
    ("task1", "southbound_by_bearing", R.southbound_by_bearing,
     "id string, lastupdate timestamp, vtype bigint, bearing double"),
    ("task2", "direction_counts_by_bearing", R.direction_counts_by_bearing,
     "south bigint, north bigint, west bigint, east bigint"),
    ("task3", "tram_last_stop", R.tram_last_stop,
     "vehicle_id string, lastupdate timestamp, laststopid bigint"),
    ("task4", "top_delayed_vehicles", R.top_delayed_vehicles,
     "id string, delay bigint, vtype bigint"),
    ("task5", "vehicles_by_last_stop", R.vehicles_by_last_stop,
     "last_stop bigint, vehicle_at_stop array<string>"),
    ("task6", "avg_delay_by_type", R.avg_delay_by_type,
     "vtype bigint, avg_delay double"),
]

# Columns the six reports read.
REPORT_COLUMNS = ["id", "vtype", "bearing", "lastupdate", "objectid", "laststopid", "delay",
                  "isinactive"]


def write_json(df: DataFrame, path: str) -> None:
    """Replace ``path`` with the rows as JSON lines, null fields included."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def run_six_reports(positions: DataFrame, output: str) -> DataFrame:
    """Write the six reports of ``positions`` and return rows written per task.

    The returned DataFrame reads the written folders back with each report's
    schema, so it counts what is on storage.
    """
    spark = positions.sparkSession
    counts = None
    for task, name, report, schema in TASKS:
        path = posixpath.join(output, task)
        write_json(report(positions), path)
        written = spark.read.schema(schema).json(path)
        row = written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(task).alias("task"), F.lit(name).alias("report"), "rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def run_all_reports(documents: DataFrame, output: str) -> DataFrame:
    """Read feed downloads, flatten them once, write the six reports.

    Each body is parsed once: flattened reports and rejected bodies (with
    their reason, verbatim) are written together to ``<output>/_flattened``,
    partitioned by outcome, and all six reports read its ``reports`` part.
    Like the task folders, ``_flattened`` is replaced on every run.
    """
    spark = documents.sparkSession
    staged = posixpath.join(output, "_flattened")
    outcomes = feed.split_outcomes(feed.classify_documents(documents))
    outcomes.write.mode("overwrite").partitionBy("outcome").parquet(staged)
    positions = (spark.read.schema(outcomes.schema).parquet(staged).where(F.col("outcome") == "reports")
                      .select(*feed.FLAT_COLUMNS))
    return run_six_reports(positions, output)


def quarantined(spark: SparkSession, output: str) -> DataFrame:
    """The rejected downloads of a :func:`run_all_reports` output folder."""
    staged = spark.read.parquet(posixpath.join(output, "_flattened"))
    return (staged.where(F.col("outcome") == "quarantine")
                  .select("doc_id", "file_name", "fetched_at", "reason", "body"))


def ingest_appended_downloads(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Flatten day files that hold one download per line; returns the reports with the ``day`` of their file.

    Everything is parsed once and written to ``output``, replacing it:
    reports by day under ``outcome=reports``, and lines that are no valid
    download, verbatim with file and reason, under ``outcome=quarantine``.
    """
    outcomes = feed.split_outcomes(feed.classify_documents(feed.read_day_files(spark, path)))
    outcomes = outcomes.withColumn("day", F.to_date("fetched_at"))
    outcomes.write.mode("overwrite").partitionBy("outcome", "day").parquet(output)
    stored = spark.read.schema(outcomes.schema).parquet(output).where(F.col("outcome") == "reports")
    return stored.select("day", *[name for name, _ in feed.ATTRIBUTE_TYPES])


def run_reports_on_day_files(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Write the six reports of every day file to ``<output>/<day>/task1`` .. ``task6`` and count their rows.

    The files are parsed once, into ``<output>/_flattened``; a day's reports read
    that day's part only, so they are the same whatever other files are given.
    """
    positions = ingest_appended_downloads(spark, path, posixpath.join(output, "_flattened"))
    counts = None
    for day in feed.days_of_files(spark, path):
        written = run_six_reports(positions.where(F.col("day") == day).drop("day"), posixpath.join(output, str(day)))
        written = written.select(F.lit(day).alias("day"), "task", "report", "rows")
        counts = written if counts is None else counts.unionByName(written)
    if counts is None:
        raise ValueError(f"no day files under {path}")
    return counts


def run_reports_on_archive(reports: DataFrame, output: str) -> DataFrame:
    """The six reports over the archive, reading it once.

    Every report starts from active rows of a listed type, so only those
    rows and the columns the reports use are kept, persisted for the six
    writes and released afterwards.  The writes happen here; the returned
    counts read the written folders, not the persisted rows.
    """
    cols = REPORT_COLUMNS + (["snapshot_id"] if "snapshot_id" in reports.columns else [])
    shared = active_known(reports.select(*cols)).persist()
    try:
        return run_six_reports(shared, output)
    finally:
        shared.unpersist()


# --------------------------------------------------------------------------
# Current positions

CURRENT_COLUMNS = ["id", "vtype", "lat", "lng", "bearing", "delay", "laststopid", "isinactive",
                   "lastupdate", "objectid", "source"]
CURRENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("vtype", T.LongType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType()),
    T.StructField("bearing", T.DoubleType()), T.StructField("delay", T.LongType()),
    T.StructField("laststopid", T.LongType()), T.StructField("isinactive", T.StringType()),
    T.StructField("lastupdate", T.LongType()), T.StructField("objectid", T.LongType()),
    T.StructField("source", T.StringType()),
])


def newest_per_id(rows: DataFrame) -> DataFrame:
    """Each id's newest row; on a full tie the row already stored wins."""
    order = [F.col("lastupdate").desc_nulls_last(), F.col("objectid").desc(),
             F.col("_stored").desc()]
    return first_per_key(rows, ["id"], order).drop("_stored")


def merge_current(current: DataFrame | None, batch: DataFrame, source: str) -> DataFrame:
    """The table after merging ``batch``: per id the newer of stored and new.

    Rows with a null id are skipped.  Merging the same batch twice gives the
    same table, and a late (older) report never replaces a newer one.  The
    batch is first reduced to its newest row per id (copies of one report
    settle by the latest download when the batch has download numbers).
    """
    batch = first_per_key(batch.where(F.col("id").isNotNull()), ["id"], newest_order(batch))
    new = (batch
                .withColumn("source", F.lit(source))
                .select(*CURRENT_COLUMNS).withColumn("_stored", F.lit(False)))
    if current is not None:
        new = current.select(*CURRENT_COLUMNS).withColumn("_stored", F.lit(True)).unionByName(new)
    return newest_per_id(new)


class CurrentPositions(VersionedTable):
    """A versioned table of each vehicle's newest report under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, CURRENT_SCHEMA)

    def merge(self, batch: DataFrame, source: str) -> DataFrame:
        return self.write_next(merge_current(self.table(), batch, source))


def upsert_current_positions(spark: SparkSession, archive: DataFrame, documents: DataFrame,
                             path: str) -> DataFrame:
    """Merge the archive, then the flattened downloads, into the table."""
    table = CurrentPositions(spark, path)
    table.merge(archive, "archive")
    return table.merge(feed.flatten_feed_documents(documents), "download")


# --------------------------------------------------------------------------
# Runners


def run_all_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-report job over the saved downloads, into a fresh folder."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return run_all_reports(tables.feed_documents(spark, tables_dir), fresh_dir(spark, "reports"))


def run_reports_on_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six reports over the archive, into a fresh folder."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return run_reports_on_archive(tables.vehicle_reports(spark, tables_dir),
                                  fresh_dir(spark, "archive-reports"))


def run_upsert_current_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return upsert_current_positions(spark, tables.vehicle_reports(spark, tables_dir),
                                    tables.feed_documents(spark, tables_dir),
                                    fresh_dir(spark, "current-positions"))


def flatten_to_table(documents: DataFrame, output: str) -> DataFrame:
    """Write reports and rejected bodies, parted by outcome, and return the reports."""
    outcomes = feed.split_outcomes(feed.classify_documents(documents))
    outcomes.write.mode("errorifexists").partitionBy("outcome").parquet(output)
    written = documents.sparkSession.read.schema(outcomes.schema).parquet(output)
    return written.where(F.col("outcome") == "reports").select(*feed.FLAT_COLUMNS)


def already_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``objectid`` values of incoming reports that the archive holds.

    The archive is searched for the incoming ids, which Spark sends to its
    tasks while they are few.  So a small load does not shuffle the archive.
    """
    ids = store(incoming.select("objectid").where("objectid IS NOT NULL").distinct(), "incoming-ids")
    return stored.select("objectid").join(ids, "objectid", "left_semi")


def load_downloads(documents: DataFrame, archive: str, output: str) -> DataFrame:
    """Add the reports of new downloads to the stored ``archive``, each once, and account for them per day.

    The archive has one row per ``objectid``; its rows stay as they are.  Of
    several new rows of a report the first download's is added.  Flattened
    rows and rejected downloads are kept under ``output``.  Rows without an
    ``objectid`` are rejected.  What is added is settled before the archive is
    touched, and loading the same downloads again adds nothing.
    """
    spark = documents.sparkSession
    incoming = flatten_to_table(documents, output)
    stored = spark.read.parquet(archive)
    columns = stored.columns
    fresh = (incoming.where(F.col("objectid").isNotNull())
                     .join(already_stored(incoming, stored), "objectid", "left_anti"))
    # A download may list a report twice; the hash settles which of its rows counts.
    added = store(first_per_key(fresh, ["objectid"], [F.col("fetched_at"), F.col("doc_id"), F.xxhash64(*columns)]), "added")
    day = F.to_date("fetched_at").alias("day")
    counts = incoming.groupBy(day).agg(F.count("*").alias("incoming"), F.count_if(F.col("objectid").isNull()).alias("rejected"))
    account = store(counts.join(added.groupBy(day).agg(F.count("*").alias("added")), "day", "left").select(
        "day", "incoming", F.coalesce("added", F.lit(0)).alias("added"),
        (F.col("incoming") - F.coalesce("added", F.lit(0)) - F.col("rejected")).alias("repeated"), "rejected"), "load-account")
    added.select(columns).write.mode("append").parquet(archive)
    return account


def quarantine_to_table(documents: DataFrame, output: str) -> DataFrame:
    """Write rejected downloads verbatim (body included) and list them."""
    classified = feed.classify_documents(documents)
    (classified.where(F.col("reason").isNotNull())
               .select("doc_id", "file_name", "fetched_at", "reason", "body")
               .write.mode("errorifexists").parquet(output))
    return documents.sparkSession.read.parquet(output).select("doc_id", "file_name", "fetched_at", "reason")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return tables.feed_documents(spark, tables_dir)


def run_flatten_feed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per position report of the valid saved downloads."""
    return flatten_to_table(_documents(spark, tables_dir), fresh_dir(spark, "flattened"))


def run_load_downloads_into_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the archive's distinct reports, then add those of the saved downloads."""
    documents = _documents(spark, tables_dir)
    archive = fresh_dir(spark, "archive")
    columns = [c for c in feed.FLAT_COLUMNS if c != "doc_id"]
    R.distinct_reports(tables.vehicle_reports(spark, tables_dir)).select(columns).write.parquet(archive)
    return load_downloads(documents, archive, fresh_dir(spark, "loaded"))


def run_quarantine_feed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid saved download with its reason; bodies kept verbatim in a side table."""
    return quarantine_to_table(_documents(spark, tables_dir), fresh_dir(spark, "quarantine"))


def run_feed_download_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of download: good, empty, limited and rejected downloads and their reports."""
    return feed.feed_download_audit(_documents(spark, tables_dir))


def run_document_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute names and JSON kinds that occur in the saved downloads."""
    return feed.document_schema_drift(_documents(spark, tables_dir))
