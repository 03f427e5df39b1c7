"""The tabular inputs: position archive, stop registry, vehicle type codes.

Tables are Parquet folders or files named after the table inside one
directory.  Each reader selects the declared columns so that Catalyst prunes
the scan to what the query needs and pushes filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The position archive: the 18 feed attributes under their feed names, plus
# the download number and time the row came from.
REPORT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("vtype", T.LongType()),
    T.StructField("ltype", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("bearing", T.DoubleType()),
    T.StructField("lineid", T.StringType()),
    T.StructField("linename", T.StringType()),
    T.StructField("routeid", T.StringType()),
    T.StructField("course", T.StringType()),
    T.StructField("lf", T.StringType()),
    T.StructField("delay", T.LongType()),
    T.StructField("laststopid", T.LongType()),
    T.StructField("finalstopid", T.StringType()),
    T.StructField("isinactive", T.StringType()),
    T.StructField("lastupdate", T.LongType()),
    T.StructField("objectid", T.LongType()),
    T.StructField("globalid", T.StringType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

ATTRIBUTE_NAMES = [f.name for f in REPORT_SCHEMA.fields[:18]]

STOP_SCHEMA = T.StructType([
    T.StructField("stop_id", T.LongType()),
    T.StructField("stop_name", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("parent_stop_id", T.LongType()),
])

VEHICLE_TYPE_SCHEMA = T.StructType([
    T.StructField("vtype", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("is_rail", T.BooleanType()),
])

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType) -> DataFrame:
    """Read one Parquet table and project it onto its declared columns.

    Columns of the declared type are selected as they are: a new name for each
    would keep Spark from seeing that two parts of a plan read the same rows.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*[f.name if df.select(f.name).schema[0].dataType == f.dataType else df[f.name].cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def vehicle_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vehicle_reports", REPORT_SCHEMA)


def stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stops", STOP_SCHEMA)


def vehicle_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vehicle_types", VEHICLE_TYPE_SCHEMA)


def feed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_documents", DOCUMENT_SCHEMA)
