"""Evaluate expensive columns once per row; store a table read twice.

When a later filter uses a computed column, Catalyst pushes the filter below
the projection and substitutes the column's expression into it, so an
expensive expression (such as parsing a whole JSON body) is evaluated once
for the filter and again for each other use.  A generator is not looked
through: emitting the computed columns from ``inline(array(struct(...)))``
(one output row per input row) makes them plain attributes for everything
above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import fresh_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: For ``store``, when rows hold whole texts.
TEXT_ROWS = 500


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with the given columns added, each computed once per row."""
    keep = [c for c in df.columns if c not in columns]
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select(*keep, F.inline(packed))


def store(df: DataFrame, purpose: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    For a result that several later steps read: Spark would otherwise
    recompute it (and its shuffles) once per reader.  The written table also
    cuts the lineage, so a lost executor does not send the work back to the
    start.

    ``batch_rows`` is the most rows that Python functions get at a time while
    ``df`` is written.  Spark and Python both hold a batch, and Spark's usual
    ten thousand rows are much memory when a row is a whole text.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    usual = spark.conf.get(BATCH_ROWS)
    if batch_rows and not 0 < int(usual) <= batch_rows:
        spark.conf.set(BATCH_ROWS, str(batch_rows))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, usual)
    return spark.read.parquet(path)
