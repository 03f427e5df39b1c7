"""Bind a DataFrame query to the tables it reads: ``(spark, tables_dir)``."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources import tables

Runner = Callable[[SparkSession, str], DataFrame]

_READERS = {
    "reports": tables.vehicle_reports,
    "stops": tables.stops,
    "types": tables.vehicle_types,
    "documents": tables.feed_documents,
}


def reads(*names: str, **params) -> Callable[[Callable[..., DataFrame]], Runner]:
    """Make a runner that reads the named tables and passes them in order."""
    def wrap(fn: Callable[..., DataFrame]) -> Runner:
        @functools.wraps(fn)
        def run(spark: SparkSession, tables_dir: str) -> DataFrame:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            inputs = [_READERS[n](spark, tables_dir) for n in names]
            return fn(*inputs, **params)
        run.__name__ = f"run_{fn.__name__}"
        return run
    return wrap
