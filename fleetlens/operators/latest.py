"""Top row per key.

``row_number() = 1`` over a key window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each map
task sends at most one row per key.  A vehicle that sends a third of all
reports therefore costs one row per map task in the exchange, not a third of
the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                n: int = 1, rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each key under ``order`` (a total order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    return top_per_key(df, keys, order, 1)
