"""Per-vehicle sequence windows that stay balanced under a hot key.

A plain ``Window.partitionBy("id").orderBy(time)`` sends every report of a
vehicle to one task.  One vehicle may send a third of all reports, so these
operators split each key's sequence into time buckets (``bucket``: a column
that never decreases along the order, such as ``lastupdate div 300000``) and
partition by (key, bucket).  The only cross-bucket information is carried by
small per-(key, bucket) summaries:

* :func:`with_previous` looks up the row before inside the bucket.  Only a
  bucket's first row looks further, to the last row of the bucket before it,
  and these rows (one per key and bucket) are dealt with by key.  The rows are
  read and shuffled once; the second part of the plan reuses that shuffle.
* :func:`run_summaries` aggregates runs of consecutive rows (visits,
  stints, sessions).  Each bucket is cut into pieces of runs as if nothing
  came before it, and the pieces are aggregated in place and stored with
  their first and last row.  Whether a bucket's first piece goes on with the
  run of the bucket before is settled on that small table.  The rows are
  read and shuffled once.
* :func:`with_run_numbers` keeps the rows and adds the number of their run: runs
  are counted inside each bucket, and the counts of earlier buckets are added.

The summaries grow with keys times time span, not with report volume, so a
denser feed only makes buckets fuller; choose the bucket width so that the
hottest key-bucket fits one task.  Keys may be null, and the null id stays one
sequence: windows take nulls as equal, and where tables are joined, keys are
wrapped in a struct, whose equality treats null fields as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.barrier import store

# Bucket of rows whose order column is null; they sort before every bucket.
_NULL_BUCKET = -(2 ** 62)
DEFAULT_BUCKET_MS = 300_000

#: Rows that a task puts in order, on average, where their number is known.
TASK_ROWS = 200_000

_KEY, _BUCKET, _LAST = "_seq_key", "_seq_bucket", "_seq_last"


def time_bucket(time: str = "lastupdate", width_ms: int = DEFAULT_BUCKET_MS) -> Column:
    """Bucket of an epoch-millisecond column; null times get the first bucket."""
    return F.coalesce(F.floor(F.col(time) / F.lit(width_ms)), F.lit(_NULL_BUCKET))


def _prepare(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    return (df.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]))
              .withColumn(_BUCKET, F.coalesce(bucket, F.lit(_NULL_BUCKET))))


def deal(df: DataFrame, most_rows: int | None, *by: Column | str) -> DataFrame:
    """Bring rows equal in ``by`` together, with a task for every :data:`TASK_ROWS` of ``most_rows``.

    ``most_rows`` is a number that ``df`` does not exceed: a task's memory then stays
    the same however long ``df`` grows.  Without it, ``df`` is left as it is and Spark's
    number of shuffle partitions counts.
    """
    return df if most_rows is None else df.repartition(most_rows // TASK_ROWS + 1, *by)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                  bucket: Column, name: str = "prev", most_rows: int | None = None) -> DataFrame:
    """Add ``name``: a struct of ``cols`` from the row before, in key order.

    ``order`` lists columns sorted ascending with nulls first and must make
    the order total up to identical rows.  The first row of a key gets null.
    ``most_rows`` sets the number of tasks (see :func:`deal`).
    """
    keys = list(keys)
    value = F.struct(*[F.col(c) for c in cols])
    in_bucket = Window.partitionBy(*keys, _BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    whole = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = df.withColumn(_BUCKET, F.coalesce(bucket, F.lit(_NULL_BUCKET)))
    # Left to the window, the shuffle would come after the struct is built and carry its columns twice.
    dealt = placed.repartition(*keys, _BUCKET) if most_rows is None else deal(placed, most_rows, *keys, _BUCKET)
    rows = dealt.withColumn(name, F.lag(value).over(in_bucket)).withColumn(_LAST, F.last(value).over(whole))
    # Both parts need the same columns below their windows, so Spark runs one shuffle for the two.
    inner = rows.where(F.col(name).isNotNull())
    before = F.lag(_LAST).over(Window.partitionBy(*keys).orderBy(_BUCKET))
    first = deal(rows.where(F.col(name).isNull()), most_rows, *keys).withColumn(name, before)
    return inner.unionByName(first).drop(_LAST, _BUCKET)


# Name of the previous row's struct inside :func:`run_summaries`, for
# ``starts`` conditions such as a time gap.
RUN_PREV = "_run_prev"


def _starts_run(same: Sequence[str], starts: Column | None) -> Column:
    """Whether a row begins a run, given the row before it as :data:`RUN_PREV`."""
    if not same and starts is None:
        raise ValueError("give same or starts")
    rule = F.lit(False) if starts is None else F.coalesce(starts, F.lit(False))
    if same:
        rule = rule | F.col(RUN_PREV).isNull()
    for c in same:
        rule = rule | ~F.col(c).eqNullSafe(F.col(f"{RUN_PREV}.{c}"))
    return rule


def run_summaries(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  aggregates: Sequence[tuple[str, Column, str]], same: Sequence[str] = (),
                  starts: Column | None = None, carry: Sequence[str] = (),
                  name: str = "run_no", most_rows: int | None = None) -> DataFrame:
    """One row per run of consecutive rows per key, with aggregates.

    By default a run starts at a key's first row and wherever a column of
    ``same`` differs from the previous row (null equals null).  ``starts``, a
    condition over the ``same``, ``order`` and ``carry`` columns of the row and
    of :data:`RUN_PREV` (the previous row as a struct, null on the first row),
    replaces that rule when ``same`` is empty and extends it otherwise.  Runs
    are numbered 1, 2, ... in order; rows before the first start have number 0.

    ``aggregates`` lists (output name, aggregate over rows, how pieces merge:
    "min", "max", "sum" or "union" for arrays of distinct values).  Returns the
    key columns, ``name`` and the aggregates.

    ``most_rows`` sets the number of tasks (see :func:`deal`).
    """
    rule = _starts_run(same, starts)
    seen = F.struct(*[F.col(c) for c in dict.fromkeys([*same, *order, *carry])])
    placed = F.struct(*[F.col(c) for c in order], seen.alias("_row"))
    in_order = [F.col(c).asc_nulls_first() for c in order]
    in_bucket = Window.partitionBy(_KEY, _BUCKET)

    rows = deal(_prepare(df, keys, bucket), most_rows, _KEY, _BUCKET).withColumn(RUN_PREV, F.lag(seen).over(in_bucket.orderBy(*in_order)))
    rows = rows.withColumn("_start", (F.col(RUN_PREV).isNull() | rule).cast("long"))
    # Copies of one report tie on ``order``; a range takes them together, so all are in the piece that one of them starts.
    # The order is that of the window above, so Spark sorts once for both.
    so_far = in_bucket.orderBy(*in_order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = store(rows.withColumn("_piece", F.sum("_start").over(so_far)).groupBy(_KEY, _BUCKET, "_piece").agg(
        F.min(placed).alias("_first_row"), F.max(placed).alias("_last_row"),
        *[expr.alias(out) for out, expr, _ in aggregates]), "run-pieces")

    # Only a bucket's first piece may belong to an earlier run.
    by_bucket = Window.partitionBy(_KEY).orderBy(_BUCKET)
    pieces = deal(pieces, most_rows, _KEY, _BUCKET)
    ends = pieces.groupBy(_KEY, _BUCKET).agg(F.max("_piece").alias("_pieces"), F.min("_first_row").alias("_first_row"),
                                             F.max("_last_row").alias("_last_row"))
    edges = (deal(ends, most_rows, _KEY).select(_KEY, _BUCKET, "_pieces", F.lag("_last_row._row").over(by_bucket).alias(RUN_PREV), "_first_row._row.*")
             .withColumn("_joined", (~rule).cast("long")))
    earlier = F.sum(F.col("_pieces") - F.col("_joined")).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1))
    offsets = edges.select(_KEY, _BUCKET, (F.coalesce(earlier, F.lit(0)) - F.col("_joined")).alias("_offset"))
    # Offsets are narrow, one per bucket: hashing them spares sorting the pieces.
    numbered = pieces.join(offsets.hint("shuffle_hash"), [_KEY, _BUCKET]).withColumn(name, F.col("_offset") + F.col("_piece"))
    merge = {"min": F.min, "max": F.max, "sum": F.sum,
             "union": lambda c: F.array_distinct(F.flatten(F.collect_list(c)))}
    merged = deal(numbered, most_rows, _KEY, name).groupBy(_KEY, name).agg(
        *[merge[how](F.col(out)).alias(out) for out, _, how in aggregates])
    return merged.select(*[F.col(f"{_KEY}.{k}").alias(k) for k in keys], name,
                         *[out for out, _, _ in aggregates])


def with_run_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, same: Sequence[str] = (),
                     starts: Column | None = None, carry: Sequence[str] = (), name: str = "run_no") -> DataFrame:
    """Add ``name``, the number (from 1) of the run that a row belongs to.

    Runs start as in :func:`run_summaries`.  ``order`` must make the order total.
    The rows are stored once with a mark where runs start.
    """
    seen = dict.fromkeys([*same, *order, *carry])
    linked = with_previous(df, keys, order, list(seen), bucket, RUN_PREV)
    start = F.col(RUN_PREV).isNull() | _starts_run(same, starts)
    marked = store(_prepare(linked.withColumn("_start", start.cast("long")).drop(RUN_PREV), keys, bucket), "marked-rows")
    earlier = Window.partitionBy(_KEY).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = marked.groupBy(_KEY, _BUCKET).agg(F.sum("_start").alias("_starts")).select(
        _KEY, _BUCKET, F.coalesce(F.sum("_starts").over(earlier), F.lit(0)).alias("_offset"))
    so_far = (Window.partitionBy(_KEY, _BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in order])
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (marked.join(offsets, [_KEY, _BUCKET]).withColumn(name, F.col("_offset") + F.sum("_start").over(so_far))
                  .drop(_KEY, _BUCKET, "_start", "_offset"))
