"""Best-fit packing of token sequences in bulk-synchronous rounds.

Pieces of one length are interchangeable, and so are gaps of one size.  The
rounds therefore work on two sorted tables that never hold more rows than a
sequence has tokens: how many pieces of each length are left, and which
sequences have how much room.  A round takes the longest length left, sweeps
the gaps upwards from the first that can hold it (its successor), hands places
to pieces by rank, updates the gaps and goes on; what finds no gap opens new
sequences.  Spark ranks the pieces of each length over all tasks and joins each
to its place, so no row passes through the driver.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tokens import crc32, encode, load_encoding, slices, vocabulary_path
from fleetlens.operators.barrier import TEXT_ROWS, store
from fleetlens.sources.tables import table_path

PLACES = "length int, from_rank long, to_rank long, first_sequence long, per_sequence long, base long"


def best_fit_places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as runs of ranks.

    A run says: pieces of ``length`` ranked ``from_rank`` up to (not with)
    ``to_rank`` go into the sequences from ``first_sequence`` on,
    ``per_sequence`` into each, the first of them at offset ``base``.  Every
    run uses up a length or a group of equal gaps, so the number of runs
    depends on ``capacity``, not on the number of pieces.
    """
    runs, gaps, sizes, opened = [], {}, [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                n = -(-left // (capacity // length))
                leave(capacity, opened, n)
                opened += n
                continue
            gap = sizes[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            each = min(gap // length, left)
            used = min(n, left // each)
            runs.append((length, rank, rank + used * each, first, each, capacity - gap))
            leave(gap - each * length, first, used)
            leave(gap, first + used, n - used)
            rank += used * each
            left -= used * each
    return runs


def tokenize_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Token pieces of at most ``capacity`` ids; only longer documents are cut, and the first piece takes the rest.

    Columns: doc_id, piece, start, length, ids_crc32, and for ranking the
    task (``shard``) and the piece's number among those of its length there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, shard, met = load_encoding(vocabulary), TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4")
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.concatenate([encode(encoding, text), end])
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, piece, a, b - a, crc32(ids[a:b]), shard, met[b - a]))
                    met[b - a] += 1
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(),
                                                          pa.int32(), pa.int64()])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "shard", "nth"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length int, ids_crc32 long, shard int, nth long")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Give every piece of every document a place in a sequence of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset;
    the pieces of a sequence follow each other from offset 0 without a gap.
    A null or empty text is one piece holding the end id; repeated rows are
    packed each; an empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = store(tokenize_pieces(docs, vocabulary, end_id, capacity), "pieces", TEXT_ROWS)
    tally = pieces.groupBy("length", "shard").count()
    counts = {r["length"]: r["n"] for r in tally.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = F.broadcast(spark.createDataFrame(best_fit_places(counts, capacity), PLACES))

    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tally.select("length", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    ranked = pieces.join(offsets, ["length", "shard"]).withColumn("rank", F.col("_before") + F.col("nth"))
    within = F.col("rank") - F.col("from_rank")
    return (ranked.alias("p")
            .join(places.alias("q"), (F.col("p.length") == F.col("q.length")) & (F.col("rank") >= F.col("from_rank"))
                  & (F.col("rank") < F.col("to_rank")))
            .select("doc_id", "piece", "start", F.col("p.length").cast("long").alias("length"), "ids_crc32",
                    (F.col("first_sequence") + F.floor(within / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("base") + within % F.col("per_sequence") * F.col("p.length")).alias("offset")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))
