"""Token ids in Parquet: list columns laid out for selective reads.

Documents are dealt out by ranges of ``doc_id``, so each file holds one range
in ascending order.  Ids are dictionary-encoded, the ascending number columns
delta-encoded; small row groups and pages with page indexes let a reader fetch
a few documents, or the metadata alone, without the other ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tokens import crc32, encode, load_encoding, slices, vocabulary_path
from fleetlens.session import fresh_dir
from fleetlens.sources.tables import table_path

SCHEMA = "shard int, doc_id long, first long, n_tokens long, ids array<int>"


def write_token_table(docs: DataFrame, path: str, vocabulary: str, end_id: int, row_group_bytes: int = 32 << 20,
                      page_rows: int = 1000) -> None:
    """Write the token ids of every row's ``text``, ended by ``end_id``, in ascending ``doc_id`` order.

    Columns: ``shard`` (ascending with the ranges of doc_id), ``doc_id``,
    ``first`` (ids of the shard before this row), ``n_tokens`` and ``ids``.
    A null text counts as empty and holds the end id alone; rows that repeat a
    doc_id are all kept, ordered by text; other columns are not stored.  An
    existing folder is an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, shard, before = load_encoding(vocabulary), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4")
        for batch in slices(batches):
            ids = [np.concatenate([encode(encoding, t), end]) for t in batch.column("text").to_pylist()]
            sizes = np.array([len(i) for i in ids], np.int64)
            edges = np.concatenate([[0], np.cumsum(sizes)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), shard, np.int32)), batch.column("doc_id"), pa.array(before + edges[:-1]),
                 pa.array(sizes), pa.ListArray.from_arrays(edges.astype(np.int32), np.concatenate(ids).view(np.int32))],
                ["shard", "doc_id", "first", "n_tokens", "ids"])
            before += int(edges[-1])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    writer = ordered.mapInArrow(run, SCHEMA).write.option("compression", "zstd")
    options = {
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.block.size": row_group_bytes,
        "parquet.page.row.count.limit": page_rows,
        "parquet.enable.dictionary": "true",
        "parquet.enable.dictionary#doc_id": "false",
        "parquet.enable.dictionary#first": "false",
    }
    writer.options(**options).parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``start``: how many ids all documents before this one have.

    Only the shards' totals are summed up across files, one row per shard.
    """
    table = spark.read.schema(SCHEMA).parquet(path)
    totals = table.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    return (table.join(F.broadcast(offsets), "shard")
                 .select("doc_id", (F.col("_before") + F.col("first")).alias("start"), "n_tokens", "ids"))


def document_token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids, read the files back and return a checksum per document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    path = fresh_dir(spark, "token-ids")
    write_token_table(docs, path, vocabulary_path("byte_bpe_50k.json"), end_id=2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, edges = ids.values.to_numpy(), ids.offsets.to_numpy()
            sums = [crc32(values[a:b]) for a, b in zip(edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"),
                                              pa.array(np.diff(edges).astype(np.int64)), pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    stored = read_token_table(spark, path).select("doc_id", "start", "ids")
    return stored.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
