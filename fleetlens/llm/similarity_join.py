"""Join of documents with nearly the same words, by parity sketches.

Documents are sets of four-word shingles.  Similar sets have parts of their parity
sketches in common (``parity_sketches``); whole sketches that differ in more bits than the
sets may differ in elements rule candidates out, and the full sets decide.  Both bounds
are exact, so the join finds every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.near_duplicates import shingle_sets
from fleetlens.llm.parity_sketches import bitmaps, sketch_keys
from fleetlens.llm.similar_sets import set_ids, similar_groups, texts_of, word_lists
from fleetlens.llm.tokens import slices
from fleetlens.operators.barrier import store
from fleetlens.sources.tables import table_path

SHINGLE = 4
SKETCH_BITS = 2048


def join_similar(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose four-word shingles share at least ``percent`` of their union, with all they link to.

    Returns per row doc_id, n_shingles and component_id, the smallest doc_id
    that links lead to.  A text of fewer words is one shingle; null texts and
    texts without words have none and link with nothing.  Rows that repeat a
    doc_id with another text are texts of their own; an empty table gives no
    rows; other columns are ignored.
    """
    def sets_of(texts: list[str | None]) -> list[np.ndarray]:
        return shingle_sets(texts, SHINGLE)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1 << 20):
            sets = sets_of(batch.column("text").to_pylist())
            keys = pa.array([sketch_keys(s, percent).view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(set_ids(sets)), keys,
                 word_lists(bitmaps(sets, SKETCH_BITS))], ["doc_id", "n_shingles", "set_id", "keys", "sketch"])

    shape = "doc_id long, n_shingles long, set_id long, keys array<long>, sketch array<long>"
    described = store(texts_of(docs).mapInArrow(describe, shape), "parity-sketches")
    # Similar sets share two keys at least, so a key splits the bucket of another one.
    return similar_groups(docs, described.withColumn("finer", described["keys"]), sets_of,
                          lambda smaller: smaller * (100 - percent) / percent, percent)


def document_similarity_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document under the similarity join."""
    return join_similar(spark.read.parquet(table_path(tables_dir, "documents")))
