"""Near-duplicate documents by banded MinHash with odd sketches.

A document is the set of its five-word shingles.  MinHash bands gather candidates.
Odd sketches sort them out: the MinHash samples are folded into a parity bitmap, and
the population count of two bitmaps' XOR estimates high similarities closely.  What
passes is confirmed on the full shingle sets (``similar_sets``).  Half of the samples make
the bands; the other half makes further bands, which split buckets that grow large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.similar_sets import set_ids, similar_groups, texts_of, word_lists
from fleetlens.llm.tokens import slices
from fleetlens.operators.barrier import TEXT_ROWS, store
from fleetlens.sources.tables import table_path

SHINGLE = 5
BANDS, ROWS = 24, 4
SAMPLES = 2 * BANDS * ROWS
SKETCH_BITS = 512
#: Pairs whose sketches put them below this are not looked at further: five deviations under the limit.
LEAST_ESTIMATE = 0.55

_random = np.random.default_rng(20)
FACTORS = _random.integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _random.integers(0, 1 << 63, SAMPLES, dtype=np.uint64)
STEP = np.uint64(0x100000001B3)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingle_sets(texts: list[str | None], size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each whole text's shingles of ``size`` words, A-Z in lower case.

    A text with fewer words has one shingle, all its words; one without words,
    or null, has none.
    """
    data = np.frombuffer(("\n" + "\n".join(t or "" for t in texts) + "\n").encode(), np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(~blank[1:] & blank[:-1]) + 1
    if not len(starts):
        return [np.empty(0, np.uint64)] * len(texts)
    sizes = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1 - starts
    codes = data[~blank].astype(np.uint64)
    codes += np.where((codes >= 65) & (codes <= 90), np.uint64(33), np.uint64(1))
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    powers = np.cumprod(np.full(sizes.max(), STEP, np.uint64))
    words = _mix(np.add.reduceat(codes * powers[np.arange(len(codes)) - np.repeat(first, sizes)], first))
    ends = np.cumsum([len(t.encode()) + 1 if t else 1 for t in texts])
    edges = np.searchsorted(starts, np.concatenate([[0], ends]) + 1)
    out = []
    for a, b in zip(edges[:-1], edges[1:]):
        own = words[a:b]
        width = min(size, len(own))
        hashed = np.full(max(0, len(own) - width + 1) if width else 0, width, np.uint64)
        for i in range(width):
            hashed = hashed * STEP + own[i:len(own) - width + 1 + i]
        out.append(np.unique(_mix(hashed)))
    return out


def fingerprints(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys, first those for candidates, and odd sketch (as 64-bit words) of each non-empty set."""
    joined = np.concatenate(sets)
    edges = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    samples = np.empty((len(sets), SAMPLES), np.uint64)
    for i in range(SAMPLES):
        samples[:, i] = np.minimum.reduceat((joined * FACTORS[i] + TERMS[i]) >> np.uint64(32), edges)
    banded = samples.reshape(len(sets), 2 * BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, 2 * BANDS + 1, dtype=np.uint64), (len(sets), 2 * BANDS)).copy()
    for i in range(ROWS):
        keys = _mix(keys * STEP + banded[:, :, i])
    places = _mix(samples * np.uint64(SAMPLES) + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    places = places.astype(np.int64) + np.arange(len(sets))[:, None] * SKETCH_BITS
    odd = (np.bincount(places.ravel(), minlength=len(sets) * SKETCH_BITS) & 1).astype(np.uint8)
    return keys.view(np.int64), np.packbits(odd).reshape(len(sets), -1).view(np.int64)


def most_odd_bits(similarity: float) -> int:
    """Bits in which the sketches of two sets of this similarity differ, on average."""
    return round(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=1 << 20):
        sets = shingle_sets(batch.column("text").to_pylist())
        keys, sketches = np.zeros((len(sets), 2 * BANDS), np.int64), np.zeros((len(sets), SKETCH_BITS // 64), np.int64)
        full = [i for i, s in enumerate(sets) if len(s)]
        if full:
            keys[full], sketches[full] = fingerprints([sets[i] for i in full])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(set_ids(sets)),
             word_lists(keys[:, :BANDS].copy()), word_lists(keys[:, BANDS:].copy()), word_lists(sketches)],
            ["doc_id", "n_shingles", "set_id", "keys", "finer", "sketch"])


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union, and whatever those link to.

    Returns per row doc_id, n_shingles, component_id (smallest doc_id of the
    group) and kept (true for that document alone).  Null texts and texts
    without words have no shingles and are linked with nothing; rows that
    repeat a doc_id with another text are texts of their own; an empty table
    gives no rows; other columns are ignored.
    """
    shape = "doc_id long, n_shingles long, set_id long, keys array<long>, finer array<long>, sketch array<long>"
    described = store(texts_of(docs).mapInArrow(_describe, shape), "sketches", TEXT_ROWS)
    groups = similar_groups(docs, described, shingle_sets, lambda smaller: smaller * 0 + most_odd_bits(LEAST_ESTIMATE), percent)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each_group(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose document stands for its group."""
    dropped = near_duplicate_groups(docs, percent).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    dropped = store(dropped, "dropped-copies")
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


def document_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")))
