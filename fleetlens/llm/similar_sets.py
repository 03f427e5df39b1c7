"""Groups of similar shingle sets, found from keys that similar sets share.

Sets with a common key form a bucket of candidates.  A bucket pairs its members with
its first one only.  Pairs whose sketches differ too much are left out, and the rest is
confirmed on the full sets.  Members that still belong to different groups afterwards
are compared with each other inside their bucket, which returns no more links than it
takes to join groups.  So no bucket emits all its pairs, and none loses a connection.

Equal texts, and texts with equal sets, are one set throughout.  It is named by a 64-bit
hash: among ten billion sets about three pairs share one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tokens import slices
from fleetlens.operators.barrier import TEXT_ROWS, store
from fleetlens.operators.graph import connected_components

#: Members of a bucket that are compared in one group; larger buckets are compared block by block.
BLOCK_ROWS = 4096
#: Buckets of more blocks are split by further keys first, which costs a row per member and key.
MOST_BLOCKS = 16
#: Rows of small buckets that are handed to Python together.
GROUP_ROWS = 20_000

#: From the size of the smaller set (a number, an array or a column) to the most bits in which sketches may differ.
Limit = Callable


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """The number of each set of hashes, as int64."""
    sums = np.array([int(s.sum()) ^ int((s * (s >> np.uint64(7) | np.uint64(1))).sum()) for s in sets], np.uint64)
    return (sums ^ np.array([len(s) for s in sets], np.uint64)).view(np.int64)


def word_lists(rows: np.ndarray) -> pa.Array:
    """Rows of equal length as an Arrow list column."""
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32) if rows.size else np.zeros(len(rows) + 1, np.int32)
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def texts_of(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _full_sets(docs: DataFrame, wanted: DataFrame, sets_of: Callable[[list], list[np.ndarray]]) -> DataFrame:
    """``set_id`` and ``shingles`` of the wanted sets (set_id, doc_id), each from the text of one document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = sets_of(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(set_ids(sets)), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                             ["set_id", "shingles"])

    rows = texts_of(docs).join(store(wanted.select("doc_id").distinct(), "wanted-documents"), "doc_id", "left_semi")
    return store(rows.mapInArrow(run, "set_id long, shingles array<long>").dropDuplicates(["set_id"]), "shingles", TEXT_ROWS)


def _with_both(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """The pairs (src, dst) with the table's columns for both ends, named src_... and dst_..."""
    for end in ("src", "dst"):
        pairs = pairs.join(table.select([F.col(c).alias(end if c == "set_id" else f"{end}_{c}") for c in table.columns]), end)
    return pairs


def _differing_bits(a: str, b: str, words: int) -> Column:
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(words)), F.lit(0))


def _near_others(rows: pd.DataFrame, limit: Limit) -> Iterator[tuple[int, np.ndarray]]:
    """For each row the rows of its bucket, but of other groups, with near sketches; every pair comes once."""
    bits = np.stack(rows["sketch"].to_numpy()).view(np.uint64)
    sizes, all_labels = rows["n_shingles"].to_numpy(), rows["label"].to_numpy()
    for members in rows.groupby(["bucket", "low", "high"]).indices.values():
        labels = all_labels[members]
        values, counts = np.unique(labels, return_counts=True)
        done = np.zeros(len(members), bool)
        for label in values[np.argsort(counts, kind="stable")][:-1]:  # small groups against all the rest
            done |= labels == label
            rest = members[~done]
            for i in members[labels == label]:
                near = rest[np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1) <= limit(np.minimum(sizes[rest], sizes[i]))]
                if len(near):
                    yield i, near


def _joining_links(rows: pd.DataFrame, limit: Limit, percent: int) -> pd.DataFrame:
    """Links between groups, confirmed on full sets; none within what is joined already."""
    ids, joined = rows["set_id"].to_numpy(), rows["label"].to_numpy().copy()
    sizes = rows["n_shingles"].to_numpy()
    edges = np.concatenate([[0], np.cumsum(sizes)])
    numbers = np.unique(np.concatenate(rows["shingles"].to_numpy()), return_inverse=True)[1]
    own, links = np.zeros(len(numbers) + 1, bool), []
    for i, near in _near_others(rows, limit):
        near = near[joined[near] != joined[i]]
        if not len(near):
            continue
        own[numbers[edges[i]:edges[i + 1]]] = True
        shared = np.array([np.count_nonzero(own[numbers[edges[j]:edges[j + 1]]]) for j in near])
        own[numbers[edges[i]:edges[i + 1]]] = False
        for j in near[100 * shared >= percent * (sizes[i] + sizes[near] - shared)]:
            if joined[j] != joined[i]:
                joined[joined == joined[j]] = joined[i]
                links.append((ids[i], ids[j]))
    return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")


def _mixed(placed: DataFrame) -> DataFrame:
    """Members (bucket, set_id, label) of buckets that hold several groups; of equal buckets only one."""
    content = placed.groupBy("bucket").agg(F.min("label").alias("a"), F.max("label").alias("b"), F.count("*").alias("size"),
                                           F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("content"))
    chosen = content.where("a < b").groupBy("size", "content").agg(F.min("bucket").alias("bucket"))
    return placed.join(chosen.select("bucket", "size"), "bucket")


def _comparison_groups(placed: DataFrame, described: DataFrame) -> DataFrame:
    """Mixed members with the group in which they are compared: ``unit``, and ``bucket``, ``low``, ``high`` inside it.

    A bucket beyond ``BLOCK_ROWS`` is compared block by block; each pair of
    blocks is a unit.  Beyond ``MOST_BLOCKS`` blocks it is first split by its
    members' finer keys.
    """
    mixed = store(_mixed(placed), "mixed-buckets")
    most = MOST_BLOCKS * BLOCK_ROWS
    rows, large = mixed.where(F.col("size") <= most), mixed.where(F.col("size") > most)
    if not large.isEmpty():
        keys = described.select("set_id", "finer").join(store(large.select("set_id").distinct(), "large-buckets"), "set_id", "left_semi")
        keys = keys.select("set_id", F.explode("finer").alias("finer")).distinct()
        split = large.join(keys, "set_id").where("finer <> bucket").select(F.xxhash64("bucket", "finer").alias("bucket"), "set_id", "label")
        rows = rows.unionByName(_mixed(split))
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    rows = rows.select("bucket", "set_id", "label", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"), "size")
    units = mixed.count() // GROUP_ROWS + 1
    low, high = F.least("own", "other"), F.greatest("own", "other")
    unit = F.when(F.col("size") <= BLOCK_ROWS, F.pmod(F.xxhash64("bucket"), F.lit(units))).otherwise(F.xxhash64("bucket", low, high))
    return rows.select(unit.alias("unit"), "bucket", low.alias("low"), high.alias("high"), "set_id", "label")


def _gathered(near: DataFrame) -> DataFrame:
    """The near members regrouped so that full sets travel once.

    Similar sets meet in many buckets.  Buckets that overlap become one, unless
    it would hold more than ``BLOCK_ROWS`` sets; its members keep their buckets then.
    """
    key = ["unit", "bucket", "low", "high"]
    heads = near.groupBy(*key).agg(F.min("set_id").alias("src"))
    edges = near.join(heads, key).select("src", F.col("set_id").alias("dst")).distinct()
    overlap = connected_components(near.select(F.col("set_id").alias("id")), edges).select(F.col("id").alias("set_id"), F.col("label").alias("_all"))
    small = overlap.groupBy("_all").agg(F.count("*").alias("_sets")).where(F.col("_sets") <= BLOCK_ROWS).select("_all")
    placed = near.join(overlap, "set_id")
    joined = placed.join(small, "_all").select(
        F.col("_all").alias("unit"), F.col("_all").alias("bucket"), F.lit(0).alias("low"), F.lit(0).alias("high"),
        *[c for c in near.columns if c not in key]).dropDuplicates(["unit", "set_id"])
    return joined.unionByName(placed.join(small, "_all", "left_anti").select(near.columns))


def similar_groups(docs: DataFrame, described: DataFrame, sets_of: Callable[[list], list[np.ndarray]], limit: Limit,
                   percent: int) -> DataFrame:
    """Group the documents whose sets share at least ``percent`` of their union, and whatever those link to.

    ``described`` is a stored table with a row per document: doc_id, n_shingles,
    set_id, ``keys`` (similar sets share one), ``finer`` (keys that they share as
    well and that split large buckets) and ``sketch``.  ``sets_of`` gives the
    sets of texts.  Returns per row doc_id, n_shingles and component_id, the
    smallest doc_id of the group; a document without shingles is its own.
    """
    worded = described.where("n_shingles > 0")
    words = len(described.select("sketch").first()["sketch"]) if not described.isEmpty() else 0
    sets = store(worded.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "equal-sets")

    # Keys go through one shuffle; a bucket holds a set once for each of its equal texts.
    bucket = Window.partitionBy("bucket")
    members = worded.select(F.explode("keys").alias("bucket"), "set_id").withColumns(
        {"head": F.min("set_id").over(bucket), "last": F.max("set_id").over(bucket)})
    placed = store(members.where("head < last and set_id > head").select("bucket", "head", "set_id").distinct(), "buckets")
    pairs = placed.select(F.col("head").alias("src"), F.col("set_id").alias("dst")).distinct()

    def chosen(ids: DataFrame) -> DataFrame:
        return sets.join(ids.distinct(), "set_id", "left_semi")

    def ends(rows: DataFrame) -> DataFrame:
        return rows.select(F.explode(F.array("src", "dst")).alias("set_id"))

    candidates = store(chosen(ends(pairs)), "candidates")
    figures = store(worded.select("doc_id", "set_id", "n_shingles", "sketch").join(candidates, ["set_id", "doc_id"], "left_semi")
                          .drop("doc_id").dropDuplicates(["set_id"]), "candidate-sketches")
    bits, smaller = _differing_bits("src_sketch", "dst_sketch", words), F.least("src_n_shingles", "dst_n_shingles")
    near = store(_with_both(pairs, figures).where(bits <= limit(smaller)).select("src", "dst"), "near-pairs")
    shared = F.size(F.array_intersect("src_shingles", "dst_shingles"))
    union = F.size("src_shingles") + F.size("dst_shingles") - shared
    links = store(_with_both(near, _full_sets(docs, chosen(ends(near)), sets_of)).where(100 * shared >= percent * union)
                  .select("src", "dst"), "links")
    labels = connected_components(ends(links).withColumnRenamed("set_id", "id"), links).withColumnRenamed("id", "set_id")

    located = placed.join(labels, "set_id", "left").select("bucket", "set_id", F.coalesce("label", "set_id").alias("label"))
    groups = _comparison_groups(located, worded).join(figures, "set_id")

    def with_near_others(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(len(rows), bool)
        for i, others in _near_others(rows, limit):
            found[i] = found[others] = True
        return rows[found]

    def joining_links(rows: pd.DataFrame) -> pd.DataFrame:
        return _joining_links(rows, limit, percent)

    left = store(groups.groupBy("unit").applyInPandas(with_near_others, groups.schema), "near-members")
    left = _gathered(left)
    more = left.join(_full_sets(docs, chosen(left.select("set_id")), sets_of), "set_id").groupBy("unit").applyInPandas(
        joining_links, "src long, dst long")
    known = labels.select(F.col("set_id").alias("src"), F.col("label").alias("dst")).where("src <> dst")
    links = store(known.unionByName(more.distinct()), "all-links")
    labels = connected_components(ends(links).withColumnRenamed("set_id", "id"), links).withColumnRenamed("id", "set_id")

    # Groups of several sets take the smallest doc_id of all of them.
    joined = sets.join(labels, "set_id", "left").select("set_id", "doc_id", F.coalesce("label", "set_id").alias("label"))
    smallest = joined.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named = joined.join(smallest, "label").select("set_id", "component_id")
    return (described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
                     .join(named, "set_id", "left")
                     .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
