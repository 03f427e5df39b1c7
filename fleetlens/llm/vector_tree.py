"""Nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under one
leaf.  A query walks the tree best bin first: a priority queue holds the
branches not yet taken, nearest centre on top, so leaves come in the order in
which they promise neighbours.  How many leaves a query visits is calibrated:
held-out sample vectors widen their visits until the wanted share of their
true neighbours is found.  A query whose leaves hold too few rows goes on.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.barrier import store
from fleetlens.sources.tables import table_path

#: Vectors of one leaf that a single group holds; larger leaves are dealt out over several.
GROUP_ROWS = 4096


class Tree:
    """Centres of a k-means hierarchy; node 0 is the root, leaves are numbered apart."""

    def __init__(self, sample: np.ndarray, branches: int, leaf_rows: int, seed: int = 11):
        self.centres, self.children, self.leaf, self.leaves = [None], [[]], [-1], 0
        rng = np.random.default_rng(seed)
        open_nodes = [(0, sample)]
        while open_nodes:
            node, rows = open_nodes.pop()
            parts = _k_means(rows, branches, rng) if len(rows) > leaf_rows else []
            if len(parts) < 2:
                self.leaf[node] = self.leaves
                self.leaves += 1
                continue
            for centre, own in parts:
                self.children[node].append(len(self.centres))
                open_nodes.append((len(self.centres), own))
                self.centres.append(centre)
                self.children.append([])
                self.leaf.append(-1)
        self.below = {n: np.array([self.centres[c] for c in kids]) for n, kids in enumerate(self.children) if kids}

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the nearest centres."""
        out, open_nodes = np.zeros(len(vectors), np.int32), [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if self.leaf[node] >= 0:
                out[rows] = self.leaf[node]
                continue
            nearest = _squares(vectors[rows], self.below[node]).argmin(axis=1)
            open_nodes += [(kid, rows[nearest == i]) for i, kid in enumerate(self.children[node]) if (nearest == i).any()]
        return out

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                yield self.leaf[node]
                continue
            for distance, kid in zip(_squares(query[None], self.below[node])[0].tolist(), self.children[node]):
                heapq.heappush(queue, (distance, kid))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T


def _k_means(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> list[tuple[np.ndarray, np.ndarray]]:
    """Non-empty clusters as (centre, rows); fewer than two if the rows do not differ."""
    centres = np.unique(rows[rng.choice(len(rows), min(k, len(rows)), replace=False)], axis=0)
    for _ in range(rounds):
        nearest = _squares(rows, centres).argmin(axis=1)
        centres = np.array([rows[nearest == i].mean(axis=0) for i in np.unique(nearest)])
    nearest = _squares(rows, centres).argmin(axis=1)
    return [(centres[i], rows[nearest == i]) for i in np.unique(nearest)]


def calibrate(tree: Tree, sample: np.ndarray, k: int, recall: float, probes: int = 300) -> int:
    """Leaves to visit until ``probes`` sample vectors find ``recall`` of their true neighbours."""
    filed, needed = tree.assign(sample), []
    for i in range(0, len(sample), max(1, len(sample) // probes)):
        distance = ((sample - sample[i]) ** 2).sum(axis=1)
        distance[i] = np.inf
        true = np.argsort(distance, kind="stable")[:min(k, len(sample) - 1)]
        order = {leaf: n for n, leaf in enumerate(tree.walk(sample[i]), 1)}
        needed += [order[leaf] for leaf in filed[true]]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _matrix(column) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.empty((0, 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.95,
                       sample_rows: int = 16384, branches: int = 8, leaf_rows: int = 64) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, by Euclidean distance.

    Both have vec_id and embedding.  A query's own row (equal vec_id) is no
    neighbour; ties go to the smaller vec_id; all candidates are returned when
    there are fewer than k.  Vectors that are null, all zero or hold a null or
    non-finite component take no part; other columns are ignored.  Returns
    query_id, rank (from 1), vec_id and score.

    Every vector is filed in the tree; the sample (the rows whose ids hash
    lowest) only fits it.  Of rows with equal vectors the k + 1 smallest ids
    are kept, which is all that any answer can hold.
    """
    spark = vectors.sparkSession
    usable = (F.col("embedding").isNotNull() & (F.size("embedding") > 0)
              & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    pick = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    rows = vectors.select(pick).where(usable)
    asked = queries.select(pick).where(usable)

    sample = _matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toPandas()["embedding"])
    tree = Tree(sample, branches, leaf_rows)
    visits = calibrate(tree, sample, k, recall)

    same = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    first = rows.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1).drop("_n")

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.assign(_matrix(batch["embedding"])))

    shape = "vec_id long, embedding array<double>, leaf int"
    filed = store(first.mapInPandas(file, shape), "filed-vectors")
    sizes = {r["leaf"]: r["rows"] for r in filed.groupBy("leaf").agg(F.count("*").alias("rows")).collect()}

    def visited(query: np.ndarray) -> list[int]:
        leaves, rows = [], 0
        for leaf in tree.walk(query):
            if len(leaves) >= visits and rows > k:  # one of the rows may be the query's own
                break
            leaves.append(leaf)
            rows += sizes.get(leaf, 0)
        return leaves

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaves = [visited(q) for q in _matrix(batch["embedding"])]
            yield batch.assign(leaf=leaves).explode("leaf").astype({"leaf": "int32"})

    groups = filed.groupBy("leaf").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("groups"))
    dealt = filed.join(F.broadcast(groups), "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("groups")).cast("int"))
    routed = (asked.mapInPandas(route, shape).join(F.broadcast(groups), "leaf")
                   .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))))

    def search(near: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64),) * 2 + (np.empty(0),)]
        if len(near) and len(wanted):
            ids, points = near["vec_id"].to_numpy(), _matrix(near["embedding"])
            asked_ids, targets = wanted["vec_id"].to_numpy(), _matrix(wanted["embedding"])
            for at in range(0, len(targets), 256):
                rough = _squares(targets[at:at + 256], points)
                edge = np.partition(rough, min(k, len(ids) - 1), axis=1)[:, min(k, len(ids) - 1)]
                slack = 1e-9 * (1 + np.abs(rough).max())
                for i, near_enough in enumerate(rough <= edge[:, None] + slack):
                    own = np.flatnonzero(near_enough & (ids != asked_ids[at + i]))
                    exact = np.sqrt(((points[own] - targets[at + i]) ** 2).sum(axis=1))
                    best = np.lexsort((ids[own], exact))[:k]
                    found.append((np.full(len(best), asked_ids[at + i]), ids[own][best], exact[best]))
        query, vec, score = (np.concatenate(c) for c in zip(*found))
        return pd.DataFrame({"query_id": query, "vec_id": vec, "score": score})

    found = (dealt.select("leaf", "part", "vec_id", "embedding").groupBy("leaf", "part")
                  .cogroup(routed.select("leaf", "part", "vec_id", "embedding").groupBy("leaf", "part"))
                  .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all of them."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
