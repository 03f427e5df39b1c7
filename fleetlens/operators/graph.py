"""Iterative graph algorithms on DataFrames of vertices and edges.

A round joins the current vertex values with the edges once and aggregates
per vertex.  Each vertex also gets a self row in the edge table, so the
round's aggregate carries the vertex's previous value along; the previous
values are therefore read exactly once per round and a batch of rounds
plans as a chain, not a tree.  After each batch the values are written to a
table in the session's shared folder (``spark.checkpoint.dir``) and read
back, which cuts the lineage and survives the loss of an executor; one
scalar aggregate per batch decides convergence.

The graphs here have one vertex per stop, so they are bounded by the size of
the network, not by the number of reports.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.barrier import store
from fleetlens.session import fresh_dir


def _iterate(values: DataFrame, step: Callable[[DataFrame], DataFrame], converged: Callable[[DataFrame], bool],
             rounds_per_batch: int, purpose: str) -> DataFrame:
    """Apply ``step`` in batches, storing each batch's result, until converged."""
    spark = values.sparkSession
    folder = fresh_dir(spark, purpose)
    batch = 0
    while True:
        for _ in range(rounds_per_batch):
            values = step(values)
        path = f"{folder}/batch-{batch:05d}"
        values.write.mode("errorifexists").parquet(path)
        values = spark.read.parquet(path)
        batch += 1
        if converged(values):
            return values


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` and
    is read as undirected.  Each round a vertex first takes the smallest
    label among itself and its neighbours, then the label of the vertex that
    label names (pointer jumping), so the number of rounds grows with the
    logarithm of the component diameter.  Labels only decrease and stay ids
    of the same component; at the fixed point every vertex carries the
    component's smallest id.  Returns ``id`` and ``label``.
    """
    ids = vertices.select("id").distinct()
    links = (edges.select("src", "dst")
                  .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                  .unionByName(ids.select(F.col("id").alias("src"), F.col("id").alias("dst")))
                  .distinct())
    links = store(links, "component-links")
    start = ids.select("id", F.col("id").alias("label"), F.lit(True).alias("changed"))

    def step(labels: DataFrame) -> DataFrame:
        offers = links.join(labels.select(F.col("id").alias("src"), "label"), "src")
        own = F.when(F.col("src") == F.col("dst"), F.col("label"))
        hooked = (offers.groupBy(F.col("dst").alias("id"))
                        .agg(F.min("label").alias("label"), F.max(own).alias("_old")))
        target = hooked.select(F.col("id").alias("label"), F.col("label").alias("_jump"))
        jumped = hooked.join(target, "label", "left").select(
            "id", F.least("label", F.coalesce("_jump", "label")).alias("label"), "_old")
        return jumped.select("id", "label", (F.col("label") < F.col("_old")).alias("changed"))

    def converged(labels: DataFrame) -> bool:
        return labels.where("changed").isEmpty()

    out = _iterate(start, step, converged, 1, "components")
    return out.select("id", "label")


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-7,
             rounds_per_batch: int = 10) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread evenly.

    ``edges`` has ``src``, ``dst`` and ``weight``; a surfer at u follows
    u->v with probability weight / (total weight out of u).  Iterates until
    the remaining error, bounded by the last round's L1 change times
    d / (1 - d), is below ``rel_tol`` of the smallest possible rank
    (1 - d) / n.  Mass that leaves through vertices without edges is spread
    like the teleport, so it only scales all ranks alike: the rounds leave it
    out, and one sum at the end scales the ranks.  Returns ``id`` and
    ``rank``, which sum to 1.
    """
    ids = vertices.select("id").distinct()
    n = ids.count()
    if n == 0:
        return ids.select("id", F.lit(0.0).alias("rank"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = (edges.join(out, "src")
                  .select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"), F.lit(False).alias("own")))
    selfs = ids.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("p"), F.lit(True).alias("own"))
    aug = store(links.unionByName(selfs), "rank-links")
    start = ids.select("id", F.lit(1.0 / n).alias("rank"), F.lit(0.0).alias("prev"))

    def step(ranks: DataFrame) -> DataFrame:
        joined = aug.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
        per_vertex = joined.groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("_in"),
            F.max(F.when(F.col("own"), F.col("rank"))).alias("prev"))
        rank = F.lit((1 - damping) / n) + F.lit(damping) * F.col("_in")
        return per_vertex.select("id", rank.alias("rank"), "prev")

    bound = rel_tol * (1 - damping) / n * (1 - damping) / damping

    def converged(ranks: DataFrame) -> bool:
        delta = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("prev")))).first()[0]
        return delta is not None and delta < bound

    ranks = _iterate(start, step, converged, rounds_per_batch, "pagerank")
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("id", (F.col("rank") / F.lit(total)).alias("rank"))


def shortest_paths(vertices: DataFrame, edges: DataFrame, source, rounds_per_batch: int = 5) -> DataFrame:
    """Smallest total weight from ``source`` to every reachable vertex.

    ``edges`` has ``src``, ``dst`` and a non-negative ``weight``.  Rounds of
    relaxation (Bellman-Ford) until no distance improves.  Returns ``id`` and
    ``dist``; empty when ``source`` is not a vertex.
    """
    starts = vertices.select("id").where(F.col("id") == F.lit(source)).distinct()
    selfs = vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("weight"),
                            F.lit(True).alias("own"))
    aug = store(edges.select("src", "dst", "weight", F.lit(False).alias("own")).unionByName(selfs),
                "path-links")
    start = starts.select("id", F.lit(0.0).alias("dist"), F.lit(True).alias("changed"))

    def step(dist: DataFrame) -> DataFrame:
        offers = aug.join(dist.select(F.col("id").alias("src"), "dist"), "src")
        own = F.when(F.col("own"), F.col("dist"))
        return (offers.groupBy(F.col("dst").alias("id"))
                      .agg(F.min(F.col("dist") + F.col("weight")).alias("dist"), F.min(own).alias("_old"))
                      .select("id", "dist",
                              (F.col("_old").isNull() | (F.col("dist") < F.col("_old"))).alias("changed")))

    def converged(dist: DataFrame) -> bool:
        return dist.where("changed").isEmpty()

    return _iterate(start, step, converged, rounds_per_batch, "shortest").select("id", "dist")
