"""The stop network as observed from vehicle movements.

Vertices are the stops of :func:`fleetlens.plans.trips.stop_visits`; edges
are the kept transitions between consecutive visits
(:func:`fleetlens.plans.trips.transitions`).  The graph is reduced to one
edge per stop pair before any iteration, so the iterative algorithms work on
a table bounded by the network, whatever the number of reports.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.graph import connected_components, pagerank, shortest_paths, store
from fleetlens.operators.sequence import DEFAULT_BUCKET_MS
from fleetlens.plans.runner import reads
from fleetlens.plans.trips import stored_visits, transitions

HUB_STOP = 1000


def _graph(reports: DataFrame, bucket_ms: int) -> tuple[DataFrame, DataFrame]:
    v = stored_visits(reports, bucket_ms)
    vertices = v.select(F.col("stop_id").alias("id")).distinct()
    edges = (transitions(v).groupBy(F.col("from_stop").alias("src"), F.col("to_stop").alias("dst"))
                           .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    return store(vertices, "stops"), store(edges, "stop-links")


def stop_network_components(reports: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Connected parts of the stop network: each stop, its component, its size."""
    vertices, edges = _graph(reports, bucket_ms)
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("id").alias("stop_id"),
                                              F.col("label").alias("component"), "size")


def stop_transition_pagerank(reports: DataFrame, damping: float = 0.85,
                             bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Stops ranked by the stationary rate of a surfer following transitions."""
    vertices, edges = _graph(reports, bucket_ms)
    return pagerank(vertices, edges, damping).select(F.col("id").alias("stop_id"), "rank")


def travel_time_from_hub(reports: DataFrame, hub: int = HUB_STOP,
                         bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Shortest observed travel time from the hub to every reachable stop."""
    v = stored_visits(reports, bucket_ms)
    vertices = store(v.select(F.col("stop_id").alias("id")).distinct(), "stops")
    edges = store(transitions(v).groupBy(F.col("from_stop").alias("src"), F.col("to_stop").alias("dst"))
                                .agg(F.avg("gap_s").alias("weight")), "stop-times")
    return (shortest_paths(vertices, edges, hub)
            .select(F.col("id").alias("stop_id"), F.col("dist").alias("seconds")))


def _order_line(edges: pd.DataFrame) -> pd.DataFrame:
    """Walk one line's transition counts into an ordered stop list.

    Starts at the stop with the largest surplus of outgoing over incoming
    transitions (a terminus) and repeatedly follows the most frequent
    transition to a stop not yet listed.  Where the walk ends while stops are
    left (branches, variants), it goes on from the listed stop with the most
    transitions to one of them, or else from the next terminus, supported by
    the most frequent move at that stop.  So every stop of the line is listed once.
    """
    line = edges["lineid"].iloc[0]
    out_w = edges.groupby("from_stop")["n"].sum()
    in_w = edges.groupby("to_stop")["n"].sum()
    stops = sorted(set(out_w.index) | set(in_w.index))
    surplus = {s: out_w.get(s, 0) - in_w.get(s, 0) for s in stops}
    current = max(stops, key=lambda s: (surplus[s], out_w.get(s, 0), -s))
    seen, rows, support = {current}, [], 0
    while True:
        rows.append((line, len(rows) + 1, current, int(support)))
        nxt = edges[(edges["from_stop"] == current) & ~edges["to_stop"].isin(seen)]
        if nxt.empty:
            nxt = edges[edges["from_stop"].isin(seen) & ~edges["to_stop"].isin(seen)]
        if nxt.empty:
            left = [s for s in stops if s not in seen]
            if not left:
                break
            current = max(left, key=lambda s: (surplus[s], out_w.get(s, 0), -s))
            support = edges.loc[(edges["from_stop"] == current) | (edges["to_stop"] == current), "n"].max()
            seen.add(current)
            continue
        best = nxt.sort_values(["n", "to_stop"], ascending=[False, True]).iloc[0]
        current, support = int(best["to_stop"]), best["n"]
        seen.add(current)
    return pd.DataFrame(rows, columns=["lineid", "position", "stop_id", "support"])


def route_stop_sequences(reports: DataFrame, stops: DataFrame,
                         bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Each line's stop sequence, reconstructed from its vehicles' visits.

    Transitions between consecutive visits on the same line are counted per
    line (an aggregate); each line's counts, at most one row per stop pair
    of the line, are then walked by a grouped pandas function.
    """
    # Lines are compared after the visits are paired: as a filter it would join the pairing's keys and deal the visits anew.
    counts = transitions(stored_visits(reports, bucket_ms)).groupBy(F.col("from_line").alias("lineid"), "from_stop", "to_stop").agg(
        F.count_if(F.col("from_line") == F.col("to_line")).alias("n")).where(F.col("n") > 0)
    ordered = counts.groupBy("lineid").applyInPandas(
        _order_line, "lineid string, position long, stop_id long, support long")
    names = stops.select("stop_id", "stop_name")
    return ordered.join(names, "stop_id", "left").select(
        "lineid", "position", "stop_id", "stop_name", "support")


run_stop_network_components = reads("reports")(stop_network_components)
run_stop_transition_pagerank = reads("reports")(stop_transition_pagerank)
run_travel_time_from_hub = reads("reports")(travel_time_from_hub)
run_route_stop_sequences = reads("reports", "stops")(route_stop_sequences)
