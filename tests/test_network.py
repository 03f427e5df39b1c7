"""Graph queries against plain-Python versions on the same edges."""

from __future__ import annotations

import heapq

import numpy as np

from fleetlens.plans import network as N
from fleetlens.plans import trips as TR
from tests.oracle import duck


def _graph(tables_dir):
    con = duck(tables_dir)
    vertices = [r[0] for r in con.execute(f"WITH {TR._VISITS} SELECT DISTINCT stop_id FROM visits").fetchall()]
    edges = con.execute(f"WITH {TR._VISITS} SELECT from_stop, to_stop, count(*), avg(gap_s) "
                        "FROM moves GROUP BY ALL").fetchall()
    return vertices, edges


def test_components_match_union_find(spark, table_sets):
    for tables_dir in table_sets:
        vertices, edges = _graph(tables_dir)
        parent = {v: v for v in vertices}

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x
        for a, b, _, _ in edges:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        comp = {v: find(v) for v in vertices}
        size = {}
        for c in comp.values():
            size[c] = size.get(c, 0) + 1
        got = {r["stop_id"]: (r["component"], r["size"]) for r in
               N.run_stop_network_components(spark, tables_dir).collect()}
        assert got == {v: (comp[v], size[comp[v]]) for v in vertices}


def test_pagerank_matches_power_iteration(spark, table_sets):
    for tables_dir in table_sets:
        vertices, edges = _graph(tables_dir)
        idx = {v: i for i, v in enumerate(sorted(vertices))}
        n = len(idx)
        m = np.zeros((n, n))
        for a, b, cnt, _ in edges:
            m[idx[b], idx[a]] += cnt
        out = m.sum(axis=0)
        r = np.full(n, 1.0 / n)
        for _ in range(2000):
            spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0)
            nxt = 0.15 / n + 0.85 * (m @ spread + r[out == 0].sum() / n)
            if np.abs(nxt - r).sum() < 1e-15:
                r = nxt
                break
            r = nxt
        got = {row["stop_id"]: row["rank"] for row in N.run_stop_transition_pagerank(spark, tables_dir).collect()}
        assert set(got) == set(idx)
        assert abs(sum(got.values()) - 1) < 1e-9
        for v, i in idx.items():
            assert abs(got[v] - r[i]) <= 1e-6 * r[i], (v, got[v], r[i])


def test_travel_times_match_dijkstra(spark, table_sets):
    for tables_dir in table_sets:
        vertices, edges = _graph(tables_dir)
        adj = {}
        for a, b, _, mean_s in edges:
            adj.setdefault(a, []).append((b, mean_s))
        expected = {}
        if N.HUB_STOP in vertices:
            heap = [(0.0, N.HUB_STOP)]
            while heap:
                d, u = heapq.heappop(heap)
                if u in expected:
                    continue
                expected[u] = d
                for v, w in adj.get(u, []):
                    if v not in expected:
                        heapq.heappush(heap, (d + w, v))
        got = {r["stop_id"]: r["seconds"] for r in N.run_travel_time_from_hub(spark, tables_dir).collect()}
        assert set(got) == set(expected)
        for k, v in expected.items():
            assert abs(got[k] - v) <= 1e-6 * max(1.0, v)


def test_route_sequences_follow_observed_moves(spark, tables_small):
    rows = N.run_route_stop_sequences(spark, tables_small).collect()
    assert rows
    by_line = {}
    for r in rows:
        by_line.setdefault(r["lineid"], []).append(r)
    for line, seq in by_line.items():
        seq.sort(key=lambda r: r["position"])
        assert [r["position"] for r in seq] == list(range(1, len(seq) + 1))
        assert len({r["stop_id"] for r in seq}) == len(seq)
        assert all(r["support"] > 0 for r in seq[1:])
