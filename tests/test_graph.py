"""Iterative graph jobs against brute-force answers computed in the test."""

from __future__ import annotations

import numpy as np

from feedlens import jobs
from feedlens.operators import graph
from feedlens.sources import load_table


def _exact_pagerank(nodes: list[int], edges: set[tuple[int, int]], d: float = 0.85) -> dict[int, float]:
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for u, _ in edges:
        out[index[u]] += 1
    m = np.zeros((n, n))
    for u, v in edges:
        m[index[v], index[u]] += 1.0 / out[index[u]]
    dangling = (out == 0).astype(float)
    # Solve PR = (1-d)/N + d * (M PR + dangling . PR / N) directly.
    a = np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n)
    pr = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return {v: pr[index[v]] for v in nodes}


def test_pagerank_is_within_a_tenth_of_a_percent(spark, odd_dir):
    got = {r.user_id: r.pagerank for r in jobs.follower_pagerank(spark, odd_dir).collect()}
    follows = load_table(spark, odd_dir, "follows").collect()
    users = load_table(spark, odd_dir, "users").collect()
    nodes = sorted({u.id for u in users} | {f.follower_id for f in follows if f.follower_id is not None} | {f.followee_id for f in follows})
    edges = {
        (f.follower_id, f.followee_id)
        for f in follows
        if f.follower_id is not None and f.followee_id is not None and f.follower_id != f.followee_id
    }
    want = _exact_pagerank(nodes, edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    worst = max(abs(got[v] - want[v]) / want[v] for v in want)
    assert worst < 1e-3


def test_pagerank_handles_a_graph_of_only_dangling_nodes(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node bigint")
    edges = spark.createDataFrame([], "src bigint, dst bigint")
    got = {r.node: r.pagerank for r in graph.pagerank(nodes, edges).collect()}
    assert all(abs(v - 1 / 3) < 1e-12 for v in got.values())


def test_pagerank_of_a_source_whose_links_take_several_rows(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_ROW", 2)
    pairs = {(1, v) for v in range(2, 12)} | {(2, 1), (3, 1), (4, 5), (5, 4), (12, 1)}
    nodes = spark.createDataFrame([(v,) for v in range(1, 14)], "node bigint")
    edges = spark.createDataFrame(sorted(pairs), "src bigint, dst bigint")
    got = {r.node: r.pagerank for r in graph.pagerank(nodes, edges).collect()}
    want = _exact_pagerank(list(range(1, 14)), pairs)
    assert set(got) == set(want) and max(abs(got[v] - want[v]) / want[v] for v in want) < 1e-3
    assert graph._links_by_source(edges).where("src = 1").count() > 1


def _union_find(pairs: set[tuple[int, int]]) -> dict[int, int]:
    parent: dict[int, int] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_match_union_find(spark, odd_dir):
    follows = load_table(spark, odd_dir, "follows").collect()
    directed = {(f.follower_id, f.followee_id) for f in follows if f.follower_id is not None and f.follower_id != f.followee_id}
    mutual = {(a, b) for a, b in directed if (b, a) in directed and a < b}
    want = _union_find(mutual)
    got = {r.user_id: (r.component_id, r.component_size) for r in jobs.mutual_follow_components(spark, odd_dir).collect()}
    assert {u: c for u, (c, _) in got.items()} == want
    sizes: dict[int, int] = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(size == sizes[c] for c, size in got.values())


def test_components_of_a_long_chain(spark):
    # A path 1-2-...-40 plus a separate pair: the star steps must still find two components.
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, 101)]
    df = spark.createDataFrame(pairs, "src bigint, dst bigint")
    got = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}
