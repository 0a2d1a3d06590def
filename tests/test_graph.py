"""PageRank and connected components against brute force on small made-up graphs."""

import numpy as np
import pytest

from wardline.operators.graph import connected_components, edge_components, pagerank


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 3.0), ("b", "c", 1.0), ("c", "a", 2.0), ("a", "c", 1.0), ("d", "a", 1.0), ("b", "e", 2.0)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        contrib = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = 0.15 / n + 0.85 * (contrib + dangling / n)
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_follow_chains(spark):
    links = [("p1", "k1"), ("p2", "k1"), ("p2", "k2"), ("p3", "k2"), ("p4", "k3"), ("p5", "k4"), ("p6", "k4"), ("p6", "k5")]
    df = spark.createDataFrame(links, "node string, group string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {"p1": "p1", "p2": "p1", "p3": "p1", "p4": "p4", "p5": "p5", "p6": "p5"}


def test_long_chain_is_one_component(spark):
    # Neighbours in the chain have distant ids, so labels can't simply slide along it.
    ids = [(i * 7919) % 100_003 for i in range(300)]
    links = [(a, i) for i, a in enumerate(ids)] + [(b, i) for i, b in enumerate(ids[1:])]
    got = connected_components(spark.createDataFrame(links, "node long, group long")).collect()
    assert len(got) == 300
    assert {r.component for r in got} == {min(ids)}


def test_edge_components_match_union_find(spark):
    rng = np.random.default_rng(3)
    edges = [tuple(map(int, e)) for e in rng.integers(0, 400, (260, 2))]
    root = {n: n for e in edges if e[0] != e[1] for n in e}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            root[max(ra, rb)] = min(ra, rb)
    got = edge_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r.node: r.component for r in got} == {n: find(n) for n in root}
    assert len(got) == len(root)


def test_pagerank_raises_without_convergence(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0), ("c", "a", 1.0)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError):
        pagerank(edges, max_iterations=2)
