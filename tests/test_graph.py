"""PageRank against a dense power iteration of the stated formula."""

import numpy as np
import pytest
from pressline.operators.graph import pagerank


def _dense(nodes, edges, d=0.85, iters=500):
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[idx[s], idx[t]] += x
    out = w.sum(axis=1)
    x = np.full(n, 1.0 / n)
    for _ in range(iters):
        dangling = x[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += x[i] * w[i] / out[i]
        x = (1 - d) / n + d * (flow + dangling / n)
    return {v: x[idx[v]] for v in nodes}


def test_pagerank_matches_dense_iteration(spark):
    # a made-up link graph with a cycle, a dangling host and parallel weights
    edges = [("a", "b", 3.0), ("a", "c", 1.0), ("b", "a", 2.0), ("c", "d", 5.0), ("b", "d", 1.0), ("e", "a", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, w double")
    want = _dense(sorted({s for s, _, _ in edges} | {t for _, t, _ in edges}), edges)
    for most_edges in (1_000_000, 1):
        got = {r["node"]: r["rank"] for r in pagerank(spark, df, most_edges=most_edges).collect()}
        assert sum(got.values()) == pytest.approx(1.0)
        for v, x in want.items():
            assert got[v] == pytest.approx(x, rel=1e-9)
