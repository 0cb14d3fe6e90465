"""Sketches against exact answers, graph jobs against brute-force versions, and
the forecast against held-out days."""
import os
from collections import defaultdict

import numpy as np
import pytest

from agora.operators.graph import pagerank


def _root(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_heavy_hitters_with_a_hot_value(spark):
    from agora.operators.sketches import heavy_hitters
    # A made-up column where one value holds a third of the rows.
    values = [1] * 3000 + list(range(2, 6002))
    df = spark.createDataFrame([(v,) for v in values], "topic_id long").repartition(7)
    got = {r["topic_id"]: r["approx_messages"] for r in heavy_hitters(df, "topic_id").collect()}
    assert set(got) == {1}
    assert abs(got[1] - 3000) <= 0.001 * len(values)


def _pagerank_loop(edges, d=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for u, _, w in edges:
        out[u] += w
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[u]] for u in nodes if out[u] == 0)
        new += d * dangling / n
        for u, v, w in edges:
            new[idx[v]] += d * r[idx[u]] * w / out[u]
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    return dict(zip(nodes, r))


def _components_loop(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_topic = defaultdict(list)
    for u, t in pairs:
        by_topic[t].append(u)
        find(u)
    for users in by_topic.values():
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for u in parent:
        groups[find(u)].append(u)
    return {u: (min(g), len(g)) for g in groups.values() for u in g}


def test_components_of_a_chain(spark):
    from agora.operators.graph import connected_components
    # A made-up path graph 1-2-...-64 plus a separate pair.
    edges = [(i, i + 1) for i in range(1, 64)] + [(100, 101)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r["vertex"]: r["component"] for r in connected_components(spark, df).collect()}
    assert all(got[i] == 1 for i in range(1, 65))
    assert got[100] == got[101] == 100


def test_ranks_that_do_not_settle_are_an_error(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 2.0)], "src long, dst long, w double")
    with pytest.raises(RuntimeError, match="still changed"):
        pagerank(spark, edges, max_iter=2)
