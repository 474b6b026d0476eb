"""Connected components: long chains, hubs, repeats, nulls and random graphs."""

from __future__ import annotations

import random

from feedlink.operators import graph


def components(links):
    """Smallest node of each node's component, by union-find."""
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def found(spark, links):
    df = spark.createDataFrame(links, "left long, right long")
    rows = graph.link_components(df).collect()
    assert len({r["node"] for r in rows}) == len(rows)
    return {r["node"]: r["component"] for r in rows}


def test_chain_of_5000_takes_few_rounds(spark, monkeypatch):
    written = []
    keep = graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df, purpose: written.append(purpose) or keep(df, purpose))
    result = found(spark, [(i, i + 1) for i in range(5000)])
    assert set(result.values()) == {0} and len(result) == 5001
    assert written.count("component-links") < 50


def test_random_graphs_and_a_hub(spark):
    rng = random.Random(3)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    links += [(1000, 1000 + i) for i in range(300)] + [(5, 5), (7, 7), (7, 7)]
    assert found(spark, links) == components(links)


def test_nulls_and_empty_links(spark):
    assert found(spark, [(1, None), (None, 2), (3, 4)]) == {3: 3, 4: 3}
    assert found(spark, []) == {}


def test_shared_keys(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", None), ("e", "z"), ("e", None)],
                               "node string, key string")
    rows = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    assert rows == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e"}
