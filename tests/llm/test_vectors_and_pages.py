"""Vector and page operators against brute force, on small invented rows with odd ones among them."""

from __future__ import annotations

import numpy as np
import pytest

from feedlink.llm import url_rules, vector_join, vector_search
from feedlink.llm.small_world import SmallWorld

ODD = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [1.0] * 5]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 8))
    near = [centre + 0.25 * rng.normal(size=8) for centre in centres for _ in range(5)]
    return [list(map(float, np.float32(v))) for v in [*near, *[near[3]] * 30, 3 * near[3]]]


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<float>, links int, unit string")


def test_vector_join(spark, vectors):
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = units @ units.T >= 0.9
    np.fill_diagonal(links, False)
    component = np.arange(len(links))
    for _ in links:
        component = np.minimum(component, np.where(links, component, len(links)).min(axis=1))
    rows = vector_join.link_vectors(frame(spark, vectors + ODD), block_rows=64).collect()
    want = list(zip(range(len(links)), links.sum(axis=1), component))
    assert sorted(map(tuple, rows)) == want + [(len(links) + i, 0, len(links) + i) for i in range(len(ODD))]


def test_vector_join_in_tiles(spark, vectors, monkeypatch):
    """Many blocks form few tiles, and the links are those of a single block."""
    compared = []
    near_blocks = vector_join.near_blocks
    monkeypatch.setattr(vector_join, "near_blocks", lambda boxes, width: compared.append(boxes.count()) or near_blocks(boxes, width))
    monkeypatch.setattr(vector_join, "TILES", 4)
    rows, whole = (sorted(map(tuple, vector_join.link_vectors(frame(spark, vectors), block_rows=size).collect()))
                   for size in (10, 4096))
    assert compared == [4, 1] and rows == whole


def test_vector_search(spark, vectors):
    found = vector_search.nearest_neighbours(frame(spark, vectors + ODD), "vec_id % 20 = 0", 20).collect()
    table, hits = np.array(vectors), 0
    queries = range(0, len(vectors), 20)
    assert {r["query_id"] for r in found} == set(queries)
    for query in queries:
        rows = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        scores = table @ table[query]
        best = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != query][:20]
        assert [r["rank"] for r in rows] == list(range(1, 21)) and query not in {r["vec_id"] for r in rows}
        assert np.allclose([r["score"] for r in rows], scores[[r["vec_id"] for r in rows]], atol=1e-12)
        hits += len(set(best) & {r["vec_id"] for r in rows})
    assert hits >= 0.9 * 20 * len(queries)


def test_graph_recall_on_spread_vectors():
    points = np.random.default_rng(1).normal(size=(2000, 32))
    graph = SmallWorld(points)
    hits = 0
    for query in points[::40]:
        hits += len(set(graph.nearest(query, 150)[:20]) & set(np.argsort(-(points @ query))[:20]))
    assert hits >= 0.9 * 20 * 50


def test_no_vectors(spark):
    empty = frame(spark, ODD)
    assert vector_search.nearest_neighbours(empty.where("vec_id in (0, 2)"), "true", 5).collect() == []
    assert [r["n_links"] for r in vector_join.link_vectors(empty.where("vec_id in (0, 2)")).collect()] == [0, 0]
    assert vector_join.link_vectors(empty.where("false")).collect() == []


def pages(spark, urls):
    return spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate(urls)],
                                 "page_id long, url string, html string, host string")


def test_rules(spark):
    urls = ["http://Example.COM/en/1", "https://www.example.com/en/?q=1", "http://a.net/es/x#y", "http://net/fr/",
            "http://example.com", "http://b.com/x", None, "", "no address", "http://x.org/://a.com/", "http://a.net?x=/es/"]
    rows = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge(pages(spark, urls)).collect()}
    assert [rows[i][:3] for i in range(len(urls))] == [
        ("example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"),
        ("a.net", "/es/x", "net/es/"), ("net", "/fr/", "net/fr/"), ("example.com", "", None), ("b.com", "/x", "com/"),
        ("", "", None), ("", "", None), ("", "", None), ("x.org", "/://a.com/", None), ("a.net", "", None)]
    assert [rows[i][3] for i in (0, 1, 2, 3, 5)] == ["block", "allow", "block", "block", "allow"]
    assert {row[3] for row in rows.values()} == {"allow", "block"}


def test_rules_without_both_labels(spark):
    assert [r["verdict"] for r in url_rules.judge(pages(spark, ["x", None])).collect()] == ["allow"] * 2
    assert url_rules.judge(pages(spark, ["x"]).where("false")).collect() == []


def test_trees_learn_from_labelled_pages(spark):
    """Addresses that follow the labelled pattern on another domain get its verdict."""
    rng = np.random.default_rng(0)
    long_path = lambda: "/en/" + "".join(map(str, rng.integers(0, 9, 40)))
    rules = (url_rules.Rule("spam.com/en/", "block"), url_rules.Rule("good.com/", "allow"))
    urls = [f"http://spam.com{long_path()}" for _ in range(60)] + [f"http://good.com/a{i}" for i in range(60)]
    urls += [f"http://else.com{long_path()}" for _ in range(10)] + [f"http://else.com/a{i}" for i in range(10)]
    verdicts = [r["verdict"] for r in url_rules.judge(pages(spark, urls), rules).orderBy("page_id").collect()]
    assert verdicts == ["block"] * 60 + ["allow"] * 60 + ["block"] * 10 + ["allow"] * 10


def test_rules_of_a_suffix_do_not_decide_its_other_pages(spark):
    """All labelled .net pages are blocked, by their path; a page like the allowed ones is no less allowed there."""
    urls = [f"https://site{i}.net/es/{i}{i}/offer?id={i}&ref={i}" for i in range(60)]
    urls += [f"https://site{i}.com/about" for i in range(60)] + [f"https://site{i}.net/about" for i in range(20)]
    verdicts = [r["verdict"] for r in url_rules.judge(pages(spark, urls)).orderBy("page_id").collect()]
    assert verdicts == ["block"] * 60 + ["allow"] * 80
