"""Components, PageRank and k-means against brute-force versions in plain Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.operators.clustering import kmeans
from starmart.operators.graph import connected_components, pagerank, star_edges
from starmart.plans import travellers
from starmart.plans.arrivals import fact_from_sources


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_components_small_graph(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 11)], "node int")
    pairs = [(1, 2), (2, 3), (5, 4), (7, 8), (8, 9), (9, 7), (10, 10)]
    edges = spark.createDataFrame(pairs, "src int, dst int")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == _union_find(range(1, 11), pairs)


def test_components_long_chain(spark):
    n = 200
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node int")
    pairs = [(i, i + 1) for i in range(0, n - 1, 1)]
    got = {r["node"]: r["component"] for r in connected_components(nodes, spark.createDataFrame(pairs, "src int, dst int")).collect()}
    assert set(got.values()) == {0}


def test_star_edges_link_each_member_once(spark):
    members = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, None), (5, "b"), (6, "b")], "id int, g string")
    edges = star_edges(members, "id", "g").collect()
    assert sorted(tuple(r) for r in edges) == [(2, 1), (3, 1), (6, 5)]
    # With a tiny threshold group "a" is hot and takes the broadcast path; the edges are the same.
    hot = star_edges(members, "id", "g", hot_group_size=2).collect()
    assert sorted(tuple(r) for r in hot) == [(2, 1), (3, 1), (6, 5)]


def test_travel_parties_match_union_find(spark, sf_small):
    fact = fact_from_sources(spark, sf_small)
    got = {r["ID"]: (r["component_id"], r["component_size"]) for r in travellers.travel_parties(fact).collect()}
    rows = fact.collect()
    ids = {r["ID"] for r in rows if r["ID"] is not None}
    groups = {}
    for r in rows:
        if r["ID"] is None:
            continue
        if r["admission_number"] is not None:
            groups.setdefault(("a", r["admission_number"]), set()).add(r["ID"])
        if r["arrival_mode"] == 1 and r["airline"] != "XX" and r["flight_number"] not in ("00000", "LAND", "SEA"):
            key = ("f", r["airline"], r["flight_number"], r["arrival_date"], r["port"], r["res"], r["us_address_state"])
            groups.setdefault(key, set()).add(r["ID"])
    pairs = [(min(g), m) for g in groups.values() for m in g]
    want = _union_find(ids, pairs)
    sizes = {}
    for n, c in want.items():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {n: (c, sizes[c]) for n, c in want.items()}


def _power_iteration(nodes, edges, d=0.85, iters=1000):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _, w in edges:
        out[idx[s]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        new = np.full(n, (1 - d) / n) + d * r[out == 0].sum() / n
        for s, t, w in edges:
            new[idx[t]] += d * r[idx[s]] * w / out[idx[s]]
        r = new
    return {node: r[i] for node, i in idx.items()}


def test_pagerank_matches_power_iteration(spark):
    nodes = ["a", "b", "c", "d", "e"]
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "d", 1.0), ("d", "a", 3.0)]
    got = pagerank(spark.createDataFrame([(n,) for n in nodes], "node string"), spark.createDataFrame(edges, "src string, dst string, w double"))
    want = _power_iteration(nodes, edges)
    result = {r["node"]: r["score"] for r in got.collect()}
    assert abs(sum(result.values()) - 1.0) < 1e-9
    for n in nodes:
        assert abs(result[n] - want[n]) < 1e-8


def test_port_rank_sums_to_one(spark, sf_small):
    scores = travellers.port_rank(fact_from_sources(spark, sf_small))
    total = scores.agg(F.sum("score")).first()[0]
    assert abs(total - 1.0) < 1e-9
    assert scores.count() == fact_from_sources(spark, sf_small).select("port").distinct().count()


def _lloyd(points, centres, rounds=100):
    centres = np.array(centres, dtype=float)
    assign = None
    for _ in range(rounds):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for k in range(len(centres)):
            if (assign == k).any():
                centres[k] = points[assign == k].mean(axis=0)
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), d.min(axis=1)


def test_kmeans_matches_numpy(spark):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(c, 0.3, size=(30, 2)) for c in ((0, 0), (3, 3), (0, 4))])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id int, x double, y double")
    init = [pts[0].tolist(), pts[40].tolist(), pts[70].tolist()]
    got, _ = kmeans(df, ["x", "y"], init)
    rows = sorted(got.collect(), key=lambda r: r["id"])
    want_assign, want_dist = _lloyd(pts, init)
    assert [r["cluster"] for r in rows] == list(want_assign)
    assert np.allclose([r["distance"] for r in rows], want_dist)


def test_port_clusters_cover_busy_ports(spark, sf_medium):
    fact = fact_from_sources(spark, sf_medium)
    clusters = travellers.cluster_ports(fact)
    busy = fact.groupBy("port").count().where("count >= 100").count()
    assert clusters.count() == busy
    assert set(r["cluster"] for r in clusters.collect()) <= set(range(5))


def test_pagerank_without_broadcast_and_without_convergence(spark):
    nodes = spark.createDataFrame([(n,) for n in "abc"], "node string")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 2.0), ("c", "a", 1.0), ("a", "c", 1.0)], "src string, dst string, w double")
    small = {r["node"]: r["score"] for r in pagerank(nodes, edges, tol=1e-4).collect()}
    large = {r["node"]: r["score"] for r in pagerank(nodes, edges, tol=1e-4, max_broadcast=0).collect()}
    assert small == pytest.approx(large)
    with pytest.raises(RuntimeError):
        pagerank(nodes, edges, max_iter=2)


def test_components_with_hot_nodes_match_the_plain_join(spark):
    # Made-up graph: a hub with many links, a chain and a lone node.
    links = [(0, i) for i in range(1, 40)] + [(i, i + 1) for i in range(50, 70)]
    nodes = spark.createDataFrame([(i,) for i in range(80)], "node int")
    edges = spark.createDataFrame(links, "src int, dst int")
    found = {r["node"]: r["component"] for r in connected_components(nodes, edges, hot_size=5).collect()}
    assert found == {i: 0 if i < 40 else 50 if 50 <= i <= 70 else i for i in range(80)}
