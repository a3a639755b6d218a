import math
import random

import pytest
from pyspark.sql import functions as F

from meridian.operators import shortest_paths
from meridian.operators.shortest_paths import (
    NegativeCycleError, RelaxSpec, index_edges, landmark_distances, relax, tree_paths, walk_back, with_landmarks)
from tests.brute import bellman_ford, dijkstra

# A small edge list with a parallel edge, a self-loop, a zero-weight cycle and a tie.
SMALL = [(0, 1, 1.0), (0, 2, 2.0), (1, 3, 10.0), (2, 3, 1.0), (2, 3, 4.0), (3, 3, 0.5),
         (3, 4, 0.0), (4, 3, 0.0), (1, 5, 3.0), (2, 5, 2.0), (6, 0, 1.0)]
EDGE_SCHEMA = "src bigint, dst bigint, weight double"


def _seed(spark, source):
    return spark.createDataFrame([(source, 0.0)], "id bigint, distance double")


def _random_graph(rng, n, m, hub=None):
    edges = []
    for _ in range(m):
        s = hub if hub is not None and rng.random() < 0.4 else rng.randrange(n)
        edges.append((s, rng.randrange(n), float(rng.randrange(0, 9)) / 2))
    return edges


def test_small_graph_tree(spark):
    idx = index_edges(spark.createDataFrame(SMALL, EDGE_SCHEMA))
    got = {r.id: (r.distance, r.hops, r.pred) for r in
           relax(idx, _seed(spark, 0), spec=RelaxSpec(hops=True, pred=True)).collect()}
    assert got == {0: (0.0, 0, None), 1: (1.0, 1, 0), 2: (2.0, 1, 0), 3: (3.0, 2, 2),
                   4: (3.0, 3, 3), 5: (4.0, 2, 1)}


@pytest.mark.parametrize("seed,delta_rows", [(1, 1_000_000), (2, 1_000_000), (3, 1), (4, 1)])
def test_random_graphs_match_dijkstra_with_split_hub(spark, seed, delta_rows):
    rng = random.Random(seed)
    edges = _random_graph(rng, 40, 160, hub=7)
    df = spark.createDataFrame(edges, EDGE_SCHEMA)
    # fanout_chunk=3 splits the hub's edges into many buckets.
    idx = index_edges(df, fanout_chunk=3)
    assert idx.salts.count() > 0
    # delta_rows=1 makes every round with a small frontier append improvements as deltas.
    state = relax(idx, _seed(spark, 7), spec=RelaxSpec(hops=True, pred=True),
                  delta_min_state_rows=delta_rows).collect()
    dist, hops, pred = dijkstra(edges, 7)
    assert {r.id: r.distance for r in state} == dist
    assert {r.id: r.hops for r in state} == hops
    assert {r.id: r.pred for r in state if r.pred is not None} == pred


def test_many_graphs_at_once(spark):
    rng = random.Random(11)
    graphs = {g: _random_graph(rng, 25, 70) for g in range(4)}
    rows = [(g, s, d, w) for g, es in graphs.items() for s, d, w in es]
    df = spark.createDataFrame(rows, "g bigint, src bigint, dst bigint, weight double")
    seeds = spark.createDataFrame([(g, 0, 0.0) for g in graphs], "g bigint, id bigint, distance double")
    got = relax(index_edges(df, ("g",)), seeds).collect()
    for g, es in graphs.items():
        assert {r.id: r.distance for r in got if r.g == g} == dijkstra(es, 0)[0]


@pytest.mark.parametrize("delta_rows", [1_000_000, 1])
def test_multi_source_targets_and_walk_back(spark, delta_rows):
    rng = random.Random(5)
    edges = _random_graph(rng, 50, 200)
    df = spark.createDataFrame(edges, EDGE_SCHEMA)
    pairs = [(1, 3, 17), (2, 3, 3), (3, 9, 40), (4, 9, 9)]
    seeds = spark.createDataFrame([(s, s, 0.0) for s in {3, 9}], "origin bigint, id bigint, distance double")
    targets = spark.createDataFrame([(s, t) for _, s, t in pairs], "origin bigint, target bigint")
    tree = relax(index_edges(df), seeds, origin=("origin",), spec=RelaxSpec(hops=True, pred=True), targets=targets,
                 delta_min_state_rows=delta_rows)
    tree_rows = {(r.origin, r.id): r for r in tree.collect()}
    requests = spark.createDataFrame(
        [(rid, s, t) for rid, s, t in pairs if (s, t) in tree_rows], "request_id bigint, origin bigint, target bigint")
    paths = {r.request_id: r.path for r in walk_back(tree, requests, ["origin"], ["request_id"]).collect()}
    for rid, s, t in pairs:
        dist, hops, _ = dijkstra(edges, s)
        if t not in dist:
            assert (s, t) not in tree_rows
            continue
        assert tree_rows[(s, t)].distance == dist[t]
        path = paths[rid]
        assert path[0] == s and path[-1] == t and len(path) == hops[t] + 1
        lightest = {}
        for a, b, w in edges:
            lightest[(a, b)] = min(w, lightest.get((a, b), math.inf))
        assert sum(lightest[(a, b)] for a, b in zip(path, path[1:])) == dist[t]


def test_tree_paths_by_doubling(spark):
    rng = random.Random(8)
    edges = _random_graph(rng, 30, 90)
    tree = relax(index_edges(spark.createDataFrame(edges, EDGE_SCHEMA)), _seed(spark, 0),
                 spec=RelaxSpec(hops=True, pred=True))
    paths = {r.id: r.path for r in tree_paths(tree.select("id", "pred"), []).collect()}
    _, hops, pred = dijkstra(edges, 0)
    for v, path in paths.items():
        assert len(path) == hops[v] + 1 and path[0] == 0 and path[-1] == v
        for a, b in zip(path, path[1:]):
            assert pred[b] == a


def test_budget_and_carry(spark):
    rng = random.Random(21)
    edges = _random_graph(rng, 40, 150)
    idx = index_edges(spark.createDataFrame(edges, EDGE_SCHEMA))
    within = {r.id: r.distance for r in relax(idx, _seed(spark, 0), max_distance=3.0).collect()
              if r.distance <= 3.0}
    assert within == {v: d for v, d in dijkstra(edges, 0)[0].items() if d <= 3.0}
    hubs = [0, 5, 9]
    seeds = spark.createDataFrame([(h, 0.0, h) for h in hubs], "id bigint, distance double, hub bigint")
    got = {r.id: (r.distance, r.hub) for r in
           relax(idx, seeds, spec=RelaxSpec(carry=("hub",)), delta_min_state_rows=1).collect()}
    singles = {h: dijkstra(edges, h)[0] for h in hubs}
    for v, (d, h) in got.items():
        best = min(singles[x].get(v, math.inf) for x in hubs)
        assert d == best and h == min(x for x in hubs if singles[x].get(v, math.inf) == best)


def test_negative_weights_and_cycles(spark):
    edges = [(0, 1, 4.0), (0, 2, 1.0), (2, 1, -2.0), (1, 3, 1.0), (3, 4, -1.0)]
    idx = index_edges(spark.createDataFrame(edges, EDGE_SCHEMA), keep_negative_loops=True)
    got = {r.id: r.distance for r in
           relax(idx, _seed(spark, 0), spec=RelaxSpec(hops=True, pred=True), negative=True).collect()}
    assert got == bellman_ford(edges, 0, {0, 1, 2, 3, 4})
    cyclic = edges + [(4, 2, -1.0)]
    idx = index_edges(spark.createDataFrame(cyclic, EDGE_SCHEMA), keep_negative_loops=True)
    with pytest.raises(NegativeCycleError):
        relax(idx, _seed(spark, 0), spec=RelaxSpec(hops=True, pred=True), negative=True)


def test_resume_from_work_dir(spark, scratch):
    rng = random.Random(4)
    edges = _random_graph(rng, 40, 150)
    idx = index_edges(spark.createDataFrame(edges, EDGE_SCHEMA))
    with pytest.raises(RuntimeError, match="not finished"):
        relax(idx, _seed(spark, 0), max_rounds=3, work_dir=scratch, delta_min_state_rows=1)
    finished = {r.id: r.distance for r in
                relax(idx, _seed(spark, 0), work_dir=scratch, delta_min_state_rows=1).collect()}
    assert finished == dijkstra(edges, 0)[0]


@pytest.mark.parametrize("delta_rows", [1_000_000, 1])
def test_landmark_guided_search_matches_dijkstra(spark, delta_rows):
    rng = random.Random(9)
    edges = _random_graph(rng, 60, 240, hub=3)
    df = spark.createDataFrame(edges, EDGE_SCHEMA)
    idx = index_edges(df)
    rev = index_edges(df.select(df.dst.alias("src"), df.src.alias("dst"), "weight"))
    marks = spark.createDataFrame([(0, 3), (1, 17), (2, 40)], "rank int, id bigint")
    per_vertex = landmark_distances(idx, rev, marks)
    guided = with_landmarks(idx, per_vertex)
    pairs = [(1, 5, 40), (2, 5, 41), (3, 22, 7), (4, 30, 30), (5, 30, 59), (6, 11, 2)]
    seeds = spark.createDataFrame([(s, s, 0.0) for s in {s for _, s, _ in pairs}],
                                  "origin bigint, id bigint, distance double")
    targets = spark.createDataFrame([(s, t) for _, s, t in pairs], "origin bigint, target bigint")
    tree = relax(guided, seeds, origin=("origin",), spec=RelaxSpec(hops=True, pred=True), targets=targets,
                 landmarks=per_vertex, delta_min_state_rows=delta_rows)
    rows = {(r.origin, r.id): r for r in tree.collect()}
    requests = spark.createDataFrame([(rid, s, t) for rid, s, t in pairs if (s, t) in rows],
                                     "request_id bigint, origin bigint, target bigint")
    paths = {r.request_id: r.path for r in walk_back(tree, requests, ["origin"], ["request_id"]).collect()}
    for rid, s, t in pairs:
        dist, hops, pred = dijkstra(edges, s)
        if t not in dist:
            assert (s, t) not in rows
            continue
        assert rows[(s, t)].distance == dist[t] and rows[(s, t)].hops == hops[t]
        path = paths[rid]
        assert len(path) == hops[t] + 1 and path[0] == s and path[-1] == t
        assert all(pred[b] == a for a, b in zip(path, path[1:]))


def test_zero_weight_cycle_is_not_a_negative_one(spark):
    edges = [(i, i + 1, 1.0) for i in range(30)] + [(5, 4, -1.0), (12, 11, 0.0), (11, 12, 0.0)]
    idx = index_edges(spark.createDataFrame(edges, EDGE_SCHEMA), keep_negative_loops=True)
    got = {r.id: r.distance for r in relax(idx, _seed(spark, 0), spec=RelaxSpec(hops=True, pred=True), negative=True).collect()}
    assert got[11] == 11.0 and got[12] == 11.0 and got[30] == 29.0


def test_landmark_bounds_allow_for_rounding_and_unreachable_targets(spark):
    edges = [(1, 2, 0.1), (2, 3, 0.2), (3, 4, 0.3), (4, 5, 0.0), (6, 1, 1.0)]
    df = spark.createDataFrame(edges, EDGE_SCHEMA)
    idx = index_edges(df)
    rev = index_edges(df.select(df.dst.alias("src"), df.src.alias("dst"), "weight"))
    per_vertex = landmark_distances(idx, rev, spark.createDataFrame([(0, 2)], "rank int, id bigint"))
    seeds = spark.createDataFrame([(1, 1, 0.0), (2, 2, 0.0)], "origin bigint, id bigint, distance double")
    targets = spark.createDataFrame([(1, 5), (2, 6)], "origin bigint, target bigint")
    rows = {(r.origin, r.id): r.distance for r in relax(with_landmarks(idx, per_vertex), seeds, origin=("origin",),
                                                        targets=targets, landmarks=per_vertex).collect()}
    assert rows[(1, 5)] == 0.1 + 0.2 + 0.3 + 0.0 and (2, 6) not in rows


def test_paths_along_a_long_chain_take_few_rounds(spark, monkeypatch):
    tables = []
    store = shortest_paths.materialize
    monkeypatch.setattr(shortest_paths, "materialize", lambda df, **how: tables.append(1) or store(df, **how))
    tree = spark.range(1001).selectExpr("0 as origin", "id", "if(id > 0, id - 1, null) as pred")
    requests = spark.createDataFrame([(1, 0, 1000), (2, 0, 0), (3, 0, 613)], "request int, origin int, target bigint")
    paths = {r.request: r.path for r in walk_back(tree, requests, ["origin"], ["request"]).collect()}
    assert paths == {1: list(range(1001)), 2: [0], 3: list(range(614))}
    assert len(tables) <= 2 * 11 + 1


def test_resumed_search_reads_the_kept_edges(spark, scratch):
    edges = _random_graph(random.Random(6), 40, 150, hub=3)
    df = spark.createDataFrame(edges, EDGE_SCHEMA)
    with pytest.raises(RuntimeError, match="not finished"):
        relax(index_edges(df, fanout_chunk=20, work_dir=scratch), _seed(spark, 0), max_rounds=2, work_dir=scratch)
    again = index_edges(df, fanout_chunk=20, work_dir=scratch)
    assert set(df.inputFiles()).isdisjoint(again.edges.inputFiles()) and all(scratch in f for f in again.edges.inputFiles())
    # Grouped by the keys of its layout, the kept table needs no shuffle.
    keys = ["src", *(["salt"] if again.n_split else [])]
    assert "Exchange" not in again.edges.groupBy(*keys).count()._jdf.queryExecution().executedPlan().toString()
    assert {r.id: r.distance for r in relax(again, _seed(spark, 0), work_dir=scratch).collect()} == dijkstra(edges, 0)[0]
    with pytest.raises(ValueError, match="another search"):
        index_edges(df.limit(10), fanout_chunk=20, work_dir=scratch)


def test_few_improvements_do_not_rewrite_a_large_state(spark, monkeypatch):
    """One vertex improves in each of many rounds: the others' rows are merged only while most of them still change."""
    edges = [(0, i, 10.0) for i in range(1, 500)] + [(i, i + 1, 0.25) for i in range(25)]
    merges = []
    merge = shortest_paths._merge
    monkeypatch.setattr(shortest_paths, "_merge", lambda *args: merges.append(1) or merge(*args))
    idx = index_edges(spark.createDataFrame(edges, EDGE_SCHEMA), fanout_chunk=100)
    got = {r.id: r.distance for r in relax(idx, _seed(spark, 0), delta_min_state_rows=1).collect()}
    assert got == {i: 0.25 * i if i <= 25 else 10.0 for i in range(500)}
    assert len(merges) == 2


def test_crowded_keys_are_found_without_counting_every_key(spark):
    rows = spark.range(0, 3000).select(F.when(F.col("id") < 1000, 7).otherwise(F.col("id")).alias("src"))
    kept = {r["src"]: r["count"] for r in shortest_paths._crowded(rows, ["src"], 100).groupBy("src").count().collect()}
    assert kept[7] == 1000
    assert len(kept) < 20
