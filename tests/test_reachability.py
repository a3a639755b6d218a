"""Groups of mutually reachable vertices against brute force, and the layout of stored edges."""

import random

import pytest
from pyspark.sql import functions as F

from meridian.operators import shortest_paths
from meridian.operators.reachability import mutual_groups
from meridian.plans import road

VERTICES = "vertex_id bigint, name string"
EDGES = "src bigint, dst bigint, weight double"


def _groups(edges):
    """The set of vertices in the group of each vertex that has company."""
    after = {}
    for a, b in edges:
        after.setdefault(a, set()).add(b)
        after.setdefault(b, set())
    reach = {}
    for start in after:
        seen, todo = set(), [start]
        while todo:
            for b in after[todo.pop()] - seen:
                seen.add(b)
                todo.append(b)
        reach[start] = seen
    return {a: frozenset(b for b in reach[a] if a in reach[b]) | {a} for a in after}


def _random_edges(seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(80)]
    # A chain out of and into the rest, a plain cycle, two cycles that share a vertex, and a chain that leads nowhere.
    chain = [3, *range(100, 109), 5]
    cycle = [*range(200, 207), 200]
    loops = [300, 301, 302, 300, 303, 304, 305, 300]
    tail = [7, *range(400, 405)]
    return edges + [pair for path in (chain, cycle, loops, tail) for pair in zip(path, path[1:])] + [(500, 500)]


def test_areas_match_brute_force(spark, tmp_path):
    edges = _random_edges(1)
    rows = [(a, b, float(i % 3)) for i, (a, b) in enumerate(edges + edges[:5])]
    rows += [(205, 3, None), (205, 3, -1.0), (205, 3, float("nan")), (600, 1, None)]
    spark.createDataFrame(rows, EDGES).write.parquet(str(tmp_path / "road_edges.parquet"))
    spark.createDataFrame([(a, None) for a in (1, 2, 700)], VERTICES).write.parquet(str(tmp_path / "road_vertices.parquet"))
    want = {a: (min(group), len(group)) for a, group in _groups(edges).items()}
    want |= {a: (a, 1) for a in (1, 2, 600, 700) if a not in want}
    assert {r.id: (r.area, r.size) for r in road.mutually_reachable_areas(spark, str(tmp_path)).collect()} == want


def test_long_cycles_end_in_few_rounds(spark, monkeypatch):
    monkeypatch.setattr("meridian.operators.reachability.relax", None)
    n = 3000
    # A cycle, and another one with a dead end at every vertex.
    edges = spark.range(n).select(F.col("id").alias("src"), ((F.col("id") + 1) % n).alias("dst"))
    other = edges.select((F.col("src") + n).alias("src"), (F.col("dst") + n).alias("dst"))
    spurs = spark.range(n).select((F.col("id") + n).alias("src"), (F.col("id") + 2 * n).alias("dst"))
    groups = mutual_groups(edges.unionByName(other).unionByName(spurs)).groupBy("root").count().orderBy("root").collect()
    assert [tuple(r) for r in groups] == [(0, n), (n, n)]


def test_no_edges(spark):
    assert mutual_groups(spark.createDataFrame([(1, 1)], "src bigint, dst bigint")).count() == 0


@pytest.mark.parametrize("chunk", [1 << 16, 2])
def test_stored_edges_are_not_shuffled_again(spark, chunk):
    edges = spark.range(40).select(F.col("id") % 4, "id", F.lit(1.0)).toDF("src", "dst", "weight")
    settings = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for setting in settings:
        spark.conf.set(setting, -1)
    try:
        index = shortest_paths.index_edges(edges, fanout_chunk=chunk)
        frontier = spark.range(4).select("id", F.lit(0.0).alias("distance"))
        plan = shortest_paths._expand(frontier, index, (), shortest_paths.RelaxSpec())._jdf.queryExecution().executedPlan().toString()
    finally:
        for setting in settings:
            spark.conf.unset(setting)
    # One shuffle, that of the frontier.
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_rounds_neither_sort_the_edges_nor_broadcast_the_frontier(spark):
    index = shortest_paths.index_edges(spark.range(1000).selectExpr("id as src", "id + 1 as dst", "1.0D as weight"))
    frontier = spark.range(5).selectExpr("id", "0.0D as distance")
    rows = shortest_paths._expand(frontier, index, (), shortest_paths.RelaxSpec(), hashed=True)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "Broadcast" not in plan
    assert sorted(tuple(r) for r in rows.collect()) == [(i + 1, 1.0) for i in range(5)]
