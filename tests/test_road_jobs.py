import math
import os

import pytest
from pyspark.sql import functions as F

from meridian.operators.graph import clean_edges
from meridian.plans import road, road_sql
from tests.sqlcheck import assert_same, duck

SQL_CASES = [
    (road.road_distances_from_source, road_sql.DISTANCES_FROM_HUB_SQL),
    (road.unreachable_vertices, road_sql.UNREACHABLE_FROM_HUB_SQL),
    (road.vertices_within_cost, road_sql.WITHIN_BUDGET_FROM_HUB_SQL),
    (road.farthest_vertices, road_sql.FARTHEST_FROM_HUB_SQL),
    (road.hop_levels_from_source, road_sql.HOP_LEVELS_FROM_HUB_SQL),
    (road.point_to_point_distance, road_sql.HUB_TO_HUB_DISTANCE_SQL),
    (road.road_vertex_set, road_sql.VERTEX_SET_SQL),
    (road.road_endpoint_vertices, road_sql.ENDPOINT_VERTICES_SQL),
    (road.road_destination_vertices, road_sql.DESTINATION_VERTICES_SQL),
    (road.road_dangling_edges, road_sql.DANGLING_EDGES_SQL),
    (road.road_quarantine_invalid_edges, road_sql.INVALID_EDGES_SQL),
    (road.road_drop_self_loops, road_sql.NON_LOOP_EDGES_SQL),
    (road.clean_road_edges, road_sql.CLEAN_EDGES_SQL),
    (road.road_default_source, road_sql.DEFAULT_SOURCE_SQL),
    (road.road_vertex_out_edges, road_sql.OUT_EDGES_OF_VERTEX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_road_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _usable_edges(con):
    return con.execute("SELECT src, dst, min(weight) FROM road_edges WHERE weight IS NOT NULL AND NOT isnan(weight) "
                       "AND weight >= 0 AND src <> dst GROUP BY src, dst").fetchall()


def test_tree_laws(spark, tiny):
    tree = {r.id: r for r in road.road_shortest_path_tree(spark, tiny).collect()}
    con = duck(tiny)
    edges = {(s, d): w for s, d, w in _usable_edges(con)}
    src = road.DEFAULT_SOURCE
    assert tree[src].distance == 0.0 and tree[src].hops == 0 and tree[src].pred is None
    for v, r in tree.items():
        if v == src or math.isinf(r.distance):
            assert v == src or (r.hops is None and r.pred is None)
            continue
        p = tree[r.pred]
        assert p.distance + edges[(r.pred, v)] == r.distance and p.hops == r.hops - 1
        better = [u for (u, x), w in edges.items() if x == v and u in tree
                  and tree[u].distance + w == r.distance and tree[u].hops == r.hops - 1]
        assert min(better) == r.pred


def test_path_report_follows_tree(spark, tiny, scratch):
    out = os.path.join(scratch, "report")
    rows = {r.id: r for r in road.road_path_report(spark, tiny, report_dir=out).collect()}
    tree = {r.id: r for r in road.road_shortest_path_tree(spark, tiny).collect()}
    for v, r in rows.items():
        if math.isinf(r.distance):
            assert r.names == [r.label]
        else:
            assert len(r.names) == tree[v].hops + 1 and r.names[-1] == r.label
    text = spark.read.text(out).count()
    assert text == 2 * len(rows)


def test_nearest_hub_is_min_of_single_sources(spark, tiny):
    got = {r.id: (r.distance, r.hub) for r in road.nearest_hub_distances(spark, tiny).collect()}
    singles = {h: {r.id: r.distance for r in road.road_distances_from_source(spark, tiny, h).collect()}
               for h in road.HUBS}
    for v, (d, h) in got.items():
        best = min(singles[x][v] for x in road.HUBS)
        assert d == best
        assert h == (None if math.isinf(best) else min(x for x in road.HUBS if singles[x][v] == best))


def test_hub_matrix_and_route_requests_agree_with_single_source(spark, tiny):
    matrix = {(r.from_hub, r.to_hub): r.distance for r in road.hub_distance_matrix(spark, tiny).collect()}
    assert len(matrix) == 64
    single = {h: {r.id: r.distance for r in road.road_distances_from_source(spark, tiny, h).collect()}
              for h in road.HUBS[:2]}
    for a in road.HUBS[:2]:
        for b in road.HUBS:
            assert matrix[(a, b)] == single[a][b]
    answers = road.route_request_distances(spark, tiny).collect()
    paths = {r.request_id: r for r in road.route_request_paths(spark, tiny).collect()}
    for r in answers:
        if r.distance is None or math.isinf(r.distance):
            assert paths[r.request_id].path is None
            continue
        dist = {x.id: x.distance for x in road.road_distances_from_source(spark, tiny, r.source_id).collect()}
        assert r.distance == dist[r.target_id]
        p = paths[r.request_id]
        assert p.distance == r.distance and p.path[0] == r.source_id and p.path[-1] == r.target_id


def test_profile_and_negative_weights(spark, tiny):
    prof = road.graph_profile(spark, tiny).collect()[0]
    dist = [r.distance for r in road.road_distances_from_source(spark, tiny).collect()]
    finite = [d for d in dist if not math.isinf(d)]
    assert prof.n_vertices == len(dist) and prof.n_reached == len(finite)
    assert prof.max_distance == max(finite) and abs(prof.sum_distance - sum(finite)) < 1e-6
    neg = {r.id: r.distance for r in road.negative_weight_distances(spark, tiny).collect()}
    con = duck(tiny)
    for s, d, w in con.execute("SELECT src, dst, weight FROM road_edges WHERE weight IS NOT NULL "
                               "AND NOT isnan(weight)").fetchall():
        assert neg[d] <= neg[s] + w + 1e-9


def test_adjacency_lists_sorted_with_sinks(spark, tiny):
    rows = road.road_adjacency_lists(spark, tiny)
    assert rows.where(F.col("neighbors").isNull()).count() == 0
    con = duck(tiny)
    n_edges = con.execute("SELECT count(*) FROM road_edges").fetchall()[0][0]
    assert rows.select(F.sum(F.size("neighbors"))).collect()[0][0] == n_edges


def test_flagship_resumes_from_work_dir(spark, tiny, scratch):
    work = os.path.join(scratch, "work")
    first = {r.id: r.distance for r in road.road_distances_from_source(spark, tiny, work_dir=work).collect()}
    rounds = sorted(os.listdir(work))
    again = {r.id: r.distance for r in road.road_distances_from_source(spark, tiny, work_dir=work).collect()}
    assert again == first
    assert sorted(os.listdir(work)) == rounds  # a finished run is not redone


def test_adjacency_list_element_order(spark, data_root):
    rows = road.road_adjacency_lists(spark, os.path.join(data_root, "odd")).collect()

    def order(e):
        w = e["weight"]
        return (e["dst"], 0 if w is None else (2 if math.isnan(w) else 1), 0.0 if w is None or math.isnan(w) else w)

    for r in rows:
        assert [order(e) for e in r.neighbors] == sorted(order(e) for e in r.neighbors)


def test_work_dir_of_another_source_is_refused(spark, tiny, scratch):
    work = os.path.join(scratch, "rounds")
    road.road_distances_from_source(spark, tiny, work_dir=work).count()
    with pytest.raises(ValueError, match="another search"):
        road.road_distances_from_source(spark, tiny, source=1000010, work_dir=work)


@pytest.fixture()
def small_roads(spark, scratch):
    """1 -> 2 -> 3 -> 4 and 2 -> 5, with an isolated vertex 6; made up for the tests."""
    spark.createDataFrame([(1, "Alm"), (2, "Bay, old"), (3, None), (4, "Alm"), (6, "Fen ")], "vertex_id bigint, name string") \
        .write.parquet(os.path.join(scratch, "road_vertices.parquet"))
    spark.createDataFrame([(1, 2, 0.5), (2, 3, 1.0), (3, 4, 0.25), (2, 5, 2.0), (1, 4, 9.0)], "src bigint, dst bigint, weight double") \
        .write.parquet(os.path.join(scratch, "road_edges.parquet"))
    (spark.createDataFrame([(10, 1, 4), (11, 1, 4), (12, 2, 5), (13, 3, 3), (14, 1, 6), (15, 1, None), (16, 1, 99)],
                           "request_id bigint, source_id bigint, target_id bigint")
     .withColumn("requested_at", F.lit("2024-03-01").cast("timestamp")).write.parquet(os.path.join(scratch, "route_requests.parquet")))
    return scratch


def test_request_report_names_the_stops_and_appends(spark, small_roads):
    out = os.path.join(small_roads, "report")
    rows = {r.request_id: (r.label, r.distance, r.names) for r in road.route_request_report(spark, small_roads, out).collect()}
    trip = ("Alm", 1.75, ["Alm", "Bay, old", "3", "Alm"])
    assert rows == {10: trip, 11: trip, 12: ("5", 2.0, ["Bay, old", "5"]), 13: ("3", 0.0, ["3"]),
                    14: ("Fen ", math.inf, ["Fen "])}
    pairs = {(f"Distance to {label}: {'Infinity' if math.isinf(d) else d}", f"Path: [{', '.join(names)}]")
             for label, d, names in rows.values()}
    road.route_request_report(spark, small_roads, out)
    found = []
    for name in os.listdir(out):
        if name.startswith("part-"):
            with open(os.path.join(out, name)) as file:
                lines = file.read().splitlines()
            found += zip(lines[::2], lines[1::2])
    assert len(found) == 2 * len(rows) and set(found) == pairs


def test_segment_dependence_counts_subtrees(spark, small_roads, tiny):
    rows = {(r.src, r.dst): r.n_served for r in road.road_segment_dependence(spark, small_roads, 1).collect()}
    assert rows == {(1, 2): 4, (2, 3): 2, (3, 4): 1, (2, 5): 1}
    assert road.road_segment_dependence(spark, small_roads, 6).count() == 0
    tree = {r.id: r for r in road.road_shortest_path_tree(spark, tiny).where("hops > 0").collect()}
    served = road.road_segment_dependence(spark, tiny).collect()
    assert {(r.src, r.dst) for r in served} == {(r.pred, r.id) for r in tree.values()}
    assert sum(r.n_served for r in served) == sum(r.hops for r in tree.values())
    assert sum(r.n_served for r in served if r.src == road.DEFAULT_SOURCE) == len(tree)


def test_cleaning_deals_edges_over_more_tasks_as_they_grow(spark):
    edges = spark.range(4000).selectExpr("id % 1000 as src", "id % 1000 + 1 as dst", "cast(id as double) as weight")
    cleaned = clean_edges(edges, rows_per_task=50)
    held = cleaned.groupBy(F.spark_partition_id()).count().collect()
    assert len(held) > 60 and max(r["count"] for r in held) < 50
    assert {(r.src, r.dst, r.weight, r.n_rows) for r in cleaned.collect()} == {(i, i + 1, float(i), 4) for i in range(1000)}
