import math
import os
import re

import duckdb

from meridian.plans import files, files_sql
from tests.brute import dijkstra
from tests.sqlcheck import assert_same, duck

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _parse_files(data_dir):
    """Per file: declared V and edges, parsed in plain Python for comparison."""
    rows = duckdb.connect().execute(f"SELECT file, line_no, value FROM '{data_dir}/ewd_lines.parquet' "
                                    "ORDER BY file, line_no").fetchall()
    out = {}
    for file, _, value in rows:
        g = out.setdefault(file, {"v": None, "seen_header": False, "edges": []})
        toks = re.findall(r"[^ \t\r\n]+", value)
        if len(toks) == 1 and not g["seen_header"]:
            g["seen_header"] = True
            g["v"] = int(toks[0]) if INT.match(toks[0]) else None
        elif len(toks) >= 3 and INT.match(toks[0]) and INT.match(toks[1]) and DEC.match(toks[2]):
            g["edges"].append((int(toks[0]), int(toks[1]), float(toks[2])))
    return {f: g for f, g in out.items() if g["v"] is not None}


def test_edge_list_distances_and_reports_match_brute_force(spark, tiny, scratch):
    parsed = _parse_files(tiny)
    dist = {(r.file, r.id): r.distance for r in files.edge_list_file_distances(spark, tiny).collect()}
    report = {(r.file, r.id): r for r in
              files.edge_list_path_report(spark, tiny, report_dir=os.path.join(scratch, "r")).collect()}
    p2p = {r.file: r for r in files.edge_list_point_to_point(spark, tiny).collect()}
    assert set(p2p) == set(parsed)
    for f, g in parsed.items():
        usable = [e for e in g["edges"] if e[2] >= 0]
        want, hops, _ = dijkstra(usable, 0)
        verts = set(range(g["v"])) | {x for e in g["edges"] for x in e[:2]}
        for v in verts:
            d = want.get(v, math.inf)
            assert math.isclose(dist[(f, v)], d, rel_tol=1e-12) or dist[(f, v)] == d
            r = report[(f, v)]
            if math.isinf(d):
                assert r.path == [v]
            else:
                assert r.path[0] == 0 and r.path[-1] == v and len(r.path) == hops[v] + 1
        target = g["v"] - 1
        assert p2p[f].target_id == target
        assert p2p[f].distance == dist.get((f, target), want.get(target, math.inf))


def test_edge_list_sql_jobs(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, folder)
        con = duck(data_dir)
        assert_same(files.edge_list_headers(spark, data_dir), con, files_sql.EDGE_LIST_HEADERS_SQL)
        assert_same(files.ingest_edge_list_files(spark, data_dir), con, files_sql.EDGE_LINES_SQL)
        assert_same(files.sectioned_graph_vertices(spark, data_dir), con, files_sql.SECTIONED_VERTICES_SQL)
        assert_same(files.sectioned_graph_edges(spark, data_dir), con, files_sql.SECTIONED_EDGES_SQL)
        assert_same(files.report_distances(spark, data_dir), con, files_sql.REPORT_DISTANCE_LINES_SQL)
        assert_same(files.report_latest_distances(spark, data_dir), con, files_sql.REPORT_LATEST_SQL)
        assert_same(files.adjacency_edges(spark, data_dir), con, files_sql.ADJACENCY_EDGES_SQL)


def test_conversion_round_trip(spark, tiny, scratch):
    parsed = _parse_files(tiny)
    out = os.path.join(scratch, "sectioned")
    rows = files.convert_edge_list_to_sectioned(spark, tiny, output_dir=out).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file, []).append(r)
    for f, g in parsed.items():
        lines = sorted(by_file[f], key=lambda r: r.seq)
        assert [r.seq for r in lines] == list(range(len(lines)))
        marker = [r.seq for r in lines if r.kind == "marker"]
        assert marker == [g["v"]]
        back = sorted((int(a), int(b), float(c)) for a, b, c in
                      (r.value.split(" ") for r in lines if r.kind == "edge"))
        assert back == sorted(g["edges"])


def test_all_paths_report_on_sectioned_file(spark, scratch):
    # A made-up sectioned file: "b" has the least name, so it is the source.
    text = ["a Old Name", "b Alder Quay", "c Dock 7", "d Elm", "a Birch Hill", "#", "b a 1.5", "a c 2.0",
            "# later marker lines are skipped", "b c 4.0", "z a 1.0"]
    data_dir = os.path.join(scratch, "tables")
    spark.createDataFrame([("g.txt", i + 1, v) for i, v in enumerate(text)],
                          "file string, line_no bigint, value string").write.parquet(
        os.path.join(data_dir, "section_lines.parquet"))
    out = os.path.join(scratch, "report")
    got = {r.id: (r.name, r.distance, r.path) for r in files.all_paths_report(spark, data_dir, out).collect()}
    assert got == {"b": ("Alder Quay", 0.0, ["Alder Quay"]),
                   "a": ("Birch Hill", 1.5, ["Alder Quay", "Birch Hill"]),
                   "c": ("Dock 7", 3.5, ["Alder Quay", "Birch Hill", "Dock 7"]),
                   "d": ("Elm", math.inf, ["Elm"])}
    text_out = sorted(r.value for r in spark.read.text(out).collect())
    assert "Distance to Dock 7: 3.5" in text_out and "Path: [Alder Quay, Birch Hill, Dock 7]" in text_out
    assert "Distance to Elm: Infinity" in text_out


def test_adjacency_distances_match_brute_force(spark, tiny):
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT graph_id, vertex, neighbors FROM '{tiny}/adjacency_maps.parquet'").fetchall()
    graphs = {}
    for gid, v, nbrs in rows:
        g = graphs.setdefault(gid, {"listed": set(), "edges": [], "verts": set()})
        g["listed"].add(v)
        g["verts"].add(v)
        for n in nbrs or []:
            if n["neighbor"] is not None:
                g["verts"].add(n["neighbor"])
                w = n["weight"]
                if w is not None and not math.isnan(w) and w >= 0:
                    g["edges"].append((v, n["neighbor"], w))
    got = {(r.graph_id, r.vertex): r.distance for r in files.adjacency_map_distances(spark, tiny).collect()}
    tree = {(r.graph_id, r.vertex): r for r in files.adjacency_map_path_tree(spark, tiny).collect()}
    want = {}
    for gid, g in graphs.items():
        if "0" not in g["listed"]:
            continue
        dist, hops, pred = dijkstra(g["edges"], "0")
        for v in g["verts"]:
            want[(gid, v)] = dist.get(v, math.inf)
            t = tree[(gid, v)]
            assert t.hops == hops.get(v) and t.pred == pred.get(v)
    assert got == want
