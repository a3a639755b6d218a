"""Graphs written as sectioned text, read in file order, and how a graph treats edges of undeclared vertices."""

import glob
import os
from collections import Counter
from urllib.parse import unquote

import pytest

from meridian.operators.graph import DanglingEdgeError, build_graph
from meridian.plans import files, road

VERTICES = "vertex_id bigint, name string"
EDGES = "src bigint, dst bigint, weight double"


def _written_lines(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines += f.read().split("\n")[:-1]
    return lines


def test_road_export_holds_vertices_marker_and_edges_in_order(spark, tiny, scratch):
    out = os.path.join(scratch, "road")
    rows = road.export_road_graph_sectioned(spark, tiny, output_path=out).collect()
    lines = _written_lines(out)
    want = {kind: Counter(r["value"] for r in rows if r["kind"] == kind) for kind in ("vertex", "marker", "edge")}
    at = lines.index("#")
    assert want["vertex"] and want["edge"] and want["marker"] == Counter(["#"])
    assert Counter(lines[:at]) == want["vertex"] and Counter(lines[at + 1:]) == want["edge"]


def test_converted_edge_lists_keep_their_line_order(spark, tiny, scratch):
    out = os.path.join(scratch, "converted")
    want = {}
    for r in files.convert_edge_list_to_sectioned(spark, tiny, output_dir=out).orderBy("file", "seq").collect():
        want.setdefault(r["file"], []).append(r["value"])
    folders = {unquote(os.path.basename(f).removeprefix("file=")): f for f in glob.glob(os.path.join(out, "file=*"))}
    assert {file: _written_lines(folder) for file, folder in folders.items()} == want


def test_edges_of_undeclared_vertices(spark):
    vertices = spark.createDataFrame([(1, "a"), (2, None)], VERTICES)
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (4, 1, None), (2, 1, float("nan"))], EDGES)

    def parts(graph):
        return (sorted((r.id, r.declared) for r in graph.vertices.collect()), sorted((r.src, r.dst) for r in graph.edges.collect()))

    assert parts(build_graph(vertices, edges)) == ([(1, True), (2, True), (3, False), (4, False)], [(1, 2), (2, 3)])
    assert parts(build_graph(vertices, edges, dangling="drop")) == ([(1, True), (2, True)], [(1, 2)])
    with pytest.raises(DanglingEdgeError):
        build_graph(vertices, edges, dangling="fail")
    assert parts(build_graph(vertices, edges.where("src = 1"), dangling="fail")) == ([(1, True), (2, True)], [(1, 2)])
    with pytest.raises(ValueError):
        build_graph(vertices, edges, dangling="other")
