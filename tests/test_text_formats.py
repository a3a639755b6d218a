import glob
import math
import os

from pyspark.sql import functions as F

from meridian.functions.text import format_double
from meridian.plans.road import write_path_report
from meridian.sources import edge_lists as E
from meridian.sources import reports as R
from meridian.sources import sectioned as S
from meridian.sources.tables import read_lines

LINE_SCHEMA = "file string, line_no bigint, value string"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_edge_list_parsing_with_dirty_lines(spark):
    # A made-up edge-list file with padding, tabs, CR, a fourth token, a bad id and blank lines.
    text = ["  8 ", "11", "0 1 1.0", "  0   2 2.0", "1 3\t10.0\r", "x12 3 1.0", "", "2 5", "2 3 4.0 extra",
            "3 3 0.5", "7"]
    lines = _lines(spark, [("f", i + 1, v) for i, v in enumerate(text)])
    edges = sorted((r.line_no, r.src, r.dst, r.weight) for r in E.edge_lines(lines).collect())
    assert edges == [(3, 0, 1, 1.0), (4, 0, 2, 2.0), (5, 1, 3, 10.0), (9, 2, 3, 4.0), (10, 3, 3, 0.5)]
    assert [(r.line_no, r.value) for r in E.bad_edge_lines(lines).collect()] == [(6, "x12 3 1.0")]
    hdr = E.headers(lines).collect()
    assert [(r.file, r.n_vertices, r.n_edges) for r in hdr] == [("f", 8, 11)]


def test_sectioned_vertices_edges_and_checks(spark):
    # A made-up sectioned file: a redeclared id, a later marker, an undeclared source.
    text = ["a Old Name", "b Alder Quay", "c Dock 7", "d Elm", "a Birch Hill", "#", "b a 1.5", "a c 2.0",
            "# later marker lines are skipped", "", "b c 4.0", "z a 1.0"]
    lines = _lines(spark, [("g", i + 1, v) for i, v in enumerate(text)])
    verts = {r.id: r.name for r in S.vertices(lines).collect()}
    assert verts == {"a": "Birch Hill", "b": "Alder Quay", "c": "Dock 7", "d": "Elm"}
    kept = sorted((r.src, r.dst, r.weight) for r in S.edges(lines).collect())
    assert kept == [("a", "c", 2.0), ("b", "a", 1.5), ("b", "c", 4.0)]
    c = S.checks(lines).collect()[0]
    assert (c.n_vertex_lines, c.n_vertices, c.n_redeclared, c.n_marker_lines, c.n_blank_lines,
            c.n_edge_lines, c.n_dropped_edges) == (5, 4, 1, 2, 1, 4, 1)


def test_format_double(spark):
    values = [0.0, 1.5, 3.0, 1e7, 1.2e-4, 0.1 + 0.2, 123456789.25, math.inf, 2.5e-9]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r.s for r in df.select(format_double(F.col("d")).alias("s")).collect()]
    assert got == ["0.0", "1.5", "3.0", "10000000.0", "0.00012", "0.30000000000000004", "123456789.25",
                   "Infinity", "0.0000000025"]


def test_report_round_trip(spark, scratch):
    rows = spark.createDataFrame(
        [("Alder Quay", 0.0, ["Alder Quay"]), ("Birch  Hill ", 1.5, ["Alder Quay", "Birch  Hill "]),
         ("Elm", math.inf, ["Elm"])], "label string, distance double, names array<string>")
    out = os.path.join(scratch, "report")
    write_path_report(rows, out, "label", "names")
    write_path_report(rows, out, "label", "names")
    text = [line for p in sorted(glob.glob(os.path.join(out, "part-*"))) for line in open(p).read().splitlines()]
    assert len(text) == 12
    for i in range(0, len(text), 2):
        assert text[i].startswith("Distance to ") and text[i + 1].startswith("Path: [")
    lines = read_lines(spark, out)
    got = sorted((r.name, r.distance) for r in R.distance_lines(lines).collect())
    assert got == sorted([("Alder Quay", 0.0), ("Birch  Hill ", 1.5), ("Elm", math.inf)] * 2)
    per_name = {r.name: r["count"] for r in R.distance_lines(lines).groupBy("name").count().collect()}
    assert set(per_name.values()) == {2}


def test_read_lines_numbers_lines(spark, scratch):
    path = os.path.join(scratch, "a.txt")
    with open(path, "w") as fh:
        fh.write("\n".join(f"line {i}" for i in range(1, 501)) + "\n")
    got = [(r.line_no, r.value) for r in read_lines(spark, path).orderBy("line_no").collect()]
    assert got == [(i, f"line {i}") for i in range(1, 501)]
