"""Sectioned graph files: ``id name`` vertex lines, a ``#`` marker line, then ``src dst weight``.

Input is a table of lines ``(file, line_no, value)``.  The marker is the first line
(by ``line_no``) starting with ``#``; later ``#`` lines and blank lines are skipped.
Ids are strings and compare exactly; the last declaration of an id names it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.text import parse_decimal


def _with_marker(lines: DataFrame) -> DataFrame:
    """Each line with its file's marker line number (null when the file has none)."""
    markers = (lines.where(F.col("value").startswith("#"))
               .groupBy("file").agg(F.min("line_no").alias("_marker")))
    return lines.join(markers, "file", "left")


def vertex_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines before the marker, split at the first space into id and name.

    A line without a space declares ``id = name = line``; names keep inner, doubled
    and trailing spaces verbatim.
    """
    before = _with_marker(lines).where(
        (F.col("value") != "") & (F.col("_marker").isNull() | (F.col("line_no") < F.col("_marker"))))
    has_space = F.instr(F.col("value"), " ") > 0
    parts = F.split(F.col("value"), " ", 2)
    return before.select(
        "file", "line_no",
        F.when(has_space, parts[0]).otherwise(F.col("value")).alias("id"),
        F.when(has_space, parts[1]).otherwise(F.col("value")).alias("name"))


def vertices(lines: DataFrame) -> DataFrame:
    """Declared vertices ``(file, id, name)``, the declaration with the greatest line winning."""
    return (vertex_lines(lines).groupBy("file", "id")
            .agg(F.max_by("name", "line_no").alias("name")))


def edge_lines(lines: DataFrame) -> DataFrame:
    """All edge lines: after the marker, non-empty, not starting with ``#``; split on single spaces."""
    after = _with_marker(lines).where(
        F.col("_marker").isNotNull() & (F.col("line_no") > F.col("_marker"))
        & (F.col("value") != "") & ~F.col("value").startswith("#"))
    parts = F.split(F.col("value"), " ")
    return after.select("file", "line_no", parts[0].alias("src"), F.get(parts, 1).alias("dst"),
                        parse_decimal(F.get(parts, 2)).alias("weight"))


def edges_with_status(lines: DataFrame, declared: DataFrame | None = None) -> DataFrame:
    """Edge lines with ``kept``: both endpoints declared in the same file."""
    declared = declared if declared is not None else vertices(lines)
    ids = declared.select("file", "id")
    src_ok = ids.select("file", F.col("id").alias("src"), F.lit(True).alias("_s"))
    dst_ok = ids.select("file", F.col("id").alias("dst"), F.lit(True).alias("_d"))
    return (edge_lines(lines).join(src_ok, ["file", "src"], "left").join(dst_ok, ["file", "dst"], "left")
            .select("file", "line_no", "src", "dst", "weight",
                    (F.col("_s").isNotNull() & F.col("_d").isNotNull()).alias("kept")))


def edges(lines: DataFrame, declared: DataFrame | None = None) -> DataFrame:
    """Edges whose two endpoints are declared: ``(file, line_no, src, dst, weight)``."""
    return edges_with_status(lines, declared).where("kept").drop("kept")


def dropped_edges(lines: DataFrame, declared: DataFrame | None = None) -> DataFrame:
    """Edge lines dropped because an endpoint is not declared."""
    return edges_with_status(lines, declared).where(~F.col("kept")).drop("kept")


def checks(lines: DataFrame) -> DataFrame:
    """Per-file validation counts of a sectioned graph file."""
    vlines = vertex_lines(lines)
    vstats = vlines.groupBy("file").agg(F.count(F.lit(1)).alias("n_vertex_lines"),
                                        F.count_distinct("id").alias("n_vertices"))
    lstats = lines.groupBy("file").agg(
        F.count_if(F.col("value").startswith("#")).alias("n_marker_lines"),
        F.count_if(F.col("value") == "").alias("n_blank_lines"))
    estats = edges_with_status(lines).groupBy("file").agg(
        F.count(F.lit(1)).alias("n_edge_lines"), F.count_if(~F.col("kept")).alias("n_dropped_edges"))
    zero = F.lit(0).cast("bigint")
    return (lstats.join(vstats, "file", "left").join(estats, "file", "left")
            .select("file",
                    F.coalesce("n_vertex_lines", zero).alias("n_vertex_lines"),
                    F.coalesce("n_vertices", zero).alias("n_vertices"),
                    (F.coalesce("n_vertex_lines", zero) - F.coalesce("n_vertices", zero)).alias("n_redeclared"),
                    "n_marker_lines", "n_blank_lines",
                    F.coalesce("n_edge_lines", zero).alias("n_edge_lines"),
                    F.coalesce("n_dropped_edges", zero).alias("n_dropped_edges")))
