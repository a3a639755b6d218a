"""Jobs over graphs held in text files and neighbour lists.

Each file (or neighbour-list graph) is its own graph.  All files are solved in one
distributed search: the file name is part of every join and grouping key (the
``scope`` of :func:`meridian.operators.shortest_paths.relax`), so files of very
different sizes share the cluster instead of running one after another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.graph import usable_weight
from meridian.operators.ranking import id_range, rank_within
from meridian.operators.shortest_paths import (
    INF, RelaxSpec, complete_distances, index_edges, relax, tree_paths)
from meridian.plans.road import write_path_report
from meridian.session import materialize
from meridian.sources import adjacency as A
from meridian.sources import edge_lists as E
from meridian.sources import reports as R
from meridian.sources import sectioned as S
from meridian.sources.tables import read_table

TREE = RelaxSpec(hops=True, pred=True)


# ---- plain edge-list files ----

def ingest_edge_list_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed edges of every edge-list file; with ``output_dir`` also the quarantine and headers."""
    lines = read_table(spark, data_dir, "ewd_lines")
    result = E.edge_lines(lines)
    if output_dir is not None:
        result.write.mode("overwrite").parquet(os.path.join(output_dir, "edges"))
        E.bad_edge_lines(lines).write.mode("overwrite").parquet(os.path.join(output_dir, "quarantine"))
        E.headers(lines).write.mode("overwrite").parquet(os.path.join(output_dir, "headers"))
        result = spark.read.parquet(os.path.join(output_dir, "edges"))
    return result


def edge_list_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared vertex and edge counts per file."""
    return E.headers(read_table(spark, data_dir, "ewd_lines"))


def _in_range(c: str):
    return (F.col(c) >= 0) & (F.col(c) < F.col("n_vertices"))


def edge_list_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file validation: declared counts against the lines, and the dirt found."""
    lines = read_table(spark, data_dir, "ewd_lines")
    hdr = E.headers(lines)
    parsed = E.parse_edge_lines(lines)
    counts = lines.groupBy("file").agg(F.count(F.lit(1)).alias("n_lines"))
    edges = parsed.where("parsed").join(hdr.select("file", "n_vertices"), "file", "left")
    estats = parsed.groupBy("file").agg(F.count_if("parsed").alias("n_edge_lines"),
                                        F.count_if(~F.col("parsed")).alias("n_bad_lines"))
    rstats = edges.groupBy("file").agg(
        F.count_if(F.col("src") == F.col("dst")).alias("n_self_loops"),
        F.count_if(F.col("n_vertices").isNull() | ~(_in_range("src") & _in_range("dst"))).alias("n_out_of_range"))
    used = (edges.select("file", "n_vertices", F.explode(F.array("src", "dst")).alias("id"))
            .where((F.col("id") >= 0) & (F.col("id") < F.col("n_vertices")))
            .groupBy("file").agg(F.count_distinct("id").alias("_used")))
    zero = F.lit(0).cast("bigint")
    return (counts.join(hdr, "file", "left").join(estats, "file", "left")
            .join(rstats, "file", "left").join(used, "file", "left")
            .select("file", "n_lines", "n_vertices", "n_edges",
                    F.coalesce("n_edge_lines", zero).alias("n_edge_lines"),
                    F.coalesce("n_bad_lines", zero).alias("n_bad_lines"),
                    F.coalesce("n_self_loops", zero).alias("n_self_loops"),
                    F.coalesce("n_out_of_range", zero).alias("n_out_of_range"),
                    F.when(F.col("n_vertices").isNull(), zero)
                    .otherwise(F.greatest(zero, F.col("n_vertices") - F.coalesce("_used", zero)))
                    .alias("n_isolated")))


def _edge_list_graphs(lines: DataFrame):
    """Header, vertices (0..V-1 plus endpoints) and usable edges of files that have a header."""
    hdr = materialize(E.headers(lines).where(F.col("n_vertices").isNotNull()))
    edges = E.edge_lines(lines).join(hdr.select("file"), "file", "left_semi")
    declared = id_range(hdr.select("file", "n_vertices"), "n_vertices").select("file", "id")
    ends = edges.select("file", F.explode(F.array("src", "dst")).alias("id"))
    verts = declared.unionByName(ends).distinct()
    usable = edges.where(usable_weight(F.col("weight"))).select("file", "src", "dst", "weight")
    return hdr, verts, usable


def _file_seeds(hdr: DataFrame, source_col) -> DataFrame:
    return hdr.select("file", source_col.cast("bigint").alias("id"), F.lit(0.0).alias("distance"))


def edge_list_file_distances(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                             work_dir: str | None = None) -> DataFrame:
    """Per file, least travel cost from vertex 0 to every vertex the file declares or uses.

    With ``work_dir`` each round is kept there, so a stopped run resumes from its
    last finished round.
    """
    lines = read_table(spark, data_dir, "ewd_lines")
    hdr, verts, usable = _edge_list_graphs(lines)
    index = index_edges(usable, ("file",), work_dir=work_dir)
    reached = relax(index, _file_seeds(hdr, F.lit(0)), work_dir=work_dir)
    result = complete_distances(reached, verts, ["file", "id"]).select("file", "id", "distance")
    if output_dir is not None:
        E.bad_edge_lines(lines).write.mode("overwrite").parquet(os.path.join(output_dir, "quarantine"))
    return result


def edge_list_point_to_point(spark: SparkSession, data_dir: str, source: int = 0,
                             target: int | None = None) -> DataFrame:
    """Per file, the least cost from ``source`` to ``target`` (default: the last declared id).

    The search per file stops expanding past the best distance found to that
    file's target, and the answer is the true minimum.
    """
    lines = read_table(spark, data_dir, "ewd_lines")
    hdr, verts, usable = _edge_list_graphs(lines)
    tgt = F.col("n_vertices") - 1 if target is None else F.lit(target)
    pairs = materialize(hdr.select("file", F.lit(source).cast("bigint").alias("source_id"),
                                   tgt.cast("bigint").alias("target_id")))
    targets = pairs.select("file", F.col("target_id").alias("target"))
    reached = relax(index_edges(usable, ("file",)), _file_seeds(pairs, F.col("source_id")), targets=targets)
    found = reached.select("file", F.col("id").alias("target_id"), "distance")
    return (pairs.join(found, ["file", "target_id"], "left")
            .select("file", "source_id", "target_id", F.coalesce("distance", F.lit(INF)).alias("distance")))


def edge_list_path_report(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Per file, shortest paths from vertex 0 (the least id as text) to every vertex.

    With ``report_dir`` the report is appended, one folder per input file.
    """
    lines = read_table(spark, data_dir, "ewd_lines")
    hdr, verts, usable = _edge_list_graphs(lines)
    reached = materialize(relax(index_edges(usable, ("file",)), _file_seeds(hdr, F.lit(0)), spec=TREE))
    paths = tree_paths(reached.select("file", "id", "pred"), ["file"])
    result = (complete_distances(reached.select("file", "id", "distance"), verts, ["file", "id"])
              .join(paths, ["file", "id"], "left")
              .select("file", "id", "distance", F.coalesce("path", F.array("id")).alias("path")))
    if report_dir is not None:
        result = materialize(result)
        named = result.select("file", "distance", F.col("id").cast("string").alias("label"),
                              F.transform("path", lambda x: x.cast("string")).alias("names"))
        write_path_report(named, report_dir, "label", "names", partition_by=["file"])
    return result


def convert_edge_list_to_sectioned(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each edge-list file in the sectioned format: ``i i`` lines, ``#``, then the edges verbatim."""
    lines = read_table(spark, data_dir, "ewd_lines")
    hdr = E.headers(lines).where(F.col("n_vertices").isNotNull()).select("file", "n_vertices")
    vlines = id_range(hdr, "n_vertices", "seq").select(
        "file", F.lit("vertex").alias("kind"), "seq",
        F.concat_ws(" ", F.col("seq").cast("string"), F.col("seq").cast("string")).alias("value"))
    marker = hdr.select("file", F.lit("marker").alias("kind"), F.col("n_vertices").alias("seq"),
                        F.lit("#").alias("value"))
    parsed = (E.parse_edge_lines(lines).where("parsed").join(hdr, "file")
              .select("file", "line_no", "n_vertices", "tokens"))
    ranked = rank_within(parsed, ["file"], "line_no", "_rank")
    elines = ranked.select("file", F.lit("edge").alias("kind"),
                           (F.col("n_vertices") + 1 + F.col("_rank")).alias("seq"),
                           F.array_join(F.slice("tokens", 1, 3), " ").alias("value"))
    result = vlines.unionByName(marker).unionByName(elines)
    if output_dir is not None:
        # Range partitions on (file, seq): part files in name order keep each file's line order.
        (result.repartitionByRange("file", "seq").sortWithinPartitions("file", "seq")
         .select("file", "value").write.mode("overwrite").partitionBy("file").text(output_dir))
    return result


# ---- sectioned graph files ----

def sectioned_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.vertices(read_table(spark, data_dir, "section_lines"))


def sectioned_graph_edges(spark: SparkSession, data_dir: str, dropped_dir: str | None = None) -> DataFrame:
    """Edges with both endpoints declared; with ``dropped_dir`` the dropped ones are written there."""
    lines = read_table(spark, data_dir, "section_lines")
    declared = S.vertices(lines)
    if dropped_dir is not None:
        S.dropped_edges(lines, declared).write.mode("overwrite").parquet(dropped_dir)
    return S.edges(lines, declared)


def sectioned_graph_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.checks(read_table(spark, data_dir, "section_lines"))


def all_paths_report(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Per sectioned file, shortest paths by name from the default source to every declared vertex.

    The default source is the vertex whose name is least by code point (ties to
    the least id).  With ``report_dir`` the text report is appended per file.
    """
    lines = read_table(spark, data_dir, "section_lines")
    verts = materialize(S.vertices(lines))
    edges = S.edges(lines, verts).where(usable_weight(F.col("weight"))).select("file", "src", "dst", "weight")
    source = verts.groupBy("file").agg(F.min(F.struct("name", "id")).alias("_s"))
    seeds = source.select("file", F.col("_s.id").alias("id"), F.lit(0.0).alias("distance"))
    reached = materialize(relax(index_edges(edges, ("file",)), seeds, spec=TREE))
    labelled = reached.join(verts, ["file", "id"]).select("file", "id", "pred", F.col("name").alias("label"))
    paths = tree_paths(labelled, ["file"], label=F.col("label"))
    result = (complete_distances(reached.select("file", "id", "distance"), verts, ["file", "id"])
              .join(paths, ["file", "id"], "left")
              .select("file", "id", "name", "distance", F.coalesce("path", F.array("name")).alias("path")))
    if report_dir is not None:
        result = materialize(result)
        write_path_report(result, report_dir, "name", "path", partition_by=["file"])
    return result


# ---- path reports ----

def report_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distance_lines(read_table(spark, data_dir, "report_lines"))


def lookup_report_distance(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return R.lookup(read_table(spark, data_dir, "report_lines"), name)


def report_latest_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest(read_table(spark, data_dir, "report_lines"))


# ---- neighbour-list graphs ----

def adjacency_edges(spark: SparkSession, data_dir: str, vertices_dir: str | None = None) -> DataFrame:
    """Flat edges of the neighbour lists; with ``vertices_dir`` the vertex table is written too."""
    maps = read_table(spark, data_dir, "adjacency_maps")
    if vertices_dir is not None:
        A.listed_vertices(maps).write.mode("overwrite").parquet(vertices_dir)
    return A.edges(maps)


def _adjacency_search(spark: SparkSession, data_dir: str, spec: RelaxSpec):
    maps = read_table(spark, data_dir, "adjacency_maps")
    listed = A.listed_vertices(maps)
    with_source = listed.where(F.col("vertex") == "0").select("graph_id").distinct()
    verts = A.all_vertices(maps).join(with_source, "graph_id", "left_semi")
    edges = (A.edges(maps).where(usable_weight(F.col("weight")) & F.col("dst").isNotNull())
             .join(with_source, "graph_id", "left_semi"))
    seeds = with_source.select("graph_id", F.lit("0").alias("id"), F.lit(0.0).alias("distance"))
    reached = relax(index_edges(edges, ("graph_id",)), seeds, spec=spec)
    return complete_distances(reached, verts, ["graph_id", "id"])


def adjacency_map_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighbour-list graph with a listed vertex "0", least cost from "0" to every vertex."""
    return _adjacency_search(spark, data_dir, RelaxSpec()).select(
        "graph_id", F.col("id").alias("vertex"), "distance")


def adjacency_map_path_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighbour-list graph, every vertex's distance, hops and predecessor from "0"."""
    return _adjacency_search(spark, data_dir, TREE).select(
        "graph_id", F.col("id").alias("vertex"), "distance", F.col("hops").cast("int").alias("hops"), "pred")
