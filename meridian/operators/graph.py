"""Graph building blocks on edge and vertex DataFrames.

Edges are ``(src, dst, weight)`` rows, vertices ``(id[, name])`` rows.  A vertex set
is the declared vertices plus every edge endpoint, since edges may name vertices
that no vertex row declares.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Edge rows that one task combines; it holds about 200 bytes for each.
CLEANED_ROWS_PER_TASK = 1_000_000


def usable_weight(weight: Column, allow_negative: bool = False) -> Column:
    """True for weights a shortest-path job may use: not null, not NaN, and at least 0."""
    ok = weight.isNotNull() & ~F.isnan(weight)
    return ok if allow_negative else ok & (weight >= 0)


def invalid_weight_reason(weight: Column) -> Column:
    """``null_weight``, ``nan_weight``, ``negative_weight``, or null for a usable weight."""
    return (F.when(weight.isNull(), F.lit("null_weight"))
            .when(F.isnan(weight), F.lit("nan_weight"))
            .when(weight < 0, F.lit("negative_weight")))


def quarantine_invalid_edges(edges: DataFrame) -> DataFrame:
    """Edges whose weight is null, NaN or negative, each with its reason; repeats kept."""
    reason = invalid_weight_reason(F.col("weight"))
    return edges.select("src", "dst", "weight", reason.alias("reason")).where(F.col("reason").isNotNull())


def usable_edges(edges: DataFrame, allow_negative: bool = False) -> DataFrame:
    return edges.where(usable_weight(F.col("weight"), allow_negative))


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """All edges except those with ``src = dst``, every other row unchanged."""
    return edges.where(F.col("src") != F.col("dst"))


def clean_edges(edges: DataFrame, rows_per_task: int = CLEANED_ROWS_PER_TASK) -> DataFrame:
    """Lightest usable non-loop edge of each (src, dst) pair, with the pair's row count.

    Shortest distances over the result equal those over the usable rows.  Few pairs repeat, so a task holds nearly all
    its rows in memory; they are dealt over enough tasks before they are combined.
    """
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, math.ceil(edges.count() / rows_per_task))
    return (usable_edges(edges).where(F.col("src") != F.col("dst")).select("src", "dst", "weight")
            .repartition(tasks, "src", "dst").groupBy("src", "dst")
            .agg(F.min("weight").alias("weight"), F.count(F.lit(1)).alias("n_rows")))


def endpoint_vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids occurring as a source or destination, from one scan of the edges."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def destination_vertices(edges: DataFrame) -> DataFrame:
    """Distinct destination ids."""
    return edges.select(F.col("dst").alias("id")).distinct()


def vertex_ids(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Declared ids plus all endpoints, each once (partial aggregation before the shuffle)."""
    ids = vertices.select(F.col("vertex_id").alias("id")).unionByName(
        edges.select(F.explode(F.array("src", "dst")).alias("id")))
    return ids.distinct()


def vertex_set(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertex set with name, declared flag and out/in degree counted over all edge rows."""
    declared = vertices.select(F.col("vertex_id").alias("id"), "name",
                               F.lit(1).alias("_decl"), F.lit(0).alias("_out"), F.lit(0).alias("_in"))
    outs = edges.select(F.col("src").alias("id"), F.lit(None).cast("string").alias("name"),
                        F.lit(0).alias("_decl"), F.lit(1).alias("_out"), F.lit(0).alias("_in"))
    ins = edges.select(F.col("dst").alias("id"), F.lit(None).cast("string").alias("name"),
                       F.lit(0).alias("_decl"), F.lit(0).alias("_out"), F.lit(1).alias("_in"))
    return (declared.unionByName(outs).unionByName(ins)
            .groupBy("id")
            .agg(F.max("name").alias("name"), (F.max("_decl") == 1).alias("declared"),
                 F.sum("_out").cast("bigint").alias("out_degree"),
                 F.sum("_in").cast("bigint").alias("in_degree")))


def dangling_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edge rows naming an undeclared vertex, with which end is missing; repeats kept.

    Two left joins against the declared ids; the ids side is hashed once per join
    and the edge side is never collected, so hub-heavy edge keys stream through.
    """
    ids = vertices.select(F.col("vertex_id").alias("_id"))
    src_known = ids.select(F.col("_id").alias("src"), F.lit(True).alias("_src_ok"))
    dst_known = ids.select(F.col("_id").alias("dst"), F.lit(True).alias("_dst_ok"))
    tagged = edges.join(src_known, "src", "left").join(dst_known, "dst", "left")
    missing = (F.when(F.col("_src_ok").isNull() & F.col("_dst_ok").isNull(), F.lit("both"))
               .when(F.col("_src_ok").isNull(), F.lit("src"))
               .when(F.col("_dst_ok").isNull(), F.lit("dst")))
    return tagged.select("src", "dst", "weight", missing.alias("missing")).where(F.col("missing").isNotNull())


class DanglingEdgeError(ValueError):
    """Strict graph build found edges naming undeclared vertices."""


@dataclass(frozen=True)
class Graph:
    """A road graph: the full vertex set and the usable edges."""

    vertices: DataFrame   # id, name, declared
    edges: DataFrame      # src, dst, weight (usable rows only)
    declared: DataFrame   # the vertex rows as given (vertex_id, name)
    raw_edges: DataFrame  # the edge rows as given, unusable weights included


def build_graph(vertices: DataFrame, edges: DataFrame, dangling: str = "add",
                allow_negative: bool = False) -> Graph:
    """Pair declared vertices with edges and resolve undeclared endpoints.

    ``dangling``: ``add`` makes undeclared endpoints vertices, ``drop`` removes the
    edges that name them, ``fail`` raises :class:`DanglingEdgeError`.  Rows with an
    unusable weight add vertices (in ``add`` mode) but no edge.
    """
    if dangling not in ("add", "drop", "fail"):
        raise ValueError(f"unknown dangling mode {dangling!r}")
    if dangling == "fail" and not dangling_edges(vertices, edges).isEmpty():
        raise DanglingEdgeError("edges name vertices that are not declared")
    if dangling == "drop":
        ids = vertices.select(F.col("vertex_id").alias("src"))
        edges = (edges.join(ids, "src", "left_semi")
                 .join(ids.withColumnRenamed("src", "dst"), "dst", "left_semi"))
        vset = vertices.select(F.col("vertex_id").alias("id"), "name", F.lit(True).alias("declared"))
    else:
        declared = vertices.select(F.col("vertex_id").alias("id"), "name", F.lit(True).alias("declared"))
        added = (edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
                 .join(declared.select("id"), "id", "left_anti")
                 .select("id", F.lit(None).cast("string").alias("name"), F.lit(False).alias("declared")))
        vset = declared.unionByName(added)
    return Graph(vset, usable_edges(edges, allow_negative).select("src", "dst", "weight"), vertices, edges)


def adjacency_lists(vertex_ids_df: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per vertex with its outgoing (dst, weight) list, sinks getting ``[]``.

    Elements sort by dst, then weight with null first and NaN after all numbers.
    """
    grouped = (edges.groupBy(F.col("src").alias("id"))
               .agg(F.sort_array(F.collect_list(F.struct("dst", "weight"))).alias("neighbors")))
    empty = F.array().cast("array<struct<dst:bigint,weight:double>>")
    return (vertex_ids_df.join(grouped, "id", "left")
            .select("id", F.coalesce(F.col("neighbors"), empty).alias("neighbors")))


def out_edges(edges: DataFrame, src, dst=None) -> DataFrame:
    """Edges leaving ``src``, optionally narrowed to ``dst``; pushed down to the scan."""
    cond = F.col("src") == F.lit(src)
    if dst is not None:
        cond = cond & (F.col("dst") == F.lit(dst))
    return edges.where(cond)


def default_source(vertices: DataFrame) -> DataFrame:
    """The declared vertex whose display name sorts first by code point, ties to the smaller id.

    A null name sorts as the id's decimal text.  Planned as a top-1 (no full sort).
    """
    sort_name = F.coalesce(F.col("name"), F.col("vertex_id").cast("string"))
    return (vertices.select(F.col("vertex_id").alias("id"), sort_name.alias("name"))
            .orderBy("name", "id").limit(1))
