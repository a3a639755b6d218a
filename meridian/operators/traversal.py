"""Single steps of a shortest-path search, as table operations.

These are the pieces a frontier search is made of, exposed on their own so a
caller can inspect or drive one step: expanding a frontier, picking the nearest
unsettled vertices, and listing the vertices a search never settles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators.graph import usable_weight


def unvisited_neighbors(edges: DataFrame, frontier: DataFrame, visited: DataFrame) -> DataFrame:
    """Expand ``frontier`` (id, distance) one hop over usable ``edges`` into unvisited vertices.

    Returns one row per usable edge leaving a frontier vertex and entering a vertex
    not in ``visited`` (id): src, dst, and the frontier distance plus the weight.
    Repeated and parallel edges each give a row.  Both joins are equi-joins; the
    visited set grows with the graph, so it is an anti join, never a collected set.
    """
    f = frontier.select(F.col("id").alias("src"), F.col("distance").alias("_d"))
    v = visited.select(F.col("id").alias("dst")).distinct()
    return (edges.where(usable_weight(F.col("weight"))).join(f, "src")
            .join(v, "dst", "left_anti")
            .select("src", "dst", (F.col("_d") + F.col("weight")).alias("distance")))


def nearest_unsettled(distances: DataFrame, settled: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` closest rows of ``distances`` (id, distance) whose id is not settled.

    Ties go to the smaller id.  The ordering plus limit plans as a top-k, so only
    k rows per partition travel to the final step.
    """
    open_rows = distances.join(settled.select("id").distinct(), "id", "left_anti")
    top = open_rows.orderBy("distance", "id").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("distance", "id")).cast("int"))
    return ranked.select("rank", "id", "distance")


def unsettled_vertices(vertices: DataFrame, settled: DataFrame) -> DataFrame:
    """All vertices (id) except the settled ones."""
    return vertices.join(settled.select("id").distinct(), "id", "left_anti")
