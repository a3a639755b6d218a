"""Graphs given as one neighbour list per vertex: ``(graph_id, vertex, neighbors)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(maps: DataFrame) -> DataFrame:
    """Exact repeated rows count once."""
    return maps.select("graph_id", "vertex", "neighbors").distinct()


def edges(maps: DataFrame) -> DataFrame:
    """One edge per list element ``(graph_id, src, dst, weight)``; empty and null lists give none.

    A neighbour named twice in one list gives two edges; null weights stay null.
    """
    return (distinct_rows(maps)
            .select("graph_id", F.col("vertex").alias("src"), F.explode("neighbors").alias("n"))
            .select("graph_id", "src", F.col("n.neighbor").alias("dst"), F.col("n.weight").alias("weight")))


def listed_vertices(maps: DataFrame) -> DataFrame:
    """One row per distinct (graph_id, vertex), empty lists included."""
    return maps.select("graph_id", "vertex").distinct()


def all_vertices(maps: DataFrame) -> DataFrame:
    """Listed vertices plus every neighbour named in a list, as ``(graph_id, id)``."""
    named = (maps.select("graph_id", F.explode("neighbors.neighbor").alias("id"))
             .where(F.col("id").isNotNull()))
    return maps.select("graph_id", F.col("vertex").alias("id")).unionByName(named).distinct()
