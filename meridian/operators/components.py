"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import materialize

# Links per task, and the fewest tasks; a link is small, so more tasks would mostly write tiny files.
TASK_LINKS, MIN_TASKS = 1 << 16, 8


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links`` (columns ``a``, ``b``); the root is the smallest node reachable.

    Each round links the larger neighbours of every node, then the smaller ones, to the smallest node
    among them, until only stars are left; this takes about as many rounds as the logarithm of the
    longest path.  No node's neighbours are ever collected.
    """
    def state_of(edges: DataFrame) -> tuple:
        return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state, before = state_of(edges), None
    while state != before:
        tasks = max(MIN_TASKS, -(-state[0] // TASK_LINKS))
        edges = edges.coalesce(tasks)
        around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = (around.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                 .coalesce(tasks).distinct().coalesce(tasks))
        lowest = edges.groupBy("a").agg(F.min("b").alias("m")).coalesce(tasks)
        edges = materialize(edges.join(lowest, "a").select("b", "m").where("b != m").withColumnsRenamed({"b": "a", "m": "b"})
                            .coalesce(tasks).unionAll(lowest.withColumnRenamed("m", "b")).distinct().coalesce(tasks))
        before, state = state, state_of(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots.coalesce(tasks))
