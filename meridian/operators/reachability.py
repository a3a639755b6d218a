"""Groups of vertices that can all reach each other (strongly connected components).

Each pass shrinks the graph first.  Vertices without a way in or out stand alone and go.  A vertex with one way in and one out
belongs with the last such vertex behind it, so a chain of any length shrinks to its end in about as many
rounds as the logarithm of its length; a plain cycle is found the same way.  Then every vertex learns the
smallest id that reaches it.  Vertices that can reach the one with that id, over vertices of the same smallest id, form
a group with it.  They leave the graph, as do edges between different smallest ids, and the next pass works on the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.operators.shortest_paths import RelaxSpec, index_edges, relax
from meridian.session import materialize, release

# Shrinking goes on while it removes at least this share of the edges; affects speed only.
WORTHWHILE = 0.1


def _checksum(df: DataFrame, *columns: str) -> tuple:
    return tuple(df.agg(F.count(F.lit(1)), *[F.sum(F.col(c).cast("decimal(38,0)")) for c in columns]).first())


def _follow(chained: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where chains end.  ``chained`` holds each chain vertex and the next one (``id``, ``to``), itself at the end.

    Returns ``(id, to)`` with the last vertex of each chain, and ``(id, root)`` for closed ones, with their smallest id.  Each round
    doubles the way looked ahead.
    """
    state = materialize(chained.select("id", "to", F.least("id", "to").alias("root"), (F.col("id") == F.col("to")).alias("ended")))
    seen, before = _checksum(state.where("not ended"), "root"), None
    while seen != before:
        ahead = state.select(F.col("id").alias("to"), F.col("to").alias("next"), F.col("root").alias("low"), F.col("ended").alias("end"))
        # As a table, because the planner would multiply the sizes it expects from round to round.
        state = materialize(state.join(ahead, "to").select("id", F.col("next").alias("to"), F.least("root", "low").alias("root"),
                                                           (F.col("ended") | F.col("end")).alias("ended")), as_table=True)
        before, seen = seen, _checksum(state.where("not ended"), "root")
    return state.where("ended").select("id", "to"), state.where("not ended").select("id", "root")


def _shrink(edges: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The edges without dead ends and chains, the chain vertices with the one each belongs to, and groups found."""
    ends = F.explode(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("n_out"), F.lit(0).alias("n_in")),
                             F.struct(F.col("dst").alias("id"), F.lit(0).alias("n_out"), F.lit(1).alias("n_in"))))
    inner = materialize(edges.select(ends.alias("end")).select("end.*").groupBy("id").agg(F.sum("n_out").alias("n_out"), F.sum("n_in").alias("n_in"))
                        .where("n_out > 0 and n_in > 0").select("id", (F.greatest("n_out", "n_in") == 1).alias("chain")))
    kept = materialize(edges.join(inner.withColumnsRenamed({"id": "src", "chain": "from_chain"}), "src")
                       .join(inner.withColumnsRenamed({"id": "dst", "chain": "to_chain"}), "dst"), as_table=True)
    # Dead ends that went may leave a chain vertex without its edge; it then ends its chain.
    chain = inner.where("chain").select("id")
    chained = (chain.join(kept.where("from_chain and to_chain").select(F.col("src").alias("id"), F.col("dst").alias("to")), "id", "left")
               .select("id", F.coalesce("to", "id").alias("to")))
    members, cycles = _follow(chained)
    joined = (kept.join(members.withColumnsRenamed({"id": "dst", "to": "end"}), "dst", "left")
              .join(members.withColumnsRenamed({"id": "src", "to": "own_end"}), "src", "left")
              .join(cycles.select(F.col("id").alias("src")), "src", "left_anti")
              # Of a chain, only the edge that leaves its end stays.
              .where("own_end is null or own_end = src")
              .select("src", F.coalesce("end", "dst").alias("dst")).where("src != dst").distinct())
    shrunk = materialize(joined, as_table=True)
    release(kept)
    return shrunk, members.where("id != to"), cycles


def mutual_groups(edges: DataFrame) -> DataFrame:
    """``(id, root)`` for every vertex that some other vertex reaches and is reached by; equal roots mean one group.

    ``edges`` has ``src`` and ``dst``; repeated edges and self-loops change nothing.  Vertices that stand alone have no row.
    """
    edges = materialize(edges.select("src", "dst").where("src != dst").distinct())
    found, chains = [], []
    n = edges.count()
    while n:
        before = None
        while before is None or 0 < n <= before * (1 - WORTHWHILE):
            before = n
            edges, members, cycles = _shrink(edges)
            chains.append(members)
            found.append(cycles)
            n = edges.count()
        if not n:
            break
        seeds = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct().select("id", F.lit(0.0).alias("distance"), F.col("id").alias("root"))
        weighted = edges.withColumn("weight", F.lit(0.0))
        lowest = relax(index_edges(weighted), seeds, spec=RelaxSpec(carry=("root",))).select("id", "root")
        within = materialize(edges.join(lowest.withColumnsRenamed({"id": "src", "root": "a"}), "src")
                             .join(lowest.withColumnsRenamed({"id": "dst", "root": "b"}), "dst").where("a = b").select("src", "dst"), as_table=True)
        back = index_edges(within.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(0.0).alias("weight")))
        roots = lowest.where("id = root").select("id", F.lit(0.0).alias("distance"), "root")
        reached = relax(back, roots, spec=RelaxSpec(carry=("root",))).select("id", "root")
        others = reached.where("id != root")
        found.append(others.unionByName(others.select(F.col("root").alias("id"), "root").distinct()))
        edges = materialize(within.join(reached.select(F.col("id").alias("src")), "src", "left_anti")
                            .join(reached.select(F.col("id").alias("dst")), "dst", "left_anti"), as_table=True)
        release(within)
        n = edges.count()
    if not found:
        return edges.select(F.col("src").alias("id"), F.col("dst").alias("root"))
    groups = found[0]
    for more in found[1:]:
        groups = groups.unionByName(more)
    groups = materialize(groups, as_table=True)
    for members in reversed(chains):
        # A chain belongs to the group of its end, if that has one.
        added = members.join(groups.withColumnRenamed("id", "to"), "to").select("id", "root")
        groups = materialize(groups.unionByName(added), as_table=True)
    return groups
