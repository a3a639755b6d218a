"""Regions of the globe where points crowd together (density clusters), whatever their shape.

Points become places on the unit sphere, so that neither the date line nor the poles need care, and places are
filed in cubes small enough that any two points in one cube are near each other.  This keeps crowded places cheap:

* All points in a cube that holds enough of them are dense; only the few in other cubes need their neighbours counted.
* The dense points of a cube belong together, so cubes are linked instead of points.  Two cubes are linked if some dense
  point of one is near one of the other.  The boxes around their points mostly decide that; where
  they don't, both are halved along each axis and the parts compared in the next round.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.operators.broadcast import maybe_broadcast
from meridian.operators.components import connected_components
from meridian.session import materialize, release

EARTH_RADIUS_KM = 6371.0
AXES, CUBE = ("x", "y", "z"), ("i", "j", "k")
# Halvings after which a cube is smaller than the precision of any coordinate.
FINEST = 40


def _sum(terms) -> Column:
    return reduce(lambda a, b: a + b, terms)


def _cube(side: float) -> list[Column]:
    return [F.floor(F.col(axis) / side).alias(c) for axis, c in zip(AXES, CUBE)]


def _with_neighbours(cubes: DataFrame) -> DataFrame:
    """Each cube with the numbers ``ni``, ``nj``, ``nk`` of all cubes that may hold a point near one of its own."""
    for c in CUBE:
        cubes = cubes.withColumn(f"n{c}", F.explode(F.sequence(F.col(c) - 2, F.col(c) + 2)))
    return cubes


def _dense_places(places: DataFrame, reach: float, min_points: int) -> DataFrame:
    """The places (``x``, ``y``, ``z``, cube, ``n``, ``low``) whose points are dense; ``full`` marks cubes that are dense as a whole."""
    cubes = materialize(places.groupBy(*CUBE).agg(F.sum("n").alias("held")))
    marked = places.join(maybe_broadcast(cubes), [*CUBE]).withColumn("full", F.col("held") >= min_points).drop("held")
    few = marked.where("not full")
    around = (_with_neighbours(cubes.where(F.col("held") < min_points).select(*CUBE))
              .join(cubes.select(*[F.col(c).alias(f"n{c}") for c in CUBE]), [f"n{c}" for c in CUBE]))
    others = places.select(*[F.col(c).alias(f"n{c}") for c in CUBE], *[F.col(a).alias(f"n{a}") for a in AXES], F.col("n").alias("more"))
    apart = _sum((F.col(a) - F.col(f"n{a}")) ** 2 for a in AXES)
    counted = (few.join(around, [*CUBE]).join(others, [f"n{c}" for c in CUBE]).where(apart <= reach ** 2)
               .groupBy(*few.columns).agg(F.sum("more").alias("near")).where(F.col("near") >= min_points).drop("near"))
    return marked.where("full").unionByName(counted)


def _linked_cubes(dense: DataFrame, side: float, reach: float) -> DataFrame:
    """Pairs ``(a, b)`` of cubes, named by ``node``, with dense points near each other."""
    bounds = [f(axis).alias(f"{name}_{axis}") for axis in AXES for f, name in ((F.min, "low"), (F.max, "high"))]
    corners = [f"{name}_{axis}" for axis in AXES for name in ("low", "high")]

    def boxes(halvings: int) -> DataFrame:
        return dense.select("node", *AXES, *_cube(side / 2 ** halvings)).groupBy("node", *CUBE).agg(*bounds)

    def named(df: DataFrame, end: str) -> DataFrame:
        return df.withColumnsRenamed({"node": end} | {c: f"{end}_{c}" for c in (*CUBE, *corners)})

    gap = _sum(F.greatest(F.lit(0.0), F.col(f"a_low_{x}") - F.col(f"b_high_{x}"), F.col(f"b_low_{x}") - F.col(f"a_high_{x}")) ** 2 for x in AXES)
    span = _sum(F.greatest(F.col(f"a_high_{x}") - F.col(f"b_low_{x}"), F.col(f"b_high_{x}") - F.col(f"a_low_{x}")) ** 2 for x in AXES)
    whole = boxes(0)
    pairs = (_with_neighbours(named(whole, "a").withColumnsRenamed({f"a_{c}": c for c in CUBE}))
             .withColumnsRenamed({c: f"a_{c}" for c in CUBE} | {f"n{c}": f"b_{c}" for c in CUBE})
             .join(named(whole, "b"), [f"b_{c}" for c in CUBE]).where("a < b"))
    links, previous = [], None
    for halvings in range(1, FINEST + 1):
        near = span <= reach ** 2 if halvings < FINEST else F.lit(True)
        judged = materialize(pairs.where(gap <= reach ** 2).select("a", "b", *[f"{e}_{c}" for e in "ab" for c in CUBE], near.alias("near")), as_table=True)
        links.append(materialize(judged.where("near").select("a", "b").distinct()))
        if previous is not None:
            release(previous)
        previous = judged
        undecided = judged.where("not near").join(links[-1], ["a", "b"], "left_anti")
        if undecided.isEmpty():
            break
        parts = boxes(halvings)
        pairs = undecided
        for end in "ab":
            # Halving a cube doubles its numbers, so a part finds its whole by half its own.
            half = named(parts, end).withColumns({f"{end}_whole_{c}": F.shiftright(f"{end}_{c}", 1) for c in CUBE})
            pairs = (pairs.withColumnsRenamed({f"{end}_{c}": f"{end}_whole_{c}" for c in CUBE})
                     .join(half, [end, *[f"{end}_whole_{c}" for c in CUBE]]).drop(*[f"{end}_whole_{c}" for c in CUBE]))
    release(previous)
    return reduce(DataFrame.unionByName, links)


def crowded_regions(points: DataFrame, radius_km: float, min_points: int) -> DataFrame:
    """``(id, region, size)`` for every dense point: one with at least ``min_points`` points, itself included, within ``radius_km``.

    ``points`` has ``id`` (unique), ``lat`` and ``long`` in degrees.  Dense points within the radius of each other share a region, and
    so do those linked by a chain of such points.  ``region`` is its lowest id and ``size`` its number of dense points.
    Distances run along the surface of the earth, taken as a sphere.
    """
    if not radius_km > 0:
        raise ValueError(f"the radius must be positive, not {radius_km}")
    # Straight through the sphere instead of along its surface.
    reach = 2 * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    side = 0.999 * reach / math.sqrt(3)
    lat, long = F.radians("lat"), F.radians("long")
    placed = materialize(points.select("id", (F.cos(lat) * F.cos(long)).alias("x"), (F.cos(lat) * F.sin(long)).alias("y"), F.sin(lat).alias("z"))
                         .select("*", *_cube(side)), as_table=True)
    places = materialize(placed.groupBy(*AXES, *CUBE).agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low")), as_table=True)
    found = materialize(_dense_places(places, reach, min_points), as_table=True)
    nodes = materialize(found.groupBy(*CUBE).agg(F.min("low").alias("node"), F.sum("n").alias("n"), F.first("full").alias("full")))
    dense = materialize(found.join(maybe_broadcast(nodes.select(*CUBE, "node")), [*CUBE]).select("node", *AXES), as_table=True)
    roots = connected_components(_linked_cubes(dense, side, reach))
    regions = nodes.join(roots, "node", "left").withColumn("region", F.coalesce("root", "node"))
    sizes = regions.groupBy("region").agg(F.sum("n").alias("size"))
    labels = materialize(regions.join(sizes, "region").select(*CUBE, "full", "region", "size"))
    inside = placed.join(maybe_broadcast(labels.where("full").drop("full")), [*CUBE]).select("id", "region", "size")
    single = found.where("not full").select(*AXES, *CUBE).join(labels, [*CUBE]).select(*AXES, "region", "size")
    return inside.unionByName(placed.join(maybe_broadcast(single), [*AXES]).select("id", "region", "size"))
