"""Regions of crowded points against a comparison of all pairs."""

import math
import random

import pytest

from meridian.operators.hotspots import EARTH_RADIUS_KM, crowded_regions
from meridian.plans import events

POINTS = "id bigint, lat double, long double"


def _distance(a, b):
    (lat, long), (other, far) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat - other) / 2) ** 2 + math.cos(lat) * math.cos(other) * math.sin((long - far) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def _regions(points, radius, least):
    near = {i: [j for j, q in points.items() if _distance(p, q) <= radius] for i, p in points.items()}
    dense = {i for i, around in near.items() if len(around) >= least}
    found = {}
    for start in sorted(dense):
        if start in found:
            continue
        region, todo = {start}, [start]
        while todo:
            new = set(near[todo.pop()]) & dense - region
            region |= new
            todo += new
        found |= {i: (start, len(region)) for i in region}
    return found


def _points(seed):
    rng = random.Random(seed)
    spots = [(rng.uniform(-60, 60), rng.uniform(-180, 180)) for _ in range(12)] + [(10.0, 179.9), (89.5, 0.0), (-90.0, 5.0)]
    rows = [(max(-90.0, min(90.0, lat + rng.gauss(0, 2))), (long + rng.gauss(0, 2) + 180) % 360 - 180) for lat, long in spots for _ in range(25)]
    # A long row of points that only a chain links, many at one place, and both sides of the date line.
    rows += [(0.0, 1.5 * i) for i in range(30)] + [(45.0, 45.0)] * 40 + [(-20.0, 180.0), (-20.0, -180.0), (-20.5, -179.5)]
    rows += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    rng.shuffle(rows)
    return dict(enumerate(rows, 5))


@pytest.mark.parametrize("radius, least", [(200.0, 3), (60.0, 5), (900.0, 30), (30000.0, 2)])
def test_regions_match_all_pairs(spark, radius, least):
    points = _points(int(radius))
    df = spark.createDataFrame([(i, *p) for i, p in points.items()], POINTS)
    got = crowded_regions(df, radius, least).collect()
    assert {r.id: (r.region, r.size) for r in got} == _regions(points, radius, least)
    assert len({r.id for r in got}) == len(got)


def test_no_points_and_no_radius(spark):
    none = spark.createDataFrame([], POINTS)
    assert crowded_regions(none, 200.0, 3).count() == 0
    with pytest.raises(ValueError):
        crowded_regions(none, 0.0, 3)


def test_hotspots_hold_conflict_events_only(spark, tiny):
    latest = events.latest_versions(events.typed_events(events._lines(spark, tiny)))
    rows = latest.where("label > 0 and abs(action_lat) <= 90 and abs(action_long) <= 180").select("event_id", "action_lat", "action_long").collect()
    want = _regions({r[0]: (r[1], r[2]) for r in rows}, 200.0, 3)
    assert {r.event_id: (r.hotspot, r.n_events) for r in events.conflict_hotspots(spark, tiny).collect()} == want
