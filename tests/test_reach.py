"""Counts of places within walking distance against all pairs."""

from __future__ import annotations

import math
import random

from parcela.operators import reach
from parcela.operators.reach import count_within
from parcela.plans import enrichment


def _metres(a, b):
    la, lb = math.radians(a[1]), math.radians(b[1])
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(h))


def _brute(places, features, limit):
    out = {}
    for p in places:
        for x, y, kind in features:
            if None not in (x, y, *p) and _metres(p, (x, y)) <= limit:
                out[*p, kind] = out.get((*p, kind), 0) + 1
    return out


def test_counts_match_all_pairs_at_every_latitude(spark):
    """Made-up points: crowds at one place, swapped coordinates, both sides of zero, near a pole and without coordinates."""
    rng = random.Random(5)
    centres = [(-74.1, 4.6), (4.6, -74.1), (0.0, 0.0), (10.0, 89.85), (10.0, 89.999)]

    def point():
        x, y = rng.choice(centres)
        wide = 0.02 / max(math.cos(math.radians(y)), 0.001)
        return rng.choice([(x, y), (x + rng.uniform(-wide, wide), min(y + rng.uniform(-0.02, 0.02), 90.0))])

    places = [point() for _ in range(200)] + [(None, 4.6)]
    features = [(*point(), rng.choice("ab")) for _ in range(700)] + [(None, None, "a")]
    got = count_within(spark.createDataFrame(places, "lon double, lat double"),
                       spark.createDataFrame(features, "lon double, lat double, kind string"), [500, 1000]).collect()
    for limit in (500, 1000):
        found = {(r.lon, r.lat, r.kind): r[f"within_{limit}m"] for r in got if r[f"within_{limit}m"]}
        assert found == _brute(set(places), features, limit)


def test_crowded_cells_are_counted_in_several_lists(spark, monkeypatch):
    monkeypatch.setattr(reach, "_PLACES", 7)
    monkeypatch.setattr(reach, "_FEATURES", 11)
    rng = random.Random(9)
    places, spots = ([(rng.uniform(-74.10, -74.08), rng.uniform(4.60, 4.62)) for _ in range(n)] for n in (60, 90))
    features = [(*p, rng.choice(["a", None])) for p in spots]
    got = count_within(spark.createDataFrame(places, "lon double, lat double"),
                       spark.createDataFrame(features, "lon double, lat double, kind string"), [800])
    # rows of single pairs would grow with the places times the features around them
    assert "MapInArrow" in got._jdf.queryExecution().toString()
    assert {(r.lon, r.lat, r.kind): r.within_800m for r in got.collect()} == _brute(places, features, 800)


def test_walkable_places_has_every_listing_and_kind(spark, odd):
    got = enrichment.walkable_places(spark, odd).toPandas()
    assert not got.duplicated(["property_id", "kind"]).any()
    assert (got.groupby("property_id").size() == len(enrichment.PLACE_KINDS)).all()
    assert (got.within_500m <= got.within_1000m).all() and got.within_1000m.max() > 0
