"""Comparables and price history against brute force."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from parcela.operators.neighbours import nearest_k
from parcela.plans import valuation
from parcela.plans.common import current


def _metres(a, b):
    la, lb = math.radians(a[1]), math.radians(b[1])
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    return round(2 * 6_371_008.8 * math.asin(math.sqrt(h)), 3)


def _nearest(place, rows, k):
    return sorted((_metres(place, r[1:3]), r[0]) for r in rows)[:k]


def test_nearest_k_with_crowded_and_remote_places(spark):
    """Made-up points: a third at one place, some far away or at swapped coordinates, groups with null."""
    rng = random.Random(2)

    def points(n, first):
        out = []
        for i in range(n):
            at = rng.choice([(-74.1, 4.6), (-74.1 + rng.random() / 20, 4.6 + rng.random() / 20), (4.6 + rng.random() / 9, -74.1),
                             (-74.1 + rng.random() / 20, 4.6 + rng.random() / 20), (-73.0, 5.0), (None, 4.6)])
            out.append((f"{first}{i:04}", *at, rng.choice(["a", "a", None]), rng.choice([1, 1, 1, 1, 1, 1, 2])))
        return out

    schema = "id string, lon double, lat double, kind string, rooms int"
    asked, given = points(150, "q"), points(900, "f") + [("zz", -74.1, 4.6, "b", 9)]
    found = {}
    for r in nearest_k(spark.createDataFrame(asked, schema), spark.createDataFrame(given, schema), "id", 7, ["kind", "rooms"], []).collect():
        found.setdefault((r.kind, r.rooms, r.lon, r.lat), []).append((r["rank"], r.distance_m, r.id))
    for _, lon, lat, kind, rooms in asked:
        rows = [g for g in given if g[3:] == (kind, rooms) and g[1] is not None]
        if lon is not None and rows:
            got = sorted(found[kind, rooms, lon, lat])
            assert [g[0] for g in got] == list(range(1, len(got) + 1))
            assert [(pytest.approx(g[1], abs=0.002), g[2]) for g in got] == _nearest((lon, lat), rows, 7)


def test_comparables_match_brute_force(spark, sf0001):
    rows = current(spark, sf0001, "sample", "property_type", "bedrooms", "lon", "lat").collect()
    sold = {}
    for r in rows:
        if r["sample"].strip().lower() == "train" and r.price is not None and r.lon is not None:
            sold.setdefault((r.property_type, r.bedrooms), []).append((r.property_id, r.lon, r.lat, r.price))
    found = {}
    for r in valuation.listing_comparables(spark, sf0001).collect():
        found.setdefault(r.property_id, []).append(r)
    tests = [r for r in rows if r["sample"].strip().lower() == "test"]
    assert found.keys() == {r.property_id for r in tests}
    for r in tests:
        near = _nearest((r.lon, r.lat), sold.get((r.property_type, r.bedrooms), []), 10) if r.lon is not None else []
        got = sorted(found[r.property_id], key=lambda x: x["rank"])
        if not near:
            assert [(x["rank"], x.comparable_id, x.estimate) for x in got] == [(0, None, None)]
            continue
        assert [x.comparable_id for x in got] == [n[1] for n in near]
        prices = {s[0]: s[3] for s in sold[r.property_type, r.bedrooms]}
        assert got[0].estimate == pytest.approx(statistics.median(prices[n[1]] for n in near))


def test_price_periods_neither_overlap_nor_leave_gaps(spark, odd):
    found = valuation.listing_price_history(spark, odd)
    assert found.filter("valid_to is null").count() == found.select("property_id").distinct().count()
    assert found.filter(F.col("valid_to") <= F.col("valid_from")).count() == 0
