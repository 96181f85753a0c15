"""Map layers brought to lon/lat and checked, and prices of listings that arrive in a stream."""

from __future__ import annotations

import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from parcela.operators.layers import lonlat_shapes
from parcela.plans import staging
from parcela.plans.common import current
from parcela.sources.tables import POLY, read_staged, read_table


def test_shapes_are_moved_repaired_and_judged(spark):
    """Made-up squares: open and with a repeated corner, in metres, with a lost corner, degenerate, far away."""
    ring = [(-74.1, 4.6), (-74.09, 4.6), (-74.09, 4.6), (-74.09, 4.61), (-74.1, 4.61)]
    r = 6_378_137.0
    metres = [(math.radians(x) * r, math.log(math.tan(math.pi / 4 + math.radians(y) / 2)) * r) for x, y in ring]
    rows = [(1, [[ring]], 4326), (2, [[metres]], 3857), (3, [[ring[:2] + [(None, 4.6)] + ring[3:]]], 4326), (4, [[ring[:3]]], 4326),
            (5, [[[(x + 1, y) for x, y in ring]]], 4326), (6, [[ring]], 9999), (7, None, 4326), (8, [], 4326)]
    table = spark.createDataFrame(rows, "id int, srid_shape array<array<array<struct<x:double,y:double>>>>, srid int")
    assert table.schema["srid_shape"].dataType == POLY
    found = {x.id: x for x in lonlat_shapes(table, F.col("srid_shape"), F.lit(True), F.col("srid")).collect()}
    assert {k: x.reason for k, x in found.items()} == {
        1: None, 2: None, 3: "missing or infinite coordinate", 4: "no shape left", 5: "outside the map window",
        6: "unknown coordinate system", 7: "no shape left", 8: "no shape left"}
    for k in (1, 2):
        x = found[k]
        assert x.vertices == 5 and (x.min_lon, x.min_lat, x.max_lon, x.max_lat) == pytest.approx((-74.1, 4.6, -74.09, 4.61))


def test_map_layers(spark, sf0001, tmp_path):
    found = staging.map_layers_load(spark, sf0001, str(tmp_path))
    n = {r.layer: r["count"] for r in found.groupBy("layer").count().collect()}
    lost = {r.layer: r["count"] for r in read_staged(spark, f"{tmp_path}/map_quarantine").groupBy("layer").count().collect()}
    for name in staging.MAP_LAYERS:
        assert n[name] + lost.get(name, 0) == read_table(spark, sf0001, name).count()
        assert read_staged(spark, f"{tmp_path}/map_{name}").count() == n[name]
    again = staging.map_layers_load(spark, sf0001, str(tmp_path))
    assert sorted(again.collect()) == sorted(found.collect())
    points = found.filter("layer = 'trees'").collect()
    trees = {t.tree_id: t for t in read_table(spark, sf0001, "trees").collect()}
    assert all(p.vertices == 1 and p.min_lon == p.max_lon == trees[p.feature_id].lon for p in points)
