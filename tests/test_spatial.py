"""Spatial joins against hand-worked cases and brute-force pairings."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcela.functions import geo
from parcela.operators import spatial
from parcela.operators.spatial import nearest, within_join
from parcela.plans import enrichment
from parcela.plans.common import current, latest_blocks, table
from parcela.sources.tables import POLY


def _pt(x, y):
    return {"x": float(x), "y": float(y)}


def _square(x0, y0, x1, y1):
    return [_pt(x0, y0), _pt(x1, y0), _pt(x1, y1), _pt(x0, y1), _pt(x0, y0)]


SQUARE_WITH_HOLE = [[_square(0, 0, 4, 4), _square(1, 1, 2, 2)]]


def test_centroid_with_hole(spark):
    df = spark.createDataFrame([(SQUARE_WITH_HOLE,)], T.StructType([T.StructField("g", POLY)]))
    c = df.select(geo.polygon_centroid(F.col("g")).alias("c")).first()["c"]
    assert c["x"] == pytest.approx(61 / 30) and c["y"] == pytest.approx(61 / 30) and c["area"] == pytest.approx(15)


def test_centroid_ignores_orientation_and_open_rings(spark):
    ring = [_pt(0, 0), _pt(0, 2), _pt(2, 2), _pt(2, 0)]  # clockwise and not closed
    df = spark.createDataFrame([([[ring]],)], T.StructType([T.StructField("g", POLY)]))
    c = df.select(geo.polygon_centroid(F.col("g")).alias("c")).first()["c"]
    assert (c["x"], c["y"], c["area"]) == pytest.approx((1.0, 1.0, 4.0))


def test_haversine_one_degree(spark):
    d = spark.range(1).select(geo.haversine_m(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0))).first()[0]
    assert d == pytest.approx(111_195.08, abs=0.01)


def test_city_grid_origin(spark):
    p = spark.range(1).select(geo.city_grid_to_lonlat(F.lit(92_334.879), F.lit(109_320.965)).alias("p")).first()["p"]
    assert p["x"] == pytest.approx(-74.14659167, abs=1e-7) and p["y"] == pytest.approx(4.680486111, abs=1e-7)


def test_within_join_hole_and_outside(spark):
    polys = spark.createDataFrame([(1, SQUARE_WITH_HOLE)], T.StructType(
        [T.StructField("pid", T.LongType()), T.StructField("geometry", POLY)]))
    pts = spark.createDataFrame([("in", 3.0, 3.0), ("hole", 1.5, 1.5), ("out", 5.0, 2.0), ("none", None, None)],
                                "id string, lon double, lat double")
    got = {r["id"] for r in within_join(pts, polys, point_keys=["id"], polygon_keys=["pid"], cell=1.0).collect()}
    assert got == {"in"}


def test_within_join_overlap_repeats_point(spark):
    polys = spark.createDataFrame([(1, [[_square(0, 0, 2, 2)]]), (2, [[_square(1, 1, 3, 3)]])], T.StructType(
        [T.StructField("pid", T.LongType()), T.StructField("geometry", POLY)]))
    pts = spark.createDataFrame([("p", 1.5, 1.5)], "id string, lon double, lat double")
    got = sorted(r["pid"] for r in within_join(pts, polys, point_keys=["id"], polygon_keys=["pid"], cell=0.5).collect())
    assert got == [1, 2]


def _brute_points(points, feats):
    out = {}
    for pid, x, y in points:
        best = None
        for fid, fx, fy in feats:
            p1, p2 = math.radians(y), math.radians(fy)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(fx - x) / 2) ** 2
            d = 2 * geo.EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))
            if best is None or (d, fid) < best:
                best = (d, fid)
        out[pid] = best
    return out


def test_nearest_points_matches_brute_force_with_remote_points(spark):
    rnd = random.Random(7)
    # clustered features, points spread out, plus far-away and swapped points that need the fallback
    feats = [(i, -74.1 + rnd.random() * 0.02, 4.6 + rnd.random() * 0.02) for i in range(60)]
    feats += [(1000 + i, -74.05, 4.8) for i in range(3)]  # a stack of features on one spot, ties on distance
    pts = [(f"p{i}", -74.2 + rnd.random() * 0.2, 4.57 + rnd.random() * 0.25) for i in range(300)]
    pts += [("far", -70.0, 10.0), ("swapped", 4.7, -74.1), ("tie", -74.05, 4.8)]
    fdf = spark.createDataFrame(feats, "fid long, fx double, fy double")
    pdf = spark.createDataFrame(pts, "pid string, lon double, lat double")
    got = {r["pid"]: (r["distance_m"], r["fid"]) for r in
           nearest(pdf, fdf, kind="point", point_keys=["pid"], tie=["fid"], cell=0.005, levels=2).collect()}
    want = _brute_points(pts, feats)
    assert set(got) == set(want)
    for k, (d, fid) in want.items():
        assert got[k][1] == fid, k
        assert got[k][0] == pytest.approx(d, rel=1e-9, abs=1e-6)


def test_nearest_empty_group_gives_no_row(spark):
    fdf = spark.createDataFrame([(1, "a", -74.1, 4.6)], "fid long, kind string, fx double, fy double")
    pdf = spark.createDataFrame([("p", "a", -74.1, 4.61), ("p", "b", -74.1, 4.61)],
                                "pid string, kind string, lon double, lat double")
    got = nearest(pdf, fdf, kind="point", point_keys=["pid"], tie=["fid"], group="kind").collect()
    assert [(r["pid"], r["kind"]) for r in got] == [("p", "a")]


def _brute_block(spark, root):
    cur = current(spark, root).filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "property_id", F.col("lon").alias("px"), F.col("lat").alias("py"))
    blocks = latest_blocks(table(spark, root, "blocks")).select("block_id", "block_code", "geometry")
    pairs = cur.crossJoin(blocks).withColumn("d", geo.distance_to_polygon_m(F.col("px"), F.col("py"),
                                                                            F.col("geometry")))
    best = pairs.groupBy("property_id").agg(F.min(F.struct("d", "block_id", "block_code")).alias("b"))
    return {r["property_id"]: (r["b"]["d"], r["b"]["block_code"]) for r in best.collect()}


def test_listing_nearest_block_matches_brute_force(spark, sf0001):
    got = {r["property_id"]: (r["distance_m"], r["block_code"])
           for r in enrichment.listing_nearest_block(spark, sf0001).collect()}
    want = _brute_block(spark, sf0001)
    assert set(got) == set(want)
    for k, (d, code) in want.items():
        assert got[k][1] == code and got[k][0] == pytest.approx(d, rel=1e-9, abs=1e-6), k


def test_listing_zones_match_brute_force(spark, sf0001):
    cur = current(spark, sf0001).filter(F.col("lon").isNotNull()).select("property_id", "lon", "lat")
    bnd = table(spark, sf0001, "boundaries").select("level", "code", "geometry")
    brute = cur.crossJoin(bnd).filter(geo.point_in_polygon(F.col("lon"), F.col("lat"), F.col("geometry")))
    want = {(r["property_id"], r["level"], r["code"]) for r in brute.collect()}
    got = {(r["property_id"], r["level"], r["code"]) for r in enrichment.listing_zones(spark, sf0001).collect()
           if r["code"] is not None}
    assert got == want
    # every listing has one row per level at least
    rows = enrichment.listing_zones(spark, sf0001)
    assert rows.groupBy("property_id", "level").count().filter("count < 1").count() == 0


def test_nearest_place_distance_one_row_per_listing_and_kind(spark, sf0001):
    rows = enrichment.nearest_place_distance(spark, sf0001)
    n = current(spark, sf0001).filter(F.col("lon").isNotNull()).count()
    assert rows.count() == n * len(enrichment.PLACE_KINDS)
    assert rows.select("property_id", "kind").distinct().count() == rows.count()


def test_nearest_polygon_with_holes_and_parts_matches_brute_force(spark):
    rnd = random.Random(11)
    polys = []
    for i in range(40):
        x, y = -74.2 + rnd.random() * 0.18, 4.58 + rnd.random() * 0.22
        s = 0.002 + rnd.random() * 0.004
        outer = _square(x, y, x + s, y + s)[:-1]  # left open on purpose
        hole = _square(x + s / 4, y + s / 4, x + s / 2, y + s / 2)
        second = _square(x + 2 * s, y, x + 3 * s, y + s)
        polys.append((i, [[outer, hole], [second]] if i % 2 else [[outer]]))
    pts = [(f"p{i}", -74.21 + rnd.random() * 0.2, 4.57 + rnd.random() * 0.25) for i in range(250)]
    # a point inside a hole, one inside an outer ring, and one far away
    x, y = polys[1][1][0][0][0]["x"], polys[1][1][0][0][0]["y"]
    pts += [("in_hole", x + 0.0007 * 1.0, y + 0.0007), ("far", -60.0, 20.0)]
    fdf = spark.createDataFrame(polys, T.StructType([T.StructField("fid", T.LongType()),
                                                     T.StructField("geometry", POLY)]))
    pdf = spark.createDataFrame(pts, "pid string, lon double, lat double")
    got = {r["pid"]: (r["distance_m"], r["fid"]) for r in
           nearest(pdf, fdf, kind="polygon", point_keys=["pid"], tie=["fid"]).collect()}
    brute = pdf.crossJoin(fdf).withColumn("d", geo.distance_to_polygon_m(F.col("lon"), F.col("lat"), F.col("geometry")))
    want = {r["pid"]: (r["b"]["d"], r["b"]["fid"]) for r in
            brute.groupBy("pid").agg(F.min(F.struct("d", "fid")).alias("b")).collect()}
    assert set(got) == set(want)
    for k, (d, fid) in want.items():
        assert got[k][1] == fid and got[k][0] == pytest.approx(d, rel=1e-9, abs=1e-6), k


@pytest.mark.parametrize("kind", ["point", "polygon"])
def test_nearest_pyramid_descent_matches_brute_force(spark, monkeypatch, kind):
    # no neighbourhood levels and a two-cell top level: every point descends a pyramid several levels deep
    monkeypatch.setattr(spatial, "TOP_CELLS", 2)
    rnd = random.Random(23)
    feats, polys = [], []
    for i in range(300):
        x, y = -74.3 + rnd.random() * 0.6, 4.4 + rnd.random() * 0.6
        feats.append((i, x, y))
        s = 0.001 + rnd.random() * 0.01
        # L-shaped outlines whose boxes reach into cells the shape itself never enters
        polys.append((i, [[[_pt(x, y), _pt(x + s, y), _pt(x + s, y + s / 8), _pt(x + s / 8, y + s / 8),
                            _pt(x + s / 8, y + s), _pt(x, y + s), _pt(x, y)]]]))
    feats += [(900, -74.0, 4.7), (901, -74.0, 4.7)]  # two features on one spot: ties go to the smaller key
    pts = [(f"p{i}", -74.5 + rnd.random() * 1.0, 4.2 + rnd.random() * 1.0) for i in range(200)]
    pts += [("far", -60.0, 20.0), ("swapped", 4.7, -74.1), ("on_tie", -74.0, 4.7)]
    pdf = spark.createDataFrame(pts, "pid string, lon double, lat double")
    if kind == "point":
        fdf = spark.createDataFrame(feats, "fid long, fx double, fy double")
        dist = geo.haversine_m(F.col("lon"), F.col("lat"), F.col("fx"), F.col("fy"))
    else:
        fdf = spark.createDataFrame(polys, T.StructType([T.StructField("fid", T.LongType()),
                                                         T.StructField("geometry", POLY)]))
        dist = geo.distance_to_polygon_m(F.col("lon"), F.col("lat"), F.col("geometry"))
    cells = spatial.group_cells(spatial._feature_frame(fdf, kind, None, ["fid"]), 0.0005)
    assert cells.first()["_top"] >= 2
    got = {r["pid"]: (r["distance_m"], r["fid"]) for r in
           nearest(pdf, fdf, kind=kind, point_keys=["pid"], tie=["fid"], levels=0).collect()}
    brute = pdf.crossJoin(fdf).withColumn("d", dist)
    want = {r["pid"]: (r["b"]["d"], r["b"]["fid"]) for r in
            brute.groupBy("pid").agg(F.min(F.struct("d", "fid")).alias("b")).collect()}
    assert set(got) == set(want)
    for k, (d, fid) in want.items():
        assert got[k][1] == fid and got[k][0] == pytest.approx(d, rel=1e-9, abs=1e-6), k


def test_box_lower_bound_never_exceeds_a_distance_to_the_box(spark):
    rnd = random.Random(31)
    rows = []
    for i in range(300):
        x0, y0 = -75 + rnd.random() * 2, 4 + rnd.random() * 2
        x1, y1 = x0 + rnd.random() * 0.3, y0 + rnd.random() * 0.3
        # near points, far points and swapped-coordinate points in a diagonal direction
        px, py = rnd.choice([(x0 + rnd.uniform(-1, 1), y0 + rnd.uniform(-1, 1)),
                             (rnd.uniform(-80, 10), rnd.uniform(-80, 30)), (y0, x0)])
        for j in range(25):
            rows.append((i, px, py, x0, y0, x1, y1, x0 + (x1 - x0) * (j % 5) / 4, y0 + (y1 - y0) * (j // 5) / 4))
    df = spark.createDataFrame(rows, "i int, px double, py double, x0 double, y0 double, x1 double, y1 double, "
                                     "sx double, sy double")
    px, py = F.col("px"), F.col("py")
    dx = F.greatest(F.col("x0") - px, px - F.col("x1"), F.lit(0.0))
    dy = F.greatest(F.col("y0") - py, py - F.col("y1"), F.lit(0.0))
    cos_box = F.least(F.cos(F.radians("y0")), F.cos(F.radians("y1")))
    lb = spatial._box_bound_m(dx, dy, F.cos(F.radians(py)), cos_box)
    got = df.groupBy("i").agg(F.max(lb).alias("lb"), F.min(geo.haversine_m(px, py, F.col("sx"), F.col("sy"))).alias("d"))
    bad = got.filter(F.col("lb") > F.col("d") * (1 + 1e-9) + 1e-6).count()
    assert bad == 0
    # and it stays tight for far points, where one-axis bounds fall far short and prune nothing
    loose = got.filter((F.col("d") > 1_000_000) & (F.col("lb") < 0.95 * F.col("d"))).count()
    assert got.filter(F.col("d") > 1_000_000).count() > 50 and loose == 0


def test_nearest_polygon_among_more_than_one_list_of_a_cell(spark, monkeypatch):
    """Crowded cells keep their features in several short lists; a point still finds the nearest of all."""
    monkeypatch.setattr(spatial, "LIST_SIZE", 3)
    squares = [(i, [[[(i % 7 * 1e-4 + dx, i // 7 * 1e-4 + dy) for dx, dy in
                      ((0.0, 0.0), (5e-5, 0.0), (5e-5, 5e-5), (0.0, 5e-5), (0.0, 0.0))]]]) for i in range(40)]
    blocks = spark.createDataFrame(squares, "block_id long, geometry array<array<array<struct<x: double, y: double>>>>")
    pts = spark.createDataFrame([(i, i * 3.7e-5 % 8e-4, i * 2.3e-5 % 7e-4) for i in range(60)], "id int, lon double, lat double")
    got = {r.id: (r.block_id, r.distance_m) for r in nearest(
        pts, blocks, kind="polygon", point_keys=["id"], tie=["block_id"]).collect()}
    d = geo.distance_to_polygon_m(F.col("lon"), F.col("lat"), F.col("geometry"))
    want = pts.crossJoin(blocks).groupBy("id").agg(F.min(F.struct(d.alias("d"), "block_id")).alias("m")).collect()
    assert got == {r.id: (r.m.block_id, pytest.approx(r.m.d, abs=1e-6)) for r in want}


def test_polygon_distance_needs_no_row_per_edge(spark):
    """One row per point, whatever the number of polygons and edges, so that nothing has to be sorted or spilled."""
    ring = [(0.0, 0.0), (1e-3, 0.0), (1e-3, 1e-3), (0.0, 1e-3)]
    blocks = spark.createDataFrame([(1, [[ring]]), (2, [[[(x + 0.01, y) for x, y in ring]]])],
                                   "block_id long, geometry array<array<array<struct<x: double, y: double>>>>")
    lists = spatial._feature_frame(blocks, "polygon", None, ["block_id"], ["block_id"]).agg(F.collect_list("_f").alias("_near"))
    found = lists.select(F.lit(5e-4).alias("_px"), F.lit(5e-4).alias("_py"), "_near").select(
        spatial._closest("polygon", 1, close=True).alias("b"))
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r.b.d, r.b.f.block_id) for r in found.collect()] == [(0.0, 1)]


def test_listings_meet_the_features_of_all_groups_in_one_join_on_their_location(spark):
    from parcela.plans.enrichment import nearest_to_listings
    cur = spark.createDataFrame([("a", -74.1, 4.6), ("b", -74.1, 4.6), ("c", None, 4.6)], "property_id string, lon double, lat double")
    places = spark.createDataFrame([(1, "park", -74.1, 4.6), (2, "park", -74.2, 4.6)], "place_id bigint, kind string, fx double, fy double")
    got = nearest_to_listings(cur, places, kind="point", tie=["place_id"], carry=[], group="kind", groups=["park", "gym"])
    joins = [x for x in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in x]
    assert joins and "kind" not in joins[0]
    assert sorted((r.property_id, r.kind, r.place_id) for r in got.collect()) == [
        ("a", "gym", None), ("a", "park", 1), ("b", "gym", None), ("b", "park", 1)]


def test_features_travel_by_tile_and_reach_every_cell_around_them(spark):
    boxes = [(0, 0.5, 0.5, 0.5, 0.5), (0, 7.5, -0.5, 8.5, 0.5), (1, -9.2, 15.9, -6.1, 16.1)]
    feats = spark.createDataFrame([(g, (a, b, c, d), k) for k, (g, a, b, c, d) in enumerate(boxes)],
                                  "_grp int, _b struct<minx double, miny double, maxx double, maxy double>, _f int")
    got = sorted((r._f, r._cx, r._cy) for r in spatial._placed(feats, F.lit(1.0), 8, [4, "_tile"], None).collect())
    assert got == sorted((k, x, y) for k, (_, a, b, c, d) in enumerate(boxes)
                         for x in range(int(a // 1) - 1, int(c // 1) + 2) for y in range(int(b // 1) - 1, int(d // 1) + 2))
