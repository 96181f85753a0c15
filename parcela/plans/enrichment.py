"""Listing enrichment jobs: containing zones, nearest blocks, amenity distances and zone lookups.

Nearest-feature searches run on the distinct listing locations (about a
tenth of all listings share the geocoder's default point), and the result is
joined back once on the coordinates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.functions import geo
from parcela.operators import layers as ly
from parcela.operators.impute import group_mode
from parcela.operators.reach import count_within
from parcela.operators.spatial import broadcast_if_small, line_vertices, nearest, within_join
from parcela.plans.common import current, latest_blocks, table
from parcela.session import stored, stored_alone

LEVELS = ["district", "upz", "sector"]
PLACE_KINDS = ["restaurant", "bus_stop", "school", "library", "museum", "station", "police", "pharmacy",
               "convenience", "park", "mall", "hospital", "gym"]
BLOCK_ATTRS = ["block_code", "stratum", "appraisal_commercial", "appraisal_cadastral", "land_group",
               "built_area_residential"]


def _located(cur: DataFrame) -> DataFrame:
    return cur.select("property_id", "lon", "lat").filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def nearest_to_listings(cur: DataFrame, features: DataFrame, *, kind: str, tie: list[str], carry: list[str],
                        group: str | None = None, groups: list[str] | None = None) -> DataFrame:
    """Nearest feature for every located listing, searched once per distinct location.

    With ``group``, every listing gets one row per value of ``groups`` and the
    feature columns are null where the group has no feature.
    """
    pts = _located(cur)
    locs = pts.select("lon", "lat").distinct()
    if not group:
        return pts.join(nearest(locs, features, kind=kind, point_keys=["lon", "lat"], tie=tie, carry=carry), ["lon", "lat"], "left")
    each = F.explode(F.array(*[F.lit(g) for g in groups])).alias(group)
    found = nearest_by_group(cur, features, kind=kind, tie=tie, carry=carry, group=group, groups=groups)
    values = found.schema["found"].dataType.valueType.names
    return found.select("lon", "lat", each, "property_id", "found").select(
        "lon", "lat", group, "property_id", *[F.col("found")[F.col(group)][c].alias(c) for c in values])


def nearest_by_group(cur: DataFrame, features: DataFrame, *, kind: str, tie: list[str], carry: list[str], group: str,
                     groups: list[str]) -> DataFrame:
    """lon, lat, property_id and ``found``: the nearest feature of each group, by group, for every located listing."""
    pts = _located(cur)
    # locations travel once, not once for each group
    each = F.explode(F.array(*[F.lit(g) for g in groups])).alias(group)
    found = nearest(pts.select("lon", "lat").distinct().select("lon", "lat", each), features, kind=kind,
                    point_keys=["lon", "lat"], tie=tie, carry=carry, group=group)
    values = [c for c in found.columns if c not in ("lon", "lat", group)]
    found = found.groupBy("lon", "lat").agg(F.map_from_entries(F.collect_list(F.struct(group, F.struct(*values)))).alias("found"))
    return pts.join(found, ["lon", "lat"], "left")


# ---------------------------------------------------------------------------
# containment

def zone_pairs(cur: DataFrame, boundaries: DataFrame, levels=LEVELS) -> DataFrame:
    """(property_id, level, code, name, boundary_id) for every boundary containing a listing."""
    b = boundaries.filter(F.col("level").isin(*levels))
    return within_join(_located(cur), b, point_keys=["property_id"],
                       polygon_keys=["boundary_id", "level", "code", "name"])


def first_zones(cur: DataFrame, boundaries: DataFrame) -> DataFrame:
    """property_id plus the smallest containing code and its name per level (``<level>_code``, ``<level>_name``)."""
    pairs = zone_pairs(cur, boundaries)
    first = pairs.groupBy("property_id").pivot("level", LEVELS).agg(F.min(F.struct("code", "name")))
    out = cur.select("property_id").join(first, "property_id", "left")
    for lv in LEVELS:
        out = out.withColumn(f"{lv}_code", F.col(f"{lv}.code")).withColumn(f"{lv}_name", F.col(f"{lv}.name")) \
            .drop(lv)
    return out


def listing_zones(spark: SparkSession, root: str) -> DataFrame:
    """District, planning zone and neighbourhood containing each listing; one null row per level without a match."""
    cur = current(spark, root, "lon", "lat")
    pairs = zone_pairs(cur, table(spark, root, "boundaries")).drop("boundary_id")
    every = cur.select("property_id", F.explode(F.array(*[F.lit(x) for x in LEVELS])).alias("level"))
    return every.join(pairs, ["property_id", "level"], "left").select("property_id", "level", "code", "name")


def listing_zone_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Public-space, green-space and street-light indicators of the containing district and planning zone."""
    cur = current(spark, root, "lon", "lat")
    bnd = table(spark, root, "boundaries")
    pairs = zone_pairs(cur, bnd, ["district", "upz"])
    attrs = bnd.select("boundary_id", "public_space_m2", "green_space_m2", "street_lights")
    pairs = pairs.join(broadcast_if_small(attrs), "boundary_id")
    d = pairs.filter(F.col("level") == "district").select(
        "property_id", F.col("code").alias("district_code"),
        F.col("public_space_m2").alias("district_public_space_m2"),
        F.col("green_space_m2").alias("district_green_space_m2"))
    u = pairs.filter(F.col("level") == "upz").select(
        "property_id", F.col("code").alias("upz_code"), F.col("public_space_m2").alias("upz_public_space_m2"),
        F.col("street_lights").alias("upz_street_lights"))
    return cur.select("property_id").join(d, "property_id", "left").join(u, "property_id", "left").select(
        "property_id", "district_code", "district_public_space_m2", "district_green_space_m2", "upz_code",
        "upz_public_space_m2", "upz_street_lights")


def listing_upz_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing planning-zone code filled with the commonest zone code among listings of the same neighbourhood."""
    z = first_zones(current(spark, root, "lon", "lat"), table(spark, root, "boundaries")) \
        .select("property_id", F.col("sector_code"), F.col("upz_code"))
    mode = group_mode(z, ["sector_code"], "upz_code").withColumnRenamed("upz_code", "_m")
    out = z.join(mode, "sector_code", "left")
    filled = F.col("upz_code").isNull() & F.col("_m").isNotNull()
    return out.select("property_id", "sector_code", F.coalesce("upz_code", "_m").alias("upz_code"),
                      filled.alias("filled"))


def listing_attribute_lookup(spark: SparkSession, root: str) -> DataFrame:
    """District crime total and planning-zone tree count of each listing's containing district and zone."""
    cur = current(spark, root, "lon", "lat")
    bnd = table(spark, root, "boundaries")
    pairs = zone_pairs(cur, bnd, ["district", "upz"])
    totals = ly.district_crime_totals(table(spark, root, "crime_stats"), bnd).select("district_code", "total_crime")
    trees = ly.trees_per_zone(table(spark, root, "trees"))
    d = pairs.filter(F.col("level") == "district").select("property_id", F.col("code").alias("district_code"))
    d = d.join(broadcast_if_small(totals), "district_code", "left")
    u = pairs.filter(F.col("level") == "upz").select("property_id", F.col("code").alias("upz_code"))
    u = u.join(broadcast_if_small(trees), "upz_code", "left") \
        .withColumn("trees", F.coalesce("trees", F.lit(0).cast("long")))
    return cur.select("property_id").join(d, "property_id", "left").join(u, "property_id", "left").select(
        "property_id", "district_code", "upz_code", "total_crime", "trees")


# ---------------------------------------------------------------------------
# nearest features

def nearest_block(cur: DataFrame, blocks: DataFrame) -> DataFrame:
    """property_id, lon, lat, block attributes and distance_m of the nearest block (0 inside)."""
    return nearest_to_listings(cur, blocks, kind="polygon", tie=["block_id"], carry=["block_id"] + BLOCK_ATTRS)


def listing_nearest_block(spark: SparkSession, root: str) -> DataFrame:
    """Attributes of the nearest block of the latest snapshot, with the distance to its shape."""
    near = nearest_block(current(spark, root, "lon", "lat"), latest_blocks(table(spark, root, "blocks")))
    return near.select("property_id", "block_code",
                       F.when(F.col("stratum") != 0, F.col("stratum")).alias("stratum"),
                       "appraisal_commercial", "appraisal_cadastral", "land_group", "built_area_residential",
                       "distance_m")


def listing_block_snapshot_area(spark: SparkSession, root: str,
                                snapshot: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Residential built area of the nearest block from one chosen snapshot date."""
    blocks = table(spark, root, "blocks").filter(F.col("snapshot_date") == F.lit(snapshot))
    near = nearest_to_listings(stored(current(spark, root, "lon", "lat")), blocks, kind="polygon", tie=["block_id"],
                               carry=["block_code", "built_area_residential"])
    return near.select("property_id", "block_code", "built_area_residential")


def place_features(places: DataFrame) -> DataFrame:
    return ly.place_points(places).select("place_id", "kind", F.col("lon").alias("fx"), F.col("lat").alias("fy"))


def nearest_place_distance(spark: SparkSession, root: str, kinds=PLACE_KINDS) -> DataFrame:
    """Metres from each listing to the nearest place of each kind (polygons at their centroid)."""
    feats = place_features(table(spark, root, "places"))
    near = nearest_to_listings(current(spark, root, "lon", "lat"), feats, kind="point", tie=["place_id"], carry=[],
                               group="kind", groups=list(kinds))
    return near.select("property_id", "kind", "distance_m")


def walkable_places(spark: SparkSession, root: str, kinds=PLACE_KINDS, limits_m=(500, 1000)) -> DataFrame:
    """Places of each kind within walking distance of every located listing, 0 where there are none."""
    # a repeated place counts once
    places = ly.place_points(table(spark, root, "places")).filter(F.col("kind").isin(*kinds)).dropDuplicates(["place_id"])
    pts = _located(current(spark, root, "lon", "lat"))
    counts = [f"within_{m}m" for m in limits_m]
    found = count_within(pts, places, list(limits_m)).groupBy("lon", "lat").agg(
        F.map_from_entries(F.collect_list(F.struct("kind", F.struct(*counts)))).alias("found"))
    every = pts.join(found, ["lon", "lat"], "left").withColumn("kind", F.explode(F.array(*[F.lit(k) for k in kinds])))
    return every.select("property_id", "kind", *[
        F.coalesce(F.col("found")[F.col("kind")][c], F.lit(0)).cast("long").alias(c) for c in counts])


def nearest_bike_lane_distance(spark: SparkSession, root: str) -> DataFrame:
    """Metres to the nearest bike-lane vertex and the lane it belongs to (ties to the smaller lane)."""
    v = line_vertices(table(spark, root, "bike_lanes")).select("lane_id", F.col("lon").alias("fx"),
                                                                F.col("lat").alias("fy"))
    near = nearest_to_listings(current(spark, root, "lon", "lat"), v, kind="point", tie=["lane_id"], carry=[])
    return near.select("property_id", "distance_m", "lane_id")


def distance_to_business_centre(spark: SparkSession, root: str, codes=ly.BUSINESS_DISTRICTS) -> DataFrame:
    """Metres from each listing to the business-centre anchor (null without coordinates or anchor)."""
    anchor = ly.business_centre(table(spark, root, "boundaries"), codes).first()
    cur = current(spark, root, "lon", "lat")
    if anchor is None or anchor["lon"] is None:
        return cur.select("property_id", F.lit(None).cast("double").alias("distance_m"))
    d = geo.haversine_m(F.col("lon"), F.col("lat"), F.lit(anchor["lon"]), F.lit(anchor["lat"]))
    return cur.select("property_id", d.alias("distance_m"))


def restaurant_blocks(places: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each restaurant snapped to its nearest latest-snapshot block, with that block's restaurant count."""
    rest = place_features(places.filter(F.col("kind") == "restaurant")).select(
        "place_id", "fx", "fy", F.col("fx").alias("lon"), F.col("fy").alias("lat"))
    snapped = nearest(rest, latest_blocks(blocks), kind="polygon", point_keys=["place_id", "fx", "fy"],
                      tie=["block_id"], carry=["block_code"])
    counts = snapped.groupBy("block_id").agg(F.count_distinct("place_id").alias("restaurants"))
    return snapped.join(counts, "block_id")


def restaurant_block_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of restaurants snapped to the block of each listing's nearest restaurant."""
    rb = restaurant_blocks(table(spark, root, "places"), table(spark, root, "blocks"))
    near = nearest_to_listings(current(spark, root, "lon", "lat"), rb, kind="point", tie=["place_id"],
                               carry=["block_code", "restaurants"])
    return near.select("property_id", "block_code", "restaurants")


def neighbourhood_stratum_map(spark: SparkSession, root: str) -> DataFrame:
    """The table behind the stratum map: each located listing with its neighbourhood's rounded mean block stratum."""
    from parcela.operators.table import group_mean_label

    def located() -> DataFrame:
        cur = stored(current(spark, root, "lon", "lat").select("property_id", "lon", "lat"))
        zones = stored(first_zones(cur, table(spark, root, "boundaries")).select("property_id", "sector_code"))
        near = stored_alone(spark, lambda: nearest_block(cur, latest_blocks(table(spark, root, "blocks"))).select(
            "property_id", "lon", "lat", F.when(F.col("stratum") != 0, F.col("stratum")).alias("stratum")))
        return near.join(zones, "property_id", "left")

    rows = stored_alone(spark, located)
    return group_mean_label(rows, "stratum", ["sector_code"], "sector_stratum").select(
        "property_id", "lon", "lat", "sector_code", "stratum", F.col("sector_stratum").cast("int"))
