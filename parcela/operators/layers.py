"""Preparation of map layers: points, centroids, ring repair, tags, crime and tree lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.functions import geo
from parcela.operators.spatial import broadcast_if_small
from parcela.sources.tables import CRIME_OFFENCES, CRIME_YEARS

#: the whole map window (lon/lat degrees)
MAP_WINDOW = (-74.22, 4.57, -74.02, 4.82)
#: district codes whose centroids define the business centre
BUSINESS_DISTRICTS = ["11", "12", "15", "16"]


def place_points(places: DataFrame) -> DataFrame:
    """place_id, kind, lon, lat: points reprojected from Web Mercator, polygons at their area-weighted centroid."""
    places = places.withColumn("_c", geo.polygon_centroid(F.col("geometry")))
    c = F.col("_c")
    lon = F.when(F.col("geometry").isNotNull(), c.x).when(
        F.col("srid") == 3857, geo.mercator_to_lon("x")).otherwise(F.col("x"))
    lat = F.when(F.col("geometry").isNotNull(), c.y).when(
        F.col("srid") == 3857, geo.mercator_to_lat("y")).otherwise(F.col("y"))
    return places.select("place_id", "kind", lon.alias("lon"), lat.alias("lat"))


def polygon_centroids(boundaries: DataFrame) -> DataFrame:
    """boundary_id, level, code, cx, cy, area (square degrees) of each polygon, holes subtracting."""
    b = boundaries.withColumn("_c", geo.polygon_centroid(F.col("geometry")))
    return b.select("boundary_id", "level", "code", F.col("_c.x").alias("cx"), F.col("_c.y").alias("cy"),
                    F.col("_c.area").alias("area"))


def business_centre(boundaries: DataFrame, codes=BUSINESS_DISTRICTS) -> DataFrame:
    """One row: lon, lat = plain mean of the chosen districts' centroids; districts = how many were found."""
    d = boundaries.filter((F.col("level") == "district") & F.col("code").isin(*codes)) \
        .withColumn("_c", geo.polygon_centroid(F.col("geometry")))
    c = F.col("_c")
    return d.agg(F.avg(c.x).alias("lon"), F.avg(c.y).alias("lat"), F.count("*").cast("int").alias("districts"))


def repair_ring(ring: Column) -> Column:
    """Close the ring, then drop each vertex equal to the one before it."""
    return geo.let(geo.close_ring(ring), lambda closed: F.filter(closed, lambda p, i: (i == 0) | ~(
        (p.x == F.element_at(closed, i).x) & (p.y == F.element_at(closed, i).y))))


def _segments_touch(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Segments a-b and c-d intersect or touch (orientation test with collinear overlap)."""
    def orient(p, q, r):
        v = (q.x - p.x) * (r.y - p.y) - (q.y - p.y) * (r.x - p.x)
        return F.signum(v)

    def on_seg(p, q, r):
        return ((F.least(p.x, r.x) <= q.x) & (q.x <= F.greatest(p.x, r.x))
                & (F.least(p.y, r.y) <= q.y) & (q.y <= F.greatest(p.y, r.y)))

    o1, o2, o3, o4 = orient(a, b, c), orient(a, b, d), orient(c, d, a), orient(c, d, b)
    general = (o1 != o2) & (o3 != o4)
    return (general | ((o1 == 0) & on_seg(a, c, b)) | ((o2 == 0) & on_seg(a, d, b))
            | ((o3 == 0) & on_seg(c, a, d)) | ((o4 == 0) & on_seg(c, b, d)))


def ring_self_crossing(ring: Column) -> Column:
    """Some two edges of a closed ring that share no endpoint (by coordinates) touch or cross."""
    n = F.size(ring) - 1
    idx = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))

    def same(p, q):
        return (p.x == q.x) & (p.y == q.y)

    def edge_hits(i):
        a, b = F.element_at(ring, i + 1), F.element_at(ring, i + 2)

        def hit(j):
            c, d = F.element_at(ring, j + 1), F.element_at(ring, j + 2)
            shared = same(a, c) | same(a, d) | same(b, c) | same(b, d)
            return ~shared & _segments_touch(a, b, c, d)

        return F.exists(F.filter(idx, lambda j: j > i), hit)

    return F.when(n >= 3, F.exists(idx, edge_hits)).otherwise(F.lit(False))


def repair_polygon(geometry: Column) -> Column:
    """Close rings, drop repeated vertices, rings under four vertices, and parts that lost their outer ring."""
    def fix_part(part):
        return geo.let(F.transform(part, repair_ring), lambda rings: F.when(
            F.size(F.element_at(rings, 1)) >= 4, F.filter(rings, lambda r: F.size(r) >= 4)))

    return F.filter(F.transform(geometry, fix_part), lambda p: p.isNotNull())


def boundary_repair(boundaries: DataFrame) -> DataFrame:
    """Repaired polygons with their number of vertices; flags changed geometry and rings whose non-adjacent edges
    touch or cross."""
    out = boundaries.select("boundary_id", F.col("geometry").alias("_in"), repair_polygon(F.col("geometry")).alias("geometry"))
    rings = F.flatten(F.col("geometry"))
    return out.select(
        "boundary_id", "geometry",
        F.coalesce(F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.size(r)), F.lit(0)).alias("vertices"),
        (~F.coalesce(F.col("_in") == F.col("geometry"), F.lit(False))).alias("repaired"),
        F.coalesce(F.exists(rings, ring_self_crossing), F.lit(False)).alias("self_crossing"))


def lonlat_shapes(layer: DataFrame, shape: Column, polygon: Column, srid: Column) -> DataFrame:
    """Bring a layer's shapes to lon/lat, repair its polygons and tell what is wrong with a feature.

    ``shape`` nests every feature's vertices as parts of rings of points; ``polygon`` says whether they are rings.
    Adds ``shape``, ``vertices``, its box ``min_lon, min_lat, max_lon, max_lat`` and ``reason``, null for good features.
    """
    def point(p: Column) -> Column:
        # also keeps coordinates that need no change, so that all shapes are one type
        return F.struct(F.when(srid == 3857, geo.mercator_to_lon(p.x)).otherwise(p.x).alias("x"),
                        F.when(srid == 3857, geo.mercator_to_lat(p.y)).otherwise(p.y).alias("y"))

    def lost(c: Column) -> Column:
        return c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))

    moved = F.transform(shape, lambda part: F.transform(part, lambda ring: F.transform(ring, point)))
    found = layer.withColumn("_moved", moved).withColumn(
        "_lost", F.coalesce(F.exists(F.flatten(F.flatten("_moved")), lambda p: lost(p.x) | lost(p.y)), F.lit(False)))
    found = found.withColumn("shape", F.when(polygon, repair_polygon(F.col("_moved"))).otherwise(F.col("_moved")))
    found = found.withColumn("_points", F.flatten(F.flatten("shape")))
    box = {f"{end}_{name}": F.expr(f"array_{end}(transform(_points, p -> p.{c}))") for end in ("min", "max")
           for name, c in (("lon", "x"), ("lat", "y"))}
    found = found.withColumns({"vertices": F.coalesce(F.size("_points"), F.lit(0))} | box)
    x0, y0, x1, y1 = MAP_WINDOW
    reason = (F.when(~F.coalesce(srid.isin(4326, 3857), F.lit(False)), "unknown coordinate system")
              .when(F.col("_lost"), "missing or infinite coordinate")
              .when(F.col("_points").isNull() | (F.col("vertices") <= 0), "no shape left")
              .when((F.col("max_lon") < x0) | (F.col("min_lon") > x1) | (F.col("max_lat") < y0) | (F.col("min_lat") > y1),
                    "outside the map window"))
    return found.withColumn("reason", reason).drop("_moved", "_lost", "_points")


def tag_catalog(places: DataFrame) -> DataFrame:
    """key, value, places = distinct places carrying the pair, compared as stored."""
    t = places.select("place_id", F.explode("tags").alias("t"))
    return t.groupBy(F.col("t.key").alias("key"), F.col("t.value").alias("value")).agg(
        F.count_distinct("place_id").alias("places"))


def select_tagged_places(places: DataFrame, key: str, value: str, kind: str = "point",
                         box=MAP_WINDOW) -> DataFrame:
    """Places with tag key=value of the given geometry kind whose extent overlaps the lon/lat box."""
    minx, miny, maxx, maxy = box
    has_tag = F.exists("tags", lambda t: (t.key == key) & (t.value == value))
    is_poly = F.col("geometry").isNotNull()
    kind_ok = is_poly if kind == "polygon" else ~is_poly
    b = geo.bbox(F.flatten(F.flatten(F.col("geometry"))))
    sel = places.filter(has_tag & kind_ok).withColumn("_b", b)
    pts = place_points(sel).withColumnRenamed("kind", "_k")
    sel = sel.select("place_id", "name", "_b").join(pts, "place_id")
    if kind == "polygon":
        overlap = ((F.col("_b.minx") <= maxx) & (F.col("_b.maxx") >= minx)
                   & (F.col("_b.miny") <= maxy) & (F.col("_b.maxy") >= miny))
    else:
        overlap = F.col("lon").between(minx, maxx) & F.col("lat").between(miny, maxy)
    return sel.filter(F.coalesce(overlap, F.lit(False))).select("place_id", "name", "lon", "lat")


# ---------------------------------------------------------------------------
# crime and trees

# accented vowels folded by the district-name match; n with tilde is kept
ACCENTED = "áéíóúàèìòùäëïöüâêîôû"
PLAIN = "aeiouaeiouaeiouaeiou"


def normalize_name(col) -> Column:
    """Trimmed, lower-cased, vowel accents removed (n with tilde kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(F.trim(c)), ACCENTED, PLAIN)


def offence_means(crime: DataFrame) -> DataFrame:
    """crime row key plus one ``<offence>`` mean column per offence over its year columns; a null year gives null."""
    means = [(sum(F.col(f"{o}_{y}") for y in CRIME_YEARS) / len(CRIME_YEARS)).alias(o) for o in CRIME_OFFENCES]
    return crime.select("district_code", "district_name", *means)


def district_crime(crime: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Each district boundary (code) left-joined by normalised name to the crime rows' offence means."""
    d = boundaries.filter(F.col("level") == "district").select(
        F.col("code").alias("district_code_b"), normalize_name("name").alias("_n"))
    m = offence_means(crime).withColumn("_n", normalize_name("district_name")).drop("district_code", "district_name")
    return d.join(broadcast_if_small(m), "_n", "left").drop("_n").withColumnRenamed("district_code_b", "district_code")


def one_row_per_name(crime: DataFrame) -> DataFrame:
    """The crime rows without those whose normalised district name another row with a smaller code has too."""
    return crime.groupBy(normalize_name("district_name").alias("_n")).agg(
        F.min_by(F.struct(*crime.columns), "district_code").alias("row")).select("row.*")


def district_crime_means(crime: DataFrame, boundaries: DataFrame) -> DataFrame:
    wide = district_crime(crime, boundaries)
    stack = F.explode(F.array(*[F.struct(F.lit(o).alias("offence"), F.col(o).alias("mean_count"))
                                for o in CRIME_OFFENCES]))
    return wide.select("district_code", stack.alias("s")).select("district_code", "s.offence", "s.mean_count")


THEFT = [o for o in CRIME_OFFENCES if o.startswith("hurto_")]


def district_crime_totals(crime: DataFrame, boundaries: DataFrame) -> DataFrame:
    """district_code, total_crime (sum of the 11 offence means), theft (sum of the 7 theft means)."""
    wide = district_crime(one_row_per_name(crime), boundaries)
    return wide.select("district_code", sum(F.col(o) for o in CRIME_OFFENCES).alias("total_crime"),
                       sum(F.col(o) for o in THEFT).alias("theft"))


CRIME_FAMILIES = {
    "vehicle_theft": ["hurto_autos", "hurto_bicicletas", "hurto_motos"],
    "property_theft": ["hurto_residencias", "hurto_comercio"],
    "personal_theft": ["hurto_personas", "hurto_celulares"],
    "physical_offences": ["homicidios", "lesiones", "delitos_sexuales", "violencia_intrafamiliar"],
}


def district_crime_families(crime: DataFrame, boundaries: DataFrame) -> DataFrame:
    """district_code and the sum of each family's offence means; of crime rows of one name the smallest code counts."""
    return district_crime(one_row_per_name(crime), boundaries).select(
        "district_code", *[sum(F.col(o) for o in offences).alias(name) for name, offences in CRIME_FAMILIES.items()])


def trees_per_zone(trees: DataFrame) -> DataFrame:
    """upz_code (census code without its three-character prefix), trees = rows; null codes dropped."""
    return (trees.filter(F.col("upz_code").isNotNull())
            .groupBy(F.substring("upz_code", 4, 1 << 20).alias("upz_code"))
            .agg(F.count("*").alias("trees")))


def reproject_points(df: DataFrame, x: str = "x", y: str = "y", srid: str = "srid") -> DataFrame:
    """Adds ``lon``/``lat`` from points in EPSG:4326 (as given), 3857 (spherical Web Mercator) or the city grid."""
    s = F.col(srid)
    grid = geo.city_grid_to_lonlat(F.col(x), F.col(y))
    lon = F.when(s == 3857, geo.mercator_to_lon(x)).when(s == CITY_GRID_SRID, grid.x).otherwise(F.col(x))
    lat = F.when(s == 3857, geo.mercator_to_lat(y)).when(s == CITY_GRID_SRID, grid.y).otherwise(F.col(y))
    return df.withColumn("lon", lon).withColumn("lat", lat)


#: code used here for the city's transverse Mercator grid
CITY_GRID_SRID = -1


def points_from_columns(df: DataFrame, x: str, y: str, out: str = "point") -> DataFrame:
    """A ``struct<x, y>`` point column from two coordinate columns (null if either is missing)."""
    return df.withColumn(out, F.when(F.col(x).isNotNull() & F.col(y).isNotNull(),
                                     F.struct(F.col(x).alias("x"), F.col(y).alias("y"))))
