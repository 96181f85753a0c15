"""Jobs over the map layers alone: points, centroids, ring repair, tags, crime and trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcela.operators import layers as ly
from parcela.operators.spatial import line_vertices
from parcela.plans.common import table


def place_points(spark: SparkSession, root: str) -> DataFrame:
    """One lon/lat point per map feature (Web Mercator reprojected, polygons at their centroid)."""
    return ly.place_points(table(spark, root, "places"))


def bike_lane_vertices(spark: SparkSession, root: str) -> DataFrame:
    """One row per bike-lane vertex: lane_id, part, seq, lon, lat."""
    return line_vertices(table(spark, root, "bike_lanes"))


def polygon_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Area-weighted centroid and planar area of every administrative polygon."""
    return ly.polygon_centroids(table(spark, root, "boundaries"))


def business_centre(spark: SparkSession, root: str, codes=ly.BUSINESS_DISTRICTS) -> DataFrame:
    """The business-centre anchor: mean of the chosen districts' centroids."""
    return ly.business_centre(table(spark, root, "boundaries"), codes)


def boundary_repair(spark: SparkSession, root: str) -> DataFrame:
    """Administrative polygons with closed, de-duplicated rings and a self-crossing flag."""
    return ly.boundary_repair(table(spark, root, "boundaries"))


def tag_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every tag key and value of the map features with the number of features carrying it."""
    return ly.tag_catalog(table(spark, root, "places"))


def select_tagged_places(spark: SparkSession, root: str, key: str = "leisure", value: str = "park",
                         kind: str = "polygon", box=ly.MAP_WINDOW) -> DataFrame:
    """Map features with one tag and geometry kind inside a box (default: park outlines in the map window)."""
    return ly.select_tagged_places(table(spark, root, "places"), key, value, kind, box)


def trees_per_zone(spark: SparkSession, root: str) -> DataFrame:
    """Street trees per planning-zone code."""
    return ly.trees_per_zone(table(spark, root, "trees"))


def district_crime_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean yearly count of each offence per district boundary."""
    return ly.district_crime_means(table(spark, root, "crime_stats"), table(spark, root, "boundaries"))


def district_crime_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total crime and theft per district boundary."""
    return ly.district_crime_totals(table(spark, root, "crime_stats"), table(spark, root, "boundaries"))


def district_crime_families(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle, property and personal theft and physical offences per district boundary."""
    return ly.district_crime_families(table(spark, root, "crime_stats"), table(spark, root, "boundaries"))


TREES_PER_ZONE_SQL = """
SELECT substr(upz_code, 4) AS upz_code, count(*) AS trees
FROM trees WHERE upz_code IS NOT NULL GROUP BY 1
"""

_NORMALIZED = "translate(lower(trim({})), 'áéíóúàèìòùäëïöüâêîôû', 'aeiouaeiouaeiouaeiou')"
_OFFENCES = ["homicidios", "lesiones", "hurto_personas", "hurto_residencias", "hurto_comercio", "hurto_autos",
             "hurto_motos", "hurto_bicicletas", "hurto_celulares", "delitos_sexuales", "violencia_intrafamiliar"]
_MEANS = ", ".join(f"({' + '.join(f'{o}_{y}' for y in (2018, 2019, 2020, 2021))}) / 4 AS {o}" for o in _OFFENCES)

DISTRICT_CRIME_TOTALS_SQL = f"""
WITH d AS (SELECT code, {_NORMALIZED.format('name')} AS n FROM boundaries WHERE level = 'district'),
m AS (SELECT {_NORMALIZED.format('district_name')} AS n, {_MEANS} FROM crime_stats)
SELECT d.code AS district_code, {' + '.join(f'm.{o}' for o in _OFFENCES)} AS total_crime,
       {' + '.join(f'm.{o}' for o in _OFFENCES if o.startswith('hurto_'))} AS theft
FROM d LEFT JOIN m ON d.n = m.n
"""

DISTRICT_CRIME_FAMILIES_SQL = f"""
WITH d AS (SELECT code, {_NORMALIZED.format('name')} AS n FROM boundaries WHERE level = 'district'),
m AS (SELECT {_NORMALIZED.format('district_name')} AS n, {_MEANS} FROM crime_stats
      QUALIFY row_number() OVER (PARTITION BY {_NORMALIZED.format('district_name')} ORDER BY district_code) = 1)
SELECT d.code AS district_code, m.hurto_autos + m.hurto_bicicletas + m.hurto_motos AS vehicle_theft,
       m.hurto_residencias + m.hurto_comercio AS property_theft, m.hurto_personas + m.hurto_celulares AS personal_theft,
       m.homicidios + m.lesiones + m.delitos_sexuales + m.violencia_intrafamiliar AS physical_offences
FROM d LEFT JOIN m ON d.n = m.n
"""

DISTRICT_CRIME_MEANS_SQL = f"""
WITH d AS (SELECT code, {_NORMALIZED.format('name')} AS n FROM boundaries WHERE level = 'district'),
m AS (SELECT {_NORMALIZED.format('district_name')} AS n, {_MEANS} FROM crime_stats),
j AS (SELECT d.code, m.* EXCLUDE (n) FROM d LEFT JOIN m ON d.n = m.n)
SELECT code AS district_code, offence, mean_count
FROM j UNPIVOT INCLUDE NULLS (mean_count FOR offence IN ({', '.join(_OFFENCES)}))
"""

TAG_CATALOG_SQL = """
SELECT t.key AS key, t.value AS value, count(DISTINCT place_id) AS places
FROM (SELECT place_id, unnest(tags) AS t FROM places) GROUP BY 1, 2
"""

BIKE_LANE_VERTICES_SQL = """
WITH p AS (SELECT lane_id, unnest(geometry) AS verts, generate_subscripts(geometry, 1) - 1 AS part FROM bike_lanes)
SELECT lane_id, part::INT AS part, (generate_subscripts(verts, 1) - 1)::INT AS seq,
       unnest(verts).x AS lon, unnest(verts).y AS lat
FROM p
"""
