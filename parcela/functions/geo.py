"""Geometry as Spark column expressions over plain arrays.

Points are ``lon``/``lat`` double columns or ``struct<x, y>``; lines are
``array<array<struct<x, y>>>`` (parts, vertices) and polygons
``array<array<array<struct<x, y>>>>`` (parts, rings, vertices; the first ring
of a part is its outer ring, later rings are holes).  Everything here is made
of built-in expressions and array lambdas, so it runs in the JVM on whatever
partitioning the calling join or aggregate chose.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: sphere used for great-circle distances (mean Earth radius, metres)
EARTH_RADIUS_M = 6_371_008.8
#: sphere of spherical Web Mercator (EPSG:3857), metres
MERCATOR_RADIUS_M = 6_378_137.0
#: metres per degree of latitude on the distance sphere
M_PER_DEG = EARTH_RADIUS_M * math.pi / 180.0


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def mercator_to_lon(x) -> Column:
    return F.degrees(_c(x) / F.lit(MERCATOR_RADIUS_M))


def mercator_to_lat(y) -> Column:
    return F.degrees(F.lit(2.0) * F.atan(F.exp(_c(y) / F.lit(MERCATOR_RADIUS_M))) - F.lit(math.pi / 2))


def haversine_m(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in metres on a sphere of radius :data:`EARTH_RADIUS_M`."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dl = F.radians(_c(lon2) - _c(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def let(value: Column, fn) -> Column:
    """Bind ``value`` to a lambda variable and return ``fn(variable)``.

    Referring to a Column twice copies its whole expression tree; nested
    geometry expressions would grow exponentially.  Binding once keeps the plan
    linear in the formula and evaluates the value once per row.
    """
    return F.element_at(F.transform(F.array(value), fn), 1)


def close_ring(ring: Column) -> Column:
    """Append the first vertex when the ring does not end on it."""
    def body(r):
        first, last = F.element_at(r, 1), F.element_at(r, -1)
        return F.when(F.size(r) == 0, r).when(
            (first.x == last.x) & (first.y == last.y), r).otherwise(F.concat(r, F.array(first)))
    return let(ring, body)


def close_rings(poly: Column) -> Column:
    return F.transform(poly, lambda part: F.transform(part, close_ring))


def _edges(ring: Column, fn) -> Column:
    """Apply ``fn(a, b)`` to every edge of a closed ring (``ring`` must be a plain reference)."""
    n = F.size(ring) - 1
    return F.zip_with(F.slice(ring, F.lit(1), n), F.slice(ring, F.lit(2), n), fn)


def _zero3() -> Column:
    return F.struct(F.lit(0.0).alias("c"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))


def ring_moments(ring: Column) -> Column:
    """``struct(a, mx, my)``: signed shoelace area and first moments of a closed ring.

    Coordinates are taken relative to the first vertex to keep precision for
    small rings far from the origin; the moments are shifted back.
    """
    def body(r):
        def with_origin(p0):
            def term(a, b):
                ax, ay, bx, by = a.x - p0.x, a.y - p0.y, b.x - p0.x, b.y - p0.y
                cr = ax * by - bx * ay
                return F.struct(cr.alias("c"), ((ax + bx) * cr).alias("cx"), ((ay + by) * cr).alias("cy"))

            s = F.aggregate(_edges(r, term), _zero3(), lambda acc, t: F.struct(
                (acc.c + t.c).alias("c"), (acc.cx + t.cx).alias("cx"), (acc.cy + t.cy).alias("cy")))

            def shift(m):
                a = m.c / 2
                return F.struct(a.alias("a"), (m.cx / 6 + a * p0.x).alias("mx"), (m.cy / 6 + a * p0.y).alias("my"))
            return let(s, shift)
        return let(F.element_at(r, 1), with_origin)
    return let(ring, body)


def _zero_m() -> Column:
    return F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))


def polygon_moments(poly: Column) -> Column:
    """``struct(a, mx, my)`` of a polygon: outer rings add, holes subtract, orientation ignored."""

    def ring_term(ring, i):
        def signed(m):
            sign = F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.when(m.a < 0, F.lit(-1.0)).otherwise(
                F.lit(1.0))
            return F.struct((sign * m.a).alias("a"), (sign * m.mx).alias("mx"), (sign * m.my).alias("my"))
        return let(ring_moments(close_ring(ring)), signed)

    terms = F.flatten(F.transform(poly, lambda part: F.transform(part, ring_term)))
    return F.aggregate(terms, _zero_m(), lambda acc, t: F.struct(
        (acc.a + t.a).alias("a"), (acc.mx + t.mx).alias("mx"), (acc.my + t.my).alias("my")))


def polygon_centroid(poly: Column) -> Column:
    """``struct(x, y, area)``: planar area-weighted centroid; x and y null for zero area."""
    def body(m):
        ok = m.a != 0
        return F.struct(F.when(ok, m.mx / m.a).alias("x"), F.when(ok, m.my / m.a).alias("y"), m.a.alias("area"))
    return let(polygon_moments(poly), body)


def bbox(points: Column) -> Column:
    """``struct(minx, miny, maxx, maxy)`` over an array of ``struct<x, y>`` vertices."""
    def body(pts):
        xs, ys = F.transform(pts, lambda p: p.x), F.transform(pts, lambda p: p.y)
        return F.struct(F.array_min(xs).alias("minx"), F.array_min(ys).alias("miny"),
                        F.array_max(xs).alias("maxx"), F.array_max(ys).alias("maxy"))
    return let(points, body)


def point_in_ring(px: Column, py: Column, ring: Column) -> Column:
    """Even-odd ray test of a point against a closed ring (``ring`` a plain reference)."""
    def crosses(a, b):
        straddle = (a.y > py) != (b.y > py)
        xint = (b.x - a.x) * (py - a.y) / (b.y - a.y) + a.x
        return F.when(straddle & (px < xint), F.lit(1)).otherwise(F.lit(0))

    hits = F.aggregate(_edges(ring, crosses), F.lit(0), lambda acc, h: acc + h)
    return (hits % 2) == 1


def point_in_polygon(px, py, poly: Column, closed: bool = False) -> Column:
    """True when some part holds the point inside its outer ring and outside all of its holes.

    Rings are closed first when open (pass ``closed=True`` for a polygon that
    went through :func:`close_rings` already).  Coordinates are planar (x = lon, y = lat).
    """
    px, py = _c(px), _c(py)

    def part_contains(part):
        def body(rings):
            outer = let(F.element_at(rings, 1), lambda r: point_in_ring(px, py, r))
            holes = F.slice(rings, F.lit(2), F.greatest(F.size(rings) - 1, F.lit(0)))
            return outer & ~F.exists(holes, lambda h: point_in_ring(px, py, h))
        return body(part) if closed else let(F.transform(part, close_ring), body)

    return F.coalesce(F.exists(poly, part_contains), F.lit(False))


def distance_to_segment_m(px: Column, py: Column, a: Column, b: Column) -> Column:
    """Great-circle metres from a point to the nearest point of segment a-b.

    The nearest point is found in a local equirectangular plane centred on the
    point (exact to far below a millimetre for city-sized segments) and the
    distance to it is then measured on the sphere.
    """
    def from_plane(e):
        len2 = e.dx * e.dx + e.dy * e.dy
        t = F.when(len2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), -(e.ax * e.dx + e.ay * e.dy) / len2))) \
            .otherwise(F.lit(0.0))
        return let(F.struct(t.alias("t"), e.alias("e")), at)

    def at(n):
        nearest = F.struct((px + (n.e.ax + n.t * n.e.dx) / n.e.k).alias("x"), (py + n.e.ay + n.t * n.e.dy).alias("y"))
        return let(nearest, lambda q: haversine_m(px, py, q.x, q.y))

    return let(F.cos(F.radians(py)), lambda k: let(F.struct(
        ((a.x - px) * k).alias("ax"), (a.y - py).alias("ay"), ((b.x - a.x) * k).alias("dx"), (b.y - a.y).alias("dy"),
        k.alias("k")), from_plane))


def distance_to_boundary_m(px, py, poly: Column, closed: bool = False) -> Column:
    """Great-circle metres from a point to the nearest point of any ring of a polygon."""
    px, py = _c(px), _c(py)
    rings = F.flatten(poly if closed else close_rings(poly))
    per_ring = F.transform(rings, lambda r: F.array_min(
        _edges(r, lambda a, b: distance_to_segment_m(px, py, a, b))))
    return F.array_min(per_ring)


def distance_to_polygon_m(px, py, poly: Column, closed: bool = False) -> Column:
    """0 when the point lies inside the polygon, else metres to its boundary."""
    return F.when(point_in_polygon(px, py, poly, closed), F.lit(0.0)).otherwise(
        distance_to_boundary_m(px, py, poly, closed))


def city_grid_to_lonlat(easting, northing) -> Column:
    """Inverse transverse Mercator of the city grid (origin -74.14659167, 4.680486111).

    Ellipsoid a = 6,380,687 m, 1/f = 298.257222101, false easting 92,334.879 m,
    false northing 109,320.965 m, scale 1; series after Snyder (1987).  Returns
    ``struct(x = lon, y = lat)`` in degrees.
    """
    a, inv_f = 6_380_687.0, 298.257222101
    f = 1 / inv_f
    e2 = f * (2 - f)
    ep2 = e2 / (1 - e2)
    lon0, lat0 = math.radians(-74.14659167), math.radians(4.680486111)
    fe, fn, k0 = 92_334.879, 109_320.965, 1.0

    def m_of(phi):
        return a * ((1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256) * phi
                    - (3 * e2 / 8 + 3 * e2 ** 2 / 32 + 45 * e2 ** 3 / 1024) * math.sin(2 * phi)
                    + (15 * e2 ** 2 / 256 + 45 * e2 ** 3 / 1024) * math.sin(4 * phi)
                    - (35 * e2 ** 3 / 3072) * math.sin(6 * phi))

    m0 = m_of(lat0)
    e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
    m = F.lit(m0) + (_c(northing) - F.lit(fn)) / k0
    mu = m / (a * (1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256))
    phi1 = (mu + (3 * e1 / 2 - 27 * e1 ** 3 / 32) * F.sin(2 * mu)
            + (21 * e1 ** 2 / 16 - 55 * e1 ** 4 / 32) * F.sin(4 * mu)
            + (151 * e1 ** 3 / 96) * F.sin(6 * mu) + (1097 * e1 ** 4 / 512) * F.sin(8 * mu))
    s1, c1, t1 = F.sin(phi1), F.cos(phi1), F.tan(phi1)
    c = F.lit(ep2) * c1 * c1
    tt = t1 * t1
    n1 = F.lit(a) / F.sqrt(1 - F.lit(e2) * s1 * s1)
    r1 = F.lit(a * (1 - e2)) / F.pow(1 - F.lit(e2) * s1 * s1, 1.5)
    d = (_c(easting) - F.lit(fe)) / (n1 * k0)
    lat = phi1 - (n1 * t1 / r1) * (d * d / 2 - (5 + 3 * tt + 10 * c - 4 * c * c - 9 * ep2) * F.pow(d, 4) / 24
                                   + (61 + 90 * tt + 298 * c + 45 * tt * tt - 252 * ep2 - 3 * c * c)
                                   * F.pow(d, 6) / 720)
    lon = F.lit(lon0) + (d - (1 + 2 * tt + c) * F.pow(d, 3) / 6
                         + (5 - 2 * c + 28 * tt - 3 * c * c + 8 * ep2 + 24 * tt * tt) * F.pow(d, 5) / 120) / c1
    return F.struct(F.degrees(lon).alias("x"), F.degrees(lat).alias("y"))
