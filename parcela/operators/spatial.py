"""Spatial joins without a spatial library: grid-cell equi-joins plus exact tests.

* :func:`within_join` pairs points with the polygons that contain them.  Each
  polygon is exploded into the grid cells its bounding box covers and each
  point falls in exactly one cell, so the equi-join on the cell yields every
  candidate once; the box test and the even-odd ray test then decide.
* :func:`nearest` finds, for each point, the nearest feature (points or
  polygons) exactly.  Level by level it searches the 3 x 3 cells around each
  point and accepts the best candidate only if it is closer than any feature
  outside that neighbourhood can be.  Points left over (remote points, sparse
  layers) descend a pyramid of cell summaries from a top level of a bounded
  number of cells, keeping at each level only the cells that can still hold
  their nearest feature, and compare the features of the surviving base cells.

No step pairs every point with every feature, and a layer side is broadcast
only after its row count was checked against a bound.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcela.functions import geo
from parcela.session import cut_lineage, joined_where_they_are, stored

#: cells per axis of the top level of a layer's cell pyramid
TOP_CELLS = 16

#: most features of a cell in one row
LIST_SIZE = 256

#: cells per axis of the tiles in which features and points travel to each other
TILE_CELLS = 8

#: features that a task of a neighbourhood search takes, about: it holds each of them in some 16 cells
TASK_FEATURES = 20_000

#: largest row count of a side that may be broadcast to every task
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is within ``max_rows``; otherwise leave it to a shuffle join."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def _cells(lo: Column, hi: Column, size: float, ring: int) -> Column:
    return F.sequence(F.floor(lo / size).cast("long") - ring, F.floor(hi / size).cast("long") + ring)


def polygon_bbox(geometry: Column) -> Column:
    return geo.bbox(F.flatten(F.flatten(geometry)))


def within_join(points: DataFrame, polygons: DataFrame, *, point_keys: list[str],
                polygon_keys: list[str], cell: float = 0.01,
                lon: str = "lon", lat: str = "lat", geometry: str = "geometry") -> DataFrame:
    """Pairs (point_keys, polygon_keys) for every polygon that contains a point.

    Points with null coordinates and points inside no polygon give no pair; the
    caller left-joins the pairs back.  Polygons may overlap, so a point may
    pair with several.
    """
    pg = (polygons.select(*polygon_keys, geo.close_rings(F.col(geometry)).alias("_g"))
          .withColumn("_b", polygon_bbox(F.col("_g")))
          .filter(F.col("_b.minx").isNotNull()))
    pg = (pg.withColumn("_cx", F.explode(_cells(F.col("_b.minx"), F.col("_b.maxx"), cell, 0)))
          .withColumn("_cy", F.explode(_cells(F.col("_b.miny"), F.col("_b.maxy"), cell, 0))))
    pts = (points.select(*point_keys, F.col(lon).alias("_px"), F.col(lat).alias("_py"))
           .filter(F.col("_px").isNotNull() & F.col("_py").isNotNull())
           .withColumn("_cx", F.floor(F.col("_px") / cell).cast("long"))
           .withColumn("_cy", F.floor(F.col("_py") / cell).cast("long")))
    pairs = pts.join(broadcast_if_small(pg), ["_cx", "_cy"])
    inside = (F.col("_px").between(F.col("_b.minx"), F.col("_b.maxx"))
              & F.col("_py").between(F.col("_b.miny"), F.col("_b.maxy"))
              & geo.point_in_polygon(F.col("_px"), F.col("_py"), F.col("_g"), closed=True))
    return pairs.filter(inside).select(*point_keys, *polygon_keys)


# ---------------------------------------------------------------------------
# nearest feature

def _lat_bound_m(ddeg: Column) -> Column:
    """Least great-circle metres between points whose latitudes differ by at least ``ddeg`` degrees."""
    return F.lit(geo.M_PER_DEG) * ddeg


def _lon_bound_m(ddeg: Column, cos_a: Column, cos_b_min: Column) -> Column:
    """Least metres between points whose longitudes differ by at least ``ddeg`` (< 180) degrees.

    From haversine: sin^2(d/2) >= cos(lat_a) cos(lat_b) sin^2(dlon/2).
    """
    s = F.sqrt(F.greatest(cos_a * cos_b_min, F.lit(0.0))) * F.sin(F.radians(F.least(ddeg, F.lit(180.0))) / 2)
    return F.lit(2 * geo.EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), s))


def _box_bound_m(dx: Column, dy: Column, cos_p: Column, cos_box_min: Column) -> Column:
    """Least metres from a point to any point whose lat and lon differ by at least ``dy`` and ``dx`` degrees.

    From haversine, hav(d) = hav(dlat) + cos(lat_a) cos(lat_b) hav(dlon), and each term is at least its value
    at the least differences and the least cosine; unlike either one-axis bound it stays tight for points far
    away in a diagonal direction.
    """
    h = (F.pow(F.sin(F.radians(dy) / 2), 2)
         + F.greatest(cos_p * cos_box_min, F.lit(0.0)) * F.pow(F.sin(F.radians(F.least(dx, F.lit(180.0))) / 2), 2))
    return F.lit(2 * geo.EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


_SAFETY = 1.0 - 1e-9


def _feature_frame(features: DataFrame, kind: str, group: str | None, carry: list[str], tie: tuple | list = ()) -> DataFrame:
    """``_grp``, box ``_b`` and ``_f``: what a distance needs (place or closed rings), tie columns and carried columns."""
    g = (F.col(group) if group else F.lit(0)).alias("_grp")
    kept = [*[F.col(t).alias(f"_t{i}") for i, t in enumerate(tie)], F.struct(*carry).alias("f")]
    if kind == "point":
        x, y = F.col("fx"), F.col("fy")
        box = F.struct(x.alias("minx"), y.alias("miny"), x.alias("maxx"), y.alias("maxy"))
        return features.filter(x.isNotNull() & y.isNotNull()).select(
            g, box.alias("_b"), F.struct(x.alias("x"), y.alias("y"), *kept).alias("_f"))
    f = features.select(g, geo.close_rings(F.col("geometry")).alias("_g"), F.struct(*kept).alias("_k"))
    f = f.withColumn("_b", polygon_bbox(F.col("_g"))).filter(F.col("_b.minx").isNotNull())
    vertex = F.element_at(F.flatten(F.flatten("_g")), 1)
    return f.select("_grp", "_b", F.struct(F.col("_g").alias("g"), F.col("_b").alias("b"), vertex.alias("v"), "_k.*").alias("_f"))


def _cell_lists(placed: DataFrame) -> DataFrame:
    """``_near``: the features of each cell in lists of at most ``LIST_SIZE``, so that a crowded cell has several rows."""
    place = [c for c in ("_tile", "_grp", "_cx", "_cy") if c in placed.columns]
    order = Window.partitionBy(*place).orderBy("_f._t0")
    part = F.floor((F.row_number().over(order) - 1) / LIST_SIZE)
    return (placed.select(*place, "_f", part.alias("_part")).groupBy(*place, "_part")
            .agg(F.collect_list("_f").alias("_near")).drop("_part"))


def _tile(width: int, x: Column, y: Column) -> Column:
    """Key of a group's tile of ``width`` x ``width`` cells, by its place among the tiles."""
    return F.xxhash64("_grp", x, y, F.lit(width)).alias("_tile")


def _task_keys(feats: DataFrame) -> list:
    """How to repartition by tile: as adaptive execution sees fit, or for large layers into a number of tasks."""
    spark, tasks = feats.sparkSession, feats.count() // TASK_FEATURES
    if tasks <= spark.sparkContext.defaultParallelism:
        return ["_tile"]
    return [max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), "_tile"]


def _placed(feats: DataFrame, size: Column, width: int, spread: list, used: DataFrame | None) -> DataFrame:
    """Features in every cell from which they are at most one cell away: ``_tile, _grp, _cx, _cy, _f``.

    A feature travels once to each tile and is handed to the tile's cells there.  ``used`` limits the tiles.
    """
    def cells(lo: str, hi: str) -> list[Column]:
        return [F.floor(F.col("_b")[lo] / size).cast("long") - 1, F.floor(F.col("_b")[hi] / size).cast("long") + 1]

    (x0, x1), (y0, y1) = cells("minx", "maxx"), cells("miny", "maxy")
    rows = feats.select("_grp", "_f", x0.alias("_x0"), x1.alias("_x1"), y0.alias("_y0"), y1.alias("_y1"))
    for c in ("x", "y"):
        rows = rows.withColumn(f"_t{c}", F.explode(F.sequence(*[F.floor(F.col(f"_{c}{k}") / width) for k in (0, 1)])))
    rows = rows.select("*", _tile(width, F.col("_tx"), F.col("_ty")))
    if used is not None:
        rows = rows.join(used, "_tile", "left_semi")
    rows = rows.repartition(*spread)
    for c in ("x", "y"):
        first = F.col(f"_t{c}") * width
        rows = rows.withColumn(f"_c{c}", F.explode(F.sequence(
            F.greatest(F.col(f"_{c}0"), first), F.least(F.col(f"_{c}1"), first + (width - 1)))))
    return rows.select("_tile", "_grp", "_cx", "_cy", "_f")


def _closest(kind: str, ties: int, close: bool) -> Column:
    """``struct(d, ties, f)`` of the feature in ``_near`` that is nearest to the point; null without one.

    For points ``close`` to their features, a polygon is measured only if its box is no farther than the nearest of
    the first vertices.
    """
    px, py, near = F.col("_px"), F.col("_py"), F.col("_near")

    def measured(f):
        if kind == "point":
            d = geo.haversine_m(px, py, f.x, f.y)
        else:
            boxed = px.between(f.b.minx, f.b.maxx) & py.between(f.b.miny, f.b.maxy)
            d = F.when(boxed & geo.point_in_polygon(px, py, f.g, closed=True), F.lit(0.0)).otherwise(
                geo.distance_to_boundary_m(px, py, f.g, closed=True))
        return F.struct(d.alias("d"), *[f[f"_t{i}"].alias(f"_t{i}") for i in range(ties)], f["f"].alias("f"))

    def reached(f, limit):
        b = f.b
        dx = F.greatest(b.minx - px, px - b.maxx, F.lit(0.0))
        dy = F.greatest(b.miny - py, py - b.maxy, F.lit(0.0))
        cos_box = F.least(F.cos(F.radians(b.miny)), F.cos(F.radians(b.maxy)))
        return _box_bound_m(dx, dy, F.cos(F.radians(py)), cos_box) <= limit

    if kind == "polygon" and close:
        first = F.array_min(F.transform(near, lambda f: geo.haversine_m(px, py, f.v.x, f.v.y)))
        near = F.flatten(F.transform(F.array(first * (1 + 1e-6) + 1e-3), lambda limit: F.filter(
            F.col("_near"), lambda f: reached(f, limit))))
    return F.array_min(F.transform(near, measured))


def group_cells(feats: DataFrame, min_cell: float, per_cell: float = 1.0) -> DataFrame:
    """``_grp`` -> ``_cell``, ``_top``: a base cell size per feature group from its density, and pyramid height.

    The cell holds about ``per_cell`` features on average (the square root of
    the group's extent per feature), never less than the features' mean extent
    or ``min_cell``; dense layers get small cells and sparse ones large cells,
    so most points find their nearest feature in the first neighbourhood.
    ``_top`` is the least level whose cells (``_cell * 4**_top``) span the
    group's extent in at most ``TOP_CELLS`` per axis.
    """
    b = F.col("_b")
    st = feats.groupBy("_grp").agg(
        F.count("*").alias("_n"), (F.max(b.maxx) - F.min(b.minx)).alias("_w"), (F.max(b.maxy) - F.min(b.miny)).alias("_h"),
        F.avg(F.greatest(b.maxx - b.minx, b.maxy - b.miny)).alias("_ext"))
    spacing = F.sqrt(F.col("_w") * F.col("_h") * per_cell / F.col("_n"))
    cell = F.greatest(spacing, F.col("_ext"), F.lit(min_cell))
    span = F.greatest(F.col("_w"), F.col("_h")) / (F.lit(float(TOP_CELLS)) * F.col("_cell"))
    top = F.coalesce(F.greatest(F.ceil(F.log(4.0, span)), F.lit(0)), F.lit(0)).cast("int")
    return st.select("_grp", cell.alias("_cell"), "_w", "_h").select("_grp", "_cell", top.alias("_top"))


def nearest(points: DataFrame, features: DataFrame, *, kind: str, point_keys: list[str],
            tie: list[str], carry: list[str] | None = None, group: str | None = None,
            cell: float = 0.0005, factor: int = 4, levels: int = 2,
            lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Exact nearest feature of each point, optionally per feature group.

    ``features`` has ``fx``/``fy`` columns (``kind='point'``) or a ``geometry``
    polygon column (``kind='polygon'``; distance 0 inside, else metres to the
    boundary).  Ties on distance go to the smallest ``tie`` columns.  When
    ``group`` is given, ``points`` carries that column as well and a point is
    matched only with features of its own group.  ``cell`` is the smallest
    base cell (degrees); the base cell of each group follows its density.

    Returns ``point_keys``, ``group`` (if any), ``distance_m`` and the ``carry``
    feature columns, one row per point (and group) that has a feature.
    Points with null coordinates or without any feature of their group give
    no row.
    """
    carry = list(dict.fromkeys((carry or []) + tie))
    # the prepared layer (closed rings, boxes) is written once and read by every level
    feats = stored(_feature_frame(features, kind, group, carry, tie))
    cells = broadcast_if_small(cut_lineage(group_cells(feats, cell)), 100_000)
    feats = feats.join(cells, "_grp")
    grp = F.col(group) if group else F.lit(0)
    todo = (points.select(F.struct(*point_keys).alias("_pid"), grp.alias("_grp"),
                          F.col(lon).alias("_px"), F.col(lat).alias("_py"))
            .filter(F.col("_px").isNotNull() & F.col("_py").isNotNull())).join(cells, "_grp")

    resolved: list[DataFrame] = []
    spread = _task_keys(feats)
    point = ["_grp", "_pid", "_px", "_py", "_cell", "_top"]
    for level in range(levels):
        size = F.col("_cell") * float(factor ** level)
        ix, iy = F.floor(F.col("_px") / size), F.floor(F.col("_py") / size)
        # the few points that are still open are looked for cell by cell
        width = 1 if level else TILE_CELLS
        q = todo.select("*", ix.cast("long").alias("_cx"), iy.cast("long").alias("_cy"))
        q = q.select("*", _tile(width, F.floor(F.col("_cx") / width), F.floor(F.col("_cy") / width)))
        # a short list of tiles goes to the features, instead of all shapes to a shuffle
        used = broadcast_if_small(q.select("_tile").distinct(), 1_000_000) if level else None
        placed = _placed(feats, size, width, spread, used)
        # each point is in one cell, so the rows of a point stay where the join has put them
        place = ["_tile", "_grp", "_cx", "_cy"]
        best = (q.repartition(*spread).join(_cell_lists(placed), place, "left")
                .select("_tile", "_cx", "_cy", *point, _closest(kind, len(tie), close=True).alias("_best"))
                .groupBy(*place, *point[1:]).agg(F.min("_best").alias("_best")))
        # a feature with no replica in the 3 x 3 neighbourhood lies wholly outside it
        dx = F.least(F.col("_px") - (ix - 1) * size, (ix + 2) * size - F.col("_px"))
        dy = F.least(F.col("_py") - (iy - 1) * size, (iy + 2) * size - F.col("_py"))
        cos_p = F.cos(F.radians(F.col("_py")))
        cos_far = F.cos(F.radians(F.least(F.abs(F.col("_py")) + dy, F.lit(90.0))))
        radius = F.least(_lat_bound_m(dy), _lon_bound_m(dx, cos_p, cos_far)) * _SAFETY
        sure = F.coalesce(F.col("_best.d") <= radius, F.lit(False))
        # only open points need their place again
        with joined_where_they_are(feats.sparkSession):
            best = stored(best.select("_grp", "_pid", *[F.when(~sure, F.col(c)).alias(c) for c in point[2:]],
                                      F.when(sure, F.col("_best")).alias("_best")))
        resolved.append(best.filter(F.col("_best").isNotNull()).select("_pid", "_grp", "_best"))
        todo = best.filter(F.col("_best").isNull()).select(*point)

    resolved.append(_summary_fallback(todo, feats, cells, kind, len(tie)))
    out = resolved[0]
    for r in resolved[1:]:
        out = out.unionByName(r)
    cols = [F.col(f"_pid.{k}").alias(k) for k in point_keys]
    if group:
        cols.append(F.col("_grp").alias(group))
    cols.append(F.col("_best.d").alias("distance_m"))
    cols += [F.col(f"_best.f.{c}").alias(c) for c in carry]
    return out.select(*cols)


def _pyramid(feats: DataFrame) -> DataFrame:
    """Cell summaries of every level: ``_grp, _lvl, _cx, _cy, _sb``.

    Level ``l`` has cells of ``_cell * 4**l`` degrees; a feature belongs to
    every cell its box covers, and ``_sb`` is the joint box of a cell's
    features.  Cell indices of level ``l`` are the base indices shifted right
    by ``2 l`` bits, so every cell lies inside one cell of the level above.
    The top level ``_top`` of a group has at most about ``TOP_CELLS`` cells per
    axis, so the number of top summaries does not grow with the data.
    """
    b = F.col("_b")
    base = feats.select("_grp", "_top", "_b",
                        F.floor(b.minx / F.col("_cell")).cast("long").alias("_x0"),
                        F.floor(b.maxx / F.col("_cell")).cast("long").alias("_x1"),
                        F.floor(b.miny / F.col("_cell")).cast("long").alias("_y0"),
                        F.floor(b.maxy / F.col("_cell")).cast("long").alias("_y1"))
    lv = base.withColumn("_lvl", F.explode(F.sequence(F.lit(0), F.col("_top"))))
    shift = [F.expr(f"shiftright({c}, 2 * _lvl)") for c in ("_x0", "_x1", "_y0", "_y1")]
    cov = (lv.withColumn("_cx", F.explode(F.sequence(shift[0], shift[1])))
           .withColumn("_cy", F.explode(F.sequence(shift[2], shift[3]))))
    return cov.groupBy("_grp", "_lvl", "_cx", "_cy").agg(
        F.struct(F.min(b.minx).alias("minx"), F.min(b.miny).alias("miny"),
                 F.max(b.maxx).alias("maxx"), F.max(b.maxy).alias("maxy")).alias("_sb"))


def _prune(cand: DataFrame) -> DataFrame:
    """Keep the candidate cells of each point whose least distance is within the smallest largest distance.

    Every feature of a cell lies in the cell's joint box ``_sb``, so the
    least distance to the box bounds the features from below and the largest
    distance bounds the nearest of them from above; a cell whose lower bound
    exceeds some cell's upper bound cannot hold the nearest feature.
    """
    x0, x1, y0, y1 = F.col("_sb.minx"), F.col("_sb.maxx"), F.col("_sb.miny"), F.col("_sb.maxy")
    px, py = F.col("_px"), F.col("_py")
    dx = F.greatest(x0 - px, px - x1, F.lit(0.0))
    dy = F.greatest(y0 - py, py - y1, F.lit(0.0))
    cos_box = F.least(F.cos(F.radians(y0)), F.cos(F.radians(y1)))
    lb = _box_bound_m(dx, dy, F.cos(F.radians(py)), cos_box) * _SAFETY
    ub = F.greatest(geo.haversine_m(px, py, x0, y0), geo.haversine_m(px, py, x0, y1),
                    geo.haversine_m(px, py, x1, y0), geo.haversine_m(px, py, x1, y1)) * (1 + 1e-6) + 1e-3
    w = Window.partitionBy("_pid", "_grp")
    return (cand.withColumn("_lb", lb).withColumn("_u", F.min(ub).over(w))
            .filter(F.col("_lb") <= F.col("_u")).drop("_lb", "_u"))


def _summary_fallback(todo: DataFrame, feats: DataFrame, cells: DataFrame, kind: str, ties: int) -> DataFrame:
    """Exact nearest for the points the neighbourhood levels left open, by a coarse-to-fine descent.

    Each point starts with the top-level summaries of its group (a bounded
    number), keeps the cells that can still hold its nearest feature, opens
    their children on the level below and prunes again, down to the base
    cells, whose features are compared exactly.  Work per point follows the
    cells that survive pruning, not the size of the layer.
    """
    summ = cut_lineage(_pyramid(feats))
    top = summ.join(cells.select("_grp", "_top"), "_grp").filter(F.col("_lvl") == F.col("_top")).drop("_top")
    max_top = cells.agg(F.max("_top")).first()[0] or 0
    cand = todo.select("_pid", "_grp", "_px", "_py").join(broadcast_if_small(top, 1_000_000), "_grp")
    for level in range(max_top, 0, -1):
        act = _prune(cand.filter(F.col("_lvl") == level))
        kids = act.select("_pid", "_grp", "_px", "_py", (F.col("_lvl") - 1).alias("_lvl"),
                          F.col("_cx").alias("_pcx"), F.col("_cy").alias("_pcy"))
        child = summ.filter(F.col("_lvl") == level - 1).withColumn("_pcx", F.shiftright("_cx", 2)) \
            .withColumn("_pcy", F.shiftright("_cy", 2))
        kids = kids.join(child, ["_grp", "_lvl", "_pcx", "_pcy"]).drop("_pcx", "_pcy")
        cand = cut_lineage(cand.filter(F.col("_lvl") != level).unionByName(kids))
    keep = _prune(cand).select("_pid", "_grp", "_px", "_py", "_cx", "_cy")
    size = F.col("_cell")
    member = (feats.withColumn("_cx", F.explode(_cells(F.col("_b.minx"), F.col("_b.maxx"), size, 0)))
              .withColumn("_cy", F.explode(_cells(F.col("_b.miny"), F.col("_b.maxy"), size, 0))))
    pairs = keep.join(_cell_lists(member), ["_grp", "_cx", "_cy"])
    return (pairs.select("_pid", "_grp", _closest(kind, ties, close=False).alias("_best"))
            .groupBy("_pid", "_grp").agg(F.min("_best").alias("_best")))


def line_vertices(lines: DataFrame, key: str = "lane_id", geometry: str = "geometry") -> DataFrame:
    """One row per vertex of every part of every line: key, part, seq (0-based), lon, lat."""
    parts = lines.select(key, F.posexplode(geometry).alias("part", "_v"))
    return parts.select(key, F.col("part").cast("int"), F.posexplode("_v").alias("seq", "_p")).select(
        key, "part", F.col("seq").cast("int"), F.col("_p.x").alias("lon"), F.col("_p.y").alias("lat"))
