"""The k nearest points of each point on the sphere, within groups, exactly and without comparing all pairs.

Points at one place have the same neighbours, and of the features at one place only the ``k`` with the smallest keys can
count, so both sides are first cut down to places.  Places then meet the features in the 3 x 3 cells around them; where
these can't prove that no nearer one lies outside, larger cells follow, and at last a descent through counted cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcela.functions import geo
from parcela.operators.knn import top_k_per_location
from parcela.operators.spatial import TOP_CELLS, _box_bound_m, _lat_bound_m, _lon_bound_m, broadcast_if_small
from parcela.session import cut_lineage

_PLACE = ["_grp", "_px", "_py"]
# distances are compared rounded to the millimetre
_SLACK_M = 2e-3


def _group_cells(features: DataFrame, per_cell: int) -> DataFrame:
    """Base cell of each group from how densely its middle features lie, and levels up to ``TOP_CELLS`` cells an axis.

    A few far-off features stretch the number of levels, not the cells.
    """
    x, y = (F.percentile_approx(c, [0.05, 0.95]) for c in ("_fx", "_fy"))
    st = features.groupBy("_grp").agg(F.count("*").alias("n"), (x[1] - x[0]).alias("w"), (y[1] - y[0]).alias("h"), F.greatest(
        F.max("_fx") - F.min("_fx"), F.max("_fy") - F.min("_fy")).alias("span"))
    cell = F.greatest(F.sqrt(F.col("w") * F.col("h") * per_cell / F.col("n")), F.col("span") * 1e-7, F.lit(1e-6))
    top = F.greatest(F.ceil(F.log(4.0, F.greatest(F.col("span"), F.lit(1e-9)) / (TOP_CELLS * cell))), F.lit(0)).cast("int")
    return st.select("_grp", cell.alias("_cell"), top.alias("_top"))


def _cell_of(c: str, size: Column) -> Column:
    return F.floor(F.col(c) / size).cast("long")


def _ranked(pairs: DataFrame, k: int, carry: list[str]) -> DataFrame:
    d = F.round(geo.haversine_m(F.col("_px"), F.col("_py"), F.col("_fx"), F.col("_fy")), 3)
    near = Window.partitionBy(*_PLACE).orderBy("_d", "_dk")
    return (pairs.select(*_PLACE, "_dk", *carry, d.alias("_d")).withColumn("_rank", F.row_number().over(near))
            .filter(F.col("_rank") <= k))


def _prune(cand: DataFrame, k: int) -> DataFrame:
    """Drop the cells that can't hold one of a place's k nearest features.

    Taken in order of their largest distance, cells hold k features as soon as their counts add up to k; the k-th
    nearest is no farther than the last of them reaches.
    """
    px, py, b = F.col("_px"), F.col("_py"), F.col("_box")
    dx, dy = F.greatest(b.x0 - px, px - b.x1, F.lit(0.0)), F.greatest(b.y0 - py, py - b.y1, F.lit(0.0))
    low = _box_bound_m(dx, dy, F.cos(F.radians(py)), F.least(F.cos(F.radians(b.y0)), F.cos(F.radians(b.y1))))
    # along a meridian and then a parallel is never shorter than the straight way
    wide = F.greatest(F.abs(px - b.x0), F.abs(px - b.x1)) * F.greatest(F.cos(F.radians(py)), F.lit(0.0))
    high = (F.greatest(F.abs(py - b.y0), F.abs(py - b.y1)) + wide) * geo.M_PER_DEG
    reached = Window.partitionBy(*_PLACE).orderBy("_high", "_cx", "_cy").rowsBetween(Window.unboundedPreceding, 0)
    c = cand.withColumn("_high", high).withColumn("_sum", F.sum("_n").over(reached))
    c = c.withColumn("_limit", F.min(F.when(F.col("_sum") >= k, F.col("_high"))).over(Window.partitionBy(*_PLACE)))
    return c.filter(F.col("_limit").isNull() | (low <= F.col("_limit") * (1 + 1e-9) + _SLACK_M)).drop("_high", "_sum", "_limit", "_n", "_box")


def _descend(todo: DataFrame, features: DataFrame, cells: DataFrame, k: int, carry: list[str]) -> DataFrame:
    """The k nearest of places that no neighbourhood settled, from the group's largest cells down."""
    base = features.withColumns({"_ix": _cell_of("_fx", F.col("_cell")), "_iy": _cell_of("_fy", F.col("_cell"))})
    levels = base.withColumn("_lvl", F.explode(F.sequence(F.lit(0), F.col("_top"))))
    summary = cut_lineage(levels.groupBy("_grp", "_top", "_lvl", F.expr("shiftright(_ix, 2 * _lvl)").alias("_cx"),
                                         F.expr("shiftright(_iy, 2 * _lvl)").alias("_cy")).agg(
        F.count("*").alias("_n"), F.struct(F.min("_fx").alias("x0"), F.max("_fx").alias("x1"), F.min("_fy").alias("y0"),
                                           F.max("_fy").alias("y1")).alias("_box")))
    cand = cut_lineage(todo.select(*_PLACE).join(broadcast_if_small(summary.filter("_lvl = _top").drop("_top"), 1_000_000), "_grp"))
    for level in range(cells.agg(F.max("_top")).first()[0] or 0, 0, -1):
        kept = _prune(cand.filter(F.col("_lvl") == level), k)
        below = summary.filter(F.col("_lvl") == level - 1).select(
            "_grp", F.shiftright("_cx", 2).alias("_ux"), F.shiftright("_cy", 2).alias("_uy"), "_lvl", "_cx", "_cy", "_n", "_box")
        opened = kept.select(*_PLACE, F.col("_cx").alias("_ux"), F.col("_cy").alias("_uy")).join(below, ["_grp", "_ux", "_uy"])
        cand = cut_lineage(cand.filter(F.col("_lvl") != level).unionByName(opened.drop("_ux", "_uy")))
    kept = _prune(cand, k).select(*_PLACE, F.col("_cx").alias("_ix"), F.col("_cy").alias("_iy"))
    return _ranked(kept.join(base, ["_grp", "_ix", "_iy"]), k, carry)


def nearest_k(points: DataFrame, features: DataFrame, key: str, k: int, group: list[str], carry: list[str],
              lon: str = "lon", lat: str = "lat") -> DataFrame:
    """The ``k`` nearest ``features`` of each place in ``points``: one row per place and rank, from 1.

    Both frames have the columns ``group``, whose values must be equal (null equals null), and coordinates; rows
    without coordinates find and are found by nothing.  Great-circle metres are rounded to the millimetre, and ties go
    to the smaller ``key``.  Returns ``group, lon, lat, rank, key, distance_m`` and ``carry`` of the feature.
    """
    grp = F.struct(*group).alias("_grp")
    there = F.col(lon).isNotNull() & F.col(lat).isNotNull()
    places = cut_lineage(points.filter(there).select(grp, F.col(lon).alias("_px"), F.col(lat).alias("_py")).distinct())
    feats = features.filter(there).select(grp, F.col(lon).alias("_fx"), F.col(lat).alias("_fy"), F.col(key).alias("_dk"), *carry)
    feats = cut_lineage(top_k_per_location(feats, ["_grp", "_fx", "_fy"], "_dk", k))
    cells = cut_lineage(_group_cells(feats, max(1, k // 3)))
    few = broadcast_if_small(cells, 100_000)
    feats, todo = feats.join(few, "_grp"), places.join(few, "_grp")
    found = []
    for level in range(2):
        size = F.col("_cell") * float(4**level)
        around = F.array(*[F.lit(n).cast("long") for n in (-1, 0, 1)])
        near = (feats.withColumn("_cx", F.explode(F.transform(around, lambda n: _cell_of("_fx", size) + n)))
                .withColumn("_cy", F.explode(F.transform(around, lambda n: _cell_of("_fy", size) + n))).drop("_cell", "_top"))
        ix, iy = F.floor(F.col("_px") / size), F.floor(F.col("_py") / size)
        dx = F.least(F.col("_px") - (ix - 1) * size, (ix + 2) * size - F.col("_px"))
        dy = F.least(F.col("_py") - (iy - 1) * size, (iy + 2) * size - F.col("_py"))
        far = F.cos(F.radians(F.least(F.abs(F.col("_py")) + dy, F.lit(90.0))))
        # no feature outside the neighbourhood is nearer than this
        free = F.least(_lat_bound_m(dy), _lon_bound_m(dx, F.cos(F.radians("_py")), far)) * (1 - 1e-9) - _SLACK_M
        pairs = todo.withColumns({"_cx": ix.cast("long"), "_cy": iy.cast("long")}).join(near, ["_grp", "_cx", "_cy"])
        best = cut_lineage(_ranked(pairs, k, carry))
        last = best.filter(F.col("_rank") == k).select(*_PLACE, F.col("_d").alias("_last"))
        sure = cut_lineage(todo.join(last, _PLACE).filter(F.col("_last") <= free).select(*_PLACE))
        found.append(best.join(sure, _PLACE, "left_semi"))
        todo = cut_lineage(todo.join(sure, _PLACE, "left_anti"))
    out = found[0].unionByName(found[1]).unionByName(_descend(todo, feats, cells, k, carry))
    return out.select(*[F.col("_grp")[g].alias(g) for g in group], F.col("_px").alias(lon), F.col("_py").alias(lat),
                      F.col("_rank").alias("rank"), F.col("_dk").alias(key), F.col("_d").alias("distance_m"), *carry)
