"""Count the features within given distances of each place, by kind."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcela.functions import geo

# most places and most features in one row: their distances are a matrix in a task's memory
_PLACES, _FEATURES = 500, 4_000

# no cell row reaches closer to a pole than this, where a degree of longitude has no length
_LAST_LATITUDE = 89.9


def _width(row: Column, height: float) -> Column:
    """Degrees of longitude that a cell of this row spans: at its widest place as long as the cell is high."""
    far = F.least(F.greatest(F.abs(row), F.abs(row + 1)) * height, F.lit(_LAST_LATITUDE))
    return height / F.cos(F.radians(far))


def _lists(rows: DataFrame, order: list[str], size: int, name: str) -> DataFrame:
    """``_row``, ``_cell`` and lists of at most ``size`` of the cell's rows, so that a crowded cell has several."""
    part = F.floor((F.row_number().over(Window.partitionBy("_row", "_cell").orderBy(*order)) - 1) / size)
    return (rows.withColumn("_part", part).groupBy("_row", "_cell", "_part")
            .agg(F.collect_list(F.struct(*order)).alias(name)).drop("_part"))


def _on_sphere(points: pa.StructArray, x: str, y: str) -> np.ndarray:
    """Metres from the centre of the Earth along three axes."""
    lon, lat = (np.radians(points.field(c).to_numpy(zero_copy_only=False)) for c in (x, y))
    return geo.EARTH_RADIUS_M * np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _reached(places: pa.StructArray, features: pa.StructArray, limits_m: list[int], names: list[str], kind: str) -> pa.RecordBatch:
    """Counts of ``features`` by kind around each of ``places`` that has any, by the straight line through the Earth."""
    a, b = _on_sphere(places, "lon", "lat"), _on_sphere(features, "_fx", "_fy")
    a, b = a - a[0], b - a[0]
    apart = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    coded = features.field(kind).dictionary_encode(null_encoding="encode")
    weights = np.zeros((len(b), len(coded.dictionary)))
    weights[np.arange(len(b)), coded.indices.to_numpy()] = features.field("_n").to_numpy()
    chords = [2 * geo.EARTH_RADIUS_M * np.sin(min(m / (2 * geo.EARTH_RADIUS_M), np.pi / 2)) for m in limits_m]
    counts = [(apart <= c * c).astype(np.float64) @ weights for c in chords]
    place, group = np.nonzero(np.maximum.reduce(counts))
    return pa.RecordBatch.from_arrays([
        places.field("lon").take(pa.array(place)), places.field("lat").take(pa.array(place)), coded.dictionary.take(pa.array(group)),
        *[pa.array(c[place, group].astype(np.int64)) for c in counts]], names=names)


def count_within(places: DataFrame, features: DataFrame, limits_m: list[int], kind: str = "kind") -> DataFrame:
    """``(lon, lat, kind, within_<limit>m...)``: features at most so many metres from each place, great-circle.

    ``places`` and ``features`` have ``lon`` and ``lat``; every feature row counts.  A place has no row for a kind
    without features in reach.  Rows without coordinates are left out.  Distances across the 180th meridian are not
    searched.

    The map is cut into cells as high as the largest limit and, in each row, at least as wide.  A place is in one cell,
    and a feature enters every cell that its reach touches.  Lists of a cell's places meet lists of its features, and
    only their counts leave the task.  Equal places are searched once, and features at one point travel as one.
    """
    there = F.col("lon").isNotNull() & F.col("lat").isNotNull() & ~F.isnan("lon") & ~F.isnan("lat")
    reach = max(limits_m) / geo.M_PER_DEG * (1 + 1e-6)
    width = _width(F.col("_row"), reach)
    spots = (places.filter(there).select("lon", "lat").distinct().withColumn("_row", F.floor(F.col("lat") / reach))
             .withColumn("_cell", F.floor(F.col("lon") / width)))
    points = (features.filter(there).groupBy(F.col("lon").alias("_fx"), F.col("lat").alias("_fy"), kind)
              .agg(F.count("*").alias("_n")))
    near = points.withColumn("_row", F.explode(F.transform(F.array(*[F.lit(n) for n in (-1, 0, 1)]),
                                                           lambda n: F.floor(F.col("_fy") / reach) + n)))
    # half the width of the circle around a feature, which is widest towards the pole
    sine = F.sin(F.radians(F.lit(reach))) / F.greatest(F.cos(F.radians("_fy")), F.lit(1e-9))
    half = F.when(F.abs("_fy") + reach >= _LAST_LATITUDE, F.lit(360.0)).otherwise(F.degrees(F.asin(F.least(sine, F.lit(1.0)))) * (1 + 1e-6))
    near = near.withColumn("_cell", F.explode(F.sequence(F.floor((F.col("_fx") - half) / width), F.floor((F.col("_fx") + half) / width))))
    pairs = (_lists(spots, ["lon", "lat"], _PLACES, "places")
             .join(_lists(near, ["_fx", "_fy", kind, "_n"], _FEATURES, "features"), ["_row", "_cell"]).select("places", "features"))
    names = ["lon", "lat", kind, *[f"within_{m}m" for m in limits_m]]

    def count(batches):
        for batch in batches:
            for a, b in zip(batch.column(0), batch.column(1)):
                yield _reached(a.values, b.values, limits_m, names, kind)

    schema = f"lon double, lat double, `{kind}` {features.schema[kind].dataType.simpleString()}, " + ", ".join(f"{c} bigint" for c in names[3:])
    return pairs.mapInArrow(count, schema).groupBy("lon", "lat", kind).agg(*[F.sum(c).alias(c) for c in names[3:]])
