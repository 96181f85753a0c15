"""Loading jobs: validated, de-duplicated staging of raw listings, batch or streaming."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.operators.layers import lonlat_shapes
from parcela.operators.listings import split_valid, staged_listings
from parcela.session import cut_lineage, ensure_checkpoint_dir, scratch_path
from parcela.sources.tables import path_exists, read_table, stage_table, table_path
from parcela.streaming.pricing import read_listing_prices, run_price_stream, save_linear_model
from parcela.streaming.upsert import read_keyed_table, run_upsert_stream


def listings_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw listings, quarantine bad rows with a reason and write one current row per listing.

    Both tables get a new version under ``out_dir`` (default: a
    ``parcela-stage`` folder in the shared checkpoint folder); readers take the
    newest (:func:`parcela.sources.tables.read_staged`), so a rerun replaces
    the staged table instead of appending to it.
    """
    out_dir = out_dir or ensure_checkpoint_dir(spark).rstrip("/") + "/parcela-stage"
    good, bad = split_valid(read_table(spark, root, "listings"))
    stage_table(bad, f"{out_dir}/listings_quarantine")
    return stage_table(staged_listings(good), f"{out_dir}/listings")


def listings_upsert_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream the raw listing files into the keyed table and return it (latest good row per listing).

    ``work_dir`` holds the keyed table, the quarantine and the stream
    checkpoint; rerunning with the same folder resumes instead of reapplying.
    """
    work_dir = work_dir or scratch_path(spark, "listings-upsert")
    # a glob on the file name, since a streaming file source needs a folder or a pattern
    source = table_path(root, "listings")[:-1] + "[t]"
    run_upsert_stream(spark, source, f"{work_dir}/table", f"{work_dir}/checkpoint")
    return read_keyed_table(spark, f"{work_dir}/table")


#: key, shape (parts of rings of points), whether it is a polygon, and coordinate system of every map layer
_VERTEX = "struct(cast({} as double) as x, cast({} as double) as y)"
MAP_LAYERS = {
    "boundaries": ("boundary_id", "geometry", "true", "4326"),
    "blocks": ("block_id", "geometry", "true", "4326"),
    "places": ("place_id", f"if(geometry is null, array(array(array({_VERTEX.format('x', 'y')}))), geometry)", "geometry is not null", "srid"),
    "bike_lanes": ("lane_id", "array(geometry)", "false", "4326"),
    "trees": ("tree_id", f"array(array(array({_VERTEX.format('lon', 'lat')})))", "false", "4326"),
}


def map_layers_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load every map layer: shapes in lon/lat, repaired and checked, with one row per good feature.

    Each layer is staged with its own columns and the repaired ``shape``.  Features without a usable shape, of an
    unknown coordinate system or outside the map go to ``map_quarantine`` with a reason.  Readers take the newest
    version of a staged table, so a rerun replaces it.
    """
    out_dir = out_dir or ensure_checkpoint_dir(spark).rstrip("/") + "/parcela-stage"
    good, bad = [], []
    for name, (key, shape, polygon, srid) in MAP_LAYERS.items():
        found = cut_lineage(lonlat_shapes(read_table(spark, root, name), F.expr(shape), F.expr(polygon), F.expr(srid)))
        staged = stage_table(found.filter("reason is null").drop("reason"), f"{out_dir}/map_{name}")
        feature = [F.lit(name).alias("layer"), F.col(key).alias("feature_id")]
        good.append(staged.select(*feature, "vertices", "min_lon", "min_lat", "max_lon", "max_lat"))
        bad.append(found.filter("reason is not null").select(*feature, "reason"))
    stage_table(reduce(DataFrame.unionAll, bad), f"{out_dir}/map_quarantine")
    return reduce(DataFrame.unionAll, good)


def listing_price_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Fit a price model once, then price test listings as they arrive, and return the current prices.

    The saved model is the least-squares fit of price on covered surface, bedrooms and bathrooms; a gap takes its mean
    over the fitted rows.  Rerunning with the same ``work_dir`` goes on with the saved model where the stream stopped.
    """
    work_dir = work_dir or scratch_path(spark, "listing-prices")
    if not path_exists(spark, f"{work_dir}/model/_SUCCESS"):
        save_linear_model(read_table(spark, root, "listings"), f"{work_dir}/model")
    source = table_path(root, "listings")[:-1] + "[t]"
    run_price_stream(spark, source, work_dir)
    return read_listing_prices(spark, work_dir)
