"""Shared inputs of the jobs: tables under a root folder and the current listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.operators.listings import current_listings
from parcela.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def current(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Current snapshot of every listing under ``root``, with only ``columns`` (all when none are named)."""
    return current_listings(read_table(spark, root, "listings"), list(columns) if columns else None)


def latest_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks of the latest snapshot date present in the table."""
    last = blocks.agg(F.max("snapshot_date").alias("_d"))
    return blocks.join(F.broadcast(last), blocks.snapshot_date == F.col("_d")).drop("_d")


_ROW_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "ingested_at", "published_at", "price", "sample", "city", "operation_type", "property_type", "price",
    "surface_total", "surface_covered", "rooms", "bedrooms", "bathrooms", "lon", "lat", "title", "description"))

#: DuckDB: the current snapshot of every listing (same total order as :func:`current`)
CURRENT_LISTINGS_SQL = (f"SELECT * FROM listings QUALIFY row_number() OVER "
                        f"(PARTITION BY property_id ORDER BY {_ROW_ORDER}) = 1")
