"""Listing snapshots: the current row of each listing, validation and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.sources.tables import LISTING_COLUMNS

#: the map window every valid listing lies in (lon/lat degrees, edges included)
LON_RANGE = (-74.22, -74.02)
LAT_RANGE = (4.57, 4.82)
MIN_TRAIN_PRICE = 1_000_000.0
#: what decides between snapshots of equal recency, before the texts
TIE_BREAKERS = ["sample", "city", "operation_type", "property_type", "surface_total", "surface_covered", "rooms",
                "bedrooms", "bathrooms", "lon", "lat"]
NON_NEGATIVE = ["surface_total", "surface_covered", "bedrooms", "rooms", "bathrooms"]


def recency_key() -> Column:
    """Ordering of snapshots of one listing: later ingestion, then later publication, then larger price.

    A null price sorts below every price, so a priced snapshot wins a tie.
    """
    return F.struct("ingested_at", "published_at", "price")


def current_listings(listings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``property_id``: its latest snapshot by :func:`recency_key`.

    Written as a grouped ``max`` over a struct whose first fields are the
    recency key and whose last field is the carried row, so exact copies
    collapse and the aggregation combines map-side: a listing with a huge
    number of snapshots never has to be held or sorted in one task.
    ``columns`` limits the carried row to what the caller needs, so the
    Parquet scan reads only those and the short columns that break ties on
    the recency key, which are the same for every caller.
    """
    first = ["ingested_at", "published_at", "price"]
    rest = listings.columns if columns is None else columns
    cols = first + [c for c in dict.fromkeys([*TIE_BREAKERS, *rest]) if c in listings.columns and c not in (
        "property_id", *first)]
    best = F.max(F.struct(recency_key().alias("k"), F.struct(*cols).alias("row"))).alias("best")
    keep = listings.columns if columns is None else dict.fromkeys(["property_id", *first, *columns])
    rows = listings.groupBy("property_id").agg(best).select("property_id", "best.row.*")
    return rows.select(*[c for c in keep if c in rows.columns])


def inside_window(lon: str = "lon", lat: str = "lat") -> list[Column]:
    """Both coordinates, moved to the nearest edge of the map window where they lie outside; null stays null."""
    return [F.when(F.col(c).isNotNull(), F.least(F.greatest(F.col(c), F.lit(low)), F.lit(high))).alias(c)
            for c, (low, high) in ((lon, LON_RANGE), (lat, LAT_RANGE))]


def normalized_sample(col: str = "sample") -> Column:
    return F.lower(F.trim(F.col(col)))


def is_train(col: str = "sample") -> Column:
    return normalized_sample(col) == F.lit("train")


def rejection_reason() -> Column:
    """First failed validation rule of a raw listing row, or null for a good row."""
    lon, lat, price = F.col("lon"), F.col("lat"), F.col("price")
    sample = normalized_sample()
    rules = [
        (lon.isNull() | lat.isNull(), "missing coordinates"),
        (~lon.between(*LON_RANGE) | ~lat.between(*LAT_RANGE), "coordinates outside the map window"),
        (sample.isNull() | ~sample.isin("train", "test"), "unknown sample"),
        ((sample == "train") & price.isNull(), "training row without price"),
        ((sample == "train") & (price < MIN_TRAIN_PRICE), "training price below minimum"),
    ] + [(F.col(c) < 0, f"negative {c}") for c in NON_NEGATIVE]
    expr = F.lit(None).cast("string")
    for cond, reason in reversed(rules):
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def split_valid(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into good rows and quarantined rows carrying a ``reason`` column."""
    tagged = listings.withColumn("reason", rejection_reason())
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def staged_listings(good: DataFrame) -> DataFrame:
    """Current good row per listing, ``sample`` normalised, plus ``versions`` = distinct good rows of the id."""
    cols = [c for c in good.columns if c != "property_id"]
    agg = good.groupBy("property_id").agg(
        F.max(F.struct(recency_key().alias("k"), F.struct(*cols).alias("row"))).alias("best"),
        F.count_distinct(F.struct(*cols)).alias("versions"))
    out = agg.select("property_id", "best.row.*", "versions")
    return out.withColumn("sample", normalized_sample()).select(*LISTING_COLUMNS, "versions")
