"""District price summary: median price per square metre and mean distance to the nearest station.

Exercises text mining (area from text where the column is missing), both
kinds of spatial join (containment for the district, nearest feature for the
station), quantile clamping and a grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.operators import outliers as ou
from parcela.operators.listings import is_train
from parcela.operators.quantile import group_quantiles, quantiles
from parcela.plans.common import current, table
from parcela.plans.enrichment import first_zones, nearest_to_listings, place_features
from parcela.plans.text_features import area_or_text
from parcela.session import cut_lineage


def district_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per containing district: priced training listings, median price per m2 and mean metres to a station."""
    texts = current(spark, root, "sample", "lon", "lat", "surface_covered", "bathrooms", "title", "description")
    # the texts are read once, for the areas; all that follows starts from this narrow table
    cur = cut_lineage(texts.select("property_id", "sample", "price", "lon", "lat", area_or_text().alias("area")))
    qa = quantiles(cur, "area", [0.05, 0.95])
    zones = first_zones(cur, table(spark, root, "boundaries")).select("property_id", "district_code", "district_name")
    stations = place_features(table(spark, root, "places").filter(F.col("kind") == "station"))
    near = nearest_to_listings(cur, stations, kind="point", tie=["place_id"], carry=[]) \
        .select("property_id", F.col("distance_m").alias("station_m"))
    price_m2 = F.try_divide(F.col("price"), ou.clamp(F.col("area"), *qa))
    rows = cut_lineage(
        cur.filter(is_train() & F.col("price").isNotNull()).select("property_id", price_m2.alias("price_m2"))
        .join(zones.filter(F.col("district_code").isNotNull()), "property_id").join(near, "property_id", "left"))
    district = ["district_code", "district_name"]
    totals = rows.groupBy(*district).agg(F.count("*").alias("listings"), F.avg("station_m").alias("mean_station_m"))
    medians = group_quantiles(rows, district, F.col("price_m2"), [0.5]).select(
        F.col("district_code").alias("_code"), F.col("district_name").alias("_name"), F.col("q")[0].alias("median_price_m2"))
    same = totals.district_code.eqNullSafe(medians["_code"]) & totals.district_name.eqNullSafe(medians["_name"])
    return totals.join(medians, same, "left").select(*district, "listings", "median_price_m2", "mean_station_m")
