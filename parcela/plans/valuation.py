"""Valuation jobs: comparables, price history and prices of listings as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcela.operators.listings import is_train, normalized_sample
from parcela.operators.neighbours import nearest_k
from parcela.plans.common import current, table
from parcela.session import cut_lineage, scratch_path


def listing_comparables(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest priced training listings of the same type and bedrooms as each test listing.

    ``estimate`` is their median price.  A test listing without coordinates or comparables keeps one row of rank 0.
    """
    cur = cut_lineage(current(spark, root, "sample", "price", "property_type", "bedrooms", "lon", "lat"))
    group, place = ["property_type", "bedrooms"], ["property_type", "bedrooms", "lon", "lat"]
    tests = cur.filter(normalized_sample() == "test").select("property_id", *place)
    sold = cur.filter(is_train() & F.col("price").isNotNull()).select(F.col("property_id").alias("comparable_id"), "price", *place)
    near = cut_lineage(nearest_k(tests, sold, "comparable_id", k, group, ["price"]))
    # listings at one place share their comparables: one short list per place, joined once
    own = F.sort_array(F.collect_list(F.struct("rank", "comparable_id", "distance_m", "price")))
    lists = near.groupBy(*place).agg(own.alias("found"), F.median("price").alias("estimate"))
    same = F.struct(*place)
    joined = tests.withColumn("_at", same).join(lists.select(same.alias("_at"), "found", "estimate"), "_at", "left")
    rows = joined.select("property_id", "estimate", F.explode_outer("found").alias("f"))
    return rows.select("property_id", F.coalesce("f.rank", F.lit(0)).cast("int").alias("rank"), "f.comparable_id",
                       "f.distance_m", "f.price", "estimate")


#: DuckDB: every price of a listing and the period it held
LISTING_PRICE_HISTORY_SQL = """
WITH offers AS (
  SELECT property_id, published_at, price FROM listings WHERE price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY property_id, published_at ORDER BY ingested_at DESC, price DESC) = 1),
changes AS (
  SELECT *, lag(price) OVER w AS before FROM offers
  WINDOW w AS (PARTITION BY property_id ORDER BY published_at)
  QUALIFY lag(price) OVER w IS NULL OR lag(price) OVER w <> price)
SELECT property_id, published_at AS valid_from,
       lead(published_at) OVER (PARTITION BY property_id ORDER BY published_at) AS valid_to, price,
       CASE WHEN before <> 0 THEN price / before - 1 END AS change
FROM changes
"""


def listing_price_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every price a listing has had and the period it held; ``change`` is relative to the price before.

    Of rows with one publication time the latest ingested counts, then the larger price.  A listing's offers are reduced
    to one row per publication time before they are ordered.
    """
    rows = table(spark, root, "listings").filter("price is not null")
    offers = rows.groupBy("property_id", "published_at").agg(F.max(F.struct("ingested_at", "price")).price.alias("price"))
    own = Window.partitionBy("property_id").orderBy("published_at")
    changes = offers.withColumn("before", F.lag("price").over(own)).filter("before is null or before != price")
    spans = changes.select("property_id", F.col("published_at").alias("valid_from"), F.lead("published_at").over(own).alias("valid_to"),
                           "price", F.when(F.col("before") != 0, F.col("price") / F.col("before") - 1).alias("change"))
    path = f"{out_dir or scratch_path(spark, 'history')}/price_history"
    spans.write.parquet(path)
    return spark.read.parquet(path)
