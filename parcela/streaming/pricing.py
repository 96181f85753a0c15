"""Price listings as they arrive with a model that was fitted and saved once.

Every micro-batch is reduced to its current row per listing, priced with the saved model and written once to a change
folder; training rows are kept too, so that a later one withdraws a listing's price.  The current price is that of the
latest row over all batches, so neither their sizes nor a restart matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.operators.listings import TIE_BREAKERS, current_listings, is_train, normalized_sample
from parcela.operators.models import gram_by, solve_ls
from parcela.sources.tables import SCHEMAS
from parcela.streaming.upsert import _keyed, _write_once, consume_listings

PREDICTORS = ["surface_covered", "bedrooms", "bathrooms"]
_ROW = ["property_id", "ingested_at", "published_at", "price", *TIE_BREAKERS]
_SCHEMA = ", ".join(f"{c} {SCHEMAS['listings'][c].dataType.simpleString()}" for c in _ROW) + ", estimate double"


def save_linear_model(listings: DataFrame, path: str) -> None:
    """Fit price on the predictors over current training listings that have all values; write ``term, coefficient, mean``."""
    rows = current_listings(listings, ["sample", *PREDICTORS]).filter(is_train()).dropna(subset=["price", *PREDICTORS])
    gram, target = gram_by(rows, PREDICTORS, "price")[None]
    coefficients = solve_ls(gram, target, strict=False) if gram[0, 0] else [0.0] * len(gram)
    means = gram[0] / max(gram[0, 0], 1.0)
    listings.sparkSession.createDataFrame(
        [(t, float(c), float(m)) for t, c, m in zip(["intercept", *PREDICTORS], coefficients, means)],
        "term string, coefficient double, mean double").coalesce(1).write.parquet(path)


def load_linear_model(spark: SparkSession, path: str):
    """The saved model as a column of prices; gaps take the fitted rows' means."""
    terms = {r.term: r for r in spark.read.parquet(path).collect()}
    price = F.lit(terms["intercept"].coefficient)
    for c in PREDICTORS:
        price = price + F.coalesce(F.col(c).cast("double"), F.lit(terms[c].mean)) * F.lit(terms[c].coefficient)
    return price


def _current(rows: DataFrame) -> DataFrame:
    return current_listings(rows, [*TIE_BREAKERS, "estimate"]).select(*_ROW, "estimate")


def run_price_stream(spark: SparkSession, source: str, work_dir: str, files_per_batch: int = 1, compact_every: int = 10):
    """Price every listing file at ``source`` that was not priced before, and stop; safe to rerun after a crash."""
    price, table = load_linear_model(spark, f"{work_dir}/model"), f"{work_dir}/table"

    def apply(batch: DataFrame, batch_id: int) -> None:
        priced = batch.withColumn("estimate", F.when(normalized_sample() == "test", price))
        _write_once(_current(priced), f"{table}/changes/batch={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            _write_once(_keyed(batch.sparkSession, table, batch_id, _SCHEMA, _current), f"{table}/base/upto={batch_id}")

    return consume_listings(spark, source, f"{work_dir}/checkpoint", apply, files_per_batch)


def read_listing_prices(spark: SparkSession, work_dir: str) -> DataFrame:
    """``(property_id, price)`` of every listing whose current row is a test listing."""
    rows = _keyed(spark, f"{work_dir}/table", None, _SCHEMA, _current)
    return rows.filter(normalized_sample() == "test").select("property_id", F.col("estimate").alias("price"))
