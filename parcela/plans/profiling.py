"""Profiling, outlier and feature-preparation jobs over the current listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.operators import features as fe
from parcela.operators import outliers as ou
from parcela.operators import profile as pr
from parcela.operators.quantile import column_quantiles
from parcela.operators.listings import is_train
from parcela.plans.common import CURRENT_LISTINGS_SQL, current, latest_blocks, table
from parcela.plans.text_features import structured_or_text_frame
from parcela.session import stored
from parcela.sources.tables import LISTING_COLUMNS

NUMERIC = ["price", "surface_total", "surface_covered", "rooms", "bedrooms", "bathrooms"]
SCALED = ["surface_total", "surface_covered", "rooms", "bedrooms", "bathrooms"]


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing count and share of every listing column, overall and per split."""
    return pr.missing_profile(current(spark, root), LISTING_COLUMNS)


def missingness_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation between the null indicators of listing columns, constant indicators left out."""
    return pr.missingness_correlation(current(spark, root), LISTING_COLUMNS)


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sd, min, quartiles and max of the numeric listing columns per split."""
    return pr.summary_stats(current(spark, root, "sample", *NUMERIC), NUMERIC)


def value_counts(spark: SparkSession, root: str, columns=("property_type", "bedrooms")) -> DataFrame:
    """One- or two-way frequency table of listing columns."""
    return pr.value_counts(current(spark, root, *columns), list(columns))


def column_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of rooms with bedrooms and of total with covered surface."""
    return pr.column_agreement(current(spark, root, "rooms", "bedrooms", "surface_total", "surface_covered"), [("rooms", "bedrooms"), ("surface_total", "surface_covered")])


def price_histogram(spark: SparkSession, root: str, column: str = "price", bins: int = 30) -> DataFrame:
    """Equal-width histogram of a listing column with its mean and median."""
    return pr.histogram(current(spark, root, column), column, bins)


def boxplot_stats(spark: SparkSession, root: str, column: str = "surface_covered") -> DataFrame:
    """Quartiles, whiskers and outlier count of a listing column."""
    return pr.boxplot_stats(current(spark, root, column), column)


def price_density(spark: SparkSession, root: str, column: str = "price") -> DataFrame:
    """Gaussian kernel density of a listing column on 512 points."""
    return pr.kernel_density(current(spark, root, column), column)


def level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of every listing column, classed constant, binary or continuous."""
    return pr.level_counts(current(spark, root), LISTING_COLUMNS)


def near_zero_variance(spark: SparkSession, root: str) -> DataFrame:
    """Near-zero-variance flags of every listing column."""
    return pr.near_zero_variance(current(spark, root), LISTING_COLUMNS)


def price_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1st-99th percentiles of price and covered surface per property type."""
    return pr.approx_percentiles(current(spark, root, "property_type", "surface_covered"), "property_type",
                                 ["price", "surface_covered"])


def drop_constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Listing columns that are all missing or single-valued on training rows."""
    return pr.constant_columns(current(spark, root).filter(is_train()), LISTING_COLUMNS)


def sigma_outliers(spark: SparkSession, root: str, column: str = "price", k: float = 2.0) -> DataFrame:
    """Listings at or beyond two sample standard deviations from the mean."""
    return ou.sigma_outliers(current(spark, root, column), "property_id", column, k)


def winsorize_listings(spark: SparkSession, root: str) -> DataFrame:
    """Area clamped to its 5%-95% quantiles, price to its 95% and bathrooms to their 97.5% quantile."""
    cur = current(spark, root, "surface_covered", "bathrooms", "title", "description")
    sot = structured_or_text_frame(cur).join(cur.select("property_id", "price"), "property_id")
    q = column_quantiles(sot, {"area": [0.05, 0.95], "price": [0.95], "baths": [0.975]})
    return sot.select("property_id", ou.clamp(F.col("area"), *q["area"]).alias("area"),
                      ou.clamp(F.col("price"), None, *q["price"]).alias("price"),
                      ou.clamp(F.col("baths"), None, *q["baths"]).alias("baths"))


def listing_block_stratum(spark: SparkSession, root: str, cur: DataFrame) -> DataFrame:
    """property_id and the stratum (0 read as null) of the nearest latest-snapshot block."""
    from parcela.plans.enrichment import nearest_block
    nb = nearest_block(cur, latest_blocks(table(spark, root, "blocks")))
    return nb.select("property_id", F.when(F.col("stratum") != 0, F.col("stratum")).alias("stratum"))


def area_outlier_replace(spark: SparkSession, root: str, limit: float = 1000.0) -> DataFrame:
    """Areas above 1000 m2 replaced by the mean area of their bedrooms, bathrooms and stratum group."""
    cur = stored(current(spark, root, "bedrooms", "bathrooms", "surface_covered", "surface_total", "lon", "lat"))
    s = listing_block_stratum(spark, root, cur)
    df = cur.select("property_id", "bedrooms", "bathrooms",
                    F.coalesce("surface_covered", "surface_total").alias("area")).join(s, "property_id", "left")
    out = ou.replace_by_group_mean(df, "area", ["bedrooms", "bathrooms", "stratum"], limit)
    return out.select("property_id", "area", "replaced")


REQUIRED = ["surface_covered", "bathrooms", "bedrooms", "lon", "lat"]


def drop_incomplete(df: DataFrame, required=REQUIRED) -> DataFrame:
    """Drop training rows missing any required value; every other row is kept."""
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    return df.filter(~(is_train() & missing))


def drop_incomplete_train(spark: SparkSession, root: str, required=REQUIRED) -> DataFrame:
    """Training listings still missing a required value removed, every test listing kept."""
    return drop_incomplete(current(spark, root, "sample", *required), required).select("property_id", "sample")


def exclude_large_areas(spark: SparkSession, root: str, limit: float = 1000.0) -> DataFrame:
    """Current listings whose id never shows a raw area above 1000 m2 in any snapshot."""
    raw = table(spark, root, "listings")
    bad = raw.filter((F.col("surface_total") > limit) | (F.col("surface_covered") > limit)).select("property_id")
    return current(spark, root, "property_id").select("property_id").join(bad, "property_id", "left_anti")


def price_quintiles(spark: SparkSession, root: str) -> DataFrame:
    """Priced, located training listings with their price quintile and its bounds."""
    cur = current(spark, root, "sample", "lon", "lat").filter(is_train() & F.col("price").isNotNull()
                                                            & F.col("lon").isNotNull()
                                      & F.col("lat").isNotNull())
    out = ou.quantile_bins(cur.select("property_id", "lon", "lat", "price"), "price", 5)
    return out.select("property_id", "lon", "lat", "price", "quintile", "lower", "upper")


def one_hot_levels(spark: SparkSession, root: str) -> DataFrame:
    """Full-rank one-hot coding of property type fitted on training rows, unseen levels to 'new'."""
    cur = current(spark, root, "sample", "property_type")
    levels = fe.fit_levels(cur.filter(is_train()), "property_type")
    return fe.one_hot_long(cur, "property_id", "property_type", levels)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of numeric listing columns with training mean and sample sd."""
    cur = current(spark, root, "sample", *SCALED)
    scaler = fe.fit_scaler(cur.filter(is_train()), SCALED)
    return fe.standardize_long(cur, "property_id", SCALED, scaler)




# ---------------------------------------------------------------------------
# DuckDB statements of the same results

_CTE = f"WITH cur AS ({CURRENT_LISTINGS_SQL})"
_SPLITS = ("s AS (SELECT 'all' AS split, * FROM cur UNION ALL SELECT lower(trim(sample)) AS split, * FROM cur "
           "WHERE lower(trim(sample)) IN ('train', 'test'))")

DROP_INCOMPLETE_TRAIN_SQL = (f"{_CTE} SELECT property_id, sample FROM cur WHERE NOT (lower(trim(sample)) = 'train' "
                             "AND (" + " OR ".join(f"{c} IS NULL" for c in REQUIRED) + "))")

EXCLUDE_LARGE_AREAS_SQL = (f"{_CTE} SELECT property_id FROM cur WHERE property_id NOT IN "
                           "(SELECT property_id FROM listings WHERE surface_total > 1000 OR surface_covered > 1000)")

COLUMN_AGREEMENT_SQL = f"""{_CTE}
SELECT 'rooms' AS column_a, 'bedrooms' AS column_b, count(*) FILTER (rooms IS NOT NULL AND bedrooms IS NOT NULL) AS both,
       count(*) FILTER (rooms = bedrooms) AS equal,
       count(*) FILTER (rooms = bedrooms) / nullif(count(*) FILTER (rooms IS NOT NULL AND bedrooms IS NOT NULL), 0)
       AS share FROM cur
UNION ALL
SELECT 'surface_total', 'surface_covered', count(*) FILTER (surface_total IS NOT NULL AND surface_covered IS NOT NULL),
       count(*) FILTER (surface_total = surface_covered),
       count(*) FILTER (surface_total = surface_covered)
       / nullif(count(*) FILTER (surface_total IS NOT NULL AND surface_covered IS NOT NULL), 0) FROM cur
"""

VALUE_COUNTS_SQL = f"""{_CTE}
SELECT property_type::VARCHAR AS value_1, bedrooms::VARCHAR AS value_2, count(*) AS n,
       count(*) / (SELECT count(*) FROM cur) AS share
FROM cur GROUP BY 1, 2
"""

MISSING_PROFILE_SQL = f"""{_CTE}, {_SPLITS},
a AS (SELECT split, count(*) AS rows, {', '.join(f'count(*) - count({c}) AS {c}' for c in LISTING_COLUMNS)}
      FROM s GROUP BY split)
SELECT split, "column", missing, rows, missing / rows AS share
FROM a UNPIVOT (missing FOR "column" IN ({', '.join(LISTING_COLUMNS)}))
"""

SUMMARY_STATS_SQL = f"""{_CTE}, {_SPLITS},
l AS (SELECT split, "column", value FROM (SELECT split, {', '.join(f'{c}::DOUBLE AS {c}' for c in NUMERIC)} FROM s)
      UNPIVOT (value FOR "column" IN ({', '.join(NUMERIC)}))),
st AS (SELECT split, "column", count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
              quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
              quantile_cont(value, 0.75) AS q75, max(value) AS max FROM l GROUP BY ALL),
g AS (SELECT * FROM (VALUES ('all'), ('train'), ('test')) v(split),
      (VALUES {', '.join(f"('{c}')" for c in NUMERIC)}) c("column"))
SELECT g.split, g."column", coalesce(n, 0) AS n, mean, sd, min, q25, median, q75, max
FROM g LEFT JOIN st USING (split, "column")
"""

PRICE_QUINTILES_SQL = f"""{_CTE},
r AS (SELECT property_id, lon, lat, price FROM cur WHERE lower(trim(sample)) = 'train' AND price IS NOT NULL
      AND lon IS NOT NULL AND lat IS NOT NULL),
b AS (SELECT quantile_cont(price, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q FROM r),
k AS (SELECT r.*, (1 + (price > q[2])::INT + (price > q[3])::INT + (price > q[4])::INT + (price > q[5])::INT)
      AS quintile, q FROM r, b)
SELECT property_id, lon, lat, price, quintile, q[quintile] AS lower, q[quintile + 1] AS upper FROM k
"""

SIGMA_OUTLIERS_SQL = f"""{_CTE},
v AS (SELECT property_id, price AS value FROM cur WHERE price IS NOT NULL),
m AS (SELECT avg(value) - 2 * stddev_samp(value) AS lower, avg(value) + 2 * stddev_samp(value) AS upper FROM v)
SELECT property_id, value, lower, upper, CASE WHEN value <= lower THEN 'low' ELSE 'high' END AS side
FROM v, m WHERE value <= lower OR value >= upper
"""

BOXPLOT_STATS_SQL = f"""{_CTE},
v AS (SELECT surface_covered AS v FROM cur WHERE surface_covered IS NOT NULL),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v)
SELECT q1, median, q3, min(v) FILTER (v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers, count(*) AS n
FROM v, q GROUP BY q1, median, q3
"""

PRICE_HISTOGRAM_SQL = f"""{_CTE},
v AS (SELECT price AS v FROM cur WHERE price IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30 AS w, avg(v) AS mean, median(v) AS median FROM v),
c AS (SELECT CASE WHEN w = 0 THEN 1 ELSE least(floor((v - lo) / w)::INT + 1, 30) END AS bin, count(*) AS n
      FROM v, s GROUP BY 1)
SELECT b.bin::INT AS bin, lo + (b.bin - 1) * w AS lower, lo + b.bin * w AS upper, coalesce(c.n, 0) AS n, mean, median
FROM range(1, 31) b(bin) CROSS JOIN s LEFT JOIN c ON c.bin = b.bin
"""

LEVEL_COUNTS_SQL = f"""{_CTE},
a AS (SELECT {', '.join(f'count(DISTINCT {c}) AS {c}' for c in LISTING_COLUMNS)} FROM cur)
SELECT "column", levels, CASE WHEN levels <= 1 THEN 'constant' WHEN levels = 2 THEN 'binary' ELSE 'continuous' END
       AS kind FROM a UNPIVOT (levels FOR "column" IN ({', '.join(LISTING_COLUMNS)}))
"""

DROP_CONSTANT_COLUMNS_SQL = f"""{_CTE},
t AS (SELECT * FROM cur WHERE lower(trim(sample)) = 'train'),
a AS (SELECT {', '.join(f'(min({c}) IS NULL OR min({c}) = max({c})) AS {c}' for c in LISTING_COLUMNS)} FROM t)
SELECT "column", dropped FROM a UNPIVOT (dropped FOR "column" IN ({', '.join(LISTING_COLUMNS)}))
"""

STANDARDIZE_FEATURES_SQL = f"""{_CTE},
st AS (SELECT {', '.join(f'avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}' for c in SCALED)}
       FROM cur WHERE lower(trim(sample)) = 'train'),
z AS (SELECT property_id, {', '.join(f'(({c} - m_{c}) / nullif(s_{c}, 0))::DOUBLE AS {c}' for c in SCALED)}
      FROM cur, st)
SELECT property_id, "column", z FROM z UNPIVOT INCLUDE NULLS (z FOR "column" IN ({', '.join(SCALED)}))
"""

ONE_HOT_LEVELS_SQL = f"""{_CTE},
lv AS (SELECT DISTINCT property_type AS level FROM cur
       WHERE lower(trim(sample)) = 'train' AND property_type IS NOT NULL),
kept AS (SELECT level FROM lv WHERE level > (SELECT min(level) FROM lv) UNION ALL SELECT 'new'),
m AS (SELECT property_id, CASE WHEN property_type IS NULL THEN NULL
             WHEN property_type IN (SELECT level FROM lv) THEN property_type ELSE 'new' END AS mapped FROM cur)
SELECT property_id, level, CASE WHEN mapped IS NULL THEN NULL ELSE (mapped = level)::INT END AS value
FROM m CROSS JOIN kept
"""

