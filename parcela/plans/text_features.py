"""Jobs that mine quantities and flags from the combined listing text.

Each is a single narrow stage over the current listings: the text is
lower-cased once and every extractor is a built-in expression on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.functions import text as tx
from parcela.operators.corpus import ngram_counts
from parcela.plans.common import CURRENT_LISTINGS_SQL as _CUR
from parcela.plans.common import current


def with_text(cur: DataFrame) -> DataFrame:
    return cur.withColumn("text", tx.combine_text())


def _text(spark: SparkSession, root: str) -> DataFrame:
    return with_text(current(spark, root, "title", "description"))


def listing_text(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased title and description of each listing, joined by one space."""
    return _text(spark, root).select("property_id", "text")


def text_area_sum(spark: SparkSession, root: str) -> DataFrame:
    """Area as the sum of every number followed by an area unit."""
    return _text(spark, root).select("property_id", tx.area_sum(F.col("text")).alias("area_m2"))


def text_area_first(spark: SparkSession, root: str) -> DataFrame:
    """Area as the first 2-6 digit number followed by an area unit."""
    return _text(spark, root).select("property_id", tx.area_first(F.col("text")).alias("area_m2"))


def text_bathrooms(spark: SparkSession, root: str) -> DataFrame:
    """Bathrooms as the weighted count of number-plus-bathroom mentions."""
    return _text(spark, root).select("property_id", tx.bathroom_count(F.col("text")).alias("bathrooms"))


def text_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Bedrooms as the sum of numbers before room nouns."""
    return _text(spark, root).select("property_id", tx.room_count(F.col("text")).alias("rooms"))


def text_parking(spark: SparkSession, root: str) -> DataFrame:
    """Parking spaces: the smallest count 1-8 mentioned."""
    return _text(spark, root).select("property_id", tx.parking_count(F.col("text")).alias("parking"))


def text_stratum(spark: SparkSession, root: str) -> DataFrame:
    """Stratum: the first digit or number word after 'estrato'."""
    return _text(spark, root).select("property_id", tx.stratum_from_text(F.col("text")).alias("stratum"))


def keyword_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whole-word amenity keyword flags."""
    return _text(spark, root).select("property_id", *tx.keyword_flags(F.col("text")))


def amenity_flags(spark: SparkSession, root: str) -> DataFrame:
    """Eight named amenity flags accepting listed spelling variants."""
    return _text(spark, root).select("property_id", *tx.amenity_flags(F.col("text")))


def phrase_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flags set when the whole trimmed text, title and description together, equals a listed phrase."""
    return _text(spark, root).select("property_id", *tx.phrase_flags(F.col("text")))


def area_or_text() -> Column:
    """Covered surface, or where it is missing the area that the text mentions."""
    return F.coalesce(F.col("surface_covered"), tx.area_sum(tx.combine_text()))


def structured_or_text_frame(cur: DataFrame, *others: Column | str) -> DataFrame:
    """property_id plus area, baths (structured value first, text value second), parking (0 if none) and ``others``."""
    t = tx.combine_text()
    return cur.select(
        "property_id",
        area_or_text().alias("area"),
        F.coalesce(F.col("bathrooms"), tx.bathroom_count(t)).alias("baths"),
        F.coalesce(tx.parking_count(t), F.lit(0.0)).alias("parking"), *others)


def structured_or_text(spark: SparkSession, root: str) -> DataFrame:
    """Area and bathrooms from the structured columns first and the text second; parking 0 when unmentioned."""
    return structured_or_text_frame(current(spark, root, "surface_covered", "bathrooms", "title", "description"))


def ngram_search(spark: SparkSession, root: str, n: int = 2, literal: str = "bano") -> DataFrame:
    """Listing-text n-grams that contain a substring, with their counts."""
    return ngram_counts(_text(spark, root), "text", n, contains=literal).select("ngram", "count")


_TEXT_CTE = f"WITH cur AS ({_CUR}), t AS (SELECT property_id, lower(concat_ws(' ', title, description)) AS text FROM cur)"

LISTING_TEXT_SQL = f"{_TEXT_CTE} SELECT property_id, text FROM t"

AREA_SUM_EXPR = (r"CASE WHEN len(regexp_extract_all(text, '\b(\d+)\s*(?:m2|mts2|mts|metros cuadrados)\b', 1)) > 0 "
                 r"THEN list_sum(list_transform(regexp_extract_all(text, '\b(\d+)\s*(?:m2|mts2|mts|metros cuadrados)\b', 1), "
                 r"lambda x: x::DOUBLE)) END")
TEXT_AREA_SUM_SQL = f"{_TEXT_CTE} SELECT property_id, {AREA_SUM_EXPR} AS area_m2 FROM t"

TEXT_AREA_FIRST_SQL = (f"{_TEXT_CTE} SELECT property_id, "
                       r"nullif(regexp_extract(text, '(\d{2,6})\s*(?:m2|m²|mts|metros cuadrados)', 1), '')::DOUBLE "
                       "AS area_m2 FROM t")

BATHS_EXPR = ("nullif((" + r"len(regexp_extract_all(text, '\b(?:1|un|uno) bano\b'))"
              + "".join(rf" + {v} * len(regexp_extract_all(text, '\b(?:{v}|{w}) banos\b'))"
                        for v, w in ((2, "dos"), (3, "tres"), (4, "cuatro"), (5, "cinco")))
              + ")::DOUBLE, 0)")
TEXT_BATHROOMS_SQL = f"{_TEXT_CTE} SELECT property_id, {BATHS_EXPR} AS bathrooms FROM t"

_WORD_VALUE = ("CASE x WHEN 'un' THEN 1 WHEN 'una' THEN 1 WHEN 'uno' THEN 1 WHEN 'dos' THEN 2 WHEN 'tres' THEN 3 "
               "WHEN 'cuatro' THEN 4 WHEN 'cinco' THEN 5 WHEN 'seis' THEN 6 WHEN 'siete' THEN 7 WHEN 'ocho' THEN 8 "
               "WHEN 'nueve' THEN 9 WHEN 'diez' THEN 10 WHEN 'once' THEN 11 ELSE try_cast(x AS DOUBLE) END")
_ROOMS = (r"regexp_extract_all(text, '\b(\d+|una|un|dos|tres|cuatro|cinco|seis|siete|ocho|nueve|diez|once)\s+"
          r"(?:habitacion(?:es)?|alcoba(?:s)?)\b', 1)")
TEXT_ROOMS_SQL = (f"{_TEXT_CTE} SELECT property_id, CASE WHEN len({_ROOMS}) > 0 THEN "
                  f"list_sum(list_transform({_ROOMS}, lambda x: ({_WORD_VALUE})::DOUBLE)) END AS rooms FROM t")

PARKING_EXPR = ("CASE " + " ".join(
    rf"WHEN regexp_matches(text, '\b(?:{v}|{w}) (?:parqueaderos?|garajes?)\b') THEN {v}.0"
    for v, w in enumerate(["un", "dos", "tres", "cuatro", "cinco", "seis", "siete", "ocho"], start=1)) + " END")
TEXT_PARKING_SQL = f"{_TEXT_CTE} SELECT property_id, {PARKING_EXPR} AS parking FROM t"

_STRAT = r"regexp_extract(text, 'estrato\s*(\d|uno|dos|tres|cuatro|cinco|seis)', 1)"
TEXT_STRATUM_SQL = (f"{_TEXT_CTE} SELECT property_id, CASE WHEN {_STRAT} <> '' THEN "
                    f"(CASE {_STRAT} WHEN 'uno' THEN 1 WHEN 'dos' THEN 2 WHEN 'tres' THEN 3 WHEN 'cuatro' THEN 4 "
                    f"WHEN 'cinco' THEN 5 WHEN 'seis' THEN 6 ELSE try_cast({_STRAT} AS DOUBLE) END)::DOUBLE END "
                    "AS stratum FROM t")

KEYWORD_FLAGS_SQL = f"{_TEXT_CTE} SELECT property_id, " + ", ".join(
    rf"regexp_matches(text, '\b{k}\b')::INT AS has_{k.replace(' ', '_')}" for k in tx.KEYWORDS) + " FROM t"

STRUCTURED_OR_TEXT_SQL = (f"WITH cur AS ({_CUR}), t AS (SELECT *, lower(concat_ws(' ', title, description)) AS text "
                          f"FROM cur) SELECT property_id, coalesce(surface_covered, {AREA_SUM_EXPR}) AS area, "
                          f"coalesce(bathrooms, {BATHS_EXPR}) AS baths, coalesce({PARKING_EXPR}, 0.0) AS parking FROM t")
