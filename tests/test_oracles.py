"""Each query against its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from parcela.plans import corpus, layers, profiling, text_features, valuation
from tests.oracle import assert_same, run_sql

CASES = [
    ("trees_per_zone", layers.trees_per_zone, layers.TREES_PER_ZONE_SQL, ["upz_code"]),
    ("district_crime_totals", layers.district_crime_totals, layers.DISTRICT_CRIME_TOTALS_SQL, ["district_code"]),
    ("district_crime_families", layers.district_crime_families, layers.DISTRICT_CRIME_FAMILIES_SQL, ["district_code"]),
    ("district_crime_means", layers.district_crime_means, layers.DISTRICT_CRIME_MEANS_SQL,
     ["district_code", "offence"]),
    ("tag_catalog", layers.tag_catalog, layers.TAG_CATALOG_SQL, ["key", "value"]),
    ("bike_lane_vertices", layers.bike_lane_vertices, layers.BIKE_LANE_VERTICES_SQL, ["lane_id", "part", "seq"]),
    ("listing_text", text_features.listing_text, text_features.LISTING_TEXT_SQL, ["property_id"]),
    ("text_area_sum", text_features.text_area_sum, text_features.TEXT_AREA_SUM_SQL, ["property_id"]),
    ("text_area_first", text_features.text_area_first, text_features.TEXT_AREA_FIRST_SQL, ["property_id"]),
    ("text_bathrooms", text_features.text_bathrooms, text_features.TEXT_BATHROOMS_SQL, ["property_id"]),
    ("text_rooms", text_features.text_rooms, text_features.TEXT_ROOMS_SQL, ["property_id"]),
    ("text_parking", text_features.text_parking, text_features.TEXT_PARKING_SQL, ["property_id"]),
    ("text_stratum", text_features.text_stratum, text_features.TEXT_STRATUM_SQL, ["property_id"]),
    ("keyword_flags", text_features.keyword_flags, text_features.KEYWORD_FLAGS_SQL, ["property_id"]),
    ("structured_or_text", text_features.structured_or_text, text_features.STRUCTURED_OR_TEXT_SQL, ["property_id"]),
    ("drop_incomplete_train", profiling.drop_incomplete_train, profiling.DROP_INCOMPLETE_TRAIN_SQL, ["property_id"]),
    ("exclude_large_areas", profiling.exclude_large_areas, profiling.EXCLUDE_LARGE_AREAS_SQL, ["property_id"]),
    ("column_agreement", profiling.column_agreement, profiling.COLUMN_AGREEMENT_SQL, ["column_a"]),
    ("value_counts", profiling.value_counts, profiling.VALUE_COUNTS_SQL, ["value_1", "value_2"]),
    ("missing_profile", profiling.missing_profile, profiling.MISSING_PROFILE_SQL, ["split", "column"]),
    ("summary_stats", profiling.summary_stats, profiling.SUMMARY_STATS_SQL, ["split", "column"]),
    ("price_quintiles", profiling.price_quintiles, profiling.PRICE_QUINTILES_SQL, ["property_id"]),
    ("sigma_outliers", profiling.sigma_outliers, profiling.SIGMA_OUTLIERS_SQL, ["property_id"]),
    ("boxplot_stats", profiling.boxplot_stats, profiling.BOXPLOT_STATS_SQL, ["n"]),
    ("price_histogram", profiling.price_histogram, profiling.PRICE_HISTOGRAM_SQL, ["bin"]),
    ("level_counts", profiling.level_counts, profiling.LEVEL_COUNTS_SQL, ["column"]),
    ("drop_constant_columns", profiling.drop_constant_columns, profiling.DROP_CONSTANT_COLUMNS_SQL, ["column"]),
    ("standardize_features", profiling.standardize_features, profiling.STANDARDIZE_FEATURES_SQL,
     ["property_id", "column"]),
    ("one_hot_levels", profiling.one_hot_levels, profiling.ONE_HOT_LEVELS_SQL, ["property_id", "level"]),
    ("speech_terms", corpus.speech_terms, corpus.SPEECH_TERMS_SQL, ["speech_id", "term"]),
    ("top_terms", corpus.top_terms, corpus.TOP_TERMS_SQL, ["rank"]),
    ("stemmed_term_counts", corpus.stemmed_term_counts, corpus.STEMMED_TERM_COUNTS_SQL, ["stem"]),
    ("party_terms", corpus.party_terms, corpus.PARTY_TERMS_SQL, ["party", "rank"]),
    ("speech_lengths", corpus.speech_lengths, corpus.SPEECH_LENGTHS_SQL, ["speech_id"]),
    ("word_frequencies", corpus.word_frequencies, corpus.WORD_FREQUENCIES_SQL, ["word"]),
    ("ngram_frequencies", corpus.ngram_frequencies, corpus.NGRAM_FREQUENCIES_SQL, ["ngram"]),
    ("speech_sentiment", corpus.speech_sentiment, corpus.SPEECH_SENTIMENT_SQL, ["speech_id"]),
    ("listing_price_history", valuation.listing_price_history, valuation.LISTING_PRICE_HISTORY_SQL, ["property_id", "valid_from"]),
    ("emotion_shares", corpus.emotion_shares, corpus.EMOTION_SHARES_SQL, ["emotion"]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf001, name, fn, sql, keys):
    got = fn(spark, sf001).toPandas()
    assert_same(got, run_sql(sf001, sql), keys)


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql_on_odd_rows(spark, odd, name, fn, sql, keys):
    got = fn(spark, odd).toPandas()
    assert_same(got, run_sql(odd, sql), keys)
