"""Each job against its reference SQL in DuckDB, on the test tables and on
the small odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from rentlens.plans import audits, cleaning, drift, history, market, text_jobs
from rentlens.streaming import jobs as streams
from tests.compare import assert_same
from tests.conftest import data_dir, duck_for

CASES = [
    (cleaning.clean_money_columns, cleaning.CLEAN_MONEY_COLUMNS_SQL),
    (cleaning.categorical_buckets, cleaning.CATEGORICAL_BUCKETS_SQL),
    (cleaning.room_features, cleaning.ROOM_FEATURES_SQL),
    (cleaning.price_features, cleaning.PRICE_FEATURES_SQL),
    (cleaning.date_features, cleaning.DATE_FEATURES_SQL),
    (cleaning.city_enrichment, cleaning.CITY_ENRICHMENT_SQL),
    (cleaning.amenity_tag_features, cleaning.AMENITY_TAG_FEATURES_SQL),
    (cleaning.amenity_tag_counts, cleaning.AMENITY_TAG_COUNTS_SQL),
    (cleaning.factor_levels, cleaning.FACTOR_LEVELS_SQL),
    (cleaning.fitted_cleaning_statistics, cleaning.FITTED_CLEANING_STATISTICS_SQL),
    (audits.load_listings, audits.LOAD_LISTINGS_SQL),
    (audits.load_scoring_listings, audits.LOAD_SCORING_LISTINGS_SQL),
    (audits.load_cities, audits.LOAD_CITIES_SQL),
    (audits.load_lexicon, audits.LOAD_LEXICON_SQL),
    (audits.snapshot_audit, audits.SNAPSHOT_AUDIT_SQL),
    (audits.null_audit, audits.NULL_AUDIT_SQL),
    (audits.missing_value_rows, audits.MISSING_VALUE_ROWS_SQL),
    (audits.class_counts, audits.CLASS_COUNTS_SQL),
    (audits.exclude_countries, audits.EXCLUDE_COUNTRIES_SQL),
    (audits.profile_numeric, audits.PROFILE_NUMERIC_SQL),
    (audits.profile_categorical, audits.PROFILE_CATEGORICAL_SQL),
    (audits.price_profile_by_room_type, audits.PRICE_PROFILE_BY_ROOM_TYPE_SQL),
    (audits.class_balance_by_city, audits.CLASS_BALANCE_BY_CITY_SQL),
    (audits.city_match_coverage, audits.CITY_MATCH_COVERAGE_SQL),
    (audits.level_balance_by_label, audits.LEVEL_BALANCE_BY_LABEL_SQL),
    (audits.amenity_label_lift, audits.AMENITY_LABEL_LIFT_SQL),
    (audits.majority_baseline, audits.MAJORITY_BASELINE_SQL),
    (audits.table_shape, audits.TABLE_SHAPE_SQL),
    (text_jobs.description_tokens, text_jobs.DESCRIPTION_TOKENS_SQL),
    (text_jobs.description_vocabulary, text_jobs.DESCRIPTION_VOCABULARY_SQL),
    (text_jobs.house_rules_vocabulary, text_jobs.HOUSE_RULES_VOCABULARY_SQL),
    (text_jobs.description_top_terms, text_jobs.DESCRIPTION_TOP_TERMS_SQL),
    (text_jobs.description_term_matrix, text_jobs.DESCRIPTION_TERM_MATRIX_SQL),
    (text_jobs.house_rules_term_matrix, text_jobs.HOUSE_RULES_TERM_MATRIX_SQL),
    (text_jobs.description_sentiment, text_jobs.DESCRIPTION_SENTIMENT_SQL),
    (text_jobs.sentiment_by_label, text_jobs.SENTIMENT_BY_LABEL_SQL),
    (text_jobs.emotion_dictionary, text_jobs.EMOTION_DICTIONARY_SQL),
    (text_jobs.house_rules_emotions, text_jobs.HOUSE_RULES_EMOTIONS_SQL),
    (text_jobs.emotion_by_label, text_jobs.EMOTION_BY_LABEL_SQL),
    (market.description_length, market.DESCRIPTION_LENGTH_SQL),
    (market.listing_price_drift, market.LISTING_PRICE_DRIFT_SQL),
    (market.host_band_profile, market.HOST_BAND_PROFILE_SQL),
    (market.comparable_price_gap, market.COMPARABLE_PRICE_GAP_SQL),
    (market.city_affordability, market.CITY_AFFORDABILITY_SQL),
    (market.quarantine_listings, market.QUARANTINE_LISTINGS_SQL),
    (history.listing_history, history.LISTING_HISTORY_SQL),
    (drift.scoring_drift_report, drift.SCORING_DRIFT_REPORT_SQL),
    (drift.rating_drivers, drift.RATING_DRIVERS_SQL),
    (streams.upsert_listing_snapshots, audits.LOAD_LISTINGS_SQL),
    (streams.stream_class_counts_by_city, audits.STREAM_CLASS_COUNTS_BY_CITY_SQL),
    (streams.stream_description_vocabulary, text_jobs.DESCRIPTION_VOCABULARY_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} tables not present")
    assert_same(job(spark, path), duck_for(path), sql)
