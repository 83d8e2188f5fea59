"""Each deterministic plan against its SQL statement, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from support import assert_same_rows, odd_dir, sf_dir
from ratewise.plans import aggregates, approximate, baselines, features, ingest, quality
from ratewise.plans import features_sql as fsql
from ratewise.plans import tables_sql as tsql

CASES = [
    (features.user_avg_stars_feature, fsql.USER_AVG_STARS_FEATURE),
    (features.user_vote_total_feature, fsql.USER_VOTE_TOTAL_FEATURE),
    (features.user_review_count_feature, fsql.USER_REVIEW_COUNT_FEATURE),
    (features.user_join_year_feature, fsql.USER_JOIN_YEAR_FEATURE),
    (features.user_tip_count_feature, fsql.USER_TIP_COUNT_FEATURE),
    (features.business_stars_feature, fsql.BUSINESS_STARS_FEATURE),
    (features.business_review_count_feature, fsql.BUSINESS_REVIEW_COUNT_FEATURE),
    (features.business_hours_count_feature, fsql.BUSINESS_HOURS_COUNT_FEATURE),
    (features.business_photo_count_feature, fsql.BUSINESS_PHOTO_COUNT_FEATURE),
    (features.business_tip_count_feature, fsql.BUSINESS_TIP_COUNT_FEATURE),
    (features.business_checkin_slots_feature, fsql.BUSINESS_CHECKIN_SLOTS_FEATURE),
    (features.business_id_index, fsql.BUSINESS_ID_INDEX),
    (features.business_id_position_feature, fsql.BUSINESS_ID_POSITION_FEATURE),
    (features.business_feature_dimension, fsql.BUSINESS_FEATURE_DIMENSION),
    (features.user_feature_dimension, fsql.USER_FEATURE_DIMENSION),
    (features.business_feature_ranges, fsql.BUSINESS_FEATURE_RANGES),
    (features.user_feature_ranges, fsql.USER_FEATURE_RANGES),
    (features.pair_feature_rows, fsql.PAIR_FEATURE_ROWS),
    (features.business_pair_feature_rows, fsql.BUSINESS_PAIR_FEATURE_ROWS),
    (features.pair_feature_rows_cold_start, fsql.PAIR_FEATURE_ROWS_COLD_START),
    (features.extended_pair_feature_rows, fsql.EXTENDED_PAIR_FEATURE_ROWS),
    (features.business_scaled_features, fsql.BUSINESS_SCALED_FEATURES),
    (features.user_scaled_features, fsql.USER_SCALED_FEATURES),
    (ingest.load_businesses, tsql.LOAD_BUSINESSES),
    (ingest.load_reviewers, tsql.LOAD_REVIEWERS),
    (ingest.load_reviews, tsql.LOAD_REVIEWS),
    (ingest.load_tips, tsql.LOAD_TIPS),
    (ingest.load_photos, tsql.LOAD_PHOTOS),
    (ingest.load_checkins, tsql.LOAD_CHECKINS),
    (baselines.read_rating_pairs, tsql.READ_RATING_PAIRS),
    (aggregates.user_rating_variance, tsql.USER_RATING_VARIANCE),
    (aggregates.business_review_summary, tsql.BUSINESS_REVIEW_SUMMARY),
    (aggregates.user_review_summary, tsql.USER_REVIEW_SUMMARY),
    (approximate.approx_distinct_reviewers_per_business, tsql.APPROX_DISTINCT_REVIEWERS_PER_BUSINESS),
    (aggregates.checkin_slot_totals, tsql.CHECKIN_SLOT_TOTALS),
    (aggregates.review_word_count, tsql.REVIEW_WORD_COUNT),
    (aggregates.tip_word_count, tsql.TIP_WORD_COUNT),
    (quality.repeated_row_report, tsql.REPEATED_ROW_REPORT),
    (quality.activity_unknown_business_counts, tsql.ACTIVITY_UNKNOWN_BUSINESS_COUNTS),
    (quality.pair_lookup_misses, tsql.PAIR_LOOKUP_MISSES),
    (baselines.validation_rmse_training_mean, tsql.VALIDATION_RMSE_TRAINING_MEAN),
    (baselines.validation_rmse_business_stars, tsql.VALIDATION_RMSE_BUSINESS_STARS),
    (baselines.format_prediction_lines, tsql.FORMAT_PREDICTION_LINES),
]


@pytest.mark.parametrize("plan, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, duck, plan, sql):
    assert_same_rows(plan(spark, sf_dir()), duck, sql)


@pytest.mark.parametrize("plan, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql_on_odd_rows(spark, duck_odd, plan, sql):
    assert_same_rows(plan(spark, odd_dir()), duck_odd, sql)
