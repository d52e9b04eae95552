"""Every job whose result SQL can state is compared with DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle_compare import duckdb_result, mismatches
from prepframe.plans import gems, gems_sql, loans, loans_sql, passengers, passengers_sql, reviews, reviews_sql

CASES = {
    "passenger_one_hot_with_missing": (passengers.one_hot_with_missing, passengers_sql.ONE_HOT_WITH_MISSING_SQL),
    "passenger_title_age_imputation": (passengers.title_age_imputation, passengers_sql.TITLE_AGE_IMPUTATION_SQL),
    "course_monthly_ratings": (reviews.monthly_ratings, reviews_sql.MONTHLY_RATINGS_SQL),
    "loan_feature_extraction": (loans.feature_extraction, loans_sql.FEATURE_EXTRACTION_SQL),
    "loan_outlier_report": (loans.outlier_report, loans_sql.OUTLIER_REPORT_SQL),
    "loan_table_info": (loans.table_info, loans_sql.TABLE_INFO_SQL),
    "loan_column_roles": (loans.column_roles, loans_sql.COLUMN_ROLES_SQL),
    "loan_encoding_candidates": (loans.encoding_candidates, loans_sql.ENCODING_CANDIDATES_SQL),
    "loan_capped_income_by_organization": (loans.capped_income_by_organization,
                                           loans_sql.CAPPED_INCOME_BY_ORGANIZATION_SQL),
    "loan_describe": (loans.describe, loans_sql.DESCRIBE_SQL),
    "loan_income_summary": (loans.income_summary, loans_sql.INCOME_SUMMARY_SQL),
    "loan_occupation_counts": (loans.occupation_counts, loans_sql.OCCUPATION_COUNTS_SQL),
    "loan_category_summary": (loans.category_summary, loans_sql.CATEGORY_SUMMARY_SQL),
    "loan_rare_analysis": (loans.rare_analysis, loans_sql.RARE_ANALYSIS_SQL),
    "loan_income_type_target": (loans.income_type_target, loans_sql.INCOME_TYPE_TARGET_SQL),
    "loan_amount_columns": (loans.amount_columns, loans_sql.AMOUNT_COLUMNS_SQL),
    "loan_top_incomes": (loans.top_incomes, loans_sql.TOP_INCOMES_SQL),
    "loan_missing_overview": (loans.missing_overview, loans_sql.MISSING_OVERVIEW_SQL),
    "loan_missing_counts": (loans.missing_counts, loans_sql.MISSING_COUNTS_SQL),
    "loan_missing_columns": (loans.missing_columns, loans_sql.MISSING_COLUMNS_SQL),
    "loan_completeness": (loans.completeness, loans_sql.COMPLETENESS_SQL),
    "loan_nullity_patterns": (loans.nullity_patterns, loans_sql.NULLITY_PATTERNS_SQL),
    "loan_missing_vs_target": (loans.missing_vs_target, loans_sql.MISSING_VS_TARGET_SQL),
    "loan_correlation_matrix": (loans.correlation_matrix, loans_sql.CORRELATION_MATRIX_SQL),
    "loan_correlation_screen": (loans.correlation_screen, loans_sql.CORRELATION_SCREEN_SQL),
    "loan_amount_minmax_scale": (loans.amount_minmax_scale, loans_sql.AMOUNT_MINMAX_SCALE_SQL),
    "loan_binary_encoding": (loans.binary_encoding, loans_sql.BINARY_ENCODING_SQL),
    "loan_rare_encoding": (loans.rare_encoding, loans_sql.RARE_ENCODING_SQL),
    "loan_application_load": (loans.application_load, loans_sql.APPLICATION_LOAD_SQL),
    "passenger_age_outlier_ids": (passengers.age_outlier_ids, passengers_sql.AGE_OUTLIER_IDS_SQL),
    "passenger_age_outlier_preview": (passengers.age_outlier_preview, passengers_sql.AGE_OUTLIER_PREVIEW_SQL),
    "passenger_fare_boxplot": (passengers.fare_boxplot, passengers_sql.FARE_BOXPLOT_SQL),
    "passenger_distinct_counts": (passengers.distinct_counts, passengers_sql.DISTINCT_COUNTS_SQL),
    "passenger_embarked_values": (passengers.embarked_values, passengers_sql.EMBARKED_VALUES_SQL),
    "passenger_cabin_count_by_survival": (passengers.cabin_count_by_survival,
                                          passengers_sql.CABIN_COUNT_BY_SURVIVAL_SQL),
    "passenger_first_class_without_cabin": (passengers.first_class_without_cabin,
                                            passengers_sql.FIRST_CLASS_WITHOUT_CABIN_SQL),
    "passenger_head": (passengers.head, passengers_sql.HEAD_SQL),
    "passenger_incomplete_rows": (passengers.incomplete_rows, passengers_sql.INCOMPLETE_ROWS_SQL),
    "passenger_complete_rows": (passengers.complete_rows, passengers_sql.COMPLETE_ROWS_SQL),
    "passenger_missing_table": (passengers.missing_table, passengers_sql.MISSING_TABLE_SQL),
    "passenger_missing_vs_target": (passengers.missing_vs_target, passengers_sql.MISSING_VS_TARGET_SQL),
    "passenger_missing_flags": (passengers.missing_flags, passengers_sql.MISSING_FLAGS_SQL),
    "passenger_binary_encoding": (passengers.binary_encoding, passengers_sql.BINARY_ENCODING_SQL),
    "passenger_sex_label_decode": (passengers.sex_label_decode, passengers_sql.SEX_LABEL_DECODE_SQL),
    "passenger_one_hot_encoding": (passengers.one_hot_encoding, passengers_sql.ONE_HOT_ENCODING_SQL),
    "passenger_fare_minmax_roundtrip": (passengers.fare_minmax_roundtrip, passengers_sql.FARE_MINMAX_ROUNDTRIP_SQL),
    "passenger_age_scaling_binning": (passengers.age_scaling_binning, passengers_sql.AGE_SCALING_BINNING_SQL),
    "passenger_title_summary": (passengers.title_summary, passengers_sql.TITLE_SUMMARY_SQL),
    "passenger_sex_age_band_rates": (passengers.sex_age_band_rates, passengers_sql.SEX_AGE_BAND_RATES_SQL),
    "passenger_age_pclass_quartile_rates": (passengers.age_pclass_quartile_rates,
                                            passengers_sql.AGE_PCLASS_QUARTILE_RATES_SQL),
    "passenger_feature_extraction": (passengers.feature_extraction, passengers_sql.FEATURE_EXTRACTION_SQL),
    "passenger_outlier_capping": (passengers.outlier_capping, passengers_sql.OUTLIER_CAPPING_SQL),
    "gem_numeric_columns": (gems.numeric_table, gems_sql.NUMERIC_TABLE_SQL),
    "gem_outlier_counts": (gems.outlier_counts, gems_sql.OUTLIER_COUNTS_SQL),
    "gem_price_histogram": (gems.price_histogram, gems_sql.PRICE_HISTOGRAM_SQL),
    "gem_lof_scores": (gems.lof_scores, gems_sql.LOF_SCORES_SQL),
    "gem_lof_scaled_scores": (gems.lof_scaled_scores, gems_sql.LOF_SCALED_SCORES_SQL),
    "gem_lof_score_curve": (gems.lof_score_curve, gems_sql.LOF_SCORE_CURVE_SQL),
    "gem_lof_outliers": (gems.lof_outliers, gems_sql.LOF_OUTLIERS_SQL),
    "gem_lof_cleaning": (gems.lof_cleaning, gems_sql.LOF_CLEANING_SQL),
    "review_progress_quantiles": (reviews.progress_quantiles, reviews_sql.PROGRESS_QUANTILES_SQL),
    "review_questions_capped_by_course": (reviews.questions_capped_by_course,
                                          reviews_sql.QUESTIONS_CAPPED_BY_COURSE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    bad = mismatches(job(spark, sf001), duckdb_result(sf001, sql))
    assert not bad, bad


def test_review_date_features_match_sql(spark, sf001):
    got = reviews.review_date_features(spark, sf001, as_of=dt.date(2025, 1, 1))
    assert not mismatches(got, duckdb_result(sf001, reviews_sql.DATE_FEATURES_SQL))


def test_reference_date_does_not_depend_on_the_day(spark, sf0001):
    got = reviews.review_date_features(spark, sf0001)
    assert not mismatches(got, duckdb_result(sf0001, reviews_sql.DATE_FEATURES_SQL))
