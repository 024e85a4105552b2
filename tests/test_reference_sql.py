"""Jobs with a SQL statement of their result agree with DuckDB on the test tables.

Each job runs on Spark and its reference SQL runs on DuckDB over the same raw
Parquet tables; the two results must hold the same rows.  The ``odd`` tables
add NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from featuremart.plans import (
    bronze,
    customers,
    gold,
    history,
    labels,
    lifetimes,
    portfolio,
    quality,
    rules,
    segments,
    silver,
)
from tests.helpers import assert_same_rows, duck

CASES = {
    "loan_delinquency": (portfolio.loan_delinquency, portfolio.LOAN_DELINQUENCY_SQL),
    "portfolio_monthly_summary": (portfolio.portfolio_monthly_summary, portfolio.PORTFOLIO_MONTHLY_SUMMARY_SQL),
    "dpd_bucket_distribution": (portfolio.dpd_bucket_distribution, portfolio.DPD_BUCKET_DISTRIBUTION_SQL),
    "vintage_delinquency_curve": (portfolio.vintage_delinquency_curve, portfolio.VINTAGE_DELINQUENCY_CURVE_SQL),
    "roll_rate_matrix": (portfolio.roll_rate_matrix, portfolio.ROLL_RATE_MATRIX_SQL),
    "customer_worst_dpd": (portfolio.customer_worst_dpd, portfolio.CUSTOMER_WORST_DPD_SQL),
    "normalize_dates": (rules.normalize_dates, rules.NORMALIZE_DATES_SQL),
    "coerce_dates": (rules.coerce_dates, rules.COERCE_DATES_SQL),
    "clean_text": (rules.clean_text, rules.CLEAN_TEXT_SQL),
    "clean_underscores": (rules.clean_underscores, rules.CLEAN_UNDERSCORES_SQL),
    "coerce_numeric": (rules.coerce_numeric_report, rules.COERCE_NUMERIC_SQL),
    "label_distribution": (quality.label_distribution, quality.LABEL_DISTRIBUTION_SQL),
    "class_balance_by_month": (quality.class_balance_by_month, quality.CLASS_BALANCE_BY_MONTH_SQL),
    "duplicate_key_count": (quality.duplicate_key_count, quality.DUPLICATE_KEY_COUNT_SQL),
    "exact_duplicate_rows": (quality.exact_duplicate_rows, quality.EXACT_DUPLICATE_ROWS_SQL),
    "late_arrivals": (quality.late_arrivals, quality.LATE_ARRIVALS_SQL),
    "rejected_rows_quarantine": (quality.rejected_rows_quarantine, quality.REJECTED_ROWS_QUARANTINE_SQL),
    "label_loan_integrity": (quality.label_loan_integrity, quality.LABEL_LOAN_INTEGRITY_SQL),
    "clickstream_gaps": (quality.clickstream_gaps, quality.CLICKSTREAM_GAPS_SQL),
    "label_store_load": (gold.label_store_load, gold.LABEL_STORE_LOAD_SQL),
    "label_coverage": (gold.label_coverage, gold.LABEL_COVERAGE_SQL),
    "ssn_shared_customers": (customers.ssn_shared_customers, customers.SSN_SHARED_CUSTOMERS_SQL),
    "loan_type_mentions": (customers.loan_type_mentions, customers.LOAN_TYPE_MENTIONS_SQL),
    "customer_profile_latest": (customers.customer_profile_latest, customers.CUSTOMER_PROFILE_LATEST_SQL),
    "id_collisions": (quality.id_collisions, quality.ID_COLLISIONS_SQL),
    "attribute_validation": (quality.attribute_validation, quality.ATTRIBUTE_VALIDATION_SQL),
    "null_profile": (quality.null_profile, quality.NULL_PROFILE_SQL),
    "feature_coverage": (gold.feature_coverage, gold.FEATURE_COVERAGE_SQL),
    "balance_rollforward": (portfolio.balance_rollforward, portfolio.BALANCE_ROLLFORWARD_SQL),
    "label_store_build": (labels.label_store_build, labels.LABEL_STORE_BUILD_SQL),
    "loan_history_features": (history.loan_history_features, history.LOAN_HISTORY_FEATURES_SQL),
    "time_to_default_curve": (lifetimes.time_to_default_curve, lifetimes.TIME_TO_DEFAULT_CURVE_SQL),
    "arrears_episodes": (lifetimes.arrears_episodes, lifetimes.ARREARS_EPISODES_SQL),
    "loan_gap_overlap": (lifetimes.loan_gap_overlap, lifetimes.LOAN_GAP_OVERLAP_SQL),
    "portfolio_cube": (segments.portfolio_cube, segments.PORTFOLIO_CUBE_SQL),
    "conflicting_duplicates": (quality.conflicting_duplicates, quality.CONFLICTING_DUPLICATES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    result = job(spark, folder)
    assert_same_rows(result, duck(folder).execute(sql).fetchall())


LAYER_CASES = {
    "bronze_loan_daily": (bronze.bronze_loan_daily, bronze.BRONZE_LOAN_DAILY_SQL),
    "bronze_feature_clickstream": (bronze.bronze_feature_clickstream, bronze.BRONZE_FEATURE_CLICKSTREAM_SQL),
    "bronze_feature_attributes": (bronze.bronze_feature_attributes, bronze.BRONZE_FEATURE_ATTRIBUTES_SQL),
    "bronze_feature_financials": (bronze.bronze_feature_financials, bronze.BRONZE_FEATURE_FINANCIALS_SQL),
    "silver_loan_daily": (silver.silver_loan_daily, silver.SILVER_LOAN_DAILY_SQL),
}


@pytest.mark.parametrize("name", sorted(LAYER_CASES))
def test_layer_table_matches_reference_sql(spark, folder, name):
    job, sql = LAYER_CASES[name]
    result = job(spark, folder)
    assert_same_rows(result, duck(folder).execute(sql).fetchall())
