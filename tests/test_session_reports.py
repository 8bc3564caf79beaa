"""Session reports against their DuckDB statements at sf0.01."""

import pytest

from shoplens.plans import session_reports as R
from tests.oracle import assert_same, duck

CASES = {
    "actions_in_date_range": (R.actions_in_date_range, R.ACTIONS_IN_DATE_RANGE_SQL),
    "session_summary": (R.session_summary, R.SESSION_SUMMARY_SQL),
    "sessions_with_users": (R.sessions_with_users, R.SESSIONS_WITH_USERS_SQL),
    "filter_sessions": (R.filter_sessions, R.FILTER_SESSIONS_SQL),
    "sessions_by_profile": (R.sessions_by_profile, R.SESSIONS_BY_PROFILE_SQL),
    "sessions_by_keywords": (R.sessions_by_keywords, R.SESSIONS_BY_KEYWORDS_SQL),
    "sessions_by_categories": (R.sessions_by_categories, R.SESSIONS_BY_CATEGORIES_SQL),
    "visit_length_histogram": (R.visit_length_histogram, R.VISIT_LENGTH_HISTOGRAM_SQL),
    "step_length_histogram": (R.step_length_histogram, R.STEP_LENGTH_HISTOGRAM_SQL),
    "session_ratios": (R.session_ratios, R.SESSION_RATIOS_SQL),
    "session_ratios_by_day": (R.session_ratios_by_day, R.SESSION_RATIOS_BY_DAY_SQL),
    "sessions_per_hour": (R.sessions_per_hour, R.SESSIONS_PER_HOUR_SQL),
    "sample_quotas": (R.sample_quotas, R.SAMPLE_QUOTAS_SQL),
    "active_categories": (R.active_categories, R.ACTIVE_CATEGORIES_SQL),
    "category_clicks": (R.category_clicks, R.CATEGORY_CLICKS_SQL),
    "category_orders": (R.category_orders, R.CATEGORY_ORDERS_SQL),
    "category_payments": (R.category_payments, R.CATEGORY_PAYMENTS_SQL),
    "category_counts": (R.category_counts, R.CATEGORY_COUNTS_SQL),
    "top_categories": (R.top_categories, R.TOP_CATEGORIES_SQL),
    "session_category_clicks": (R.session_category_clicks, R.SESSION_CATEGORY_CLICKS_SQL),
    "top_sessions_per_category": (R.top_sessions_per_category, R.TOP_SESSIONS_PER_CATEGORY_SQL),
}


@pytest.fixture(scope="module")
def con(sf_check):
    return duck(sf_check)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_check, con, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf_check), con, sql, name)
