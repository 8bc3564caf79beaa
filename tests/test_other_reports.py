"""Page, area, activity and ad reports against their DuckDB statements."""

import pytest

from shoplens.plans import activity_reports as V
from shoplens.plans import ad_reports as D
from shoplens.plans import area_reports as A
from shoplens.plans import journey_reports as J
from shoplens.plans import page_reports as P
from tests.oracle import assert_same, duck

CASES = {
    "page_transitions": (P.page_transitions, P.PAGE_TRANSITIONS_SQL),
    "page_transition_counts": (P.page_transition_counts, P.PAGE_TRANSITION_COUNTS_SQL),
    "entry_page_views": (P.entry_page_views, P.ENTRY_PAGE_VIEWS_SQL),
    "page_conversion_rates": (P.page_conversion_rates, P.PAGE_CONVERSION_RATES_SQL),
    "conversion_summary": (P.conversion_summary, P.CONVERSION_SUMMARY_SQL),
    "page_conversion_by_day": (P.page_conversion_by_day, P.PAGE_CONVERSION_BY_DAY_SQL),
    "multi_flow_conversion": (P.multi_flow_conversion, P.MULTI_FLOW_CONVERSION_SQL),
    "product_clicks": (A.product_clicks, A.PRODUCT_CLICKS_SQL),
    "clicks_with_area": (A.clicks_with_area, A.CLICKS_WITH_AREA_SQL),
    "area_product_clicks": (A.area_product_clicks, A.AREA_PRODUCT_CLICKS_SQL),
    "area_products": (A.area_products, A.AREA_PRODUCTS_SQL),
    "area_top_products": (A.area_top_products, A.AREA_TOP_PRODUCTS_SQL),
    "area_top_products_by_day": (A.area_top_products_by_day, A.AREA_TOP_PRODUCTS_BY_DAY_SQL),
    "product_status": (A.product_status, A.PRODUCT_STATUS_SQL),
    "area_levels": (A.area_levels, A.AREA_LEVELS_SQL),
    "city_labels": (A.city_labels, A.CITY_LABELS_SQL),
    "top_categories_by_area": (A.top_categories_by_area, A.TOP_CATEGORIES_BY_AREA_SQL),
    "user_session_profile": (V.user_session_profile, V.USER_SESSION_PROFILE_SQL),
    "keyword_search_counts": (V.keyword_search_counts, V.KEYWORD_SEARCH_COUNTS_SQL),
    "daily_active_users": (V.daily_active_users, V.DAILY_ACTIVE_USERS_SQL),
    "parse_ad_log": (D.parse_ad_log, D.PARSE_AD_LOG_SQL),
    "ad_log_rejects": (D.ad_log_rejects, D.AD_LOG_REJECTS_SQL),
    "ad_click_time_buckets": (D.ad_click_time_buckets, D.AD_CLICK_TIME_BUCKETS_SQL),
    "drop_blacklisted": (D.drop_blacklisted, D.DROP_BLACKLISTED_SQL),
    "user_ad_daily_clicks": (D.user_ad_daily_clicks, D.USER_AD_DAILY_CLICKS_SQL),
    "blacklist_users": (D.blacklist_users, D.BLACKLIST_USERS_SQL),
    "accepted_ad_clicks": (D.accepted_ad_clicks, D.ACCEPTED_AD_CLICKS_SQL),
    "city_ad_totals": (D.city_ad_totals, D.CITY_AD_TOTALS_SQL),
    "province_ad_totals": (D.province_ad_totals, D.PROVINCE_AD_TOTALS_SQL),
    "province_top_ads": (D.province_top_ads, D.PROVINCE_TOP_ADS_SQL),
    "ad_minute_clicks": (D.ad_minute_clicks, D.AD_MINUTE_CLICKS_SQL),
    "ad_last_hour_trend": (D.ad_last_hour_trend, D.AD_LAST_HOUR_TREND_SQL),
    "ad_hourly_clicks": (D.ad_hourly_clicks, D.AD_HOURLY_CLICKS_SQL),
    "province_ad_share": (D.province_ad_share, D.PROVINCE_AD_SHARE_SQL),
    "user_ad_click_history": (D.user_ad_click_history, D.USER_AD_CLICK_HISTORY_SQL),
    "category_funnel": (J.category_funnel, J.CATEGORY_FUNNEL_SQL),
    "products_bought_together": (J.products_bought_together, J.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "session_page_paths": (J.session_page_paths, J.SESSION_PAGE_PATHS_SQL),
    "user_retention": (J.user_retention, J.USER_RETENTION_SQL),
    "unpaid_orders": (J.unpaid_orders, J.UNPAID_ORDERS_SQL),
    "search_outcomes": (J.search_outcomes, J.SEARCH_OUTCOMES_SQL),
    "ad_purchase_report": (J.ad_purchase_report, J.AD_PURCHASE_REPORT_SQL),
}


@pytest.fixture(scope="module")
def con(sf_check):
    return duck(sf_check)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_check, con, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf_check), con, sql, name)
