"""Loads, table merges and streams against their DuckDB statements."""

import pytest

from shoplens.plans import loads as L
from shoplens.plans import stream_reports as SR
from shoplens.plans import table_updates as U
from tests.oracle import assert_same, duck, rows_of_spark

CASES = {
    "upsert_user_ad_clicks": (U.upsert_user_ad_clicks, U.UPSERT_USER_AD_CLICKS_SQL),
    "accepted_user_ad_counts": (U.accepted_user_ad_counts, U.ACCEPTED_USER_AD_COUNTS_SQL),
    "upsert_ad_stat": (U.upsert_ad_stat, U.UPSERT_AD_STAT_SQL),
    "upsert_ad_click_trend": (U.upsert_ad_click_trend, U.UPSERT_AD_CLICK_TREND_SQL),
    "replace_province_top3": (U.replace_province_top3, U.REPLACE_PROVINCE_TOP3_SQL),
    "extend_blacklist": (U.extend_blacklist, U.EXTEND_BLACKLIST_SQL),
    "action_rejects": (L.action_rejects, L.ACTION_REJECTS_SQL),
    "ingest_user_actions": (L.ingest_user_actions, L.INGEST_USER_ACTIONS_SQL),
    "daily_action_load": (L.daily_action_load, L.DAILY_ACTION_LOAD_SQL),
    "load_users": (L.load_users, L.LOAD_USERS_SQL),
    "stream_city_ad_totals": (SR.stream_city_ad_totals, SR.STREAM_CITY_AD_TOTALS_SQL),
    "stream_ad_minute_clicks": (SR.stream_ad_minute_clicks, SR.STREAM_AD_MINUTE_CLICKS_SQL),
    "stream_user_ad_daily_clicks": (SR.stream_user_ad_daily_clicks, U.UPSERT_USER_AD_CLICKS_SQL),
    "stream_province_top_ads": (SR.stream_province_top_ads, SR.STREAM_PROVINCE_TOP_ADS_SQL),
    "ad_stream_job": (SR.ad_stream_job, U.R.CITY_AD_TOTALS_SQL),
    "stream_blacklist": (SR.stream_blacklist, U.R.BLACKLIST_USERS_SQL),
    "ad_live_tables": (SR.ad_live_tables, SR.AD_LIVE_TABLES_SQL),
    "ad_stream_manual_bans": (SR.ad_stream_manual_bans, SR.AD_STREAM_MANUAL_BANS_SQL),
    "ad_stream_upkeep": (SR.ad_stream_upkeep, SR.AD_STREAM_UPKEEP_SQL),
    "stream_late_click_report": (SR.stream_late_click_report, SR.STREAM_LATE_CLICK_REPORT_SQL),
}


@pytest.fixture(scope="module")
def con(sf_check):
    return duck(sf_check)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_check, con, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf_check), con, sql, name)


def test_merges_add_up_and_repeats_change_nothing(spark, sf_small, tmp_path):
    def total(rows):
        return rows.selectExpr("coalesce(sum(click_count), 0)").first()[0]

    root = str(tmp_path)
    new = total(U.R.user_ad_daily_clicks(spark, sf_small))
    before = total(U.read_table(spark, sf_small, "ad_user_click_count"))
    for run, times in ((1, 1), (1, 1), (2, 2), (1, 2)):
        assert total(U.upsert_user_ad_clicks(spark, sf_small, root, run)) == before + times * new
    assert new > 0 and total(U.open_merged(spark, root, "ad_user_click_count").read("ad_user_click_count")) == before + 2 * new
    # New totals replace the old ones, so a further run leaves them as they are.
    first = rows_of_spark(U.upsert_ad_stat(spark, sf_small, tables_root=root))
    assert first == rows_of_spark(U.upsert_ad_stat(spark, sf_small, tables_root=root))
    assert U.extend_blacklist(spark, sf_small, tables_root=root).count() == \
        U.extend_blacklist(spark, sf_small, tables_root=root).distinct().count()
