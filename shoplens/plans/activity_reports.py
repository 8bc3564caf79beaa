"""Shop activity reports over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import activity as V
from shoplens.operators.sessions import session_summary
from shoplens.plans.session_reports import CLEAN_ACTIONS_CTE, SESSIONS_CTE
from shoplens.sources.actions import actions_in_date_range


def user_session_profile(spark: SparkSession, root: str) -> DataFrame:
    return V.user_session_profile(session_summary(actions_in_date_range(spark, root)))


def keyword_search_counts(spark: SparkSession, root: str) -> DataFrame:
    return V.keyword_search_counts(actions_in_date_range(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return V.daily_active_users(actions_in_date_range(spark, root))


# DuckDB SQL stating what the activity reports return over the clean actions
# of 2026-03-01 to 2026-03-28.
USER_SESSION_PROFILE_SQL = "WITH " + SESSIONS_CTE + r"""
SELECT user_id, count(*) AS session_count, CAST(sum(step_length) AS BIGINT) AS total_steps,
       CAST(sum(visit_length) AS BIGINT) AS total_visit_seconds, min(start_time) AS first_start,
       max(start_time) AS last_start
FROM sessions GROUP BY user_id"""
KEYWORD_SEARCH_COUNTS_SQL = "WITH " + CLEAN_ACTIONS_CTE + r"""
SELECT search_keyword, count(*) AS search_count, count(DISTINCT session_id) AS session_count
FROM clean WHERE search_keyword IS NOT NULL AND search_keyword <> '' GROUP BY search_keyword"""
DAILY_ACTIVE_USERS_SQL = "WITH " + CLEAN_ACTIONS_CTE + r"""
SELECT CAST(action_time AS DATE) AS activity_date, count(DISTINCT user_id) AS user_count,
       count(DISTINCT session_id) AS session_count, count(*) AS action_count
FROM clean GROUP BY 1"""
