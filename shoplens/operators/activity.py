"""Shop activity reports: per-user session profiles, keyword use and daily
active users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_session_profile(sessions: DataFrame) -> DataFrame:
    """Per user (the smallest user id of each session): sessions, actions,
    seconds on site and the first and last session start."""
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum("step_length").cast("bigint").alias("total_steps"),
        F.sum("visit_length").cast("bigint").alias("total_visit_seconds"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def keyword_search_counts(actions: DataFrame) -> DataFrame:
    """Searches and distinct searching sessions per exact keyword (neither null
    nor empty; case, spaces and Unicode form matter).

    Distinct sessions are counted by first collapsing (keyword, session) in a
    partial aggregate, so a popular keyword never gathers its session set
    in one task."""
    kw = actions.where(F.col("search_keyword").isNotNull() & (F.col("search_keyword") != ""))
    per_session = kw.groupBy("search_keyword", "session_id").agg(F.count(F.lit(1)).alias("n"))
    return per_session.groupBy("search_keyword").agg(
        F.sum("n").cast("bigint").alias("search_count"),
        F.count(F.lit(1)).alias("session_count"),
    )


def daily_active_users(actions: DataFrame) -> DataFrame:
    """Per UTC day of action time: distinct users, distinct sessions, actions.
    Distinct counts are exact (no sketches)."""
    day = F.to_date("action_time").alias("activity_date")
    return actions.groupBy(day).agg(
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("session_id").alias("session_count"),
        F.count(F.lit(1)).alias("action_count"),
    )
