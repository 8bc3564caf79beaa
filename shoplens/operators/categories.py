"""What sessions do, in one row each, and the popularity of categories within
the filtered sessions.

Clicks, orders and payments are read on every action: the click id once, and
each element of the order and payment lists once, repeats included.  Whether a
session passes the filter is known only once all of it was seen, so one pass
over the log sums up every session together with its counts per category, and
the filter and all category reports then read these rows, not the log again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.sessions import SUMMARY_COLUMNS

COUNT_COLUMNS = ["category_id", "click_count", "order_count", "pay_count"]


def actions_of_sessions(actions: DataFrame, sessions: DataFrame) -> DataFrame:
    """The actions whose session is among ``sessions`` (a semi-join)."""
    return actions.join(sessions.select("session_id"), "session_id", "left_semi")


def _tagged(ids: Column, kind: str) -> Column:
    some = F.coalesce(ids, F.array().cast("array<bigint>"))
    return F.transform(some, lambda x: F.struct(x.alias("category_id"), F.lit(kind).alias("kind")))


def _events_of_action() -> Column:
    click = F.filter(F.array("click_category_id"), lambda x: x.isNotNull())
    return F.concat(_tagged(click, "click"), _tagged(F.col("order_category_ids"), "order"),
                    _tagged(F.col("pay_category_ids"), "pay"))


def category_events(actions: DataFrame, *keep: str) -> DataFrame:
    """One row per (category_id, kind) occurrence, kind being click, order or
    pay, with the ``keep`` columns of its action."""
    return actions.select(*keep, F.inline(_events_of_action()))


def _kind_counts() -> list[Column]:
    kind = F.col("kind")
    return [F.count_if(kind == "click").alias("click_count"),
            F.count_if(kind == "order").alias("order_count"),
            F.count_if(kind == "pay").alias("pay_count")]


def session_activity(actions: DataFrame) -> DataFrame:
    """The columns of ``session_summary`` and ``categories``: the session's
    click, order and payment counts of each category that occurs in it.

    Each action gives one row for itself, without a category, and one per
    category event.  They are added up per session and category first, so a
    busy session reaches the task that completes it as one row per category."""
    visit = F.array(F.struct(F.lit(None).cast("bigint").alias("category_id"), F.lit("visit").alias("kind")))
    events = actions.select("session_id", "user_id", "action_time", "search_keyword",
                            F.inline(F.concat(visit, _events_of_action())))
    is_visit, keyword = F.col("kind") == "visit", F.col("search_keyword")
    parts = events.groupBy("session_id", "category_id").agg(
        F.min("user_id").alias("user_id"), F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"), F.count_if(is_visit).alias("steps"),
        F.collect_set(F.when(is_visit & (keyword != ""), keyword)).alias("keywords"), *_kind_counts())
    category = F.col("category_id")
    whole = parts.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"), F.sum("steps").alias("step_length"),
        F.array_sort(F.flatten(F.collect_list("keywords"))).alias("search_keywords"),
        F.array_sort(F.collect_list(F.when(F.col("click_count") > 0, category))).alias("click_category_ids"),
        F.collect_list(F.when(category.isNotNull(), F.struct(*COUNT_COLUMNS))).alias("categories"))
    return (whole.withColumn("visit_length", F.unix_seconds("end_time") - F.unix_seconds("start_time"))
            .select(*SUMMARY_COLUMNS, "categories"))


def session_categories(sessions: DataFrame) -> DataFrame:
    """The category counts of each session of :func:`session_activity`."""
    return sessions.select("session_id", F.inline("categories"))


def category_counts(sessions: DataFrame) -> DataFrame:
    """Click, order and payment counts of every category that occurs."""
    return session_categories(sessions).groupBy("category_id").agg(
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS[1:]])


def counted(counts: DataFrame, column: str) -> DataFrame:
    """The categories for which one of the three counts is not zero, with it."""
    return counts.where(F.col(column) > 0).select("category_id", column)


def top_categories(counts: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` categories by clicks, orders, payments (descending),
    then id.  Planned as a per-task top-k followed by one merge of at most
    ``k`` rows per task."""
    order = [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"),
             F.asc("category_id")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      *COUNT_COLUMNS)


def session_category_clicks(sessions: DataFrame, top: DataFrame) -> DataFrame:
    """Clicks per (category, session) on the top categories.  ``top`` holds at
    most k rows, so it is broadcast."""
    clicks = session_categories(sessions).where(F.col("click_count") > 0)
    return (clicks.join(F.broadcast(top.select("category_id")), "category_id", "left_semi")
            .select("category_id", "session_id", "click_count"))


def top_sessions_per_category(clicks: DataFrame, k: int = 10) -> DataFrame:
    """For each category, the ``k`` sessions with most clicks (ties by id).
    The literal bound lets Spark keep k rows per category in each task before
    the shuffle, so a popular category does not reach one task whole."""
    w = Window.partitionBy("category_id").orderBy(F.desc("click_count"), F.asc("session_id"))
    return (clicks.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.lit(k))
            .select("category_id", "rank", "session_id", "click_count"))


def top_categories_by_area(actions: DataFrame, cities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular categories of each area.  Spark broadcasts the
    cities when their measured size is under the broadcast threshold; actions of null or unknown cities are
    dropped and a null area is one area."""
    located = actions.join(cities.select("city_id", "area"), "city_id")
    counted = category_events(located, "area").groupBy("area", "category_id").agg(*_kind_counts())
    w = Window.partitionBy("area").orderBy(
        F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id"))
    return (counted.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.lit(k))
            .select("area", "rank", *COUNT_COLUMNS))
