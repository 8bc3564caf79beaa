"""The shop's action log: typing, cleaning and the date-range scan.

Raw rows carry strings for days, times and id lists.  The clean actions every
batch report starts from keep rows whose day and time are valid, drop exact
repeats, and type the columns: ``action_time`` becomes a timestamp, click ids
of -1 become null and id lists become ``array<bigint>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import id_list, missing_as_null, parse_action_time, parse_day
from shoplens.params import DateRange
from shoplens.schemas import USER_VISIT_ACTION
from shoplens.sources.tables import read_table

RAW_COLUMNS = [f.name for f in USER_VISIT_ACTION.fields]
ID_LISTS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def read_raw_actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_visit_action")


def _in_range(raw: DataFrame, dates: DateRange) -> DataFrame:
    # String bounds on the yyyy-MM-dd day column reach the Parquet scan as
    # pushed filters (row-group pruning, or partition pruning once the log is
    # stored partitioned by day); validity is checked after.
    day = F.col("date")
    if dates.start_date:
        raw = raw.where(day >= F.lit(dates.start_date))
    if dates.end_date:
        raw = raw.where(day <= F.lit(dates.end_date))
    return raw


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Exact repeated rows collapsed into one.

    The shuffle hashes the whole row, so the rows of a busy session or user
    spread over all tasks, and copies collapse in each map task before the
    shuffle, so even a row copied many times sends one row per task.  Later
    per-session work aggregates with its own map-side partial step, or lets
    adaptive execution split a skewed join partition."""
    return raw.dropDuplicates()


def type_actions(raw: DataFrame) -> DataFrame:
    """Typed columns of raw actions; invalid days and times become null."""
    return raw.select(
        parse_day(F.col("date")).alias("date"),
        "user_id",
        "session_id",
        "page_id",
        parse_action_time(F.col("action_time")).alias("action_time"),
        "search_keyword",
        missing_as_null(F.col("click_category_id")).alias("click_category_id"),
        missing_as_null(F.col("click_product_id")).alias("click_product_id"),
        *[id_list(F.col(c)).alias(c) for c in ID_LISTS],
        "city_id",
    )


def clean_actions(raw: DataFrame, dates: DateRange = DateRange()) -> DataFrame:
    """Clean, typed actions whose day partition lies in the inclusive range.

    Exact repeated rows count once; rows with an unreadable ``action_time``
    or day are left out.  Sessions crossing the range edge are cut."""
    typed = type_actions(distinct_rows(_in_range(raw, dates)))
    return typed.where(F.col("date").isNotNull() & F.col("action_time").isNotNull())


def actions_in_date_range(spark: SparkSession, root: str,
                          dates: DateRange = DateRange()) -> DataFrame:
    return clean_actions(read_raw_actions(spark, root), dates)


def is_unreadable() -> Column:
    """Whether a raw row's day or time is not valid."""
    return parse_day(F.col("date")).isNull() | parse_action_time(F.col("action_time")).isNull()


def action_rejects(raw: DataFrame) -> DataFrame:
    """Distinct raw rows whose day is not a valid ``yyyy-MM-dd`` date or whose
    time is not a valid ``yyyy-MM-dd H:mm:ss`` time, copied unchanged."""
    return raw.where(is_unreadable()).dropDuplicates()
