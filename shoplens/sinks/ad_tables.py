"""The stored ad report tables, read into typed form.

The counters and the trend keep days as ``yyyyMMdd`` and the trend keeps hour
and minute as two-digit text; the totals and the top-ads table keep days as
``yyyy-MM-dd``.  Typed rows use ``date`` and integer hour and minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import parse_day


def counters_from_stored(stored: DataFrame) -> DataFrame:
    return stored.select(parse_day(F.col("date"), "yyyyMMdd").alias("date"),
                         "user_id", "ad_id", "click_count")


def ad_stat_from_stored(stored: DataFrame) -> DataFrame:
    return stored.select(parse_day(F.col("date")).alias("date"),
                         "province", "city", "ad_id", "click_count")


def top3_from_stored(stored: DataFrame) -> DataFrame:
    return stored.select(parse_day(F.col("date")).alias("date"),
                         "province", "ad_id", "click_count")


def trend_from_stored(stored: DataFrame) -> DataFrame:
    return stored.select(parse_day(F.col("date"), "yyyyMMdd").alias("date"),
                         F.col("hour").try_cast("int").alias("hour"),
                         F.col("minute").try_cast("int").alias("minute"),
                         "ad_id", "click_count")
