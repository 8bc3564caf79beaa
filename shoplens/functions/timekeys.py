"""Time keys of event tables, all in the session time zone (UTC)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def micro_batch_id(arrival_time: Column, batch_seconds: int = 5) -> Column:
    """The micro-batch a record arrives in: epoch seconds of arrival divided
    by the batch length, floored."""
    return F.floor(F.unix_micros(arrival_time) / F.lit(batch_seconds * 1_000_000)).cast("bigint")


def with_time_buckets(df: DataFrame, ts: str = "event_time") -> DataFrame:
    """Adds the day, day key, date-hour, hour, minute key and minute start of
    a timestamp column; hours and minutes are zero-padded in the text keys."""
    t = F.col(ts)
    return df.select(
        "*",
        F.to_date(t).alias("event_date"),
        F.date_format(t, "yyyyMMdd").alias("date_key"),
        F.date_format(t, "yyyy-MM-dd_HH").alias("date_hour"),
        F.hour(t).alias("hour"),
        F.date_format(t, "yyyyMMddHHmm").alias("minute_key"),
        F.date_trunc("minute", t).alias("minute_start"),
    )
