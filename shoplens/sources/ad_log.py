"""The raw ad-click log: one text record per click, as read off the queue.

A record's value is ``event_ms province city user_id ad_id`` separated by
single spaces.  Valid records become typed clicks tagged with the 5-second
micro-batch they arrived in; the rest go to a rejects output so that a bad
line never fails a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.timekeys import micro_batch_id
from shoplens.sources.tables import read_table

DIGITS = r"^[0-9]+\z"
#: The end of the year 9999, in epoch milliseconds.
LAST_TIME = 253402300799999

CLICK_COLUMNS = ["log_offset", "arrival_time", "event_time", "province", "city",
                 "user_id", "ad_id", "batch_id"]


def read_ad_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ad_click_log")


def _fields(value: Column) -> Column:
    return F.split(value, " ", -1)


def _long_field(fields: Column, i: int) -> Column:
    f = F.get(fields, i)
    return F.when(f.rlike(DIGITS), f.try_cast("bigint"))


def valid_record(value: Column) -> Column:
    """Exactly five single-space separated fields; the first, fourth and fifth
    are decimal digits that fit a long, the second and third not empty, and the
    time lies before the year 10000.  Nothing is trimmed."""
    fields = _fields(value)
    return (
        value.isNotNull()
        & (F.size(fields) == 5)
        & F.coalesce(_long_field(fields, 0) <= LAST_TIME, F.lit(False))
        & (F.length(F.get(fields, 1)) > 0)
        & (F.length(F.get(fields, 2)) > 0)
        & _long_field(fields, 3).isNotNull()
        & _long_field(fields, 4).isNotNull()
    )


def parse_records(log: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Typed clicks of the valid records of ``log``, without de-duplication."""
    fields = _fields(F.col("value"))
    return log.where(valid_record(F.col("value"))).select(
        "log_offset",
        "arrival_time",
        F.timestamp_millis(_long_field(fields, 0)).alias("event_time"),
        F.get(fields, 1).alias("province"),
        F.get(fields, 2).alias("city"),
        _long_field(fields, 3).alias("user_id"),
        _long_field(fields, 4).alias("ad_id"),
        micro_batch_id(F.col("arrival_time"), batch_seconds).alias("batch_id"),
    )


def reject_records(log: DataFrame) -> DataFrame:
    """Records that cannot be parsed, copied unchanged."""
    return log.where(~valid_record(F.col("value"))).select(
        "log_offset", "log_partition", "arrival_time", "value")


def typed_records(log: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Every record of ``log`` once, whether it is ``valid``, and its fields if so.

    For readers that need the clicks several times and the rejects too: kept in
    this form, a text is taken apart only once.  Only a reject keeps its text."""
    fields, valid = _fields(F.col("value")), valid_record(F.col("value"))
    return log.select(
        "log_offset", "log_partition", "arrival_time",
        valid.alias("valid"),
        F.when(valid, F.timestamp_millis(_long_field(fields, 0))).alias("event_time"),
        F.when(valid, F.get(fields, 1)).alias("province"),
        F.when(valid, F.get(fields, 2)).alias("city"),
        F.when(valid, _long_field(fields, 3)).alias("user_id"),
        F.when(valid, _long_field(fields, 4)).alias("ad_id"),
        micro_batch_id(F.col("arrival_time"), batch_seconds).alias("batch_id"),
        F.when(~valid, F.col("value")).alias("value"),
    )


def parse_ad_log(log: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """One typed click per valid record; a record delivered twice (same
    log_offset, same content) counts once.  Late clicks are kept."""
    return parse_records(log.dropDuplicates(["log_offset"]), batch_seconds)


def ad_log_rejects(log: DataFrame) -> DataFrame:
    """One row per distinct log_offset whose record is invalid."""
    return reject_records(log.dropDuplicates(["log_offset"]))
