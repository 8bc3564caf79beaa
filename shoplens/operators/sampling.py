"""The time-stratified session sample.

Sessions are drawn from each (start date, start hour) in proportion to that
hour's share of its day: ``per_day = N div days`` and an hour's quota is
``least(hour_n, hour_n * per_day div day_n)``, in integers.  Remainders are not
handed out, so the sample can hold fewer than N sessions.  Within an hour the
sessions with the smallest seeded hash are taken, which is a uniform draw
without replacement that the same seed reproduces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import integer_div

SAMPLE_COLUMNS = ["session_id", "start_time", "search_keywords", "click_category_ids"]


def sessions_per_hour(sessions: DataFrame) -> DataFrame:
    """Sessions starting in each (date, hour), with the count of their day.

    The result has one row per hour that holds a session, so it is bounded
    by 24 rows per day of data; the day totals are a window over it."""
    per_hour = (sessions
                .groupBy(F.to_date("start_time").alias("date"),
                         F.hour("start_time").alias("hour"))
                .agg(F.count(F.lit(1)).alias("session_count")))
    return per_hour.withColumn(
        "day_session_count", F.sum("session_count").over(Window.partitionBy("date")))


def sample_quotas(per_hour: DataFrame, sample_size: int = 100) -> DataFrame:
    """How many sessions to draw from each (date, hour).

    ``per_hour`` holds at most 24 rows per day, so counting its days with an
    unpartitioned window moves only that small table to one task."""
    days = F.size(F.collect_set("date").over(Window.partitionBy()))
    per_day = integer_div(F.lit(sample_size), days)
    quota = F.least(
        F.col("session_count").cast("decimal(38,0)"),
        integer_div(F.col("session_count") * per_day, F.col("day_session_count")),
    ).cast("bigint")
    return per_hour.select("date", "hour", "session_count", "day_session_count",
                           quota.alias("quota"))


def session_sample(sessions: DataFrame, sample_size: int = 100, seed: int = 42) -> DataFrame:
    """Exactly ``quota`` distinct sessions from each (date, hour).

    Each session gets a seeded md5 rank key.  The per-hour ranking carries the
    literal bound ``sample_size`` (no quota can exceed it), so Spark plans a
    group limit that keeps at most that many candidates per hour in each task
    before the shuffle; a busy hour never reaches one task whole.  The quota
    table has one row per hour of data and is broadcast."""
    keyed = sessions.select(
        *SAMPLE_COLUMNS,
        F.to_date("start_time").alias("date"),
        F.hour("start_time").alias("hour"),
        F.md5(F.concat(F.lit(f"{seed}:"), F.col("session_id"))).alias("_draw"),
    )
    ranked = keyed.withColumn(
        "_rank", F.row_number().over(
            Window.partitionBy("date", "hour").orderBy("_draw", "session_id")))
    candidates = ranked.where(F.col("_rank") <= F.lit(sample_size))
    quotas = sample_quotas(sessions_per_hour(sessions), sample_size)
    return (candidates
            .join(F.broadcast(quotas.select("date", "hour", "quota")), ["date", "hour"])
            .where(F.col("_rank") <= F.col("quota"))
            .select(*SAMPLE_COLUMNS))
