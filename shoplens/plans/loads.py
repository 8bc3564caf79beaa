"""Loading the raw shop tables into typed tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.config import new_work_dir
from shoplens.params import ALL_DATES
from shoplens.plans.session_reports import CLEAN_ACTIONS_CTE
from shoplens.schemas import USER_INFO
from shoplens.sinks.files import SharedFiles
from shoplens.sinks.tables import append_report, replace_table
from shoplens.sources import actions as A
from shoplens.sources.dimensions import distinct_users
from shoplens.sources.tables import read_table

CLEAN_ACTIONS_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.TimestampType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    *[T.StructField(c, T.ArrayType(T.LongType())) for c in A.ID_LISTS],
    T.StructField("city_id", T.LongType()),
])


def action_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw action rows that cannot be typed, copied unchanged."""
    return A.action_rejects(A.read_raw_actions(spark, root))


def ingest_user_actions(spark: SparkSession, root: str, out: str | None = None,
                        rejects_out: str | None = None) -> DataFrame:
    """Writes the clean actions (any date) as a table partitioned by day,
    replacing the old table, and the unreadable rows to a rejects table.

    The rebalance hint lets adaptive execution cut each day into tasks of the
    advisory size, so a busy day is written by many tasks and no task writes
    a file for every day.  Returns the written table."""
    raw = A.read_raw_actions(spark, root)
    path = out or new_work_dir(spark, "user_visit_action")
    clean = A.clean_actions(raw, ALL_DATES)
    replace_table(clean.hint("rebalance", "date"), path, ["date"])
    replace_table(A.action_rejects(raw), rejects_out or f"{path}_rejects")
    cols = [f.name for f in CLEAN_ACTIONS_SCHEMA.fields]
    return spark.read.schema(CLEAN_ACTIONS_SCHEMA).parquet(path).select(*cols)


def _replace_days(rows: DataFrame, path: str, column: str, days: Sequence[str]) -> None:
    """Replaces the partitions of ``days`` in the table at ``path`` by ``rows``.

    Spark puts the new partitions in place once all are written.  Days that had
    rows and have none now become empty."""
    (rows.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
    kept = {row[0] for row in rows.select(F.col(column).cast("string")).distinct().collect()}
    there = set(SharedFiles(rows.sparkSession, path).names(""))
    for day in days:
        if day not in kept and f"{column}={day}" in there:
            rows.limit(0).drop(column).write.mode("overwrite").parquet(f"{path}/{column}={day}")


def daily_action_load(spark: SparkSession, root: str, dates: Sequence[str] | None = None,
                      out: str | None = None) -> DataFrame:
    """Loads the raw actions filed under ``dates`` (by default all) into the typed
    table at ``out``, where they replace only their own days, and returns what
    became of every raw row.

    Rows that can't be typed go to ``<out>_rejects``, by the day they are filed
    under, and the counts are kept in ``<out>_loads``.  Loading a day again
    changes nothing, and all days together make the table of
    :func:`ingest_user_actions`."""
    out = out or new_work_dir(spark, "user_visit_action")
    raw = A.read_raw_actions(spark, root)
    if dates is not None:
        raw = raw.where(F.col("date").isin(list(dates)))
    rows = raw.groupBy(*A.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).withColumn("bad", A.is_unreadable())
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        log = rows.groupBy("date").agg(
            F.sum("copies").alias("raw_rows"), F.sum(F.col("copies") - 1).alias("copied_rows"),
            F.count_if("bad").alias("rejected_rows"), F.count_if(~F.col("bad")).alias("loaded_rows"))
        load = uuid.uuid4().hex
        days = [row.date for row in log.select("date").collect()]
        _replace_days(A.type_actions(rows.where("NOT bad")), out, "date", days)
        rejects = rows.where("bad").select(F.col("date").alias("filed_under"), *A.RAW_COLUMNS)
        _replace_days(rejects, f"{out}_rejects", "filed_under", days)
        append_report(log, f"{out}_loads", load)
    finally:
        rows.unpersist()
    counts = "raw_rows long, copied_rows long, rejected_rows long, loaded_rows long"
    return spark.read.schema(f"task_id string, date string, {counts}").parquet(f"{out}_loads").where(
        F.col("task_id") == load).drop("task_id")


def load_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replaces the users table with one row per user, values as stored."""
    path = out or new_work_dir(spark, "users")
    replace_table(distinct_users(read_table(spark, root, "user_info")), path)
    return spark.read.schema(USER_INFO).parquet(path)


def read_ingested_actions(spark: SparkSession, path: str, start: str | None = None,
                          end: str | None = None) -> DataFrame:
    """The ingested table, pruned to the day partitions in the range."""
    df = spark.read.schema(CLEAN_ACTIONS_SCHEMA).parquet(path)
    if start:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    if end:
        df = df.where(F.col("date") <= F.lit(end).cast("date"))
    return df


# DuckDB SQL stating what the loads return.
ACTION_REJECTS_SQL = r"""
SELECT DISTINCT * FROM user_visit_action
WHERE NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false)
   OR NOT coalesce(regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                   AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)"""
INGEST_USER_ACTIONS_SQL = "WITH " + CLEAN_ACTIONS_CTE.replace(
    "WHERE date BETWEEN '2026-03-01' AND '2026-03-28'", "") + " SELECT * FROM clean"
LOAD_USERS_SQL = "SELECT DISTINCT * FROM user_info"

_UNREADABLE = ACTION_REJECTS_SQL.split("WHERE", 1)[1]
DAILY_ACTION_LOAD_SQL = f"""
SELECT date, CAST(sum(copies) AS BIGINT) AS raw_rows, CAST(sum(copies - 1) AS BIGINT) AS copied_rows,
       count(*) FILTER (WHERE bad) AS rejected_rows, count(*) FILTER (WHERE NOT bad) AS loaded_rows
FROM (SELECT *, ({_UNREADABLE}) AS bad FROM (SELECT *, count(*) AS copies FROM user_visit_action GROUP BY ALL))
GROUP BY date"""
