"""Ad reports computed by running the streams over the stored log.

The log table is replayed as a stream of the files it is stored in (the whole
table, in file order); stored report tables are the state before the run.
Each run gets folders of its own under the shared checkpoint folder for the
query checkpoint and the stream's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import new_work_dir
from shoplens.plans import table_updates
from shoplens.plans.ad_reports import ACCEPTED_CLICKS_CTE, VALID_CLICKS_CTE
from shoplens.sources.tables import read_table
from shoplens.streaming import fixed_blacklist as X
from shoplens.streaming.ad_stream import AdStreamJob, AdTables, ban_users, start_ad_stream
from shoplens.streaming.late_clicks import LateClickJob, start_late_clicks
from shoplens.streaming.source import ad_log_stream


def log_path(root: str) -> str:
    """The stored log: one Parquet file or a folder of part files."""
    return f"{root.rstrip('/')}/ad_click_log.parquet"


def run_ad_stream(spark: SparkSession, root: str, log_dir: str | None = None, *,
                  glob: str | None = None, threshold: int = 100,
                  max_files_per_trigger: int | None = None, work: str | None = None,
                  generation: int = 50) -> AdStreamJob:
    """Runs the ad stream job to the end of the log and returns it."""
    work = work or new_work_dir(spark, "ad_stream")
    job = AdStreamJob(spark, root, f"{work}/tables", threshold, generation=generation)
    query = start_ad_stream(job, log_dir or log_path(root), f"{work}/checkpoint", glob=glob,
                            max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return job


def ad_live_tables(spark: SparkSession, root: str) -> DataFrame:
    """The five stored tables after the whole log, as another program reads them."""
    return AdTables(spark, run_ad_stream(spark, root).live.root).read_all()


def ad_stream_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """Which days the job changed, in how many arrival batches and when last."""
    return run_ad_stream(spark, root).changed_days()


def ad_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """The final running totals per day, province, city and ad."""
    return run_ad_stream(spark, root).city_totals()


def ad_stream_manual_bans(spark: SparkSession, root: str, ban_time: str = "2026-03-15 00:00:00") -> DataFrame:
    """The final running totals when the job starts with an empty blacklist and
    staff add the users of the stored one by hand at ``ban_time`` (UTC)."""
    work = new_work_dir(spark, "ad_stream_manual_bans")
    users = read_table(spark, root, "ad_blacklist")
    job = AdStreamJob(spark, root, f"{work}/tables", blacklist=users.limit(0))
    ban_users(spark, job.live.root, users, ban_time)
    start_ad_stream(job, log_path(root), f"{work}/checkpoint").awaitTermination()
    return job.city_totals()


def stream_blacklist(spark: SparkSession, root: str) -> DataFrame:
    """The live blacklist after the whole log, with the batch of each ban."""
    return run_ad_stream(spark, root).bans()


def _fixed(spark: SparkSession, root: str, name: str, specs) -> tuple[DataFrame, X.KeyedStream, str]:
    work = new_work_dir(spark, name)
    clicks = X.eligible_clicks(spark, log_path(root), read_table(spark, root, "ad_blacklist"))
    return clicks, X.KeyedStream(spark, f"{work}/sink", specs), f"{work}/checkpoint"


def stream_city_ad_totals(spark: SparkSession, root: str) -> DataFrame:
    clicks, sink, ckpt = _fixed(spark, root, "stream_city_totals", [X.CITY_SPEC])
    X.start_city_totals(clicks, sink, ckpt).awaitTermination()
    return sink.table(X.CITY_SPEC.name)


def run_late_clicks(spark: SparkSession, root: str, delay: str = "1 day", *,
                    max_files_per_trigger: int | None = None, work: str | None = None) -> LateClickJob:
    """Runs the totals that drop late clicks to the end of the log."""
    work = work or new_work_dir(spark, "late_clicks")
    job = LateClickJob(spark, f"{work}/tables", read_table(spark, root, "ad_blacklist"), delay)
    log = ad_log_stream(spark, log_path(root), max_files_per_trigger=max_files_per_trigger)
    start_late_clicks(job, log, f"{work}/checkpoint").awaitTermination()
    return job


def stream_city_ad_totals_watermarked(spark: SparkSession, root: str, delay: str = "1 day") -> DataFrame:
    """Running totals without the clicks that came more than ``delay`` too late."""
    return run_late_clicks(spark, root, delay).city_totals()


def stream_late_click_report(spark: SparkSession, root: str, delay: str = "1 day") -> DataFrame:
    """How many clicks those totals miss, per day and province."""
    return run_late_clicks(spark, root, delay).dropped()


def stream_ad_minute_clicks(spark: SparkSession, root: str) -> DataFrame:
    clicks, sink, ckpt = _fixed(spark, root, "stream_minutes", [X.MINUTE_SPEC])
    X.start_minute_counts(clicks, sink, ckpt).awaitTermination()
    m = F.col("minute_start")
    return sink.table(X.MINUTE_SPEC.name).select(
        F.to_date(m).alias("event_date"), F.hour(m).alias("hour"), F.minute(m).alias("minute"),
        "ad_id", "click_count")


def stream_user_ad_daily_clicks(spark: SparkSession, root: str) -> DataFrame:
    clicks, sink, ckpt = _fixed(spark, root, "stream_user_ad", [X.USER_AD_SPEC])
    X.start_user_ad_counts(clicks, sink, ckpt).awaitTermination()
    return X.stored_plus_streamed(read_table(spark, root, "ad_user_click_count"),
                                  sink.table(X.USER_AD_SPEC.name))


def stream_province_top_ads(spark: SparkSession, root: str) -> DataFrame:
    clicks, sink, ckpt = _fixed(spark, root, "stream_top_ads", [X.PROVINCE_SPEC, X.TOP_SPEC])
    X.start_province_top_ads(clicks, sink, ckpt).awaitTermination()
    return sink.table(X.TOP_SPEC.name)


# DuckDB SQL stating what the fixed-blacklist streams end with.
STREAM_CITY_AD_TOTALS_SQL = "WITH " + VALID_CLICKS_CTE + r"""
SELECT CAST(event_time AS DATE) AS event_date, province, city, ad_id, count(*) AS click_count
FROM eligible GROUP BY ALL"""
STREAM_AD_MINUTE_CLICKS_SQL = "WITH " + VALID_CLICKS_CTE + r"""
SELECT CAST(m AS DATE) AS event_date, CAST(hour(m) AS INTEGER) AS hour, CAST(minute(m) AS INTEGER) AS minute,
       ad_id, count(*) AS click_count
FROM (SELECT date_trunc('minute', event_time) AS m, ad_id FROM eligible) GROUP BY ALL"""
STREAM_PROVINCE_TOP_ADS_SQL = "WITH " + VALID_CLICKS_CTE + r""",
totals AS (SELECT CAST(event_time AS DATE) AS event_date, province, ad_id, count(*) AS click_count
           FROM eligible GROUP BY ALL)
SELECT event_date, province, CAST(rank AS INTEGER) AS rank, ad_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date, province ORDER BY click_count DESC, ad_id) AS rank
  FROM totals) WHERE rank <= 3"""

# The job's own bans without a stored blacklist, and the stored one from a time on.
AD_STREAM_MANUAL_BANS_SQL = "WITH " + ACCEPTED_CLICKS_CTE.replace(
    "eligible AS (SELECT * FROM valid WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist))",
    "eligible AS (SELECT * FROM valid)").replace(
    "prior AS (SELECT DISTINCT user_id FROM ad_blacklist)",
    "prior AS (SELECT user_id FROM ad_blacklist WHERE false)") + r"""
SELECT CAST(event_time AS DATE) AS event_date, province, city, ad_id, count(*) AS click_count FROM accepted
WHERE batch_id * 5 < epoch(TIMESTAMP '2026-03-15 00:00:00') OR user_id NOT IN (SELECT user_id FROM ad_blacklist)
GROUP BY ALL"""

AD_STREAM_UPKEEP_SQL = "WITH " + ACCEPTED_CLICKS_CTE + r"""
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS click_count, count(DISTINCT batch_id) AS batch_count,
       max(batch_id) AS last_batch_id
FROM accepted GROUP BY 1"""


def _with_all_columns(name: str, columns: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, {columns} FROM ({sql})"


# Every row of the five tables after the whole log.
AD_LIVE_TABLES_SQL = " UNION ALL ".join([
    _with_all_columns("ad_blacklist", "NULL AS date, NULL AS hour, NULL AS minute, NULL AS province, NULL AS city, user_id, "
                      "NULL AS ad_id, NULL AS click_count", table_updates.EXTEND_BLACKLIST_SQL),
    _with_all_columns("ad_user_click_count", "date, NULL, NULL, NULL, NULL, user_id, ad_id, click_count",
                      table_updates.ACCEPTED_USER_AD_COUNTS_SQL),
    _with_all_columns("ad_stat", "date, NULL, NULL, province, city, NULL, ad_id, click_count",
                      table_updates.UPSERT_AD_STAT_SQL),
    _with_all_columns("ad_click_trend", "date, hour, minute, NULL, NULL, NULL, ad_id, click_count",
                      table_updates.UPSERT_AD_CLICK_TREND_SQL),
    _with_all_columns("ad_province_top3", "date, NULL, NULL, province, NULL, NULL, ad_id, click_count",
                      table_updates.RANKED_STAT_SQL)])

# Clicks more than a day older than the latest one of all earlier arrival batches.
STREAM_LATE_CLICK_REPORT_SQL = "WITH " + VALID_CLICKS_CTE + r""",
moments AS (SELECT batch_id, max(event_time) AS latest FROM valid GROUP BY batch_id),
earlier AS (SELECT batch_id, max(latest) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
            FROM moments)
SELECT CAST(event_time AS DATE) AS event_date, province, count(*) AS dropped_clicks
FROM eligible JOIN earlier USING (batch_id) WHERE event_time < latest - INTERVAL 1 DAY GROUP BY ALL"""
