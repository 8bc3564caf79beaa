"""Updating the stored ad tables from the log in batch form.

Each table is a live table of its own under ``tables_root``, which starts with
the stored rows.  A run writes only its new rows and then switches the table to
its new version by one rename: readers see the table as it was before the run or
after it, and a crash loses nothing.  Without ``tables_root`` a new folder is
used.  A ``run`` number makes repeats safe: a run that was merged already, or one
before it, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.config import new_work_dir
from shoplens.operators import ads as D
from shoplens.plans import ad_reports as R
from shoplens.plans.ad_reports import ACCEPTED_CLICKS_CTE, VALID_CLICKS_CTE
from shoplens.sinks import ad_tables as T
from shoplens.sinks.live_tables import SLOTS, LiveTable, LiveTables
from shoplens.sinks.tables import upsert_accumulate
from shoplens.sources.tables import read_table

COUNT = ("click_count", "long")
DAY, AD = ("date", "date"), ("ad_id", "long")
#: Counters add up; of totals, minutes and rankings the newest run's rows count.
MERGED_TABLES = {table.name: table for table in [
    LiveTable("ad_blacklist", (("user_id", "long"),), "latest", ("user_id",)),
    LiveTable("ad_user_click_count", (DAY, ("user_id", "long"), AD, COUNT), "sum", ("date", "user_id", "ad_id"), "date"),
    LiveTable("ad_stat", (DAY, ("province", "string"), ("city", "string"), AD, COUNT), "latest",
              ("date", "province", "city", "ad_id"), "date"),
    LiveTable("ad_province_top3", (DAY, ("province", "string"), AD, COUNT), "latest", ("date", "province"), "date"),
    LiveTable("ad_click_trend", (DAY, ("hour", "int"), ("minute", "int"), AD, COUNT), "latest",
              ("date", "hour", "minute", "ad_id"), "date"),
]}


def open_merged(spark: SparkSession, tables_root: str, name: str) -> LiveTables:
    """One of the merged tables; its ``read(name)`` gives the newest version."""
    return LiveTables(spark, f"{tables_root.rstrip('/')}/{name}", [MERGED_TABLES[name]])


def _merge(spark: SparkSession, name: str, stored: DataFrame, new: DataFrame, tables_root: str | None,
           run: int | None) -> DataFrame:
    live = open_merged(spark, tables_root or new_work_dir(spark, "merged"), name)
    live.start({name: stored})
    version = live.version()
    if run is None or run > version.notes.get("run", run - 1):
        if name == "ad_blacklist":
            new = new.join(live.read(name), "user_id", "left_anti")
        live.commit(version.epoch + 1, {name: new}, {name: range(SLOTS + 1)}, {} if run is None else {"run": run})
    return live.read(name)


def _by_date(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("event_date", "date")


def upsert_user_ad_clicks(spark: SparkSession, root: str, tables_root: str | None = None,
                          run: int | None = None) -> DataFrame:
    """Daily counters per user and ad: the new counts are added."""
    stored = T.counters_from_stored(read_table(spark, root, "ad_user_click_count"))
    return _merge(spark, "ad_user_click_count", stored, _by_date(R.user_ad_daily_clicks(spark, root)), tables_root, run)


def upsert_ad_stat(spark: SparkSession, root: str, threshold: int = 100, tables_root: str | None = None,
                   run: int | None = None) -> DataFrame:
    """Daily totals per province, city and ad: a new total replaces the old one."""
    stored = T.ad_stat_from_stored(read_table(spark, root, "ad_stat"))
    return _merge(spark, "ad_stat", stored, _by_date(R.city_ad_totals(spark, root, threshold)), tables_root, run)


def upsert_ad_click_trend(spark: SparkSession, root: str, threshold: int = 100, tables_root: str | None = None,
                          run: int | None = None) -> DataFrame:
    """Clicks per minute and ad: a new count replaces the old one."""
    stored = T.trend_from_stored(read_table(spark, root, "ad_click_trend"))
    return _merge(spark, "ad_click_trend", stored, _by_date(R.ad_minute_clicks(spark, root, threshold)), tables_root, run)


def replace_province_top3(spark: SparkSession, root: str, threshold: int = 100, tables_root: str | None = None,
                          run: int | None = None) -> DataFrame:
    """Top ads per day and province: a new ranking replaces the whole old one."""
    stored = T.top3_from_stored(read_table(spark, root, "ad_province_top3"))
    return _merge(spark, "ad_province_top3", stored, _by_date(R.province_top_ads(spark, root, threshold)), tables_root, run)


def extend_blacklist(spark: SparkSession, root: str, threshold: int = 100, tables_root: str | None = None,
                     run: int | None = None) -> DataFrame:
    """Banned users: new ones are added, nobody is ever removed."""
    stored = read_table(spark, root, "ad_blacklist").select("user_id").distinct()
    return _merge(spark, "ad_blacklist", stored, R.blacklist_users(spark, root, threshold), tables_root, run)


def accepted_user_ad_counts(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Stored counters plus the daily counts of the accepted clicks: the
    counters the live stream leaves behind."""
    new = _by_date(D.user_ad_daily_clicks(R.accepted_ad_clicks(spark, root, threshold)))
    return upsert_accumulate(T.counters_from_stored(read_table(spark, root, "ad_user_click_count")), new,
                             ["date", "user_id", "ad_id"])


# DuckDB SQL stating what the merged tables hold, threshold 100.
_STORED_COUNTS = r"""
stored_rows AS (
  SELECT CAST(try_strptime(date, '%Y%m%d') AS DATE) AS date, user_id, ad_id, click_count FROM ad_user_click_count)"""

UPSERT_USER_AD_CLICKS_SQL = "WITH " + VALID_CLICKS_CTE + "," + _STORED_COUNTS + r"""
SELECT date, user_id, ad_id, CAST(sum(click_count) AS BIGINT) AS click_count FROM (
  SELECT * FROM stored_rows
  UNION ALL
  SELECT CAST(event_time AS DATE), user_id, ad_id, count(*) FROM eligible GROUP BY ALL)
GROUP BY ALL"""

ACCEPTED_USER_AD_COUNTS_SQL = "WITH " + ACCEPTED_CLICKS_CTE + "," + _STORED_COUNTS + r"""
SELECT date, user_id, ad_id, CAST(sum(click_count) AS BIGINT) AS click_count FROM (
  SELECT * FROM stored_rows
  UNION ALL
  SELECT CAST(event_time AS DATE), user_id, ad_id, count(*) FROM accepted GROUP BY ALL)
GROUP BY ALL"""

UPSERT_AD_STAT_SQL = "WITH " + ACCEPTED_CLICKS_CTE + r""",
stored_rows AS (
  SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, province, city, ad_id, click_count FROM ad_stat)
SELECT s.* FROM stored_rows s
WHERE NOT EXISTS (SELECT 1 FROM city_totals t WHERE t.event_date = s.date AND t.province = s.province
                                               AND t.city = s.city AND t.ad_id = s.ad_id)
UNION ALL
SELECT event_date, province, city, ad_id, click_count FROM city_totals"""

UPSERT_AD_CLICK_TREND_SQL = "WITH " + ACCEPTED_CLICKS_CTE + r""",
stored_rows AS (
  SELECT CAST(try_strptime(date, '%Y%m%d') AS DATE) AS date, TRY_CAST(hour AS INTEGER) AS hour,
         TRY_CAST(minute AS INTEGER) AS minute, ad_id, click_count FROM ad_click_trend),
new_rows AS (
  SELECT CAST(minute_start AS DATE) AS date, CAST(hour(minute_start) AS INTEGER) AS hour,
         CAST(minute(minute_start) AS INTEGER) AS minute, ad_id, click_count FROM minutes)
SELECT s.* FROM stored_rows s
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.date = s.date AND n.hour = s.hour
                                             AND n.minute = s.minute AND n.ad_id = s.ad_id)
UNION ALL SELECT * FROM new_rows"""

REPLACE_PROVINCE_TOP3_SQL = "WITH " + ACCEPTED_CLICKS_CTE + r""",
stored_rows AS (
  SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, province, ad_id, click_count FROM ad_province_top3),
top AS (
  SELECT event_date AS date, province, ad_id, click_count FROM (
    SELECT *, row_number() OVER (PARTITION BY event_date, province ORDER BY click_count DESC, ad_id) AS rank
    FROM province_totals) WHERE rank <= 3)
SELECT s.* FROM stored_rows s
WHERE NOT EXISTS (SELECT 1 FROM top t WHERE t.date = s.date AND t.province = s.province)
UNION ALL SELECT * FROM top"""

EXTEND_BLACKLIST_SQL = "WITH " + ACCEPTED_CLICKS_CTE + r"""
SELECT user_id FROM ad_blacklist UNION SELECT user_id FROM bans"""

# The top ads that the stream leaves: groups with an accepted click are ranked over the final totals.
RANKED_STAT_SQL = "WITH final_stat AS (" + UPSERT_AD_STAT_SQL + "), " + ACCEPTED_CLICKS_CTE + r""",
stored_rows AS (
  SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, province, ad_id, click_count FROM ad_province_top3),
touched AS (SELECT DISTINCT event_date AS date, province FROM city_totals),
summed AS (
  SELECT date, province, ad_id, CAST(sum(click_count) AS BIGINT) AS click_count
  FROM final_stat SEMI JOIN touched USING (date, province) GROUP BY ALL)
SELECT date, province, ad_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY date, province ORDER BY click_count DESC, ad_id) AS rank FROM summed)
WHERE rank <= 3
UNION ALL
SELECT * FROM stored_rows ANTI JOIN touched USING (date, province)"""
