"""Ad-click reports over the stored log, in batch form.

The log is read whole; the live-blacklist feedback is applied by micro-batch
id exactly as the stream applies it, so these reports equal the stream's
results after the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.timekeys import with_time_buckets
from shoplens.operators import ads as D
from shoplens.sources import ad_log
from shoplens.sources.tables import read_table


def parse_ad_log(spark: SparkSession, root: str) -> DataFrame:
    return ad_log.parse_ad_log(ad_log.read_ad_log(spark, root))


def ad_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    return ad_log.ad_log_rejects(ad_log.read_ad_log(spark, root))


def ad_click_time_buckets(spark: SparkSession, root: str) -> DataFrame:
    return with_time_buckets(parse_ad_log(spark, root)).select(
        "log_offset", "event_time", "event_date", "date_key", "date_hour", "hour",
        "minute_key", "minute_start")


def drop_blacklisted(spark: SparkSession, root: str) -> DataFrame:
    return D.drop_blacklisted(parse_ad_log(spark, root), read_table(spark, root, "ad_blacklist"))


def user_ad_daily_clicks(spark: SparkSession, root: str) -> DataFrame:
    return D.user_ad_daily_clicks(drop_blacklisted(spark, root))


def blacklist_users(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    return D.blacklist_users(
        parse_ad_log(spark, root), read_table(spark, root, "ad_blacklist"),
        D.stored_user_ad_counts(read_table(spark, root, "ad_user_click_count")), threshold)


def accepted_ad_clicks(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    clicks = parse_ad_log(spark, root)
    bans = D.blacklist_users(
        clicks, read_table(spark, root, "ad_blacklist"),
        D.stored_user_ad_counts(read_table(spark, root, "ad_user_click_count")), threshold)
    return D.accepted_ad_clicks(clicks, bans)


def city_ad_totals(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    return D.city_ad_totals(accepted_ad_clicks(spark, root, threshold))


def province_ad_totals(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    return D.province_ad_totals(city_ad_totals(spark, root, threshold))


def province_top_ads(spark: SparkSession, root: str, threshold: int = 100, k: int = 3) -> DataFrame:
    return D.province_top_ads(province_ad_totals(spark, root, threshold), k)


def ad_minute_clicks(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    return D.ad_minute_clicks(accepted_ad_clicks(spark, root, threshold))


def ad_last_hour_trend(spark: SparkSession, root: str, threshold: int = 100,
                       as_of: str | None = None) -> DataFrame:
    return D.ad_last_hour_trend(accepted_ad_clicks(spark, root, threshold), as_of)


def ad_hourly_clicks(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    return D.ad_hourly_clicks(accepted_ad_clicks(spark, root, threshold))


def province_ad_share(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    return D.province_ad_share(province_ad_totals(spark, root, threshold))


def user_ad_click_history(spark: SparkSession, root: str) -> DataFrame:
    return D.user_ad_click_history(parse_ad_log(spark, root))


# DuckDB SQL stating what the ad reports return, threshold 100.
VALID_CLICKS_CTE = r"""
log AS (SELECT DISTINCT ON (log_offset) * FROM ad_click_log ORDER BY log_offset),
parts AS (SELECT *, string_split(value, ' ') AS f FROM log),
checked AS (
  SELECT *, len(f) = 5
        AND regexp_full_match(f[1], '[0-9]+') AND coalesce(TRY_CAST(f[1] AS BIGINT) <= 253402300799999, false)
        AND f[2] <> '' AND f[3] <> ''
        AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[5], '[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL AS ok
  FROM parts),
valid AS (
  SELECT log_offset, arrival_time, make_timestamp(CAST(f[1] AS BIGINT) * 1000) AS event_time,
         f[2] AS province, f[3] AS city, CAST(f[4] AS BIGINT) AS user_id, CAST(f[5] AS BIGINT) AS ad_id,
         CAST(floor(epoch_us(arrival_time) / 5000000) AS BIGINT) AS batch_id
  FROM checked WHERE coalesce(ok, false)),
eligible AS (SELECT * FROM valid WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist))"""

ACCEPTED_CLICKS_CTE = VALID_CLICKS_CTE + r""",
stored AS (
  SELECT CAST(try_strptime(date, '%Y%m%d') AS DATE) AS event_date, user_id, ad_id, sum(click_count) AS stored_count
  FROM ad_user_click_count GROUP BY ALL),
prior AS (SELECT DISTINCT user_id FROM ad_blacklist),
per_batch AS (
  SELECT CAST(event_time AS DATE) AS event_date, user_id, ad_id, batch_id, count(*) AS n
  FROM eligible GROUP BY ALL),
running AS (
  SELECT p.*, coalesce(s.stored_count, 0) + sum(n) OVER (
           PARTITION BY p.event_date, p.user_id, p.ad_id ORDER BY p.batch_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM per_batch p LEFT JOIN stored s USING (event_date, user_id, ad_id)),
bans AS (
  SELECT user_id, CAST(NULL AS BIGINT) AS banned_batch FROM prior
  UNION ALL
  SELECT user_id, min(batch_id) FROM running WHERE running > 100 GROUP BY user_id),
accepted AS (
  SELECT v.* FROM valid v LEFT JOIN bans b ON v.user_id = b.user_id
  WHERE b.user_id IS NULL OR (b.banned_batch IS NOT NULL AND v.batch_id <= b.banned_batch)),
city_totals AS (
  SELECT CAST(event_time AS DATE) AS event_date, province, city, ad_id, count(*) AS click_count
  FROM accepted GROUP BY ALL),
province_totals AS (
  SELECT event_date, province, ad_id, CAST(sum(click_count) AS BIGINT) AS click_count
  FROM city_totals GROUP BY ALL),
minutes AS (
  SELECT date_trunc('minute', event_time) AS minute_start, ad_id, count(*) AS click_count
  FROM accepted GROUP BY ALL)"""

PARSE_AD_LOG_SQL = "WITH " + VALID_CLICKS_CTE + " SELECT * FROM valid"
AD_LOG_REJECTS_SQL = "WITH " + VALID_CLICKS_CTE + r"""
SELECT log_offset, log_partition, arrival_time, value FROM checked WHERE NOT coalesce(ok, false)"""
AD_CLICK_TIME_BUCKETS_SQL = "WITH " + VALID_CLICKS_CTE + r"""
SELECT log_offset, event_time, CAST(event_time AS DATE) AS event_date, strftime(event_time, '%Y%m%d') AS date_key,
       strftime(event_time, '%Y-%m-%d_%H') AS date_hour, CAST(hour(event_time) AS INTEGER) AS hour,
       strftime(event_time, '%Y%m%d%H%M') AS minute_key, date_trunc('minute', event_time) AS minute_start
FROM valid"""
DROP_BLACKLISTED_SQL = "WITH " + VALID_CLICKS_CTE + " SELECT * FROM eligible"
USER_AD_DAILY_CLICKS_SQL = "WITH " + VALID_CLICKS_CTE + r"""
SELECT CAST(event_time AS DATE) AS event_date, user_id, ad_id, count(*) AS click_count FROM eligible GROUP BY ALL"""
BLACKLIST_USERS_SQL = "WITH " + ACCEPTED_CLICKS_CTE + " SELECT * FROM bans"
ACCEPTED_AD_CLICKS_SQL = "WITH " + ACCEPTED_CLICKS_CTE + " SELECT * FROM accepted"
CITY_AD_TOTALS_SQL = "WITH " + ACCEPTED_CLICKS_CTE + " SELECT * FROM city_totals"
PROVINCE_AD_TOTALS_SQL = "WITH " + ACCEPTED_CLICKS_CTE + " SELECT * FROM province_totals"
PROVINCE_TOP_ADS_SQL = "WITH " + ACCEPTED_CLICKS_CTE + r"""
SELECT event_date, province, CAST(rank AS INTEGER) AS rank, ad_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date, province ORDER BY click_count DESC, ad_id) AS rank
  FROM province_totals) WHERE rank <= 3"""
AD_MINUTE_CLICKS_SQL = "WITH " + ACCEPTED_CLICKS_CTE + r"""
SELECT CAST(minute_start AS DATE) AS event_date, CAST(hour(minute_start) AS INTEGER) AS hour,
       CAST(minute(minute_start) AS INTEGER) AS minute, ad_id, click_count FROM minutes"""
AD_LAST_HOUR_TREND_SQL = "WITH " + ACCEPTED_CLICKS_CTE + r"""
SELECT CAST(minute_start AS DATE) AS event_date, CAST(hour(minute_start) AS INTEGER) AS hour,
       CAST(minute(minute_start) AS INTEGER) AS minute, ad_id, click_count FROM minutes
WHERE minute_start > (SELECT max(minute_start) FROM minutes) - INTERVAL 60 MINUTE
  AND minute_start <= (SELECT max(minute_start) FROM minutes)"""
AD_HOURLY_CLICKS_SQL = "WITH " + ACCEPTED_CLICKS_CTE + r"""
SELECT CAST(event_time AS DATE) AS event_date, CAST(hour(event_time) AS INTEGER) AS hour, ad_id, count(*) AS click_count
FROM accepted GROUP BY ALL"""

PROVINCE_AD_SHARE_SQL = "WITH " + ACCEPTED_CLICKS_CTE + r"""
SELECT event_date, province, ad_id,
       CAST(row_number() OVER (PARTITION BY event_date, province ORDER BY click_count DESC, ad_id) AS INTEGER) AS rank,
       click_count, CAST(sum(click_count) OVER (PARTITION BY event_date, province) AS BIGINT) AS province_clicks,
       click_count / sum(click_count) OVER (PARTITION BY event_date, province) AS share
FROM province_totals"""
USER_AD_CLICK_HISTORY_SQL = "WITH " + VALID_CLICKS_CTE + r"""
SELECT user_id, ad_id, CAST(min(event_time) AS DATE) AS first_click_date, CAST(max(event_time) AS DATE) AS last_click_date,
       count(*) AS click_count
FROM valid GROUP BY ALL"""
