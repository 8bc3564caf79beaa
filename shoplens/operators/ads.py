"""Ad-click reports over typed clicks, and the live blacklist in batch form.

The live blacklist feeds back into its own input: a user whose running daily
count on one ad exceeds the threshold is banned, and from the next 5-second
micro-batch on none of their clicks count.  No click of a user is dropped
before the ban, so the ban batch is the first batch in which a key (day,
user, ad) the batch clicked has a running count (stored count plus clicks of
batches up to it) above the threshold.  That is one windowed running sum over
per-(key, batch) counts, a ``min`` per user and a join back to the clicks,
which is how both the batch reports and each micro-batch of the stream
compute it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import parse_day

USER_AD_KEY = ["event_date", "user_id", "ad_id"]
CITY_KEY = ["event_date", "province", "city", "ad_id"]
PROVINCE_KEY = ["event_date", "province", "ad_id"]
MINUTE_KEY = ["event_date", "hour", "minute", "ad_id"]


def event_date(c: str = "event_time") -> Column:
    return F.to_date(F.col(c))


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks of users not on the (fixed) blacklist; repeats in it are harmless.
    Adaptive execution broadcasts the blacklist when it measures small."""
    return clicks.join(blacklist.select("user_id").distinct(), "user_id", "left_anti") \
        .select(*clicks.columns)


def user_ad_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per UTC event day, user and ad (a late click counts on the day it
    happened, not the day it arrived)."""
    return clicks.groupBy(event_date().alias("event_date"), "user_id", "ad_id") \
        .agg(F.count(F.lit(1)).alias("click_count"))


def stored_user_ad_counts(stored: DataFrame) -> DataFrame:
    """Stored daily counters keyed by date (read as ``yyyyMMdd``), repeated
    stored rows summed into one."""
    return (stored.select(parse_day(F.col("date"), "yyyyMMdd").alias("event_date"),
                          "user_id", "ad_id", "click_count")
            .groupBy(*USER_AD_KEY).agg(F.sum("click_count").cast("bigint").alias("stored_count")))


def ban_batches(clicks: DataFrame, stored_counts: DataFrame, threshold: int) -> DataFrame:
    """Per user, the first micro-batch in which a key the batch clicked has a
    running count strictly above ``threshold``.

    ``clicks`` holds the valid clicks of the users not banned before; the
    running count is the stored count plus the clicks of batches up to and
    including this one.  Clicks are first counted per (key, batch) with
    map-side partial aggregation, so the window sorts one row per key and
    batch: a bot's burst on one ad is a few thousand rows, not its clicks."""
    per_batch = (clicks.groupBy(event_date().alias("event_date"), "user_id", "ad_id", "batch_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    w = (Window.partitionBy(*USER_AD_KEY).orderBy("batch_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (per_batch.join(stored_counts, USER_AD_KEY, "left")
               .withColumn("running", F.coalesce("stored_count", F.lit(0)) + F.sum("n").over(w)))
    return (running.where(F.col("running") > F.lit(threshold))
            .groupBy("user_id").agg(F.min("batch_id").alias("banned_batch")))


def blacklist_users(clicks: DataFrame, stored_blacklist: DataFrame, stored_counts: DataFrame,
                    threshold: int = 100) -> DataFrame:
    """Every banned user once: users already listed with a null batch, then
    everyone else whose running count crossed the threshold, with the batch
    of their ban.  Stored counts alone ban nobody."""
    prior = stored_blacklist.select("user_id").distinct()
    new = ban_batches(clicks.join(prior, "user_id", "left_anti"), stored_counts, threshold)
    return (prior.select("user_id", F.lit(None).cast("bigint").alias("banned_batch"))
            .unionByName(new))


def accepted_ad_clicks(clicks: DataFrame, bans: DataFrame) -> DataFrame:
    """Clicks that count after the feedback: a user listed before the run never
    counts, a user banned in batch b counts up to and including batch b."""
    listed = bans.select("user_id", "banned_batch", F.lit(True).alias("_listed"))
    kept = clicks.join(listed, "user_id", "left").where(
        F.col("_listed").isNull()
        | (F.col("banned_batch").isNotNull() & (F.col("batch_id") <= F.col("banned_batch"))))
    return kept.select(*clicks.columns)


def city_ad_totals(clicks: DataFrame) -> DataFrame:
    """Daily clicks per province, city and ad; names compared as written."""
    return clicks.groupBy(event_date().alias("event_date"), "province", "city", "ad_id") \
        .agg(F.count(F.lit(1)).alias("click_count"))


def province_ad_totals(city_totals: DataFrame) -> DataFrame:
    return city_totals.groupBy(*PROVINCE_KEY).agg(F.sum("click_count").cast("bigint").alias("click_count"))


def province_top_ads(province_totals: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most-clicked ads of each (day, province), ties by smaller ad
    id.  The literal bound lets Spark keep k rows per group and task before
    the shuffle."""
    w = Window.partitionBy("event_date", "province").orderBy(F.desc("click_count"), F.asc("ad_id"))
    return (province_totals.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.lit(k))
            .select("event_date", "province", "rank", "ad_id", "click_count"))


def province_ad_share(province_totals: DataFrame) -> DataFrame:
    """Each ad's rank within its (day, province) and its share of the clicks
    there.  One window row per ad: the totals are added up already."""
    group = Window.partitionBy("event_date", "province")
    clicks = F.sum("click_count").over(group)
    return province_totals.select(
        *PROVINCE_KEY, F.row_number().over(group.orderBy(F.desc("click_count"), "ad_id")).alias("rank"), "click_count",
        clicks.alias("province_clicks"), (F.col("click_count") / clicks).alias("share"))


def user_ad_click_history(clicks: DataFrame) -> DataFrame:
    """First and last click day and number of clicks of each user on each ad."""
    return clicks.groupBy("user_id", "ad_id").agg(
        F.min(event_date()).alias("first_click_date"), F.max(event_date()).alias("last_click_date"),
        F.count(F.lit(1)).alias("click_count"))


def ad_minute_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (event minute, ad), keeping the minute's start time."""
    return (clicks.groupBy(F.date_trunc("minute", "event_time").alias("minute_start"), "ad_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def minute_keys(counts: DataFrame) -> DataFrame:
    m = F.col("minute_start")
    return counts.select(F.to_date(m).alias("event_date"), F.hour(m).alias("hour"),
                         F.minute(m).alias("minute"), "ad_id", "click_count")


def ad_minute_clicks(clicks: DataFrame) -> DataFrame:
    """Complete clicks per event minute and ad, whenever they arrived."""
    return minute_keys(ad_minute_counts(clicks))


def ad_last_hour_trend(clicks: DataFrame, as_of: str | None = None) -> DataFrame:
    """The minute counts of the 60 minutes ending at ``as_of`` (later than
    ``as_of`` minus 60 minutes, not later than ``as_of``); by default the
    latest event minute, found by a scalar subquery.  Each row keeps its own
    minute's count: these are not rolling hourly sums."""
    counts = ad_minute_counts(clicks)
    end = (F.lit(as_of).cast("timestamp") if as_of is not None
           else counts.select(F.max("minute_start")).scalar())
    start = end - F.expr("INTERVAL 60 MINUTES")
    return minute_keys(counts.where((F.col("minute_start") > start) & (F.col("minute_start") <= end)))


def ad_hourly_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy(event_date().alias("event_date"), F.hour("event_time").alias("hour"),
                          "ad_id").agg(F.count(F.lit(1)).alias("click_count"))
