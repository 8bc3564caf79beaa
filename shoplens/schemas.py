"""Declared schemas of the stored tables.  Tables are never read by inference."""

from pyspark.sql import types as T

USER_VISIT_ACTION = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
    T.StructField("city_id", T.LongType()),
])

USER_INFO = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("sex", T.StringType()),
])

PRODUCT_INFO = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])

CITY_INFO = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("area", T.StringType()),
])

AD_CLICK_LOG = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

AD_BLACKLIST = T.StructType([
    T.StructField("user_id", T.LongType()),
])

AD_USER_CLICK_COUNT = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("click_count", T.LongType()),
])

AD_STAT = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("click_count", T.LongType()),
])

AD_PROVINCE_TOP3 = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("click_count", T.LongType()),
])

AD_CLICK_TREND = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("hour", T.StringType()),
    T.StructField("minute", T.StringType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("click_count", T.LongType()),
])

TABLES = {
    "user_visit_action": USER_VISIT_ACTION,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "ad_click_log": AD_CLICK_LOG,
    "ad_blacklist": AD_BLACKLIST,
    "ad_user_click_count": AD_USER_CLICK_COUNT,
    "ad_stat": AD_STAT,
    "ad_province_top3": AD_PROVINCE_TOP3,
    "ad_click_trend": AD_CLICK_TREND,
}
