"""Area product reports over the stored tables.  They use the date range but
no user filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import areas as A
from shoplens.operators import categories as C
from shoplens.params import DateRange
from shoplens.plans.session_reports import CLEAN_ACTIONS_CTE
from shoplens.sources.actions import actions_in_date_range
from shoplens.sources.dimensions import read_cities, read_products


def product_clicks(spark: SparkSession, root: str) -> DataFrame:
    return A.product_clicks(actions_in_date_range(spark, root))


def clicks_with_area(spark: SparkSession, root: str) -> DataFrame:
    return A.clicks_with_area(product_clicks(spark, root), read_cities(spark, root))


def area_product_clicks(spark: SparkSession, root: str) -> DataFrame:
    return A.area_product_clicks(clicks_with_area(spark, root))


def area_products(spark: SparkSession, root: str) -> DataFrame:
    return A.area_products(area_product_clicks(spark, root), read_products(spark, root))


def area_top_products(spark: SparkSession, root: str, k: int = 3,
                      dates: DateRange = DateRange()) -> DataFrame:
    return A.area_top_products_from_actions(
        actions_in_date_range(spark, root, dates), read_cities(spark, root),
        read_products(spark, root), k)


def area_top_products_by_day(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return A.area_top_products_from_actions(
        actions_in_date_range(spark, root), read_cities(spark, root),
        read_products(spark, root), k, "date")


def product_status(spark: SparkSession, root: str) -> DataFrame:
    return A.product_statuses(read_products(spark, root))


def area_levels(spark: SparkSession, root: str) -> DataFrame:
    return A.area_levels(read_cities(spark, root))


def city_labels(spark: SparkSession, root: str) -> DataFrame:
    return A.city_labels(read_cities(spark, root))


def top_categories_by_area(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return C.top_categories_by_area(actions_in_date_range(spark, root), read_cities(spark, root), k)


# DuckDB SQL stating what the area reports return over the clean actions of
# 2026-03-01 to 2026-03-28.
_AREA_CTE = CLEAN_ACTIONS_CTE + r""",
pclicks AS (SELECT city_id, click_product_id AS product_id FROM clean WHERE click_product_id IS NOT NULL),
located AS (
  SELECT p.city_id, c.city_name, c.area, p.product_id FROM pclicks p JOIN city_info c ON p.city_id = c.city_id),
apc AS (
  SELECT area, product_id, count(*) AS click_count,
         array_to_string(list_sort(list_distinct(list(city_id || ':' || city_name))), ',') AS city_infos
  FROM located GROUP BY area, product_id),
statuses AS (
  SELECT product_id, product_name,
         CASE WHEN json_valid(extend_info) AND json_extract_string(extend_info, '$.product_status') = '0'
              THEN 'Self' ELSE 'Third Party' END AS product_status
  FROM product_info),
ap AS (
  SELECT a.*, s.product_name, s.product_status FROM apc a JOIN statuses s ON a.product_id = s.product_id),
levels AS (
  SELECT *, CASE WHEN area IN ('华北', '华东') THEN 'A Level' WHEN area IN ('华南', '华中') THEN 'B Level'
                 WHEN area IN ('西北', '西南') THEN 'C Level' ELSE 'D Level' END AS area_level
  FROM ap)"""

PRODUCT_CLICKS_SQL = "WITH " + _AREA_CTE + " SELECT * FROM pclicks"
CLICKS_WITH_AREA_SQL = "WITH " + _AREA_CTE + " SELECT * FROM located"
AREA_PRODUCT_CLICKS_SQL = "WITH " + _AREA_CTE + " SELECT * FROM apc"
AREA_PRODUCTS_SQL = "WITH " + _AREA_CTE + " SELECT * FROM ap"
AREA_TOP_PRODUCTS_SQL = "WITH " + _AREA_CTE + r"""
SELECT area, area_level, CAST(rank AS INTEGER) AS rank, product_id, city_infos, click_count, product_name, product_status
FROM (SELECT *, row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id) AS rank FROM levels)
WHERE rank <= 3"""
AREA_TOP_PRODUCTS_BY_DAY_SQL = "WITH " + CLEAN_ACTIONS_CTE + r""",
located AS (
  SELECT a.date, a.city_id, c.city_name, c.area, a.click_product_id AS product_id
  FROM clean a JOIN city_info c ON a.city_id = c.city_id WHERE a.click_product_id IS NOT NULL),
apc AS (
  SELECT date, area, product_id, count(*) AS click_count,
         array_to_string(list_sort(list_distinct(list(city_id || ':' || city_name))), ',') AS city_infos
  FROM located GROUP BY date, area, product_id),
ap AS (
  SELECT a.*, p.product_name,
         CASE WHEN json_valid(p.extend_info) AND json_extract_string(p.extend_info, '$.product_status') = '0'
              THEN 'Self' ELSE 'Third Party' END AS product_status
  FROM apc a JOIN product_info p ON a.product_id = p.product_id)
SELECT date, area,
       CASE WHEN area IN ('华北', '华东') THEN 'A Level' WHEN area IN ('华南', '华中') THEN 'B Level'
            WHEN area IN ('西北', '西南') THEN 'C Level' ELSE 'D Level' END AS area_level,
       CAST(rank AS INTEGER) AS rank, product_id, city_infos, click_count, product_name, product_status
FROM (SELECT *, row_number() OVER (PARTITION BY date, area ORDER BY click_count DESC, product_id) AS rank FROM ap)
WHERE rank <= 3"""
PRODUCT_STATUS_SQL = r"""
SELECT product_id, product_name,
       CASE WHEN json_valid(extend_info) AND json_extract_string(extend_info, '$.product_status') = '0'
            THEN 'Self' ELSE 'Third Party' END AS product_status
FROM product_info"""
AREA_LEVELS_SQL = r"""
SELECT city_id, city_name, area,
       CASE WHEN area IN ('华北', '华东') THEN 'A Level' WHEN area IN ('华南', '华中') THEN 'B Level'
            WHEN area IN ('西北', '西南') THEN 'C Level' ELSE 'D Level' END AS area_level
FROM city_info"""
CITY_LABELS_SQL = "SELECT city_id, city_id || ':' || city_name AS city_label FROM city_info"
TOP_CATEGORIES_BY_AREA_SQL = "WITH " + CLEAN_ACTIONS_CTE + r""",
located AS (SELECT a.*, c.area FROM clean a JOIN city_info c ON a.city_id = c.city_id),
events AS (
  SELECT area, click_category_id AS category_id, 'click' AS kind FROM located WHERE click_category_id IS NOT NULL
  UNION ALL SELECT area, unnest(order_category_ids), 'order' FROM located
  UNION ALL SELECT area, unnest(pay_category_ids), 'pay' FROM located),
counts AS (
  SELECT area, category_id, count(*) FILTER (WHERE kind = 'click') AS click_count,
         count(*) FILTER (WHERE kind = 'order') AS order_count, count(*) FILTER (WHERE kind = 'pay') AS pay_count
  FROM events GROUP BY area, category_id)
SELECT area, CAST(rank AS INTEGER) AS rank, category_id, click_count, order_count, pay_count FROM (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS rank
  FROM counts) WHERE rank <= 10"""
