"""The most-clicked products of each area.

Product clicks are located with the city dimension (broadcast by Spark when
its measured size is under the broadcast threshold, shuffled otherwise), counted per (area, product) with the sorted distinct list of
city labels, enriched with product name and own-or-third-party status, and
ranked per area.  Products are joined after aggregating, so the join sees one
row per (area, product) instead of one per click.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import concat_distinct
from shoplens.functions.labels import area_level, city_label, product_status

TOP_COLUMNS = ["area", "area_level", "rank", "product_id", "city_infos", "click_count",
               "product_name", "product_status"]


def product_clicks(actions: DataFrame, *keep: str) -> DataFrame:
    """Product clicks with the city they came from (which may be null)."""
    return (actions.where(F.col("click_product_id").isNotNull())
            .select(*keep, "city_id", F.col("click_product_id").alias("product_id")))


def clicks_with_area(clicks: DataFrame, cities: DataFrame, *keep: str) -> DataFrame:
    """Clicks of known cities with city name and area; others are dropped."""
    return clicks.join(cities.select("city_id", "city_name", "area"), "city_id") \
        .select(*keep, "city_id", "city_name", "area", "product_id")


def area_product_clicks(located: DataFrame, *keep: str) -> DataFrame:
    """Clicks per (area, product), a null area being its own group, with the
    distinct ``city_id:city_name`` labels sorted by code point.  The label
    set is bounded by the number of cities, and partial aggregation keeps a
    hot product to one row per task in the shuffle."""
    return located.groupBy(*keep, "area", "product_id").agg(
        F.count(F.lit(1)).alias("click_count"),
        concat_distinct(city_label(F.col("city_id"), F.col("city_name"))).alias("city_infos"),
    )


def product_statuses(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name",
                           product_status(F.col("extend_info")).alias("product_status"))


def area_products(counts: DataFrame, products: DataFrame, *keep: str) -> DataFrame:
    """Area product counts of known products with name and status."""
    return counts.join(product_statuses(products), "product_id") \
        .select(*keep, "area", "product_id", "click_count", "city_infos",
                "product_name", "product_status")


def area_top_products(enriched: DataFrame, k: int = 3, *keys: str) -> DataFrame:
    """The ``k`` most-clicked known products of each area (ties by id), with
    the area's level.  The literal bound lets Spark keep k rows per area in
    each task before the shuffle."""
    w = Window.partitionBy(*keys, "area").orderBy(F.desc("click_count"), F.asc("product_id"))
    return (enriched.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.lit(k))
            .withColumn("area_level", area_level(F.col("area")))
            .select(*keys, *TOP_COLUMNS))


def area_levels(cities: DataFrame) -> DataFrame:
    return cities.select("city_id", "city_name", "area", area_level(F.col("area")).alias("area_level"))


def city_labels(cities: DataFrame) -> DataFrame:
    return cities.select("city_id", city_label(F.col("city_id"), F.col("city_name")).alias("city_label"))


def area_top_products_from_actions(actions: DataFrame, cities: DataFrame, products: DataFrame,
                                   k: int = 3, *keys: str) -> DataFrame:
    """The whole chain from clean actions to the ranked rows."""
    located = clicks_with_area(product_clicks(actions, *keys), cities, *keys)
    counts = area_product_clicks(located, *keys)
    return area_top_products(area_products(counts, products, *keys), k, *keys)
