"""User, product and city dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.tables import read_table


def distinct_users(users: DataFrame) -> DataFrame:
    """One row per user_id; repeated user rows are exact copies."""
    return users.dropDuplicates(["user_id"])


def read_users(spark: SparkSession, root: str) -> DataFrame:
    return distinct_users(read_table(spark, root, "user_info"))


def read_products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_info")


def read_cities(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_info")
