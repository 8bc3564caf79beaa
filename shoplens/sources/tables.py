"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of a stored table: one Parquet file or folder per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table read with its declared schema (never inferred)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))
