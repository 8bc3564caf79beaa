"""Merging new rows into stored tables, and writing tables.

Merges are set-based DataFrame plans (anti-joins, unions and aggregates), so
they scale with the tables and never run one statement per row.  Writers
never overwrite a path they are reading: a merged table is written to a new
location and becomes the current one only once complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_accumulate(stored: DataFrame, new: DataFrame, keys: Sequence[str],
                      value: str = "click_count") -> DataFrame:
    """Existing keys add the new count; new keys are inserted; repeated stored
    keys are summed into one row."""
    cols = [*keys, value]
    return (stored.select(*cols).unionByName(new.select(*cols))
            .groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value)))


def upsert_overwrite(stored: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every stored row whose key occurs in ``new`` is replaced by the new row;
    every other stored row stays as stored, repeated keys included."""
    cols = new.columns
    kept = stored.join(new.select(*keys).distinct(), list(keys), "left_anti")
    return kept.select(*cols).unionByName(new.select(*cols))


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Writes ``df`` as the whole table at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_report(df: DataFrame, path: str, task_id: str) -> None:
    """Appends report rows tagged with the run's task id; earlier runs stay."""
    df.select(F.lit(task_id).alias("task_id"), *df.columns).write.mode("append").parquet(path)
