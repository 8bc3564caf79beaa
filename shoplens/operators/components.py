"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import new_work_dir


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``: ``root`` is the
    least node of its component.

    Alternating large-star and small-star steps: each step points a node's
    neighbours at the least node around it, until every component is a star.
    Steps count by a map-side minimum and a join, so a node with very many
    neighbours is split over tasks.  Every round is written to the session's
    shared folder, which ends its lineage; only a row count and a checksum
    come back to the program.
    """
    folder = new_work_dir(spark, "components")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    before, step = None, 0
    while True:
        path = f"{folder}/{step}"
        links.distinct().write.option("compression", "zstd").parquet(path)
        links = spark.read.schema("a long, b long").parquet(path)
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b")).distinct()
        before, step = now, step + 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        links = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", "m"))
