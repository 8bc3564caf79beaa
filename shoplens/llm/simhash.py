"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

Two fingerprints at most ``d`` bits apart have a value midway, at most half of
``d`` from either.  So every distinct fingerprint is sent to all values within
half the distance, and fingerprints that meet on a value are links.  All that
meet there lie within ``d`` of each other, and a value has few neighbours (65
for ``d = 2``), so no meeting place is ever large and linking each to the least
one loses no connection.  Copies share a fingerprint and travel once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.config import new_work_dir
from shoplens.llm import rolling
from shoplens.operators.components import connected_components

SEED = 42
#: Shingles whose bits are counted at once.
PART = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is set where more than half of the shingle hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())),
        np.uint64, len(words) - size + 1)
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), PART):
        octets = hashes[i:i + PART].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * votes > len(hashes)).tolist())


def signed(documents: DataFrame, shingle_words: int, name: str) -> DataFrame:
    """``documents`` with the fingerprint of ``text`` in a last column."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = rolling.text_buffer(batch.column("text"))
            signs = [fingerprint(data[a:b].tobytes(), shingle_words) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.array(signs, dtype=np.uint64).view(np.int64))],
                [*batch.schema.names, name])

    return documents.mapInArrow(sign, StructType([*documents.schema, StructField(name, LongType())]))


def links(signs: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints of ``signs``
    at most ``max_distance`` bits apart."""
    half = (max_distance + 1) // 2
    flips = [sum(1 << i for i in bits) for n in range(half + 1) for bits in combinations(range(64), n)]
    masks = [m - (1 << 64) if m >> 63 else m for m in flips]
    own = F.col("fingerprint")
    near = signs.select("fingerprint").distinct().select(
        own, F.explode(F.array(*[own.bitwiseXOR(F.lit(m).cast("long")) for m in masks])).alias("value"))
    if max_distance % 2 == 0:
        met = near.select(F.min("fingerprint").over(Window.partitionBy("value")).alias("a"), own.alias("b"))
    else:
        # Halves are rounded up here, so two that meet can be one bit too far
        # apart and each pair is looked at.
        met = near.join(near.select("value", own.alias("a")), "value").select("a", own.alias("b"))
    pairs = met.where("a < b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, shingle_words: int = 3,
                          max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the least
    ``doc_id`` that a chain of links reaches, for every row of ``documents``.

    ``documents`` needs ``doc_id`` and ``text``.  Letters A-Z are lower-cased,
    words are separated by ASCII white space.  A text with fewer words than a
    shingle is one shingle; one without words, null included, has fingerprint
    0 and is linked like any other.  Repeated rows come back repeated.  A row
    without a ``doc_id`` belongs to its group but never names it, so a group
    of such rows alone has a null ``component_id``.
    """
    path = new_work_dir(spark, "fingerprints")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed(texts, shingle_words, "fingerprint").drop("text").write.option("compression", "zstd").parquet(path)
    signs = spark.read.schema("doc_id long, fingerprint long").parquet(path)
    roots = connected_components(spark, links(signs, max_distance))
    rooted = signs.join(roots, signs.fingerprint == roots.node, "left").select(
        "doc_id", "fingerprint", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(least, "root").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(spark: SparkSession, documents: DataFrame, shingle_words: int = 3,
                       max_distance: int = 2) -> DataFrame:
    """One row of every group of near duplicates, unchanged: the one with the
    least ``doc_id``, or any if none of the group has one.

    The groups are those of :func:`near_duplicate_groups`.  The row is picked
    by an aggregate with a map-side step, so a large group sends one row per
    task."""
    name = "fingerprint"
    while name in map(str.lower, documents.columns):
        name += "_"
    path = new_work_dir(spark, "signed-documents")
    signed(documents, shingle_words, name).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    roots = connected_components(spark, links(rows.select(F.col(name).alias("fingerprint")), max_distance))
    packed = rows.select(F.col(name).alias("sign"), F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    return (packed.join(roots, packed.sign == roots.node, "left")
            .groupBy(F.coalesce("root", "sign").alias("group"))
            .agg(F.min_by("document", F.struct(F.col("document.doc_id").isNull(), "document.doc_id")).alias("document"))
            .select("document.*"))
