"""Where passages recur in a corpus: the part that both passage removals share.

A *window* is a fixed number of neighbouring units (words or bytes) of one
text.  Winnowing gives every window an *anchor*, the short run of units inside
it with the least hash, so equal windows share their anchor and its place in
them.  Neighbouring windows with one anchor form a *run*; the units they cover
are the run's *context*.  Only runs whose anchor occurs more than once can hold
a repeated window, and equal contexts need a look only once.  A passage copied
into a third of the corpus therefore shrinks to a few distinct contexts with
a count before anything is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import new_work_dir
from shoplens.llm import rolling

RUN_COLUMNS = "anchor long, context long, doc_id long, first int, n int"


@dataclass(frozen=True)
class Window:
    """``length`` units make a window, ``gram`` units an anchor."""

    unit: str
    length: int
    gram: int

    def __post_init__(self) -> None:
        if self.unit not in ("word", "byte"):
            raise ValueError("the unit is 'word' or 'byte'")
        if not 0 < self.gram <= self.length:
            raise ValueError("an anchor lies inside its window")

    @property
    def most_windows(self) -> int:
        """The most windows a run can have."""
        return self.length - self.gram + 1


def hashed_units(data: np.ndarray, bounds: np.ndarray, unit: str) -> tuple[np.ndarray, np.uint64, np.ndarray]:
    """Running hash sums over the units, their base, and each text's first unit."""
    sums = rolling.running_sum(rolling.BYTE_CODES[data], rolling.BYTE_BASE)
    if unit == "byte":
        return sums, rolling.BYTE_BASE, bounds
    starts, ends, firsts = rolling.word_bounds(data, bounds)
    words = rolling.span_hashes(sums, starts, ends, rolling.BYTE_BASE)
    return rolling.running_sum(words, rolling.WORD_BASE), rolling.WORD_BASE, firsts


def runs_of(data: np.ndarray, bounds: np.ndarray, window: Window) -> tuple[np.ndarray, ...]:
    """Anchor hash, context hash, text index, first window and number of
    windows of every run in the texts."""
    sums, base, firsts = hashed_units(data, bounds, window.unit)
    grams = rolling.gram_hashes(sums, window.gram, base)
    anchors = rolling.winnow(grams, window.most_windows)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    last = window.length - 1
    inside = np.flatnonzero(text[:len(anchors)] == text[last:last + len(anchors)])
    if not len(inside):
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    at, of = anchors[inside], text[inside]
    heads = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (of[1:] != of[:-1])])
    n = np.diff(np.r_[heads, len(inside)])
    start = inside[heads]
    contexts = rolling.span_hashes(sums, start, start + n + last, base)
    return grams[at[heads]], contexts, of[heads], start - firsts[of[heads]], n


def runs(documents: DataFrame, window: Window) -> DataFrame:
    """Every run of the texts in ``documents (doc_id, text)``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in rolling.slices(batch, "text", 1 << 18):
                anchor, context, text, first, n = runs_of(*rolling.text_buffer(part.column("text")), window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64)),
                     part.column("doc_id").take(pa.array(text)),
                     pa.array(first.astype(np.int32)), pa.array(n.astype(np.int32))],
                    ["anchor", "context", "doc_id", "first", "n"])

    return documents.mapInArrow(find, RUN_COLUMNS)


def shared_runs(spark: SparkSession, documents: DataFrame, window: Window) -> DataFrame:
    """The runs whose anchor occurs more than once, kept as a table in the
    session's shared folder, as several later steps read them.

    All runs are written first, so the texts are searched once and no Python
    process works beside the shuffles.  Anchors are counted with a map-side
    step and the runs joined to the counts, so adaptive execution can split a
    very common anchor."""
    path = new_work_dir(spark, "runs")
    runs(documents, window).write.option("compression", "zstd").parquet(path)
    found = spark.read.schema(RUN_COLUMNS).parquet(path)
    common = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("anchor")
    path = new_work_dir(spark, "shared-runs")
    found.join(common, "anchor").write.option("compression", "zstd").parquet(path)
    return spark.read.schema(RUN_COLUMNS).parquet(path)


def distinct_contexts(shared: DataFrame) -> DataFrame:
    """One row per distinct context: how often it occurs and where first."""
    return shared.groupBy("anchor", "context").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "first", "n")).alias("at"))


def with_texts(documents: DataFrame, lists: DataFrame) -> DataFrame:
    """Every document with its list, null where it has none.

    Both passes over the texts call this with the same ``documents``, so Spark
    shuffles the texts once and reads that shuffle twice."""
    return documents.join(lists, "doc_id", "left")


def per_document(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows of each document in one list; a document bounds its length."""
    return rows.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("found"))


def flat(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The row index and the fields of every element of an array column."""
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    items = lists.flatten()
    fields = {items.type.field(i).name: items.field(i).to_numpy(zero_copy_only=False)
              for i in range(items.type.num_fields)}
    return np.repeat(np.arange(len(lists)), lengths), fields


def covered(total: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``total`` units lie in any of the spans ``[starts, ends)``."""
    steps = np.bincount(starts, minlength=total + 1) - np.bincount(ends, minlength=total + 1)
    return np.cumsum(steps[:total]) > 0


