"""Removes byte strings that occur more than once in a corpus.

The contexts that may hold a repeat (see :mod:`shoplens.llm.repeats`) are dealt
to shards by their anchor, so strings that can be equal meet in one shard.
Each shard's suffix array is sorted by induction, and a string is a repeat
where the common prefix with a neighbour in the array is long enough.
A context that occurs often is a repeat as a whole; it is sorted once, and only
if its anchor has other contexts to compare with it.

A passage shorter than a repeat, or one with different text around it, can give
an anchor any number of contexts.  Where they exceed a shard, they are spread
over all tasks instead, and their strings are hashed and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import new_work_dir
from shoplens.llm import repeats, rolling
from shoplens.llm.repeats import Window
from shoplens.llm.suffix_array import common_prefixes, suffix_array

ANCHOR_BYTES = 32
#: Bytes sorted together; an anchor with more is crowded.
SHARD = 1 << 20
#: Lies between the contexts of a shard and in no UTF-8 text.
BETWEEN = b"\xff"
#: ``string`` is the hash of a crowded anchor's string that is yet to be
#: counted, ``times`` how often to count it; both are null for a known repeat.
PLACE_COLUMNS = "anchor long, context long, from int, to int, string long, times int"


def _with_crowded(distinct: DataFrame, length: int) -> DataFrame:
    """Marks the contexts of crowded anchors.

    There is at most one such anchor per SHARD bytes of contexts, so their list
    is small enough to broadcast."""
    size = F.sum(F.col("at.n").cast("long") + (length - 1))
    crowded = distinct.groupBy("anchor").agg(size.alias("size")).where(F.col("size") > SHARD)
    marked = distinct.join(F.broadcast(crowded), "anchor", "left")
    return marked.withColumn("crowded", F.col("size").isNotNull()).drop("size")


def _contexts(documents: DataFrame, distinct: DataFrame, window: Window) -> DataFrame:
    """The bytes of every distinct context."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("found").is_valid())
            for part in rolling.slices(batch, "text"):
                data, bounds = rolling.text_buffer(part.column("text"))
                row, run = repeats.flat(part.column("found"))
                start = bounds[row] + run["first"]
                raw = [data[a:b].tobytes() for a, b in zip(start, start + run["n"] + window.length - 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run["anchor"]), pa.array(run["context"]), pa.array(run["times"] > 1),
                     pa.array(raw, pa.binary()), pa.array(run["crowded"].astype(bool))],
                    ["anchor", "context", "copied", "bytes", "crowded"])

    lists = repeats.per_document(
        distinct.select("at.*", "anchor", "context", "times", "crowded"),
        "first", "n", "anchor", "context", "times", "crowded")
    return repeats.with_texts(documents, lists).mapInArrow(
        cut, "anchor long, context long, copied boolean, bytes binary, crowded boolean")


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its ``length``-byte strings occur elsewhere in
    any of the texts."""
    data = np.frombuffer(BETWEEN.join(texts) + BETWEEN, dtype=np.uint8)
    before, prefix = common_prefixes(data, suffix_array(data), max(map(len, texts)) + 8, BETWEEN[0])
    long = np.flatnonzero(prefix >= length)
    repeated = np.zeros(len(data), dtype=bool)
    repeated[long] = True
    repeated[before[long]] = True
    begins = np.cumsum([0, *[len(t) + 1 for t in texts]])
    return [repeated[a:a + max(0, len(t) - length + 1)] for a, t in zip(begins, texts)]


def string_hashes(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, place and hash of every ``length``-byte string in the texts."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sums = rolling.running_sum(rolling.BYTE_CODES[data], rolling.BYTE_BASE)
    sizes = np.array([len(t) for t in texts])
    n = np.maximum(sizes - length + 1, 0)
    of = np.repeat(np.arange(len(texts)), n)
    at = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    start = (np.cumsum(sizes) - sizes)[of] + at
    return of, at, rolling.span_hashes(sums, start, start + length, rolling.BYTE_BASE)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows sorted by anchor, in runs of about SHARD bytes that split no anchor
    but crowded ones, which have runs of their own."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            crowded = row[4]
            if rows and (crowded != rows[-1][4] or size >= SHARD and (crowded or row[0] != rows[-1][0])):
                yield rows
                rows, size = [], 0
            rows.append(row)
            size += len(row[3])
    if rows:
        yield rows


def _repeated_places(spark: SparkSession, contexts: DataFrame, length: int) -> DataFrame:
    """Which bytes of which contexts are repeated.

    What the tasks find is written first, as the strings of crowded anchors are
    read twice: to count them with a map-side step, and to look them up."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _shards(batches):
            anchors, contexts, copied, texts, crowded = zip(*rows)
            if crowded[0]:
                of, start, strings = string_hashes(texts, length)
                end = start + length
                counted = [pa.array(strings.view(np.int64)), pa.array(np.where(copied, 2, 1)[of].astype(np.int32))]
            else:
                of = [i for i, again in enumerate(copied) if again]
                start, end = [0] * len(of), [len(texts[i]) for i in of]
                single = {anchor for anchor, again in zip(anchors, copied) if not again}
                compared = [i for i, anchor in enumerate(anchors) if anchor in single]
                hits = repeated_starts([texts[i] for i in compared], length) if compared else []
                for i, hit in zip(compared, hits):
                    if copied[i]:
                        continue
                    edges = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8)))
                    of += [i] * (len(edges) // 2)
                    start += edges[::2].tolist()
                    end += (edges[1::2] + length - 1).tolist()
                counted = [pa.nulls(len(of), pa.int64()), pa.nulls(len(of), pa.int32())]
            of = pa.array(of, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors, pa.int64()).take(of), pa.array(contexts, pa.int64()).take(of),
                 pa.array(np.asarray(start, dtype=np.int32)), pa.array(np.asarray(end, dtype=np.int32)), *counted],
                ["anchor", "context", "from", "to", "string", "times"])

    path = new_work_dir(spark, "places")
    (contexts.repartition("anchor", F.when(F.col("crowded"), F.col("context")))
     .sortWithinPartitions("anchor", "context").mapInArrow(search, PLACE_COLUMNS)
     .write.option("compression", "zstd").parquet(path))
    places = spark.read.schema(PLACE_COLUMNS).parquet(path)
    strings = places.where("string is not null")
    repeated = strings.groupBy("anchor", "string").agg(F.sum("times").alias("n")).where("n > 1").drop("n")
    # All strings of a context share its anchor, so they overlap or touch and
    # the repeated ones cover one span.
    spans = strings.join(repeated, ["anchor", "string"]).groupBy("anchor", "context").agg(
        F.min("from").alias("from"), F.max("to").alias("to"))
    return places.where("string is null").select("anchor", "context", "from", "to").union(spans)


def remove_repeated_bytes(spark: SparkSession, documents: DataFrame, length: int = 400) -> DataFrame:
    """Removes every byte that lies in a string of ``length`` bytes which also
    starts anywhere else in the corpus, the same document included.

    ``documents`` needs ``doc_id`` (long) and ``text``.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the
    remaining bytes; a cut may fall inside a character, so they are binary.
    Repeats are judged on the input, so all copies go.  A null text is empty; a
    text shorter than ``length`` stays.  Rows without a ``doc_id`` come back
    whole and count as no one's copy; a row given twice is a copy of itself.
    """
    window = Window("byte", length, min(ANCHOR_BYTES, length))
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shared = repeats.shared_runs(spark, documents.where("doc_id is not null"), window)

    distinct = _with_crowded(repeats.distinct_contexts(shared), length)
    places = _repeated_places(spark, _contexts(documents, distinct, window), length)
    spans = shared.join(places, ["anchor", "context"]).select(
        "doc_id", (F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to")).alias("end"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in rolling.slices(batch, "text"):
                data, bounds = rolling.text_buffer(part.column("text"))
                row, span = repeats.flat(part.column("found"))
                gone = repeats.covered(len(data), bounds[row] + span["start"], bounds[row] + span["end"])
                heads = gone.copy()
                heads[1:] &= ~gone[:-1]
                heads[bounds[:-1][bounds[:-1] < len(data)]] |= gone[bounds[:-1][bounds[:-1] < len(data)]]
                removed, runs = (np.diff(np.r_[0, np.cumsum(x)][bounds]) for x in (gone, heads))
                kept = [data[a:b][~gone[a:b]].tobytes() if n else data[a:b].tobytes()
                        for a, b, n in zip(bounds[:-1], bounds[1:], removed)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(removed), pa.array(runs),
                     pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return repeats.with_texts(documents, repeats.per_document(spans, "start", "end")).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
