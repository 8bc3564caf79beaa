"""Removes passages that occur more than once in a corpus, word by word.

Seed and extend: the winnowed anchors of :mod:`shoplens.llm.repeats` are the
seeds.  Documents meet on equal seeds, and each seed is extended to both sides
in every way that reaches the length threshold: ``l`` words to the left and
the rest to the right.  An extension that another place shares is a repeat;
overlapping ones merge into the maximal repeats.  Places are not compared in
pairs.  Their extensions are hashed and counted, so a seed shared by thousands
of documents costs thousands of rows, not millions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import repeats, rolling
from shoplens.llm.repeats import Window

#: Longer anchors are shared by chance less often, but there are more of them.
ANCHOR_WORDS = 8


def _extensions(documents: DataFrame, contexts: DataFrame, window: Window) -> DataFrame:
    """Every extension of every distinct context, with its place in the run as one bit."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("found").is_valid())
            for part in rolling.slices(batch, "text", 1 << 18):
                sums, base, firsts = repeats.hashed_units(*rolling.text_buffer(part.column("text")), "word")
                row, run = repeats.flat(part.column("found"))
                n = run["n"].astype(np.int64)
                of = np.repeat(np.arange(len(n)), n)
                j = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
                start = (firsts[row] + run["first"])[of] + j
                words = rolling.span_hashes(sums, start, start + window.length, base)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run["anchor"][of]), pa.array(words.view(np.int64)), pa.array(run["context"][of]),
                     pa.array(1 << j), pa.array(run["times"][of])],
                    ["anchor", "words", "context", "place", "times"])

    lists = repeats.per_document(
        contexts.select("at.*", "anchor", "context", "times"), "first", "n", "anchor", "context", "times")
    return repeats.with_texts(documents, lists).mapInArrow(
        extend, "anchor long, words long, context long, place long, times long")


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, length: int = 35) -> DataFrame:
    """Removes every word that lies in a run of ``length`` words which also
    starts anywhere else in the corpus, the same document included.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are not
    looked at.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``,
    the remaining words joined by one space.  Repeats are judged on the input,
    so all copies go.  Words are separated by ASCII white space.  A null or
    empty text has no words; a text shorter than ``length`` loses none.  Rows
    without a ``doc_id`` come back whole and count as no one's copy; a row given
    twice is a copy of itself.  An empty table gives an empty result.
    """
    window = Window("word", length, min(ANCHOR_WORDS, length))
    if window.most_windows > 63:
        window = Window("word", length, length - 62)
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shared = repeats.shared_runs(spark, documents.where("doc_id is not null"), window)
    contexts = repeats.distinct_contexts(shared)
    extensions = _extensions(documents, contexts, window)
    repeated = extensions.groupBy("anchor", "words").agg(F.sum("times").alias("n")).where("n > 1").drop("n")
    # All windows of a context that occurs again are repeats, so only those of
    # single contexts are looked up.
    whole = contexts.where("times > 1").selectExpr(
        "anchor", "context", "shiftrightunsigned(-1L, 64 - at.n) AS places")
    places = (extensions.where("times = 1").join(repeated, ["anchor", "words"])
              .groupBy("anchor", "context").agg(F.bit_or("place").alias("places")).union(whole))
    found = repeats.per_document(shared.join(places, ["anchor", "context"]), "first", "places")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifts = np.arange(window.most_windows)
        for batch in batches:
            for part in rolling.slices(batch, "text"):
                row, run = repeats.flat(part.column("found"))
                which, j = np.nonzero((run["places"][:, None] >> shifts) & 1)
                start = run["first"][which] + j
                order = np.searchsorted(row[which], np.arange(part.num_rows + 1))
                n_words, n_removed, kept = [], [], []
                for i, text in enumerate(part.column("text")):
                    words = (text.as_py() or "").encode().split()
                    n_words.append(len(words))
                    own = start[order[i]:order[i + 1]]
                    if len(own):
                        gone = repeats.covered(len(words), own, own + window.length)
                        words = list(compress(words, ~gone))
                    n_removed.append(n_words[-1] - len(words))
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                     pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return repeats.with_texts(documents, found).mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")
