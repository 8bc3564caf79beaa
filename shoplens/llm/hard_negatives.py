"""Mines hard negatives: for an anchor and one of its nearest vectors of the same
label, the vectors of other labels that come close to it, but not too close.

Scores are found by a vertical scan with branch and bound.  Vectors lie in
blocks of columns, one column for each dimension.  For every anchor the columns
are read in falling order of the anchor's entries.  What the columns still to
come can add lies between bounds given by their least and greatest entries;
candidates that can no longer be among the answers leave the bitmap, and what
is left at the end has exact scores.

Anchors and vectors are both cut into blocks of bounded size, and every pair of
blocks is one group of a shuffle, so no task holds more than two blocks and a
label that most vectors share is spread like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.vectors import matrices

#: Grid steps from zero beyond which an entry is no number of an embedding;
#: up to it, scores of 8192 dimensions are exact in double precision.
LARGEST = 1 << 20
ROWS = 1 << 15
FEWEST_ROWS = 1 << 12
#: Columns that are read between two looks at the bounds.
STRIDE = 8
#: What an answer belongs to.
ASKED = ("anchor_id", "place", "positive_id", "positive_score")


@dataclass
class Query:
    """Answers wanted: the ``most`` best scores from ``low`` to ``high``."""

    low: float
    high: float
    most: int


class Columns:
    """Vectors of one length as columns, ordered by label, then id."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, cells: np.ndarray):
        order = np.lexsort([ids, labels])
        self.ids, self.labels, self.cells = ids[order], labels[order], np.ascontiguousarray(cells[order].T)
        self.least, self.greatest = self.cells.min(axis=1), self.cells.max(axis=1)

    def answers(self, anchor: np.ndarray, start: int, end: int, alive: np.ndarray,
                queries: list[Query]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of each query's answers among the rows from ``start``
        to ``end`` that are ``alive``, best first, equal ones by smaller id."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.least, anchor * self.greatest]), axis=0)[:, order]
        rest = np.c_[np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros(2)]
        rows = np.arange(start, end)
        score = np.zeros(end - start, dtype=self.cells.dtype)
        whole = True
        for i, column in enumerate(order.tolist()):
            cells = self.cells[column, start:end] if whole else self.cells[column, rows]
            score += cells * anchor[column]
            low, high = rest[:, i + 1]
            if (i + 1) % STRIDE or high - low > score.max(initial=0) - score.min(initial=0):
                continue
            alive = alive & self._possible(score, alive, low, high, queries)
            if 4 * np.count_nonzero(alive) < len(rows):
                rows, score, alive, whole = rows[alive], score[alive], alive[alive], False
        rows, score = rows[alive], score[alive]
        return [self._best(rows, score, query) for query in queries]

    @staticmethod
    def _possible(score: np.ndarray, alive: np.ndarray, low: float, high: float, queries: list[Query]) -> np.ndarray:
        """Rows that may still be an answer when their final score lies between
        ``score + low`` and ``score + high``."""
        possible = np.zeros(len(score), dtype=bool)
        for query in queries:
            least = query.low
            sure = score[alive & (score + low >= query.low) & (score + high <= query.high)]
            if len(sure) >= query.most:
                least = np.partition(sure, -query.most)[-query.most] + low
            possible |= (score + high >= least) & (score + low <= query.high)
        return possible

    def _best(self, rows: np.ndarray, score: np.ndarray, query: Query) -> tuple[np.ndarray, np.ndarray]:
        inside = (score >= query.low) & (score <= query.high)
        rows, score = rows[inside], score[inside]
        if len(score) > query.most:
            top = score >= np.partition(score, -query.most)[-query.most]
            rows, score = rows[top], score[top]
        order = np.lexsort([self.ids[rows], -score])[:query.most]
        return self.ids[rows[order]], score[order]


def _vectors(table: pa.Table, scale: int) -> dict[int, tuple[pa.Table, np.ndarray]]:
    """By length, the usable rows and their vectors in whole grid steps."""
    found: dict[int, list] = {}
    for batch in table.to_batches():
        for part, cells in matrices(batch, "embedding", LARGEST / scale):
            found.setdefault(cells.shape[1], []).append((part, np.floor(cells * scale)))
    return {size: (pa.Table.from_batches([p for p, _ in parts]), np.concatenate([c for _, c in parts]))
            for size, parts in found.items()}


def _search(scale: int, most: int, negatives: bool):
    """Searches one block of vectors for one block of anchors: the nearest of
    the anchor's label, or those of other labels in each of its windows."""

    def pairs(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
        blocks = _vectors(rows, scale)
        for size, (asked, cells) in _vectors(anchors, scale).items():
            if size not in blocks:
                continue
            found, theirs = blocks[size]
            # Single precision holds whole numbers up to 2 to the power of 24.
            small = size * np.abs(cells).max() * np.abs(theirs).max() < 2**24
            kind = np.float32 if small else np.float64
            block = Columns(found["vec_id"].to_numpy(), found["label"].to_numpy(), theirs.astype(kind))
            windows = asked["windows"].to_pylist() if negatives else [None] * len(asked)
            for number, label, anchor, ranges in zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(),
                                                     cells.astype(kind), windows):
                start, end = np.searchsorted(block.labels, [label, label + 1]).tolist()
                if negatives:
                    alive = np.ones(len(block.ids), dtype=bool)
                    alive[start:end] = False
                    wanted = [Query(w["low"], w["high"], most) for w in ranges]
                    answers = block.answers(anchor, 0, len(alive), alive, wanted)
                    places = [(w["place"], w["positive_id"], w["positive_score"]) for w in ranges]
                else:
                    others = block.ids[start:end] != number
                    answers = block.answers(anchor, start, end, others, [Query(-np.inf, np.inf, most)])
                    places = [(0, 0, 0)]
                for place, (ids, scores) in zip(places, answers):
                    yield (number, *place), ids, scores

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = list(pairs(rows, anchors))
        asked = np.array([key for key, *_ in found], dtype=np.int64).reshape(-1, len(ASKED))
        asked = np.repeat(asked, [len(ids) for _, ids, _ in found], axis=0)
        return pa.table({
            **dict(zip(ASKED, asked.T)),
            "vec_id": np.concatenate([np.zeros(0, dtype=np.int64), *[ids for _, ids, _ in found]]),
            "score": np.concatenate([np.zeros(0), *[scores for *_, scores in found]]).astype(np.int64)})
    return search


def _nearest(vectors: DataFrame, anchors: DataFrame, blocks: int, anchor_blocks: int, search, most: int) -> DataFrame:
    """The ``most`` best of all blocks' answers for each anchor and place."""
    def part(of: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    rows = vectors.select("*", part(blocks).alias("block"), every(anchor_blocks).alias("anchor_block"))
    asked = anchors.toDF(*anchors.columns).select("*", part(anchor_blocks).alias("anchor_block"), every(blocks).alias("block"))
    key = ["block", "anchor_block"]
    found = rows.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
        search, ", ".join(f"{name} long" for name in (*ASKED, "vec_id", "score")))
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= F.lit(most))


def mine(spark: SparkSession, vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``: for each anchor, and each of the ``positives`` nearest
    other vectors of its label, the best ``negatives`` vectors of other labels
    that score from ``low`` to ``high`` percent of the positive.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored.  ``is_anchor`` tells which rows to search for.  Entries count in
    whole steps of ``1 / scale``, rounded down; a score is an inner product in
    steps.  Equal scores go by smaller ``vec_id``.

    Rows with a null id or label, or with a vector that is null, empty or holds
    nulls, numbers that are not finite or ones beyond a million steps take no
    part.  Vectors of different lengths are not compared.  Repeated rows are
    rows of their own, but an anchor is searched for once (of several with its
    id, the one with the least label and vector) and is not its own positive.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                          F.col("embedding").cast("array<double>").alias("embedding"), is_anchor.alias("asked")
                          ).where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) <= F.lit(LARGEST / scale)))
    anchors = (rows.where(F.col("asked") & usable).groupBy("vec_id")
               .agg(F.min(F.struct("label", "embedding")).alias("first")).select("vec_id", "first.*"))
    rows = rows.drop("asked")
    count, asked = rows.agg(F.count(F.lit(1))).first()[0], anchors.count()
    blocks = max(-(-count // ROWS), min(2 * spark.sparkContext.defaultParallelism, -(-count // FEWEST_ROWS)), 1)
    anchor_blocks = max(-(-asked // ROWS), 1)

    near = _nearest(rows, anchors, blocks, anchor_blocks, _search(scale, positives, False), positives)
    bound = F.col("score").cast("decimal(38,0)")
    near = near.select(
        F.col("anchor_id").alias("vec_id"), F.struct(
            F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
            F.ceil(bound * low / 100).cast("long").alias("low"),
            F.floor(bound * high / 100).cast("long").alias("high")).alias("window"))
    windows = near.where("window.low <= window.high").groupBy("vec_id").agg(F.collect_list("window").alias("windows"))
    far = _nearest(rows, anchors.join(windows, "vec_id"), blocks, anchor_blocks, _search(scale, negatives, True),
                   negatives)
    return far.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
