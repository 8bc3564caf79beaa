"""Whitens embeddings: centred, turned to their principal components, and scaled
so that every component has variance one and none correlates with another.

Entries are put on a grid first.  Sums over it are whole numbers, so the
covariance is exact and doesn't depend on the order in which tasks finish.
Tasks send one sum per pair of dimensions; only these reach the program, which
finds the leading components (:mod:`shoplens.llm.eigen`) and sends them to the
tasks that project the vectors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.eigen import EPSILON, leading_components
from shoplens.llm.vectors import matrices

#: Grid steps from zero beyond which an entry is no number of an embedding.
LARGEST = 1 << 20
SCHEMA = ("vec_id long, n long, deviation long, whitened array<double>, explained array<double>, "
          "identity_error double")


@dataclass
class Whitening:
    """Where vectors lie and how they are turned and scaled."""

    scale: int
    n: int
    centre: np.ndarray  # The mean in grid steps, rounded.
    rest: np.ndarray  # What n times the mean exceeds n times ``centre`` by.
    directions: np.ndarray  # One column for each component.
    explained: np.ndarray  # Each component's share of the variance.

    def steps(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """The usable rows with their whole grid steps from ``centre``."""
        for batch, cells in grid(batches, self.scale, len(self.centre)):
            yield batch, cells - self.centre

    def project(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.rest / self.n) @ self.directions


def grid(batches: Iterator[pa.RecordBatch], scale: int,
         size: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for part, cells in matrices(batch, "embedding", LARGEST / scale, size):
            yield part, np.floor(cells * scale)


def _sums(vectors: DataFrame, of: Callable[[Iterator[pa.RecordBatch]], dict], kind: str) -> DataFrame:
    """``size, place, n, total``: the arrays that ``of`` returns for each task,
    keyed by vector size with a row count, added up over all tasks."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, (n, total) in of(batches).items():
            total = total.ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(total), size)), pa.array(np.arange(len(total))),
                 pa.array(np.full(len(total), n)), pa.array(total)], ["size", "place", "n", "total"])

    wide = "double" if kind == "double" else "decimal(38,0)"
    return (vectors.mapInArrow(rows, f"size long, place long, n long, total {kind}")
            .groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast(wide)).alias("total")))


def _array(sums: DataFrame, shape: tuple[int, ...], kind: type) -> np.ndarray:
    out = np.zeros(int(np.prod(shape)), dtype=object if kind is int else kind)
    for row in sums.collect():
        out[row.place] = kind(row.total)
    return out.reshape(shape)


def fit(vectors: DataFrame, components: int, scale: int) -> Whitening | None:
    """The whitening of a column ``embedding``; None if it has no usable row."""

    def totals(batches: Iterator[pa.RecordBatch]) -> dict:
        found = defaultdict(lambda: (0, 0))
        for part, cells in grid(batches, scale):
            n, total = found[cells.shape[1]]
            found[cells.shape[1]] = n + len(cells), total + cells.astype(np.int64).sum(axis=0)
        return found

    by_size = _sums(vectors, totals, "long").groupBy("size").agg(
        F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "total"))).alias("totals"))
    most = by_size.orderBy(F.desc("n"), F.desc("size")).limit(1).collect()
    if not most:
        return None
    size, n = most[0].size, most[0].n
    sums = np.array([int(t.total) for t in most[0].totals], dtype=object)
    centre = (2 * sums + n) // (2 * n)
    rest = sums - n * centre
    model = Whitening(scale, n, centre.astype(np.float64), rest.astype(np.float64), np.zeros((size, 0)), np.zeros(0))

    def products(batches: Iterator[pa.RecordBatch]) -> dict:
        total = np.zeros((size, size), dtype=np.int64)
        for _, steps in model.steps(batches):
            # As many rows at a time as keep sums of doubles exact.
            run = max(1, 2**53 // int(max(1, np.abs(steps).max()) ** 2))
            for i in range(0, len(steps), run):
                total += (steps[i:i + run].T @ steps[i:i + run]).astype(np.int64)
        return {size: (0, total)}

    moments = _array(_sums(vectors, products, "long"), (size, size), int)
    covariance = ((n * moments - np.outer(rest, rest)) / (n * n)).astype(np.float64)
    values, directions = leading_components(covariance, components)
    real = values > EPSILON * size * max(values[0], 0)
    model.directions = directions[:, real] / np.sqrt(values[real])
    model.explained = values[real] / np.trace(covariance) if real.any() else values[real]
    return model


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the
    identity, measured on all of them."""
    k = len(model.explained)

    def products(batches: Iterator[pa.RecordBatch]) -> dict:
        total = np.zeros((k + 1, k))
        for _, steps in model.steps(batches):
            whitened = model.project(steps)
            total += np.vstack([whitened.T @ whitened, whitened.sum(axis=0)])
        return {k: (0, total)}

    total = _array(_sums(vectors, products, "double"), (k + 1, k), float) / model.n
    return float(np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max())


def whiten(spark: SparkSession, vectors: DataFrame, components: int = 32, scale: int = 64) -> DataFrame:
    """For every usable row ``vec_id``, ``n`` (rows that were fitted),
    ``deviation``, the ``whitened`` vector, the share of the variance that each
    of its entries has ``explained``, and the ``identity_error`` of them all.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    A vector's entries count in whole steps of ``1 / scale``, rounded down.
    ``deviation`` is the squared distance from the mean in steps, times ``n``
    squared, exact; null where it passes a long.

    Left out are rows whose vector is null, empty, of another length than most
    or holds nulls, numbers that are not finite or ones beyond a million
    steps.  Repeated rows count as often as they occur, and a null ``vec_id``
    stays null.  Directions in which the vectors don't differ are no
    components, so equal vectors have an empty ``whitened``; so fewer than
    ``components`` entries may come back.  An empty table gives no rows.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    model = fit(vectors.select("embedding"), components, scale)
    if model is None:
        return spark.createDataFrame([], SCHEMA)
    error = identity_error(vectors.select("embedding"), model) if len(model.explained) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = model.rest.astype(np.int64)
        for part, steps in model.steps(batches):
            whitened = model.project(steps)
            # Whole numbers may wrap around on the way to a sum that fits.
            exact = ((model.n * steps.astype(np.int64) - rest) ** 2).sum(axis=1)
            about = ((model.n * steps - rest) ** 2).sum(axis=1)
            ends = np.arange(len(steps) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(exact, mask=about >= 2.0**63),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))],
                ["vec_id", "deviation", "whitened"])

    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return vectors.mapInArrow(project, "vec_id long, deviation long, whitened array<double>").select(
        "vec_id", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
        F.lit(error).alias("identity_error"))
