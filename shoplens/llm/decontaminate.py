"""Finds benchmark items inside documents, a few edits apart or exact, in any
letter case.

The q-gram lemma: a passage at most ``e`` edits from an item of length ``m``
shares at least ``m + 1 - q * (1 + e)`` of its q-grams, and they lie on
neighbouring diagonals (place in the text minus place in the item).  Shared
q-grams are counted in overlapping bands of diagonals; bands that reach the
bound are checked by a banded alignment.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import rolling

CHARACTER = np.uint64(0xA0761D6478BD642F)
FILTER_BITS = 20
#: Characters of benchmark text that are searched for in one pass.
BLOCK = 8_000_000
#: No code point past the supplementary multilingual plane has a letter case.
LAST_CASED = 0x1FFFF


def gram_keys(points: np.ndarray, q: int) -> np.ndarray:
    codes = (points.astype(np.uint64) + np.uint64(1)) * CHARACTER
    codes ^= codes >> np.uint64(29)
    return rolling.gram_hashes(rolling.running_sum(codes, rolling.BYTE_BASE), q, rolling.BYTE_BASE)


def folded_case() -> np.ndarray:
    """For every code point the one that stands for its letter in any case.

    One code point becomes one, so places in a text stay right; letters whose
    other case is longer, such as the German sharp s, keep their length."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for point in range(LAST_CASED + 1):
        letter = chr(point)
        upper = letter.upper()
        table[point] = ord((upper if len(upper) == 1 else letter).lower()[0])
    return table


FOLDED = folded_case()


def code_points(text: str) -> np.ndarray:
    """The text's code points without their letter case."""
    return FOLDED[np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)]


@dataclass
class Items:
    """Benchmark items with an index of their q-grams."""

    ids: list[int]
    texts: list[str]
    q: int
    edit_rate: float

    def __post_init__(self) -> None:
        self.points = [code_points(t) for t in self.texts]
        self.lengths = np.array([len(p) for p in self.points], dtype=np.int64)
        # Short items get fewer edits, so that the lemma asks for one gram at least.
        self.edits = np.minimum((self.lengths * self.edit_rate).astype(np.int64), self.lengths // self.q - 1)
        self.least = self.lengths + 1 - self.q * (1 + self.edits)
        grams = [gram_keys(p, self.q) for p in self.points]
        keys = np.concatenate([*grams, np.zeros(0, dtype=np.uint64)])
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([*[np.arange(len(g)) for g in grams], np.zeros(0, dtype=np.int64)])
        order = np.argsort(keys, kind="stable")
        self.keys, first = np.unique(keys[order], return_index=True)
        self.begins = np.r_[first, len(order)]
        self.item, self.place = item[order], place[order]
        self.maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.maybe[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in the text, item and place in the item of each shared gram."""
        at = np.flatnonzero(self.maybe[grams >> np.uint64(64 - FILTER_BITS)])
        if not len(at) or not len(self.keys):
            return (np.zeros(0, dtype=np.int64),) * 3
        key = np.minimum(np.searchsorted(self.keys, grams[at]), len(self.keys) - 1)
        known = self.keys[key] == grams[at]
        at, key = at[known], key[known]
        sizes = self.begins[key + 1] - self.begins[key]
        posting = np.arange(sizes.sum()) + np.repeat(self.begins[key] - (np.cumsum(sizes) - sizes), sizes)
        return np.repeat(at, sizes), self.item[posting], self.place[posting]


def aligned_edits(item: np.ndarray, points: np.ndarray, starts: np.ndarray, width: int,
                  lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Least edits between ``item`` and any passage that starts at one of
    ``width`` places from each start on; characters outside a text's bounds
    match nothing."""
    steps = np.arange(width + 1)
    cost = np.zeros((len(starts), width + 1), dtype=np.int64)
    for i, character in enumerate(item):
        at = starts[:, None] + i + steps
        inside = (at >= lows[:, None]) & (at < highs[:, None])
        differ = ~inside | (points[np.clip(at, 0, len(points) - 1)] != character)
        best = cost + differ
        best[:, :-1] = np.minimum(best[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(best - steps, axis=1) + steps
    return cost.min(axis=1)


def leaks_in(groups: list[Items], data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Row, item id, place and edits of matches of each item in each text, the
    best of a row and an item before its others."""
    points = code_points(data.tobytes().decode())
    leads = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    for items in groups:
        yield from matches(items, points, leads[bounds])


def matches(items: Items, points: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    at, item, place = items.hits(gram_keys(points, items.q))
    if not len(at):
        return
    row = np.searchsorted(bounds, at, side="right") - 1
    inside = at + items.q <= bounds[row + 1]
    at, item, place, row = at[inside], item[inside], place[inside], row[inside]
    diagonal, step = at - place + int(items.lengths.max()), items.edits[item] + 1
    band = diagonal // step
    # Each hit counts in its band and the one before, so every stretch of
    # edits + 1 neighbouring diagonals lies whole in some band of twice that.
    keys = np.stack([np.r_[row, row], np.r_[item, item], np.r_[band, band - 1]], axis=1)
    order = np.lexsort(keys.T[::-1])
    keys = keys[order]
    heads = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else order
    counts = np.diff(np.r_[heads, len(keys)])
    keys = keys[heads[counts >= items.least[keys[heads, 1]]]]
    for number in np.unique(keys[:, 1]).tolist():
        rows, bands = keys[keys[:, 1] == number][:, [0, 2]].T
        edits = int(items.edits[number])
        starts = bands * (edits + 1) - int(items.lengths.max()) - edits
        found = np.empty(len(rows), dtype=np.int64)
        for i in range(0, len(rows), 4096):
            part = slice(i, i + 4096)
            found[part] = aligned_edits(items.points[number], points, starts[part], 4 * edits + 2,
                                        bounds[rows[part]], bounds[rows[part] + 1])
        for i in np.lexsort([starts, found, rows]).tolist():
            if found[i] <= edits:
                yield int(rows[i]), items.ids[number], int(max(0, starts[i] + edits - bounds[rows[i]])), int(found[i])


def item_blocks(benchmark: DataFrame, q: int, edit_rate: float) -> Iterator[list[Items]]:
    """Blocks of items, each grouped by the length of their grams: ``q``, or the
    whole item if it is shorter."""
    def grouped(rows: list) -> list[Items]:
        lengths = sorted({min(q, len(row.text)) for row in rows})
        return [Items([row.item_id for row in rows if min(q, len(row.text)) == n],
                      [row.text for row in rows if min(q, len(row.text)) == n], n, edit_rate) for n in lengths]

    rows, size = [], 0
    for row in benchmark.toLocalIterator():
        if rows and size + len(row.text) > BLOCK:
            yield grouped(rows)
            rows, size = [], 0
        rows.append(row)
        size += len(row.text)
    yield grouped(rows)


def searched(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text != ''")


def find_leaks(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, q: int = 12,
               edit_rate: float = 0.05) -> DataFrame:
    """``doc_id``, ``item_id``, ``start`` (about where, in characters) and
    ``edits`` for every benchmark item that a document holds, whole, with at
    most ``edit_rate`` edits a character.  Letter case is no edit.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs
    ``item_id`` and ``text``.  The benchmark is the query set: it is read in
    blocks of bounded size, and each block is looked up in one pass over all
    documents.  Items of under ``2 * q`` characters must be held exactly, as the
    lemma tells nothing about edits in them.  Null and empty texts hold
    nothing, and null and empty items are held by none.  Repeated documents
    give repeated rows; items that share an id count as one.
    """
    found = None
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    for items in item_blocks(searched(benchmark), q, edit_rate):
        leaks = documents.mapInArrow(_search(spark.sparkContext.broadcast(items)),
                                     "doc_id long, item_id long, start long, edits long")
        found = leaks if found is None else found.union(leaks)
    return found


def remove_leaks(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, q: int = 12,
                 edit_rate: float = 0.05) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, unchanged; see
    :func:`find_leaks` for what counts as holding one."""

    def clean(shared):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in rolling.slices(batch, "text"):
                    leaks = leaks_in(shared.value, *rolling.text_buffer(part.column("text")))
                    kept = np.ones(part.num_rows, dtype=bool)
                    kept[[row for row, *_ in leaks]] = False
                    yield part.filter(pa.array(kept))
        return keep

    for items in item_blocks(searched(benchmark), q, edit_rate):
        documents = documents.mapInArrow(clean(spark.sparkContext.broadcast(items)), documents.schema)
    return documents


def _search(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            for part in rolling.slices(batch, "text"):
                best = {}
                for row, item, start, edits in leaks_in(items, *rolling.text_buffer(part.column("text"))):
                    if edits < best.get((row, item), (edits + 1,))[0]:
                        best[row, item] = edits, start
                rows = pa.array([row for row, _ in best], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(rows), pa.array([item for _, item in best], pa.int64()),
                     pa.array([s for _, s in best.values()], pa.int64()),
                     pa.array([e for e, _ in best.values()], pa.int64())],
                    ["doc_id", "item_id", "start", "edits"])
    return search
