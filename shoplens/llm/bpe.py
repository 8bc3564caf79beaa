"""Byte-level BPE encoding and decoding with a given rank file.

A text is split by the tokenizer's pattern.  The distinct pieces of a run of
texts are encoded together: pieces of similar length fill a padded matrix of
token ids, and each round every row merges its leftmost pair of least rank.
Rows without a pair left to merge leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import rolling

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.iinfo(np.int32).max
#: Longer pieces are merged one by one with a heap: a matrix would take the
#: square of their length.
LONGEST_ROW = 256
#: Distinct pieces that a task remembers before it starts afresh.
REMEMBERED = 200_000
#: Token ids that are decoded at once.
IDS_AT_ONCE = 1 << 19


class Vocabulary:
    """Token bytes by rank, and the rank of every pair of tokens that merges."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks the single bytes {missing}")
        self.bytes_to_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Vocabulary:
        """From a file with one base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, int]:
        """An open-addressing hash table of pair keys and their ranks, and
        the most slots that a key can lie from its own."""
        found = {}
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                left, right = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        keys = np.fromiter(found, np.int64, len(found))
        ranks = np.fromiter(found.values(), np.int32, len(found))
        size = 1 << max(4, (4 * len(keys)).bit_length())
        table, values = np.full(size, -1, dtype=np.int64), np.full(size, NO_RANK, dtype=np.int32)
        slot, left, probes = self._slots(keys, size), np.arange(len(keys)), 0
        while len(left):
            at = (slot[left] + probes) & (size - 1)
            free = np.flatnonzero(table[at] < 0)
            _, one = np.unique(at[free], return_index=True)
            taken = free[one]
            table[at[taken]], values[at[taken]] = keys[left[taken]], ranks[left[taken]]
            left, probes = np.delete(left, taken), probes + 1
        return table, values, probes

    @staticmethod
    def _slots(keys: np.ndarray, size: int) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) & (size - 1)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair merges to, or NO_RANK."""
        table, values, probes = self.pairs
        keys = left.astype(np.int64) << 32 | right
        out = np.full(len(keys), NO_RANK, dtype=np.int32)
        todo = np.flatnonzero(right >= 0)
        slots = self._slots(keys[todo], len(table))
        for step in range(probes):
            at = (slots + step) & (len(table) - 1)
            seen = table[at]
            hit = seen == keys[todo]
            out[todo[hit]] = values[at[hit]]
            more = ~hit & (seen >= 0)
            todo, slots = todo[more], slots[more]
            if not len(todo):
                break
        return out

    @cached_property
    def token_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens' bytes back to back, and where each rank's begin."""
        top = max(self.tokens) + 1
        lengths = np.array([len(self.tokens.get(i, b"")) for i in range(top)])
        data = np.frombuffer(b"".join(self.tokens.get(i, b"") for i in range(top)), dtype=np.uint8)
        return data, np.r_[0, np.cumsum(lengths)]


def merge_rows(vocabulary: Vocabulary, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merges the rows of a matrix of ids, padded by -1, to the end.

    Yields the numbers of the rows that are done and their ids."""
    rows = np.arange(len(ids))
    ranks = vocabulary.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
    while len(rows):
        at = ranks.argmin(axis=1)
        best = ranks[np.arange(len(rows)), at]
        over = best == NO_RANK
        if over.any():
            yield rows[over], ids[over]
            rows, ids, ranks, at, best = rows[~over], ids[~over], ranks[~over], at[~over], best[~over]
            if not len(rows):
                return
        width, row = ids.shape[1], np.arange(len(rows))
        shift = np.arange(width - 1) > at[:, None]
        end = np.full((len(rows), 1), -1, dtype=np.int32)
        ids = np.where(shift, ids[:, 1:], ids[:, :-1])
        ids[row, at] = best
        ids = np.hstack([ids, end])
        ranks = np.hstack([np.where(shift[:, :-1], ranks[:, 1:], ranks[:, :-1]), -end * NO_RANK])
        ranks[row, at] = vocabulary.pair_ranks(best, ids[row, at + 1])
        before = np.flatnonzero(at > 0)
        ranks[before, at[before] - 1] = vocabulary.pair_ranks(ids[before, at[before] - 1], best[before])
        filled = int((ids >= 0).sum(axis=1).max())
        if filled < width - 1:
            ids, ranks = ids[:, :max(filled, 2)], ranks[:, :max(filled, 2) - 1]


def merge_long(vocabulary: Vocabulary, piece: bytes) -> list[int]:
    """The same merges for one long piece, with a heap of its pairs."""
    ids = vocabulary.bytes_to_ids[np.frombuffer(piece, dtype=np.uint8)].tolist()
    spans = [bytes([b]) for b in piece]
    following, previous = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    heap: list[tuple[int, int, bytes]] = []

    def offer(i: int) -> None:
        j = following[i]
        if i >= 0 and j < len(ids):
            rank = vocabulary.ranks.get(spans[i] + spans[j])
            if rank is not None:
                heapq.heappush(heap, (rank, i, spans[i] + spans[j]))

    for i in range(len(ids) - 1):
        offer(i)
    while heap:
        rank, i, both = heapq.heappop(heap)
        j = following[i]
        if not spans[i] or j >= len(ids) or spans[i] + spans[j] != both:
            continue
        ids[i], spans[i], spans[j] = rank, both, b""
        following[i] = following[j]
        if following[j] < len(ids):
            previous[following[j]] = i
        offer(i)
        if previous[i] >= 0:
            offer(previous[i])
    return [token for token, span in zip(ids, spans) if span]


def encode_pieces(vocabulary: Vocabulary, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces back to back, and where each piece's begin."""
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    whole = np.fromiter((vocabulary.ranks.get(p, -1) for p in pieces), np.int64, len(pieces))
    single = np.flatnonzero(whole >= 0)
    done.append((single, np.zeros(len(single), dtype=np.int64), whole[single]))
    for i in np.flatnonzero((whole < 0) & (lengths > LONGEST_ROW)).tolist():
        ids = merge_long(vocabulary, pieces[i])
        done.append((np.full(len(ids), i), np.arange(len(ids)), np.array(ids, dtype=np.int64)))
    shortest = 1
    for longest in (4, 6, 8, 10, 12, 16, 20, 28, 40, 64, 128, LONGEST_ROW):
        bucket = np.flatnonzero((whole < 0) & (lengths > shortest) & (lengths <= longest))
        shortest = longest
        if not len(bucket):
            continue
        ids = np.full((len(bucket), longest), -1, dtype=np.int32)
        filled = np.arange(longest) < lengths[bucket][:, None]
        ids[filled] = vocabulary.bytes_to_ids[np.frombuffer(b"".join(pieces[i] for i in bucket.tolist()), np.uint8)]
        for rows, merged in merge_rows(vocabulary, ids):
            row, column = np.nonzero(merged >= 0)
            done.append((bucket[rows[row]], column, merged[row, column]))
    piece, place, token = (np.concatenate([part[i] for part in done]) for i in range(3))
    counts = np.bincount(piece, minlength=len(pieces))
    begins = np.r_[0, np.cumsum(counts)]
    out = np.empty(len(token), dtype=np.int32)
    out[begins[piece] + place] = token
    return out, begins


def gather(values: np.ndarray, begins: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen runs of ``values`` back to back, and the end of each."""
    sizes = begins[which + 1] - begins[which]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[which] - (ends - sizes), sizes)
    return values[at], ends


class PieceIds:
    """The ids of the pieces met so far; new ones are encoded together."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.begins = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts back to back, and where each text's begin."""
        if len(self.index) > REMEMBERED:
            self.clear()
        index, known = self.index, len(self.index)
        which = np.array([index.setdefault(piece, len(index)) for text in texts for piece in text], dtype=np.int64)
        ids, begins = encode_pieces(self.vocabulary, [piece.encode() for piece in islice(index, known, None)])
        self.begins = np.r_[self.begins, self.begins[-1] + begins[1:]]
        self.ids = np.r_[self.ids, ids]
        out, ends = gather(self.ids, self.begins, which)
        return out, np.r_[0, ends][np.r_[0, np.cumsum([len(text) for text in texts])].astype(np.int64)]


def encode(spark: SparkSession, documents: DataFrame, rank_file: str, pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every whole text in order.

    ``documents`` needs ``doc_id`` and ``text``.  No special tokens: their
    strings are ordinary text.  A null or empty text has no ids.  Every row
    comes back, repeated ones and those without ``doc_id`` too.  The rank file
    is read once, by the program, and sent to the tasks."""
    shared = spark.sparkContext.broadcast(Vocabulary.read(spark, rank_file))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, split = PieceIds(shared.value), regex.compile(pattern).findall
        for batch in batches:
            for part in rolling.slices(batch, "text"):
                ids, begins = pieces.encode([split(text.as_py() or "") for text in part.column("text")])
                lists = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        tokens, "doc_id long, ids array<int>")


def id_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about IDS_AT_ONCE ids each."""
    for batch in batches:
        ends = np.cumsum(batch.column("ids").value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + IDS_AT_ONCE, side="right")))
            yield batch.slice(start, end - start)
            start = end


def decode(spark: SparkSession, encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded (doc_id, ids)`` with ``decoded``, the bytes that the ids stand
    for.  An id that the vocabulary lacks stands for no bytes."""
    shared = spark.sparkContext.broadcast(Vocabulary.read(spark, rank_file))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, begins = shared.value.token_bytes
        for batch in id_slices(batches):
            lists = batch.column("ids")
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            ids = np.where((ids < 0) | (ids >= len(begins) - 1), len(begins) - 1, ids)
            raw, at = gather(data, np.r_[begins, begins[-1]], ids)
            rows = np.r_[0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]
            offsets = np.r_[0, at][rows].astype(np.int32)
            decoded = pa.Array.from_buffers(
                pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(raw)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), lists, decoded], ["doc_id", "ids", "decoded"])

    return encoded.mapInArrow(texts, "doc_id long, ids array<int>, decoded binary")
