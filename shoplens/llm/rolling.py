"""Rolling hashes and winnowing over whole Arrow batches of texts.

The texts of a batch lie back to back in one byte buffer, so words, their
hashes, the hashes of runs of words or bytes, and the least hash of every
window are all computed by numpy over the buffer at once.  A polynomial hash
modulo 2**64 needs only a running sum: the hash of ``[i, j)`` is
``(sum[j] - sum[i]) * base**-i``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_RANDOM = np.random.default_rng(20260301)
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
BYTE_BASE = U64(0x9E3779B97F4A7C15)
WORD_BASE = U64(0xD6E8FEB86659FD93)
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bits of a window key that hold the position; the rest hold the hash.
POSITION_BITS = 31

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2**64 for ``i <= n``."""
    known = _powers.get(int(base))
    if known is None or len(known[0]) <= n:
        size = 1 << max(16, int(n + 1).bit_length())
        inverse = pow(int(base), -1, 2**64)
        tables = []
        for b in (int(base), inverse):
            table = np.full(size, b, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        known = _powers[int(base)] = (tables[0], tables[1])
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word, in place."""
    h ^= h >> U64(32)
    h *= U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    h *= U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    return h


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back and each text's bounds in
    them; a null text is empty."""
    if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type):
        width = np.int64
    else:
        width = np.int32
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Runs of rows holding about ``most`` bytes of text each, so that the
    working arrays stay small; one longer text is a run of its own."""
    if batch.num_rows == 0:
        return
    _, bounds = text_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(bounds, bounds[start] + most, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def running_sum(codes: np.ndarray, base: np.uint64) -> np.ndarray:
    out = np.empty(len(codes) + 1, dtype=np.uint64)
    out[0] = 0
    np.cumsum(codes * powers(base, len(codes))[0][:len(codes)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """Mixed hashes of the spans ``[starts, ends)`` of the hashed sequence."""
    inverse = powers(base, len(sums))[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def gram_hashes(sums: np.ndarray, k: int, base: np.uint64) -> np.ndarray:
    """Mixed hashes of every run of ``k`` neighbours."""
    n = len(sums) - k
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    return mix((sums[k:] - sums[:n]) * powers(base, n)[1][:n])


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (a run without ASCII white space) and the
    index of each text's first word, with the number of words at the end."""
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = WHITE_SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:])
    # Texts lie back to back: a word that runs over a text's end is cut there.
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    cut = np.unique(inner[~space[inner] & ~space[inner + 1]]) if len(inner) else inner
    if len(cut):
        starts = np.sort(np.concatenate([starts, cut]))
        ends = np.sort(np.concatenate([ends, cut]))
    return starts, ends, np.searchsorted(starts, bounds)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every run of ``width`` neighbours."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    if width == 1:
        return values
    pad = -len(values) % width
    blocks = np.concatenate([values, np.full(pad, np.iinfo(values.dtype).max, dtype=values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` neighbouring grams, the position of its
    anchor: the gram with the least hash, the first of equals.

    The choice depends on the window's content alone, so equal windows have
    the same anchor at the same place."""
    mask = U64((1 << POSITION_BITS) - 1)
    if len(grams) > int(mask):
        raise ValueError(f"a text of over {int(mask)} units must be cut before winnowing")
    keys = (grams & ~mask) | np.arange(len(grams), dtype=np.uint64)
    return (window_minima(keys, width) & mask).astype(np.int64)
