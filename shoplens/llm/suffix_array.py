"""Suffix arrays by induced sorting, and their longest common prefixes.

Every step handles a whole bucket (all suffixes with one first byte) with
numpy instead of one suffix at a time, so the work stays linear.
"""

from __future__ import annotations

import numpy as np


def suffix_types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one.  The text must end in
    a character smaller than all others."""
    n = len(text)
    small = np.ones(n, dtype=bool)
    differ = text[:-1] != text[1:]
    after = np.minimum.accumulate(np.where(differ, np.arange(n - 1), n - 1)[::-1])[::-1]
    rising = np.append(text[:-1] < text[1:], True)
    small[:-1] = rising[after]
    return small


def induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Sorts all suffixes given the leftmost-smaller ones in order.

    Scanning the array upwards puts the larger suffixes in place, scanning it
    downwards the smaller ones."""
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    begins = ends - counts
    middle = begins + np.bincount(text[~small], minlength=len(counts))
    order = np.full(len(text), -1, dtype=np.int32)
    by_bucket = leftmost[np.argsort(text[leftmost], kind="stable")]
    seeds = np.bincount(text[leftmost], minlength=len(counts))
    upto = np.cumsum(seeds)
    buckets = np.flatnonzero(counts).tolist()

    def deal(found: list[np.ndarray], fill: np.ndarray, step: int) -> None:
        moved = np.concatenate(found)
        if not len(moved):
            return
        to = text[moved]
        arranged = np.argsort(to, kind="stable")
        to, moved = to[arranged], moved[arranged]
        heads = np.flatnonzero(np.r_[True, to[1:] != to[:-1]])
        sizes = np.diff(np.r_[heads, len(to)])
        rank = np.arange(len(to)) - np.repeat(heads, sizes)
        order[fill[to] + step * rank - (step < 0)] = moved
        fill[to[heads]] += step * sizes

    fill = begins.copy()
    for c in buckets:
        found, at = [], begins[c]
        while at < fill[c]:
            before = order[at:fill[c]] - 1
            at = fill[c]
            before = before[before >= 0]
            before = before[~small[before]]
            same = text[before] == c
            own = before[same]
            order[at:at + len(own)] = own
            fill[c] += len(own)
            found.append(before[~same])
        before = by_bucket[upto[c] - seeds[c]:upto[c]] - 1
        deal([*found, before[before >= 0]], fill, 1)
    fill = ends.copy()
    for c in reversed(buckets):
        found, at = [], ends[c]
        while at > fill[c] or at == ends[c]:
            before = order[fill[c]:at][::-1] - 1 if at > fill[c] else order[:0]
            at = fill[c]
            before = before[before >= 0]
            before = before[small[before]]
            same = text[before] == c
            own = before[same]
            order[at - len(own):at] = own[::-1]
            fill[c] -= len(own)
            found.append(before[~same])
            if not len(own):
                break
        before = order[begins[c]:middle[c]][::-1] - 1
        before = before[before >= 0]
        deal([*found, before[small[before]]], fill, -1)
    order[0] = len(text) - 1
    return order


def rank_names(names: np.ndarray) -> np.ndarray:
    """The suffix order of a text of names, by doubling the compared length.

    The names are too many for buckets, but few suffixes remain tied after
    some rounds."""
    rank, length, n = names.astype(np.int64), 1, len(names)
    while True:
        key = rank * (n + 2)
        key[:n - length] += rank[length:] + 1
        order = np.argsort(key, kind="stable")
        sorted_keys = key[order]
        fresh = np.cumsum(np.r_[False, sorted_keys[1:] != sorted_keys[:-1]])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = fresh
        length *= 2
        if fresh[-1] == n - 1 or length >= n:
            return order


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a byte string in sorted order."""
    text = np.append(data.astype(np.int16) + 1, np.int16(0))
    small = suffix_types(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) > 1:
        is_leftmost = np.zeros(len(text), dtype=bool)
        is_leftmost[leftmost] = True
        order = induce(text, small, leftmost)
        found = order[is_leftmost[order]]
        number = np.cumsum(is_leftmost) - 1
        length = np.append(np.diff(leftmost) + 1, 1)[number[found]]
        # Neighbours in order get the same name if the stretches up to the
        # next leftmost-smaller suffix are equal.
        new = np.r_[True, length[1:] != length[:-1]]
        open_ = np.flatnonzero(~new)
        step = 0
        while len(open_):
            differ = text[found[open_] + step] != text[found[open_ - 1] + step]
            new[open_[differ]] = True
            step += 1
            open_ = open_[~differ]
            open_ = open_[length[open_] > step]
        names = np.empty(len(leftmost), dtype=np.int64)
        names[number[found]] = np.cumsum(new) - 1
        leftmost = found if new.all() else leftmost[rank_names(names)]
    return induce(text, small, leftmost)[1:]


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int,
                    between: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For every suffix its neighbour before it in order (-1 for none) and
    how long their common prefix is, by place in the text.

    Only where the bytes before both differ is the length compared, up to
    ``most``; from there it falls by one with each place.  With ``between``,
    the byte that ends each of several texts, comparing starts afresh after
    it, so ``most`` need only exceed the longest text."""
    n = len(data)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    padded = np.zeros(n + most + 16, dtype=np.uint8)
    padded[:n] = data
    words = np.ndarray(n + most + 8, dtype="<u8", buffer=padded, strides=(1,))
    at = np.arange(n)
    compare = (before <= 0) | (at == 0)
    compare[1:] |= data[:-1] != data[before[1:] - 1]
    if between is not None:
        compare[1:] |= data[:-1] == between
    starts = np.flatnonzero(compare & (before >= 0))
    lengths = np.zeros(n, dtype=np.int64)
    left, done = starts, 0
    while len(left) and done < most:
        differ = words[left + done] ^ words[before[left] + done]
        ended = differ != 0
        low = differ[ended] & (~differ[ended] + np.uint64(1))
        lengths[left[ended]] = done + (np.log2(low.astype(np.float64)).astype(np.int64) >> 3)
        left, done = left[~ended], done + 8
    lengths[left] = done
    last = np.maximum.accumulate(np.where(compare, at, 0))
    prefix = np.maximum(lengths[last] - (at - last), 0)
    return before, np.minimum(prefix, n - np.maximum(at, before))
