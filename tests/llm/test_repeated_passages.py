"""Both removals of recurring passages against a direct count of all windows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoplens.llm import suffix_dedup
from shoplens.llm.substring_dedup import remove_repeated_passages
from shoplens.llm.suffix_array import common_prefixes, suffix_array
from shoplens.llm.suffix_dedup import remove_repeated_bytes

SCHEMA = "doc_id long, text string, n_removed string, found int"


def made_up_texts() -> list[tuple]:
    """Random words with planted copies, cuts of copies and odd rows."""
    random = np.random.default_rng(7)

    def words(n: int) -> list[str]:
        return [f"{'naïve' if i % 9 == 0 else 'w'}{i}" for i in random.integers(0, 400, n)]

    shared = words(60)
    texts = [" ".join(words(int(random.integers(0, 120)))) for _ in range(30)]
    texts += [" ".join(words(20) + shared[a:b] + words(15)) for a, b in [(0, 60), (5, 40), (20, 55), (0, 34), (30, 60)]]
    texts += [" ".join(shared)] * 40
    texts += [" ".join(words(10) + shared[:40] + words(5) + shared[:40])]
    texts += ["tick " * 300, "a" * 3000, None, "", " \t\n ", " ".join(shared), "\r\n".join(shared)]
    rows = [(i, text, "clash", i) for i, text in enumerate(texts)]
    return [*rows, rows[3]]


def kept_units(sequences: list, length: int) -> list[tuple]:
    """The units of each sequence outside every window that occurs twice."""
    count = Counter(s[i:i + length] for s in sequences for i in range(len(s) - length + 1))
    out = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - length + 1):
            if count[s[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(s), sum(gone), runs, [u for u, g in zip(s, gone) if not g]))
    return out


@pytest.mark.parametrize("length", [35, 4, 80])
def test_words_match_a_direct_count(spark, length):
    rows = made_up_texts()
    expected = kept_units([tuple((r[1] or "").encode().split()) for r in rows], length)
    got = remove_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), length).collect()
    assert sorted(map(tuple, got)) == sorted(
        (r[0], n, gone, b" ".join(kept).decode()) for r, (n, gone, _, kept) in zip(rows, expected))


@pytest.mark.parametrize("length", [400, 50])
def test_bytes_match_a_direct_count(spark, length):
    rows = made_up_texts()
    expected = kept_units([(r[1] or "").encode() for r in rows], length)
    got = remove_repeated_bytes(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), length).collect()
    assert sorted((r[0], *r[1:4], bytes(r[4])) for r in got) == sorted(
        (r[0], n, gone, runs, bytes(kept)) for r, (n, gone, runs, kept) in zip(rows, expected))


def test_an_anchor_with_many_contexts_is_split():
    n = 3 * suffix_dedup.SHARD // 700
    rows = pa.RecordBatch.from_pydict({"anchor": [5] * n, "context": list(range(n)), "copied": [False] * n,
                                       "bytes": [b"x" * 700] * n, "crowded": [True] * n})
    shards = list(suffix_dedup._shards([rows]))
    assert sum(map(len, shards)) == n
    assert max(sum(len(row[3]) for row in shard) for shard in shards) < 2 * suffix_dedup.SHARD


def test_bytes_of_crowded_anchors_match_a_direct_count(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD", 3000)
    random = np.random.default_rng(11)

    def noise(n: int) -> str:
        return "".join(random.choice(list("abcdefghij "), n))

    short, long = noise(300), noise(450)
    texts = [noise(500) + short + noise(500) for _ in range(40)] + [noise(90) + long + noise(500) for _ in range(40)]
    texts += [texts[0][:950], texts[1][200:], texts[2], texts[2], "tick " * 300, None]
    rows = [(i, text, "clash", i) for i, text in enumerate(texts)]
    expected = kept_units([(text or "").encode() for text in texts], 400)
    got = remove_repeated_bytes(spark, spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((r[0], *r[1:4], bytes(r[4])) for r in got) == [
        (i, n, gone, runs, bytes(kept)) for i, (n, gone, runs, kept) in enumerate(expected)]


def test_no_rows_and_rows_without_an_id(spark):
    for remove in (remove_repeated_passages, remove_repeated_bytes):
        assert remove(spark, spark.createDataFrame([], SCHEMA)).count() == 0
        text = " ".join(map(str, range(300)))
        odd = remove(spark, spark.createDataFrame([(None, text, "", 1), (1, text, "", 1)], SCHEMA)).collect()
        assert [r.n_removed for r in odd] == [0, 0]


def test_suffix_array_and_prefixes_match_sorting():
    random = np.random.default_rng(3)
    for case in range(400):
        data = random.integers(0, random.integers(1, 5), random.integers(1, 60)).astype(np.uint8)
        if case % 4 == 0:
            data = np.tile(data[:5], 9)
        raw = data.tobytes()
        order = suffix_array(data)
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        before, prefix = common_prefixes(data, order, len(raw) + 8)
        for a, b in zip(order[:-1], order[1:]):
            same = [x == y for x, y in zip(raw[a:], raw[b:])]
            assert before[b] == a and prefix[b] == (same.index(False) if False in same else len(same))
