"""Languages of texts made up from a few syllables each."""

from __future__ import annotations

import numpy as np
import pytest

from shoplens.llm import languages

SYLLABLES = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "ein", "ung", "ß"], "cc": ["дом", "лес", "ный", "ая"]}
SCHEMA = "doc_id long, text string, lang string, score string, sure int"


def texts(seed: int, n: int) -> list[tuple[str, str]]:
    random = np.random.default_rng(seed)
    return [("; ".join("".join(random.choice(SYLLABLES[name], 3)) for _ in range(int(random.integers(3, 60)))), name)
            for name in SYLLABLES for _ in range(n)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text, name, "clash", 1) for i, (text, name) in enumerate(texts(1, 40))]
    rows += [(900, None, "aa", "clash", 1), (901, "no language", None, "clash", 1), (902, "12 34", "aa", "clash", 1), rows[0]]
    return languages.learn(spark.createDataFrame(rows, SCHEMA), sample=30, clusters=3)


def test_unseen_texts_get_their_language(spark, model):
    assert set(model.languages) == set(SYLLABLES) and max(map(model.languages.count, SYLLABLES)) > 1
    unseen = texts(2, 40)
    rows = [(i, text, None, "clash", 1) for i, (text, _) in enumerate(unseen)]
    got = {r.doc_id: r for r in languages.identify(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert [got[i].lang_pred for i in range(len(unseen))] == [name for _, name in unseen]
    assert all(0 < r.score <= 1 for r in got.values()) and sum(r.sure for r in got.values()) > 90


def test_odd_texts_have_a_defined_language(spark, model):
    odd = [None, "", " \n\t", "12 %% 34", "q" * 40, "karomi " * 300_000, "ein"]
    rows = [(None if i == 2 else i, text, None, "clash", 1) for i, text in enumerate(odd)] * 2
    got = languages.identify(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert len(got) == 14 and sum(r.lang_pred == "und" and r.score == 0 and not r.sure for r in got) == 8
    by_id = {r.doc_id: r for r in got}
    assert not by_id[4].sure and by_id[4].lang_pred in SYLLABLES
    assert by_id[5].lang_pred == "aa" and by_id[6].lang_pred == "bb"


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert languages.learn(empty) is None
    some = spark.createDataFrame([(1, "some text", None, "", 0)], SCHEMA)
    assert languages.learn(some) is None
    assert [tuple(r) for r in languages.identify(some, None).collect()] == [(1, "und", 0.0, False)]
