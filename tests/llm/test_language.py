"""Language detection on invented languages: held-out accuracy, mixtures and odd rows."""

import random
import tracemalloc

import numpy as np
import pytest

from membership_analytics.llm import language
from membership_analytics.llm.language import detect_languages, train_languages

SYLLABLES = {"aa": "ka to mi ru sen ol".split(), "bb": "schu berg ter ein ach ül".split(), "cc": "que oi eau tion é le".split()}


def sentence(dice, lang, n):
    return " ".join("".join(dice.choices(SYLLABLES[lang], k=dice.randrange(1, 4))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    dice = random.Random(0)
    rows = [(lang, sentence(dice, lang, 60)) for lang in SYLLABLES for _ in range(30)] + [(None, "x"), ("aa", None), ("dd", "12 34")]
    return train_languages(spark.createDataFrame(rows, "lang string, text string"))


def test_unseen_texts(spark, model):
    dice = random.Random(9)
    rows = [(i, sentence(dice, lang, dice.randrange(8, 200)), lang) for i, lang in enumerate(dice.choices(list(SYLLABLES), k=300))]
    found = {r.doc_id: r for r in detect_languages(spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows) >= 297
    assert all(0 < r.score <= 1 + 1e-6 and abs(sum(r.shares) - 1) < 1e-3 for r in found.values())
    assert sum(len(r.langs) == 1 for r in found.values()) >= 290


def test_mixtures(spark, model):
    dice = random.Random(2)
    rows = [(i, sentence(dice, "aa", 140) + sentence(dice, "cc", 70)) for i in range(20)]
    for r in detect_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect():
        assert r.langs == ["aa", "cc"] and 0.5 < r.score < 0.85


def test_odd_texts(spark, model):
    rows = [(1, None), (2, ""), (3, "12 ²_ !"), (4, "a"), (4, "a"), (5, "ka to " * 200_000)]
    found = sorted(map(tuple, detect_languages(spark.createDataFrame(rows, "doc_id long, text string"), model, keep=["doc_id"]).collect()))
    assert [r[1] for r in found[:3]] == ["und"] * 3 and [r[2] for r in found[:3]] == [0.0] * 3
    assert found[3] == found[4] and found[3][1] != "und" and found[5][1] == "aa"
    none = spark.createDataFrame([], "lang string, text string")
    assert detect_languages(spark.createDataFrame(rows, "doc_id long, text string"), train_languages(none)).first().lang_pred == "und"


def test_many_short_texts_take_little_memory():
    """What a slice of texts takes depends on their letters, not on how many texts they are."""
    rng = np.random.default_rng(3)
    texts = [rng.integers(0, language.CELLS, 20) for _ in range(4000)]
    logs = np.log(rng.dirichlet(np.ones(language.CELLS), 3))
    tracemalloc.start()
    found = language._mixtures(texts, logs)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == len(texts) and most < 40e6
