"""Toxicity of unseen texts, disguised insults, harmless phrases and odd rows. All texts are made up for the tests."""

import random

import pytest

from membership_analytics.llm.toxicity import Lexicon, fold, learn_lexicon, score_toxicity

SCHEMA = "doc_id long, text string, toxic int, score string"


@pytest.fixture(scope="module")
def labelled():
    dice = random.Random(2)
    plain = "the of and house tree river garden walk blue seven word path table wind".split()
    rows = []
    for i in range(1200):
        words = dice.choices(plain, k=dice.randrange(5, 200))
        toxic = i % 4 == 0
        if toxic:
            words += dice.choices(["dolt", "oaf", "numskull", "numskulls"], k=1 + len(words) // 30)
        elif i % 4 == 1:
            words += ["oaf", "cake"] * (1 + len(words) // 30)  # harmless here
        cut = dice.randrange(len(words) // 2)
        text = " ".join(words[cut:] + words[:cut]) if "cake" not in words else " ".join(words)
        rows.append((i, text, int(toxic), None))
    return rows


def test_unseen_texts(spark, labelled):
    lexicon = learn_lexicon(table := spark.createDataFrame(labelled[:900] + [(None, None, 1, None), (1, "oaf", None, None)], SCHEMA), table)
    assert {" dolt "} <= set(lexicon.terms) and not {" the ", " path "} & set(lexicon.terms)
    found = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(labelled[900:], SCHEMA), lexicon, keep=["doc_id"]).collect()}
    right = sum((found[i] >= 0.5) == bool(toxic) for i, _, toxic, _ in labelled[900:])
    assert right >= 0.97 * 300
    odd = [(1, "You D0LT!", 0, None), (2, "уоu d​оlt", 0, None), (3, "dólt", 0, None), (4, None, None, "x"), (5, "", None, "x"), (6, "the river", 0, None), (7, "walk " * 200_000 + "dolt", 0, None), (1, "You D0LT!", 0, None)]
    scores = [(r.doc_id, r.score) for r in score_toxicity(spark.createDataFrame(odd, SCHEMA), lexicon).collect()]
    assert len(scores) == len(odd) and all(0 <= s <= 1 for _, s in scores)
    assert {i for i, s in scores if s >= 0.5} == {1, 2, 3}
    assert dict(scores)[4] == dict(scores)[5]


def test_exceptions_and_heaviest_term(spark):
    lexicon = Lexicon({" oaf": 1.0, " oaf ": 3.0, " dolt ": 2.0}, [" oaf cake "], [0.0, 1.0, 0.0])
    texts = ["an oaf", "Oafish", "oaf cake", "oaf cake, oaf", "dolt oaf", "oafs oaf"]
    found = score_toxicity(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA), lexicon).collect()
    weights = [round(r.score / (1 - r.score) - 1, 6) for r in sorted(found)]  # the odds are one more than the weight found
    assert weights == [3, 1, 0, 3, 5, 4]


def test_folding():
    assert fold("ІD1OT,  a-b") == " idiot a b "
    assert fold("") == "  "


def test_nothing_to_learn_from(spark):
    rows = [(i, f"text {i}", 0, None) for i in range(40)]
    for known in (rows, []):
        found = score_toxicity(spark.createDataFrame(rows, SCHEMA), learn_lexicon(table := spark.createDataFrame(known, SCHEMA), table)).collect()
        assert len(found) == 40 and all(r.score <= 0.5 for r in found)
    assert score_toxicity(spark.createDataFrame([], SCHEMA), Lexicon({}, [], [0.0, 0.0, 0.0])).collect() == []
