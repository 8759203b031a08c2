"""Stages of the corpus pipeline on small tables, and a whole run."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"aa": "ka to mi ru sen ol".split(), "bb": "schu berg ter ein ach".split()}


def prose(dice, lang, words=80):
    return " ".join("".join(dice.choices(SYLLABLES[lang], k=dice.randrange(1, 4))) for _ in range(words))


def rows_of(texts):
    return [(i, text, lang, "web1", len(text)) for i, (text, lang) in enumerate(texts)]


def test_language_follows_the_text(spark):
    dice = random.Random(1)
    rows = rows_of([(prose(dice, lang), lang) for lang in ["aa", "bb"] * 30])
    rows += [(100, prose(dice, "aa"), "bb", "web1", 0), (101, prose(dice, "bb"), None, "web1", 0), (102, "12 - 34", "aa", "web1", 0)]
    found = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    assert found == {i: lang for i, _, lang, *_ in rows[:60]} | {100: "aa", 101: "bb"}


def test_documents_stay_when_no_language_is_known(spark):
    rows = [(1, "some words", None, "web1", 0), (2, "слова", None, "web1", 0), (3, "12 - 34", None, "web1", 0), (4, None, None, "web1", 0)]
    found = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((r.doc_id, r.lang) for r in found) == [(1, None), (2, None)]


def test_mixture_repeats_what_is_short_of_text(spark):
    rows = [(i, "w " * 10, "en", f"web{i % 3}", 20) for i in range(600)]
    rows += [(1000 + i, "w " * 10, "es", f"web{i % 3}", 20) for i in range(90)] + [(2000 + i, "w " * 10, "de", "web1", 20) for i in range(60)]
    found = corpus_pipeline.target_mixture(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    times = Counter(r.doc_id for r in found)
    assert [times[i] for i in range(600)] == [1] * 600
    assert Counter(r.lang for r in found) == {"en": 600, "es": 300, "de": 240}  # weights 4 : 2 : 2, at most four copies


def test_near_duplicates_are_told_apart_by_text(spark):
    dice = random.Random(2)
    a, b, c, d = (prose(dice, "aa", 400) for _ in range(4))
    rows = [(1, a), (1, b), (1, b), (2, b), (None, c), (None, d), (None, a), (3, d)]
    table = spark.createDataFrame([(i, text, "aa", "web1", len(text)) for i, text in rows], SCHEMA)
    found = corpus_pipeline.no_near_duplicates(spark, table, "").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter([(1, a), (1, b), (None, c), (3, d)])


CLASHING = SCHEMA + ", score string, key string, domain string, copies string, kept string, component_id string"


def test_other_columns_pass_through_every_stage(spark):
    dice = random.Random(3)
    rows = [(*r, *[f"{c}{r[0]}" for c in "skdcpi"]) for r in rows_of([(prose(dice, lang), lang) for lang in ["aa", "bb"] * 15])]
    docs = spark.createDataFrame(rows, CLASHING)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
    assert docs.columns == [c.split()[0] for c in CLASHING.split(", ")]
    assert docs.count() >= 20
    assert all(tuple(r)[5:] == tuple(f"{c}{r.doc_id}" for c in "skdcpi") for r in docs.collect())


def test_stages_of_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").collect() == [], name


def test_passages_go_and_other_texts_stay_as_they_are(spark):
    dice = random.Random(4)
    shared = prose(dice, "aa", 60)
    first, second = f"{prose(dice, 'aa')}\n {shared}", prose(dice, "aa", 5)
    texts = [first, f"{shared} {second}", shared, None, "a  b"]
    rows = [(i, text, "aa", "web1", 0) for i, text in enumerate(texts)]
    found = corpus_pipeline.no_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r.doc_id: r.text for r in found} == {0: first, 1: second, 3: None, 4: "a  b"}


def test_whole_run(spark, tmp_path):
    dice = random.Random(5)
    rows = rows_of([(prose(dice, lang, 200), lang) for lang in ["aa", "bb"] * 20])
    spark.createDataFrame(rows + [(90, rows[0][1], "aa", "web1", 0)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == set(range(40))
    assert all(r.n_tokens == len(r.ids) > 200 for r in found)
