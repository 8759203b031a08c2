"""Collocations against a plain count of every phrase, and odd tables."""

import random
import re
from collections import Counter

import pytest

from membership_analytics.llm import collocations
from tests.compare import spark_rows

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def plainly(rows, longest, least, top):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= least:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, k = min((1000 * a * totals[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            found[lang, *words] = (score, a, *cuts[k])
    inside = lambda short, long: any(long[i : i + len(short)] == short for i in range(len(long) - len(short) + 1))
    kept = [(p, v) for p, v in found.items() if not any(len(q) > len(p) and q[0] == p[0] and inside(p[1:], q[1:]) and w[1] >= v[1] for q, w in found.items())]
    result = []
    for lang in totals:
        best = sorted(((-s, -a, " ".join(p[1:]).encode(), l, r) for p, (s, a, l, r) in kept if p[0] == lang))[:top]
        result += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(best, 1)]
    return result


@pytest.mark.parametrize("map_bits", [collocations.MAP_BITS, 1 << 15])
def test_equals_a_plain_count(spark, monkeypatch, map_bits):
    monkeypatch.setattr(collocations, "MAP_BITS", map_bits)
    dice = random.Random(5)
    set_phrases = ["New York City", "in spite of", "étude de cas", "a a a a", "once upon a time there"]
    word = lambda: dice.choice(["the", "of", "Haus", "a", "x\xa0y", "слово", dice.choice("bcdefgh") * dice.randrange(1, 4)])
    text = lambda n: "".join((dice.choice(set_phrases) if dice.random() < 0.2 else word()) + dice.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(n))
    rows = [(i, text(dice.randrange(0, 120)), dice.choice(["en", "de", None]), 1, "x") for i in range(150)]
    rows += [(1000, None, "en", 1, None), (1001, "", None, 1, None), (1002, " .,! ", "fr", 1, None), (1003, "the of " * 30_000, "xx", 1, None), rows[3], rows[3]]
    expected = plainly(rows, 5, 12, 40)
    found = spark_rows(collocations.phrase_collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), least_count=12, top=40))
    assert sorted(found) == sorted(expected)
    assert {"new york city", "in spite of"} <= {r[2] for r in found}


def test_large_counts_stay_exact(spark):
    """Products beyond 64 bits: the score is that of whole numbers."""
    a, l, r, n = 10**13 + 1, 3 * 10**13 + 7, 10**14 + 9, 10**15 + 3
    rows = [("en", "", [], n), ("en", "p q", ["p", "q"], a), ("en", "p", ["p"], l), ("en", "q", ["q"], r)]
    found = collocations._with_lowest_cut(spark.createDataFrame(rows, "lang string, phrase string, words array<string>, n long"))
    assert found.first().score == 1000 * a * n // (l * r)


def test_empty_table(spark):
    assert collocations.phrase_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
