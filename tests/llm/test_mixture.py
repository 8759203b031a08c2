"""Mixtures: budgets against a plain recursive division, and which documents they take."""

import random
from collections import defaultdict

import pytest

from membership_analytics.llm.mixture import mix_sources

SCHEMA = "doc_id long, domain string, lang string, text string, copies string"


def plain_budgets(tree, budget, weights, level=0):
    """Divides ``budget`` again and again among the children that still have room."""
    if not isinstance(tree, dict):
        return {(): min(budget, tree)}
    room = lambda t: sum(map(room, t.values())) if isinstance(t, dict) else t
    given = dict.fromkeys(tree, 0.0)
    left = min(budget, room(tree))
    while left > 1e-9:
        open_ = [c for c in tree if given[c] < room(tree[c]) - 1e-9 and weights[level].get(c, 1) > 0]
        if not open_:
            break
        total, spent = sum(weights[level].get(c, 1) for c in open_), 0
        for c in open_:
            more = min(left * weights[level].get(c, 1) / total, room(tree[c]) - given[c])
            given[c] += more
            spent += more
        left -= spent
    return {(c, *path): b for c in tree for path, b in plain_budgets(tree[c], given[c], weights, level + 1).items()}


@pytest.mark.parametrize("share,epochs", [(0.5, 1), (0.9, 2), (3.0, 2), (1.0, 5)])
def test_budgets_and_prefixes(spark, share, epochs):
    dice = random.Random(3)
    rows = []
    for i in range(1500):
        domain, lang = dice.choice("aaaaab"), dice.choice(["en", "en", "en", "de", "fr", None])
        rows.append((i, domain, lang, "w " * dice.randrange(0, 30), "old"))
    weights = {"domain": {"b": 2.0}, "lang": {"en": 3.0, "fr": 0.5}}
    found = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), ["domain", "lang"], weights, share=share, max_epochs=epochs).collect()
    assert len(found) == len(rows)
    supply, taken = defaultdict(int), defaultdict(int)
    for r in found:
        supply[r.domain, r.lang or ""] += len(r.text.split())
        taken[r.domain, r.lang or ""] += len(r.text.split()) * r.copies
    tree = defaultdict(dict)
    for (domain, lang), n in supply.items():
        tree[domain][lang] = n * epochs
    budgets = plain_budgets(dict(tree), share * sum(supply.values()), [weights["domain"], weights["lang"]])
    for leaf, budget in budgets.items():
        assert budget - 31 < taken[leaf] <= budget + 1e-3, leaf
        copies = {r.copies for r in found if (r.domain, r.lang or "") == leaf}
        assert max(copies) - min(copies) <= 1


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (1, None, None, None, None), (None, "a", "en", "x y", None), (2, "a", "en", "", None)]
    assert len(mix_sources(spark.createDataFrame(rows, SCHEMA), ["domain", "lang"], share=1.0, max_epochs=1).collect()) == 4
    assert mix_sources(spark.createDataFrame([], SCHEMA), ["domain", "lang"]).collect() == []
