"""SimHash groups against fingerprints and links worked out pair by pair."""

import random
import re

import numpy as np
import xxhash

from membership_analytics.llm.components import connected_components
from membership_analytics.llm.simhash import simhash_groups, trie_links

SCHEMA = "doc_id long, text string, component_id string"


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(links, nodes):
    label = {n: n for n in nodes}
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if before == label:
            return label


def test_groups_match_all_pairs(spark):
    dice = random.Random(5)
    words = [f"w{i}É" for i in range(200)]
    rows = [(i, " ".join(dice.choices(words, k=dice.choice([1, 3, 8, 60, 400]))), None) for i in range(60)]
    for i in range(60, 150):  # edited copies, made up for the test
        text = dice.choice(rows)[1].split(" ")
        text[dice.randrange(len(text))] = "Changed"
        rows.append((i, "  ".join(text).upper() if i % 7 == 0 else "\n".join(text), None))
    rows += [(200, None, None), (201, "", "x"), (202, " \t\n", None), (3, rows[3][1], "again"), (None, "no number", None)]
    prints = {(i, t): plain_fingerprint(t) for i, t, _ in rows}
    ids = [(i, p) for (i, _), p in prints.items()]
    links = [(a, b) for a, x in ids for b, y in ids if None not in (a, b) and (x ^ y).bit_count() <= 4]
    label = plain_components(links, {i for i, _ in ids})
    found = simhash_groups(spark.createDataFrame(rows, SCHEMA), "doc_id").collect()
    assert len(found) == len(rows)
    expected = [(i, prints[i, t], label[i]) for i, t, _ in rows]
    assert sorted(map(str, ((r.doc_id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in found))) == sorted(map(str, expected))


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_trie_finds_what_pairs_find():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = np.unique([int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for c in centres for _ in range(80)]).astype(np.uint64)
    nodes = rng.permutation(len(prints)).astype(np.int64)
    key = (np.arange(len(prints)) % 3).astype(np.int64)
    for limit in (0, 1, 4):
        a, b = trie_links(key, prints.view(np.int64), nodes, limit)
        pairs = [(int(nodes[i]), int(nodes[j])) for i in range(len(prints)) for j in range(i) if key[i] == key[j] and int(prints[i] ^ prints[j]).bit_count() <= limit]
        assert len(a) < len(nodes)
        assert plain_components(list(zip(a.tolist(), b.tolist())), range(len(nodes))) == plain_components(pairs, range(len(nodes)))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(300, 380)] + [(5, 5), (None, 3), (301, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, 7: 7, **{i: 7 for i in range(300, 380)}}
