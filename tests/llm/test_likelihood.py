"""Text likelihoods: the plain score by hand, the model against it on unseen texts, a true distribution."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from membership_analytics.llm import likelihood as lm

SCHEMA = "doc_id long, text string, trains boolean, score string"


def made_up(dice, n, syllables_upto):
    syllables = "ka to mi ru sen ol schu berg tion é th er".split()
    return " ".join(dice.choice(["the", "of", "And"]) if dice.random() < 0.4 else "".join(dice.choices(syllables, k=dice.randrange(1, syllables_upto + 1))) for _ in range(n))


@pytest.mark.parametrize("syllables_upto", [3, 6])
def test_scores(spark, syllables_upto):
    """With few syllables training knows every word and its frequency is nearly the best prediction. With more,
    words keep coming that training lacks. The base score gives each of them the probability of all such words;
    where it has to spell them too, by how frequent letters are, the model must do better."""
    dice = random.Random(8)
    rows = [(i, made_up(dice, dice.randrange(1, 300), syllables_upto), i % 7 != 2, None) for i in range(400)]
    rows += [(500, None, True, None), (501, "", False, None), (502, "zzz " * 50_000, False, None), (3, *rows[3][1:]), (None, "the", None, None)]
    found = lm.text_likelihood(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("trains")).collect()
    assert len(found) == len(rows)
    tokens = lambda t: [*(w.replace("A", "a") for w in (t or "").split()), None]
    counts = Counter(w for _, t, trains, _ in rows if trains for w in tokens(t))
    total, by_id = sum(counts.values()), {r.doc_id: r for r in found}
    for i, t, trains, _ in rows:
        r = by_id[i]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(t))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total)
        assert abs(r.base_score - base) < 1e-6 * len(tokens(t)) and r.score < 0 < r.bits_per_byte
    unseen = [by_id[i] for i, _, trains, _ in rows[:400] if not trains]
    score, base = sum(r.score for r in unseen), sum(r.base_score for r in unseen)
    letters = Counter(c for w, n in counts.items() for c in (w or "") + "\n")
    spell = lambda w: sum(math.log10((letters[c] + 1) / (letters.total() + len(letters) + 1)) for c in w + "\n")
    unknown = sum(spell(w) for _, t, trains, _ in rows[:400] if not trains for w in tokens(t) if w and not counts[w])
    assert score > (base + unknown if syllables_upto > 3 else 1.05 * base)


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    tables = rng.integers(0, 9, (2, (lm.ORDERS + 1) * lm.SLOTS)).astype(np.float32)
    model = lm._averaged(np.zeros(lm.GATES * lm.WIDTH * (lm.WIDTH + 1))), lm._refinement(np.zeros(lm.GATES * lm.MARKS * 2))
    words = [bytes([b]) for b in range(256)]  # whatever the first byte, one of them is spelled
    rows = pa.RecordBatch.from_pydict({"word_hash": pa.array(range(256), pa.int64()), "word": words, "n": [b % 5 for b in range(256)], "total": [1] * 256, "part": [0] * 256})
    first = np.zeros(256)
    spelled, n = lm._Spelled(pa.array(words, pa.large_binary()), lm.Powers()), rows.column("n").to_numpy()
    for i in range(8):
        at, inverse, zeros, ones, bit = lm._beginnings(spelled, n, i)
        one = lm._mix(model, *lm._predicted(tables, spelled, n, i, at, zeros, ones))
        logs = np.log(np.where(bit == 1, one[inverse], 1 - one[inverse]))
        first += logs[spelled.depth == 0]
    assert abs(np.exp(first).sum() - 1) < 1e-9


def test_empty_table(spark):
    assert lm.text_likelihood(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_order_of_words_counts(spark):
    dice = random.Random(4)
    after = {w: dice.sample("ka to mi ru sen ol schu berg".split(), 2) for w in "ka to mi ru sen ol schu berg".split()}

    def chain(n):
        words = ["ka"]
        while len(words) < n:
            words.append(dice.choice(after[words[-1]]))
        return words

    held_out = [chain(100) for _ in range(20)]
    rows = [(i, " ".join(chain(100)), True, None) for i in range(100)]
    rows += [(1000 + i, " ".join(x), False, None) for i, x in enumerate(held_out)] + [(2000 + i, " ".join(dice.sample(x, 100)), False, None) for i, x in enumerate(held_out)]
    found = {r.doc_id: r for r in lm.text_likelihood(spark.createDataFrame(rows, SCHEMA), F.col("trains")).collect()}
    for i in range(20):
        assert abs(found[1000 + i].base_score - found[2000 + i].base_score) < 1e-6
        assert found[1000 + i].score > found[2000 + i].score + 20
        assert found[1000 + i].score > 0.6 * found[1000 + i].base_score  # one of two words, not of eight


def test_neighbours_share_one():
    """After any word, the probabilities of all words add up to one."""
    rng = np.random.default_rng(1)
    own, pairs = rng.dirichlet(np.ones(6)), rng.integers(0, 4, (6, 6))
    n = pairs.sum(1)
    left = lm._left(n, lm._strength(n))
    gains = np.array([left[v] + lm._more(pairs[v], np.full(6, lm._strength(n[v])), np.log10(own)) for v in range(6)])
    assert np.allclose((own * 10**gains).sum(1), 1, atol=1e-5)


def test_every_training_word_is_learned_from():
    """However many words there are, all their bits reach the mixing weights, by how frequent they are."""
    words = [b"htt%d" % i for i in range(40_000)]
    n = [1 + i % 3 for i in range(len(words))]
    rows = pa.RecordBatch.from_pydict({"word": pa.array(words), "n": n, "part": [0] * len(words)})
    tables = np.zeros((2, (lm.ORDERS + 1) * lm.SLOTS), np.float32)
    bits = list(lm._training_bits(tables, 2.0, [rows]))
    assert sum(weight.sum() for _, _, weight, _ in bits) == 8 * sum((len(w) + 1) * k for w, k in zip(words, n)) / 2
    ones = sum(k * int.from_bytes(w + b"\n").bit_count() for w, k in zip(words, n))
    assert sum((weight * bit).sum() for _, bit, weight, _ in bits) == ones / 2


def test_bits_predicted_alike_are_taken_together():
    """Each distinct bit stands for exactly the bits of all words that share its beginning and its value."""
    words, n = [b"a\x01", b"a", b"a\x0e", b"ab", b"ac", b"b"], np.array([2, 1, 1, 1, 3, 2])  # sorted with their ends
    spelled = lm._Spelled(pa.array(words, pa.large_binary()), lm.Powers())
    for i in range(8):
        expected = Counter()
        for w, k in zip(words, n.tolist()):
            for at, byte in enumerate(w + b"\n"):
                expected[w[:at], byte >> (8 - i), byte >> (7 - i) & 1, k == 1] += k
        places, zeros, ones, bit, once, tokens = lm._distinct_bits(spelled, n, i)
        found = {}
        for place, z, o, b, single, k in zip(places.tolist(), zeros, ones, bit.tolist(), once, tokens.tolist()):
            at, byte = int(spelled.depth[place]), int(spelled.bytes[place])
            begun = words[spelled.word[place]][:at], byte >> (8 - i)
            found[*begun, b, bool(single)] = k
            assert [z, o] == [sum(v for key, v in expected.items() if key[:3] == (*begun, value)) for value in (0, 1)]
        assert found == expected


def test_every_pair_of_neighbours_counts(spark, monkeypatch):
    """However large the corpus, rare pairs count as in a small one: whether the second word, the first, both or
    none are frequent, what a pair adds follows from its count and the words' own probabilities."""
    dice = random.Random(5)
    rows = [(i, made_up(dice, 60, 2), i % 7 != 2, None) for i in range(300)]
    rows += [(1000 + i, "berg th sen-ol sen-ol er ka-mi", i < 2, None) for i in range(4)]  # the rare words' pairs
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    scores = lambda: {r.doc_id: r.score for r in lm.text_likelihood(docs, F.col("trains")).collect()}
    monkeypatch.setattr(lm, "_strength", lambda n: np.log10(5.0) + 0 * np.asarray(n))  # the same for rare words
    known = scores()
    for frequent, tokens in ((1 << 10, 1 << 10), (40, 1 << 8)):
        monkeypatch.setattr(lm, "FREQUENT", frequent)
        monkeypatch.setattr(lm, "COUNTED_AT_ONCE", tokens)
        found = scores()
        assert found.keys() == known.keys() and all(abs(found[i] - known[i]) < 1e-4 for i in known)
