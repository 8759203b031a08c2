"""Order MinHash fingerprints against a plain version, and what edits do to them."""

import random
import re
import struct

import xxhash

from membership_analytics.llm.order_minhash import fingerprint_edits, likeness, order_minhash

SCHEMA = "doc_id long, text string, edited string"


def hashed(value, seed=42):
    """Spark's ``xxhash64`` of one value after others, as a signed number."""
    raw = value.encode() if isinstance(value, str) else value
    return struct.unpack("<q", xxhash.xxh64(raw, seed=seed % 2**64).intdigest().to_bytes(8, "little"))[0]


def plainly(text, length=64):
    words = re.split(r"[\x20\x09-\x0D]+", text or "")
    times, ring = {}, []
    for place, word in enumerate(words):
        gram = hashed(word)
        if place + 1 < len(words):
            gram = hashed(words[place + 1], gram)
        gram >>= 31
        n = times[gram] = times.get(gram, -1) + 1
        ring.append((hashed(struct.pack("<i", n), hashed(struct.pack("<q", gram))) >> 31, place))
    ring.sort()
    result = []
    for start in range(-length // 2, length // 2):
        first = next((i for i, (gram, _) in enumerate(ring) if gram >> 27 >= start), 0)
        picked = sorted((ring[(first + n) % len(ring)] for n in range(2)), key=lambda x: (x[1], x[0] % 2**33))
        value = 42
        for gram, _ in picked:
            value = hashed(struct.pack("<q", gram % 2**33), value)
        result.append(value & 0xFFFF)
    return result


def test_equals_a_plain_version(spark):
    dice = random.Random(1)
    texts = [" ".join(dice.choices(["a", "bee", "sea\ttea", "éa", "of\n\nit"], k=n)) for n in (1, 2, 3, 9, 60, 400)] + ["", None, " x "]
    found = order_minhash(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA), "text", "prints").collect()
    for r in found:
        assert r.prints == plainly(r.text)


def test_likeness_follows_edits(spark):
    dice = random.Random(2)
    words = [f"w{dice.randrange(10**6)}" for _ in range(400)]
    chinese = "".join(chr(dice.randrange(0x4E00, 0x9000)) for _ in range(600))
    pairs = [
        (words, words), (words, words[:200] + [f"x{i}" for i in range(200)]), (words, words[200:] + words[:200]), (words, [f"y{i}" for i in range(400)]),
    ]
    rows = [(i, "\n".join(a), "\n".join(b)) for i, (a, b) in enumerate(pairs)] + [(4, chinese, chinese[:300] + chinese[:300][::-1])]
    df = order_minhash(order_minhash(spark.createDataFrame(rows, SCHEMA), "text", "a"), "edited", "b")
    same, half, moved, other, half_chinese = (r[0] for r in df.orderBy("doc_id").select(likeness("a", "b")).collect())
    assert same == 1 and other == 0 and 0 < half < 0.7 and 0 < half_chinese < 0.7
    assert half < moved < 1  # the same words, but some tuples are turned round


def test_edits(spark):
    rows = [(3, "abcdef", "x"), (2, "12345", "x"), (2, "12345", "x"), (1, None, None), (None, "é" * 50_000, None), (7, "", None)]
    found = sorted((-(r.doc_id or -1), r.text, r.edited) for r in fingerprint_edits(spark.createDataFrame(rows, SCHEMA)).collect())
    # By descending number: each text's second half gives way to as much of the next text.
    assert found == [(-7, "", ""), (-3, "abcdef", "abc123"), (-2, "12345", "123"), (-2, "12345", "12312"), (-1, "", ""), (1, "é" * 50_000, "é" * 25_000)]
    alone = fingerprint_edits(spark.createDataFrame([(1, "abcd", None)], SCHEMA)).first()
    assert alone.edited == "abab" and alone.next_fingerprint == alone.fingerprint
    assert fingerprint_edits(spark.createDataFrame([], SCHEMA)).collect() == []
