"""Piece encoding against the SentencePiece library."""

import os
import random

import pyarrow as pa
import pytest

from membership_analytics.llm.pieces import PieceEncoder, _encoded, encode_pieces, loaded


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_same_ids_as_the_library(model_file):
    with open(model_file, "rb") as file:
        encoder = PieceEncoder(file.read())
    dice = random.Random(4)
    alphabet = ["e", "t", "a", "in", "the ", "tion", "  ", " ", "    ", "\n", "\t", "é", "ß", "▁", "好", "🙂", "<s>", "́", "x", "=", "==", "....", "\x00", "000", "ﬁ", "İ"]
    texts = ["", " ", "a", "<unk>", "aaaaaaaaaaaaaaaaaaaaaaaaa"] + [" " * n + end for n in range(70) for end in ("", "x")] + ["=" * n for n in range(80)]
    texts += ["".join(dice.choices(alphabet, k=dice.randrange(1, 60))) for _ in range(4000)]
    texts += ["".join(dice.choices("etaoinshrdlu ", k=300)) for _ in range(200)] + [chr(dice.randrange(0x20, 0xD7FF)) * 3 for _ in range(2000)]
    for text in texts:
        assert encoder.encode(text) == encoder.library.encode(text), repr(text)


def test_rows(spark, model_file):
    rows = [(1, None, "x"), (2, "", None), (3, "Hello\n  world 好🙂", None), (3, "a", None), (3, "a", None), (4, "abc" * 100_000, None), (None, "b c", None)]
    found = encode_pieces(spark.createDataFrame(rows, "doc_id long, text string, ids string"), model_file).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in found) == sorted((i or 0, t or "") for i, t, _ in rows)
    assert all(len(r.ids) > 0 or r.decoded == "" for r in found)


def test_empty_table(spark, model_file):
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string"), model_file).collect() == []


def test_copies_that_stand_together_are_encoded_once(model_file, monkeypatch):
    with open(model_file, "rb") as file:
        model = file.read()
    seen, encode = [], PieceEncoder.encode
    monkeypatch.setattr(PieceEncoder, "encode", lambda self, text: seen.append(text) or encode(self, text))
    texts = ["a b", "a b", None, "c", "a b", ""]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(6)), "text": pa.array(texts)})
    found = pa.Table.from_batches(list(_encoded(model, [batch]))).to_pylist()
    assert sorted(seen) == ["", "a b", "c"]
    assert [(r["doc_id"], r["decoded"]) for r in found] == [(i, t or "") for i, t in enumerate(texts)]
    assert [r["ids"] for r in found] == [loaded(model).library.encode(t or "") for t in texts]
