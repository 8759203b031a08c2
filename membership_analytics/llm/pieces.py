"""SentencePiece BPE encoding by a table of each prefix's last token, and decoding."""

from __future__ import annotations

import re
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from membership_analytics.llm.batches import row_slices

SPACE = "▁"
#: Encoded words, and tested token pairs, that a task remembers.
REMEMBERED = 1 << 19


def encode_pieces(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``ids`` (array of int) and ``decoded`` (the text of those ids).

    ``ids`` are those of the SentencePiece library for the BPE model in ``model_file``, without begin or
    end ids; ``decoded`` is its decoding of them. A null text counts as empty: no ids, empty text. The
    driver reads the file, tasks get its contents. Rows may repeat, and copies that stand together are encoded once; other columns
    are ignored.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(partial(_encoded, model), f"doc_id {kind}, ids array<int>, decoded string")


def _encoded(model: bytes, batches):
    encoder = loaded(model)
    for batch in row_slices(batches, "text", 1 << 20):
        ids, ends, texts = [], [0], []
        distinct = batch.column("text").fill_null("").dictionary_encode()
        for text in distinct.dictionary.to_pylist():
            own = encoder.encode(text)
            ids += own
            ends.append(len(ids))
            texts.append(encoder.library.decode(own) if own else "")
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(ids, np.int32)))
        columns = [values.take(distinct.indices) for values in (lists, pa.array(texts, pa.string()))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "ids", "decoded"])


@lru_cache(maxsize=2)
def loaded(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


class PieceEncoder:
    """Encodes by dynamic programming instead of a queue of merges.

    Merging leaves every prefix of a text with exactly one last token: the one match of the vocabulary
    ending there that merging would leave standing next to the last token before it. An automaton gives
    the matches; whether two tokens can stand next to each other is found by merging just the two. The
    ids are then read off backwards. The work grows in proportion to the text's length.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.vocab_size()
        special = [lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i) for i in range(size)]
        self.pieces = [lib.id_to_piece(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        self.score = {p: lib.get_score(i) for p, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        letters = {c for p in self.ids for c in p}
        if any(c not in self.ids for c in letters):
            raise ValueError("the model has a piece with a character that is no piece itself")
        inner_space = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.parts = re.compile(r"(?s).+" if inner_space or "\n" in letters else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.known: dict[str, list[int]] = {}
        self.beside: dict[tuple[int, int], bool] = {}

    def encode(self, text: str) -> list[int]:
        ids, known = [], self.known
        for part in self.parts.findall(self.library.normalize(text)):  # no piece reaches over a part's end
            own = known.get(part)
            if own is None:
                own = self._encode_part(part)
                if len(known) < REMEMBERED and len(part) < 40:
                    known[part] = own
            ids += own
        return ids

    def _encode_part(self, part: str) -> list[int]:
        last = [-2] * (len(part) + 1)  # -2: not reached; -1: the part begins, or a character in bytes
        last[0], done = -1, 0
        for end, (length, token) in self.automaton.iter(part):
            for gap in range(done + 1, end + 1):  # characters without any match go into bytes
                last[gap] = -1 if last[gap] == -2 else last[gap]
            done = end + 1
            before = last[end + 1 - length]
            if last[end + 1] == -2 and before != -2 and self._stand(before, token):
                last[end + 1] = token
        ids, at = [], len(part)
        while at:
            token = last[at]
            if token < 0:
                ids += [self.bytes[b] for b in reversed(part[at - 1].encode())]
                at -= 1
            else:
                ids.append(token)
                at -= len(self.pieces[token])
        return ids[::-1]

    def _stand(self, before: int, token: int) -> bool:
        """Whether merging the two tokens' characters gives these two tokens."""
        known = self.beside.get((before, token))
        if known is None:
            own = [self.pieces[token]]
            pair = own if before < 0 else [self.pieces[before], *own]
            known = self._merge("".join(pair)) == pair
            if len(self.beside) >= REMEMBERED:
                self.beside.clear()
            self.beside[before, token] = known
        return known

    def _merge(self, text: str) -> list[str]:
        parts, score = list(text), self.score
        while len(parts) > 1:
            value, at = max((score.get(parts[i] + parts[i + 1], -np.inf), -i) for i in range(len(parts) - 1))
            if value == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts
