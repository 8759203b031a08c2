"""Toxicity of texts: insults found by a weighted list of words, learned from labelled texts."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from membership_analytics.llm.batches import settled

#: Digits and signs written for the letters that they look like.
LOOKALIKE_SIGNS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKE_LETTERS = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "һ": "h", "ԁ": "d", "ԛ": "q", "ԝ": "w", "к": "k", "м": "m", "т": "t", "в": "b",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
#: Invisible characters that may part the letters of a word.
INVISIBLE = "­​‌‍⁠﻿"
#: Words are known by their first so many letters, or whole.
BEGINNINGS = range(4, 11)
#: Labelled texts that must have a term before it is judged, and terms that are judged.
LEAST_TEXTS, MOST_TERMS = 5, 50_000

_FOLDED = str.maketrans({**LOOKALIKE_SIGNS, **LOOKALIKE_LETTERS, **dict.fromkeys(INVISIBLE), **{chr(c): None for c in range(0x300, 0x370)}})
_WORD = re.compile(r"[^\W\d_]+")
_COUNTED = pa.schema([("term", pa.string()), ("n", pa.int64())])


class Lexicon(NamedTuple):
    """What ``learn_lexicon`` finds: weights of terms, phrases in which they do no harm, and the weights
    of a text's measures in its score."""

    terms: dict[str, float]
    exceptions: list[str]
    measures: list[float]


def fold(text: str) -> str:
    """The words of ``text`` in plain small letters, lookalikes undone, with a space before and after each."""
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
    return f" {' '.join(_WORD.findall(text.lower().translate(_FOLDED)))} "


def learn_lexicon(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", toxic: str = "toxic", most_labels: int = 50_000) -> Lexicon:
    """A lexicon from the texts of ``docs`` that ``labels`` marks by number, with ``toxic`` 1 or 0.

    At most ``most_labels`` labels are used, those whose hashed number is least.

    Terms are words and beginnings of words. From half of the texts, those are taken that toxic texts have
    surely more often than others; the weight is the logarithm of how much more often. Two-word phrases that have
    such a term but are rarer in toxic texts than in others are exceptions. The other half then tells
    how likely a text is toxic by the weights found in it and its length. Null labels and numbers are left
    out. Without labelled texts of both kinds there are no terms, and every text gets the share of toxic ones.
    """
    known = labels.select(F.xxhash64(doc_id).alias("key"), F.col(doc_id).alias("labelled"), (F.col(toxic) == 1).alias("toxic")).dropna()
    known = known.orderBy("key", "labelled", "toxic").limit(most_labels)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = settled(texts.join(F.broadcast(known), F.col("doc_id") == F.col("labelled")).select("text", "toxic", "key"))
    learned, judged = rows.where("key % 2 = 0"), rows.where("key % 2 != 0")
    bad, good = (learned.where(F.col("toxic") == F.lit(x)).select("text") for x in (True, False))
    n_bad, n_good = bad.count(), good.count()
    found = _counts(bad, _terms_of).where(F.col("n") >= LEAST_TEXTS).orderBy(F.desc("n"), "term").limit(MOST_TERMS)
    in_bad = dict(zip(*found.toArrow().to_pydict().values()))
    in_good = _counted(good, partial(_known_terms_of, frozenset(in_bad)))
    weights = {t: _surely_more(n, n_bad, in_good.get(t, 0), n_good) for t, n in in_bad.items()}
    # A beginning that only ever came with the same next letter says no more than the longer term.
    always_longer = {t[:-1] for t, n in in_bad.items() if in_bad.get(t[:-1]) == n and in_good.get(t[:-1]) == in_good.get(t)}
    terms = {t: w for t, w in weights.items() if w > 0 and t not in always_longer}
    phrases = partial(_phrases_of, terms)
    in_good, in_bad = _counted(_common(good, phrases)), _counted(_common(bad, phrases))
    exceptions = [p for p, n in in_good.items() if _surely_more(n, n_good, in_bad.get(p, 0), n_bad) > 0]
    measured = _measured(judged, Lexicon(terms, exceptions, []), "text", ["toxic"]).toArrow()
    return Lexicon(terms, exceptions, _fitted(measured))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with ``score``, the probability from 0 to 1 that the
    text is toxic.

    Whole texts are searched for all terms at once. Of the terms that a word begins with, the heaviest
    counts. Null and empty texts have no words and get the score of a text in which nothing is found. A column
    that is already called ``score`` is replaced.
    """
    columns = [c for c in keep or docs.columns if c != "score"]
    found = _measured(docs, lexicon, text, columns)
    said = sum((F.lit(w) * m for w, m in zip(lexicon.measures, _measures())), start=F.lit(0.0))
    return found.select(*columns, (1 / (1 + F.exp(-said))).alias("score"))


def _surely_more(n: int, of: int, other: int, of_other: int) -> float:
    """How much more often something is found here than there, as a logarithm; 0 if that may be chance."""
    more = np.log((n + 0.5) / (of + 1)) - np.log((other + 0.5) / (of_other + 1))
    return float(more) if more > 2.5 * np.sqrt(1 / (n + 0.5) + 1 / (other + 0.5)) else 0.0


def _terms_of(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in BEGINNINGS if n <= len(w)}


def _known_terms_of(known: frozenset[str], folded: str) -> set[str]:
    return _terms_of(folded) & known


def _phrases_of(terms: dict[str, float], folded: str) -> set[str]:
    words = folded.split()
    hit = [f" {w} " in terms or any(f" {w[:n]}" in terms for n in BEGINNINGS if n <= len(w)) for w in words]
    return {f" {a} {b} " for a, b, x, y in zip(words, words[1:], hit, hit[1:]) if x or y}


def _count(terms_of, batches):
    for batch in batches:
        terms = [t for text in batch.column(0).to_pylist() for t in terms_of(fold(text))]
        counts = pa.array(terms, pa.string()).value_counts()
        yield pa.RecordBatch.from_arrays([counts.field(0), counts.field(1)], schema=_COUNTED)


def _counts(texts: DataFrame, terms_of) -> DataFrame:
    """In how many texts each term stands."""
    return texts.mapInArrow(partial(_count, terms_of), "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _common(texts: DataFrame, terms_of) -> DataFrame:
    return _counts(texts, terms_of).where(F.col("n") >= LEAST_TEXTS).orderBy(F.desc("n"), "term").limit(MOST_TERMS)


def _counted(counts: DataFrame, terms_of=None) -> dict[str, int]:
    return dict(zip(*(_counts(counts, terms_of) if terms_of else counts).toArrow().to_pydict().values()))


def _measured(docs: DataFrame, lexicon: Lexicon, text: str, keep: list[str]) -> DataFrame:
    """``keep`` with ``found_``, the weight of all terms in the text, and ``words_``, its length."""
    rows = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    added = T.StructType.fromDDL("found_ double, words_ long").fields
    return rows.mapInArrow(partial(_search, lexicon), T.StructType([*docs.select(*keep).schema.fields, *added]))


def _measures() -> list[Column]:
    """A constant, the weight found, and the weight for the text's length."""
    found, words = F.col("found_"), F.col("words_")
    return [F.lit(1.0), F.log1p(found), F.log1p(200 * found / (words + 20))]


def _search(lexicon: Lexicon, batches: Iterator[pa.RecordBatch]):
    terms = ahocorasick.Automaton()
    for term, weight in lexicon.terms.items():
        terms.add_word(term, (len(term), weight))
    for phrase in lexicon.exceptions:
        terms.add_word(phrase, (len(phrase), None))
    terms.make_automaton()
    for batch in batches:
        found, words = [], []
        for text in batch.column("text").to_pylist():
            folded = fold(text)
            words.append(folded.count(" ") - 1)
            found.append(_weight(terms, folded) if len(terms) else 0.0)
        row = batch.column("row")
        added = [pa.array(found, pa.float64()), pa.array(words, pa.int64())]
        yield pa.RecordBatch.from_arrays([*row.flatten(), *added], names=[*(f.name for f in row.type), "found_", "words_"])


def _weight(terms: ahocorasick.Automaton, folded: str) -> float:
    heaviest, harmless = {}, []
    for end, (size, weight) in terms.iter(folded):
        begin = end + 1 - size
        if weight is None:
            harmless.append((begin, end))
        elif weight > heaviest.get(begin, 0):
            heaviest[begin] = weight
    for begin, end in harmless:
        for at in (begin, folded.index(" ", begin + 1)):
            heaviest.pop(at, None)
    return sum(heaviest.values())


def _fitted(measured: pa.Table, turns: int = 30) -> list[float]:
    """Weights of the measures in the logarithm of a text's odds of being toxic."""
    toxic = measured["toxic"].to_numpy().astype(float)
    found, words = measured["found_"].to_numpy(), measured["words_"].to_numpy()
    x = np.stack([np.ones(len(toxic)), np.log1p(found), np.log1p(200 * found / (words + 20))], axis=1)
    weights = np.zeros(3)
    for _ in range(turns):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (toxic - p) - 0.01 * weights
        curve = (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + 0.01 * np.eye(3)
        weights += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights.tolist()
