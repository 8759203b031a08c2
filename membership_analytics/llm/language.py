"""Languages of documents, several per document where the text mixes them."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from membership_analytics.llm.batches import mixed, row_slices, table, text_buffer

#: Letter groups of three bytes are counted in this many cells per language.
CELLS = 1 << 15
UNDETERMINED = "und"
#: What each further language must add to the log likelihood, in units of the log of the text's length.
PENALTY = 3.0
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_COUNTS = pa.schema([("lang", pa.string()), ("cell", pa.int32()), ("n", pa.int64())])
_SHARES = pa.schema([("lang_pred", pa.string()), ("score", pa.float64()), ("langs", pa.list_(pa.string())), ("shares", pa.list_(pa.float64()))])


def train_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Language names and the log probability of each cell of letter groups in each of them.

    Learns from every row with a text and a language. What reaches the driver is ``CELLS`` counts per
    language at most.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    counts = rows.mapInArrow(_count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    n = np.zeros((len(names), CELLS))
    n[np.searchsorted(names, counts["lang"]), counts["cell"]] = counts["n"]
    n += 0.5
    return names, np.log(n / n.sum(1, keepdims=True))


def detect_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with ``lang_pred``, ``score``, ``langs`` and ``shares``.

    Each text is taken as a mixture of the learned languages whose shares expectation-maximisation
    estimates from its letter groups. Of the sets made of the one, two, ... languages with the largest
    shares, the one with the best likelihood less a penalty per language is ``langs``, largest share
    first; ``lang_pred`` is its first and ``score`` that share. Texts that are null or have no letter
    get ``und``, 0 and empty lists, as does everything when nothing was learned. Rows may repeat;
    columns that already have one of the new names are replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in _SHARES.names]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(text).alias("text"))
    schema = T.StructType.fromDDL("lang_pred string, score double, langs array<string>, shares array<double>")
    return rows.mapInArrow(partial(_detect, *model), T.StructType([*docs.select(*kept).schema.fields, *schema.fields]))


def _cells(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The cell of every group of three bytes of each text's letters, words parted by one space."""
    texts = [" " + _NOT_LETTERS.sub(" ", (x or "").lower()) + " " for x in batch.column("text").to_pylist()]
    texts = [x if any(map(str.isalpha, x)) else "" for x in texts]
    data, offsets = text_buffer(pa.array(texts, pa.large_string()))
    if len(data) < 3:
        return [np.zeros(0, np.int64)] * len(texts)
    code = data.astype(np.uint64)
    code = code[:-2] << np.uint64(16) | code[1:-1] << np.uint64(8) | code[2:]
    code = (mixed(code) % np.uint64(CELLS)).astype(np.int64)
    return [code[i : max(i, j - 2)] for i, j in zip(offsets[:-1], offsets[1:])]


def _count(batches):
    sums: dict[str, np.ndarray] = {}
    for batch in row_slices(batches, "text"):
        for lang, cells in zip(batch.column("lang").to_pylist(), _cells(batch)):
            if len(cells):
                if lang not in sums:
                    sums[lang] = np.zeros(CELLS, np.int64)
                sums[lang] += np.bincount(cells, minlength=CELLS)
    for lang, n in sums.items():
        cell = np.flatnonzero(n)
        yield table(_COUNTS, lang=[lang] * len(cell), cell=cell, n=n[cell])


def _detect(names: list[str], logs: np.ndarray, batches):
    for batch in row_slices(batches, "text", 1 << 20):
        picked = _mixtures(_cells(batch), logs) if names else [([], [])] * batch.num_rows
        langs = [[names[k] for k in chosen] for chosen, _ in picked]
        found = table(
            _SHARES,
            lang_pred=[x[0] if x else UNDETERMINED for x in langs],
            score=[min(1.0, float(s[0])) if len(s) else 0.0 for _, s in picked],
            langs=langs,
            shares=[list(map(float, s)) for _, s in picked],
        )
        row = batch.column("row")
        yield pa.RecordBatch.from_arrays([*row.flatten(), *found.columns], names=[*(f.name for f in row.type), *found.schema.names])


def _met(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells of a text and how often it has each. Slices may hold thousands of short texts."""
    n = np.bincount(cells, minlength=CELLS)
    own = np.flatnonzero(n)
    return own, n[own]


def _mixtures(texts: list[np.ndarray], logs: np.ndarray, turns: int = 12, later_turns: int = 5) -> list[tuple]:
    """For each text, its languages and their shares, largest first. All texts are fitted at once."""
    result: list[tuple] = [([], [])] * len(texts)
    counted = [_met(x) for x in texts if len(x)]
    if not counted:
        return result
    cells = [own for own, _ in counted]
    times = np.concatenate([n for _, n in counted]).astype(np.float32)
    sizes = np.fromiter(map(len, cells), np.int64, len(cells))
    begin, total = np.r_[0, np.cumsum(sizes)[:-1]], np.array([n.sum() for _, n in counted], np.float32)
    logp = logs.T.astype(np.float32)[np.concatenate(cells)]
    top = logp.max(1, keepdims=True)
    likely = np.exp(logp - top)  # of each cell, relative to its likeliest language

    def fit(shares: np.ndarray, turns: int) -> np.ndarray:
        for _ in range(turns):
            each = likely * np.repeat(shares, sizes, axis=0)
            each *= (times / each.sum(1))[:, None]
            shares = np.add.reduceat(each, begin, axis=0) / total[:, None]
        return shares

    def likelihood(shares: np.ndarray) -> np.ndarray:
        mix = (likely * np.repeat(shares, sizes, axis=0)).sum(1)
        return np.add.reduceat((times * np.log(np.maximum(mix, 1e-30))).astype(np.float64), begin)

    k = logs.shape[0]
    shares = fit(np.full((len(cells), k), 1 / k, np.float32), turns if k > 1 else 0)
    order = np.argsort(-shares, axis=1, kind="stable")
    best = np.full(len(cells), -np.inf)
    chosen = np.zeros_like(shares)
    for size in range(1, k + 1):
        allowed = np.zeros_like(shares)
        np.put_along_axis(allowed, order[:, :size], 1, axis=1)
        part = np.maximum(shares, 1e-6) * allowed
        part /= part.sum(1, keepdims=True)
        part = fit(part, later_turns) if 1 < size < k else part
        value = likelihood(part) - (size - 1) * PENALTY * np.log(total + 1)
        better = value > best
        best[better], chosen[better] = value[better], part[better]
    places = [i for i, x in enumerate(texts) if len(x)]
    for i, row in zip(places, chosen):
        ranked = [j for j in np.argsort(-row, kind="stable") if row[j] > 0]
        result[i] = (ranked, row[ranked])
    return result
