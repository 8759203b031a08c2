"""Removal of passages that an earlier document already has, word for word."""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from membership_analytics.llm.batches import (
    WORD_BYTES,
    Powers,
    gram_hashes,
    prefix_sums,
    row_slices,
    span_hashes,
    table,
    text_buffer,
    word_spans,
)

_WORD = re.compile(WORD_BYTES)
#: Two multipliers give two independent hashes: 64 and 32 bits of a window's identity.
_FIRST, _SECOND = 0xA24BAED4963EE407, 0x9FB21C651E98DF25
#: Sketch cells are merged in runs of this many.
_RUN = 1 << 20
#: Windows of one task that are compared before they are sent to others.
_AT_ONCE = 1 << 18
#: Anchors that a task gathers before it passes on their cells.
_ANCHORS_AT_ONCE = 1 << 17
#: Rows whose remaining words are held at once.
_ROWS_AT_ONCE = 500
#: Bytes of text whose words are held at once. Their hashes take some 50 times as much memory.
_TEXT_AT_ONCE = 1 << 18
_CELLS = pa.schema([("run", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])
_FOUND = pa.schema([("first", pa.int64()), ("second", pa.int32()), ("doc_id", pa.int64()), ("tag", pa.int32()), ("at", pa.int32()), ("length", pa.int32())])


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window_words: int = 13, sketch_cells: int = 1 << 27) -> DataFrame:
    """``docs`` with ``kept`` (the words of ``text`` that stay, joined by one space), ``n_words``, ``n_removed``.

    A word goes when a window of ``window_words`` consecutive words covers it whose word sequence also
    starts in a document with a smaller number. Windows are judged on the input. Null texts have no
    words and keep none; documents shorter than a window stay whole; rows repeated under one
    number do not count against each other, whatever their texts; rows without a number stay whole. Other columns stay as they are,
    except that columns that already have one of the new names are replaced.

    First every task counts its windows in a count-min sketch and the sketches are merged. Windows
    share a counter by their anchor, the least hash of the word groups in them: counts can only come
    out too high, and few cells serve many windows. The merged sketch takes ``sketch_cells`` / 4
    bytes. Then windows counted twice or more are grouped exactly, by 96 bits of hash. Tasks settle what
    they can among their own documents and pass on the smallest document per window only, so that a
    passage in very many documents sends few rows. When the data outgrow the sketch, more windows
    are grouped exactly, and the result stays the same.
    """
    source = docs.drop("kept", "n_words", "n_removed")
    narrow = source.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.hash(text).alias("tag"))
    group = min(5, window_words)
    sketch = docs.sparkSession.sparkContext.broadcast(_merged_sketch(narrow.select("text"), window_words, group, sketch_cells))
    found = narrow.where("doc_id is not null").mapInArrow(partial(_repeated, window_words, group, sketch), _ddl(_FOUND))
    least = F.min("doc_id").over(Window.partitionBy("first", "second"))
    spans = found.withColumn("least", least).where("length > 0 or least < doc_id")
    packed = F.shiftleft(F.col("at").cast("long"), 32) + F.greatest("length", F.lit(1))
    spans = spans.groupBy("doc_id", "tag").agg(F.collect_list(packed).alias("spans"))
    whole = source.select(F.struct("*").alias("row"), F.col(doc_id).cast("long").alias("doc_id"), F.hash(text).alias("tag"))
    joined = whole.join(spans, ["doc_id", "tag"], "left").select("row", "spans")
    kept = T.StructType([*source.schema.fields, *T.StructType.fromDDL("kept string, n_words long, n_removed long").fields])
    return joined.mapInArrow(partial(_kept, window_words, text), kept)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _windows(batch: pa.RecordBatch, size: int, group: int, powers: Powers):
    """Of each window in a batch: its text's row, first word, anchor; and all word hashes."""
    data, offsets = text_buffer(batch.column("text"))
    starts, ends, row = word_spans(data, offsets)
    words = span_hashes(prefix_sums(data, powers), starts, ends, powers)
    if len(words) < size:
        return row[:0], row[:0], words[:0], words
    least, width = gram_hashes(words, group, _SECOND), size - group + 1
    step = 1
    while step * 2 <= width:
        least, step = np.minimum(least[:-step], least[step:]), step * 2
    anchor = np.minimum(least[: len(least) - width + step], least[width - step :])
    at = np.flatnonzero(row[: len(anchor)] == row[size - 1 :])
    return row[at], at, anchor[at], words


def _cells_of(anchor: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each anchor in the two rows of the sketch, numbered through."""
    half = np.uint64(cells - 1)
    return (anchor & half).astype(np.int64), ((anchor >> np.uint64(32)) & half).astype(np.int64) + cells


def _merged_sketch(texts: DataFrame, size: int, group: int, cells: int) -> np.ndarray:
    """A bit per cell: whether two or more documents have an anchor there."""
    counted = texts.mapInArrow(partial(_count, size, group, cells), _ddl(_CELLS))
    merged = counted.repartition("run").sortWithinPartitions("run").mapInArrow(_merge, "run int, bits binary")
    bits = np.zeros(2 * cells // 8, np.uint8)
    for run, part in merged.toLocalIterator():
        bits[run * _RUN // 8 :][: len(part)] = np.frombuffer(part, np.uint8)[: len(bits)]
    return bits


def _count(size: int, group: int, cells: int, batches):
    powers, held, waiting = Powers(), [], 0
    for batch in row_slices(batches, "text", _TEXT_AT_ONCE):
        row, _, anchor, _ = _windows(batch, size, group, powers)
        fresh = np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])][: len(anchor)]
        row, anchor = row[fresh], anchor[fresh]
        order = np.lexsort((row, anchor))
        row, anchor = row[order], anchor[order]
        held.append(anchor[np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])][: len(anchor)]])
        waiting += len(held[-1])
        if waiting >= _ANCHORS_AT_ONCE:
            yield _counted(np.concatenate(held), cells)
            held, waiting = [], 0
    if waiting:
        yield _counted(np.concatenate(held), cells)


def _counted(anchor: np.ndarray, cells: int) -> pa.RecordBatch:
    """The cells of anchors that stand here once per document."""
    cell, times = np.unique(np.concatenate(_cells_of(anchor, cells)), return_counts=True)
    runs, begin = np.unique(cell // _RUN, return_index=True)
    inside, end = (cell % _RUN).astype(np.uint32), np.r_[begin[1:], len(cell)]
    return table(
        _CELLS,
        run=runs,
        once=[inside[i:j].tobytes() for i, j in zip(begin, end)],
        twice=[inside[i:j][times[i:j] > 1].tobytes() for i, j in zip(begin, end)],
    )


def _merge(batches):
    schema = pa.schema([("run", pa.int32()), ("bits", pa.binary())])
    seen = again = now = None

    def done():
        return table(schema, run=[now], bits=[np.packbits(again, bitorder="little").tobytes()])

    for batch in batches:
        for run, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
            if run != now:
                if now is not None:
                    yield done()
                now, seen, again = run, np.zeros(_RUN, bool), np.zeros(_RUN, bool)
            once = np.frombuffer(once, np.uint32)
            again[once[seen[once]]] = True
            seen[once] = True
            again[np.frombuffer(twice, np.uint32)] = True
    if now is not None:
        yield done()


def _repeated(size: int, group: int, often_met: Broadcast, batches):
    """Windows that may repeat: those certain to go as runs with a length, the others one by one."""
    sketch = often_met.value
    powers, cells, kept, waiting = Powers(), len(sketch) * 4, [], 0
    for batch in row_slices(batches, "text", _TEXT_AT_ONCE):
        row, at, anchor, words = _windows(batch, size, group, powers)
        if not len(at):
            continue
        one, two = _cells_of(anchor, cells)
        often = (sketch[one >> 3] >> (one & 7) & sketch[two >> 3] >> (two & 7) & 1).astype(bool)
        row, at = row[often], at[often]
        first_word = np.searchsorted(word_rows := word_spans(*text_buffer(batch.column("text")))[2], row)
        del word_rows
        ids, tags = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "tag"))
        kept.append((gram_hashes(words, size, _FIRST)[at].view(np.int64), gram_hashes(words, size, _SECOND)[at].astype(np.uint32).view(np.int32), ids[row], tags[row], (at - first_word).astype(np.int32)))
        waiting += len(at)
        if waiting >= _AT_ONCE:
            yield _settled_here(kept)
            kept, waiting = [], 0
    if waiting:
        yield _settled_here(kept)


def _settled_here(kept: list) -> pa.RecordBatch:
    first, second, doc, tag, at = (np.concatenate(x) for x in zip(*kept))
    order = np.lexsort((doc, second, first))
    first, second, doc, tag, at = (x[order] for x in (first, second, doc, tag, at))
    fresh = np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])]
    open_ = doc == doc[fresh][np.cumsum(fresh) - 1]
    sure = [x[~open_] for x in (doc, tag, at)]
    back = np.lexsort((at[open_], doc[open_]))  # neighbours from one document take less room
    first, second, doc, tag, at = (x[open_][back] for x in (first, second, doc, tag, at))
    order = np.lexsort((sure[2], sure[1], sure[0]))
    d, t, a = (x[order] for x in sure)
    begin = np.flatnonzero(np.r_[True, (d[1:] != d[:-1]) | (t[1:] != t[:-1]) | (a[1:] > a[:-1] + 1)][: len(d)])
    last = np.r_[begin[1:], len(d)][: len(begin)] - 1
    own = (d[begin] * np.int64(0x5851F42D4C957F2D - (1 << 63))) ^ a[begin]  # spreads the runs over tasks
    return table(
        _FOUND,
        first=np.concatenate([first, own]),
        second=np.concatenate([second, np.zeros(len(begin), np.int32)]),
        doc_id=np.concatenate([doc, d[begin]]),
        tag=np.concatenate([tag, t[begin]]),
        at=np.concatenate([at, a[begin]]),
        length=np.concatenate([np.zeros(len(at), np.int32), (a[last] - a[begin] + 1).astype(np.int32)]),
    )


def _few_rows(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """The batch in runs of rows: what is made from one is sent on before the next is begun."""
    return [batch.slice(at, _ROWS_AT_ONCE) for at in range(0, batch.num_rows, _ROWS_AT_ONCE)]


def _kept(size: int, text: str, batches):
    for batch in (part for whole in batches for part in _few_rows(whole)):
        rows, spans = batch.column("row"), batch.column("spans")
        names = [f.name for f in rows.type]
        columns = dict(zip(names, rows.flatten()))
        words_of, removed_of, texts = [], [], []
        for value, marks in zip(columns[text], spans):
            words = _WORD.findall((value.as_py() or "").encode())
            removed = 0
            if marks.is_valid:
                packed = marks.values.to_numpy(zero_copy_only=False)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, packed >> 32, 1)
                np.add.at(change, (packed >> 32) + (packed & 0xFFFFFFFF) - 1 + size, -1)
                stays = np.cumsum(change[:-1]) == 0
                removed = len(words) - int(stays.sum())
                words_of.append(len(words))
                words = [w for w, s in zip(words, stays.tolist()) if s]
            else:
                words_of.append(len(words))
            removed_of.append(removed)
            texts.append(b" ".join(words).decode())
        added = [pa.array(texts, pa.string()), pa.array(words_of, pa.int64()), pa.array(removed_of, pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns.values(), *added], names=[*names, "kept", "n_words", "n_removed"])
