"""Helpers for operators that work on Arrow batches inside Spark tasks.

Texts are handled as one buffer of UTF-8 bytes per slice of rows, so that splitting into words and
hashing them takes a few numpy calls for thousands of documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from membership_analytics.storage import shared_folder

#: Space, tab, line feed, vertical tab, form feed, carriage return: what separates words.
SEPARATORS = b" \t\n\x0b\x0c\r"
WORD_BYTES = rb"[^\x20\x09-\x0D]+"

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that a lost executor costs no recomputation."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: for large tables of which columns are read apart."""
    path = shared_folder(df.sparkSession, "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Batches cut into runs of rows with about ``limit`` bytes of text (one longer text stays whole)."""
    for batch in batches:
        sizes = np.diff(text_buffer(batch.column(column))[1])
        groups = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each text begins (one more entry: the end). Null: empty."""
    column = column.fill_null("") if column.null_count else column
    wide = column.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32) if len(column) else np.zeros(1, np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and text number of every word; no word crosses from one text into the next."""
    inside = _IS_WORD[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


class Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, extended on demand."""

    def __init__(self, base: int = _BASE):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            step = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(self.base, step, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(self.inverse, step, 1 << 64))])
        return self.up, self.down


def mixed(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers: every input bit moves every output bit."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_sums(data: np.ndarray, powers: Powers) -> np.ndarray:
    """Running sums of byte times power: the difference of two entries identifies the bytes between."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers.upto(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever the span stands."""
    down = powers.upto(len(sums))[1]
    return mixed((sums[ends] - sums[starts]) * down[starts])


def gram_hashes(words: np.ndarray, n: int, base: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive word hashes (len(words) - n + 1 of them)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total, done, level, width = None, 0, words, 1
    while True:
        if n & width:
            part = level[done : done + len(words) - n + 1]
            total = part if total is None else total * np.uint64(pow(base, width, 1 << 64)) + part
            done += width
        if width * 2 > n:
            return mixed(total)
        level = level[:-width] * np.uint64(pow(base, width, 1 << 64)) + level[width:]
        width *= 2


def table(schema: pa.Schema, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)
