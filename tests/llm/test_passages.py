"""Repeated passages against a plain loop over all windows, and the word and hash helpers."""

import random
import re
import tracemalloc
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from membership_analytics.llm import passages
from membership_analytics.llm.batches import Powers, prefix_sums, row_slices, span_hashes, text_buffer, word_spans
from membership_analytics.llm.passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string, row int"


def plain(rows, size):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k : k + size]), i)
    result = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < i for j in range(size)}
        result[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return result


def made_up_rows():
    dice = random.Random(1)
    words = [f"wörd{i}" for i in range(50)] + ["a", "A", "the", "the,"]
    passages = [dice.choices(words, k=n) for n in (5, 13, 14, 40, 80)]
    rows = []
    for i in range(120):
        parts = [dice.choices(words, k=dice.randrange(0, 40)) for _ in range(3)]
        parts.insert(dice.randrange(3), dice.choice(passages) * dice.choice([1, 1, 2]))
        rows.append((i * 3 % 121, dice.choice([" ", "\n", " \t "]).join(w for p in parts for w in p)))
    return rows + [(900, rows[0][1]), (901, None), (902, ""), (903, " \n"), (904, "one"), (905, "x " * 3000)]


def test_matches_all_windows(spark):
    rows = made_up_rows()
    for cells, size in ((1 << 21, 13), (1 << 20, 4)):
        df = spark.createDataFrame([(i, t, "old", 7) for i, t in rows], SCHEMA).repartition(5)
        found = remove_repeated_passages(df, window_words=size, sketch_cells=cells).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == plain(rows, size)
        assert {r.row for r in found} == {7} and {(r.doc_id, r.text) for r in found} == set(rows)


def test_rows_under_one_number_do_not_remove_each_other(spark):
    text = " ".join(map(str, range(20)))
    rows = [(2, text, None, 0), (2, text, None, 0), (2, "x " + text, None, 0), (5, text, None, 0), (None, text, None, 0)]
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (2, 0), (2, 0), (2, 0), (5, 20)]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_words_and_hashes_do_not_depend_on_place():
    texts = ["ab c", None, "c ab", "", "ab", "ab\tabc\x0bé"]
    for part in row_slices([pa.RecordBatch.from_arrays([pa.array(["zz", *texts])], ["text"]).slice(1)], "text", 1 << 20):
        data, offsets = text_buffer(part.column(0))
        starts, ends, row = word_spans(data, offsets)
        words = [data[i:j].tobytes().decode() for i, j in zip(starts, ends)]
        assert words == ["ab", "c", "c", "ab", "ab", "ab", "abc", "é"] and row.tolist() == [0, 0, 2, 2, 4, 5, 5, 5]
        powers = Powers()
        hashes = span_hashes(prefix_sums(data, powers), starts, ends, powers)
        assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(np.unique(hashes))


def test_memory_of_a_task_stays_small():
    """Long batches are worked through in small parts, whatever the length of the batch."""
    texts = [" ".join(f"w{i}x{j % 97}" for j in range(700)) for i in range(1500)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "doc_id": list(range(1500)), "tag": pa.array([0] * 1500, pa.int32())})
    often_met = SimpleNamespace(value=np.full(1 << 16, 255, np.uint8))
    for work in (partial(passages._count, 13, 5, 1 << 18), partial(passages._repeated, 13, 5, often_met)):
        tracemalloc.start()
        rows = sum(found.num_rows for found in work([batch]))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows and most < 60 << 20
