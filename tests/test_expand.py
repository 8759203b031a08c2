"""``expand_counts`` against plain repetition, including zero, one and very large counts."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from membership_analytics.functions import expand_counts


def _expected(rows):
    out = Counter()
    for key, tag, n in rows:
        if n > 0:
            out[(key, tag)] += n
    return out


def test_hot_row_is_split_over_many_tasks(spark):
    df = spark.createDataFrame([(1, "hot", 10_000), (2, "cold", 3), (3, None, 0)], "k long, tag string, n long")
    out = expand_counts(df, "n", rows_per_chunk=100, partitions=8)
    per_task = out.rdd.mapPartitions(lambda it: [sum(1 for _ in it)]).collect()
    assert sum(per_task) == 10_003
    assert max(per_task) < 10_003 // 2
    assert Counter(tuple(r) for r in out.collect()) == _expected([(1, "hot", 10_000), (2, "cold", 3)])


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.sampled_from(["a", "b", None]), st.integers(-1, 250)),
        max_size=12,
    ),
    st.integers(1, 40),
)
def test_matches_plain_repetition(spark, rows, chunk):
    df = spark.createDataFrame(rows, "k long, tag string, n long")
    out = expand_counts(df, "n", rows_per_chunk=chunk, partitions=3)
    assert Counter(tuple(r) for r in out.collect()) == _expected(rows)
