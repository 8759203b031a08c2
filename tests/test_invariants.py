"""Properties that hold on any tables, checked on the scale tables and the odd copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from membership_analytics import operators as ops


@pytest.fixture(scope="module", params=["tables_sf0001", "tables_odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _total(df, column="count"):
    return df.agg(F.sum(column)).first()[0] or 0


def test_lapsed_counts_sum_to_detail_rows(tables):
    assert _total(ops.lapsed_counts(tables)) == ops.lapsed_members(tables).count()
    assert _total(ops.lapsed_counts_ci(tables)) >= 0


def test_titles_grid_is_years_times_titles(tables):
    grid = ops.titles_by_year(tables)
    years = grid.select("year").distinct().count()
    assert grid.count() == years * len(ops.REPORTED_TITLES)


def test_one_history_row_per_member_and_lengths_match_flat_history(tables):
    nested = ops.member_histories(tables)
    assert nested.count() == tables.members.count()
    flat = ops.status_history(tables, ordered=False).count()
    assert _total(nested.select(F.size("status_history").alias("n")), "n") == flat
    flat = ops.title_history(tables, ordered=False).count()
    assert _total(nested.select(F.size("title_history").alias("n")), "n") == flat


def test_audit_summary_counts_audit_rows(tables):
    audit = ops.integrity_audit(tables)
    assert _total(ops.audit_summary(audit)) == audit.count()
