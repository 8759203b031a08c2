"""Membership spells, double billing and retention against their SQL statements and hand-made terms."""

from __future__ import annotations

import datetime as dt

import pytest

from membership_analytics import operators as ops
from membership_analytics.plans import jobs
from membership_analytics.sql_statements import statement
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_connection

TERM = "id long, member_id long, fn_subscription_id long, starts_on string, ends_on string"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def rounded(rows):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]


@pytest.mark.parametrize("name", ["membership_spells", "double_billed_terms", "retention_by_joining_year", "status_versions"])
@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_matches_sql_statement(spark, request, name, data):
    folder = request.getfixturevalue(data)
    con = duck_connection(folder)
    for table in ("fn_m_subscription_term", "ms_m_status_change"):
        con.execute(f"CREATE VIEW {table} AS FROM read_parquet('{folder}/{table}.parquet')")
    actual = rounded(spark_rows(getattr(jobs, name)(spark, folder)))
    assert actual
    assert_same_rows(actual, rounded(duck_rows(con, statement(name))))


def test_spells_join_renewals_and_early_renewals(spark):
    rows = [
        (1, 1, 1, "2019-01-01", "2019-12-31"),
        (2, 1, 2, "2020-01-01", "2020-12-31"),  # renewed at once, under another type
        (3, 1, 1, "2020-03-01", "2020-04-01"),  # within the last
        (4, 1, 1, "2021-01-02", "2021-06-30"),  # after one uncovered day
        (5, 1, 1, "2021-06-30", None),
        (6, 1, 1, "2022-01-01", "2022-02-01"),
        (7, 2, 1, "2020-02-02", "2020-02-01"),  # ends before it begins
        (8, None, 1, "2020-02-02", None),
    ]
    found = spark_rows(ops.membership_spells(spark.createDataFrame(rows, TERM)))
    assert sorted(found) == [(1, 1, day("2019-01-01"), day("2020-12-31"), 3), (1, 2, day("2021-01-02"), None, 3)]


def test_double_billing(spark):
    rows = [
        (1, 1, 1, "2020-01-01", "2020-01-31"),
        (2, 1, 1, "2020-01-11", "2020-01-20"),
        (3, 1, 1, "2020-01-16", "2020-02-10"),
        (4, 1, 1, "2020-02-11", "2020-02-20"),  # follows on the next day
        (5, 1, 2, "2020-01-01", None),
        (6, 1, 2, "2021-01-01", "0000-00-00"),
        (7, 1, 2, "2020-12-31", "2021-01-01"),
        (8, 1, None, "2020-01-01", None),
    ]
    found = spark_rows(ops.double_billed_terms(spark.createDataFrame(rows, TERM)))
    assert sorted(found) == [
        (1, 1, 1, 2, day("2020-01-11"), 21),
        (2, 1, 1, 2, day("2020-01-11"), 10),
        (3, 1, 1, 2, day("2020-01-16"), 16),
        (5, 1, 2, 2, day("2020-12-31"), None),
        (6, 1, 2, 2, day("2021-01-01"), None),
        (7, 1, 2, 2, day("2020-12-31"), 2),
    ]


def test_present_members_are_not_lost(spark):
    rows = [
        (1, 1, 1, "2020-02-29", "2022-02-28"),  # kept at both anniversaries, 28 February
        (2, 2, 1, "2020-06-01", "2021-05-31"),  # lost one day before the first
        (3, 3, 1, "2020-06-01", None),  # still a member; the third is still to come
        (4, 4, 1, "2022-12-01", None),  # no anniversary yet
    ]
    found = spark_rows(ops.retention_by_joining_year(spark.createDataFrame(rows, TERM), as_of_date=day("2023-03-01")))
    assert rounded(sorted(found)) == rounded([(2020, 1, 3, 2, 2 / 3), (2020, 2, 2, 2, 2 / 3), (2020, 3, 1, 0, 0.0)])


def test_versions_give_the_table_after_any_change(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/ms_m_status_change.parquet")
    versions = ops.status_versions(log, numbers_per_block=7).cache()
    changes = sorted(tuple(r) for r in log.select("change_id", "row_id", "deleted", "ms_status_id").collect())
    for n in (0, changes[50][0], changes[-1][0] // 2, changes[-1][0]):
        standing = {}
        for change, row, deleted, status in changes:
            if change <= n:
                standing.pop(row, None)
                if deleted != 1:
                    standing[row] = (change, status)
        found = ops.status_table_at(versions, n).select("row_id", "change_id", "ms_status_id").collect()
        assert {r.row_id: (r.change_id, r.ms_status_id) for r in found} == standing and len(found) == len(standing)


def test_no_terms(spark):
    none = spark.createDataFrame([], TERM)
    for build in (ops.membership_spells, ops.double_billed_terms, ops.retention_by_joining_year):
        assert build(none).collect() == []
