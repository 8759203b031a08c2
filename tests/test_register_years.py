"""Year-end statuses, title moves, contradictions in the register, lapse risks and the merged change log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from membership_analytics import operators as ops
from membership_analytics.plans import jobs
from membership_analytics.schemas import STATUS_CHANGES
from membership_analytics.sql_statements import statement
from membership_analytics.streaming import changes
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_connection
from tests.fixtures import GOLDEN_ROWS, build_tables

NAMES = ["register_reconciliation", "status_counts_by_year_end", "title_progression", "status_changes_merge"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_matches_sql_statement(spark, request, name, data):
    folder = request.getfixturevalue(data)
    con = duck_connection(folder)
    for table in ("fn_m_subscription_term", "ms_m_status_change"):
        con.execute(f"CREATE VIEW {table} AS FROM read_parquet('{folder}/{table}.parquet')")
    actual = spark_rows(getattr(jobs, name)(spark, folder))
    assert actual
    assert_same_rows(actual, duck_rows(con, statement(name)))


def _register(spark, **rows):
    return build_tables(spark, rows={name: rows.get(name, []) for name in GOLDEN_ROWS})


def _status(member, status, day, active=1, current=1):
    return (member, status, active, current, None, f"{day} 10:00:00", None)


def test_contradictions_of_a_small_register(spark):
    tables = _register(
        spark,
        members=[(1,), (2,), (3,)],
        ms_m_status=[
            _status(1, 1, "2018-03-01"),
            _status(2, 10004, "2018-03-01", active=None),
            _status(3, 1, "2018-03-01"),
            _status(3, 10004, "2018-03-01"),
            _status(4, 10004, "2018-03-01"),
        ],
    )
    rows = [(i, m, 1, "2020-01-01", None) for i, m in enumerate([2, 2, 3, 4, None])]
    terms = spark.createDataFrame(rows, "id long, member_id long, fn_subscription_id long, starts_on string, ends_on string")
    found = ops.register_reconciliation(tables, terms, as_of_date=dt.date(2020, 1, 1))
    assert_same_rows(
        spark_rows(found),
        [
            (1, "active_without_subscription", 0),
            (2, "lapsed_with_subscription", 2),
            (4, "lapsed_with_subscription", 1),
            (4, "unknown_member", 1),
        ],
    )
    before = ops.register_reconciliation(tables, terms, as_of_date=dt.date(2019, 12, 31))
    assert {r.problem for r in before.collect()} == {"active_without_subscription"}


def test_changes_in_any_order_and_repeated_give_the_same_copy(spark, sf0001, scratch):
    log = spark.read.parquet(f"{sf0001}/ms_m_status_change.parquet").select(*STATUS_CHANGES.names)
    part = F.pmod(F.xxhash64("change_id"), F.lit(3))
    for batch_id, batch in enumerate([log.filter(part == 2), log.filter(part == 0), log.filter(part != 2)]):
        for _ in range(2):  # as after a stop between the write and the note of its success
            changes.merge_changes(batch, batch_id, f"{scratch}/copy", buckets=4)
    con = duck_connection(sf0001)
    con.execute(f"CREATE VIEW ms_m_status_change AS FROM read_parquet('{sf0001}/ms_m_status_change.parquet')")
    assert_same_rows(spark_rows(changes.read_status_copy(spark, f"{scratch}/copy")), duck_rows(con, statement("status_changes_merge")))


def test_a_late_change_does_not_bring_back_a_deleted_row(spark, scratch):
    def batch(*rows):
        return spark.createDataFrame([(*r, 1, 1, 1, None, None, None) for r in rows], STATUS_CHANGES)

    table = f"{scratch}/copy"
    changes.merge_changes(batch((5, 1, 1, 7), (6, 2, None, 7)), 0, table, buckets=2)
    changes.merge_changes(batch((4, 1, 0, 7)), 1, table, buckets=2)
    assert [(r.row_id, r.change_id) for r in changes.read_status_copy(spark, table).collect()] == [(2, 6)]
    changes.merge_changes(batch((7, 1, 0, 8)), 2, table, buckets=2)
    found = changes.read_status_copy(spark, table).collect()
    assert sorted((r.row_id, r.member_id) for r in found) == [(1, 8), (2, 7)]
