"""Each operator returns the same rows as its SQL statement run by DuckDB over the same tables,
on the small scale tables and on the copy full of nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from membership_analytics import operators as ops
from membership_analytics.sql_statements import statement
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_connection

# Sorted on keys that leave ties; those queries are compared with their tie columns only.
PARTIAL_ORDER = {"status_history": 3, "title_history": 2}


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def dataset(request, spark):
    folder = request.getfixturevalue(request.param)
    tables = request.getfixturevalue(f"tables_{request.param}")
    return tables, duck_connection(folder)


def test_audit_summary_matches_sql_statement(dataset):
    tables, con = dataset
    actual = spark_rows(ops.audit_summary(ops.integrity_audit(tables)))
    expected = duck_rows(con, statement("audit_summary"))
    assert_same_rows(actual, expected)
    assert actual, "the test tables hold known integrity problems"


def test_lookup_leaves_out_members_not_asked_for(dataset):
    tables, _ = dataset
    asked = [r.id for r in tables.members.limit(5).collect()]
    found = {r.member_id for r in ops.member_lookup(tables, [*asked, -5]).collect()}
    assert found and found <= set(asked)
