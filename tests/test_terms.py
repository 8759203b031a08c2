"""Results on subscription terms against their SQL statements and a hand-made register."""

from __future__ import annotations

import datetime as dt

import pytest

from membership_analytics.operators.terms import membership_movement_by_year, subscription_counts_as_of
from membership_analytics.plans import jobs
from membership_analytics.sql_statements import statement
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_connection

TERM = "id long, member_id long, fn_subscription_id long, starts_on string, ends_on string"


@pytest.mark.parametrize("name", ["subscription_counts_as_of", "membership_movement_by_year"])
@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_matches_sql_statement(spark, request, name, data):
    folder = request.getfixturevalue(data)
    con = duck_connection(folder)
    con.execute(
        f"CREATE VIEW fn_m_subscription_term AS FROM read_parquet('{folder}/fn_m_subscription_term.parquet')"
    )
    actual = spark_rows(getattr(jobs, name)(spark, folder))
    assert actual
    assert_same_rows(actual, duck_rows(con, statement(name)))


def test_movement_of_a_small_register(spark):
    rows = [
        (1, 1, 1, "2018-12-31", "2019-12-30"),  # 2018 only
        (2, 1, 1, "2021-01-01", None),  # back from 2021 on
        (3, 2, 1, "2018-05-01", "2018-12-31"),
        (4, 3, 1, "2018-02-30", None),  # no such day
        (5, None, 1, "2010-01-01", None),
    ]
    moved = membership_movement_by_year(spark.createDataFrame(rows, TERM), as_of_year=2022)
    assert sorted(spark_rows(moved)) == [
        (2018, 0, 2, 0, 0, 2),
        (2019, 2, 0, 0, 2, 0),
        (2020, 0, 0, 0, 0, 0),
        (2021, 0, 0, 1, 0, 1),
        (2022, 1, 0, 0, 0, 1),
    ]
    assert membership_movement_by_year(spark.createDataFrame([], TERM)).count() == 0


def test_both_days_of_a_term_belong_to_it(spark):
    rows = [(1, 1, 7, "2020-01-01", "2020-01-31"), (2, 1, 8, "2020-01-31", "0000-00-00"), (3, 1, None, "2020-01-31", "soon")]
    types = spark.createDataFrame([(7, "Journal")], "id long, name string")
    found = subscription_counts_as_of(spark.createDataFrame(rows, TERM), types, as_of_date=dt.date(2020, 1, 31))
    assert_same_rows(spark_rows(found), [(7, "Journal", 1), (None, None, 1)])
