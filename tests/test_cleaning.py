"""Clean and quarantined tables: counts against their SQL statement, contents on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from membership_analytics.plans import jobs
from membership_analytics.sources.cleaning import RULES, load_clean_tables, split_suspects, suspect_marks
from membership_analytics.sql_statements import statement
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_connection
from tests.fixtures import GOLDEN_ROWS, build_tables

TERM = "id long, member_id long, fn_subscription_id long, starts_on string, ends_on string"


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_counts_match_sql_statement(spark, request, data):
    folder = request.getfixturevalue(data)
    con = duck_connection(folder)
    con.execute(f"CREATE VIEW fn_m_subscription_term AS FROM read_parquet('{folder}/fn_m_subscription_term.parquet')")
    expected = duck_rows(con, statement("clean_tables_load"))
    for _ in range(2):  # a second run adds nothing twice
        assert_same_rows(spark_rows(jobs.clean_tables_load(spark, folder)), expected)


def test_rows_written(spark, scratch):
    statuses = [
        (1, 1, 1, 1, None, "2020-01-02 10:00:00", "0000-00-00 00:00:00"),
        *[(1, 1, 1, 1, None, "2020-01-02 10:00:00", None)] * 3,
        (50, 77, 1, 1, None, "2020-13-01 10:00:00", None),
        (2, 1, 1, 1, "x", "2020-00-00 00:00:00", None),
    ]
    terms = [
        (5, 1, 1, "2020-01-01", None),
        (4, 1, 1, "2020-01-01", None),
        (3, 1, 1, "2020-02-01", "2020-01-31"),
        (2, 1, None, "2020-02-01", "soon"),
    ]
    tables = build_tables(spark, GOLDEN_ROWS, ms_m_status=statuses)
    load_clean_tables(tables, spark.createDataFrame(terms, TERM), scratch)
    read = lambda name: spark_rows(spark.read.parquet(f"{scratch}/{name}"))
    day = dt.date(2020, 1, 2)
    assert read("clean/ms_m_status") == [(1, 1, 1, 1, None, day, None)] * 2
    assert_same_rows(read("quarantined/ms_m_status"), [(*statuses[1], "repeated")] * 2 + [(*statuses[4], "unknown_member"), (*statuses[5], "bad_date")])
    assert read("clean/fn_m_subscription_term") == [(4, 1, 1, dt.date(2020, 1, 1), None)]
    assert_same_rows(read("quarantined/fn_m_subscription_term"), [(*terms[0], "repeated"), (*terms[2], "reversed"), (*terms[3], "unknown_type")])


def test_only_suspect_rows_meet_others(spark):
    """Rows of known members without an equal row are judged where they are read, and no suspect is missed."""
    terms = spark.range(20_000).selectExpr("id", "id % 10000 AS member_id", "id % 7 AS fn_subscription_id", "CAST(id AS string) AS starts_on", "CAST(NULL AS string) AS ends_on")
    terms = terms.union(terms.where("id % 100 = 0").withColumn("id", terms.id + 50_000))
    members = spark.range(9_900)
    rules = RULES["fn_m_subscription_term"]
    plain, suspects = split_suspects(terms, rules, suspect_marks(terms, rules, members))
    assert plain.where("member_id >= 9900 OR id % 100 = 0").isEmpty()
    assert suspects.count() < 700 and plain.count() + suspects.count() == terms.count()
