"""Golden results on the hand-built tables in ``tests.fixtures``."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from membership_analytics import operators as ops
from membership_analytics.operators import export
from tests.compare import assert_same_rows, spark_rows
from tests.fixtures import AS_OF_YEAR, GOLDEN_ROWS, build_tables


@pytest.fixture(scope="module")
def golden(spark):
    return build_tables(spark)


def test_lapsed_members_fan_out_over_current_titles(golden):
    assert_same_rows(
        spark_rows(ops.lapsed_members(golden)),
        [("Fellow", 2, "2020"), ("Fellow", 2, "2020"), ("Associate", 6, "0000")],
    )


def test_lapsed_counts(golden):
    assert spark_rows(ops.lapsed_counts(golden)) == [(0, "Associate", 1), (2020, "Fellow", 2)]


def test_lapses_by_title_held_at_the_time(golden):
    assert_same_rows(
        spark_rows(ops.lapses_by_title_held(golden)),
        [(2018, None, 1), (2019, "Fellow", 1), (2019, "Admin Member", 1), (2019, None, 1)],
    )


def test_member_histories_lengths_and_order(golden):
    rows = {r.id: r for r in ops.member_histories(golden).collect()}
    lengths = {i: (len(r.status_history), len(r.title_history)) for i, r in rows.items()}
    assert lengths == {1: (2, 3), 2: (3, 2), 3: (0, 0), 4: (2, 1), 5: (1, 1), 6: (1, 0), 7: (0, 0)}
    assert [e.id for e in rows[2].status_history] == [10004, 1, 10004]
    assert rows[2].status_history[0].date == dt.date(2018, 5, 5)
    assert [e.date for e in rows[1].title_history] == sorted(e.date for e in rows[1].title_history)


def test_oldest_title_year(golden):
    assert spark_rows(ops.oldest_title_year(golden, as_of_year=AS_OF_YEAR)) == [(2017,)]


def test_titles_by_year_grid(golden):
    rows = spark_rows(ops.titles_by_year(golden, as_of_year=AS_OF_YEAR))
    assert len(rows) == 4 * 7
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)
    assert [r[1] for r in rows[:7]] == list(ops.REPORTED_TITLES)
    nonzero = {(y, t): c for y, t, c in rows if c}
    assert nonzero == {
        (2018, "Applicant"): 2,
        (2018, "Fellow"): 1,
        (2020, "Fellow"): 1,
        (2020, "Fellow & Life"): 1,
    }


def test_title_year_counts(golden):
    assert_same_rows(
        spark_rows(ops.title_year_counts(golden)),
        [
            (2018, "Applicant", 2),
            (2018, "Fellow", 1),
            (2020, "Fellow", 1),
            (2020, "Fellow & Life", 1),
            (2017, "Admin Member", 1),
            (2021, "Fellow", 1),
        ],
    )


def test_clean_tables_have_no_audit_rows(golden):
    assert ops.integrity_audit(golden).count() == 0


def test_documents(golden):
    docs = {r.report: json.loads(r.json) for r in export.rows_json(golden).collect()}
    assert docs["subscription_counts"] == {
        "Rows": [
            {"Subscription": "Full", "Count": 3},
            {"Subscription": "Full", "Count": 1},
            {"Subscription": "Student", "Count": 2},
        ]
    }
    assert docs["lapsed_counts"] == {
        "Rows": [
            {"LapsedYear": 0, "Subscription": "Associate", "Count": 1},
            {"LapsedYear": 2020, "Subscription": "Fellow", "Count": 2},
        ]
    }
    titles = json.loads(export.titles_by_year_json(golden, as_of_year=AS_OF_YEAR).first().json)
    assert list(titles) == ["2017", "2018", "2019", "2020"]
    assert titles["2018"][0] == {"Applicant": 2}
    assert [list(cell)[0] for cell in titles["2020"]] == list(ops.REPORTED_TITLES)


def test_empty_report_document_is_null_rows(spark):
    empty = build_tables(spark, rows={name: [] for name in GOLDEN_ROWS})
    docs = {r.report: json.loads(r.json) for r in export.rows_json(empty).collect()}
    assert docs == {name: {"Rows": None} for name in docs} and len(docs) == 3
    grid = spark_rows(ops.titles_by_year(empty, as_of_year=AS_OF_YEAR))
    assert grid == [(AS_OF_YEAR, t, 0) for t in ops.REPORTED_TITLES]
    titles = json.loads(export.titles_by_year_json(empty, as_of_year=AS_OF_YEAR).first().json)
    assert titles == {str(AS_OF_YEAR): [{t: 0} for t in ops.REPORTED_TITLES]}
    assert spark_rows(ops.oldest_title_year(empty, as_of_year=AS_OF_YEAR)) == [(AS_OF_YEAR,)]


def test_usable_dates_are_exact(spark):
    from membership_analytics.functions import usable_date

    texts = [
        "2019-02-28", "2020-02-29", "2019-02-29", "2019-13-01", "2019-00-10", "0000-00-00",
        "2019-1-5", "2011-05-02 00:00:00", "2019-01-01\n", " 2019-01-01", "2019-01-01 ", None,
        "2099-01-01", "２０１９-01-01",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.d for r in df.select("t", usable_date(F.col("t")).alias("d")).collect()}
    assert {t for t, d in got.items() if d is not None} == {"2019-02-28", "2020-02-29", "2099-01-01"}
