"""One change to the golden tables per case (every added row is made up for the test): how each
bad row is handled and audited."""

from __future__ import annotations

from membership_analytics import operators as ops
from tests.compare import spark_rows
from tests.fixtures import AS_OF_YEAR, GOLDEN_ROWS, build_tables


def _with(spark, table, *extra, replace=None):
    rows = list(GOLDEN_ROWS[table]) if replace is None else replace
    return build_tables(spark, **{table: rows + list(extra)})


def _audit(tables):
    return sorted(spark_rows(ops.integrity_audit(tables)), key=repr)


def test_zero_dated_unknown_title_is_audited_not_listed(spark):
    t = _with(spark, "ms_m_title", (1, 77, "0000-00-00", 0))
    assert _audit(t) == [("ms_m_title", 1, "missing_name")]
    assert len(ops.member_histories(t).filter("id = 1").first().title_history) == 3


def test_malformed_and_missing_grant_dates(spark):
    t = _with(spark, "ms_m_title", (1, 1, "2019-00-00", 0), (1, 1, None, 0), (99, 1, "2019-00-00", 0))
    assert _audit(t) == [("ms_m_title", 1, "malformed_date"), ("ms_m_title", 1, "null_date")]
    assert ops.title_history(t).filter("member_id = 1").count() == 3


def test_null_update_time_gives_null_lapse_year(spark):
    statuses = [
        r if r[0] != 6 else (6, 10004, 1, 1, "unpaid", "2019-09-01 00:00:00", None)
        for r in GOLDEN_ROWS["ms_m_status"]
    ]
    t = build_tables(spark, ms_m_status=statuses)
    assert spark_rows(ops.lapsed_counts(t))[0] == (None, "Associate", 1)
    assert _audit(t) == [("ms_m_status", 6, "null_lapse_year")]


def test_title_names_compare_byte_exactly_unless_asked(spark):
    titles = [(i, "fellow" if i == 6 else n) for i, n in GOLDEN_ROWS["ms_title"]]
    t = build_tables(spark, ms_title=titles)
    grid = {(y, n): c for y, n, c in spark_rows(ops.titles_by_year(t, as_of_year=AS_OF_YEAR))}
    assert grid[(2020, "Fellow")] == 0
    assert spark_rows(ops.lapsed_counts(t)) == [
        (0, "Associate", 1),
        (2020, "Fellow", 1),
        (2020, "fellow", 1),
    ]
    assert spark_rows(ops.lapsed_counts_ci(t)) == [(0, "Associate", 1), (2020, "Fellow", 2)]


def test_case_insensitive_comment_and_admin_tests(spark):
    statuses = GOLDEN_ROWS["ms_m_status"] + [
        (1, 10004, 1, 1, "initial DATA import  ", "2019-01-01 00:00:00", "2019-05-05 00:00:00"),
    ]
    titles = GOLDEN_ROWS["ms_title"] + [(7, "admin member ")]
    grants = GOLDEN_ROWS["ms_m_title"] + [(2, 7, "2019-01-01", 1)]
    t = build_tables(spark, ms_m_status=statuses, ms_title=titles, ms_m_title=grants)
    # Byte-exact: member 1's new lapsed row counts with its current title, and member 2's
    # lower-case admin title counts too.
    exact = spark_rows(ops.lapsed_counts(t))
    assert (2019, "Fellow & Life", 1) in exact and (2020, "admin member ", 1) in exact
    assert spark_rows(ops.lapsed_counts_ci(t)) == [(0, "Associate", 1), (2020, "Fellow", 2)]


def test_lapse_detail_under_case_insensitive_collation(spark):
    from membership_analytics.functions import LCASE_RTRIM

    statuses = GOLDEN_ROWS["ms_m_status"] + [
        (1, 10004, 1, 1, "initial data import", "2019-01-01 00:00:00", "2019-05-05 00:00:00"),
    ]
    t = build_tables(spark, ms_m_status=statuses)
    exact = spark_rows(ops.lapsed_members(t))
    folded = spark_rows(ops.lapsed_members(t, collation=LCASE_RTRIM))
    assert ("Fellow & Life", 1, "2019") in exact and ("Fellow & Life", 1, "2019") not in folded
    assert sum(c for _, _, c in spark_rows(ops.lapsed_counts_ci(t))) == len(folded)
