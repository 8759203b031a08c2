"""Forecasts, paths, totals, monthly members and the flat register against SQL statements or plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest

from membership_analytics import operators as ops
from membership_analytics.operators.paths import _needed_names, named_status_sequences
from membership_analytics.plans import jobs
from membership_analytics.sources.tables import read_parquet_tables
from membership_analytics.sql_statements import statement
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_connection
from tests.fixtures import GOLDEN_ROWS, build_tables

TERM = "id long, member_id long, fn_subscription_id long, starts_on string, ends_on string"
ACTIVE, LAPSED, RETIRED = 1, 10004, 7
STATUSES = [(ACTIVE, "Active"), (LAPSED, "Lapsed"), (RETIRED, "Retired"), (8, "Active"), (9, None)]


def status(member, status_id, day):
    return (member, status_id, 1, 1, None, f"{day} 10:00:00", f"{day} 10:00:00")


@pytest.mark.parametrize("name", ["status_change_totals", "member_register"])
@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_matches_sql_statement(spark, request, name, data):
    folder = request.getfixturevalue(data)
    con = duck_connection(folder)
    con.execute(f"CREATE VIEW fn_m_subscription_term AS FROM read_parquet('{folder}/fn_m_subscription_term.parquet')")
    actual = spark_rows(getattr(jobs, name)(spark, folder))
    assert actual
    assert_same_rows(actual, duck_rows(con, statement(name)))


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_forecast_equals_year_by_year_counts(spark, request, data):
    tables = request.getfixturevalue(f"tables_{data}")
    names = {r.id: r.name for r in tables.ms_status.collect()}
    known = {r.id for r in tables.members.collect()}
    events = defaultdict(list)
    for r in ops.status_history(tables).collect():
        events[r.member_id].append((r.created_at, r.id if r.id is not None else -1, r.year))
    assert set(events) <= known
    moved, standing = defaultdict(Counter), Counter()
    for rows in events.values():
        at_end = lambda year: max((e for e in rows if e[2] <= year), default=None)
        for year in range(1998, 2021):
            now, after = at_end(year), at_end(year + 1)
            if now and year < 2020:
                moved[names.get(now[1])][names.get(after[1])] += 1
            elif now:
                standing[names.get(now[1])] += 1
    expected = {}
    for year in (2021, 2022, 2023):
        coming = Counter()
        for name, n in standing.items():
            shares = moved[name] or {name: 1}
            for to, m in shares.items():
                coming[to] += n * m / sum(shares.values())
        standing = coming
        expected |= {(year, name): n for name, n in coming.items() if n > 0}
    found = {(r.year, r.status): r.members for r in ops.status_forecast(tables, as_of_year=2020, years=3).collect()}
    assert found == pytest.approx(expected)


def test_forecast_of_a_small_register(spark):
    rows = [status(1, ACTIVE, "2018-05-01"), status(2, 8, "2018-05-01"), status(2, LAPSED, "2019-05-01"), status(3, 99, "2020-01-01")]
    tables = build_tables(spark, GOLDEN_ROWS, ms_m_status=rows, ms_status=STATUSES)
    found = ops.status_forecast(tables, as_of_year=2020, years=2)
    # Of three years' ends at which someone was active, one was followed by a lapse.
    assert sorted(((r.year, str(r.status), round(r.members, 6)) for r in found.collect())) == [
        (2021, "Active", 0.666667), (2021, "Lapsed", 1.333333), (2021, "None", 1.0),
        (2022, "Active", 0.444444), (2022, "Lapsed", 1.555556), (2022, "None", 1.0),
    ]
    errors = {r.status: r.error for r in ops.status_forecast_errors(tables, year=2020).collect()}
    assert errors == pytest.approx({"Active": -0.5, "Lapsed": 0.5, None: -1})


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_paths_equal_full_enumeration(spark, request, data):
    tables = request.getfixturevalue(f"tables_{data}")
    histories = defaultdict(list)
    for r in ops.status_history(tables).collect():
        if r.name is not None:
            histories[r.member_id].append((r.created_at, r.id, r.name))
    members = [[name for name, _ in itertools.groupby(n for *_, n in sorted(rows))] for rows in histories.values()]
    least = max(0.05 * len(members), 3)

    def taken(path, names):
        names = iter(names)
        return all(step in names for step in path)

    expected, grown = {}, [()]
    while grown:
        longer = [(*p, n) for p in grown for n in {n for m in members for n in m}]
        counts = {p: sum(taken(p, m) for m in members) for p in longer}
        grown = [p for p, n in counts.items() if n >= least]
        expected |= {p: counts[p] for p in grown if len(p) > 1}
    found = spark_rows(ops.status_paths(tables, min_percent=5, min_members=3))
    assert len(found) == len(expected) and dict(found) == expected and expected


def test_long_histories_keep_what_short_paths_need():
    dice = random.Random(3)
    for longest in (1, 2, 3, 4):
        for size in (1, 5, 12, 60):
            names = dice.choices("abc", weights=[6, 3, 1], k=size)
            kept = _needed_names(names, longest)
            for path in (p for n in range(1, longest + 1) for p in itertools.product("abc", repeat=n)):
                found = [all(name in rest for name in path) for rest in (iter(names), iter(kept))]
                assert found[0] == found[1]
    assert len(_needed_names(dice.choices("abc", k=20_000), 4)) < 100


def test_a_very_long_history_is_shortened_and_changes_no_path(spark):
    """Rows made up for the test: member 1 changes status every day for three years."""
    event = lambda member, day, status: (member, status, 1, 1, "", f"{day} 08:00:00", f"{day} 08:00:00")
    days = [str(dt.date(2015, 1, 1) + dt.timedelta(days=i)) for i in range(1000)]
    rows = [event(1, day, 1 + i % 3 % 2 + i % 2) for i, day in enumerate(days)]
    rows += [event(m, days[200 * i + m], status) for m in range(2, 30) for i, status in enumerate([1, 2, 1, 3][: 1 + m % 4])]
    names = {1: "Active", 2: "Lapsed", 3: "Retired"}
    tables = build_tables(spark, {"members": [(m,) for m in range(1, 30)], "ms_status": list(names.items()), "ms_m_status": rows})
    whole = {r.member_id: r.names for r in named_status_sequences(tables).collect()}
    short = {r.member_id: r.names for r in named_status_sequences(tables, 4).collect()}
    ordered = [names[r[1]] for r in rows[:1000]]
    assert whole[1] == [n for n, before in zip(ordered, [None, *ordered]) if n != before]
    assert len(short[1]) < 50 and all(short[m] == whole[m] for m in range(2, 30))
    found = {tuple(r.path): r.members for r in ops.status_paths(tables, min_members=7).collect()}
    takes = lambda path, history: all(name in rest for rest in [iter(history)] for name in path)
    expected = {p: sum(takes(p, h) for h in whole.values()) for n in range(2, 6) for p in itertools.product(names.values(), repeat=n)}
    assert found == {p: n for p, n in expected.items() if n >= 7} and found


def test_members_over_months(spark, scratch):
    rows = [(i, i % 900, 1, f"20{10 + i % 5}-0{1 + i % 9}-15", f"20{11 + i % 5}-02-0{1 + i % 9}") for i in range(3000)]
    rows += [(5000, 7, 1, "2011-01-31", None), (5001, None, 1, "2011-01-31", None), (5002, 1000, 1, "2012-02-02", "2012-02-01")]
    terms = spark.createDataFrame(rows, TERM)
    months = ops.month_range(spark, dt.date(2009, 11, 1), dt.date(2012, 6, 1))
    table = f"{scratch}/summaries"
    ops.add_month_summaries(terms, table, months.filter("month < DATE '2012-01-01'"))
    written = spark.read.parquet(table).inputFiles()
    ops.add_month_summaries(terms, table, months)
    assert set(written) < set(spark.read.parquet(table).inputFiles())
    found = ops.members_over_months(spark.read.parquet(table), months).collect()
    assert len(found) == 32 * 33 // 2
    first_of = lambda text: text[:8] + "01"
    for r in found[::7]:
        since, until = str(r.from_month), str(r.to_month)
        true = len({m for _, m, _, a, b in rows if m is not None and a <= (b or "9") and first_of(a) <= until and (b is None or b >= since)})
        assert abs(r.members - true) <= 0.05 * true


def test_registered_span_count(spark, sf0001):
    assert jobs.members_over_months(spark, sf0001).count() == 7260


def test_empty_register(spark):
    tables = build_tables(spark, {"members": []})
    assert ops.status_forecast(tables).collect() == ops.status_paths(tables).collect() == ops.status_change_totals(tables).collect() == []
    assert ops.member_register(tables, spark.createDataFrame([], TERM)).collect() == []
