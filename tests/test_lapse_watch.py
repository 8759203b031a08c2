"""Alerts on lapses without a return: whatever the order of arrival, as one batch would give them."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from membership_analytics.plans import jobs
from membership_analytics.sql_statements import statement
from membership_analytics.streaming import buckets, counts, lapses
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_connection
from tests.fixtures import GOLDEN_ROWS, build_tables

ACTIVE, LAPSED = 1, 10004


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_rows_in_any_order_over_several_starts(spark, request, data, scratch):
    tables = request.getfixturevalue(f"tables_{data}")
    expected = duck_rows(duck_connection(request.getfixturevalue(data)), statement("lapse_watch_stream"))
    assert expected
    shuffled = tables.ms_m_status.withColumn("part", F.pmod(F.xxhash64("member_id", "created_at", "ms_status_id"), F.lit(3))).cache()
    for part in range(3):
        rows = shuffled.filter(F.col("part") == part).drop("part")
        rows.union(rows.limit(20)).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream = counts.read_table_stream(spark, "ms_m_status", f"{scratch}/landing", files_per_batch=1)
        lapses.watch_lapses(stream, tables.members, table=f"{scratch}/table", checkpoint=f"{scratch}/checkpoint", buckets=4)
    assert_same_rows(spark_rows(lapses.lapse_alerts(spark, f"{scratch}/table")), expected)


def test_registered_job(spark, odd):
    expected = duck_rows(duck_connection(odd), statement("lapse_watch_stream"))
    for _ in range(2):
        assert_same_rows(spark_rows(jobs.lapse_watch_stream(spark, odd)), expected)


def test_alerts_come_with_time_and_go_with_a_late_return(spark, scratch):
    day = dt.date.fromisoformat
    members = build_tables(spark, GOLDEN_ROWS).members
    row = lambda member, status, on: (member, status, 1, 1, None, f"{on} 08:00:00", None)
    table = f"{scratch}/table"

    def arrive(batch_id, *rows):
        new = lapses.watched_days(build_tables(spark, GOLDEN_ROWS, ms_m_status=list(rows)).ms_m_status, members)
        for _ in range(2):  # a batch may run again
            buckets.merge_buckets(new, batch_id, table, lapses.WATCHED_DAYS, key="member_id", combine=lambda d: lapses._with_returns(d, 90), buckets=2)

    alerts = lambda on: sorted(spark_rows(lapses.lapse_alerts(spark, table, as_of_date=day(on))))
    arrive(0, row(1, LAPSED, "2020-01-01"), row(1, ACTIVE, "2020-01-01"), row(2, LAPSED, "2020-01-01"), row(99, LAPSED, "2020-01-01"))
    assert alerts("2020-03-31") == []
    due = day("2020-03-31")
    assert alerts("2020-04-01") == [(1, day("2020-01-01"), due), (2, day("2020-01-01"), due)]
    arrive(1, row(1, ACTIVE, "2020-03-31"))
    assert alerts("2020-04-01") == [(2, day("2020-01-01"), due)]
    arrive(2, row(1, LAPSED, "2019-12-01"), row(1, LAPSED, "2019-06-01"), row(2, ACTIVE, "2020-04-01"))
    assert alerts("2020-04-01") == [(1, day("2019-06-01"), day("2019-08-30")), (2, day("2020-01-01"), due)]


def test_a_small_batch_leaves_most_of_a_large_table(spark, scratch):
    assert [buckets.bucket_count(n) for n in (0, 10**7, 10**12)] == [16, 50, 20_000]
    assert buckets.kept_bucket_count(spark, f"{scratch}/buckets", 10**7) == buckets.kept_bucket_count(spark, f"{scratch}/buckets", 10**9) == 50
    days = lambda ids: ids.selectExpr("id AS member_id", "DATE '2020-01-01' AS day", "true AS lapsed", "false AS active", "CAST(NULL AS DATE) AS returned_on")
    merge = lambda ids, batch_id: buckets.merge_buckets(days(ids), batch_id, f"{scratch}/table", lapses.WATCHED_DAYS, key="member_id", combine=lambda d: lapses._with_returns(d, 90), buckets=50)
    files = lambda: {os.path.join(at, f) for at, _, names in os.walk(f"{scratch}/table") for f in names if f.endswith(".parquet")}
    merge(spark.range(5000), 0)
    before = files()
    merge(spark.range(3), 1)
    assert before <= files() and len(files() - before) <= 3
    assert buckets.read_buckets(spark, f"{scratch}/table", lapses.WATCHED_DAYS).count() == 5000


def test_each_bucket_is_a_task_of_its_own(spark, tables_sf0001, scratch, monkeypatch):
    """However little a batch has per member, a task holds one bucket, so its memory does not grow with the table."""
    combine, task = lapses._with_returns, F.date_add(F.lit("2000-01-01").cast("date"), F.spark_partition_id())
    monkeypatch.setattr(lapses, "_with_returns", lambda days, within: combine(days, within).withColumn("returned_on", task))
    tables_sf0001.ms_m_status.write.parquet(f"{scratch}/landing")
    stream = counts.read_table_stream(spark, "ms_m_status", f"{scratch}/landing")
    lapses.watch_lapses(stream, tables_sf0001.members, table=f"{scratch}/table", checkpoint=f"{scratch}/checkpoint", buckets=5)
    found = spark.read.parquet(f"{scratch}/table").select("returned_on", "bucket").distinct().collect()
    assert len(found) == len({r.returned_on for r in found}) == len({r.bucket for r in found}) == 5
