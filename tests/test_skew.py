"""One member holding most of the rows: results stay exact and the heavy work stays spread.

The skewed tables are derived from the small scale tables: every status row is copied once more
under member 1 and turned into a current lapse, and member 1 gets extra current titles, so that
member alone holds over half of all status rows and a large k x m lapse fan-out.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from membership_analytics import operators as ops
from membership_analytics.schemas import TABLE_NAMES
from membership_analytics.sources import read_parquet_tables
from membership_analytics.sql_statements import statement
from membership_analytics.streaming import upsert
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_connection
from tests.fixtures import build_tables

HOT = 1


@pytest.fixture(scope="module")
def skewed(spark, tables_sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    hot_statuses = tables_sf0001.ms_m_status.select(
        F.lit(HOT).cast("long").alias("member_id"),
        F.lit(10004).cast("long").alias("ms_status_id"),
        "active",
        F.lit(1).alias("current"),
        F.lit("Auto-lapsed: subscription unpaid").alias("comment"),
        "created_at",
        "updated_at",
    )
    hot_titles = tables_sf0001.ms_m_title.limit(6).select(
        F.lit(HOT).cast("long").alias("member_id"), "ms_title_id", "granted_on", F.lit(1).alias("current")
    )
    frames = dict(tables_sf0001.items())
    frames["ms_m_status"] = frames["ms_m_status"].unionByName(hot_statuses)
    frames["ms_m_title"] = frames["ms_m_title"].unionByName(hot_titles)
    for name in TABLE_NAMES:
        frames[name].write.parquet(f"{folder}/{name}.parquet")
    return read_parquet_tables(spark, folder), duck_connection(folder)


def test_hot_member_holds_most_status_rows(skewed):
    tables, _ = skewed
    hot = tables.ms_m_status.filter(F.col("member_id") == HOT).count()
    assert hot * 2 > tables.ms_m_status.count()


@pytest.mark.parametrize(
    "name",
    [
        "lapsed_counts",
        "lapsed_counts_ci",
        "lapses_by_title_held",
        "lapsed_members",
        "active_subscription_counts",
        "status_year_counts",
        "current_status_counts",
        "subscriptions_by_title",
        "reinstatements_by_year",
        "member_histories",
        "integrity_audit",
    ],
)
def test_results_exact_under_skew(skewed, name):
    tables, con = skewed
    assert_same_rows(spark_rows(getattr(ops, name)(tables)), duck_rows(con, statement(name)))


def test_lapse_detail_rows_are_spread_over_tasks(skewed):
    tables, _ = skewed
    detail = ops.lapsed_members(tables)
    per_task = detail.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    hot_rows = detail.filter(F.col("member_id") == HOT).count()
    assert hot_rows * 2 > sum(per_task)
    assert max(per_task) < hot_rows


def test_history_rows_looked_up_are_spread_over_tasks(spark):
    """Equal rows meet the ids as one: a member with very many of them burdens no task. Rows made up for the test."""
    rows = [(HOT, 10004, 1, 1, "", f"2019-01-0{1 + i % 2} 08:00:00", "") for i in range(200_000)] + [(2, 1, 1, 1, "", "2019-01-01 08:00:00", "")] * 3
    found = ops.member_lookup(build_tables(spark, ms_m_status=rows, ms_m_title=[]), [HOT, HOT, 2, 98])
    per_task = found.select("member_id").rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert sum(per_task) == 200_003 and max(per_task) < 200_000


def test_stored_histories_are_split_by_year(spark, skewed, scratch):
    """No row of the table that streams keep up to date holds all events of a member."""
    tables, _ = skewed
    upsert.initialize_history_table(tables, scratch, buckets=4)
    upsert.merge_batch(upsert.history_events(tables.ms_m_status, tables.ms_m_title), 0, tables, scratch, buckets=4)
    entries = spark.read.parquet(scratch).filter(F.col("id") == HOT).select(F.size("status_entries").alias("n"))
    assert entries.agg(F.max("n")).first()[0] * 4 < entries.agg(F.sum("n")).first()[0]
