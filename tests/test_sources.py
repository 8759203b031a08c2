"""Reading, conforming, staging and refreshing the tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import uuid
from collections import Counter
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from membership_analytics.plans import report_run
from membership_analytics.schemas import MS_M_STATUS
from membership_analytics.sources import SchemaMismatch, conform, read_parquet_tables, table_row_counts
from membership_analytics.sources.incremental import (
    read_staged_statuses,
    refresh_staged_statuses,
    stage_statuses,
)
from membership_analytics.sources.jdbc import (
    MYSQL_TEXT,
    read_jdbc_table,
    read_jdbc_tables,
    table_source,
)
from membership_analytics.sources.snapshot import read_snapshot, stage_snapshot
from tests.compare import spark_rows


def test_row_counts_keep_every_row(tables_odd):
    counts = dict(spark_rows(table_row_counts(tables_odd)))
    assert counts == {name: df.count() for name, df in tables_odd.items()}


def test_conform_renders_typed_dates_as_stored_text(spark):
    df = spark.createDataFrame(
        [(1, Decimal(2), True, 1, "x", dt.datetime(2019, 1, 2, 3, 4, 5), dt.datetime(2019, 1, 2, 3, 4, 5))],
        "MEMBER_ID int, ms_status_id decimal(10,0), active boolean, current tinyint, comment string, "
        "created_at timestamp, updated_at timestamp",
    )
    row = conform(df, "ms_m_status").first()
    assert row.member_id == 1 and row.ms_status_id == 2 and row.active == 1
    assert row.created_at == "2019-01-02 03:04:05"
    grants = spark.createDataFrame([(1, 2, dt.date(2001, 2, 3), 1)], "member_id long, ms_title_id long, granted_on date, current int")
    assert conform(grants, "ms_m_title").first().granted_on == "2001-02-03"


def test_conform_rejects_missing_and_uncastable_columns(spark):
    with pytest.raises(SchemaMismatch, match="missing"):
        conform(spark.createDataFrame([(1,)], "member_id long"), "fn_m_subscription")
    with pytest.raises(SchemaMismatch, match="cannot be read"):
        conform(spark.createDataFrame([("a", "b")], "id string, name string"), "ms_title")
    with pytest.raises(SchemaMismatch, match="cannot be read"):
        conform(spark.createDataFrame([(1.5,)], "id double"), "members")


def test_newest_complete_snapshot_is_current(spark, tables_sf0001, scratch):
    expected = {name: df.count() for name, df in tables_sf0001.items()}
    for _ in range(2):
        counts = dict(spark_rows(stage_snapshot(tables_sf0001, scratch)))
        assert counts == expected
    copy = read_snapshot(spark, scratch)
    assert Counter(spark_rows(copy.ms_m_status)) == Counter(spark_rows(tables_sf0001.ms_m_status))


def test_unfinished_snapshot_never_becomes_current(spark, tables_sf0001, scratch):
    stage_snapshot(tables_sf0001, scratch)
    fails = tables_sf0001.ms_m_title.withColumn("current", F.raise_error(F.lit("connection lost")).cast("int"))
    fewer = tables_sf0001.replace(members=tables_sf0001.members.limit(1), ms_m_title=fails)
    with pytest.raises(Exception, match="connection lost"):
        stage_snapshot(fewer, scratch)
    assert read_snapshot(spark, scratch).members.count() == tables_sf0001.members.count()


def test_database_queries_use_stored_names_and_text_dates():
    assert table_source("members", stored_as="member") == "member"
    assert table_source("ms_m_title", quote="`", text_expression=MYSQL_TEXT) == (
        "(SELECT `member_id`, `ms_title_id`, CAST(`granted_on` AS CHAR) AS `granted_on`, `current` "
        "FROM ms_m_title) AS ms_m_title_src"
    )


def test_mysql_addresses_read_dates_as_text_and_flags_as_numbers():
    spark = Mock()
    read_jdbc_table(spark, "jdbc:mysql://db/register", "ms_title", stored_as="title")
    (url, source), options = spark.read.jdbc.call_args
    assert source == "(SELECT id, name FROM title) AS ms_title_src"
    assert options["properties"] == {"tinyInt1isBit": "false"}
    read_jdbc_table(spark, "jdbc:postgresql://db/register", "ms_title")
    (url, source), options = spark.read.jdbc.call_args
    assert source == "ms_title" and options["properties"] == {}


def test_live_run_reads_the_database_once(spark, tables_sf0001, scratch, monkeypatch):
    # The Parquet tables stand in for a database; only the reading is replaced.
    asked = []
    monkeypatch.setattr(
        report_run, "read_jdbc_tables", lambda *a, **options: asked.append(options) or tables_sf0001
    )
    documents = report_run.run_from_database(spark, "jdbc:mysql://db/register", scratch, as_of_year=2024)
    assert documents.count() == 4
    assert [o["table_names"] for o in asked] == [{"members": "member"}]
    assert read_snapshot(spark, f"{scratch}/snapshots").members.count() == tables_sf0001.members.count()


def test_incremental_refresh_brings_staged_copy_level_with_source(spark, tables_odd, scratch):
    source = tables_odd.ms_m_status
    cutoff = "2022-06-01 00:00:00"
    later = (F.col("updated_at") >= cutoff) | (F.col("created_at") >= cutoff)
    stage_statuses(source.filter(~F.coalesce(later, F.lit(False))), scratch, block_size=500)
    refreshed = refresh_staged_statuses(spark, source, scratch, block_size=500).collect()
    assert len(refreshed) > 4, "rows after the cutoff must touch many blocks"
    assert Counter(spark_rows(read_staged_statuses(spark, scratch))) == Counter(spark_rows(source))

    # Nothing new: nothing is rewritten.
    assert refresh_staged_statuses(spark, source, scratch, block_size=500).collect() == []

    # One new event (made up for the test): only its block is rewritten.
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    extra = spark.createDataFrame(
        [(100001, 1, 1, 1, "Renewal received", stamp, stamp)], MS_M_STATUS
    )
    newer = source.unionByName(extra)
    blocks = [r.block for r in refresh_staged_statuses(spark, newer, scratch, block_size=500).collect()]
    assert blocks == [100001 // 500]
    assert Counter(spark_rows(read_staged_statuses(spark, scratch))) == Counter(spark_rows(newer))


def test_missing_table_files_fail_on_use(spark, scratch):
    tables = read_parquet_tables(spark, scratch)
    with pytest.raises(Exception):
        tables.members.columns


def test_incremental_refresh_finds_changes_whatever_their_stamps(spark, tables_odd, tmp_path):
    """Rows made up for the test: moved, deleted, backdated, and changed without a new stamp."""
    source = tables_odd.ms_m_status.filter("member_id is not null").limit(40).checkpoint()
    staged = str(tmp_path / "staged")
    refresh_staged_statuses(spark, source, staged, block_size=5)
    one, two = [r.member_id for r in source.select("member_id").distinct().orderBy("member_id").limit(2).collect()]
    moved = source.withColumn("member_id", F.when(F.col("member_id") == one, 10_000_000).otherwise(F.col("member_id")))
    deleted = moved.filter(F.col("member_id") != two)
    backdated = deleted.union(deleted.limit(1).withColumn("created_at", F.lit("1999-01-01 00:00:00")))
    silent = backdated.withColumn("comment", F.lit("changed"))
    for now in (moved, deleted, backdated, silent, source):
        refresh_staged_statuses(spark, now, staged, block_size=5)
        assert Counter(spark_rows(read_staged_statuses(spark, staged))) == Counter(spark_rows(now))
