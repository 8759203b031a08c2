"""Streaming results: fed in several landings of files, stopped and restarted on the same
checkpoint, each ends equal to its batch report over all rows, with no row counted twice."""

from __future__ import annotations

from collections import Counter

from membership_analytics.plans import jobs
from membership_analytics import operators as ops
from membership_analytics.schemas import TABLE_SCHEMAS
from membership_analytics.streaming import counts, upsert
from tests.compare import assert_same_rows, plain, spark_rows
from membership_analytics.storage import read_parquet_or_empty


def _land(spark, rows, table, folder, files):
    """Append ``rows`` to ``folder`` as ``files`` separate Parquet writes (oldest first)."""
    step = max(1, -(-len(rows) // files))
    for start in range(0, len(rows), step):
        chunk = rows[start : start + step]
        spark.createDataFrame(chunk, TABLE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def _counter(df):
    return Counter(spark_rows(df))


def _stream(spark, table, folder):
    return counts.read_table_stream(spark, table, folder, files_per_batch=1)


def test_lapsed_counts_stream_restart(spark, tables_odd, scratch):
    rows = tables_odd.ms_m_status.collect()
    third = len(rows) // 3
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    for part in (rows[:third], rows[third:]):
        _land(spark, part, "ms_m_status", landing, 2)
        counts.lapsed_counts_stream(
            _stream(spark, "ms_m_status", landing), tables_odd, output=out, checkpoint=ck
        )
    assert _counter(spark.read.parquet(out)) == _counter(ops.lapsed_counts(tables_odd))


def test_title_year_counts_stream_counts_late_rows_in_their_year(spark, tables_odd, scratch):
    rows = tables_odd.ms_m_title.collect()
    # Newest grants first, oldest last: every later file is "late".
    rows.sort(key=lambda r: r.granted_on or "", reverse=True)
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    _land(spark, rows, "ms_m_title", landing, 4)
    counts.title_year_counts_stream(
        _stream(spark, "ms_m_title", landing), tables_odd, output=out, checkpoint=ck
    )
    assert _counter(spark.read.parquet(out)) == _counter(ops.title_year_counts(tables_odd))


def _history_rows(df):
    return Counter(plain(r) for r in df.select("id", "status_history", "title_history").collect())


def test_member_histories_upsert_matches_batch_histories(spark, tables_sf0001, scratch):
    statuses = tables_sf0001.ms_m_status.collect()
    grants = tables_sf0001.ms_m_title.collect()
    status_landing, title_landing = f"{scratch}/status", f"{scratch}/title"
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    _land(spark, statuses[: len(statuses) // 2], "ms_m_status", status_landing, 2)
    _land(spark, grants[: len(grants) // 2], "ms_m_title", title_landing, 1)
    for landing in ("first", "second"):
        if landing == "second":
            _land(spark, statuses[len(statuses) // 2 :], "ms_m_status", status_landing, 2)
            _land(spark, grants[len(grants) // 2 :], "ms_m_title", title_landing, 2)
        upsert.member_histories_upsert(
            _stream(spark, "ms_m_status", status_landing),
            _stream(spark, "ms_m_title", title_landing),
            tables_sf0001,
            table=table,
            checkpoint=ck,
            buckets=4,
        )
    result = upsert.read_history_table(spark, table)
    assert result.count() == tables_sf0001.members.count()
    assert _history_rows(result) == _history_rows(ops.member_histories(tables_sf0001))


def test_upsert_replay_of_a_batch_merges_nothing_twice(spark, tables_sf0001, scratch):
    table = f"{scratch}/table"
    upsert.initialize_history_table(tables_sf0001, table, buckets=4)
    batch = upsert.history_events(tables_sf0001.ms_m_status, tables_sf0001.ms_m_title)
    upsert.merge_batch(batch, 0, tables_sf0001, table, buckets=4)
    once = _history_rows(upsert.read_history_table(spark, table))
    upsert.merge_batch(batch, 0, tables_sf0001, table, buckets=4)
    assert _history_rows(upsert.read_history_table(spark, table)) == once
    assert once == _history_rows(ops.member_histories(tables_sf0001))


def test_published_table_absent_reads_empty(spark, scratch):
    df = read_parquet_or_empty(spark, f"{scratch}/none", counts.COUNTS_SCHEMAS["lapsed_counts"])
    assert df.count() == 0 and df.columns == ["lapsed_year", "title", "count"]


def test_old_files_landing_late_still_count(spark, tables_odd, scratch):
    import os

    rows = tables_odd.fn_m_subscription.collect()
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    _land(spark, rows[:10], "fn_m_subscription", landing, 1)
    counts.subscription_counts_stream(
        _stream(spark, "fn_m_subscription", landing), tables_odd.fn_subscription, output=out, checkpoint=ck
    )
    late = f"{scratch}/late"
    _land(spark, rows[10:], "fn_m_subscription", late, 1)
    month_ago = os.path.getmtime(landing) - 30 * 24 * 3600
    for name in os.listdir(late):
        if name.endswith(".parquet"):
            os.utime(os.path.join(late, name), (month_ago, month_ago))
            os.rename(os.path.join(late, name), os.path.join(landing, "late-" + name))
    counts.subscription_counts_stream(
        _stream(spark, "fn_m_subscription", landing), tables_odd.fn_subscription, output=out, checkpoint=ck
    )
    assert sum(r["count"] for r in spark.read.parquet(out).collect()) == len(rows)


def test_title_year_counts_stream_restart(spark, tables_odd, scratch):
    rows = tables_odd.ms_m_title.collect()
    half = len(rows) // 2
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    for part in (rows[:half], rows[half:]):
        _land(spark, part, "ms_m_title", landing, 2)
        counts.title_year_counts_stream(
            _stream(spark, "ms_m_title", landing), tables_odd, output=out, checkpoint=ck
        )
    assert _counter(spark.read.parquet(out)) == _counter(ops.title_year_counts(tables_odd))
    # A third start with nothing new changes nothing.
    counts.title_year_counts_stream(
        _stream(spark, "ms_m_title", landing), tables_odd, output=out, checkpoint=ck
    )
    assert _counter(spark.read.parquet(out)) == _counter(ops.title_year_counts(tables_odd))


def test_stream_jobs_read_tables_of_several_files_and_notice_replaced_ones(spark, tables_odd, tmp_path):
    folder = str(tmp_path)
    for name, df in tables_odd.items():
        df.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    pairs = [
        (jobs.subscription_counts_stream, jobs.subscription_counts),
        (jobs.lapsed_counts_stream, jobs.lapsed_counts),
        (jobs.title_year_counts_stream, jobs.title_year_counts),
        (jobs.member_histories_upsert, jobs.member_histories),
    ]
    for stream, batch in pairs:
        assert_same_rows(spark_rows(stream(spark, folder)), spark_rows(batch(spark, folder)))
    tables_odd.fn_m_subscription.limit(50).write.mode("overwrite").parquet(f"{folder}/fn_m_subscription.parquet")
    fewer = spark_rows(jobs.subscription_counts(spark, folder))
    assert_same_rows(spark_rows(jobs.subscription_counts_stream(spark, folder)), fewer)


def test_history_table_is_completed_at_every_start(spark, tables_odd, tmp_path):
    table = str(tmp_path / "table")
    upsert.initialize_history_table(tables_odd, table, buckets=4)
    whole = sorted(r.id for r in upsert.read_history_table(spark, table).collect())
    kept = str(tmp_path / "kept")  # as a first write leaves it that was stopped before two buckets
    spark.read.parquet(table).filter("bucket < 2").write.partitionBy("bucket").parquet(kept)
    upsert.initialize_history_table(tables_odd, kept, buckets=4)
    assert sorted(r.id for r in upsert.read_history_table(spark, kept).collect()) == whole
    assert whole == sorted(r.id for r in tables_odd.members.collect())
