"""Ready-to-run jobs: each takes a Spark session and the folder holding the seven tables as
Parquet (``<folder>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that write (exports, snapshots, streams, the full run) keep their outputs and checkpoints
under the shared folder named by ``spark.checkpoint.dir``, in a subfolder tagged with the input
folder so that state kept for one input is never reused for another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from membership_analytics import operators as ops
from membership_analytics.operators import export
from membership_analytics.plans.report_run import run_all_results
from membership_analytics.sources.cleaning import load_clean_tables
from membership_analytics.sources.incremental import read_staged_statuses, refresh_staged_statuses
from membership_analytics.sources.snapshot import stage_snapshot
from membership_analytics.sources.tables import read_parquet_tables, table_row_counts
from membership_analytics.storage import read_parquet_or_empty, shared_folder, source_tag
from membership_analytics.streaming import counts as stream_counts
from membership_analytics.streaming import changes, lapses, upsert
from membership_analytics.streaming.buckets import kept_bucket_count


# Layout version of the state each writing job keeps (stream checkpoints, the history table).
# Bump it when a job's state or output shape changes, so a rerun starts fresh instead of
# resuming from state it can no longer read.
STATE_VERSION = "v4"


def _work(spark: SparkSession, folder: str, job: str) -> str:
    return shared_folder(spark, "membership_analytics", job, STATE_VERSION, source_tag(folder))


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    return table_row_counts(read_parquet_tables(spark, folder))


def member_ids(spark: SparkSession, folder: str) -> DataFrame:
    return ops.member_ids(read_parquet_tables(spark, folder))


def title_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return ops.title_catalog(read_parquet_tables(spark, folder))


def labelled_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.labelled_subscriptions(read_parquet_tables(spark, folder))


def active_members(spark: SparkSession, folder: str) -> DataFrame:
    return ops.active_members(read_parquet_tables(spark, folder))


def active_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.active_subscriptions(read_parquet_tables(spark, folder))


def subscription_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.subscription_counts(read_parquet_tables(spark, folder))


def active_subscription_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.active_subscription_counts(read_parquet_tables(spark, folder))


def lapsed_statuses(spark: SparkSession, folder: str) -> DataFrame:
    return ops.lapsed_statuses(read_parquet_tables(spark, folder))


def current_titles(spark: SparkSession, folder: str) -> DataFrame:
    return ops.current_titles(read_parquet_tables(spark, folder))


def lapsed_members(spark: SparkSession, folder: str) -> DataFrame:
    return ops.lapsed_members(read_parquet_tables(spark, folder))


def lapsed_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.lapsed_counts(read_parquet_tables(spark, folder))


def lapsed_counts_ci(spark: SparkSession, folder: str) -> DataFrame:
    return ops.lapsed_counts_ci(read_parquet_tables(spark, folder))


def lapses_by_title_held(spark: SparkSession, folder: str) -> DataFrame:
    return ops.lapses_by_title_held(read_parquet_tables(spark, folder))


def subscriptions_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return ops.subscriptions_by_title(read_parquet_tables(spark, folder))


def current_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.current_status_counts(read_parquet_tables(spark, folder))


def reinstatements_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.reinstatements_by_year(read_parquet_tables(spark, folder))


def statuses_after_lapse(spark: SparkSession, folder: str) -> DataFrame:
    return ops.statuses_after_lapse(read_parquet_tables(spark, folder))


def subscription_counts_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return ops.subscription_counts_as_of(_terms(spark, folder), read_parquet_tables(spark, folder).fn_subscription)


def membership_movement_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.membership_movement_by_year(_terms(spark, folder))


def _terms(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/fn_m_subscription_term.parquet")


def membership_spells(spark: SparkSession, folder: str) -> DataFrame:
    return ops.membership_spells(_terms(spark, folder))


def double_billed_terms(spark: SparkSession, folder: str) -> DataFrame:
    return ops.double_billed_terms(_terms(spark, folder))


def retention_by_joining_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.retention_by_joining_year(_terms(spark, folder))


def status_versions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.status_versions(spark.read.parquet(f"{folder}/ms_m_status_change.parquet"))


def register_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return ops.register_reconciliation(read_parquet_tables(spark, folder), _terms(spark, folder))


def status_counts_by_year_end(spark: SparkSession, folder: str) -> DataFrame:
    return ops.status_counts_by_year_end(read_parquet_tables(spark, folder))


def status_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast; how far last year's would have been off is written beside it, in ``errors``."""
    tables = read_parquet_tables(spark, folder)
    ops.status_forecast_errors(tables).write.mode("overwrite").parquet(f"{_work(spark, folder, 'status_forecast')}/errors")
    return ops.status_forecast(tables)


def status_paths(spark: SparkSession, folder: str) -> DataFrame:
    return ops.status_paths(read_parquet_tables(spark, folder))


def status_change_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.status_change_totals(read_parquet_tables(spark, folder))


def member_register(spark: SparkSession, folder: str) -> DataFrame:
    return ops.member_register(read_parquet_tables(spark, folder), _terms(spark, folder))


def members_over_months(spark: SparkSession, folder: str) -> DataFrame:
    """Every span of the last 120 months; monthly summaries are kept until the terms change."""
    summaries = f"{_stream_work(spark, folder, 'members_over_months', [], ['fn_m_subscription_term'])}/summaries"
    months = ops.month_range(spark)
    ops.add_month_summaries(_terms(spark, folder), summaries, months)
    return ops.members_over_months(read_parquet_or_empty(spark, summaries, ops.SUMMARIES), months)


def lapse_risk(spark: SparkSession, folder: str) -> DataFrame:
    return ops.lapse_risk(read_parquet_tables(spark, folder))


def title_progression(spark: SparkSession, folder: str) -> DataFrame:
    return ops.title_progression(read_parquet_tables(spark, folder))


def clean_history_dates(spark: SparkSession, folder: str) -> DataFrame:
    return ops.clean_history_dates(read_parquet_tables(spark, folder))


def status_history(spark: SparkSession, folder: str) -> DataFrame:
    return ops.status_history(read_parquet_tables(spark, folder))


def title_history(spark: SparkSession, folder: str) -> DataFrame:
    return ops.title_history(read_parquet_tables(spark, folder))


def member_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Histories of the members who are lapsed now, for those who will call them."""
    tables = read_parquet_tables(spark, folder)
    return ops.member_lookup(tables, ops.lapsed_statuses(tables).select("member_id"))


def member_histories(spark: SparkSession, folder: str) -> DataFrame:
    return ops.member_histories(read_parquet_tables(spark, folder))


def status_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.status_year_counts(read_parquet_tables(spark, folder))


def title_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.title_year_counts(read_parquet_tables(spark, folder))


def oldest_title_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.oldest_title_year(read_parquet_tables(spark, folder))


def titles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return ops.titles_by_year(read_parquet_tables(spark, folder))


def titles_by_year_wide(spark: SparkSession, folder: str) -> DataFrame:
    return ops.titles_by_year_wide(read_parquet_tables(spark, folder))


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ops.integrity_audit(read_parquet_tables(spark, folder))


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.audit_summary(ops.integrity_audit(read_parquet_tables(spark, folder)))


def rows_json(spark: SparkSession, folder: str) -> DataFrame:
    return export.rows_json(read_parquet_tables(spark, folder))


def titles_by_year_json(spark: SparkSession, folder: str) -> DataFrame:
    return export.titles_by_year_json(read_parquet_tables(spark, folder))


def member_histories_export(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_parquet_tables(spark, folder)
    return export.export_member_histories(tables, _work(spark, folder, "member_histories_export"))


def membership_report_run(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_parquet_tables(spark, folder)
    return run_all_results(tables, _work(spark, folder, "membership_report_run"))


def clean_tables_load(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_parquet_tables(spark, folder)
    return load_clean_tables(tables, _terms(spark, folder), _work(spark, folder, "clean_tables_load"))


def source_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_parquet_tables(spark, folder)
    return stage_snapshot(tables, _work(spark, folder, "source_snapshot"))


def status_snapshot_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The staged copy of the status table, kept between runs, after replacing what has changed in the source."""
    staged = f"{_work(spark, folder, 'status_snapshot_incremental')}/staged"
    refresh_staged_statuses(spark, read_parquet_tables(spark, folder).ms_m_status, staged).collect()
    return read_staged_statuses(spark, staged)


FILES_SCHEMA = "generation int, path string, modificationTime timestamp, length bigint"


def _stream_work(spark: SparkSession, folder: str, job: str, landing: list[str], fixed: list[str]) -> str:
    """The folder for a stream's state: the last run's, unless what that run read has changed.

    New files of the ``landing`` tables continue the state. A file replaced or removed, or any change
    to the ``fixed`` tables that the rows are matched with, starts fresh state.
    """
    work = _work(spark, folder, job)
    paths = [f"{folder}/{t}.parquet" for t in landing + fixed]
    # Only the listing is read, not the files' contents.
    files = spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length")
    known = read_parquet_or_empty(spark, f"{work}/files", T.StructType.fromDDL(FILES_SCHEMA))
    last = known.agg(F.max("generation")).first()[0]
    generation = last or 0
    seen, same = known.filter(F.col("generation") == generation), ["path", "modificationTime", "length"]
    new = files.join(seen, same, "left_anti")
    landed = F.lit(False)
    for table in landing:
        landed = landed | F.col("path").contains(f"/{table}.parquet")
    if last is not None and not (
        seen.join(files, same, "left_anti").isEmpty() and new.filter(~landed).isEmpty()
    ):
        generation, new = generation + 1, files
    new.select(F.lit(generation).alias("generation"), *same).write.mode("append").parquet(f"{work}/files")
    return f"{work}/{generation}"


def _table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    # A stream refuses the path of a single file; as a pattern it serves for a file and for a folder.
    return stream_counts.read_table_stream(spark, table, f"{folder}/{table}.parque[t]")


def subscription_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_parquet_tables(spark, folder)
    work = _stream_work(spark, folder, "subscription_counts_stream", ["fn_m_subscription"], ["fn_subscription"])
    stream_counts.subscription_counts_stream(
        _table_stream(spark, folder, "fn_m_subscription"),
        tables.fn_subscription,
        output=f"{work}/counts",
        checkpoint=f"{work}/checkpoint",
    )
    return _published(spark, f"{work}/counts", "subscription_counts")


def lapsed_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_parquet_tables(spark, folder)
    work = _stream_work(spark, folder, "lapsed_counts_stream", ["ms_m_status"], ["ms_m_title", "ms_title"])
    stream_counts.lapsed_counts_stream(
        _table_stream(spark, folder, "ms_m_status"),
        tables,
        output=f"{work}/counts",
        checkpoint=f"{work}/checkpoint",
    )
    return _published(spark, f"{work}/counts", "lapsed_counts")


def title_year_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_parquet_tables(spark, folder)
    work = _stream_work(spark, folder, "title_year_counts_stream", ["ms_m_title"], ["members", "ms_title"])
    stream_counts.title_year_counts_stream(
        _table_stream(spark, folder, "ms_m_title"),
        tables,
        output=f"{work}/counts",
        checkpoint=f"{work}/checkpoint",
    )
    return _published(spark, f"{work}/counts", "title_year_counts")


def _published(spark: SparkSession, path: str, report: str) -> DataFrame:
    return read_parquet_or_empty(spark, path, stream_counts.COUNTS_SCHEMAS[report])


def _buckets(spark: SparkSession, work: str, rows: DataFrame) -> int:
    """Buckets for a stream's table, by the number of ``rows`` when it began (Parquet files know theirs)."""
    return kept_bucket_count(spark, f"{work}/buckets", rows.count())


def lapse_watch_stream(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_parquet_tables(spark, folder)
    work = _stream_work(spark, folder, "lapse_watch_stream", ["ms_m_status"], ["members"])
    lapses.watch_lapses(
        _table_stream(spark, folder, "ms_m_status"),
        tables.members,
        table=f"{work}/table",
        checkpoint=f"{work}/checkpoint",
        buckets=_buckets(spark, work, tables.members),
    )
    return lapses.lapse_alerts(spark, f"{work}/table")


def member_histories_upsert(spark: SparkSession, folder: str) -> DataFrame:
    tables = read_parquet_tables(spark, folder)
    work = _stream_work(spark, folder, "member_histories_upsert", ["ms_m_status", "ms_m_title"], ["members", "ms_status", "ms_title"])
    upsert.member_histories_upsert(
        _table_stream(spark, folder, "ms_m_status"),
        _table_stream(spark, folder, "ms_m_title"),
        tables,
        table=f"{work}/table",
        checkpoint=f"{work}/checkpoint",
        buckets=_buckets(spark, work, tables.members),
    )
    return upsert.read_history_table(spark, f"{work}/table")


def status_changes_merge(spark: SparkSession, folder: str) -> DataFrame:
    work = _stream_work(spark, folder, "status_changes_merge", ["ms_m_status_change"], [])
    log = changes.read_change_stream(spark, f"{folder}/ms_m_status_change.parque[t]")
    buckets = _buckets(spark, work, spark.read.parquet(f"{folder}/ms_m_status_change.parquet"))
    changes.status_changes_merge(log, table=f"{work}/table", checkpoint=f"{work}/checkpoint", buckets=buckets)
    return changes.read_status_copy(spark, f"{work}/table")
