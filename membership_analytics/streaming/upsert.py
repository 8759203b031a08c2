"""Maintaining the per-member history table as status events and title grants stream in.

The table holds a row per member and year with events, and one without a year for every member, so
that a member with a large share of all events never has to be sorted or rewritten whole. It is split
into ``buckets`` Parquet partitions by a hash of member and year. Each micro-batch of new rows (both
streams, unioned) is nested per member and year and merged into the partitions it touches; every
other partition is left as it is:

1. the batch's rows of known members are named and grouped into event arrays;
2. the touched buckets (at most ``buckets`` small integers) select the partitions to read;
3. the stored rows of those buckets meet the new ones, and the arrays are concatenated and re-sorted;
4. the merged rows are checkpointed (which cuts the lineage back to the partitions being
   replaced) and written with dynamic partition overwrite.

Every rewritten partition records the batch id. If a batch is replayed after a failure that came
after its partitions were replaced, the partitions already carrying that batch id keep their rows
as they are, so no event is merged twice. Arrays keep their sort keys (``created_at`` text for
statuses, the date for titles, then the id) so merged arrays sort exactly like freshly built ones.
Reading the table strings a member's years together: it then has one row per member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from membership_analytics.functions.dates import day_text, usable_date
from membership_analytics.operators.history import strung_years
from membership_analytics.schemas import EVENT
from membership_analytics.sources.tables import MembershipTables
from membership_analytics.storage import read_parquet_or_empty
from membership_analytics.streaming.buckets import bucket_of

def _entry(sort_key: T.DataType) -> T.StructType:
    """A stored history entry: its sort keys (time, then id) in front of the event."""
    return T.StructType(
        [
            T.StructField("k0", sort_key),
            T.StructField("k1", T.LongType()),
            T.StructField("event", EVENT),
        ]
    )


STATUS_ENTRY = _entry(T.StringType())
TITLE_ENTRY = _entry(T.DateType())
TABLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("applied_batch", T.LongType()),
        T.StructField("status_entries", T.ArrayType(STATUS_ENTRY)),
        T.StructField("title_entries", T.ArrayType(TITLE_ENTRY)),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def history_events(statuses: DataFrame, grants: DataFrame) -> DataFrame:
    """Both history streams (or tables) as one frame of dated events.

    Columns: member_id, kind ('status' or 'title'), sort_text (created_at for statuses), date,
    ref_id.
    """
    status_rows = statuses.select(
        "member_id",
        F.lit("status").alias("kind"),
        F.col("created_at").alias("sort_text"),
        usable_date(day_text(F.col("created_at"))).alias("date"),
        F.col("ms_status_id").alias("ref_id"),
    )
    title_rows = grants.select(
        "member_id",
        F.lit("title").alias("kind"),
        F.lit(None).cast("string").alias("sort_text"),
        usable_date(F.col("granted_on")).alias("date"),
        F.col("ms_title_id").alias("ref_id"),
    )
    return status_rows.unionByName(title_rows).filter(F.col("date").isNotNull())


def _entries(events: DataFrame, tables: MembershipTables) -> DataFrame:
    """Per member of ``members`` and year: new status and title entries, each array sorted."""
    known = tables.members.select(F.col("id").alias("member_id"))
    names = tables.ms_status.select(
        F.lit("status").alias("kind"), F.col("id").alias("ref_id"), "name"
    ).unionByName(
        tables.ms_title.select(F.lit("title").alias("kind"), F.col("id").alias("ref_id"), "name")
    )
    named = events.join(known, "member_id", "left_semi").join(names, ["kind", "ref_id"], "left")
    event = F.struct(
        F.col("date"), F.year("date").alias("year"), F.col("ref_id").alias("id"), F.col("name")
    )
    is_status = F.col("kind") == "status"

    def entry(sort_key: str):
        return F.struct(
            F.col(sort_key).alias("k0"), F.col("ref_id").alias("k1"), event.alias("event")
        )

    # Lists keep every row, so a map-side partial aggregate would only add work: shuffle the
    # rows by member and year and collect once.
    named = named.select(F.col("member_id").alias("id"), F.year("date").alias("year"), "*")
    return named.repartition("id", "year").groupBy("id", "year").agg(
        F.array_sort(F.collect_list(F.when(is_status, entry("sort_text")))).alias("new_status"),
        F.array_sort(F.collect_list(F.when(~is_status, entry("date")))).alias("new_title"),
    )


def _bucket(buckets: int) -> Column:
    return bucket_of(F.struct("id", "year"), buckets)


def _write(rows: DataFrame, table: str) -> None:
    (
        rows.select(*[f.name for f in TABLE_SCHEMA.fields])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table)
    )


def initialize_history_table(tables: MembershipTables, table: str, *, buckets: int) -> None:
    """Add a row with empty histories for every member that the table lacks.

    This completes a table whose first write was stopped, and takes in members added later.
    """
    existing = read_parquet_or_empty(tables.spark, table, TABLE_SCHEMA).filter("year IS NULL").select("id")
    rows = tables.members.join(existing, "id", "left_anti").withColumn("year", F.lit(None).cast("int")).select(
        "id",
        "year",
        F.lit(-1).cast("long").alias("applied_batch"),
        F.array().cast(T.ArrayType(STATUS_ENTRY)).alias("status_entries"),
        F.array().cast(T.ArrayType(TITLE_ENTRY)).alias("title_entries"),
        _bucket(buckets).alias("bucket"),
    )
    rows = rows.checkpoint(eager=True)
    if not rows.isEmpty():
        rows.write.mode("append").partitionBy("bucket").parquet(table)


def merge_batch(
    batch: DataFrame, batch_id: int, tables: MembershipTables, table: str, *, buckets: int
) -> None:
    """Merge one batch of events (see ``history_events``) into the history table."""
    spark = tables.spark
    new = _entries(batch, tables).withColumn("bucket", _bucket(buckets))
    touched = sorted(r.bucket for r in new.select("bucket").distinct().collect())
    if not touched:
        return
    stored = read_parquet_or_empty(spark, table, TABLE_SCHEMA).filter(F.col("bucket").isin(touched))
    done = F.coalesce(F.col("applied_batch") >= F.lit(batch_id), F.lit(False))

    def merged(stored_col: str, new_col: str, entry: T.StructType) -> Column:
        empty = F.array().cast(T.ArrayType(entry))
        combined = F.array_sort(F.concat(F.coalesce(stored_col, empty), F.coalesce(new_col, empty)))
        return F.when(done, F.coalesce(stored_col, empty)).otherwise(combined)

    rows = (
        stored.join(new, ["id", "year", "bucket"], "full_outer")
        .select(
            "id",
            "year",
            F.lit(batch_id).cast("long").alias("applied_batch"),
            merged("status_entries", "new_status", STATUS_ENTRY).alias("status_entries"),
            merged("title_entries", "new_title", TITLE_ENTRY).alias("title_entries"),
            "bucket",
        )
        .checkpoint(eager=True)
    )
    _write(rows, table)


def member_histories_upsert(
    statuses: DataFrame,
    grants: DataFrame,
    tables: MembershipTables,
    *,
    table: str,
    checkpoint: str,
    buckets: int = 64,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Keep ``table`` equal to the nested member histories while the two streams run."""
    initialize_history_table(tables, table, buckets=buckets)
    writer = (
        history_events(statuses, grants)
        .writeStream.queryName("member_histories_upsert")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(
            lambda batch, batch_id: merge_batch(batch, batch_id, tables, table, buckets=buckets)
        )
    )
    writer = (
        writer.trigger(availableNow=True)
        if available_now
        else writer.trigger(processingTime=processing_time)
    )
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_history_table(spark, table: str) -> DataFrame:
    """The maintained table as (id, status_history, title_history)."""
    stored = read_parquet_or_empty(spark, table, TABLE_SCHEMA)
    years = stored.select(
        F.col("id").alias("member_id"),
        "year",
        *[F.transform(f"{kind}_entries", lambda e: e["event"]).alias(f"{kind}_history") for kind in ("status", "title")],
    )
    return strung_years(years, ["status_history", "title_history"]).withColumnRenamed("member_id", "id")
