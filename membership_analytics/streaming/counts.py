"""Keeping the count results up to date while new rows arrive.

Each report adds up the fact rows as they land, joined with the static lookups. Running counts live
under the query's checkpoint, so a query stopped at any point resumes where it left off without
counting a row twice or missing one. After
every micro-batch the complete current report is published by overwriting one Parquet table; a
replayed batch republishes the same complete result, so publishing is idempotent. Nothing is
dropped for arriving late: there is no watermark, and the state holds one entry per report cell
(type, year and title), which stays small however many rows stream through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from membership_analytics.functions.dates import usable_date, year_number
from membership_analytics.operators.history import count_per_year_and_name
from membership_analytics.operators.lapses import current_titles, lapsed_statuses
from membership_analytics.operators.subscriptions import counts_per_type
from membership_analytics.schemas import TABLE_SCHEMAS
from membership_analytics.sources.tables import MembershipTables, conform
from membership_analytics.streaming.buckets import merge_buckets, read_buckets

COUNTS_SCHEMAS = {
    "subscription_counts": T.StructType(
        [T.StructField("subscription", T.StringType()), T.StructField("count", T.LongType())]
    ),
    "lapsed_counts": T.StructType(
        [
            T.StructField("lapsed_year", T.IntegerType()),
            T.StructField("title", T.StringType()),
            T.StructField("count", T.LongType()),
        ]
    ),
    "title_year_counts": T.StructType(
        [
            T.StructField("year", T.IntegerType()),
            T.StructField("title", T.StringType()),
            T.StructField("count", T.LongType()),
        ]
    ),
}


def read_table_stream(
    spark: SparkSession,
    table: str,
    source: str,
    *,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
    max_file_age: str = "36500d",
) -> DataFrame:
    """Stream the Parquet files landing in folder ``source`` as rows of ``table``.

    Files are taken oldest first; ``files_per_batch`` bounds a micro-batch and ``file_glob``
    picks the table's files when the folder holds other tables too. No file is skipped for its
    age (``max_file_age``); the source's record of files seen grows with their number, which
    archiving processed files (Spark's ``cleanSource`` option) keeps in check.
    """
    # A file that lands late (or keeps an old modification time) must still be read: Spark
    # ignores new files older than maxFileAge, seven days by default.
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option("maxFileAge", max_file_age)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return conform(reader.parquet(source), table)


def _publish_to(path: str, finish: Callable[[DataFrame], DataFrame]):
    def publish(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(path)

    return publish


def _run(
    counts: DataFrame,
    name: str,
    output: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame],
    available_now: bool,
    processing_time: str,
) -> StreamingQuery:
    writer = (
        counts.writeStream.queryName(name)
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_to(output, finish))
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


#: What is added up per report; its last column is the count.
RUNNING_COUNTS = {
    "lapsed_counts": COUNTS_SCHEMAS["lapsed_counts"],
    "title_year_counts": T.StructType(
        [T.StructField("year", T.IntegerType()), T.StructField("ms_title_id", T.LongType()), T.StructField("count", T.LongType())]
    ),
}


def _run_adding(
    rows: DataFrame,
    report: str,
    counted: Callable[[DataFrame], DataFrame],
    finish: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    available_now: bool,
    processing_time: str,
) -> StreamingQuery:
    """Add each batch's counts to running ones beside the checkpoint, and publish the whole report.

    A batch is counted per member before members are looked up, so that a member with a large share of
    all rows is a few rows in the join. A batch that runs again replaces what it added before.
    """
    schema, running = RUNNING_COUNTS[report], f"{checkpoint}/running_counts"
    keys = schema.names[:-1]

    def summed(sums: DataFrame) -> DataFrame:
        return sums.groupBy(*keys).agg(F.sum("count").cast("long").alias("count"))

    def add(batch: DataFrame, batch_id: int) -> None:
        merge_buckets(summed(counted(batch)), batch_id, running, schema, key=keys[0], combine=summed, buckets=1)
        finish(read_buckets(batch.sparkSession, running, schema)).write.mode("overwrite").parquet(output)

    writer = rows.writeStream.queryName(f"{report}_stream").option("checkpointLocation", checkpoint).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def subscription_counts_stream(
    subscriptions: DataFrame,
    fn_subscription: DataFrame,
    *,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Subscription counts per type over a stream of ``fn_m_subscription`` rows.

    The state counts rows per raw type key; each publish labels the keys with the lookup and
    adds them up per type, with one NULL group for NULL and unknown keys.
    """
    counts = subscriptions.groupBy("fn_subscription_id").agg(F.count(F.lit(1)).alias("n"))
    return _run(
        counts,
        "subscription_counts_stream",
        output,
        checkpoint,
        lambda batch: counts_per_type(batch, fn_subscription),
        available_now,
        processing_time,
    )


def lapsed_counts_stream(
    statuses: DataFrame,
    tables: MembershipTables,
    *,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """The lapse report over a stream of ``ms_m_status`` rows.

    Arriving lapsed rows are joined with the members' current titles (static, counted per member
    and title); the state holds one count per (lapse year, title). The current titles are read
    when the query starts; a query restarted after the title table changed uses the new ones for
    the rows that arrive from then on.
    """
    # The static side is counted once and checkpointed to the shared folder, so micro-batches
    # join a small materialized table instead of re-reading every current grant each time.
    titles = (
        current_titles(tables)
        .groupBy("member_id", "title")
        .agg(F.count(F.lit(1)).alias("m"))
        .checkpoint(eager=True)
    )

    def counted(batch: DataFrame) -> DataFrame:
        per_member = (
            lapsed_statuses(tables.replace(ms_m_status=batch))
            .groupBy("member_id", year_number(F.col("updated_at")).alias("lapsed_year"))
            .agg(F.count(F.lit(1)).alias("k"))
        )
        return per_member.join(titles, "member_id").select("lapsed_year", "title", (F.col("k") * F.col("m")).alias("count"))

    return _run_adding(statuses, "lapsed_counts", counted, lambda sums: sums, output, checkpoint, available_now, processing_time)


def title_year_counts_stream(
    grants: DataFrame,
    tables: MembershipTables,
    *,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Grants per year and title name over a stream of ``ms_m_title`` rows.

    Grants of known members with a usable date count in their own year, however late they
    arrive; the state counts per (year, title id) and each publish names and merges the ids.
    """
    known = tables.members.select(F.col("id").alias("member_id"))

    def counted(batch: DataFrame) -> DataFrame:
        per_member = (
            batch.select("member_id", "ms_title_id", F.year(usable_date(F.col("granted_on"))).alias("year"))
            .filter(F.col("year").isNotNull())
            .groupBy("member_id", "year", "ms_title_id")
            .agg(F.count(F.lit(1)).alias("count"))
        )
        return per_member.join(known, "member_id", "left_semi").select("year", "ms_title_id", "count")

    def named(sums: DataFrame) -> DataFrame:
        return count_per_year_and_name(sums.withColumnRenamed("count", "n"), tables.ms_title, "ms_title_id", "title")

    return _run_adding(grants, "title_year_counts", counted, named, output, checkpoint, available_now, processing_time)
