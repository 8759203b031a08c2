"""Watching status events for lapses that no return follows."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from membership_analytics.functions.dates import day_text, usable_date
from membership_analytics.operators.lapses import LAPSED_STATUS_ID
from membership_analytics.operators.subscriptions import ACTIVE_STATUS_ID
from membership_analytics.streaming.buckets import merge_buckets, read_buckets

#: One row per member and day with a lapse or an active status; ``returned_on`` is the return that ends the lapse.
WATCHED_DAYS = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("lapsed", T.BooleanType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("returned_on", T.DateType()),
    ]
)


def watched_days(statuses: DataFrame, members: DataFrame) -> DataFrame:
    """The days on which known members have a lapsed or an active status row, each once."""
    return (
        statuses.filter(F.col("ms_status_id").isin(LAPSED_STATUS_ID, ACTIVE_STATUS_ID))
        .select("member_id", usable_date(day_text(F.col("created_at"))).alias("day"), (F.col("ms_status_id") == LAPSED_STATUS_ID).alias("lapse"))
        .filter(F.col("day").isNotNull())
        .groupBy("member_id", "day")
        .agg(F.max("lapse").alias("lapsed"), F.max(~F.col("lapse")).alias("active"))
        .join(members.select(F.col("id").alias("member_id")), "member_id", "left_semi")
        .withColumn("returned_on", F.lit(None).cast("date"))
    )


def _with_returns(days: DataFrame, within: int) -> DataFrame:
    """Stored and new days together, each lapse with the first return that follows ``within`` so many days."""
    apart = [c for c in ("bucket", "member_id") if c in days.columns]
    following = Window.partitionBy(*apart).orderBy(F.unix_date("day")).rangeBetween(1, within)
    merged = days.groupBy(*apart, "day").agg(F.max("lapsed").alias("lapsed"), F.max("active").alias("active"))
    return merged.withColumn("returned_on", F.when(F.col("lapsed"), F.min(F.when(F.col("active"), F.col("day"))).over(following)))


def watch_lapses(statuses: DataFrame, members: DataFrame, *, table: str, checkpoint: str, days: int = 90, buckets: int = 64) -> StreamingQuery:
    """Take all status rows that wait in the stream ``statuses`` into ``table``, then stop.

    Rows may come in any order and more than once. A return that arrives late ends the lapse that it follows, and a
    lapse that arrives late meets the returns already there. A batch rewrites the buckets of the members it names.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_buckets(watched_days(batch, members), batch_id, table, WATCHED_DAYS, key="member_id", combine=partial(_with_returns, within=days), buckets=buckets, apart=True)

    query = (
        statuses.writeStream.queryName("lapse_watch_stream")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def lapse_alerts(spark: SparkSession, table: str, *, days: int = 90, as_of_date: dt.date | None = None) -> DataFrame:
    """Lapses that no return followed within ``days`` days, as far as that time is over by ``as_of_date`` (default: today).

    An alert thus falls due as time passes, without a new row of the member. Columns: member_id, lapsed_on, due_on.
    """
    as_of = F.current_date() if as_of_date is None else F.lit(as_of_date)
    open_ = read_buckets(spark, table, WATCHED_DAYS).filter(F.col("lapsed") & F.col("returned_on").isNull())
    return open_.select("member_id", F.col("day").alias("lapsed_on"), F.date_add("day", days).alias("due_on")).filter(F.col("due_on") < as_of)
