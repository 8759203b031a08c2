"""Keeping an exact copy of the status table from the log of its changes.

The copy holds the latest change of every row, deletions included, so that an older change that arrives
after a deletion is known to be older.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from membership_analytics.schemas import STATUS_CHANGES
from membership_analytics.streaming.buckets import merge_buckets, read_buckets

def latest_changes(changes: DataFrame) -> DataFrame:
    """The change with the greatest ``change_id`` of each ``row_id``; columns as in the log."""
    others = [c for c in STATUS_CHANGES.names if c not in ("change_id", "row_id")]
    last = F.max_by(F.struct("change_id", *others), "change_id").alias("last")
    return changes.groupBy("row_id").agg(last).select("row_id", "last.*").select(*STATUS_CHANGES.names)


def merge_changes(batch: DataFrame, batch_id: int, table: str, *, buckets: int) -> None:
    """Bring the buckets that ``batch`` touches up to date. Running a batch again changes nothing."""
    merge_buckets(latest_changes(batch), batch_id, table, STATUS_CHANGES, key="row_id", combine=latest_changes, buckets=buckets)


def read_status_copy(spark: SparkSession, table: str) -> DataFrame:
    """The rows that stand: those whose latest change is no deletion (``deleted = 1``)."""
    standing = read_buckets(spark, table, STATUS_CHANGES).filter(~F.coalesce(F.col("deleted") == 1, F.lit(False)))
    return standing.select("row_id", "change_id", *[c for c in STATUS_CHANGES.names if c not in ("row_id", "change_id", "deleted")])


def read_change_stream(spark: SparkSession, source: str, *, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of the change log that land at ``source``, whatever their age."""
    reader = spark.readStream.schema(STATUS_CHANGES).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def status_changes_merge(changes: DataFrame, *, table: str, checkpoint: str, buckets: int = 64) -> StreamingQuery:
    """Apply all changes that wait in the stream ``changes`` to ``table``, then stop."""
    query = (
        changes.writeStream.queryName("status_changes_merge")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: merge_changes(batch, batch_id, table, buckets=buckets))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
