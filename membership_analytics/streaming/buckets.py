"""A keyed table that a stream keeps up to date, of which a batch rewrites only the parts it touches.

The table is split into buckets by a hash of its key, and each bucket has two slots: a batch reads a bucket from
the slot last written and writes the result to the other one. A write that is stopped halfway thus never harms
what it was made from, and the batch can run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from membership_analytics.storage import read_parquet_or_empty

#: A bucket holds about this many rows of the stream's table, as far as there are no more buckets than that.
ROWS_PER_BUCKET, LEAST_BUCKETS, MOST_BUCKETS = 200_000, 16, 20_000

_OWN = [T.StructField("batch", T.LongType()), T.StructField("bucket", T.IntegerType()), T.StructField("slot", T.IntegerType())]


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def bucket_count(rows: int) -> int:
    """How many buckets suit a table of so many rows: a small batch then touches a small part of a large one."""
    return min(max(rows // ROWS_PER_BUCKET, LEAST_BUCKETS), MOST_BUCKETS)


def kept_bucket_count(spark: SparkSession, folder: str, rows: int) -> int:
    """The number of buckets written down in ``folder``; on first use, what suits a table of ``rows`` rows."""
    schema = T.StructType([T.StructField("buckets", T.IntegerType())])
    known = read_parquet_or_empty(spark, folder, schema).first()
    if known is None:
        spark.createDataFrame([(bucket_count(rows),)], schema).write.mode("overwrite").parquet(folder)
    return known.buckets if known else bucket_count(rows)


def _with_own(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, *_OWN])


def _slots(stored: DataFrame) -> DataFrame:
    """The slot last written of each bucket: two numbers per bucket."""
    return stored.groupBy("bucket").agg(F.max(F.struct("batch", "slot"))["slot"].alias("slot"))


def merge_buckets(
    new: DataFrame, batch_id: int, table: str, schema: T.StructType, *, key: str, combine: Callable[[DataFrame], DataFrame], buckets: int, apart: bool = False
) -> None:
    """Bring the buckets that ``new`` touches up to date. Running a batch again changes nothing.

    ``new`` has the columns of ``schema``. ``combine`` makes the rows to keep out of stored and new ones
    together; rows of different ``key`` must not depend on each other there. With ``apart`` each bucket is a task of
    its own, whose memory does not grow with the table: ``combine`` then groups by ``bucket`` before all else.
    """
    stored = read_parquet_or_empty(new.sparkSession, table, _with_own(schema)).filter(F.col("batch") < batch_id)
    slots = _slots(stored)
    touched = new.select(bucket_of(F.col(key), buckets).alias("bucket")).distinct()
    kept = stored.join(F.broadcast(slots), ["bucket", "slot"], "left_semi").join(F.broadcast(touched), "bucket", "left_semi")
    rows = kept.select(*schema.names).union(new.select(*schema.names))
    if apart:
        rows = rows.withColumn("bucket", bucket_of(F.col(key), buckets)).repartitionById(buckets, "bucket")
    (
        combine(rows)
        .withColumn("bucket", bucket_of(F.col(key), buckets))
        .join(F.broadcast(slots), "bucket", "left")
        .withColumn("slot", F.coalesce(1 - F.col("slot"), F.lit(0)))
        .withColumn("batch", F.lit(batch_id).cast("long"))
        .select(*_with_own(schema).names)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket", "slot")
        .parquet(table)
    )


def read_buckets(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The table as the last batch left it."""
    stored = read_parquet_or_empty(spark, table, _with_own(schema))
    return stored.join(F.broadcast(_slots(stored)), ["bucket", "slot"], "left_semi").select(*schema.names)
