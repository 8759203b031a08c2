"""Refreshing the staged status table with only what changed since the last copy.

``ms_m_status`` has no key, so a changed row cannot be matched with its stale staged copy. The
staged table is therefore kept in blocks of member ids (``member_id`` divided by ``block_size``,
one Parquet partition per block, NULL ids in their own block). A refresh counts and hashes the
rows of every block in the source and in the copy, and replaces the blocks that differ. Times
stamped on the rows play no part: moved, deleted and backdated rows are found like any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from membership_analytics.schemas import MS_M_STATUS
from membership_analytics.sources.tables import conform
from membership_analytics.storage import read_parquet_or_empty

# A block that the source no longer has keeps one row that is not ``present``: replacing partitions
# cannot remove one.
STAGED_SCHEMA = T.StructType(
    list(MS_M_STATUS.fields)
    + [T.StructField("present", T.BooleanType()), T.StructField("block", T.LongType())]
)


def _block(member_id: Column, block_size: int) -> Column:
    return F.floor(member_id / F.lit(block_size)).cast("long")


def _write(rows: DataFrame, staged: str) -> None:
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("block")
        .parquet(staged)
    )


def _with_block(source: DataFrame, block_size: int) -> DataFrame:
    rows = conform(source, "ms_m_status")
    return rows.withColumn("present", F.lit(True)).withColumn(
        "block", _block(F.col("member_id"), block_size)
    )


def _summaries(rows: DataFrame, side: str) -> DataFrame:
    """Number of rows per block and the sum of their hashes, which their order does not change."""
    # A null hashes like no value at all, so the hash also takes in which columns are null.
    columns = [F.col(f"`{c}`") for c in MS_M_STATUS.names]
    hashes = F.sum(F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(38,0)"))
    return rows.groupBy("block").agg(F.struct(F.count(F.lit(1)), hashes).alias(side))


def stage_statuses(source: DataFrame, staged: str, *, block_size: int = 10_000) -> DataFrame:
    """Copy ``source`` in full to ``staged``, replacing any earlier copy; return (block, rows)."""
    rows = _with_block(source, block_size)
    replace_all = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    replace_all.partitionBy("block").parquet(staged)
    written = source.sparkSession.read.schema(STAGED_SCHEMA).parquet(staged)
    return written.groupBy("block").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def refresh_staged_statuses(
    spark: SparkSession, source: DataFrame, staged: str, *, block_size: int = 10_000
) -> DataFrame:
    """Bring the staged copy at ``staged`` up to date with ``source`` (the live ms_m_status).

    Returns one row per block that was rewritten: (block, rows), 0 rows for a block that is gone.
    """
    source = _with_block(source, block_size)
    copy = read_parquet_or_empty(spark, staged, STAGED_SCHEMA).filter("present")
    now, before = _summaries(source, "now"), _summaries(copy, "before")
    changed = (
        now.join(before, now["block"].eqNullSafe(before["block"]), "full_outer")
        .filter(~F.col("now").eqNullSafe(F.col("before")))
        .select(F.coalesce(now["block"], before["block"]).alias("changed"), F.col("now").isNull().alias("gone"))
    ).checkpoint(eager=True)
    kept = changed.filter("not gone")
    fresh = source.join(kept, source["block"].eqNullSafe(kept["changed"]), "left_semi")
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in MS_M_STATUS.fields]
    gone = changed.filter("gone").select(*empty, F.lit(False).alias("present"), F.col("changed").alias("block"))
    rows = fresh.unionByName(gone).checkpoint(eager=True)
    if not rows.isEmpty():
        _write(rows, staged)
    return rows.groupBy("block").agg(F.count_if("present").cast("long").alias("rows"))


def read_staged_statuses(spark: SparkSession, staged: str) -> DataFrame:
    """The staged status table in its declared columns."""
    return read_parquet_or_empty(spark, staged, STAGED_SCHEMA).filter("present").drop("present", "block")
