"""Staging the membership tables as one Parquet snapshot.

A snapshot holds each of the seven tables in full, in their declared types (dates stay the
database's text, zero dates included). Every snapshot is written to a folder of its own and becomes
the current one only when all its tables are complete, so a reader never meets a mixture of old and
new tables. Earlier snapshots stay until their owner deletes them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from membership_analytics.sources.tables import MembershipTables, read_parquet_tables

# Beside the snapshots: one row per complete snapshot, with its folder's name and when it was complete.
COMPLETE = "complete"


def stage_snapshot(tables: MembershipTables, folder: str) -> DataFrame:
    """Copy every table into a new snapshot in ``folder`` and make it the current one.

    Returns (table, rows) counted on the written copy.
    """
    spark = tables.spark
    tables.prefetch()
    name = uuid.uuid4().hex
    root = folder.rstrip("/")
    for table, df in tables.items():
        df.write.parquet(f"{root}/{name}/{table}")
    done = spark.range(1).select(F.lit(name).alias("snapshot"), F.current_timestamp().alias("at"))
    done.write.mode("append").parquet(f"{root}/{COMPLETE}")
    counts = [
        spark.read.parquet(f"{root}/{name}/{table}")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select(F.lit(table).alias("table"), "rows")
        for table, _ in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def read_snapshot(spark: SparkSession, folder: str) -> MembershipTables:
    """The tables of the newest complete snapshot in ``folder``."""
    root = folder.rstrip("/")
    newest = spark.read.parquet(f"{root}/{COMPLETE}").agg(F.max_by("snapshot", "at")).first()[0]
    return read_parquet_tables(spark, f"{root}/{newest}", layout="{folder}/{table}")
