"""Every version that the keyed rows of the status table have had, from the log of their changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from membership_analytics.schemas import MS_M_STATUS


def status_versions(changes: DataFrame, *, numbers_per_block: int = 1_000_000) -> DataFrame:
    """One row per change that is no deletion (``deleted = 1``), with the next change to the same row.

    A version holds from ``change_id`` on and before ``next_change_id``, NULL for the last. Changes of a row are put in
    order within blocks of successive change numbers; a block's last change is followed by the first one of the
    next block that has any. So a row that takes a large share of all changes is spread over tasks.
    Columns: row_id, change_id, next_change_id, then those of the status table.
    """
    key = ["row_id", "block"]
    blocks = changes.withColumn("block", F.floor(F.col("change_id") / numbers_per_block))
    later = F.lead("first").over(Window.partitionBy("row_id").orderBy("block"))
    following = blocks.groupBy(*key).agg(F.min("change_id").alias("first")).select(*key, later.alias("in_later_block"))
    within = F.lead("change_id").over(Window.partitionBy(*key).orderBy("change_id"))
    return (
        blocks.withColumn("within", within)
        .filter(~F.coalesce(F.col("deleted") == 1, F.lit(False)))
        .join(following, key)
        .select("row_id", "change_id", F.coalesce("within", "in_later_block").alias("next_change_id"), *MS_M_STATUS.names)
    )


def status_table_at(versions: DataFrame, change_id: int) -> DataFrame:
    """The status table as it stood after change number ``change_id``."""
    ended = F.col("next_change_id") <= change_id
    return versions.filter((F.col("change_id") <= change_id) & ~F.coalesce(ended, F.lit(False))).drop("next_change_id")
