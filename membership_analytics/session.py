"""Spark settings the jobs are designed for.

Adaptive query execution re-plans joins and shuffle sizes from runtime statistics: lookups and
small filtered sides become broadcasts only once their real size is known to be under the
threshold, skewed join partitions (one member holding a large share of all events) are split,
and small shuffle partitions are coalesced. The session time zone is pinned so that "the current
year" and date rendering do not depend on the machine.
"""

from __future__ import annotations

RECOMMENDED_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_settings(spark, overrides: dict[str, str] | None = None) -> None:
    """Set the recommended SQL settings on ``spark`` (runtime-settable ones only)."""
    for key, value in {**RECOMMENDED_SETTINGS, **(overrides or {})}.items():
        spark.conf.set(key, value)
