"""Status changes by year, status and title held, with the totals of every level in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from membership_analytics.functions.dates import day_text, usable_date
from membership_analytics.operators.statuses import known_members
from membership_analytics.sources.tables import MembershipTables


def status_change_totals(tables: MembershipTables) -> DataFrame:
    """Status rows and distinct members per year, status and title held, and per every smaller choice of these.

    The title is that of the member's latest grant dated on or before the status row's day, of equal dates
    the greatest id. Where a column is left out it is NULL and its flag is true; so a total differs from the rows
    without a status or title. Status rows are counted, and grants reduced, per member and day before a
    member's days are put in order. Columns: year, status, title, all_years, all_statuses, all_titles, changes, members.
    """
    tables.prefetch("members", "ms_m_status", "ms_status", "ms_m_title", "ms_title")
    changes = (
        tables.ms_m_status.select("member_id", usable_date(day_text(F.col("created_at"))).alias("day"), F.col("ms_status_id").alias("status_id"))
        .groupBy("member_id", "day", "status_id")
        .agg(F.count("*").alias("changes"))
        .withColumn("grant", F.lit(None).cast("struct<title_id: bigint>"))
    )
    grants = (
        tables.ms_m_title.select("member_id", usable_date(F.col("granted_on")).alias("day"), F.struct(F.col("ms_title_id").alias("title_id")).alias("grant"))
        .groupBy("member_id", "day")
        .agg(F.max("grant").alias("grant"))
        .select("member_id", "day", F.lit(None).cast("long").alias("status_id"), F.lit(None).cast("long").alias("changes"), "grant")
    )
    upto = Window.partitionBy("member_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    held = (
        changes.unionByName(grants)
        .filter(F.col("day").isNotNull())
        .join(known_members(tables), "member_id", "left_semi")
        .withColumn("title_id", F.last("grant", ignorenulls=True).over(upto)["title_id"])
        .filter(F.col("changes").isNotNull())
        .groupBy("member_id", F.year("day").alias("year"), "status_id", "title_id")
        .agg(F.sum("changes").alias("changes"))
    )
    statuses = tables.ms_status.select(F.col("id").alias("status_id"), F.col("name").alias("status"))
    titles = tables.ms_title.select(F.col("id").alias("title_id"), F.col("name").alias("title"))
    named = held.join(statuses, "status_id", "left").join(titles, "title_id", "left")
    left_out = {"all_years": "year", "all_statuses": "status", "all_titles": "title"}
    return (
        named.cube("year", "status", "title")
        .agg(
            *[(F.grouping(c) == 1).alias(flag) for flag, c in left_out.items()],
            F.sum("changes").alias("changes"),
            F.count_distinct("member_id").alias("members"),
        )
        # Without any status rows there is a grand total of nothing.
        .filter("changes IS NOT NULL")
    )
