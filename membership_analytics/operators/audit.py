"""Integrity audit: the input rows on which a strict report run must stop.

Each offending row is listed once, under the first problem that applies:

``null_date``        a status row (by ``created_at``) or title grant (by ``granted_on``) of a known
                     member has no date at all;
``missing_name``     a subscription row (any member) or a known member's status or title row has a
                     NULL or unknown type id, or one whose name is NULL, zero-dated rows included;
``malformed_date``   a known member's status day or grant date is neither the zero date nor a
                     valid ``yyyy-MM-dd`` date;
``null_lapse_year``  a status row counted by the lapsed report has a NULL ``updated_at``.

Every check but membership is decided by a broadcast lookup join and column tests, so the large
tables are filtered down to the few suspect rows before anything is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from membership_analytics.functions.dates import day_text, is_malformed_date
from membership_analytics.functions.text import text_differs
from membership_analytics.operators.lapses import (
    EXCLUDED_COMMENT,
    EXCLUDED_TITLE,
    LAPSED_STATUS_ID,
    current_titles,
)
from membership_analytics.sources.tables import MembershipTables

PROBLEMS = ("null_date", "missing_name", "malformed_date", "null_lapse_year")
AUDIT_COLUMNS = ["source_table", "member_id", "problem"]


def _named(facts: DataFrame, key: str, lookup: DataFrame) -> DataFrame:
    """Add ``has_name``: the row's key matches a lookup row with a non-NULL name."""
    names = lookup.filter(F.col("name").isNotNull()).select(
        F.col("id").alias("named_id"), F.lit(True).alias("has_name")
    )
    return facts.join(names, facts[key] == names.named_id, "left").withColumn(
        "has_name", F.coalesce("has_name", F.lit(False))
    )


def _known_flag(tables: MembershipTables) -> DataFrame:
    return tables.members.select(F.col("id").alias("member_id"), F.lit(True).alias("known"))


def integrity_audit(
    tables: MembershipTables,
    *,
    lapsed_status_id: int = LAPSED_STATUS_ID,
    excluded_comment: str = EXCLUDED_COMMENT,
    excluded_title: str = EXCLUDED_TITLE,
) -> DataFrame:
    """One row per offending input row. Columns: source_table, member_id, problem."""
    tables.prefetch()
    subscriptions = (
        _named(tables.fn_m_subscription, "fn_subscription_id", tables.fn_subscription)
        .filter(~F.col("has_name"))
        .select(
            F.lit("fn_m_subscription").alias("source_table"),
            "member_id",
            F.lit("missing_name").alias("problem"),
        )
    )

    status = _named(tables.ms_m_status, "ms_status_id", tables.ms_status)
    created = F.col("created_at")
    counted_lapse = (
        (F.col("ms_status_id") == lapsed_status_id)
        & (F.col("current") == 1)
        & F.coalesce(text_differs(F.col("comment"), excluded_comment), F.lit(False))
    )
    lapse_candidate = counted_lapse & F.col("updated_at").isNull()
    member_problem = (
        F.when(created.isNull(), "null_date")
        .when(~F.col("has_name"), "missing_name")
        .when(is_malformed_date(day_text(created)), "malformed_date")
    )
    # Only the members of these few rows need their titles looked up.
    undated_lapses = tables.ms_m_status.filter(lapse_candidate).select("member_id")
    title_holders = (
        current_titles(tables, excluded_title=excluded_title)
        .join(undated_lapses, "member_id", "left_semi")
        .select("member_id", F.lit(True).alias("holds_title"))
        .distinct()
    )
    status_rows = (
        status.withColumn("member_problem", member_problem)
        .filter(F.col("member_problem").isNotNull() | lapse_candidate)
        .join(_known_flag(tables), "member_id", "left")
        .join(title_holders, "member_id", "left")
        .select(
            F.lit("ms_m_status").alias("source_table"),
            "member_id",
            F.when(F.col("known") & F.col("member_problem").isNotNull(), F.col("member_problem"))
            .when(lapse_candidate & F.col("holds_title"), "null_lapse_year")
            .alias("problem"),
        )
    )

    granted = F.col("granted_on")
    title_problem = (
        F.when(granted.isNull(), "null_date")
        .when(~F.col("has_name"), "missing_name")
        .when(is_malformed_date(granted), "malformed_date")
    )
    title_rows = (
        _named(tables.ms_m_title, "ms_title_id", tables.ms_title)
        .select("member_id", title_problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
        .join(tables.members.select(F.col("id").alias("member_id")), "member_id", "left_semi")
        .select(F.lit("ms_m_title").alias("source_table"), "member_id", "problem")
    )

    parts = [subscriptions, status_rows.filter(F.col("problem").isNotNull()), title_rows]
    return reduce(DataFrame.unionByName, [p.select(*AUDIT_COLUMNS) for p in parts])


def audit_summary(audit: DataFrame) -> DataFrame:
    """Audit rows per (source_table, problem) with the number of distinct members among them.

    Columns: source_table, problem, count, members.
    """
    return audit.groupBy("source_table", "problem").agg(
        F.count(F.lit(1)).cast("long").alias("count"),
        F.countDistinct("member_id").cast("long").alias("members"),
    )
