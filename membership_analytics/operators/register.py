"""The register as one flat list of members."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from membership_analytics.functions.dates import day_text, usable_date
from membership_analytics.operators.lapses import current_titles
from membership_analytics.operators.terms import terms_in_force
from membership_analytics.sources.tables import MembershipTables


def member_register(tables: MembershipTables, terms: DataFrame, *, as_of_date: dt.date | None = None) -> DataFrame:
    """Every member with the day of joining and what they hold now.

    ``member_since`` is the earliest usable day of a status row. ``statuses`` and ``titles`` name those
    marked current, without the administrative title, ``subscriptions`` the types of terms in force on ``as_of_date`` (default: today).
    Each list has every name once, in order. All facts of a member are reduced to distinct ones before they
    meet. Columns: id, member_since, statuses, titles, subscriptions.
    """
    tables.prefetch("members", "ms_m_status", "ms_status", "ms_m_title", "ms_title", "fn_subscription")

    def named(rows: DataFrame, key: str, lookup: DataFrame) -> DataFrame:
        return rows.join(lookup.select(F.col("id").alias(key), "name"), key).filter(F.col("name").isNotNull())

    def facts(kind: str, rows: DataFrame, name: str = "name") -> DataFrame:
        return rows.select("member_id", F.lit(None).cast("date").alias("day"), F.lit(kind).alias("kind"), F.col(name).alias("name")).distinct()

    none = F.lit(None).cast("string")
    joined = tables.ms_m_status.groupBy("member_id").agg(F.min(usable_date(day_text(F.col("created_at")))).alias("day"))
    held = (
        joined.select("member_id", "day", none.alias("kind"), none.alias("name"))
        .union(facts("status", named(tables.ms_m_status.filter("current = 1"), "ms_status_id", tables.ms_status)))
        .union(facts("title", current_titles(tables), "title"))
        .union(facts("subscription", named(terms_in_force(terms, as_of_date), "fn_subscription_id", tables.fn_subscription)))
        .groupBy("member_id")
        .agg(F.min("day").alias("member_since"), *[_names(k).alias(c) for k, c in (("status", "statuses"), ("title", "titles"), ("subscription", "subscriptions"))])
    )
    lists = [F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("statuses", "titles", "subscriptions")]
    return tables.members.join(held, F.col("id") == F.col("member_id"), "left").select("id", "member_since", *lists)


def _names(kind: str) -> Column:
    return F.array_sort(F.collect_set(F.when(F.col("kind") == kind, F.col("name"))))
