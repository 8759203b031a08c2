"""Member histories: each known member's status events and title grants, dated and named.

Only members listed in the members table have histories. A history row needs a usable
``yyyy-MM-dd`` date (for status events, the day part of ``created_at``); zero dates are dropped
silently and other unusable dates are left to the integrity audit. Non-current and inactive rows
stay: a history is everything that happened, not the present state.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from membership_analytics.functions.dates import day_text, usable_date
from membership_analytics.functions.expand import expand_counts
from membership_analytics.schemas import EVENT_ARRAY
from membership_analytics.sources.tables import MembershipTables


def member_ids(tables: MembershipTables) -> DataFrame:
    """Every member id, unfiltered. Column: id."""
    return tables.members.select("id")


def _known_members(tables: MembershipTables) -> DataFrame:
    return tables.members.select(F.col("id").alias("member_id"))


def _lookup(df: DataFrame) -> DataFrame:
    return df.select(F.col("id").alias("lookup_id"), F.col("name"))


def clean_history_dates(tables: MembershipTables) -> DataFrame:
    """Title grants whose ``granted_on`` is a usable date, with that date and its year added.

    Columns: member_id, ms_title_id, granted_on, current, date, year.
    """
    return (
        tables.ms_m_title.withColumn("date", usable_date(F.col("granted_on")))
        .filter(F.col("date").isNotNull())
        .withColumn("year", F.year("date"))
    )


def _of_known_members(rows: DataFrame, tables: MembershipTables) -> DataFrame:
    return rows.join(_known_members(tables), "member_id", "left_semi")


def status_history(tables: MembershipTables, *, ordered: bool = True) -> DataFrame:
    """Dated, named status events of known members.

    Columns: member_id, created_at, date, year, id, name. With ``ordered`` the rows are sorted by
    member_id, created_at (as text), then id; the sort is on all three, so range partitioning can
    split even one very busy member over several tasks.
    """
    tables.prefetch("members", "ms_m_status", "ms_status")
    out = _of_known_members(status_events(tables), tables)
    return out.orderBy("member_id", "created_at", "id") if ordered else out


def status_events(tables: MembershipTables) -> DataFrame:
    """Dated, named status events, those of unknown members included. Columns as in ``status_history``."""
    events = (
        tables.ms_m_status.select("member_id", "ms_status_id", "created_at")
        .withColumn("date", usable_date(day_text(F.col("created_at"))))
        .filter(F.col("date").isNotNull())
    )
    lookup = _lookup(tables.ms_status)
    return events.join(lookup, events.ms_status_id == lookup.lookup_id, "left").select(
        "member_id",
        "created_at",
        "date",
        F.year("date").alias("year"),
        F.col("ms_status_id").alias("id"),
        "name",
    )


def title_history(tables: MembershipTables, *, ordered: bool = True) -> DataFrame:
    """Dated, named title grants of known members.

    Columns: member_id, date, year, id, name; with ``ordered``, sorted by member_id, date, id.
    """
    tables.prefetch("members", "ms_m_title", "ms_title")
    out = _of_known_members(title_grants(tables), tables)
    return out.orderBy("member_id", "date", "id") if ordered else out


def title_grants(tables: MembershipTables) -> DataFrame:
    """Dated, named title grants, those of unknown members included. Columns as in ``title_history``."""
    grants = (
        tables.ms_m_title.select("member_id", "ms_title_id", "granted_on")
        .withColumn("date", usable_date(F.col("granted_on")))
        .filter(F.col("date").isNotNull())
    )
    lookup = _lookup(tables.ms_title)
    return grants.join(lookup, grants.ms_title_id == lookup.lookup_id, "left").select(
        "member_id",
        "date",
        F.year("date").alias("year"),
        F.col("ms_title_id").alias("id"),
        "name",
    )


def _id_set(ids: DataFrame | Iterable[int], spark) -> DataFrame:
    if isinstance(ids, DataFrame):
        column = ids.columns[0] if len(ids.columns) == 1 else "member_id"
        return ids.select(F.col(column).cast("long").alias("member_id"))
    values = sorted({int(i) for i in ids})
    return spark.createDataFrame([(v,) for v in values], "member_id bigint")


def member_lookup(tables: MembershipTables, ids: DataFrame | Iterable[int]) -> DataFrame:
    """Status and title history rows of the members in ``ids`` that are also in members.

    ``ids`` is a one-column DataFrame of member ids (any size; it is semi-joined) or a Python
    collection of ids. Columns: member_id, history ('status' or 'title'), date, year, id, name.
    Equal rows are counted before they meet the ids and repeated afterwards, so that no task gets all
    rows of a member with a large share of them.
    """
    tables.prefetch("members", "ms_m_status", "ms_status", "ms_m_title", "ms_title")
    wanted = _of_known_members(_id_set(ids, tables.spark).distinct(), tables)
    columns = ["member_id", "history", "date", "year", "id", "name"]
    statuses = status_events(tables).withColumn("history", F.lit("status"))
    titles = title_grants(tables).withColumn("history", F.lit("title"))
    both = statuses.select(*columns).unionByName(titles.select(*columns))
    counted = both.groupBy(*columns).agg(F.count("*").alias("n"))
    return expand_counts(counted.join(wanted, "member_id", "left_semi"), "n").select(*columns)


def _event(date: Column, year: Column, id_: Column, name: Column) -> Column:
    return F.struct(date.alias("date"), year.alias("year"), id_.alias("id"), name.alias("name"))


def _nested(history: DataFrame, sort_keys: list[str], column: str) -> DataFrame:
    """Collect each member's events into one array ordered by ``sort_keys``.

    The events are collected with their sort keys in front, sorted as structs, and the keys are
    then dropped. Each year of a member is collected and sorted by itself, so that a member with a
    large share of all events keeps many tasks busy; the years, whose order is that of the dates,
    are then strung together. ``collect_list`` keeps every row, so a map-side partial aggregate
    would shrink nothing: the rows are shuffled as they are.
    """
    keyed = F.struct(
        *[F.col(k).alias(f"k{i}") for i, k in enumerate(sort_keys)],
        _event(F.col("date"), F.col("year"), F.col("id"), F.col("name")).alias("event"),
    )
    years = history.repartition("member_id", "year").groupBy("member_id", "year").agg(
        F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["event"]).alias(column)
    )
    return strung_years(years, [column])


def strung_years(years: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``member_id`` with the arrays in ``columns`` strung together in the order of ``year``."""

    def strung(column: str) -> Column:
        # No two structs share a year, so the arrays behind it are never compared.
        ordered = F.array_sort(F.collect_list(F.struct("year", F.col(column).alias("events"))))
        return F.flatten(F.transform(ordered, lambda x: x["events"])).alias(column)

    return years.repartition("member_id").groupBy("member_id").agg(*[strung(c) for c in columns])


def member_histories(tables: MembershipTables) -> DataFrame:
    """One row per member with both histories nested in time order.

    status_history is ordered by created_at (text), then id; title_history by date, then id. A
    member without rows gets empty arrays. Columns: id, status_history, title_history.
    """
    tables.prefetch("members", "ms_m_status", "ms_status", "ms_m_title", "ms_title")
    # Rows of unknown members fall away in the joins below, so they need no join of their own.
    statuses = _nested(status_events(tables), ["created_at", "id"], "status_history")
    titles = _nested(title_grants(tables), ["date", "id"], "title_history")
    empty = F.array().cast(EVENT_ARRAY)
    return (
        tables.members.select(F.col("id").alias("member_id"))
        .join(statuses, "member_id", "left")
        .join(titles, "member_id", "left")
        .select(
            F.col("member_id").alias("id"),
            F.coalesce("status_history", empty).alias("status_history"),
            F.coalesce("title_history", empty).alias("title_history"),
        )
    )


def status_year_counts(tables: MembershipTables) -> DataFrame:
    """Status events of known members per year and status name.

    Events are first counted per (member, year, status id), so a very busy member reaches the
    membership semi-join as a handful of rows. Ids sharing a name merge; NULL and unknown ids form
    the NULL group. Columns: year, status, count.
    """
    tables.prefetch("members", "ms_m_status", "ms_status")
    per_member = (
        tables.ms_m_status.select(
            "member_id",
            "ms_status_id",
            F.year(usable_date(day_text(F.col("created_at")))).alias("year"),
        )
        .filter(F.col("year").isNotNull())
        .groupBy("member_id", "year", "ms_status_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(_known_members(tables), "member_id", "left_semi")
    )
    return count_per_year_and_name(per_member, tables.ms_status, "ms_status_id", "status")


def count_per_year_and_name(
    per_member: DataFrame, lookup_table: DataFrame, key: str, label: str
) -> DataFrame:
    """Add up per-member counts ``n`` per (year, lookup id), then per (year, lookup name)."""
    per_key = per_member.groupBy("year", key).agg(F.sum("n").alias("n"))
    lookup = _lookup(lookup_table)
    return (
        per_key.join(lookup, per_key[key] == lookup.lookup_id, "left")
        .groupBy("year", F.col("name").alias(label))
        .agg(F.sum("n").cast("long").alias("count"))
        .select(F.col("year").cast("int"), label, "count")
    )

