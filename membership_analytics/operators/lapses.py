"""The lapsed-memberships report: members whose current status is the lapsed one, counted by the
year the status was last updated and by the title they hold now.

A lapsed status row is paired with every current title of the same member, so k lapsed rows and m
current titles count k times m. Both sides are counted per member before they meet, which keeps a
member with very many rows from flooding one task and shuffles counts instead of raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from membership_analytics.functions.dates import day_text, usable_date, year_number, year_text
from membership_analytics.functions.expand import expand_counts
from membership_analytics.functions.text import BINARY, LCASE_RTRIM, comparison_key, text_differs
from membership_analytics.sources.tables import MembershipTables

LAPSED_STATUS_ID = 10004
EXCLUDED_COMMENT = "Initial data import"
EXCLUDED_TITLE = "Admin Member"


def lapsed_statuses(
    tables: MembershipTables,
    *,
    lapsed_status_id: int = LAPSED_STATUS_ID,
    excluded_comment: str = EXCLUDED_COMMENT,
    collation: str = BINARY,
) -> DataFrame:
    """Current lapsed status rows not made by the initial data import.

    A NULL status, flag or comment drops the row; ``active`` is not tested. Columns: member_id,
    updated_at (stored text, zero dates and NULLs included).
    """
    s = tables.ms_m_status
    return s.filter(
        (s.ms_status_id == lapsed_status_id)
        & (s.current == 1)
        & text_differs(s.comment, excluded_comment, collation)
    ).select("member_id", "updated_at")


def named_titles(tables: MembershipTables, excluded_title: str, collation: str) -> DataFrame:
    """Titles that count: named and not the excluded one. Columns: title_id, title."""
    return tables.ms_title.filter(text_differs(F.col("name"), excluded_title, collation)).select(
        F.col("id").alias("title_id"), F.col("name").alias("title")
    )


def current_titles(
    tables: MembershipTables, *, excluded_title: str = EXCLUDED_TITLE, collation: str = BINARY
) -> DataFrame:
    """Current title grants with a named title other than the administrative one.

    The grant date plays no part. Columns: member_id, title.
    """
    titles = named_titles(tables, excluded_title, collation)
    grants = tables.ms_m_title.filter(F.col("current") == 1)
    return grants.join(titles, grants.ms_title_id == titles.title_id, "inner").select(
        "member_id", "title"
    )


def current_title_counts(
    tables: MembershipTables, excluded_title: str, collation: str
) -> DataFrame:
    """Current grants of counted titles per (member, title id). Columns: member_id, title_id, m."""
    titles = named_titles(tables, excluded_title, collation).select("title_id")
    grants = tables.ms_m_title.filter((F.col("current") == 1) & F.col("member_id").isNotNull())
    return (
        grants.join(titles, grants.ms_title_id == titles.title_id, "left_semi")
        .groupBy("member_id", F.col("ms_title_id").alias("title_id"))
        .agg(F.count(F.lit(1)).alias("m"))
    )


def _lapsed_status_counts(
    tables: MembershipTables,
    year: Column,
    lapsed_status_id: int,
    excluded_comment: str,
    collation: str,
) -> DataFrame:
    """Counted lapsed status rows per (member, lapse year). Columns: member_id, lapse, k."""
    return (
        lapsed_statuses(
            tables,
            lapsed_status_id=lapsed_status_id,
            excluded_comment=excluded_comment,
            collation=collation,
        )
        .filter(F.col("member_id").isNotNull())
        .groupBy("member_id", year.alias("lapse"))
        .agg(F.count(F.lit(1)).alias("k"))
    )


def lapsed_members(
    tables: MembershipTables,
    *,
    lapsed_status_id: int = LAPSED_STATUS_ID,
    excluded_comment: str = EXCLUDED_COMMENT,
    excluded_title: str = EXCLUDED_TITLE,
    collation: str = BINARY,
) -> DataFrame:
    """One row per (lapsed status row, current title row) pair of the same member.

    Each side is counted per member first; the joined counts are named and then expanded back
    into rows in balanced chunks. Columns: title, member_id, lapsed_on (first four characters of
    ``updated_at``).
    """
    tables.prefetch("ms_m_status", "ms_m_title", "ms_title")
    statuses = _lapsed_status_counts(
        tables, year_text(F.col("updated_at")), lapsed_status_id, excluded_comment, collation
    )
    titles = current_title_counts(tables, excluded_title, collation)
    names = named_titles(tables, excluded_title, collation)
    pairs = (
        statuses.join(titles, "member_id")
        .join(names, "title_id")
        .select(
            "title",
            "member_id",
            F.col("lapse").alias("lapsed_on"),
            (F.col("k") * F.col("m")).alias("n"),
        )
    )
    return expand_counts(pairs, "n")


def lapsed_counts(
    tables: MembershipTables,
    *,
    lapsed_status_id: int = LAPSED_STATUS_ID,
    excluded_comment: str = EXCLUDED_COMMENT,
    excluded_title: str = EXCLUDED_TITLE,
    collation: str = BINARY,
    ordered: bool = True,
) -> DataFrame:
    """Lapsed (status, title) pairs per lapse year and title name.

    ``lapsed_year`` is the first four characters of ``updated_at`` as an integer: 0 for a zero
    date, NULL when NULL. Titles sharing a name (under ``collation``) form one group, labelled with
    the byte-wise smallest stored name among the titles counted in it. Ordered by lapsed_year
    (NULL first), then title. Columns: lapsed_year, title, count.

    Both sides are counted per member on numeric keys, the pairs are added up per (year, title
    id), and only that small result is named and merged by name.
    """
    tables.prefetch("ms_m_status", "ms_m_title", "ms_title")
    statuses = _lapsed_status_counts(
        tables, year_number(F.col("updated_at")), lapsed_status_id, excluded_comment, collation
    )
    titles = current_title_counts(tables, excluded_title, collation)
    per_title_id = (
        statuses.join(titles, "member_id")
        .groupBy("lapse", "title_id")
        .agg(F.sum(F.col("k") * F.col("m")).alias("n"))
    )
    named = per_title_id.join(named_titles(tables, excluded_title, collation), "title_id")
    if collation == BINARY:
        grouped = named.groupBy(F.col("lapse").alias("lapsed_year"), "title").agg(
            F.sum("n").cast("long").alias("count")
        )
    else:
        grouped = named.groupBy(
            F.col("lapse").alias("lapsed_year"), comparison_key(F.col("title"), collation)
        ).agg(F.min("title").alias("title"), F.sum("n").cast("long").alias("count"))
    report = grouped.select(F.col("lapsed_year").cast("int"), "title", "count")
    if not ordered:
        return report
    return report.orderBy(F.asc_nulls_first("lapsed_year"), F.asc_nulls_first("title"))


def lapsed_counts_ci(tables: MembershipTables, **params) -> DataFrame:
    """``lapsed_counts`` with comments and names compared ignoring case and trailing spaces."""
    return lapsed_counts(tables, collation=LCASE_RTRIM, **params)


def _month_number(date: Column) -> Column:
    """Months counted from year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date)


def lapses_by_title_held(
    tables: MembershipTables,
    *,
    lapsed_status_id: int = LAPSED_STATUS_ID,
    excluded_comment: str = EXCLUDED_COMMENT,
) -> DataFrame:
    """Lapse events per year and the title the member held when lapsing.

    A lapse event is a status row of a known member with the lapsed status, a usable day and a
    comment other than the initial import's (current or not: this is the history, not today's
    state). The title held is that of the member's latest usable grant (latest date, then
    highest title id) on or before the lapse day; NULL when there is none or it is unnamed.
    Columns: year, title, count.

    This is an as-of join done without sorting any member's whole history in one task: events
    are first counted per (member, day); the latest grant before each month is carried in by a
    window over per-member monthly summaries (a few hundred rows per member at most); the
    latest grant earlier in the same month comes from a running maximum within each
    (member, month) partition.
    """
    tables.prefetch("members", "ms_m_status", "ms_m_title", "ms_title")
    known = tables.members.select(F.col("id").alias("member_id"))
    events = (
        tables.ms_m_status.filter(
            (F.col("ms_status_id") == lapsed_status_id)
            & text_differs(F.col("comment"), excluded_comment)
        )
        .select("member_id", usable_date(day_text(F.col("created_at"))).alias("date"))
        .filter(F.col("date").isNotNull())
        .join(known, "member_id", "left_semi")
        .groupBy("member_id", "date")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("month", _month_number(F.col("date")))
    )
    grants = (
        tables.ms_m_title.select(
            "member_id",
            usable_date(F.col("granted_on")).alias("date"),
            F.col("ms_title_id").alias("title_id"),
        )
        .filter(F.col("date").isNotNull())
        .join(known, "member_id", "left_semi")
        .withColumn("month", _month_number(F.col("date")))
    )
    grant = F.struct(F.col("date"), F.col("title_id"))

    # Latest grant of every earlier month, per (member, month holding events).
    timeline = (
        grants.groupBy("member_id", "month")
        .agg(F.max(grant).alias("last"), F.lit(False).alias("has_events"))
        .unionByName(
            events.select(
                "member_id",
                "month",
                F.lit(None).cast("struct<date:date,title_id:bigint>").alias("last"),
                F.lit(True).alias("has_events"),
            ).distinct()
        )
    )
    before = Window.partitionBy("member_id").orderBy("month").rangeBetween(
        Window.unboundedPreceding, -1
    )
    carried = (
        timeline.withColumn("carry", F.max("last").over(before))
        .filter(F.col("has_events"))
        .select("member_id", "month", "carry")
    )

    # Latest grant on or before each event day within its own month.
    rows = events.select(
        "member_id",
        "month",
        "date",
        F.lit(1).alias("kind"),
        F.lit(None).cast("long").alias("title_id"),
        "n",
    ).unionByName(
        grants.select(
            "member_id",
            "month",
            "date",
            F.lit(0).alias("kind"),
            "title_id",
            F.lit(0).cast("long").alias("n"),
        )
    )
    so_far = (
        Window.partitionBy("member_id", "month")
        .orderBy("date", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = (
        rows.withColumn("latest", F.max(F.when(F.col("kind") == 0, grant)).over(so_far))
        .filter(F.col("kind") == 1)
        .select("member_id", "month", "date", "n", "latest")
    )
    held = within.join(carried, ["member_id", "month"], "left").select(
        F.year("date").alias("year"),
        F.coalesce(F.col("latest"), F.col("carry"))["title_id"].alias("title_id"),
        "n",
    )
    names = tables.ms_title.select(F.col("id").alias("title_id"), F.col("name").alias("title"))
    return (
        held.join(names, "title_id", "left")
        .groupBy(F.col("year").cast("int").alias("year"), "title")
        .agg(F.sum("n").cast("long").alias("count"))
    )
