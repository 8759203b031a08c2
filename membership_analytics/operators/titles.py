"""The titles-by-year report: how many grants of each listed title were made in each year, from
the first year any title was granted to the reporting year, with empty cells filled with zeros.

Grants are counted, not members, and titles match the list byte-exactly. An unlisted title can set
the first year; grants after the reporting year are not shown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from membership_analytics.functions.dates import as_of_year_column, usable_date
from membership_analytics.operators.history import clean_history_dates, count_per_year_and_name
from membership_analytics.sources.tables import MembershipTables

# The membership grades shown by the report, in the order of its columns.
REPORTED_TITLES: tuple[str, ...] = (
    "Applicant",
    "Affiliate",
    "Associate",
    "Fellow",
    "Fellow & Life",
    "Ordinary",
    "Life",
)


def title_catalog(tables: MembershipTables) -> DataFrame:
    """Every title with its id and name, as stored. Columns: id, name."""
    return tables.ms_title.select("id", "name")


def title_year_counts(tables: MembershipTables) -> DataFrame:
    """Title grants of known members per year and title name, for every pair that has any.

    Grants are first counted per (member, year, title id) so that a very busy member reaches the
    membership semi-join as a handful of rows. Ids sharing a name merge; NULL and unknown ids form
    the NULL group. Columns: year, title, count.
    """
    tables.prefetch("members", "ms_m_title", "ms_title")
    per_member = (
        tables.ms_m_title.select(
            "member_id", "ms_title_id", F.year(usable_date(F.col("granted_on"))).alias("year")
        )
        .filter(F.col("year").isNotNull())
        .groupBy("member_id", "year", "ms_title_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(tables.members.select(F.col("id").alias("member_id")), "member_id", "left_semi")
    )
    return count_per_year_and_name(per_member, tables.ms_title, "ms_title_id", "title")


def _first_year(counts: DataFrame, as_of_year: int | None) -> DataFrame:
    as_of = as_of_year_column(as_of_year)
    return counts.agg(F.min("year").alias("first")).select(
        F.least(F.coalesce(F.col("first"), as_of), as_of).cast("int").alias("year"),
        as_of.alias("as_of_year"),
    )


def oldest_title_year(tables: MembershipTables, *, as_of_year: int | None = None) -> DataFrame:
    """One row: the earliest grant year of any title, never later than ``as_of_year``.

    With no usable grant it is ``as_of_year`` (default: the current year). Column: year.
    """
    return _first_year(title_year_counts(tables), as_of_year).select("year")


def titles_by_year(
    tables: MembershipTables,
    *,
    titles: Sequence[str] = REPORTED_TITLES,
    as_of_year: int | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Grants per (year, listed title) from the first grant year to ``as_of_year``, zeros included.

    The grants are read and counted once: ``title_year_counts`` is gathered into one row that holds
    the first year and a map of the listed cells (at most years times listed titles), and the year
    by title grid is generated from that row. Ordered by year, then list position. Columns: year,
    title, count.
    """
    as_of = as_of_year_column(as_of_year)
    listed = F.col("title").isin(*titles) & (F.col("year") <= as_of)
    cell = F.struct(_cell(F.col("year"), F.col("title")).alias("cell"), F.col("count"))
    gathered = title_year_counts(tables).agg(
        F.min("year").alias("first"),
        F.map_from_entries(F.collect_list(F.when(listed, cell))).alias("counts"),
    )
    first = F.least(F.coalesce("first", as_of), as_of).cast("int")
    cells = gathered.select(F.explode(F.sequence(first, as_of)).alias("year"), "counts").select(
        "year", "counts", F.posexplode(F.array(*[F.lit(t) for t in titles])).alias("pos", "title")
    )
    found = F.try_element_at("counts", _cell(F.col("year"), F.col("title")))
    cells = cells.select("year", "pos", "title", F.coalesce(found, F.lit(0)).alias("count"))
    if ordered:
        cells = cells.orderBy("year", "pos")
    return cells.select(F.col("year").cast("int"), "title", F.col("count").cast("long"))


def _cell(year: Column, title: Column) -> Column:
    """A text that names one cell of the grid."""
    return F.concat_ws(" ", year.cast("string"), title)


def titles_by_year_wide(
    tables: MembershipTables,
    *,
    titles: Sequence[str] = REPORTED_TITLES,
    as_of_year: int | None = None,
) -> DataFrame:
    """The same report with one row per year and one column per listed title."""
    long = titles_by_year(tables, titles=titles, as_of_year=as_of_year, ordered=False)
    return long.groupBy("year").pivot("title", list(titles)).agg(F.sum("count")).orderBy("year")


def title_progression(tables: MembershipTables) -> DataFrame:
    """How many members move from one title to another, and how long they take.

    A member's date for a title is that of its earliest grant; titles are told apart by name. Each pair
    of titles counts the members whose date for ``from_title`` is before that for ``to_title``. Grants
    are reduced to one row per member and title before a member's titles meet, and members to one row
    per pair and number of days before the median. Columns: from_title, to_title, members, share (of the
    members ever granted ``from_title``), median_days.
    """
    tables.prefetch("members", "ms_m_title", "ms_title")
    names = tables.ms_title.filter(F.col("name").isNotNull()).select(F.col("id").alias("ms_title_id"), "name")
    held = (
        clean_history_dates(tables)
        .join(names, "ms_title_id")
        .groupBy("member_id", "name")
        .agg(F.min("date").alias("date"))
        .join(tables.members.select(F.col("id").alias("member_id")), "member_id", "left_semi")
        .groupBy("member_id")
        .agg(F.collect_list(F.struct("name", "date")).alias("titles"))
    )
    pairs = held.select("titles", F.inline("titles").alias("from_title", "since")).select(
        "from_title", "since", F.inline("titles").alias("to_title", "date")
    )
    same = F.col("from_title") == F.col("to_title")  # stands for all members with the title
    per_day = (
        pairs.filter(same | (F.col("since") < F.col("date")))
        .groupBy("from_title", "to_title", F.date_diff("date", "since").alias("days"))
        .agg(F.count("*").alias("n"))
    )
    moves = per_day.groupBy("from_title", "to_title").agg(
        F.sum("n").alias("members"), F.percentile("days", 0.5, F.col("n")).alias("median_days")
    )
    holders = F.max(F.when(same, F.col("members"))).over(Window.partitionBy("from_title"))
    return (
        moves.withColumn("share", F.col("members") / holders)
        .filter(~same)
        .select("from_title", "to_title", "members", "share", "median_days")
    )
