"""Results on subscription terms: rows of ``fn_m_subscription_term``, each of which says from which
day to which day a member holds a subscription.

A term needs a valid first day written ``yyyy-MM-dd``. Its last day is either such a day too, or NULL
or ``0000-00-00`` for a term without an end; any other term is ignored. Both days belong to the term.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from membership_analytics.functions.dates import ZERO_DATE, as_of_year_column, usable_date
from membership_analytics.operators.lapses import LAPSED_STATUS_ID
from membership_analytics.operators.subscriptions import ACTIVE_STATUS_ID
from membership_analytics.sources.tables import MembershipTables


def dated_terms(terms: DataFrame) -> DataFrame:
    """Valid terms with ``first`` and ``last`` day as dates; ``last`` is NULL without an end."""
    endless = F.col("ends_on").isNull() | (F.col("ends_on") == ZERO_DATE)
    dated = terms.withColumn("first", usable_date(F.col("starts_on"))).withColumn(
        "last", usable_date(F.col("ends_on"))
    )
    return dated.filter(F.col("first").isNotNull() & (endless | F.col("last").isNotNull()))


def terms_in_force(terms: DataFrame, as_of_date: dt.date | None) -> DataFrame:
    day = F.current_date() if as_of_date is None else F.lit(as_of_date)
    return dated_terms(terms).filter((F.col("first") <= day) & (F.col("last").isNull() | (F.col("last") >= day)))


def subscription_counts_as_of(
    terms: DataFrame, subscriptions: DataFrame, *, as_of_date: dt.date | None = None
) -> DataFrame:
    """Terms in force on ``as_of_date`` (default: today) per subscription type.

    Rows are counted, not members. Types sharing a name stay apart; terms without a known type form
    one row without id and name. Columns: subscription_id, subscription, count.
    """
    per_type = terms_in_force(terms, as_of_date).groupBy("fn_subscription_id").agg(F.count("*").alias("n"))
    types = subscriptions.select(F.col("id").alias("subscription_id"), F.col("name").alias("subscription"))
    return (
        per_type.join(types, per_type.fn_subscription_id == types.subscription_id, "left")
        .groupBy("subscription_id", "subscription")
        .agg(F.sum("n").alias("count"))
    )


def membership_movement_by_year(terms: DataFrame, *, as_of_year: int | None = None) -> DataFrame:
    """Members at the start of each year, those who joined, returned or left, and members at its end.

    A member belongs to a year when a term covers its 31 December. Who belongs to a year but not to
    the one before has joined, if they belong to no earlier year, or else returned. Years run from the
    first with members to ``as_of_year`` (default: the current one), without gaps. Terms are reduced
    to distinct spans of years, then to one row per member and year, before a member's rows meet.
    Columns: year, opening, joined, returned, left_members, closing.
    """
    as_of = as_of_year_column(as_of_year)
    ends_year = (F.month("last") == 12) & (F.dayofmonth("last") == 31)
    until = F.when(F.col("last").isNull(), as_of).otherwise(F.year("last") - F.when(ends_year, 0).otherwise(1))
    spans = (
        dated_terms(terms)
        .filter(F.col("member_id").isNotNull())
        .select("member_id", F.year("first").alias("since"), F.least(until, as_of).alias("until"))
        .filter("since <= until")
        .distinct()
    )
    years = spans.select("member_id", F.explode(F.sequence("since", "until")).alias("year")).distinct()
    own = Window.partitionBy("member_id").orderBy("year")
    before, after = F.lag("year").over(own), F.lead("year").over(own)
    per_year = (
        years.select("year", before.alias("before"), after.alias("after"))
        .groupBy("year")
        .agg(
            F.count("*").alias("closing"),
            F.count_if(F.col("before").isNull()).alias("joined"),
            F.count_if(F.coalesce(F.col("before") < F.col("year") - 1, F.lit(False))).alias("returned"),
            F.count_if(F.coalesce(F.col("after") > F.col("year") + 1, F.lit(True))).alias("leaving"),
        )
    )
    # From here on there is one row per year. Years without members are filled in up to the next row.
    by_year = Window.orderBy("year")
    following = F.coalesce(F.lead("year").over(by_year) - 1, as_of)
    filled = per_year.withColumn("following", following).withColumn(
        "each", F.explode(F.sequence("year", "following"))
    )
    def counted(c: str) -> Column:
        return F.when(F.col("each") == F.col("year"), F.col(c)).otherwise(0)

    filled = filled.select(
        F.col("each").alias("year"), *[counted(c).alias(c) for c in ("closing", "joined", "returned", "leaving")]
    )
    return filled.select(
        "year",
        F.lag("closing", 1, 0).over(by_year).alias("opening"),
        "joined",
        "returned",
        F.lag("leaving", 1, 0).over(by_year).alias("left_members"),
        "closing",
    )


def register_reconciliation(
    tables: MembershipTables, terms: DataFrame, *, as_of_date: dt.date | None = None
) -> DataFrame:
    """Members whose status contradicts the subscription terms they hold on ``as_of_date`` (default: today).

    ``active_without_subscription``: an active and current status row, but no term in force.
    ``lapsed_with_subscription``: now lapsed and not active, but with a term in force.
    ``unknown_member``: a term in force for a number that the member table lacks. The first two apply to
    such numbers too. The three tables meet in one grouping by member, each reduced to a row per member
    before the shuffle. Columns: member_id, problem, terms (number in force).
    """
    tables.prefetch("members", "ms_m_status")
    status = F.col("ms_status_id")
    facts = (
        tables.ms_m_status.filter((F.col("current") == 1) & status.isin(ACTIVE_STATUS_ID, LAPSED_STATUS_ID))
        .select(
            "member_id",
            F.lit(0).alias("term"),
            F.coalesce((status == ACTIVE_STATUS_ID) & (F.col("active") == 1), F.lit(False)).alias("active"),
            (status == LAPSED_STATUS_ID).alias("lapsed"),
            F.lit(False).alias("known"),
        )
        .union(terms_in_force(terms, as_of_date).select("member_id", F.lit(1), F.lit(False), F.lit(False), F.lit(False)))
        .union(tables.members.select("id", F.lit(0), F.lit(False), F.lit(False), F.lit(True)))
        .filter(F.col("member_id").isNotNull())
    )
    members = facts.groupBy("member_id").agg(
        F.sum("term").alias("terms"), *[F.max(c).alias(c) for c in ("active", "lapsed", "known")]
    )
    problems = F.array(
        F.when(F.expr("active AND terms = 0"), F.lit("active_without_subscription")),
        F.when(F.expr("lapsed AND NOT active AND terms > 0"), F.lit("lapsed_with_subscription")),
        F.when(F.expr("NOT known AND terms > 0"), F.lit("unknown_member")),
    )
    return members.select("member_id", F.explode(F.array_compact(problems)).alias("problem"), "terms")
