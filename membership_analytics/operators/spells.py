"""Results on how subscription terms of one member follow and overlap each other.

Terms are those of ``operators.terms`` that name a member and don't end before they begin.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from membership_analytics.operators.terms import dated_terms

#: The day number that stands for the end of terms without one, later than any date.
NEVER = 2**31 - 2


def _days(terms: DataFrame, *keys: str) -> DataFrame:
    """Terms with all ``keys``, with ``first`` and ``last`` as day numbers; ``last`` may be ``NEVER``."""
    return (
        dated_terms(terms)
        .dropna(subset=list(keys))
        .withColumn("first", F.unix_date("first"))
        .withColumn("last", F.coalesce(F.unix_date("last"), F.lit(NEVER)))
        .filter("first <= last")
    )


def _date(day: Column) -> Column:
    return F.when(day != NEVER, F.date_from_unix_date(day))


def membership_spells(terms: DataFrame) -> DataFrame:
    """Each member's continuous spells of membership, over terms of all types.

    Terms belong to one spell when they overlap or follow on the very next day. Terms are reduced to one row per
    member and first day before a member's rows are put in order, so even a member with a large share of all
    terms has no more rows there than there are days. Columns: member_id, spell (from 1, in order of time), starts_on,
    ends_on (NULL if the spell has no end), terms.
    """
    own = Window.partitionBy("member_id").orderBy("first")
    covered = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    begins = covered.isNull() | (F.col("first") - 1 > covered)
    return (
        _days(terms, "member_id")
        .groupBy("member_id", "first")
        .agg(F.max("last").alias("last"), F.count("*").alias("terms"))
        .withColumn("begins", begins.cast("int"))
        .withColumn("spell", F.sum("begins").over(own).cast("int"))
        .groupBy("member_id", "spell")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("terms").alias("terms"))
        .select("member_id", "spell", _date(F.col("first")).alias("starts_on"), _date(F.col("last")).alias("ends_on"), "terms")
    )


def double_billed_terms(terms: DataFrame) -> DataFrame:
    """Terms that share days with another term of the same member and type.

    Terms are counted per day on which one begins or has ended, and these counts are summed up over time. What
    a term needs is then found at its own two days, so overlapping terms are never paired, and a
    member with a large share of all terms is spread over tasks by day. Columns: id, member_id,
    fn_subscription_id, overlaps (number of other terms), first_day (first day covered twice), double_days (days covered twice, NULL
    if without end).
    """
    keys = ["member_id", "fn_subscription_id"]
    spans = _days(terms, *keys).select("id", *keys, "first", (F.col("last") + 1).alias("after"))
    own = Window.partitionBy(*keys).orderBy("day")
    before = own.rowsBetween(Window.unboundedPreceding, -1)
    onwards = own.rowsBetween(0, Window.unboundedFollowing)
    twice = F.col("held") > 1

    def counted(day: str, begun: int) -> Column:
        return F.struct(F.col(day).alias("day"), F.lit(begun).alias("begun"), F.lit(1 - begun).alias("ended"))

    days = (
        spans.select(*keys, F.inline(F.array(counted("first", 1), counted("after", 0))))
        .groupBy(*keys, "day")
        .agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
        .withColumn("held", F.sum(F.col("begun") - F.col("ended")).over(own))
        .withColumn("length", F.lead("day").over(own) - F.col("day"))
        .select(
            *keys,
            "day",
            F.coalesce(F.sum("begun").over(before), F.lit(0)).alias("begun_before"),
            F.sum("ended").over(own).alias("ended_by"),
            F.coalesce(F.sum(F.when(twice, F.col("length").cast("long")).otherwise(0)).over(before), F.lit(0)).alias("double_before"),
            F.min(F.when(twice, F.col("day"))).over(onwards).alias("next_double"),
        )
    )
    at_first = days.select(*keys, F.col("day").alias("first"), "ended_by", "next_double", F.col("double_before").alias("double_by_first"))
    at_end = days.select(*keys, F.col("day").alias("after"), "begun_before", "double_before")
    double_days = F.col("double_before") - F.col("double_by_first")
    return (
        spans.join(at_first, [*keys, "first"])
        .join(at_end, [*keys, "after"])
        .withColumn("overlaps", F.col("begun_before") - F.col("ended_by") - 1)
        .filter("overlaps > 0")
        .select("id", *keys, "overlaps", F.date_from_unix_date("next_double").alias("first_day"), F.when(double_days < NEVER // 2, double_days).alias("double_days"))
    )


def retention_by_joining_year(terms: DataFrame, *, as_of_date: dt.date | None = None) -> DataFrame:
    """The share of those who joined in a year that is still kept one, two and more years later.

    Only first spells count. A member counts at an anniversary of joining if it is not after ``as_of_date``
    (default: today) and they were kept at the one before; so members of short standing are not taken for
    lost. ``retention`` multiplies the shares kept up to each anniversary. Members are first counted per
    joining year and number of anniversaries. Columns: joining_year, anniversary, at_risk, kept, retention.
    """
    as_of = F.current_date() if as_of_date is None else F.lit(as_of_date)
    # Someone who joined on 29 February has the anniversary on 28 February in other years, as months are counted here.
    years = lambda day: F.floor(F.months_between(day, "starts_on") / 12).cast("int")
    passed = years(as_of)
    kept = F.coalesce(F.least(passed, years(F.col("ends_on"))), passed)
    counted = (
        membership_spells(terms)
        .filter("spell = 1")
        .groupBy(F.year("starts_on").alias("joining_year"), passed.alias("passed"), kept.alias("kept_until"))
        .agg(F.count("*").alias("members"))
        .filter("passed > 0")
    )
    each = counted.withColumn("anniversary", F.explode(F.sequence(F.lit(1), F.least("passed", F.col("kept_until") + 1))))
    upto = Window.partitionBy("joining_year").orderBy("anniversary")
    return (
        each.groupBy("joining_year", "anniversary")
        .agg(F.sum("members").alias("at_risk"), F.sum(F.when(F.col("anniversary") <= F.col("kept_until"), F.col("members")).otherwise(0)).alias("kept"))
        .withColumn("retention", F.product(F.col("kept") / F.col("at_risk")).over(upto))
    )
