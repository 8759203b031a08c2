"""Loading the records into clean, typed tables, and setting aside the rows that can't be trusted."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from membership_analytics.functions.dates import day_text, is_malformed_date, usable_date
from membership_analytics.functions.expand import expand_counts
from membership_analytics.functions.marks import marks_of, with_mark
from membership_analytics.sources.tables import MembershipTables


class Rules(NamedTuple):
    """How the rows of a table are checked."""

    lookup: str
    type_id: str
    dates: tuple[str, ...] = ()
    #: The first and last day of what a row covers.
    span: tuple[str, str] | None = None
    #: The key that equal rows may differ in.
    id: str | None = None
    may_repeat: bool = False


RULES = {
    "ms_m_status": Rules("ms_status", "ms_status_id", ("created_at", "updated_at")),
    "ms_m_title": Rules("ms_title", "ms_title_id", ("granted_on",)),
    "fn_m_subscription": Rules("fn_subscription", "fn_subscription_id", may_repeat=True),  # a member may hold one type twice
    "fn_m_subscription_term": Rules("fn_subscription", "fn_subscription_id", ("starts_on", "ends_on"), ("starts_on", "ends_on"), id="id"),
}


def _with_reason(rows: DataFrame, rules: Rules, lookup: DataFrame) -> DataFrame:
    """``rows`` with the first ``reason`` that a row gives by itself: an unknown type or unusable dates."""
    types = lookup.select(F.col("id").alias("known_type")).distinct()
    day = lambda c: day_text(F.col(c))
    reasons = [F.when(F.col("known_type").isNull(), "unknown_type")]
    reasons += [F.when(is_malformed_date(day(c)), "bad_date") for c in rules.dates]
    if rules.span:
        reasons.append(F.when(usable_date(day(rules.span[1])) < usable_date(day(rules.span[0])), "reversed"))
    return rows.join(types, F.col(rules.type_id) == F.col("known_type"), "left").withColumn("reason", F.coalesce(*reasons)).drop("known_type")


def suspect_marks(rows: DataFrame, rules: Rules, members: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Bitmaps of the members in ``rows`` that are not in ``members``, and of the hashes of rows that may be repeated."""
    unknown = rows.select("member_id").distinct().join(members.select(F.col("id").alias("member_id")), "member_id", "left_anti")
    if rules.may_repeat:
        return marks_of(unknown), None
    return marks_of(unknown), marks_of(rows.groupBy(_content(rows, rules).alias("content")).agg(F.count("*").alias("n")).where("n > 1").select("content"))


def _content(rows: DataFrame, rules: Rules) -> Column:
    return F.xxhash64(*[c for c in rows.columns if c != rules.id])


def split_suspects(rows: DataFrame, rules: Rules, marks: tuple[DataFrame, DataFrame | None]) -> tuple[DataFrame, DataFrame]:
    """Rows that surely have a known member and no equal row, and all others. Only these must meet other rows."""
    unknown, repeated = marks
    marked = with_mark(rows, F.col("member_id"), unknown, "perhaps_unknown")
    marked = with_mark(marked, _content(rows, rules), repeated, "perhaps_repeated") if repeated else marked.withColumn("perhaps_repeated", F.lit(False))
    suspect = F.col("perhaps_unknown") | F.col("perhaps_repeated")
    return marked.where(~suspect).select(*rows.columns), marked.where(suspect).select(*rows.columns)


def judged_rows(rows: DataFrame, rules: Rules, members: DataFrame, lookup: DataFrame) -> DataFrame:
    """``rows`` with the first ``reason`` not to trust them; NULL for clean ones.

    ``unknown_member``, ``unknown_type``, ``bad_date`` (neither a date, zero nor NULL), ``reversed`` (ends before it begins)
    and ``repeated``: of otherwise clean rows that are equal, all but one. Equal rows are counted before they meet,
    so one that is stored very often reaches no task in full.
    """
    columns = rows.columns
    known = members.select(F.col("id").alias("known_member")).distinct()

    def checked(some: DataFrame) -> DataFrame:
        joined = _with_reason(some.join(known, F.col("member_id") == F.col("known_member"), "left"), rules, lookup)
        return joined.withColumn("reason", F.when(F.col("known_member").isNull(), "unknown_member").otherwise(F.col("reason"))).drop("known_member")

    if rules.may_repeat:
        return checked(rows)
    if rules.id is None:
        counted = checked(rows.groupBy(*columns).agg(F.count("*").alias("n")))
        part = lambda reason, n: F.struct(reason.cast("string").alias("reason"), n.cast("long").alias("n"))
        whole = F.array(part(F.col("reason"), F.col("n")))
        first_and_rest = F.array(part(F.lit(None), F.lit(1)), part(F.lit("repeated"), F.col("n") - 1))
        parts = F.when(F.col("reason").isNotNull(), whole).otherwise(first_and_rest)
        return expand_counts(counted.select(*columns, F.inline(parts)), "n")
    others = [c for c in columns if c != rules.id]
    firsts = rows.groupBy(*others).agg(F.min(rules.id).alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    firsts = firsts.select(*[F.col(c).alias(f"first_{c}") for c in others], "first_id")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in others])
    marked = checked(rows.join(firsts, same, "left").select(*columns, "first_id"))
    repeated = F.when(F.col(rules.id) != F.col("first_id"), "repeated")
    return marked.withColumn("reason", F.coalesce("reason", repeated)).drop("first_id")


def _typed(rows: DataFrame, dates: tuple[str, ...]) -> DataFrame:
    """Dates as dates; zero dates as NULL."""
    return rows.withColumns({c: usable_date(day_text(F.col(c))) for c in dates}) if dates else rows


def load_clean_tables(tables: MembershipTables, terms: DataFrame, output: str) -> DataFrame:
    """Write the clean rows of each fact table to ``output/clean/TABLE`` and the others, as they came and with their
    reason, to ``output/quarantined/TABLE``. Another run replaces both.

    Returns the rows written per table and reason. Columns: source_table, reason (NULL for clean rows), count.
    """
    tables.prefetch()
    spark, counts = tables.spark, []
    for name, rules in RULES.items():
        rows = terms if name == "fn_m_subscription_term" else getattr(tables, name)
        lookup = getattr(tables, rules.lookup)
        marks = tuple(m and m.persist(StorageLevel.MEMORY_AND_DISK) for m in suspect_marks(rows, rules, tables.members))
        plain, suspects = split_suspects(rows, rules, marks)
        suspects = judged_rows(suspects, rules, tables.members, lookup).persist(StorageLevel.MEMORY_AND_DISK)
        judged = _with_reason(plain, rules, lookup).unionByName(suspects)
        clean, quarantined = f"{output}/clean/{name}", f"{output}/quarantined/{name}"
        _typed(judged.filter("reason IS NULL").drop("reason"), rules.dates).write.mode("overwrite").parquet(clean)
        judged.filter("reason IS NOT NULL").write.mode("overwrite").parquet(quarantined)
        for kept in (suspects, *filter(None, marks)):
            kept.unpersist()
        written = spark.read.parquet(clean).select(F.lit(None).cast("string").alias("reason")).union(spark.read.parquet(quarantined).select("reason"))
        counts.append(written.groupBy("reason").agg(F.count("*").alias("count")).select(F.lit(name).alias("source_table"), "reason", "count"))
    return reduce(DataFrame.union, counts)
