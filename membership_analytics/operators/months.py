"""How many different members the society had over any span of months, from one small summary per month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from membership_analytics.operators.terms import dated_terms
from membership_analytics.storage import read_parquet_or_empty

#: Two to this power counters per summary (16 KB) estimate distinct members to within about 1 %.
COUNTERS = 14
SUMMARIES = T.StructType([T.StructField("month", T.DateType()), T.StructField("members", T.BinaryType())])


def month_range(spark, first_month: dt.date | None = None, last_month: dt.date | None = None) -> DataFrame:
    """First days of all months between two (default: the 120 up to the last full one). Column: month."""
    last = F.add_months(F.trunc(F.current_date(), "month"), -1) if last_month is None else F.trunc(F.lit(last_month), "month")
    first = F.add_months(last, -119) if first_month is None else F.trunc(F.lit(first_month), "month")
    return spark.range(1).filter(first <= last).select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))


def add_month_summaries(terms: DataFrame, table: str, months: DataFrame) -> None:
    """Write a summary of the members of each of the ``months`` that ``table`` lacks; the others stay as they are.

    A member belongs to a month when a term covers a day of it. A summary's size doesn't grow with the members.
    """
    spark = terms.sparkSession
    wanted = months.join(read_parquet_or_empty(spark, table, SUMMARIES), "month", "left_anti")
    bounds = wanted.agg(F.min("month").alias("since"), F.max("month").alias("until"))
    if bounds.first().since is None:
        return
    month = lambda c: F.trunc(c, "month")
    covered = (
        dated_terms(terms)
        .filter(F.col("member_id").isNotNull() & (F.col("last").isNull() | (F.col("first") <= F.col("last"))))
        .crossJoin(F.broadcast(bounds))
        .select("member_id", F.greatest(month("first"), "since").alias("since"), F.least(month("last"), "until").alias("until"))
        .filter("since <= until")
        .distinct()
        .select("member_id", F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    summaries = covered.groupBy("month").agg(F.hll_sketch_agg("member_id", COUNTERS).alias("members"))
    wanted.join(summaries, "month", "left").write.mode("append").parquet(table)


def members_over_months(summaries: DataFrame, months: DataFrame) -> DataFrame:
    """Distinct members of every span of ``months``, estimated from the stored summaries alone.

    Columns: from_month, to_month, members.
    """
    chosen = summaries.join(months, "month", "left_semi")
    spans = months.select(F.col("month").alias("from_month")).join(F.broadcast(chosen), F.col("from_month") <= F.col("month"))
    upto = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    union = F.hll_union_agg("members").over(upto)
    return spans.select("from_month", F.col("month").alias("to_month"), F.coalesce(F.hll_sketch_estimate(union), F.lit(0)).alias("members"))
