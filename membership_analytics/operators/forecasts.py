"""How many members will stand in each status in coming years, if they keep moving as they did."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from membership_analytics.functions.dates import as_of_year_column
from membership_analytics.operators.statuses import yearly_statuses
from membership_analytics.sources.tables import MembershipTables

FORECAST = "year int, status string, members double"


def _moves(tables: MembershipTables, as_of_year: int) -> tuple[dict, dict]:
    """Members per status at the end of ``as_of_year``, and how often members of one status at the end of a
    year stood in another, or the same, at the end of the next.

    Only the counts per pair of statuses reach the driver, as many as the status table has names, squared.
    """
    own = Window.partitionBy("member_id").orderBy("year")
    spans = yearly_statuses(tables, F.lit(as_of_year)).select(
        F.col("status_id").alias("from_id"), F.lead("status_id").over(own).alias("to_id"), "year", F.lead("year").over(own).alias("next_year")
    )
    counts = spans.groupBy("from_id", "to_id", F.col("next_year").isNull().alias("last")).agg(
        F.count("*").alias("members"), F.sum(F.coalesce(F.col("next_year") - 1, F.lit(as_of_year)) - F.col("year")).alias("stays")
    )
    names = tables.ms_status.select("id", "name")
    named = counts.join(names.toDF("from_id", "status"), "from_id", "left").join(names.toDF("to_id", "next_status"), "to_id", "left")
    standing, moved = defaultdict(int), defaultdict(lambda: defaultdict(int))
    for row in named.groupBy("status", "next_status", "last").agg(F.sum("members").alias("members"), F.sum("stays").alias("stays")).collect():
        moved[row.status][row.status] += row.stays
        if row["last"]:
            standing[row.status] += row.members
        else:
            moved[row.status][row.next_status] += row.members
    return standing, moved


def status_forecast(tables: MembershipTables, *, as_of_year: int | None = None, years: int = 5) -> DataFrame:
    """Members per status at the end of each of the ``years`` after ``as_of_year`` (default: the last full one).

    Every year, the members of a status spread over all statuses by the shares in which members did so from one
    year's end to the next, over all years up to ``as_of_year``. New members are not forecast. NULL, unknown
    and unnamed statuses are one. Columns: year, status, members.
    """
    tables.prefetch("members", "ms_m_status", "ms_status")
    if as_of_year is None:
        as_of_year = tables.spark.range(1).select(as_of_year_column(None)).first()[0] - 1
    members, moved = _moves(tables, as_of_year)
    forecast = []
    for year in range(as_of_year + 1, as_of_year + years + 1):
        coming = defaultdict(float)
        for status, number in members.items():
            shares = {to: n for to, n in moved[status].items() if n} or {status: 1}
            for to, n in shares.items():
                coming[to] += number * n / sum(shares.values())
        members = coming
        forecast += [(year, status, float(number)) for status, number in members.items() if number > 0]
    return tables.spark.createDataFrame(forecast, FORECAST)


def status_forecast_errors(tables: MembershipTables, *, year: int | None = None) -> DataFrame:
    """How far a forecast made one year earlier is off for ``year`` (default: the last full one).

    Columns: status, forecast, members (there really were, new ones included), error (forecast less members).
    """
    if year is None:
        year = tables.spark.range(1).select(as_of_year_column(None)).first()[0] - 1
    forecast = status_forecast(tables, as_of_year=year - 1, years=1).select("status", F.col("members").alias("forecast"))
    counted = tables.spark.createDataFrame(list(_moves(tables, year)[0].items()), "status string, members long")
    both = forecast.select("status", "forecast", F.lit(0).alias("members")).union(counted.select("status", F.lit(0.0), "members"))
    sums = both.groupBy("status").agg(F.sum("forecast").alias("forecast"), F.sum("members").alias("members"))
    return sums.withColumn("error", F.col("forecast") - F.col("members"))
