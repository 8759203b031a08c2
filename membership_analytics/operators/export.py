"""JSON documents of the results.

The three row results become ``{"Rows": [...]}`` with the rows in report order (``{"Rows": null}``
when empty); the titles report becomes ``{"2018": [{"Applicant": 2}, ...], ...}``. Only aggregated
results, whose size is bounded by the number of types, years and titles, are gathered into one
document. Member-level histories are written one JSON line per member instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from membership_analytics.operators.history import member_histories
from membership_analytics.operators.lapses import lapsed_counts
from membership_analytics.operators.subscriptions import (
    active_subscription_counts,
    subscription_counts,
)
from membership_analytics.operators.titles import REPORTED_TITLES, titles_by_year
from membership_analytics.sources.tables import MembershipTables

JSON_OPTIONS = {"ignoreNullFields": "false"}


def rows_document(
    report: DataFrame, fields: Sequence[tuple[str, str]], order: Sequence[Column]
) -> DataFrame:
    """One row, column ``json``: ``{"Rows": [...]}`` of ``report`` sorted by ``order``.

    ``fields`` maps each JSON key to a report column. ``order`` holds sort keys (ascending,
    NULLs first); negate a numeric key to sort it descending.
    """
    keyed = F.struct(
        F.struct(
            *[
                F.struct(k.isNotNull().alias("present"), k.alias("value")).alias(f"k{i}")
                for i, k in enumerate(order)
            ]
        ).alias("key"),
        F.struct(*[F.col(column).alias(key) for key, column in fields]).alias("row"),
    )
    rows = F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["row"])
    return report.agg(rows.alias("rows")).select(
        F.to_json(
            F.struct(F.when(F.size("rows") > 0, F.col("rows")).alias("Rows")), JSON_OPTIONS
        ).alias("json")
    )


def subscription_document(report: DataFrame) -> DataFrame:
    return rows_document(
        report,
        [("Subscription", "subscription"), ("Count", "count")],
        [F.col("subscription"), -F.col("count")],
    )


def lapsed_document(report: DataFrame) -> DataFrame:
    return rows_document(
        report,
        [("LapsedYear", "lapsed_year"), ("Subscription", "title"), ("Count", "count")],
        [F.col("lapsed_year"), F.col("title")],
    )


def titles_document(grid: DataFrame, titles: Sequence[str] = REPORTED_TITLES) -> DataFrame:
    """One row, column ``json``: each year of ``grid`` (in year order) mapped to its ordered
    one-entry objects."""
    position = F.array_position(F.array(*[F.lit(t) for t in titles]), F.col("title"))
    per_year = grid.groupBy("year").agg(
        F.array_sort(F.collect_list(F.struct(position.alias("pos"), "title", "count"))).alias(
            "cells"
        )
    )
    # Maps cannot be sorted: order years and cells first, build the one-entry maps last.
    entries = F.array_sort(F.collect_list(F.struct("year", "cells")))
    years = F.map_from_entries(
        F.transform(
            entries,
            lambda e: F.struct(
                e["year"].cast("string"),
                F.transform(e["cells"], lambda c: F.create_map(c["title"], c["count"])),
            ),
        )
    )
    return per_year.agg(years.alias("years")).select(
        F.to_json("years", JSON_OPTIONS).alias("json")
    )


def rows_json(tables: MembershipTables) -> DataFrame:
    """Three rows (report, json): both subscription results and the lapse report."""
    tables.prefetch(
        "fn_m_subscription", "fn_subscription", "ms_m_status", "ms_m_title", "ms_title"
    )
    docs = [
        ("subscription_counts", subscription_document(subscription_counts(tables, ordered=False))),
        (
            "active_subscription_counts",
            subscription_document(active_subscription_counts(tables, ordered=False)),
        ),
        ("lapsed_counts", lapsed_document(lapsed_counts(tables, ordered=False))),
    ]
    return reduce(
        DataFrame.unionByName,
        [doc.select(F.lit(name).alias("report"), "json") for name, doc in docs],
    )


def titles_by_year_json(tables: MembershipTables, *, as_of_year: int | None = None) -> DataFrame:
    """One row (json): the titles-by-year report as a year-keyed document."""
    return titles_document(titles_by_year(tables, as_of_year=as_of_year, ordered=False))


def member_documents(histories: DataFrame) -> DataFrame:
    """Columns id, json: one ``{"ID", "StatusHistory", "TitleHistory"}`` object per member."""

    def events(column: str) -> Column:
        return F.transform(
            F.col(column),
            lambda e: F.struct(
                F.date_format(e["date"], "yyyy-MM-dd").alias("Date"),
                e["year"].alias("Year"),
                e["id"].alias("ID"),
                e["name"].alias("Name"),
            ),
        )

    return histories.select(
        "id",
        F.to_json(
            F.struct(
                F.col("id").alias("ID"),
                events("status_history").alias("StatusHistory"),
                events("title_history").alias("TitleHistory"),
            ),
            JSON_OPTIONS,
        ).alias("json"),
    )


def export_member_histories(tables: MembershipTables, folder: str) -> DataFrame:
    """Write one JSON line per member to ``folder``, replacing what an earlier run wrote there.

    Returns the written documents read back, as (id, json).
    """
    spark = tables.spark
    member_documents(member_histories(tables)).select("json").write.mode("overwrite").text(folder)
    written = spark.read.text(folder)
    return written.select(
        F.get_json_object("value", "$.ID").cast("long").alias("id"), F.col("value").alias("json")
    )
