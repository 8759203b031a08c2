"""The whole reporting run: audit the tables, then compute the four results from one reading of
them, write each report's rows as a Parquet table and each report's JSON document as text.

Outputs, under ``output_folder``:

``audit_summary/``                 problems per source table and kind
``results/<report>/``              the rows of each report
``documents/report=<report>/``     the report's JSON document, one line

A rerun replaces every output instead of adding to it. In strict mode an audit with any row stops
the run before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from membership_analytics.operators.audit import audit_summary, integrity_audit
from membership_analytics.operators.export import (
    lapsed_document,
    subscription_document,
    titles_document,
)
from membership_analytics.operators.lapses import lapsed_counts
from membership_analytics.operators.subscriptions import (
    active_subscription_counts,
    subscription_counts,
)
from membership_analytics.operators.titles import titles_by_year
from membership_analytics.sources.jdbc import LIVE_TABLE_NAMES, read_jdbc_tables
from membership_analytics.sources.snapshot import read_snapshot, stage_snapshot
from membership_analytics.sources.tables import MembershipTables

RESULT_NAMES = ("subscription_counts", "active_subscription_counts", "titles_by_year", "lapsed_counts")


class IntegrityError(RuntimeError):
    """A strict run found input rows on which the results cannot be trusted."""


def run_all_results(
    tables: MembershipTables,
    output_folder: str,
    *,
    as_of_year: int | None = None,
    strict: bool = False,
    stage_folder: str | None = None,
) -> DataFrame:
    """Run the audit and the four results; return (report, document) as written.

    With ``stage_folder`` the tables are first copied there as one Parquet snapshot and every
    report reads that copy, which is how a live database source gets one consistent reading.
    """
    spark = tables.spark
    out = output_folder.rstrip("/")
    if stage_folder is not None:
        stage_snapshot(tables, stage_folder)
        tables = read_snapshot(spark, stage_folder)

    tables.prefetch()
    # The summary (a few rows per table and problem) is computed once and checkpointed; the
    # strict check reads it, and it is written only when the run may go on.
    summary = audit_summary(integrity_audit(tables)).checkpoint(eager=True)
    if strict and not summary.isEmpty():
        found = ", ".join(
            f"{r.source_table}/{r.problem}: {r['count']}" for r in summary.collect()
        )
        raise IntegrityError(f"the integrity audit found rows a strict run refuses ({found})")
    summary.write.mode("overwrite").parquet(f"{out}/audit_summary")

    built = {
        "subscription_counts": subscription_counts(tables),
        "active_subscription_counts": active_subscription_counts(tables),
        "titles_by_year": titles_by_year(tables, as_of_year=as_of_year),
        "lapsed_counts": lapsed_counts(tables),
    }
    # The four results are independent: submit them as concurrent jobs so that their stages
    # share the cluster instead of queuing one report behind another.
    def write(item: tuple[str, DataFrame]) -> None:
        name, report = item
        report.write.mode("overwrite").parquet(f"{out}/results/{name}")

    with ThreadPoolExecutor(max_workers=len(built)) as pool:
        list(pool.map(write, built.items()))
    written = {name: spark.read.parquet(f"{out}/results/{name}") for name in RESULT_NAMES}

    documents = [
        subscription_document(written["subscription_counts"]).withColumn(
            "report", F.lit("subscription_counts")
        ),
        subscription_document(written["active_subscription_counts"]).withColumn(
            "report", F.lit("active_subscription_counts")
        ),
        titles_document(written["titles_by_year"]).withColumn("report", F.lit("titles_by_year")),
        lapsed_document(written["lapsed_counts"]).withColumn("report", F.lit("lapsed_counts")),
    ]
    reduce(DataFrame.unionByName, documents).select("report", "json").write.mode(
        "overwrite"
    ).partitionBy("report").text(f"{out}/documents")
    return spark.read.text(f"{out}/documents").select(
        "report", F.col("value").alias("document")
    )


def run_from_database(
    spark: SparkSession,
    url: str,
    output_folder: str,
    *,
    stage_folder: str | None = None,
    table_names: Mapping[str, str] = LIVE_TABLE_NAMES,
    properties: Mapping[str, str] | None = None,
    partitions: int = 1,
    quote: str = "",
    as_of_year: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """The whole run on a live database: its tables are read once, into a Parquet snapshot in
    ``stage_folder`` (default: ``snapshots`` under the output), and all results come from that copy."""
    live = read_jdbc_tables(
        spark,
        url,
        table_names=table_names,
        properties=properties,
        partitions=partitions,
        quote=quote,
        broadcast_lookups=False,  # the live tables are only copied, never joined
    )
    return run_all_results(
        live,
        output_folder,
        as_of_year=as_of_year,
        strict=strict,
        stage_folder=stage_folder or f"{output_folder.rstrip('/')}/snapshots",
    )
