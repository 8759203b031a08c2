"""Command line: run the membership results or a single job against a folder of tables.

    python -m membership_analytics run TABLES OUTPUT [--as-of-year Y] [--strict] [--partitions N]
    python -m membership_analytics job NAME TABLES [--show N]

``TABLES`` holds the seven tables as ``<table>.parquet``; for ``run`` it may be the JDBC address of
the live database instead, which is then copied once and read from that copy. Outputs and checkpoints go to
``OUTPUT`` (for ``run``) or under ``spark.checkpoint.dir`` (for jobs that write).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from membership_analytics.plans import jobs
from membership_analytics.plans.report_run import IntegrityError, run_all_results, run_from_database
from membership_analytics.session import apply_recommended_settings
from membership_analytics.sources.tables import read_parquet_tables

JOB_NAMES = sorted(
    name for name in dir(jobs) if not name.startswith("_") and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="membership_analytics")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("run", help="audit, then write all four results and their JSON")
    run.add_argument("tables")
    run.add_argument("output")
    run.add_argument("--as-of-year", type=int, default=None)
    run.add_argument("--strict", action="store_true")
    run.add_argument("--partitions", type=int, default=1, help="parallel reads per large database table")
    job = commands.add_parser("job", help="run one job and print its rows")
    job.add_argument("name", choices=JOB_NAMES)
    job.add_argument("tables")
    job.add_argument("--show", type=int, default=None, help="print so many rows only")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("membership_analytics").getOrCreate()
    apply_recommended_settings(spark)
    if args.command == "run":
        try:
            options = {"as_of_year": args.as_of_year, "strict": args.strict}
            if args.tables.startswith("jdbc:"):
                documents = run_from_database(
                    spark, args.tables, args.output, partitions=args.partitions, **options
                )
            else:
                tables = read_parquet_tables(spark, args.tables)
                documents = run_all_results(tables, args.output, **options)
        except IntegrityError as err:
            print(f"refused: {err}", file=sys.stderr)
            return 2
        for row in documents.collect():
            print(row.report, row.document)
        return 0
    rows = getattr(jobs, args.name)(spark, args.tables)
    print(*rows.columns, sep="\t")
    for row in (rows if args.show is None else rows.limit(args.show)).toLocalIterator():
        print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    sys.exit(main())
