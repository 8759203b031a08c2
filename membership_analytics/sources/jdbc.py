"""Reading the membership tables from the live database over JDBC.

Large tables are read in parallel by ranges of an integer column (``member_id`` for the fact
tables, ``id`` for members); Spark's range predicates give the lowest range the rows whose column
is NULL as well, so every row is read exactly once. The lookups are read whole.

Zero dates: MySQL drivers turn ``0000-00-00`` into NULL or an error unless the column is read as
text, and ``TINYINT(1)`` flags into booleans. For MySQL and MariaDB addresses date columns are
therefore selected as text and flags kept numeric by default; for another database that needs it,
pass a ``text_expression`` such as ``"CAST({column} AS CHAR)"``.

Table names: ``table_names`` says what the database calls a table, where it differs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from membership_analytics.schemas import TABLE_SCHEMAS
from membership_analytics.sources.tables import (
    MembershipTables,
    broadcast_small_lookups,
    conform_tables,
)

# Column each large table is split on, and the tables read whole.
RANGE_COLUMNS = {
    "members": "id",
    "fn_m_subscription": "member_id",
    "ms_m_status": "member_id",
    "ms_m_title": "member_id",
}
DATE_COLUMNS = {"created_at", "updated_at", "granted_on"}

# What the live membership database calls its tables, where that differs from the names used here.
LIVE_TABLE_NAMES = {"members": "member"}

MYSQL_TEXT = "CAST({column} AS CHAR)"


def _is_mysql(url: str) -> bool:
    return url.lower().startswith(("jdbc:mysql:", "jdbc:mariadb:"))


def table_source(
    table: str, *, stored_as: str | None = None, quote: str = "", text_expression: str | None = None
) -> str:
    """What to read for ``table``: its name in the database, or a query that selects dates as text."""
    stored_as = stored_as or table
    if text_expression is None:
        return stored_as
    columns = []
    for field in TABLE_SCHEMAS[table].fields:
        name = f"{quote}{field.name}{quote}"
        if field.name in DATE_COLUMNS:
            columns.append(f"{text_expression.format(column=name)} AS {name}")
        else:
            columns.append(name)
    return f"(SELECT {', '.join(columns)} FROM {stored_as}) AS {table}_src"


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    stored_as: str | None = None,
    properties: Mapping[str, str] | None = None,
    partitions: int = 1,
    quote: str = "",
    text_expression: str | None = None,
) -> DataFrame:
    """Read one membership table, in ``partitions`` parallel ranges when it is a large one."""
    props = dict(properties or {})
    if _is_mysql(url):
        props.setdefault("tinyInt1isBit", "false")
        text_expression = text_expression or MYSQL_TEXT
    stored_as = stored_as or table
    source = table_source(table, stored_as=stored_as, quote=quote, text_expression=text_expression)
    column = RANGE_COLUMNS.get(table)
    if column is None or partitions <= 1:
        return spark.read.jdbc(url, source, properties=props)
    quoted = f"{quote}{column}{quote}"
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {stored_as}) AS {table}_bounds",
        properties=props,
    ).first()
    low, high = bounds[0], bounds[1]
    if low is None:
        return spark.read.jdbc(url, source, properties=props)
    return spark.read.jdbc(
        url,
        source,
        column=quoted,
        lowerBound=int(low),
        upperBound=int(high) + 1,
        numPartitions=partitions,
        properties=props,
    )


def read_jdbc_tables(
    spark: SparkSession,
    url: str,
    *,
    table_names: Mapping[str, str] | None = None,
    properties: Mapping[str, str] | None = None,
    partitions: int = 1,
    quote: str = "",
    text_expression: str | None = None,
    broadcast_lookups: bool = True,
) -> MembershipTables:
    """Read all seven tables and conform them to their declared types.

    The database gives no table sizes to Spark, so by default the lookups are counted once
    and marked for broadcast when small (see ``broadcast_small_lookups``).
    """
    frames = {
        t: read_jdbc_table(
            spark,
            url,
            t,
            stored_as=(table_names or {}).get(t),
            properties=properties,
            partitions=partitions,
            quote=quote,
            text_expression=text_expression,
        )
        for t in TABLE_SCHEMAS
    }
    tables = conform_tables(frames)
    return broadcast_small_lookups(tables) if broadcast_lookups else tables
