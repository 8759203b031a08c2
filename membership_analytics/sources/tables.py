"""Reading the seven membership tables into their declared column types.

``MembershipTables`` is the bundle every operator takes. It can be filled from Parquet folders
(``read_parquet_tables``), from a JDBC database (``read_jdbc_tables``) or from DataFrames already in
hand (``conform_tables``); each path checks the columns against the declared schema and casts them,
without dropping, merging or deduplicating a single row.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from membership_analytics.schemas import TABLE_NAMES, TABLE_SCHEMAS

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds one that cannot be cast to its type."""


class MembershipTables:
    """The seven membership tables, typed as declared in ``membership_analytics.schemas``.

    Each table is given either as a DataFrame or as a function that reads it. A table that is
    read by a function is read the first time an operator uses it and kept from then on: a job
    that needs two tables never lists the files of the other five, and every report computed
    from one bundle reads the same listing of each table's files.
    """

    def __init__(
        self,
        spark: SparkSession | None = None,
        **tables: DataFrame | Callable[[], DataFrame],
    ) -> None:
        missing = [t for t in TABLE_NAMES if t not in tables]
        unknown = [t for t in tables if t not in TABLE_NAMES]
        if missing or unknown:
            raise SchemaMismatch(f"tables missing: {missing}, unknown: {unknown}")
        self._sources = dict(tables)
        self._read: dict[str, DataFrame] = {
            t: v for t, v in tables.items() if isinstance(v, DataFrame)
        }
        # One lock per table: two threads never read the same table twice, and different
        # tables are read at the same time.
        self._locks = {t: threading.Lock() for t in TABLE_NAMES}
        self._spark = spark

    def table(self, name: str) -> DataFrame:
        """The table ``name``, read on first use."""
        if name not in self._read:
            with self._locks[name]:
                if name not in self._read:
                    self._read[name] = self._sources[name]()
        return self._read[name]

    def prefetch(self, *names: str) -> MembershipTables:
        """Read the named tables (all seven by default) at once, for jobs that need them all."""
        wanted = [n for n in (names or TABLE_NAMES) if n not in self._read]
        if wanted:
            with ThreadPoolExecutor(max_workers=len(wanted)) as pool:
                list(pool.map(self.table, wanted))
        return self

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in TABLE_NAMES]

    def replace(self, **tables: DataFrame | Callable[[], DataFrame]) -> MembershipTables:
        """A bundle with some tables swapped; the others keep their (possibly unread) source."""
        sources = {t: self._read.get(t, self._sources[t]) for t in TABLE_NAMES}
        return MembershipTables(self._spark, **{**sources, **tables})

    @property
    def spark(self) -> SparkSession:
        if self._spark is not None:
            return self._spark
        return self.table("members").sparkSession

    def __repr__(self) -> str:
        state = ", ".join(f"{t}={'read' if t in self._read else 'unread'}" for t in TABLE_NAMES)
        return f"MembershipTables({state})"


def _cast_to_declared(column: str, source: T.DataType, target: T.DataType, table: str) -> Column:
    c = F.col(f"`{column}`")
    if isinstance(target, T.StringType):
        if isinstance(source, T.StringType):
            return c
        if isinstance(source, T.DateType):
            return F.date_format(c, "yyyy-MM-dd")
        if isinstance(source, (T.TimestampType, T.TimestampNTZType)):
            return c.cast("string")  # with the fraction of a second, if there is one
        if isinstance(source, (T.CharType, T.VarcharType)):
            return c.cast("string")
    elif isinstance(target, (T.LongType, T.IntegerType)):
        if isinstance(source, _INTEGRAL):
            return c.cast(target)
        if isinstance(source, T.DecimalType) and source.scale == 0:
            return c.cast(target)
        if isinstance(source, T.BooleanType) and isinstance(target, T.IntegerType):
            # A flag stored as BIT(1) or BOOLEAN: keep it numeric, 1 or 0.
            return c.cast("int")
    raise SchemaMismatch(
        f"{table}.{column}: stored as {source.simpleString()}, "
        f"which cannot be read as {target.simpleString()}"
    )


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df`` and cast them to their declared types.

    Column names match case-insensitively. A missing column or an uncastable type raises
    ``SchemaMismatch`` before any data is read. Extra columns are ignored.
    """
    declared = TABLE_SCHEMAS[table]
    by_name = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for field in declared.fields:
        found = by_name.get(field.name.lower())
        if found is None:
            raise SchemaMismatch(f"{table}: column {field.name!r} is missing")
        expr = _cast_to_declared(found.name, found.dataType, field.dataType, table)
        out.append(expr.alias(field.name))
    return df.select(*out)


def conform_tables(frames: Mapping[str, DataFrame]) -> MembershipTables:
    """Build the bundle from DataFrames keyed by table name, conforming each one."""
    missing = [t for t in TABLE_NAMES if t not in frames]
    if missing:
        raise SchemaMismatch(f"tables missing: {', '.join(missing)}")
    return MembershipTables(**{t: conform(frames[t], t) for t in TABLE_NAMES})


def _parquet_reader(spark: SparkSession, path: str, table: str) -> Callable[[], DataFrame]:
    return lambda: conform(spark.read.parquet(path), table)


def read_parquet_tables(
    spark: SparkSession, folder: str, *, layout: str = "{folder}/{table}.parquet"
) -> MembershipTables:
    """The tables stored as Parquet at ``layout`` (a file or a folder of files per table).

    A table's files are listed and its stored schema is checked against the declared one (a
    missing or uncastable column raises ``SchemaMismatch``) when a job first uses it; tables a
    job does not use are never listed.
    """
    root = folder.rstrip("/")
    return MembershipTables(
        spark,
        **{
            t: _parquet_reader(spark, layout.format(folder=root, table=t), t)
            for t in TABLE_NAMES
        },
    )


LOOKUP_TABLES = ("fn_subscription", "ms_status", "ms_title")
MAX_BROADCAST_LOOKUP_ROWS = 100_000


def broadcast_small_lookups(
    tables: MembershipTables, *, max_rows: int = MAX_BROADCAST_LOOKUP_ROWS
) -> MembershipTables:
    """Mark each lookup table for broadcast joins once it is counted and found small.

    Parquet sources carry file sizes that let Spark broadcast the lookups on its own; a JDBC
    source has no size statistics, so without this every lookup join would shuffle all fact
    rows by their (heavily skewed) type key. The three lookups are counted in one small job, and
    only those within ``max_rows`` get the broadcast hint; a larger one is left to the planner.
    """
    counted = reduce(
        DataFrame.unionByName,
        [
            getattr(tables, name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), "rows"
            )
            for name in LOOKUP_TABLES
        ],
    )
    sizes = {r.table: r.rows for r in counted.collect()}
    hinted = {
        name: F.broadcast(getattr(tables, name))
        for name in LOOKUP_TABLES
        if sizes[name] <= max_rows
    }
    return tables.replace(**hinted)


def table_row_counts(tables: MembershipTables) -> DataFrame:
    """One row per table: its name and the number of rows read. All seven counts run as one job."""
    tables.prefetch()
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def load_tables(spark: SparkSession, folder: str) -> tuple[MembershipTables, DataFrame]:
    """Read the Parquet tables in ``folder`` and report how many rows each one holds."""
    tables = read_parquet_tables(spark, folder)
    return tables, table_row_counts(tables)
