"""Reading and staging the membership tables."""

from membership_analytics.sources.tables import (
    MembershipTables,
    SchemaMismatch,
    broadcast_small_lookups,
    conform,
    conform_tables,
    load_tables,
    read_parquet_tables,
    table_row_counts,
)

__all__ = [
    "MembershipTables",
    "SchemaMismatch",
    "broadcast_small_lookups",
    "conform",
    "conform_tables",
    "load_tables",
    "read_parquet_tables",
    "table_row_counts",
]
