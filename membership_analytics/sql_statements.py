"""SQL statements of the queries: for each query whose result plain SQL can state, a DuckDB-dialect
statement over the stored tables (registered as views under their own names) that returns the
same rows.

The statements live as ``.sql`` files next to the module that implements the query. They are a
second, independent statement of what each report means and are used to check the Spark
operators; they are not executed by the library itself.
"""

from __future__ import annotations

from importlib import resources

# Query name -> subpackage holding its .sql file.
_LOCATIONS = {
    "load_tables": "sources",
    "status_snapshot_incremental": "sources",
    "labelled_subscriptions": "operators",
    "subscription_counts": "operators",
    "active_members": "operators",
    "active_subscriptions": "operators",
    "active_subscription_counts": "operators",
    "lapsed_statuses": "operators",
    "current_titles": "operators",
    "lapsed_members": "operators",
    "lapsed_counts": "operators",
    "lapsed_counts_ci": "operators",
    "member_ids": "operators",
    "title_catalog": "operators",
    "clean_history_dates": "operators",
    "status_history": "operators",
    "title_history": "operators",
    "member_histories": "operators",
    "member_lookup": "operators",
    "status_year_counts": "operators",
    "title_year_counts": "operators",
    "oldest_title_year": "operators",
    "titles_by_year": "operators",
    "integrity_audit": "operators",
    "rows_json": "operators",
    "titles_by_year_json": "operators",
    "member_histories_export": "operators",
    "lapses_by_title_held": "operators",
    "current_status_counts": "operators",
    "reinstatements_by_year": "operators",
    "subscriptions_by_title": "operators",
    "statuses_after_lapse": "operators",
    "subscription_counts_as_of": "operators",
    "membership_movement_by_year": "operators",
    "register_reconciliation": "operators",
    "status_counts_by_year_end": "operators",
    "title_progression": "operators",
    "status_changes_merge": "streaming",
    "lapse_watch_stream": "streaming",
    "clean_tables_load": "sources",
    "membership_spells": "operators",
    "double_billed_terms": "operators",
    "status_versions": "operators",
    "status_change_totals": "operators",
    "member_register": "operators",
}

# Statements written over other queries' results, which are inlined as named subqueries.
DERIVED = {
    "audit_summary": ("operators", ("integrity_audit",)),
    "titles_by_year_wide": ("operators", ("titles_by_year",)),
    "retention_by_joining_year": ("operators", ("membership_spells",)),
    "membership_report_run": ("plans", ("rows_json", "titles_by_year_json")),
}


def names() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return [*_LOCATIONS, *DERIVED]


def _read(package: str, name: str) -> str:
    path = resources.files(f"membership_analytics.{package}").joinpath(f"{name}.sql")
    return path.read_text(encoding="utf-8")


def statement(name: str) -> str:
    """The SQL statement of query ``name``, reading the stored tables only."""
    if name in _LOCATIONS:
        return _read(_LOCATIONS[name], name)
    package, bases = DERIVED[name]
    inlined = ",\n".join(f"{b} AS (\n{_read(_LOCATIONS[b], b)}\n)" for b in bases)
    return f"WITH {inlined}\n{_read(package, name)}"
