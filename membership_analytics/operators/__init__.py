"""The report operators: pure functions from ``MembershipTables`` to DataFrames."""

from membership_analytics.operators.audit import audit_summary, integrity_audit
from membership_analytics.operators.forecasts import status_forecast, status_forecast_errors
from membership_analytics.operators.history import (
    clean_history_dates,
    member_histories,
    member_ids,
    member_lookup,
    status_history,
    status_year_counts,
    title_history,
)
from membership_analytics.operators.lapses import (
    current_titles,
    lapsed_counts,
    lapsed_counts_ci,
    lapsed_members,
    lapsed_statuses,
    lapses_by_title_held,
)
from membership_analytics.operators.months import SUMMARIES, add_month_summaries, members_over_months, month_range
from membership_analytics.operators.paths import status_paths
from membership_analytics.operators.register import member_register
from membership_analytics.operators.spells import double_billed_terms, membership_spells, retention_by_joining_year
from membership_analytics.operators.terms import (
    membership_movement_by_year,
    register_reconciliation,
    subscription_counts_as_of,
)
from membership_analytics.operators.titles import (
    REPORTED_TITLES,
    oldest_title_year,
    title_catalog,
    title_progression,
    title_year_counts,
    titles_by_year,
    titles_by_year_wide,
)
from membership_analytics.operators.totals import status_change_totals
from membership_analytics.operators.versions import status_table_at, status_versions

__all__ = [
    "REPORTED_TITLES",
    "SUMMARIES",
    "add_month_summaries",
    "audit_summary",
    "clean_history_dates",
    "current_titles",
    "double_billed_terms",
    "integrity_audit",
    "lapsed_counts",
    "lapsed_counts_ci",
    "lapsed_members",
    "lapsed_statuses",
    "lapses_by_title_held",
    "member_histories",
    "member_ids",
    "member_lookup",
    "member_register",
    "members_over_months",
    "membership_movement_by_year",
    "membership_spells",
    "month_range",
    "oldest_title_year",
    "register_reconciliation",
    "retention_by_joining_year",
    "status_change_totals",
    "status_forecast",
    "status_forecast_errors",
    "status_history",
    "status_paths",
    "status_table_at",
    "status_versions",
    "status_year_counts",
    "subscription_counts_as_of",
    "title_catalog",
    "title_history",
    "title_progression",
    "title_year_counts",
    "titles_by_year",
    "titles_by_year_wide",
]
