"""Membership analytics on Spark: subscription, title and lapse results over the records of a
membership society, built from composable DataFrame operators."""

from membership_analytics.sources.tables import MembershipTables, read_parquet_tables

__all__ = ["MembershipTables", "read_parquet_tables"]
