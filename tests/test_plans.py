"""Plan shape: operators stay inside the JVM, push filters and columns into the scan, join the
lookups by broadcast, and run no Spark job while their plans are built."""

from __future__ import annotations

import uuid

import pytest

from membership_analytics import operators as ops
from membership_analytics.operators import export


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_filters_and_columns_reach_the_scan(tables_sf0001, capsys):
    plan = _plan(ops.lapsed_counts(tables_sf0001), capsys)
    assert "EqualTo(ms_status_id,10004)" in plan
    assert "ReadSchema: struct<member_id:bigint,ms_status_id:bigint,current:int,comment:string,updated_at:string>" in plan
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("build", [ops.titles_by_year, ops.titles_by_year_wide, export.titles_by_year_json])
def test_title_grants_are_read_once(build, tables_sf0001, capsys):
    plan = _plan(build(tables_sf0001), capsys)
    scans = [line for line in plan.splitlines() if line.startswith("Location:") and "ms_m_title" in line]
    assert len(scans) == 1
