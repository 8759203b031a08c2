"""The whole reporting run: four documents from one reading, replaced on rerun, strict refusal."""

from __future__ import annotations

import json
import os

import pytest
from membership_analytics.operators import export
from membership_analytics.plans.report_run import IntegrityError, run_all_results
from membership_analytics.sources.snapshot import read_snapshot
from tests.fixtures import AS_OF_YEAR, GOLDEN_ROWS, build_tables


def test_strict_run_refuses_bad_rows_and_writes_nothing(spark, scratch):
    tables = build_tables(spark, fn_m_subscription=GOLDEN_ROWS["fn_m_subscription"] + [(1, 77)])
    target = os.path.join(scratch, "out")
    with pytest.raises(IntegrityError):
        run_all_results(tables, target, as_of_year=AS_OF_YEAR, strict=True)
    assert not os.path.exists(target)
    docs = {r.report: json.loads(r.document) for r in run_all_results(tables, target, as_of_year=AS_OF_YEAR).collect()}
    assert docs["subscription_counts"]["Rows"][0] == {"Subscription": None, "Count": 1}


def test_member_histories_export_replaces_folder(spark, tables_sf0001, scratch):
    for _ in range(2):
        written = export.export_member_histories(tables_sf0001, scratch)
    rows = written.collect()
    assert len(rows) == tables_sf0001.members.count()
    doc = json.loads(rows[0].json)
    assert set(doc) == {"ID", "StatusHistory", "TitleHistory"} and doc["ID"] == rows[0].id
    for event in doc["StatusHistory"]:
        assert set(event) == {"Date", "Year", "ID", "Name"} and len(event["Date"]) == 10


def test_run_from_a_staged_copy_gives_the_same_documents(spark, scratch):
    tables = build_tables(spark)
    direct = {
        r.report: json.loads(r.document)
        for r in run_all_results(tables, f"{scratch}/direct", as_of_year=AS_OF_YEAR).collect()
    }
    staged = {
        r.report: json.loads(r.document)
        for r in run_all_results(
            tables, f"{scratch}/staged", as_of_year=AS_OF_YEAR, stage_folder=f"{scratch}/copy"
        ).collect()
    }
    assert staged == direct
    assert read_snapshot(spark, f"{scratch}/copy").ms_m_status.count() == len(GOLDEN_ROWS["ms_m_status"])
