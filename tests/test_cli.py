"""The command line runs a job and the full reporting run."""

from __future__ import annotations

import json

from membership_analytics.__main__ import JOB_NAMES, main


def test_job_names_cover_the_results():
    for name in ("subscription_counts", "lapsed_counts", "titles_by_year", "integrity_audit"):
        assert name in JOB_NAMES


def test_job_and_run(spark, sf0001, scratch, capsys):
    assert main(["job", "subscription_counts", sf0001, "--show", "3"]) == 0
    assert "subscription" in capsys.readouterr().out
    assert main(["run", sf0001, scratch, "--as-of-year", "2020"]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert {line.split(" ", 1)[0] for line in printed} == {
        "subscription_counts",
        "active_subscription_counts",
        "titles_by_year",
        "lapsed_counts",
    }
    assert main(["run", sf0001, scratch + "/strict", "--strict"]) == 2
    grid = spark.read.parquet(f"{scratch}/results/titles_by_year")
    assert grid.agg({"year": "max"}).first()[0] == 2020
    doc = spark.read.text(f"{scratch}/documents/report=titles_by_year").first().value
    assert list(json.loads(doc))[-1] == "2020"
