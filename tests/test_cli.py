"""The command line lists and runs jobs."""

from __future__ import annotations

import os

from ordermart import __main__ as cli


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "revenue_by_state_category_year" in names and "stream_dedup_records" in names
    assert len(names) >= 70


def test_runs_a_job_and_writes_parquet(spark, sf_small, scratch):
    out = os.path.join(scratch, "monthly")
    assert cli.main(["monthly_revenue", sf_small, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
