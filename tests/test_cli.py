"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from fleetlake.__main__ import jobs, main
from fleetlake.plans import gold


def test_jobs_are_discovered():
    found = jobs()
    assert {"silver_rebuild", "gold_operational_stats", "busiest_lines", "daily_refresh", "vehicle_jumps"} <= set(found)
    assert "train_density_model" not in found


def test_runs_a_job(spark, sf0001, capsys):
    main(["line_hour_stats_exact", sf0001, "--day", "2025-11-20"])
    printed = capsys.readouterr().out.strip().splitlines()[-1]
    assert int(printed) == gold.line_hour_stats_exact(spark, sf0001, day="2025-11-20").count()
