"""The scheduled end-to-end refresh: every stage runs, and a rerun over the
same lake ingests nothing twice."""

from __future__ import annotations

import tempfile

from fleetlake.plans import refresh


def test_refresh_rerun_adds_nothing(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-")
    first = {r.step: r.row_count for r in refresh.daily_refresh(spark, sf0001, out_dir=out).collect()}
    topic_rows = spark.read.parquet(f"{sf0001}/topic_records.parquet").count()
    assert first["bronze"] == topic_rows
    assert set(first) == {"bronze", "silver", "gold_operational_stats", "gold_spatial_heatmap", "model_training_rows"}
    silver = spark.read.parquet(f"{out}/silver")
    assert silver.count() == silver.dropDuplicates(["vehicle_id", "signal_timestamp"]).count()
    second = {r.step: r.row_count for r in refresh.daily_refresh(spark, sf0001, out_dir=out).collect()}
    assert second == first
    runs = spark.read.parquet(f"{out}/models/runs").count()
    assert runs == 2
    # A day without pings empties gold and leaves the model as it is.
    empty = {r.step: r.row_count for r in refresh.daily_refresh(spark, sf0001, day="2020-01-01", out_dir=out).collect()}
    assert empty["silver"] == first["silver"]
    assert empty["gold_operational_stats"] == empty["gold_spatial_heatmap"] == empty["model_training_rows"] == 0
    assert spark.read.parquet(f"{out}/models/runs").count() == 2
