"""Density model: learning on a planted signal, split laws, metric formulas,
and that a reloaded model predicts exactly what the saved one did."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import model as density
from fleetlake.plans import training


def _planted_heatmap(spark):
    # Made-up heatmap: a 10 x 10 grid over 24 hours with density 5, 20 more in
    # the central 4 x 4 cells, 10 more in rush hours, and parked fleets at 200.
    rows = []
    for i in range(10):
        for j in range(10):
            for h in range(24):
                density_value = 5 + (20 if 3 <= i <= 6 and 3 <= j <= 6 else 0) + (10 if h in (7, 8, 9, 16, 17, 18) else 0)
                rows.append((52.2 + i * 0.001, 21.0 + j * 0.001, h, density_value, 1))
    rows += [(52.3, 21.1, h, 200, 1) for h in range(3)]
    return spark.createDataFrame(rows, "grid_lat double, grid_lon double, hour_of_day int, traffic_density bigint, distinct_lines_count bigint")


def test_model_learns_planted_signal(spark):
    training_rows = density.training_frame(_planted_heatmap(spark))
    assert training_rows.filter(F.col("label") >= 50).count() == 0
    train, test = density.train_test_split(training_rows)
    result = density.tune(train, num_trees=(20,), max_depth=(10,))
    scores = density.evaluate(density.predict(result.model, test)).first()
    assert scores.r2 > 0.8


def test_split_is_disjoint_complete_and_near_80_percent(spark, data_dir):
    for scale in ("sf0.001", "sf0.01", "sf0.1"):
        rows = training.density_training_set(spark, f"{data_dir}/{scale}")
        tagged = density.with_split(rows)
        n = rows.count()
        n_train = tagged.filter(F.col("part") == "train").count()
        assert tagged.count() == n
        assert abs(n_train - 0.8 * n) <= 3 * math.sqrt(0.16 * n) + 1
        again = density.with_split(rows.repartition(5))
        assert tagged.exceptAll(again).count() == 0


def test_metrics_match_their_formulas(spark):
    # Made-up labels and predictions.
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (4.0, 3.0), (5.0, 5.5)], "label double, prediction double")
    got = density.evaluate(df).first()
    labels, preds = [1.0, 2.0, 4.0, 5.0], [1.5, 2.0, 3.0, 5.5]
    sse = sum((a - b) ** 2 for a, b in zip(labels, preds))
    mean = sum(labels) / 4
    sst = sum((a - mean) ** 2 for a in labels)
    assert got.rmse == pytest.approx(math.sqrt(sse / 4))
    assert got.r2 == pytest.approx(1 - sse / sst)


def test_training_job_reload_and_forecast(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-")
    result = training.density_model_training(spark, sf0001, out_dir=out).first()
    assert result.train_rows + result.test_rows == result.total_rows
    assert result.rmse >= 0 and result.best_num_trees in (20, 50) and result.best_max_depth in (5, 10)
    runs = spark.read.parquet(f"{out}/runs").collect()
    assert len(runs) == 1 and runs[0].rmse == pytest.approx(result.rmse)

    forecast = training.forecast_density(spark, sf0001, model_path=f"{out}/traffic_density_model").collect()
    requests = spark.read.parquet(f"{sf0001}/forecast_requests.parquet").count()
    assert len(forecast) == requests
    again = training.forecast_density(spark, sf0001, out_dir=out).collect()
    assert sorted(r.request_id for r in again) == sorted(r.request_id for r in forecast)
    assert spark.read.parquet(f"{out}/runs").count() == 1
    labels = training.density_training_set(spark, sf0001).agg(F.min("label"), F.max("label")).first()
    by_cell = {}
    for r in forecast:
        if r.grid_lat is None or r.grid_lon is None or r.hour_of_day is None:
            assert r.prediction is None
            continue
        assert labels[0] <= r.prediction <= labels[1]
        by_cell.setdefault((r.grid_lat, r.grid_lon, r.hour_of_day), set()).add(r.prediction)
    assert all(len(v) == 1 for v in by_cell.values())

    check = training.model_reload_check(spark, sf0001).collect()
    assert check and all(r.prediction_saved == r.prediction_loaded for r in check)


def test_tuning_scores_flag_one_lowest_setting(spark, sf0001):
    rows = training.tuning_scores(spark, sf0001).collect()
    assert [(r.num_trees, r.max_depth) for r in rows] == [(20, 5), (20, 10), (50, 5), (50, 10)]
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].mean_rmse == min(r.mean_rmse for r in rows)


def test_parked_fleet_threshold(spark):
    from fleetlake.operators import reports

    # Made-up heatmap rows at the threshold, one with a NaN coordinate.
    rows = [(52.2, 21.0, 8, 49, 1), (52.3, 21.0, 8, 50, 1), (float("nan"), 21.0, 8, 3, 1), (0.0, 0.0, 8, 2, 1)]
    heatmap = spark.createDataFrame(rows, "grid_lat double, grid_lon double, hour_of_day int, traffic_density bigint, distinct_lines_count bigint")
    kept = sorted((r.grid_lat, r.label) for r in density.training_frame(heatmap).collect())
    assert kept == [(0.0, 2.0), (52.2, 49.0)]
    assert [r.traffic_density for r in reports.depot_cells(heatmap).collect()] == [50]


def test_separate_runs_train_the_same_model(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    first = training.density_model_training(spark, tables_dir, out_dir=tempfile.mkdtemp(prefix="run-")).first()
    second = training.density_model_training(spark, tables_dir, out_dir=tempfile.mkdtemp(prefix="run-")).first()
    assert first == second
    predictions = training.density_predictions(spark, tables_dir)
    scores = density.evaluate(predictions).first()
    assert scores.rmse == pytest.approx(first.rmse) and scores.r2 == pytest.approx(first.r2)
