"""Queries against reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from conftest import duckdb_rows, normalized_rows
from fleetlake.plans import dashboards, gold, service, training

CASES = [
    (gold.line_hour_stats_exact, gold.LINE_HOUR_STATS_EXACT_SQL),
    (gold.grid_heatmap_exact, gold.GRID_HEATMAP_EXACT_SQL),
    (gold.line_hour_stats_all_days, gold.LINE_HOUR_STATS_ALL_DAYS_SQL),
    (gold.heatmap_by_day, gold.HEATMAP_BY_DAY_SQL),
    (dashboards.line_filter, dashboards.LINE_FILTER_SQL),
    (dashboards.busiest_lines, dashboards.BUSIEST_LINES_SQL),
    (dashboards.fleet_by_hour, dashboards.FLEET_BY_HOUR_SQL),
    (dashboards.fleet_by_hour_all_days, dashboards.FLEET_BY_HOUR_ALL_DAYS_SQL),
    (dashboards.sorted_stats_preview, dashboards.SORTED_STATS_PREVIEW_SQL),
    (dashboards.depot_cells, dashboards.DEPOT_CELLS_SQL),
    (dashboards.implausible_positions, dashboards.IMPLAUSIBLE_POSITIONS_SQL),
    (training.density_training_set, training.DENSITY_TRAINING_SET_SQL),
    (gold.gold_table_registration, gold.GOLD_TABLE_REGISTRATION_SQL),
    (dashboards.density_frames, dashboards.DENSITY_FRAMES_SQL),
    (service.vehicle_duties, service.VEHICLE_DUTIES_SQL),
    (service.travel_speeds, service.TRAVEL_SPEEDS_SQL),
    (service.service_drops, service.SERVICE_DROPS_SQL),
    (service.gold_restatement, service.GOLD_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_dir, scale, query, sql):
    tables_dir = f"{data_dir}/{scale}"
    got = query(spark, tables_dir)
    expected = duckdb_rows(tables_dir, sql)
    assert normalized_rows(got.collect()) == normalized_rows(expected)
