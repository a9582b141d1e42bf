"""Table upkeep (replace, date partitions, catalog) and the physical plans:
pushed filters, pruned columns, and no Python in the hot path."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import normalized_rows

from fleetlake.operators import aggregates, reports
from fleetlake.plans import dashboards, gold, ingest
from fleetlake.sources import responses, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_and_columns_reach_the_scan(spark, sf001):
    stats = gold.line_hour_stats_exact(spark, sf001)
    plan = _plan(stats)
    assert "PushedFilters: [IsNotNull(signal_timestamp), GreaterThanOrEqual(signal_timestamp" in plan
    assert "ReadSchema: struct<line_number:string,vehicle_id:string,signal_timestamp:timestamp>" in plan


@pytest.mark.parametrize(
    "query",
    [gold.line_hour_stats_exact, gold.grid_heatmap_exact, dashboards.busiest_lines, dashboards.density_frames, ingest.parse_pings],
)
def test_no_python_evaluation(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_does_not_sort_everything(spark, sf001):
    plan = _plan(dashboards.sorted_stats_preview(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_replace_keeps_only_the_last_day(spark, sf0001):
    path = tempfile.mkdtemp(prefix="run-") + "/stats"
    silver = spark.read.parquet(f"{sf0001}/vehicle_positions.parquet")
    tables.replace_table(aggregates.line_hour_stats(silver, "2025-11-19"), path)
    tables.replace_table(aggregates.line_hour_stats(silver, "2025-11-20"), path)
    dates = {r.date for r in spark.read.parquet(path).select("date").distinct().collect()}
    assert dates == {dt.date(2025, 11, 20)}


def test_rerun_by_date_replaces_only_its_dates(spark, sf0001):
    path = tempfile.mkdtemp(prefix="run-") + "/by_date"
    silver = spark.read.parquet(f"{sf0001}/vehicle_positions.parquet")
    full = aggregates.line_hour_stats(silver, exact=True)
    tables.write_by_date(full, path)
    one_day = aggregates.line_hour_stats(silver, "2025-11-20", exact=True).withColumn("total_signals_count", F.lit(-1).cast("bigint"))
    tables.write_by_date(one_day, path)
    stored = spark.read.parquet(path)
    assert stored.count() == full.count()
    changed = stored.filter(F.col("total_signals_count") == -1).select("date").distinct().collect()
    assert [r.date for r in changed] == [dt.date(2025, 11, 20)]


def test_registration_is_repeatable_and_keeps_files(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-")
    first = sorted(gold.gold_table_registration(spark, sf0001, out_dir=out).collect())
    second = sorted(gold.gold_table_registration(spark, sf0001, out_dir=out).collect())
    assert first == second
    expected = aggregates.line_hour_stats(spark.read.parquet(f"{sf0001}/vehicle_positions.parquet"), "2025-11-20").count()
    assert dict((r.table_name, r.row_count) for r in first)["gold_operational_stats"] == expected
    tables.drop_table(spark, "gold_spatial_heatmap")
    assert spark.read.parquet(f"{out}/spatial_heatmap").count() > 0


def test_registered_tables_read_on_after_a_rebuild(spark, sf0001, caplog):
    out = tempfile.mkdtemp(prefix="run-")
    gold.gold_table_registration(spark, sf0001, out_dir=out).collect()
    for job in (gold.gold_operational_stats, gold.gold_spatial_heatmap):
        spark.sql(f"SELECT count(*) FROM {job.__name__}").collect()
        caplog.clear()
        rebuilt = job(spark, sf0001, day="2025-11-19", out_dir=out)
        assert 0 < rebuilt.count() == spark.sql(f"SELECT * FROM {job.__name__}").count()
        assert len(caplog.records) == min(10, rebuilt.count())


@pytest.mark.parametrize(
    "body, found",
    [
        ('{"result": [{"Lat": NaN}]}', 1),
        ('{"result": [{"Lat":                          NaN}, null, {"Lat": -Infinity, "Lon": NaN}]}', 3),
        ('{"result": [{"Lat": 1}]} and more', 0),
        ('{"result": [1]}{"result": [2]}', 0),
        ('{"result": [1]}, {"result": [2]}', 0),
        ("{'result': [1]}", 0),
        ('[{"result": [1]}]', 0),
    ],
)
def test_only_single_json_answers_are_split(spark, body, found):
    answers = spark.createDataFrame([(1, body)], "poll_id long, body string")
    rows = responses.split_responses(answers).collect()
    assert len(rows) == found
    assert not any('"NaN"' in r.element or "u0000" in r.element for r in rows)


def test_sketch_counts_stay_within_tolerance(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        silver = spark.read.parquet(f"{data_dir}/{scale}/vehicle_positions.parquet")
        key = ["date", "hour_of_day", "line_number"]
        approx = aggregates.line_hour_stats(silver).alias("a")
        exact = aggregates.line_hour_stats(silver, exact=True).alias("e")
        joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in key])
        bad = joined.filter(
            F.abs(F.col("a.active_vehicles_count") - F.col("e.active_vehicles_count"))
            > F.greatest(F.lit(1.0), F.col("e.active_vehicles_count") * 0.15)
        )
        assert joined.count() == exact.count() and bad.count() == 0
        cells = ["grid_lat", "grid_lon", "hour_of_day"]
        ha = aggregates.grid_heatmap(silver).alias("a")
        he = aggregates.grid_heatmap(silver, exact=True).alias("e")
        hj = ha.join(he, [ha[k].eqNullSafe(he[k]) for k in cells])
        hbad = hj.filter(
            F.abs(F.col("a.distinct_lines_count") - F.col("e.distinct_lines_count"))
            > F.greatest(F.lit(1.0), F.col("e.distinct_lines_count") * 0.15)
        )
        assert hj.count() == he.count() and hbad.count() == 0


@pytest.mark.parametrize(
    "value,expected",
    [(52.2304, 52.23), (52.2305, 52.231), (0.5005, 0.501), (-0.5005, -0.501), (95.0, 95.0)],
)
def test_grid_rounding_is_half_away_from_zero(spark, value, expected):
    from fleetlake.functions import grid_coordinate

    assert spark.range(1).select(grid_coordinate(F.lit(value)).alias("g")).first().g == expected


def test_hour_and_day_boundaries(spark):
    # Made-up pings one second either side of midnight.
    rows = [(dt.datetime(2025, 11, 20, 23, 59, 59, tzinfo=dt.timezone.utc),), (dt.datetime(2025, 11, 21, 0, 0, 0, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(rows, "signal_timestamp timestamp").withColumns(
        {"line_number": F.lit("1"), "vehicle_id": F.lit("v")}
    )
    stats = aggregates.line_hour_stats(df, "2025-11-20").collect()
    assert [(r.date, r.hour_of_day) for r in stats] == [(dt.date(2025, 11, 20), 23)]


def test_line_order_is_by_text_with_null_first(spark):
    # Made-up statistics rows for four lines.
    rows = [(dt.date(2025, 11, 20), 0, line, 1, 1) for line in ["9", "10", "N1", None]]
    stats = spark.createDataFrame(rows, "date date, hour_of_day int, line_number string, total_signals_count bigint, active_vehicles_count bigint")
    assert [r.line_number for r in reports.sorted_preview(stats).collect()] == [None, "10", "9", "N1"]


def test_split_responses_edge_cases(spark):
    # Made-up feed answers: errors, empty results and null elements.
    bodies = [
        (1, 200, '{"result": [null, {"Lines": "1"}]}'),
        (2, 200, '{"result": []}'),
        (3, 429, '{"result": "Too many requests"}'),
        (4, 503, "<html>down</html>"),
        (5, 200, None),
        (6, 200, '{"error": {"code": 1}}'),
        (7, 504, '{"result": [{"Lines": "2"}]}'),
    ]
    polls = spark.createDataFrame(bodies, "poll_id bigint, http_status int, body string")
    got = [(r.poll_id, r.element_index, r.element) for r in responses.split_responses(polls, keep=["poll_id"]).collect()]
    assert sorted(got) == [(1, 0, ""), (1, 1, '{"Lines":"1"}'), (7, 0, '{"Lines":"2"}')]
    published = [r.value for r in responses.split_successful(polls).collect()]
    assert sorted(published) == ["", '{"Lines":"1"}']


def test_stored_silver_prunes_days(spark, sf0001):
    from fleetlake.plans import ingest

    out = tempfile.mkdtemp(prefix="run-")
    rebuilt = ingest.silver_rebuild(spark, sf0001, out_dir=out)
    stored = tables.read_table(spark, f"{out}/silver")
    assert "signal_date" in stored.columns and rebuilt.columns == stored.columns[:7]
    stats = aggregates.line_hour_stats(stored, "2025-11-20", exact=True)
    assert "PartitionFilters: [isnotnull(signal_date" in _plan(stats)
    expected = aggregates.line_hour_stats(rebuilt, "2025-11-20", exact=True)
    assert normalized_rows(stats.collect()) == normalized_rows(expected.collect())


def test_payload_is_parsed_once(spark, sf001):
    from fleetlake.plans import ingest as ingest_jobs

    bronze = spark.read.parquet(f"{sf001}/raw_pings.parquet")
    plan = _plan(ingest_jobs.rebuild_silver(bronze))
    assert plan.count("from_json(") == 1
    assert "Generate inline" in plan


def test_registered_date_partitioned_table_reads_its_rows(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-")
    stored = gold.heatmap_by_day(spark, sf0001, out_dir=out)
    tables.drop_table(spark, "heatmap_by_date_check")
    tables.register_table(spark, "heatmap_by_date_check", f"{out}/heatmap_by_date")
    assert spark.sql("SELECT count(*) AS n FROM heatmap_by_date_check").first().n == stored.count()
    tables.drop_table(spark, "heatmap_by_date_check")


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    def run():
        stats = normalized_rows(gold.line_hour_stats_exact(spark, sf001).collect())
        pings = normalized_rows(ingest.parse_pings(spark, sf001).collect())
        return stats, pings

    before = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert after == before
