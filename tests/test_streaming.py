"""Restart behaviour of the streaming stages: reruns add only new input, no
key repeats across runs, and filters run before the watermark."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.operators import aggregates
from fleetlake.sources import tables
from fleetlake.streaming import live, stages

AS_OF = "2025-11-21 06:00:00"
UTC = dt.timezone.utc


def _body(vehicle: str, time: str, lat: float = 52.2) -> str:
    # Made-up ping reports for the restart scenarios.
    return json.dumps({"Lines": "1", "Lon": 21.0, "VehicleNumber": vehicle, "Time": time, "Lat": lat, "Brigade": "1"})


def _land(spark, folder: str, bodies: list[str]) -> None:
    now = dt.datetime(2025, 11, 20, 13, tzinfo=UTC)
    rows = [(b, now, now) for b in bodies]
    spark.createDataFrame(rows, schemas.BRONZE).coalesce(1).write.mode("append").parquet(folder)


def _vehicles(spark, silver: str) -> list[str]:
    return sorted(r.vehicle_id for r in spark.read.parquet(silver).collect())


def test_rerun_adds_only_new_keys(spark):
    lake = tempfile.mkdtemp(prefix="run-")
    bronze, silver, ckpt = f"{lake}/bronze", f"{lake}/silver", f"{lake}/ckpt"
    _land(spark, bronze, [_body("a", "2025-11-20 10:00:00"), _body("a", "2025-11-20 10:00:00"), _body("b", "2025-11-20 12:00:00")])
    stages.bronze_to_silver(spark, bronze, silver, ckpt, as_of=AS_OF)
    assert _vehicles(spark, silver) == ["a", "b"]
    _land(
        spark,
        bronze,
        [
            _body("a", "2025-11-20 10:00:00"),
            _body("c", "2025-11-20 09:00:00"),
            _body("b", "2025-11-20 12:00:00"),
            _body("d", "2025-11-20 12:30:00"),
        ],
    )
    stages.bronze_to_silver(spark, bronze, silver, ckpt, as_of=AS_OF)
    assert _vehicles(spark, silver) == ["a", "b", "c", "d"]
    stages.bronze_to_silver(spark, bronze, silver, ckpt, as_of=AS_OF)
    assert _vehicles(spark, silver) == ["a", "b", "c", "d"]


def test_future_ping_does_not_advance_the_watermark(spark):
    lake = tempfile.mkdtemp(prefix="run-")
    bronze, silver, ckpt = f"{lake}/bronze", f"{lake}/silver", f"{lake}/ckpt"
    _land(spark, bronze, [_body("future", "2025-12-01 06:00:00"), _body("x", "2025-11-20 10:00:00")])
    stages.bronze_to_silver(spark, bronze, silver, ckpt, as_of=AS_OF)
    _land(spark, bronze, [_body("late", "2025-11-18 08:00:00")])
    stages.bronze_to_silver(spark, bronze, silver, ckpt, as_of=AS_OF)
    assert _vehicles(spark, silver) == ["late", "x"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_keys_equal_batch_keys(spark, data_dir, scale):
    from fleetlake.plans import ingest

    tables_dir = f"{data_dir}/{scale}"
    lake = tempfile.mkdtemp(prefix="run-")
    stages.bronze_to_silver(spark, f"{tables_dir}/raw_pings.parquet", f"{lake}/silver", f"{lake}/ckpt", as_of=AS_OF)
    streamed = spark.read.parquet(f"{lake}/silver")
    batch = ingest.rebuild_silver(spark.read.parquet(f"{tables_dir}/raw_pings.parquet"), AS_OF)
    key = ["vehicle_id", "signal_timestamp"]
    assert streamed.count() == batch.count()
    assert streamed.select(*key).exceptAll(batch.select(*key)).count() == 0


def test_topic_to_bronze_is_exactly_once(spark, sf0001):
    lake = tempfile.mkdtemp(prefix="run-")
    landing, bronze, ckpt = f"{lake}/topic", f"{lake}/bronze", f"{lake}/ckpt"
    records = spark.read.parquet(f"{sf0001}/topic_records.parquet")
    first, second = records.filter(F.col("offset") % 2 == 0), records.filter(F.col("offset") % 2 == 1)
    first.write.parquet(landing)
    stages.topic_to_bronze(spark, bronze, ckpt, topic_landing=landing)
    stages.topic_to_bronze(spark, bronze, ckpt, topic_landing=landing)
    assert spark.read.parquet(bronze).count() == first.count()
    second.write.mode("append").parquet(landing)
    stages.topic_to_bronze(spark, bronze, ckpt, topic_landing=landing)
    out = spark.read.parquet(bronze)
    assert out.count() == records.count()
    expected = records.select(F.make_valid_utf8(F.col("value").cast("string")).alias("json_body"), F.col("timestamp").alias("event_timestamp"))
    assert out.select("json_body", "event_timestamp").exceptAll(expected).count() == 0
    assert out.select("ingestion_time").distinct().count() == 2


def test_invalid_utf8_is_replaced(spark):
    from fleetlake.operators.bronze import to_bronze

    # Made-up message bytes with invalid UTF-8 sequences.
    values = [b"ok \xc3\xa9", b"\xff\xfeab", b"a\xe2\x82", None]
    df = spark.createDataFrame([(v, dt.datetime(2025, 11, 20, tzinfo=UTC)) for v in values], "value binary, timestamp timestamp")
    got = [r.json_body for r in to_bronze(df).collect()]
    assert got == [None if v is None else v.decode("utf-8", "replace") for v in values]


def test_live_stats_resume_without_double_counting(spark, sf0001):
    lake = tempfile.mkdtemp(prefix="run-")
    silver_in, results, ckpt = f"{lake}/silver", f"{lake}/results", f"{lake}/ckpt"
    positions = spark.read.parquet(f"{sf0001}/vehicle_positions.parquet")
    early = positions.filter(F.col("signal_timestamp") < F.lit(dt.datetime(2025, 11, 18, tzinfo=UTC)))
    late = positions.subtract(early)
    early.write.parquet(silver_in)
    live.live_line_hour_stats(spark, silver_in, results, ckpt)
    late.write.mode("append").parquet(silver_in)
    live.live_line_hour_stats(spark, silver_in, results, ckpt)
    live.live_line_hour_stats(spark, silver_in, results, ckpt)
    found = {(r.date, r.hour_of_day, r.line_number): r for r in live.current_stats(spark, results).collect()}
    exact = {(r.date, r.hour_of_day, r.line_number): r for r in aggregates.line_hour_stats(positions, exact=True).collect()}
    assert found.keys() == exact.keys()
    for key, row in exact.items():
        assert found[key].total_signals_count == row.total_signals_count
        assert abs(found[key].active_vehicles_count - row.active_vehicles_count) <= max(1, 0.15 * row.active_vehicles_count)


def test_responses_to_topic_publishes_successful_elements(spark, sf0001):
    from fleetlake.sources import responses

    lake = tempfile.mkdtemp(prefix="run-")
    stages.responses_to_topic(spark, f"{sf0001}/feed_polls.parquet", f"{lake}/ckpt", topic_landing=f"{lake}/topic")
    published = tables.read_table(spark, f"{lake}/topic")
    polls = spark.read.parquet(f"{sf0001}/feed_polls.parquet")
    expected = responses.split_successful(polls)
    assert published.count() == expected.count()
    stages.responses_to_topic(spark, f"{sf0001}/feed_polls.parquet", f"{lake}/ckpt", topic_landing=f"{lake}/topic")
    assert tables.read_table(spark, f"{lake}/topic").count() == expected.count()


def test_empty_bronze_gives_empty_silver(spark):
    from fleetlake.plans.ingest import read_silver

    lake = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([], schemas.BRONZE).write.parquet(f"{lake}/bronze")
    stages.bronze_to_silver(spark, f"{lake}/bronze", f"{lake}/silver", f"{lake}/ckpt", as_of=AS_OF)
    assert read_silver(spark, f"{lake}/silver").count() == 0
    live.live_line_hour_stats(spark, f"{lake}/silver", f"{lake}/results", f"{lake}/ckpt2")
    assert live.current_stats(spark, f"{lake}/results").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_chained_streams_equal_batch_keys(spark, data_dir, scale):
    from fleetlake.operators.bronze import to_bronze
    from fleetlake.plans import ingest, streams

    tables_dir = f"{data_dir}/{scale}"
    streamed = streams.topic_to_silver(spark, tables_dir, out_dir=tempfile.mkdtemp(prefix="run-"))
    records = spark.read.parquet(f"{tables_dir}/topic_records.parquet")
    batch = ingest.rebuild_silver(to_bronze(records), AS_OF)
    key = ["vehicle_id", "signal_timestamp"]
    assert streamed.count() == batch.count()
    assert streamed.select(*key).exceptAll(batch.select(*key)).count() == 0


def test_backlog_in_small_batches_keeps_keys_once(spark):
    lake = tempfile.mkdtemp(prefix="run-")
    bronze, silver, ckpt = f"{lake}/bronze", f"{lake}/silver", f"{lake}/ckpt"
    for vehicles in (["a", "b"], ["b", "c"], ["a", "c", "d"]):
        _land(spark, bronze, [_body(v, "2025-11-20 10:00:00") for v in vehicles])
    query = stages.bronze_to_silver(spark, bronze, silver, ckpt, as_of=AS_OF, max_files_per_trigger=1)
    assert query.lastProgress is not None
    assert _vehicles(spark, silver) == ["a", "b", "c", "d"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_to_bronze_matches_python_decoding(spark, data_dir, scale):
    import collections

    from fleetlake.plans import streams

    tables_dir = f"{data_dir}/{scale}"
    bronze = streams.topic_to_bronze(spark, tables_dir, out_dir=tempfile.mkdtemp(prefix="run-")).collect()
    records = spark.read.parquet(f"{tables_dir}/topic_records.parquet").collect()
    expected = collections.Counter(
        (None if r.value is None else bytes(r.value).decode("utf-8", "replace"), r.timestamp) for r in records
    )
    assert collections.Counter((r.json_body, r.event_timestamp) for r in bronze) == expected
    assert len({r.ingestion_time for r in bronze}) == 1
