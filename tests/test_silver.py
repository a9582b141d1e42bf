"""Bronze parsing, silver rebuild and the reject classification, checked
against the row-by-row Python rules in ``bruteforce`` and by their laws."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

import bruteforce
from conftest import normalized_rows
from fleetlake.plans import ingest

AS_OF = dt.datetime(2025, 11, 21, 6, 0, 0, tzinfo=dt.timezone.utc)


def _utc(ts):
    return None if ts is None else ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def bronze_case(request, spark, data_dir):
    tables_dir = f"{data_dir}/{request.param}"
    rows = [
        (r.json_body, _utc(r.event_timestamp), _utc(r.ingestion_time))
        for r in spark.read.parquet(f"{tables_dir}/raw_pings.parquet").collect()
    ]
    return tables_dir, rows


def test_parse_pings_matches_python_rules(spark, bronze_case):
    tables_dir, rows = bronze_case
    got = ingest.parse_pings(spark, tables_dir).collect()
    assert len(got) == len(rows)
    expected = []
    for body, event_ts, ingested in rows:
        parsed = bruteforce.parse(body) or (None,) * 6
        expected.append((*parsed[:5], parsed[5], event_ts, ingested))
    got_rows = [
        (r.line_number, r.vehicle_id, r.brigade, r.latitude, r.longitude, _utc(r.signal_timestamp), _utc(r.event_timestamp), _utc(r.ingestion_time))
        for r in got
    ]
    assert normalized_rows(got_rows) == normalized_rows(expected)


def test_silver_rebuild_matches_python_rules(spark, bronze_case):
    tables_dir, rows = bronze_case
    _, silver = bruteforce.classify(rows, AS_OF)
    got = ingest.silver_rebuild(spark, tables_dir).collect()
    got_rows = [
        (r.line_number, r.vehicle_id, r.brigade, r.latitude, r.longitude, _utc(r.signal_timestamp), _utc(r.ingestion_time))
        for r in got
    ]
    assert normalized_rows(got_rows) == normalized_rows(list(silver.values()))


def test_survivor_is_earliest_then_lowest_position(spark):
    # Made-up messages: one vehicle and time sent three times.
    t1, t2 = dt.datetime(2025, 11, 20, 10, tzinfo=dt.timezone.utc), dt.datetime(2025, 11, 20, 11, tzinfo=dt.timezone.utc)
    body = '{{"Lines": "{l}", "Lon": {lon}, "VehicleNumber": "7", "Time": "2025-11-20 08:00:00", "Lat": {lat}, "Brigade": "1"}}'
    rows = [
        (body.format(l="a", lon=21.0, lat=52.5), t2, t2),
        (body.format(l="b", lon=21.0, lat=52.4), t1, t1),
        (body.format(l="c", lon=20.0, lat=52.9), t1, t1),
        ('{"Lines": "d", "VehicleNumber": "7", "Time": "2025-11-20 08:00:00"}', t1, t1),
    ]
    bronze = spark.createDataFrame(rows, "json_body string, event_timestamp timestamp, ingestion_time timestamp")
    silver = ingest.rebuild_silver(bronze, AS_OF).collect()
    assert [(r.line_number, r.latitude) for r in silver] == [("b", 52.4)]


def test_null_vehicles_compare_equal(spark):
    # Made-up messages without a vehicle number at the same time.
    t = dt.datetime(2025, 11, 20, 10, tzinfo=dt.timezone.utc)
    body = '{"Lines": "1", "Lon": 21.0, "Time": "2025-11-20 08:00:00", "Lat": %s}'
    bronze = spark.createDataFrame(
        [(body % "52.2", t, t), (body % "52.1", t, t)], "json_body string, event_timestamp timestamp, ingestion_time timestamp"
    )
    silver = ingest.rebuild_silver(bronze, AS_OF).collect()
    assert len(silver) == 1 and silver[0].latitude == 52.1 and silver[0].vehicle_id is None


@pytest.mark.parametrize(
    "text,ok",
    [
        ("2025-11-20 08:00:00", True),
        ("n/a", False),
        ("2025-02-30 08:00:00", False),
        ("2025-11-20T08:00:00", False),
        ("2025-11-20 08:00:00.5", False),
        ("2025-1-20 8:00:00", False),
        ("", False),
    ],
)
def test_signal_time_is_strict(spark, text, ok):
    from fleetlake.functions import signal_time

    value = spark.range(1).select(signal_time(F.lit(text)).alias("t")).first().t
    assert (value is not None) == ok
