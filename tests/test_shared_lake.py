"""Batch jobs and streams over one lake folder, in any order, neither lose nor repeat pings."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from fleetlake import __main__ as cli
from fleetlake import schemas
from fleetlake.operators import aggregates
from fleetlake.plans import ingest, streams
from fleetlake.plans.ingest import read_silver
from fleetlake.streaming import live, stages


def keys(df) -> list:
    rows = [(r.vehicle_id, r.signal_timestamp) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return sorted(rows, key=repr)


def test_streams_and_rebuilds_share_silver(spark, sf0001, tmp_path):
    lake = str(tmp_path)
    streamed = keys(streams.topic_to_silver(spark, sf0001, out_dir=lake))
    polled = keys(ingest.polls_to_silver(spark, sf0001, out_dir=lake))
    both = keys(read_silver(spark, f"{lake}/silver"))
    assert polled and set(both) == set(streamed) | set(polled)
    assert keys(ingest.polls_to_silver(spark, sf0001, out_dir=lake)) == polled
    assert keys(read_silver(spark, f"{lake}/silver")) == both
    rebuilt = keys(ingest.silver_rebuild(spark, sf0001, out_dir=lake))
    assert set(both) <= set(rebuilt)
    assert keys(streams.topic_to_silver(spark, sf0001, out_dir=lake)) == rebuilt


def test_live_statistics_survive_a_rebuild(spark, sf0001, tmp_path):
    lake = str(tmp_path)
    for _ in range(2):
        silver = ingest.silver_rebuild(spark, sf0001, out_dir=lake)
        live.live_line_hour_stats(spark, f"{lake}/silver", f"{lake}/live", f"{lake}/ckpt")
    counted = sum(r.total_signals_count for r in live.current_stats(spark, f"{lake}/live").collect())
    assert counted == sum(r.total_signals_count for r in aggregates.line_hour_stats(silver).collect())


def _land(spark, folder: str, vehicle: str, signal: dt.datetime) -> None:
    # A made-up ping report.
    body = {"Lines": "1", "Lon": 21.0, "VehicleNumber": vehicle, "Time": f"{signal:%Y-%m-%d %H:%M:%S}", "Lat": 52.2, "Brigade": "1"}
    spark.createDataFrame([(json.dumps(body), signal, signal)], schemas.BRONZE).coalesce(1).write.mode("append").parquet(folder)


def test_files_with_old_dates_are_read(spark, tmp_path):
    bronze, silver, ckpt = (str(tmp_path / name) for name in ("bronze", "silver", "ckpt"))
    signal = dt.datetime(2025, 11, 20, 10, tzinfo=dt.timezone.utc)
    _land(spark, bronze, "new", signal)
    stages.bronze_to_silver(spark, bronze, silver, ckpt, as_of="2025-11-21 06:00:00")
    before = set(os.listdir(bronze))
    _land(spark, bronze, "old", signal)
    for name in set(os.listdir(bronze)) - before:
        os.utime(f"{bronze}/{name}", (time.time() - 10 * 86400,) * 2)
    stages.bronze_to_silver(spark, bronze, silver, ckpt, as_of="2025-11-21 06:00:00")
    assert sorted(r.vehicle_id for r in read_silver(spark, silver).collect()) == ["new", "old"]


def test_command_line_takes_the_current_time(spark, tmp_path):
    signal = dt.datetime.now(dt.timezone.utc) - dt.timedelta(minutes=5)
    _land(spark, f"{tmp_path}/in/raw_pings.parquet", "live", signal)
    cli.main(["silver_rebuild", f"{tmp_path}/in", "--as-of", "now", "--out-dir", f"{tmp_path}/lake"])
    assert read_silver(spark, f"{tmp_path}/lake/silver").count() == 1
