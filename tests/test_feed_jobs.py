"""Payload fields, published positions, the feed's own calendar and strict parsing, against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import zoneinfo

import pytest

import bruteforce
from fleetlake import schemas
from fleetlake.functions.payload import parse_payload
from fleetlake.operators import fields
from fleetlake.plans import ingest, streams, training
from fleetlake.sources import topic
from fleetlake.streaming import stages

UTC = dt.timezone.utc


class Pairs(list):
    """Name and value pairs of a JSON object, repeated names included."""


def field_types(body: str | None) -> set[tuple[str, str]]:
    """Top-level names and value types of a body, or none if it is not one object."""
    try:
        found = json.loads(body or "", object_pairs_hook=Pairs)
    except ValueError:
        return set()
    names = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", Pairs: "object", list: "array"}
    return {(name, names[type(value)]) for name, value in found} if isinstance(found, Pairs) else set()


def expected_fields(rows) -> dict:
    seen = collections.defaultdict(list)
    for body, time in rows:
        for pair in field_types(body):
            seen[pair].append(time)
    schema = {(name, "string") for name in ("Lines", "VehicleNumber", "Brigade", "Time")} | {("Lat", "number"), ("Lon", "number")}
    return {pair: (len(times), min(times), max(times), pair in schema) for pair, times in seen.items()}


def found_fields(df) -> dict:
    return {(r.field_name, r.json_type): (r.message_count, r.first_seen, r.last_seen, r.fits_schema) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_fields_of_the_history(spark, data_dir, scale):
    bronze = spark.read.parquet(f"{data_dir}/{scale}/raw_pings.parquet")
    want = expected_fields((r.json_body, r.event_timestamp) for r in bronze.collect())
    assert want and found_fields(ingest.payload_fields(spark, f"{data_dir}/{scale}")) == want


def test_payload_fields_of_odd_bodies(spark):
    # Bodies made up for this test.
    bodies = [
        '{"a": 1, "a": "x", "a": 2, "b, 5, c": -1.5e3, "7": NaN, "q\\"\\u0041": [1, {"a": 1}], "": {}}',
        '{"a" : "1, 2: \\"3\\"", "e": "b\\\\", "t":true,"n": null}  ',
        '{"a": 01}', '{"a": 1.}', '{"a": 1.5.3}', '{"a": --5}', '{"a": "b\\x"}', '{"a": "\n"}', '{"a": 1} {"b": 2}',
        '[{"a": 1}]', '{"a": 1', "null", "", None, "5", '"a"', '{"a": 1}, null] more', "{}", '{"long": "' + "x" * 100_000 + '"}',
    ]
    times = [dt.datetime(2025, 11, 20, 0, i) for i in range(len(bodies))]
    bronze = spark.createDataFrame(list(zip(bodies, times)), "json_body string, event_timestamp timestamp")
    assert found_fields(fields.payload_fields(bronze)) == expected_fields(zip(bodies, times))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_published_positions_give_back_the_table(spark, data_dir, scale):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        messages = streams.publish_positions(spark, f"{data_dir}/{scale}").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def strict(name):
        raise ValueError(name)

    found = collections.Counter()
    for message in messages:
        value = json.loads(message.value, parse_constant=strict)
        times = [dt.datetime.fromisoformat(value[name]) for name in ("signal_timestamp", "ingestion_time")]
        assert value["signal_timestamp"].endswith("Z")
        found[(message.key, *[value.get(name) for name in schemas.SILVER_COLUMNS[:5]], *times)] += 1
    want = collections.Counter()
    for r in spark.read.parquet(f"{data_dir}/{scale}/vehicle_positions.parquet").collect():
        place = [c if math.isfinite(c) else None for c in (r.latitude, r.longitude)]
        want[(r.vehicle_id, r.line_number, r.vehicle_id, r.brigade, *place, r.signal_timestamp.replace(tzinfo=UTC), r.ingestion_time.replace(tzinfo=UTC))] += 1
    assert found == want


def test_publishing_again_sends_only_new_pings(spark, tmp_path):
    silver, landing, ckpt = (str(tmp_path / name) for name in ("silver", "topic", "ckpt"))
    time = dt.datetime(2025, 11, 20, 10, 0, 0, 123456)
    for vehicle in ("a", None, "c"):
        spark.createDataFrame([("1", vehicle, None, math.nan, 21.0, time, time)], schemas.SILVER).write.mode("append").parquet(silver)
        stages.publish_positions(spark, silver, ckpt, topic_landing=landing)
    found = {r.key: json.loads(r.value) for r in spark.read.parquet(landing).collect()}
    assert found.keys() == {"a", None, "c"}
    assert found["a"] == {"line_number": "1", "vehicle_id": "a", "longitude": 21.0, "signal_timestamp": "2025-11-20T10:00:00.123456Z", "ingestion_time": "2025-11-20T10:00:00.123456Z"}


def test_sink_options():
    # Made-up broker address and credentials.
    options = topic.kafka_sink_options("broker.example:9093", "fleet.clean", sasl_jaas_config="made-up-jaas", extra={"kafka.acks": "all"})
    assert options == {
        "topic": "fleet.clean",
        "kafka.bootstrap.servers": "broker.example:9093",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": "made-up-jaas",
        "kafka.acks": "all",
    }


def local_statistics(rows, zone: str, as_of: dt.datetime) -> dict:
    """Kept pings and vehicles per local date, hour and line, by the written rules."""
    tz = zoneinfo.ZoneInfo(zone)
    there = as_of.astimezone(tz)
    oldest = dt.datetime(there.year, there.month, there.day, tzinfo=tz) - dt.timedelta(days=3)
    best = {}
    for body, ingested in rows:
        parsed = bruteforce.parse(body)
        if parsed is None or None in (parsed[3], parsed[4], parsed[5]):
            continue
        line, vehicle, brigade, lat, lon, clock = parsed
        # A skipped time moves on by the gap: the offset before the gap applies, as with fold 0.
        signal = clock.replace(tzinfo=tz, fold=0).astimezone(UTC)
        if not oldest.astimezone(UTC) <= signal <= as_of:
            continue
        order = tuple(bruteforce._sort_key(v) for v in (ingested, lat, lon, line, brigade))
        if (vehicle, signal) not in best or order < best[vehicle, signal][0]:
            best[vehicle, signal] = (order, line)
    groups = collections.defaultdict(list)
    for (vehicle, signal), (_, line) in best.items():
        local = signal.astimezone(tz)
        groups[local.date(), local.hour, line].append(vehicle)
    return {key: (len(found), len(set(found) - {None})) for key, found in groups.items()}


@pytest.mark.parametrize("zone", ["Europe/Berlin", "UTC", "America/St_Johns"])
def test_local_day_matches_plain_python(spark, sf0001, zone):
    rows = [(r.json_body, r.ingestion_time) for r in spark.read.parquet(f"{sf0001}/raw_pings.parquet").collect()]
    want = local_statistics(rows, zone, dt.datetime(2025, 11, 21, 6, tzinfo=UTC))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = ingest.local_day_refresh(spark, sf0001, zone).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {(r.date, r.hour_of_day, r.line_number): (r.total_signals_count, r.active_vehicles_count) for r in found} == want


def test_a_body_cannot_close_its_wrapper(spark):
    # Bodies made up to look like the end of whatever they are put into.
    ping = '{"Lat":1.0,"Lon":2.0}'
    bad = [f"{ping}, null] more", f"{ping}, null]", f'{ping}, "end": 1}} more', f'{ping}, "end": 1}}, null]', f"{ping}]", f"[{ping}]", '{"Lat":NaN}, null] more']
    good = [ping, '{"Lat":1.0,"Lon":2.0,"x":[1, null]}', '{"Lat":1.0,"Lon":2.0,"x":"] , null]"} ', '{"Lat":NaN,"Lon":-Infinity,"x":[NaN]}']
    rows = spark.createDataFrame([(body, body in good) for body in bad + good], "body string, good boolean")
    assert all((r.parsed is not None) == r.good for r in rows.select("good", parse_payload("body").alias("parsed")).collect())


def test_backtest_never_trains_on_the_tested_day(spark, sf0001, tmp_path):
    found = {r.test_date: r for r in training.density_backtest(spark, sf0001, num_trees=3, max_depth=3, out_dir=str(tmp_path)).collect()}
    cells = collections.defaultdict(list)
    heatmap = ingest.aggregates.grid_heatmap(spark.read.parquet(f"{sf0001}/vehicle_positions.parquet"), exact=True, by_date=True)
    for r in heatmap.collect():
        if r.traffic_density < 50 and not math.isnan(r.grid_lat) and not math.isnan(r.grid_lon):
            cells[r.date].append(r.traffic_density)
    assert found.keys() == set(sorted(cells)[1:])
    for date, row in found.items():
        earlier = [n for day, labels in cells.items() if day < date for n in labels]
        mean = sum(earlier) / len(earlier)
        assert (row.train_rows, row.test_rows) == (len(earlier), len(cells[date]))
        assert row.mean_rmse == pytest.approx(math.sqrt(sum((n - mean) ** 2 for n in cells[date]) / len(cells[date])))
    stored = spark.read.parquet(f"{tmp_path}/backtest_predictions")
    assert stored.count() == sum(row.test_rows for row in found.values())
    assert stored.filter("prediction is null").count() == 0
