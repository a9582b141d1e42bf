"""Vehicle tracks and speed jumps, checked against a per-vehicle Python walk."""

from __future__ import annotations

import math

import pytest

from fleetlake.operators import tracks
from fleetlake.plans import dashboards


def _plausible(lat, lon):
    return (
        not math.isnan(lat) and not math.isnan(lon) and -90 <= lat <= 90 and -180 <= lon <= 180 and not (lat == 0 and lon == 0)
    )


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * tracks.EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, a)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("bucket_seconds", [3600, 600])
def test_jumps_match_python_walk(spark, data_dir, scale, bucket_seconds):
    tables_dir = f"{data_dir}/{scale}"
    rows = spark.read.parquet(f"{tables_dir}/vehicle_positions.parquet").collect()
    by_vehicle = {}
    for r in rows:
        if r.vehicle_id is not None and _plausible(r.latitude, r.longitude):
            by_vehicle.setdefault(r.vehicle_id, []).append(r)
    expected = set()
    for fixes in by_vehicle.values():
        fixes.sort(key=lambda r: r.signal_timestamp)
        for prev, cur in zip(fixes, fixes[1:]):
            seconds = (cur.signal_timestamp - prev.signal_timestamp).total_seconds()
            speed = _haversine(prev.latitude, prev.longitude, cur.latitude, cur.longitude) / seconds * 3.6
            if speed > 150.0:
                expected.add((cur.vehicle_id, cur.signal_timestamp, prev.signal_timestamp))
    got = dashboards.vehicle_jumps(spark, tables_dir, bucket_seconds=bucket_seconds).collect()
    assert {(r.vehicle_id, r.signal_timestamp, r.previous_timestamp) for r in got} == expected
