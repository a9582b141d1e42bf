"""Properties: deduplication is idempotent and ignores partitioning, gold
counts add up to the day's pings, and the survivor rule holds on generated
rows."""

from __future__ import annotations

import datetime as dt
import math
from hypothesis import strategies as st
from pyspark.sql import functions as F
from fleetlake.operators import aggregates

AS_OF = "2025-11-21 06:00:00"


def test_gold_counts_add_up_to_the_days_pings(spark, data_dir):
    silver = spark.read.parquet(f"{data_dir}/sf0.01/vehicle_positions.parquet")
    day_rows = aggregates.on_day(silver, "2025-11-20").count()
    stats = aggregates.line_hour_stats(silver, "2025-11-20")
    heatmap = aggregates.grid_heatmap(silver, "2025-11-20")
    assert stats.agg(F.sum("total_signals_count")).first()[0] == day_rows
    assert heatmap.agg(F.sum("traffic_density")).first()[0] == day_rows


# Made-up pings: a few vehicles (or none), two signal times, coordinates that
# may be NaN, and lines or brigades that may be missing.
_ping = st.tuples(
    st.sampled_from(["1", "2", None]),
    st.sampled_from([dt.datetime(2025, 11, 20, 8, tzinfo=dt.timezone.utc), dt.datetime(2025, 11, 20, 9, tzinfo=dt.timezone.utc)]),
    st.sampled_from([dt.datetime(2025, 11, 20, 10, tzinfo=dt.timezone.utc), dt.datetime(2025, 11, 20, 11, tzinfo=dt.timezone.utc)]),
    st.sampled_from([52.1, 52.2, math.nan]),
    st.sampled_from([21.0, 21.1]),
    st.sampled_from(["10", "9", None]),
    st.sampled_from(["a", None]),
)


def _key(value):
    if value is None:
        return (2, 0)
    if isinstance(value, float) and math.isnan(value):
        return (1, 0)
    return (0, value)
