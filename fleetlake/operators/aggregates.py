"""Gold aggregates: fleet statistics per line and hour, density per grid cell and hour.

Both are single hash aggregations with map-side partial aggregation, so a
hot line or a depot cell is pre-counted in every task before the shuffle.
Distinct counts are HyperLogLog++ sketches by default (one pass, fixed-size
buffers) and exact on request (a second, (group, value)-keyed shuffle).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.grid import DEFAULT_DECIMALS, grid_coordinate
from fleetlake import schemas
from fleetlake.functions.timebuckets import as_day, in_zone, on_utc_day, utc_date, utc_hour

DEFAULT_RSD = 0.05
# Vehicles per line and hour can reach the size of a line's fleet, so their
# sketch keeps a 2% relative error (4096 registers, about 3 KB per group); line-hour
# groups are few. Lines per cell stay small, where 5% sketches (about 400 bytes per
# group, for millions of cell-hours) count almost exactly.
VEHICLES_RSD = 0.02
# Mergeable sketches of vehicles keep 2 ** 12 registers (1.6% error); small fleets are counted exactly.
SKETCH_BITS = 12


def on_day(df: DataFrame, day: str | dt.date, ts: str = "signal_timestamp") -> DataFrame:
    """Rows whose timestamp falls on ``day`` in UTC (a pushed-down range filter).

    On stored silver, which is partitioned by signal date, the date filter
    also prunes every other day's folder before any file is opened.
    """
    if schemas.SILVER_DATE in df.columns:
        df = df.filter(F.col(schemas.SILVER_DATE) == F.lit(as_day(day)))
    return df.filter(on_utc_day(ts, day))


def with_time_buckets(df: DataFrame, ts: str = "signal_timestamp", zone: str = "UTC") -> DataFrame:
    """Add the ``date`` and ``hour_of_day`` (0-23) that clocks in ``zone`` show at the timestamp."""
    return df.withColumns({"date": utc_date(in_zone(ts, zone)), "hour_of_day": utc_hour(in_zone(ts, zone))})


def with_grid_cell(df: DataFrame, decimals: int = DEFAULT_DECIMALS) -> DataFrame:
    """Add ``grid_lat`` and ``grid_lon``, the coordinates snapped to the grid."""
    return df.withColumns(
        {"grid_lat": grid_coordinate("latitude", decimals), "grid_lon": grid_coordinate("longitude", decimals)}
    )


def distinct_count(col: str, exact: bool = False, rsd: float = DEFAULT_RSD) -> Column:
    """Distinct non-null values: a sketch estimate, or exact when asked."""
    if exact:
        return F.count_distinct(F.col(col))
    return F.approx_count_distinct(F.col(col), rsd)


def line_hour_stats(
    silver: DataFrame,
    day: str | dt.date | None = None,
    exact: bool = False,
    rsd: float = VEHICLES_RSD,
    zone: str = "UTC",
) -> DataFrame:
    """Pings and distinct vehicles per date and hour, as clocks in ``zone`` show them, and line.

    ``day`` restricts the input to one UTC day; without it every day of the
    input is covered. Lines are compared as stored and a null line is its own
    group; null vehicles are not counted.
    """
    df = silver if day is None else on_day(silver, day)
    return (
        with_time_buckets(df, zone=zone)
        .groupBy("date", "hour_of_day", "line_number")
        .agg(
            F.count(F.lit(1)).alias("total_signals_count"),
            distinct_count("vehicle_id", exact, rsd).alias("active_vehicles_count"),
        )
    )


def line_hour_sketches(silver: DataFrame) -> DataFrame:
    """Pings per UTC date, hour and line, with a sketch of the vehicles that later pings can be merged into."""
    keyed = with_time_buckets(silver).groupBy("date", "hour_of_day", "line_number")
    return keyed.agg(F.count(F.lit(1)).alias("total_signals_count"), F.hll_sketch_agg("vehicle_id", SKETCH_BITS).alias("vehicles"))


def merge_sketches(parts: DataFrame) -> DataFrame:
    """One row per date, hour and line from several results of :func:`line_hour_sketches`."""
    keyed = parts.groupBy("date", "hour_of_day", "line_number")
    return keyed.agg(F.sum("total_signals_count").alias("total_signals_count"), F.hll_union_agg("vehicles").alias("vehicles"))


def grid_heatmap(
    silver: DataFrame,
    day: str | dt.date | None = None,
    exact: bool = False,
    decimals: int = DEFAULT_DECIMALS,
    rsd: float = DEFAULT_RSD,
    by_date: bool = False,
) -> DataFrame:
    """Pings and distinct lines per grid cell and UTC hour.

    Cells are the coordinates rounded to ``decimals`` (NaN cells group
    together; no range check), and empty cells have no row. ``by_date`` adds
    the UTC date as the leading key so that days do not mix.
    """
    df = silver if day is None else on_day(silver, day)
    ts = F.col("signal_timestamp")
    keys = (["date"] if by_date else []) + ["grid_lat", "grid_lon", "hour_of_day"]
    cells = df.select(
        utc_date(ts).alias("date"),
        grid_coordinate("latitude", decimals).alias("grid_lat"),
        grid_coordinate("longitude", decimals).alias("grid_lon"),
        utc_hour(ts).alias("hour_of_day"),
        "line_number",
    )
    return cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("traffic_density"),
        distinct_count("line_number", exact, rsd).alias("distinct_lines_count"),
    )
