"""Dashboard jobs: the queries behind the fleet report's charts and maps,
plus a listing of implausible fixes. All read ``vehicle_positions``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import aggregates, reports, tracks
from fleetlake.plans.common import DEFAULT_DAY, load

SILVER_TABLE = "vehicle_positions"

# Lines a dashboard user picks when none are given.
DEFAULT_LINES = ("158", "18", "N05")

_DAY_STATS_SQL = """
  SELECT CAST(signal_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
         CAST(hour(signal_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
         line_number,
         CAST(count(*) AS BIGINT) AS total_signals_count,
         CAST(count(DISTINCT vehicle_id) AS BIGINT) AS active_vehicles_count
  FROM vehicle_positions
  WHERE CAST(signal_timestamp AT TIME ZONE 'UTC' AS DATE) = DATE '2025-11-20'
  GROUP BY ALL
"""

# Picked lines' statistics, for DuckDB over vehicle_positions.
LINE_FILTER_SQL = f"""
WITH stats AS ({_DAY_STATS_SQL})
SELECT * FROM stats WHERE line_number IN ('158', '18', 'N05')
"""

# Ten busiest lines by peak hourly vehicles; ties by line text, null first.
BUSIEST_LINES_SQL = f"""
WITH stats AS ({_DAY_STATS_SQL}),
peaks AS (
  SELECT line_number, max(active_vehicles_count) AS peak_active_vehicles
  FROM stats GROUP BY line_number
)
SELECT CAST(row_number() OVER (ORDER BY peak_active_vehicles DESC, line_number ASC NULLS FIRST) AS INTEGER)
         AS peak_rank,
       line_number, peak_active_vehicles
FROM peaks
ORDER BY peak_rank
LIMIT 10
"""

# Vehicles and pings per hour of the day, summed over lines.
FLEET_BY_HOUR_SQL = f"""
WITH stats AS ({_DAY_STATS_SQL})
SELECT date, hour_of_day,
       CAST(sum(active_vehicles_count) AS BIGINT) AS active_vehicles,
       CAST(sum(total_signals_count) AS BIGINT) AS total_signals_count
FROM stats GROUP BY date, hour_of_day
"""

# The same for every day of the history.
FLEET_BY_HOUR_ALL_DAYS_SQL = """
WITH stats AS (
  SELECT CAST(signal_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
         CAST(hour(signal_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
         line_number,
         count(*) AS total_signals_count,
         count(DISTINCT vehicle_id) AS active_vehicles_count
  FROM vehicle_positions
  GROUP BY ALL
)
SELECT date, hour_of_day,
       CAST(sum(active_vehicles_count) AS BIGINT) AS active_vehicles,
       CAST(sum(total_signals_count) AS BIGINT) AS total_signals_count
FROM stats GROUP BY date, hour_of_day
"""

# First ten line-hour rows in date, hour and line order (line as text, null first).
SORTED_STATS_PREVIEW_SQL = f"""
WITH stats AS ({_DAY_STATS_SQL})
SELECT *, CAST(row_number() OVER (ORDER BY date, hour_of_day, line_number ASC NULLS FIRST) AS INTEGER)
         AS row_rank
FROM stats
ORDER BY row_rank
LIMIT 10
"""

_DAY_CELLS_SQL = """
  SELECT CASE WHEN regexp_matches(CAST(latitude AS VARCHAR), '(?i)nan|inf') THEN latitude
              ELSE CAST(round(TRY_CAST(latitude AS DECIMAL(18, 9)), 3) AS DOUBLE) END AS grid_lat,
         CASE WHEN regexp_matches(CAST(longitude AS VARCHAR), '(?i)nan|inf') THEN longitude
              ELSE CAST(round(TRY_CAST(longitude AS DECIMAL(18, 9)), 3) AS DOUBLE) END AS grid_lon,
         CAST(hour(signal_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
         CAST(count(*) AS BIGINT) AS traffic_density,
         CAST(count(DISTINCT line_number) AS BIGINT) AS distinct_lines_count
  FROM vehicle_positions
  WHERE CAST(signal_timestamp AT TIME ZONE 'UTC' AS DATE) = DATE '2025-11-20'
  GROUP BY ALL
"""

# Cell-hours with 50 pings or more.
DEPOT_CELLS_SQL = f"""
WITH heatmap AS ({_DAY_CELLS_SQL})
SELECT * FROM heatmap WHERE traffic_density >= 50
"""

# One frame per hour: the hour's cells sorted by latitude, then longitude.
DENSITY_FRAMES_SQL = f"""
WITH heatmap AS ({_DAY_CELLS_SQL})
SELECT hour_of_day,
       list({{'grid_lat': grid_lat, 'grid_lon': grid_lon, 'traffic_density': traffic_density,
              'distinct_lines_count': distinct_lines_count}} ORDER BY grid_lat, grid_lon) AS cells
FROM heatmap GROUP BY hour_of_day
"""

# Silver pings with impossible coordinates and the first issue found.
IMPLAUSIBLE_POSITIONS_SQL = """
SELECT vehicle_id, signal_timestamp, line_number, latitude, longitude,
       CASE WHEN CAST(latitude AS VARCHAR) ILIKE '%nan' OR CAST(longitude AS VARCHAR) ILIKE '%nan' THEN 'not_a_number'
            WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 THEN 'out_of_range'
            ELSE 'zero_fix' END AS issue
FROM vehicle_positions
WHERE CAST(latitude AS VARCHAR) ILIKE '%nan' OR CAST(longitude AS VARCHAR) ILIKE '%nan'
   OR latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
   OR (latitude = 0 AND longitude = 0)
"""


def _day_stats(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    return aggregates.line_hour_stats(load(spark, tables_dir, SILVER_TABLE), day, exact=True)


def line_filter(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, lines: Iterable[str] = DEFAULT_LINES
) -> DataFrame:
    """One day's exact line-hour statistics for the lines a user picked.

    The line filter is applied to silver before aggregating, so only the
    picked lines' rows reach the shuffle.
    """
    silver = reports.for_lines(load(spark, tables_dir, SILVER_TABLE), lines)
    return aggregates.line_hour_stats(silver, day, exact=True)


def busiest_lines(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, k: int = 10) -> DataFrame:
    """The ``k`` lines with the most vehicles active in their peak hour of a day."""
    return reports.busiest_lines(_day_stats(spark, tables_dir, day), k)


def fleet_by_hour(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Vehicles in service and pings per hour of one day, summed over lines."""
    return reports.fleet_by_hour(_day_stats(spark, tables_dir, day))


def fleet_by_hour_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles in service and pings per date and hour over the whole history."""
    stats = aggregates.line_hour_stats(load(spark, tables_dir, SILVER_TABLE), exact=True)
    return reports.fleet_by_hour(stats)


def sorted_stats_preview(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, n: int = 10) -> DataFrame:
    """First ``n`` rows of a day's exact statistics in date, hour and line order."""
    return reports.sorted_preview(_day_stats(spark, tables_dir, day), n)


def density_frames(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, hours: Iterable[int] | None = None
) -> DataFrame:
    """One frame per hour of a day with every occupied cell and its density."""
    heatmap = aggregates.grid_heatmap(load(spark, tables_dir, SILVER_TABLE), day, exact=True)
    return reports.density_frames(heatmap, hours)


def depot_cells(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, max_density: int = 50) -> DataFrame:
    """Cell-hours of a day dense enough to be parked fleets."""
    heatmap = aggregates.grid_heatmap(load(spark, tables_dir, SILVER_TABLE), day, exact=True)
    return reports.depot_cells(heatmap, max_density)


def implausible_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver pings with NaN, out-of-range or zero coordinates."""
    return reports.implausible_positions(load(spark, tables_dir, SILVER_TABLE))


def vehicle_jumps(
    spark: SparkSession, tables_dir: str, max_speed_kmh: float = 150.0, bucket_seconds: int = 3600
) -> DataFrame:
    """Silver pings whose implied speed from the vehicle's previous fix is impossible.

    Complements :func:`implausible_positions`: coordinates that are valid on
    their own but mean a jump no bus or tram can make, such as a GPS glitch
    or a vehicle number typed wrong.
    """
    return tracks.vehicle_jumps(load(spark, tables_dir, SILVER_TABLE), max_speed_kmh, bucket_seconds)
