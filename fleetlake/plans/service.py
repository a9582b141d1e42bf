"""Service jobs: duty log, travel speeds, lines that ran short, and corrected statistics.

All read the silver table ``vehicle_positions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.operators import service, tracks
from fleetlake.plans.common import DEFAULT_DAY, load, output_dir
from fleetlake.sources import tables
from fleetlake.sources.versions import Version

SILVER_TABLE = "vehicle_positions"

_FIXES_SQL = """
  SELECT *, NOT (CAST(latitude AS VARCHAR) ILIKE '%nan' OR CAST(longitude AS VARCHAR) ILIKE '%nan'
                 OR latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
                 OR (latitude = 0 AND longitude = 0)) AS usable
  FROM vehicle_positions WHERE vehicle_id IS NOT NULL
"""
_KM_SQL = """2 * 6371 * asin(sqrt(least(1, pow(sin(radians(latitude - before_lat) / 2), 2)
  + cos(radians(before_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - before_lon) / 2), 2))))"""

# Duties with a gap of at most 30 minutes, as DuckDB SQL over vehicle_positions.
VEHICLE_DUTIES_SQL = f"""
WITH fixes AS ({_FIXES_SQL}),
gaps AS (
  SELECT *, CASE WHEN signal_timestamp - lag(signal_timestamp) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM fixes WINDOW w AS (PARTITION BY vehicle_id, line_number, brigade ORDER BY signal_timestamp)
),
duties AS (
  SELECT *, sum(starts) OVER (PARTITION BY vehicle_id, line_number, brigade ORDER BY signal_timestamp) AS duty FROM gaps
),
steps AS (
  SELECT *, lag(latitude) OVER w AS before_lat, lag(longitude) OVER w AS before_lon FROM duties WHERE usable
  WINDOW w AS (PARTITION BY vehicle_id, line_number, brigade, duty ORDER BY signal_timestamp)
),
lengths AS (SELECT vehicle_id, line_number, brigade, duty, sum({_KM_SQL}) AS km
  FROM steps WHERE before_lat IS NOT NULL GROUP BY ALL)
SELECT d.vehicle_id, d.line_number, d.brigade, min(signal_timestamp) AS duty_start, max(signal_timestamp) AS duty_end,
       CAST(count(*) AS BIGINT) AS ping_count, coalesce(any_value(km), 0) AS distance_km
FROM duties d LEFT JOIN lengths l
  ON d.vehicle_id = l.vehicle_id AND d.line_number IS NOT DISTINCT FROM l.line_number
 AND d.brigade IS NOT DISTINCT FROM l.brigade AND d.duty = l.duty
GROUP BY d.vehicle_id, d.line_number, d.brigade, d.duty
"""

# Mean speed of steps of at most five minutes and 150 km/h, per cell and hour of their later ping.
TRAVEL_SPEEDS_SQL = f"""
WITH fixes AS ({_FIXES_SQL}),
steps AS (
  SELECT *, lag(latitude) OVER w AS before_lat, lag(longitude) OVER w AS before_lon,
         epoch(signal_timestamp) - epoch(lag(signal_timestamp) OVER w) AS seconds
  FROM fixes WHERE usable WINDOW w AS (PARTITION BY vehicle_id ORDER BY signal_timestamp)
),
lengths AS (SELECT *, {_KM_SQL} AS km FROM steps WHERE seconds <= 300)
SELECT CAST(round(TRY_CAST(latitude AS DECIMAL(18, 9)), 3) AS DOUBLE) AS grid_lat,
       CAST(round(TRY_CAST(longitude AS DECIMAL(18, 9)), 3) AS DOUBLE) AS grid_lon,
       CAST(hour(signal_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       CAST(count(*) AS BIGINT) AS step_count, sum(km) / sum(seconds) * 3600 AS mean_speed_kmh
FROM lengths WHERE km / seconds * 3600 <= 150
GROUP BY ALL
"""

# Lines below half of their mean vehicles of the seven dates before.
SERVICE_DROPS_SQL = """
WITH recent AS (
  SELECT CAST(signal_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
         CAST(hour(signal_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, line_number, vehicle_id
  FROM vehicle_positions
  WHERE CAST(signal_timestamp AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-11-13' AND DATE '2025-11-20'
),
hours AS (
  SELECT date, hour_of_day, line_number, count(DISTINCT vehicle_id) AS vehicles FROM recent WHERE line_number IS NOT NULL GROUP BY ALL
),
usual AS (
  SELECT hour_of_day, line_number,
         sum(vehicles) FILTER (date < DATE '2025-11-20')
           / (SELECT count(DISTINCT date) FROM recent WHERE date < DATE '2025-11-20') AS usual_vehicles,
         CAST(coalesce(sum(vehicles) FILTER (date = DATE '2025-11-20'), 0) AS BIGINT) AS active_vehicles
  FROM hours GROUP BY ALL
)
SELECT * FROM usual WHERE usual_vehicles >= 1 AND active_vehicles < 0.5 * usual_vehicles
"""

# Line-hour figures with pings stored after 06:00 UTC of the next date.
GOLD_RESTATEMENT_SQL = """
WITH pings AS (
  SELECT CAST(signal_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
         CAST(hour(signal_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, line_number, vehicle_id,
         ingestion_time AT TIME ZONE 'UTC' <= CAST(signal_timestamp AT TIME ZONE 'UTC' AS DATE) + INTERVAL 30 HOUR AS in_time
  FROM vehicle_positions
)
SELECT date, hour_of_day, line_number,
       CAST(count(*) FILTER (in_time) AS BIGINT) AS published_signals_count, CAST(count(*) AS BIGINT) AS current_signals_count,
       CAST(count(DISTINCT vehicle_id) FILTER (in_time) AS BIGINT) AS published_vehicles_count,
       CAST(count(DISTINCT vehicle_id) AS BIGINT) AS current_vehicles_count
FROM pings GROUP BY ALL HAVING count(*) FILTER (NOT in_time) > 0
"""


def vehicle_duties(spark: SparkSession, tables_dir: str, max_gap_minutes: int = 30) -> DataFrame:
    """Who served which line and brigade, from when to when, and how many kilometres."""
    return tracks.vehicle_duties(load(spark, tables_dir, SILVER_TABLE), max_gap_minutes * 60)


def travel_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast vehicles move through each grid cell in each hour of the day."""
    return tracks.travel_speeds(load(spark, tables_dir, SILVER_TABLE))


def service_drops(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, lookback: int = 7, share: float = 0.5) -> DataFrame:
    """Lines with far fewer vehicles than usual in an hour of a day, vanished lines included."""
    return service.service_drops(load(spark, tables_dir, SILVER_TABLE), day, lookback, share)


def gold_restatement(spark: SparkSession, tables_dir: str, publish_hour: int = 6, out_dir: str | None = None) -> DataFrame:
    """Correct the published statistics for pings that were stored late; returns the figures that changed.

    Only dates with a changed figure are replaced in the statistics kept by date, all
    in one step. A first run stores every date.
    """
    path = f"{output_dir(spark, out_dir, 'gold')}/line_hour_stats_restated"
    compared = tables.workspace(spark, "restatement")
    service.publication_figures(load(spark, tables_dir, SILVER_TABLE), publish_hour).write.parquet(compared)
    figures = spark.read.parquet(compared)
    changed = figures.filter("current_signals_count > published_signals_count")
    published = Version(spark, path)
    renewed = figures.join(changed.select("date").distinct(), "date", "left_semi") if published.parts else figures
    counts = [F.col("current_signals_count").alias("total_signals_count"), F.col("current_vehicles_count").alias("active_vehicles_count")]
    published.replace(tables.rebalance(renewed.select(*service.GROUP, *counts), ["date"]), "date", "restatement")
    return changed


def restated_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The statistics that :func:`gold_restatement` keeps under ``out_dir``."""
    return Version(spark, f"{out_dir.rstrip('/')}/line_hour_stats_restated").read(schemas.LINE_HOUR_STATS)
