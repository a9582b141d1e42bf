"""Gold jobs: daily fleet statistics and heatmap tables, their exact-count
versions, multi-day tables partitioned by date, and catalog registration.

All read the silver table ``vehicle_positions``. The day filter is a literal
timestamp range, so Parquet skips row groups outside the day, and only the
columns an aggregate needs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlake import schemas
from fleetlake.operators import aggregates, reports
from fleetlake.plans.common import DEFAULT_DAY, load, log_preview, output_dir
from fleetlake.sources import tables

SILVER_TABLE = "vehicle_positions"
STATS_TABLE_NAME = "gold_operational_stats"
HEATMAP_TABLE_NAME = "gold_spatial_heatmap"

# Exact daily statistics as DuckDB SQL over vehicle_positions, to test the Spark job.
LINE_HOUR_STATS_EXACT_SQL = """
SELECT CAST(signal_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(hour(signal_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       line_number,
       CAST(count(*) AS BIGINT) AS total_signals_count,
       CAST(count(DISTINCT vehicle_id) AS BIGINT) AS active_vehicles_count
FROM vehicle_positions
WHERE CAST(signal_timestamp AT TIME ZONE 'UTC' AS DATE) = DATE '2025-11-20'
GROUP BY ALL
"""

# Exact daily heatmap as DuckDB SQL. Coordinates go through a decimal so
# that rounding works on the shortest decimal form, as Spark's round does;
# NaN is found by its text, since DuckDB's isnan misses some stored NaNs.
GRID_HEATMAP_EXACT_SQL = """
WITH cells AS (
  SELECT CASE WHEN regexp_matches(CAST(latitude AS VARCHAR), '(?i)nan|inf') THEN latitude
              ELSE CAST(round(TRY_CAST(latitude AS DECIMAL(18, 9)), 3) AS DOUBLE) END AS grid_lat,
         CASE WHEN regexp_matches(CAST(longitude AS VARCHAR), '(?i)nan|inf') THEN longitude
              ELSE CAST(round(TRY_CAST(longitude AS DECIMAL(18, 9)), 3) AS DOUBLE) END AS grid_lon,
         CAST(hour(signal_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
         line_number
  FROM vehicle_positions
  WHERE CAST(signal_timestamp AT TIME ZONE 'UTC' AS DATE) = DATE '2025-11-20'
)
SELECT grid_lat, grid_lon, hour_of_day,
       CAST(count(*) AS BIGINT) AS traffic_density,
       CAST(count(DISTINCT line_number) AS BIGINT) AS distinct_lines_count
FROM cells
GROUP BY ALL
"""

# Exact line-hour statistics of every day.
LINE_HOUR_STATS_ALL_DAYS_SQL = """
SELECT CAST(signal_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(hour(signal_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       line_number,
       CAST(count(*) AS BIGINT) AS total_signals_count,
       CAST(count(DISTINCT vehicle_id) AS BIGINT) AS active_vehicles_count
FROM vehicle_positions
GROUP BY ALL
"""

# Exact heatmap of every day, keyed by date first.
HEATMAP_BY_DAY_SQL = """
WITH cells AS (
  SELECT CAST(signal_timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
         CASE WHEN regexp_matches(CAST(latitude AS VARCHAR), '(?i)nan|inf') THEN latitude
              ELSE CAST(round(TRY_CAST(latitude AS DECIMAL(18, 9)), 3) AS DOUBLE) END AS grid_lat,
         CASE WHEN regexp_matches(CAST(longitude AS VARCHAR), '(?i)nan|inf') THEN longitude
              ELSE CAST(round(TRY_CAST(longitude AS DECIMAL(18, 9)), 3) AS DOUBLE) END AS grid_lon,
         CAST(hour(signal_timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
         line_number
  FROM vehicle_positions
)
SELECT date, grid_lat, grid_lon, hour_of_day,
       CAST(count(*) AS BIGINT) AS traffic_density,
       CAST(count(DISTINCT line_number) AS BIGINT) AS distinct_lines_count
FROM cells
GROUP BY ALL
"""

# Rows of both registered gold tables: one per line-hour and per cell-hour of the day.
GOLD_TABLE_REGISTRATION_SQL = """
SELECT 'gold_operational_stats' AS table_name, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT DISTINCT hour(signal_timestamp AT TIME ZONE 'UTC') AS h, line_number
      FROM vehicle_positions
      WHERE CAST(signal_timestamp AT TIME ZONE 'UTC' AS DATE) = DATE '2025-11-20')
UNION ALL
SELECT 'gold_spatial_heatmap', CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT
             CASE WHEN regexp_matches(CAST(latitude AS VARCHAR), '(?i)nan|inf') THEN 'nan'
                  ELSE CAST(round(TRY_CAST(latitude AS DECIMAL(18, 9)), 3) AS VARCHAR) END AS grid_lat,
             CASE WHEN regexp_matches(CAST(longitude AS VARCHAR), '(?i)nan|inf') THEN 'nan'
                  ELSE CAST(round(TRY_CAST(longitude AS DECIMAL(18, 9)), 3) AS VARCHAR) END AS grid_lon,
             hour(signal_timestamp AT TIME ZONE 'UTC') AS h
      FROM vehicle_positions
      WHERE CAST(signal_timestamp AT TIME ZONE 'UTC' AS DATE) = DATE '2025-11-20')
"""


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, SILVER_TABLE)


def _replace(df: DataFrame, path: str, name: str) -> None:
    """Replace the table stored at ``path``; a catalog table ``name`` then forgets the files it knew."""
    tables.replace_table(df, path)
    if df.sparkSession.catalog.tableExists(name):
        df.sparkSession.catalog.refreshTable(name)


def line_hour_stats_exact(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Pings and exact distinct vehicles per line and UTC hour of one day."""
    return aggregates.line_hour_stats(_silver(spark, tables_dir), day, exact=True)


def grid_heatmap_exact(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Pings and exact distinct lines per 0.001-degree cell and UTC hour of one day."""
    return aggregates.grid_heatmap(_silver(spark, tables_dir), day, exact=True)


def gold_operational_stats(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, out_dir: str | None = None
) -> DataFrame:
    """Replace the gold statistics table with one day's line-hour statistics.

    Vehicles are estimated with a HyperLogLog++ sketch. Rows are stored in
    date, hour and line order; the stored table is returned and its first ten
    rows are logged.
    """
    path = f"{output_dir(spark, out_dir, 'gold')}/operational_stats"
    stats = aggregates.line_hour_stats(_silver(spark, tables_dir), day)
    _replace(reports.sort_stats(stats), path, STATS_TABLE_NAME)
    stored = tables.read_table(spark, path)
    log_preview(reports.sort_stats(stored), STATS_TABLE_NAME)
    return stored


def gold_spatial_heatmap(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, out_dir: str | None = None
) -> DataFrame:
    """Replace the gold heatmap table with one day's cell-hour densities.

    Distinct lines are estimated with a HyperLogLog++ sketch. The stored
    table is returned and ten of its rows are logged.
    """
    path = f"{output_dir(spark, out_dir, 'gold')}/spatial_heatmap"
    heatmap = aggregates.grid_heatmap(_silver(spark, tables_dir), day)
    _replace(heatmap, path, HEATMAP_TABLE_NAME)
    stored = tables.read_table(spark, path)
    log_preview(stored, HEATMAP_TABLE_NAME)
    return stored


def build_gold_tables(silver: DataFrame, day: str, gold_dir: str) -> dict[str, str]:
    """Write both gold tables of ``day`` under ``gold_dir``; returns name -> path."""
    paths = {
        STATS_TABLE_NAME: f"{gold_dir}/operational_stats",
        HEATMAP_TABLE_NAME: f"{gold_dir}/spatial_heatmap",
    }
    _replace(reports.sort_stats(aggregates.line_hour_stats(silver, day)), paths[STATS_TABLE_NAME], STATS_TABLE_NAME)
    _replace(aggregates.grid_heatmap(silver, day), paths[HEATMAP_TABLE_NAME], HEATMAP_TABLE_NAME)
    return paths


def register_gold_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Drop earlier catalog entries (files stay) and register each name over its path.

    Returns one row per name with the number of rows read through it in SQL.
    """
    counts = []
    for name, path in paths.items():
        tables.drop_table(spark, name)
        tables.register_table(spark, name, path)
        counts.append(
            spark.sql(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}")
        )
    result = counts[0]
    for other in counts[1:]:
        result = result.unionByName(other)
    return result


def gold_table_registration(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, out_dir: str | None = None
) -> DataFrame:
    """Build both gold tables of a day and expose them under fixed catalog names."""
    gold_dir = output_dir(spark, out_dir, 'gold')
    paths = build_gold_tables(_silver(spark, tables_dir), day, gold_dir)
    return register_gold_tables(spark, paths)


def line_hour_stats_all_days(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact line-hour statistics of every day, stored partitioned by date.

    Dynamic partition overwrite makes a rerun replace only the dates it
    produces.
    """
    path = f"{output_dir(spark, out_dir, 'gold')}/line_hour_stats_by_date"
    tables.write_by_date(aggregates.line_hour_stats(_silver(spark, tables_dir), exact=True), path)
    return spark.read.schema(schemas.LINE_HOUR_STATS).parquet(path).select(*schemas.LINE_HOUR_STATS.fieldNames())


HEATMAP_BY_DAY = T.StructType([T.StructField("date", T.DateType()), *schemas.HEATMAP.fields])


def heatmap_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact heatmap of every day with its date, stored partitioned by date."""
    path = f"{output_dir(spark, out_dir, 'gold')}/heatmap_by_date"
    heatmap = aggregates.grid_heatmap(_silver(spark, tables_dir), exact=True, by_date=True)
    tables.write_by_date(heatmap, path, spread_by=["hour_of_day"])
    return spark.read.schema(HEATMAP_BY_DAY).parquet(path).select(*HEATMAP_BY_DAY.fieldNames())

