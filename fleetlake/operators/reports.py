"""Dashboard queries on top of the gold aggregates, and data-quality listings.

Top-k reports sort with ``orderBy().limit()``, which plans as a per-task
top-k followed by one small merge, never a global sort of the input. Ranks
are numbered after the limit, over at most k rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stats_order() -> list[Column]:
    """Presentation order of line-hour statistics: lines sort as text, null first."""
    return [F.asc("date"), F.asc("hour_of_day"), F.asc_nulls_first("line_number")]


def for_lines(stats: DataFrame, lines: Iterable[str]) -> DataFrame:
    """Rows of the chosen lines, compared exactly; a null line matches nothing."""
    return stats.filter(F.col("line_number").isin(list(lines)))


def sort_stats(stats: DataFrame) -> DataFrame:
    """Line-hour statistics in date, hour and line order."""
    return stats.orderBy(*stats_order())


def preview(df: DataFrame, n: int = 10, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """First ``n`` rows in ``order_by`` order, or any ``n`` rows without one."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def ranked(top: DataFrame, order_by: Sequence[Column], rank_col: str) -> DataFrame:
    """Number the rows of an already limited result 1..n in ``order_by`` order."""
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def sorted_preview(stats: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` line-hour rows in presentation order, with ``row_rank``."""
    return ranked(preview(stats, n, stats_order()), stats_order(), "row_rank")


def busiest_lines(stats: DataFrame, k: int = 10) -> DataFrame:
    """Lines ranked by their peak hourly count of active vehicles.

    Ties go to the line text in code-point order, null first, so the ranking
    is fixed.
    """
    order = [F.desc("peak_active_vehicles"), F.asc_nulls_first("line_number")]
    peaks = stats.groupBy("line_number").agg(F.max("active_vehicles_count").alias("peak_active_vehicles"))
    top = ranked(preview(peaks, k, order), order, "peak_rank")
    return top.select("peak_rank", "line_number", "peak_active_vehicles")


def fleet_by_hour(stats: DataFrame) -> DataFrame:
    """Vehicles in service and pings per date and hour, summed over lines.

    A vehicle serving two lines within an hour counts twice.
    """
    return stats.groupBy("date", "hour_of_day").agg(
        F.sum("active_vehicles_count").cast("bigint").alias("active_vehicles"),
        F.sum("total_signals_count").cast("bigint").alias("total_signals_count"),
    )


def density_frames(heatmap: DataFrame, hours: Iterable[int] | None = None) -> DataFrame:
    """One row per hour listing its occupied cells, sorted by latitude then longitude.

    The input is the already aggregated heatmap, so each frame holds at most
    one entry per occupied cell: bounded by the covered area, not by the
    number of pings.
    """
    if hours is not None:
        heatmap = heatmap.filter(F.col("hour_of_day").isin(list(hours)))
    cell = F.struct("grid_lat", "grid_lon", "traffic_density", "distinct_lines_count")
    return heatmap.groupBy("hour_of_day").agg(F.sort_array(F.collect_list(cell)).alias("cells"))


def depot_cells(heatmap: DataFrame, max_density: int = 50) -> DataFrame:
    """Cell-hours dense enough to be parked fleets (density of ``max_density`` or more)."""
    return heatmap.filter(F.col("traffic_density") >= max_density)


def implausible_positions(silver: DataFrame) -> DataFrame:
    """Pings whose coordinates cannot be real fixes, with the first issue found.

    not_a_number (either coordinate NaN), out_of_range (latitude outside
    [-90, 90] or longitude outside [-180, 180]) or zero_fix (both 0).
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    issue = (
        F.when(F.isnan(lat) | F.isnan(lon), F.lit("not_a_number"))
        .when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), F.lit("out_of_range"))
        .when((lat == 0.0) & (lon == 0.0), F.lit("zero_fix"))
    )
    return (
        silver.select("vehicle_id", "signal_timestamp", "line_number", "latitude", "longitude", issue.alias("issue"))
        .filter(F.col("issue").isNotNull())
    )
