"""Service quality: figures that changed after publication, and lines that ran short."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.functions.timebuckets import SECONDS_PER_DAY, as_day, day_range, utc_date
from fleetlake.operators.aggregates import line_hour_stats, with_time_buckets

GROUP = ["date", "hour_of_day", "line_number"]


def publication_figures(silver: DataFrame, publish_hour: int = 6) -> DataFrame:
    """Exact line-hour statistics as first published and as they are now.

    A date is published at ``publish_hour`` UTC of the next date, from the pings
    stored by then. Both views come from one pass: pings are counted per vehicle
    first, which also keeps a busy line from landing in one task.
    """
    published_at = (F.floor(F.unix_seconds("signal_timestamp") / SECONDS_PER_DAY) + 1) * SECONDS_PER_DAY + publish_hour * 3600
    in_time = F.unix_micros("ingestion_time") <= published_at * 1_000_000
    of_vehicle = with_time_buckets(silver).groupBy(*GROUP, "vehicle_id").agg(F.count(F.lit(1)).alias("now"), F.count_if(in_time).alias("then"))
    return of_vehicle.groupBy(*GROUP).agg(
        F.sum("then").alias("published_signals_count"),
        F.sum("now").alias("current_signals_count"),
        F.count(F.when(F.col("then") > 0, F.col("vehicle_id"))).alias("published_vehicles_count"),
        F.count("vehicle_id").alias("current_vehicles_count"),
    )


def service_drops(silver: DataFrame, day: str | dt.date, lookback: int = 7, share: float = 0.5) -> DataFrame:
    """Lines that ran fewer than ``share`` of their usual vehicles in an hour of ``day``.

    The usual number is the mean over the ``lookback`` dates before ``day``, dates
    without any ping left out. An hour without pings of a line counts as none, without
    being made up first: the sum over the dates is divided by their number.
    """
    day = as_day(day)
    first, start, end = day - dt.timedelta(days=lookback), day_range(day)[0], day_range(day)[1]
    ts = F.col("signal_timestamp")
    recent = silver.filter((ts >= F.lit(day_range(first)[0])) & (ts < F.lit(end)))
    if schemas.SILVER_DATE in silver.columns:
        recent = recent.filter(F.col(schemas.SILVER_DATE).between(F.lit(first), F.lit(day)))
    observed = recent.filter(ts < F.lit(start)).agg(F.count_distinct(utc_date(ts))).scalar()
    vehicles, earlier = F.col("active_vehicles_count"), F.col("date") < F.lit(day)
    hours = line_hour_stats(recent.filter(F.col("line_number").isNotNull()), exact=True).groupBy("hour_of_day", "line_number")
    known = hours.agg(F.sum(F.when(earlier, vehicles)).alias("total"), F.coalesce(F.sum(F.when(~earlier, vehicles)), F.lit(0)).alias("active_vehicles"))
    usual = known.select("hour_of_day", "line_number", (F.col("total") / observed).alias("usual_vehicles"), "active_vehicles")
    return usual.filter((F.col("usual_vehicles") >= 1) & (F.col("active_vehicles") < F.col("usual_vehicles") * share))
