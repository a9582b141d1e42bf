"""Vehicle tracks: consecutive fixes of each vehicle in signal-time order.

A per-vehicle window would put a tracker that reports far too often into a
single task. Tracks are cut into time buckets instead: the window runs per
vehicle and bucket, and the first fix of a bucket takes its predecessor from
the last fix of the vehicle's previous non-empty bucket, found in a small
aggregate with one row per vehicle and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.grid import grid_coordinate
from fleetlake.functions.timebuckets import utc_hour

EARTH_RADIUS_M = 6371008.8
# Radius that duty lengths and travel speeds are stated for.
SPHERE_KM = 6371.0

DUTY_KEY = ["vehicle_id", "line_number", "brigade"]


def is_plausible() -> Column:
    """Predicate: real coordinates, so not NaN, within the globe and not the zero fix."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
        & ~((lat == 0.0) & (lon == 0.0))
    )


def plausible_fixes(silver: DataFrame) -> DataFrame:
    """Pings with real coordinates (see :func:`is_plausible`)."""
    return silver.filter(is_plausible())


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def with_previous_fix(fixes: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Add each fix's predecessor of the same vehicle: time, latitude and longitude.

    Fixes without a vehicle cannot be sequenced and are left out.
    """
    ts = F.col("signal_timestamp")
    keyed = fixes.filter(F.col("vehicle_id").isNotNull()).withColumn(
        "_bucket", F.floor(F.unix_seconds(ts) / F.lit(bucket_seconds))
    )
    in_bucket = Window.partitionBy("vehicle_id", "_bucket").orderBy("signal_timestamp")
    sequenced = keyed.select(
        "*",
        F.lag("signal_timestamp").over(in_bucket).alias("_prev_ts"),
        F.lag("latitude").over(in_bucket).alias("_prev_lat"),
        F.lag("longitude").over(in_bucket).alias("_prev_lon"),
    )
    last_fix = F.max_by(F.struct("signal_timestamp", "latitude", "longitude"), "signal_timestamp")
    buckets = keyed.groupBy("vehicle_id", "_bucket").agg(last_fix.alias("_last"))
    by_vehicle = Window.partitionBy("vehicle_id").orderBy("_bucket")
    carried = buckets.select("vehicle_id", "_bucket", F.lag("_last").over(by_vehicle).alias("_carry"))
    # One carried row per vehicle and bucket grows with the data: a sort-merge
    # join that reuses the window's partitioning of the fixes, never a broadcast.
    joined = sequenced.join(carried.hint("merge"), ["vehicle_id", "_bucket"], "left")
    first = F.col("_prev_ts").isNull()
    return joined.select(
        *fixes.columns,
        F.when(first, F.col("_carry.signal_timestamp")).otherwise(F.col("_prev_ts")).alias("previous_timestamp"),
        F.when(first, F.col("_carry.latitude")).otherwise(F.col("_prev_lat")).alias("previous_latitude"),
        F.when(first, F.col("_carry.longitude")).otherwise(F.col("_prev_lon")).alias("previous_longitude"),
    )


def vehicle_jumps(silver: DataFrame, max_speed_kmh: float = 150.0, bucket_seconds: int = 3600) -> DataFrame:
    """Fixes whose implied speed from the vehicle's previous plausible fix exceeds ``max_speed_kmh``."""
    fixes = plausible_fixes(silver).select("vehicle_id", "signal_timestamp", "line_number", "latitude", "longitude")
    paired = with_previous_fix(fixes, bucket_seconds).filter(F.col("previous_timestamp").isNotNull())
    distance = haversine_m(F.col("previous_latitude"), F.col("previous_longitude"), F.col("latitude"), F.col("longitude"))
    seconds = F.unix_seconds(F.col("signal_timestamp")) - F.unix_seconds(F.col("previous_timestamp"))
    measured = paired.withColumns({"distance_m": distance, "seconds": seconds.cast("bigint")})
    speed = F.col("distance_m") / F.col("seconds") * F.lit(3.6)
    return measured.withColumn("speed_kmh", speed).filter(F.col("speed_kmh") > F.lit(max_speed_kmh))


def _km(before: Column, after: Column) -> Column:
    """Great-circle distance between two ``(latitude, longitude)`` structs, null if either is."""
    metres = haversine_m(before["latitude"], before["longitude"], after["latitude"], after["longitude"])
    return F.when(before.isNotNull() & after.isNotNull(), metres * F.lit(SPHERE_KM / EARTH_RADIUS_M))


def vehicle_duties(silver: DataFrame, max_gap_seconds: int = 1800, piece_seconds: int = 3600) -> DataFrame:
    """Log of duties: the longest runs of one vehicle, line and brigade without a longer gap between pings.

    Runs are first found within pieces of time, so that a tracker that reports far
    too often is spread over many tasks. Each piece leaves one row per run, with its
    first and last usable fix; rows that continue each other are then joined, and
    the way between them is added.
    """
    micros = F.unix_micros("signal_timestamp")
    piece = F.floor(F.unix_seconds("signal_timestamp") / F.lit(piece_seconds)).alias("piece")
    fix = F.when(is_plausible(), F.struct("latitude", "longitude")).alias("fix")
    pings = silver.filter(F.col("vehicle_id").isNotNull()).select(*DUTY_KEY, "signal_timestamp", piece, fix)

    in_piece = Window.partitionBy(*DUTY_KEY, "piece").orderBy("signal_timestamp")
    follows = micros - F.lag(micros).over(in_piece) <= max_gap_seconds * 1_000_000
    runs = pings.withColumn("starts", F.when(follows, 0).otherwise(1)).withColumn("run", F.sum("starts").over(in_piece))
    usable = F.when(F.col("fix").isNotNull(), F.struct("run", "fix"))
    runs = runs.withColumn("before", F.last(usable, ignorenulls=True).over(in_piece.rowsBetween(Window.unboundedPreceding, -1)))
    way = F.when(F.col("before.run") == F.col("run"), _km(F.col("before.fix"), F.col("fix")))
    timed_fix = F.when(F.col("fix").isNotNull(), F.struct("signal_timestamp", "fix"))
    pieces = runs.groupBy(*DUTY_KEY, "piece", "run").agg(
        F.min("signal_timestamp").alias("start"),
        F.max("signal_timestamp").alias("end"),
        F.count(F.lit(1)).alias("pings"),
        F.sum(way).alias("km"),
        F.min(timed_fix)["fix"].alias("first_fix"),
        F.max(timed_fix)["fix"].alias("last_fix"),
    )

    in_order = Window.partitionBy(*DUTY_KEY).orderBy("start")
    follows = F.unix_micros("start") - F.lag(F.unix_micros("end")).over(in_order) <= max_gap_seconds * 1_000_000
    duties = pieces.withColumn("starts", F.when(follows, 0).otherwise(1)).withColumn("duty", F.sum("starts").over(in_order))
    usable = F.when(F.col("last_fix").isNotNull(), F.struct("duty", "last_fix"))
    duties = duties.withColumn("before", F.last(usable, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    way = F.when(F.col("before.duty") == F.col("duty"), _km(F.col("before.last_fix"), F.col("first_fix")))
    distance = F.coalesce(F.sum("km"), F.lit(0.0)) + F.coalesce(F.sum(way), F.lit(0.0))
    found = duties.groupBy(*DUTY_KEY, "duty").agg(
        F.min("start").alias("duty_start"), F.max("end").alias("duty_end"), F.sum("pings").alias("ping_count"), distance.alias("distance_km")
    )
    return found.drop("duty")


def travel_speeds(silver: DataFrame, max_step_seconds: int = 300, max_speed_kmh: float = 150.0, bucket_seconds: int = 3600) -> DataFrame:
    """Mean speed of the steps that end in each grid cell and UTC hour of the day.

    A step joins a vehicle's successive plausible fixes; longer pauses and
    impossible speeds are left out, standing still counts.
    """
    fixes = plausible_fixes(silver).select("vehicle_id", "signal_timestamp", "latitude", "longitude")
    paired = with_previous_fix(fixes, bucket_seconds)
    seconds = (F.unix_micros("signal_timestamp") - F.unix_micros("previous_timestamp")) / 1e6
    before = F.struct(F.col("previous_latitude").alias("latitude"), F.col("previous_longitude").alias("longitude"))
    steps = paired.withColumn("seconds", seconds).filter((F.col("seconds") > 0) & (F.col("seconds") <= max_step_seconds))
    steps = steps.withColumn("km", _km(before, F.struct("latitude", "longitude"))).filter(F.col("km") * 3600 <= F.col("seconds") * max_speed_kmh)
    cell = [grid_coordinate("latitude").alias("grid_lat"), grid_coordinate("longitude").alias("grid_lon"), utc_hour("signal_timestamp").alias("hour_of_day")]
    speed = F.sum("km") / F.sum("seconds") * 3600
    return steps.groupBy(*cell).agg(F.count(F.lit(1)).alias("step_count"), speed.alias("mean_speed_kmh"))
