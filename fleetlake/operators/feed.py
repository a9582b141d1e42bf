"""Health of the landed feed: what each poll of the HTTP feed returned.

A poll either answers 2xx with a result array (possibly empty), answers 2xx
with something else, or fails. A stalled feed repeats its previous snapshot
verbatim, so a 2xx body equal to the previous poll's body of the same feed is
counted as a repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.timebuckets import utc_date, utc_hour
from fleetlake.sources.responses import result_elements, successful

OUTCOMES = ["rows", "empty", "unparseable", "error"]


def poll_outcomes(polls: DataFrame) -> DataFrame:
    """One row per poll: its feed, UTC date and hour, outcome, ping count and body hash."""
    elements = result_elements("body")
    outcome = (
        F.when(~successful("http_status"), F.lit("error"))
        .when(elements.isNull(), F.lit("unparseable"))
        .when(F.size(elements) == 0, F.lit("empty"))
        .otherwise(F.lit("rows"))
    )
    return polls.select(
        "vehicle_type",
        "polled_at",
        utc_date("polled_at").alias("date"),
        utc_hour("polled_at").alias("hour_of_day"),
        outcome.alias("outcome"),
        F.coalesce(F.size(elements), F.lit(0)).cast("bigint").alias("pings"),
        F.when(successful("http_status"), F.xxhash64("body")).alias("body_hash"),
    )


def with_repeats(outcomes: DataFrame) -> DataFrame:
    """Flag 2xx polls whose body equals the previous poll's body of the same feed.

    Windows run per feed and day, so no task holds more than one feed-day of
    polls; the first poll of a day is compared with the last poll of the
    feed's previous day with polls, through a small per-day aggregate (one row
    per feed and day). Only 64-bit body hashes are shuffled, never the bodies.
    """
    by_day = Window.partitionBy("vehicle_type", "date").orderBy("polled_at")
    ranked = outcomes.withColumn("_previous", F.lag("body_hash").over(by_day)).withColumn(
        "_first", F.row_number().over(by_day) == 1
    )
    last_of_day = outcomes.groupBy("vehicle_type", "date").agg(F.max_by("body_hash", "polled_at").alias("_last"))
    by_feed = Window.partitionBy("vehicle_type").orderBy("date")
    carried = last_of_day.select("vehicle_type", "date", F.lag("_last").over(by_feed).alias("_carried"))
    joined = ranked.join(carried, ["vehicle_type", "date"], "left")
    previous = F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_previous"))
    repeat = F.col("body_hash").isNotNull() & (F.col("body_hash") == previous)
    return joined.withColumn("repeated", F.coalesce(repeat, F.lit(False))).drop("_previous", "_first", "_carried")


def feed_health(polls: DataFrame) -> DataFrame:
    """Polls per UTC date, hour and feed by outcome, with repeated snapshots and pings."""
    flagged = with_repeats(poll_outcomes(polls))
    counts = [F.count(F.when(F.col("outcome") == o, 1)).alias(f"{o}_polls") for o in OUTCOMES]
    return flagged.groupBy("date", "hour_of_day", "vehicle_type").agg(
        F.count(F.lit(1)).alias("polls"),
        *counts,
        F.count(F.when(F.col("repeated"), 1)).alias("repeated_snapshots"),
        F.sum("pings").alias("pings"),
    )
