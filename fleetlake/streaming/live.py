"""Tables that streams keep current: each micro-batch merges its rows into what is stored.

A micro-batch reads and replaces only the partitions that its rows touch, in one
step and labelled with its number, so readers always find a whole table and a
retried batch is not merged twice.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlake import schemas
from fleetlake.operators import aggregates, cleanse
from fleetlake.operators.bronze import to_bronze
from fleetlake.operators.tracks import plausible_fixes
from fleetlake.sources import tables, topic
from fleetlake.sources.versions import OwnVersions, Version
from fleetlake.streaming.runner import run_available
from fleetlake.streaming.stages import MAX_FILES_PER_TRIGGER

FLEET_BUCKETS = 16


def merge_stream(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    schema: StructType,
    key: str,
    reduce: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the table at ``path`` equal to ``merge`` over all rows that the stream has brought.

    ``reduce`` shrinks a micro-batch to rows of ``schema``, ``merge`` combines such
    rows, stored and new ones alike. ``key`` is the partition column. A new
    checkpoint starts the table again, as its stream reads all input again.
    """
    spark, made = rows.sparkSession, OwnVersions()

    def apply(batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the partitions it touches."""
        stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"].replace("-", "")
        current = Version(spark, path)
        own = current.label.startswith(stream)
        if own and current.label == f"{stream}.{batch_id}":
            return
        new = reduce(batch).persist()
        touched = [f"{key}={row[0]}" for row in new.select(F.col(key).cast("string")).distinct().collect()]
        if touched:
            known = current.read(schema, touched if own else [])
            made.add(current.replace(merge(known.unionByName(new)).repartition(key), key, f"{stream}.{batch_id}", whole=not own))
        new.unpersist()

    return run_available(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply), processing_time=processing_time)


def live_line_hour_stats(
    spark: SparkSession,
    silver_path: str,
    results_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep line-hour statistics current as silver grows, reading each silver file once.

    Counts are added up and vehicles merged as sketches. A silver table that was
    rebuilt is followed from its start under a checkpoint of its own; a stream that
    is running while that happens fails, and starts over when it is run again.
    """
    followed = tables.generation(spark, silver_path)
    pings = tables.read_table_stream(spark, silver_path, schemas.SILVER, max_files_per_trigger=max_files_per_trigger)

    def reduce(batch: DataFrame) -> DataFrame:
        """Counts and sketches of the new pings."""
        if tables.generation(spark, silver_path) != followed:
            raise RuntimeError(f"{silver_path} was rebuilt: start the live statistics again")
        return aggregates.line_hour_sketches(batch)

    own_checkpoint = f"{checkpoint}/{followed}"
    return merge_stream(pings, results_path, own_checkpoint, schemas.LINE_HOUR_SKETCHES, "date", reduce, aggregates.merge_sketches, processing_time)


def current_stats(spark: SparkSession, results_path: str) -> DataFrame:
    """Statistics that :func:`live_line_hour_stats` keeps."""
    vehicles = F.hll_sketch_estimate("vehicles").alias("active_vehicles_count")
    return Version(spark, results_path).read(schemas.LINE_HOUR_SKETCHES).select(*schemas.LINE_HOUR_STATS.fieldNames()[:4], vehicles)


def live_fleet_map(
    spark: SparkSession,
    map_path: str,
    checkpoint: str,
    topic_landing: str | None = None,
    kafka: dict[str, str] | None = None,
    as_of: str | dt.datetime | None = None,
    max_age_days: int = cleanse.MAX_AGE_DAYS,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep every vehicle's newest position current from the message topic.

    Only pings with a real position and an accepted signal time count; without
    ``as_of`` the clock of each micro-batch decides. Messages may arrive late,
    repeatedly and in any order.
    """
    records = topic.read_topic(spark, options=kafka, landing_path=topic_landing, max_files_per_trigger=max_files_per_trigger)
    pings = plausible_fixes(cleanse.valid_pings(to_bronze(records), as_of, max_age_days))
    bucket = F.pmod(F.xxhash64("vehicle_id"), F.lit(FLEET_BUCKETS)).cast("int").alias("bucket")

    def reduce(batch: DataFrame) -> DataFrame:
        """Newest position of each vehicle in the batch."""
        return cleanse.newest_positions(batch.select(*schemas.FLEET_MAP.fieldNames()[:6], bucket))

    return merge_stream(pings, map_path, checkpoint, schemas.FLEET_MAP, "bucket", reduce, cleanse.newest_positions, processing_time)


def fleet_positions(spark: SparkSession, map_path: str) -> DataFrame:
    """The live map's positions, one row per vehicle."""
    columns = ["vehicle_id", "line_number", "brigade", "latitude", "longitude", "signal_timestamp"]
    return Version(spark, map_path).read(schemas.FLEET_MAP).select(*columns)
