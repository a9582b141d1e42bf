"""Streaming jobs over the landed tables: each runs its stage with an
available-now trigger into a fresh lake folder and returns what it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake import schemas
from fleetlake.plans.common import DEFAULT_AS_OF, output_dir
from fleetlake.plans.ingest import read_silver
from fleetlake.sources import tables
from fleetlake.sources.tables import table_path
from fleetlake.streaming import live, stages

# Messages published to a landing folder: the payload and the publish time.
PUBLISHED = T.StructType([T.StructField("value", T.BinaryType()), T.StructField("timestamp", T.TimestampType())])

KEYED = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def responses_to_topic(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each ping of the landed 2xx responses as one message; returns the messages."""
    lake = output_dir(spark, out_dir, "lake")
    landing = f"{lake}/topic"
    stages.responses_to_topic(
        spark, table_path(tables_dir, "feed_polls"), f"{lake}/_checkpoints/topic", topic_landing=landing
    )
    return tables.read_table(spark, landing, schema=PUBLISHED).select(F.col("value").cast("string").alias("value"))


def topic_to_bronze(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every topic record in the bronze table; returns bronze."""
    lake = output_dir(spark, out_dir, "lake")
    bronze = f"{lake}/bronze"
    stages.topic_to_bronze(
        spark, bronze, f"{lake}/_checkpoints/bronze", topic_landing=table_path(tables_dir, "topic_records")
    )
    return tables.read_table(spark, bronze, schema=schemas.BRONZE)


def bronze_to_silver(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Stream the bronze history into silver; returns silver."""
    lake = output_dir(spark, out_dir, "lake")
    silver = f"{lake}/silver"
    stages.bronze_to_silver(
        spark, table_path(tables_dir, "raw_pings"), silver, f"{lake}/_checkpoints/silver", as_of=as_of
    )
    return read_silver(spark, silver)


def topic_to_silver(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Chain topic -> bronze -> silver, one checkpoint per stage; returns silver."""
    lake = output_dir(spark, out_dir, "lake")
    bronze, silver = f"{lake}/bronze", f"{lake}/silver"
    stages.topic_to_bronze(
        spark, bronze, f"{lake}/_checkpoints/bronze", topic_landing=table_path(tables_dir, "topic_records")
    )
    stages.bronze_to_silver(spark, bronze, silver, f"{lake}/_checkpoints/silver", as_of=as_of)
    return read_silver(spark, silver)


def live_line_hour_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Line-hour statistics kept current over a stream of silver; returns the latest values."""
    lake = output_dir(spark, out_dir, "lake")
    results = f"{lake}/live_line_hour_stats"
    live.live_line_hour_stats(
        spark, table_path(tables_dir, "vehicle_positions"), results, f"{lake}/_checkpoints/live_stats"
    )
    return live.current_stats(spark, results)


def publish_positions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each clean ping as one message keyed by its vehicle; returns the messages."""
    lake = output_dir(spark, out_dir, "lake")
    landing = f"{lake}/positions_topic"
    stages.publish_positions(spark, table_path(tables_dir, "vehicle_positions"), f"{lake}/_checkpoints/positions_topic", topic_landing=landing)
    return tables.read_table(spark, landing, schema=KEYED)


def live_fleet_map(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Every vehicle's newest position, kept current over the topic's messages; returns the map."""
    lake = output_dir(spark, out_dir, "lake")
    positions = f"{lake}/fleet_map"
    live.live_fleet_map(spark, positions, f"{lake}/_checkpoints/fleet_map", topic_landing=table_path(tables_dir, "topic_records"), as_of=as_of)
    return live.fleet_positions(spark, positions)
