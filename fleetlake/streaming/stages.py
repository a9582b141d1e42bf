"""Incremental stages of the lake, each with its own checkpoint.

* responses -> topic: split landed feed answers into single ping messages
* topic -> bronze: land every message as text with broker and ingest times
* bronze -> silver: validate and deduplicate new bronze rows across runs

Tables that streams keep current are in :mod:`fleetlake.streaming.live`.
Every stage starts from its checkpoint, so a rerun only processes input that
arrived since the last one, and writes through sinks that commit each
micro-batch once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake import schemas
from fleetlake.operators import cleanse
from fleetlake.operators.bronze import to_bronze
from fleetlake.sources import responses, tables, topic
from fleetlake.streaming.runner import run_available

# Files read per micro-batch from a folder source. An available-now run still
# drains the whole backlog, in batches of this size, so a first run over a
# large history does not become one huge batch (for Kafka, pass
# maxOffsetsPerTrigger in the options instead).
MAX_FILES_PER_TRIGGER = 1000


def responses_to_topic(
    spark: SparkSession,
    responses_path: str,
    checkpoint: str,
    topic_landing: str | None = None,
    kafka: dict[str, str] | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publish every ping of each new 2xx response as one unkeyed message.

    Repeated snapshots are published again; the topic's consumers deduplicate.
    Without a broker, messages are appended to ``topic_landing`` with the
    publish time as their record timestamp.
    """
    polls = responses.read_responses(spark, responses_path, streaming=True, max_files_per_trigger=max_files_per_trigger)
    messages = responses.split_successful(polls)
    if topic_landing is not None:
        records = messages.select(
            F.col("value").cast("binary").alias("value"), F.current_timestamp().alias("timestamp")
        )
        writer = topic.publish(records, checkpoint, landing_path=topic_landing)
    else:
        writer = topic.publish(topic.as_messages(messages), checkpoint, options=kafka)
    return run_available(writer, processing_time=processing_time)


def topic_to_bronze(
    spark: SparkSession,
    bronze_path: str,
    checkpoint: str,
    topic_landing: str | None = None,
    kafka: dict[str, str] | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append every new topic message to bronze exactly once, duplicates kept."""
    records = topic.read_topic(spark, options=kafka, landing_path=topic_landing, max_files_per_trigger=max_files_per_trigger)
    writer = tables.append_stream(to_bronze(records), bronze_path, checkpoint)
    return run_available(writer, processing_time=processing_time)


def bronze_to_silver(
    spark: SparkSession,
    bronze_path: str | list[str],
    silver_path: str,
    checkpoint: str,
    as_of: str | dt.datetime | None = None,
    max_age_days: int = cleanse.MAX_AGE_DAYS,
    feed_tz: str = "UTC",
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Turn new bronze rows into silver pings, never repeating a key across runs.

    Several bronze folders (such as a read-only history and the folder new
    messages land in) are read as one stream. Each micro-batch is cleaned like
    a batch rebuild, so repeats of a hot key are collapsed before any shuffle,
    and adds the keys that stored silver lacks. Silver is an ordinary table:
    a rebuild may replace it between two runs.
    """
    paths = [bronze_path] if isinstance(bronze_path, str) else list(bronze_path)
    parts = [tables.read_table_stream(spark, p, schemas.BRONZE, max_files_per_trigger=max_files_per_trigger) for p in paths]
    bronze = parts[0]
    for part in parts[1:]:
        bronze = bronze.unionByName(part)
    pings = cleanse.valid_pings(bronze, as_of, max_age_days, feed_tz)

    def add(batch: DataFrame, batch_id: int) -> None:
        """Append the batch's new keys; a retried batch finds them stored already."""
        cleanse.append_new_pings(batch, silver_path)

    return run_available(pings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add), processing_time=processing_time)


def publish_positions(
    spark: SparkSession,
    silver_path: str,
    checkpoint: str,
    topic_landing: str | None = None,
    kafka: dict[str, str] | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publish every new silver ping as one message keyed by its vehicle.

    ``kafka`` holds the broker's options (:func:`fleetlake.sources.topic.kafka_sink_options`);
    without a broker, messages are appended to ``topic_landing``.
    """
    pings = tables.read_table_stream(spark, silver_path, schemas.SILVER, max_files_per_trigger=max_files_per_trigger)
    writer = topic.publish(topic.position_messages(pings), checkpoint, options=kafka, landing_path=topic_landing)
    return run_available(writer, processing_time=processing_time)
