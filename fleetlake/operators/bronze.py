"""Bronze: the replayable raw history, one row per received message."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.payload import decode_utf8
from fleetlake.functions.timebuckets import as_instant


def to_bronze(
    records: DataFrame,
    ingested_at: str | dt.datetime | None = None,
    value: str = "value",
    timestamp: str = "timestamp",
) -> DataFrame:
    """Topic records to bronze rows.

    The payload is decoded as UTF-8 (invalid bytes become U+FFFD, null stays
    null) and kept as text; the broker time becomes ``event_timestamp``;
    ``ingestion_time`` is the run's clock, one value per micro-batch or batch
    query unless ``ingested_at`` fixes it. Key, topic, partition and offset
    are dropped. Works on batch and streaming input.
    """
    stamp = F.lit(as_instant(ingested_at)) if ingested_at is not None else F.current_timestamp()
    return records.select(
        decode_utf8(value).alias("json_body"),
        F.col(timestamp).alias("event_timestamp"),
        stamp.alias("ingestion_time"),
    )


def messages_to_bronze(
    messages: DataFrame,
    ingested_at: str | dt.datetime | None = None,
    value: str = "value",
) -> DataFrame:
    """Bronze rows from text messages that never went through a broker.

    Used when landed feed responses are split and ingested in one batch: the
    run's time serves as both broker and ingestion time.
    """
    stamp = F.lit(as_instant(ingested_at)) if ingested_at is not None else F.current_timestamp()
    return messages.select(
        F.col(value).cast("string").alias("json_body"),
        stamp.alias("event_timestamp"),
        stamp.alias("ingestion_time"),
    )
