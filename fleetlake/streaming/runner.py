"""Running stream writers."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(
    writer: DataStreamWriter,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stream.

    By default it processes the whole backlog in rate-limited micro-batches,
    blocks until done and stops (an available-now trigger), which suits a
    scheduled job. With ``processing_time`` (such as ``"15 seconds"``) it
    runs continuously and returns the running query.
    """
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query
