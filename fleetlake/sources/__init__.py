"""Readers and writers: feed responses, the message topic, tables and the catalog."""

from fleetlake.sources.responses import read_responses, split_responses, split_successful
from fleetlake.sources.tables import (
    append_stream,
    append_table,
    checkpoint_root,
    drop_table,
    read_table,
    read_table_stream,
    register_table,
    replace_table,
    table_path,
    workspace,
    write_by_date,
)
from fleetlake.sources.topic import as_messages, kafka_options, publish, read_topic

__all__ = [
    "append_stream",
    "append_table",
    "as_messages",
    "checkpoint_root",
    "drop_table",
    "kafka_options",
    "publish",
    "read_responses",
    "read_table",
    "read_table_stream",
    "read_topic",
    "register_table",
    "replace_table",
    "split_responses",
    "split_successful",
    "table_path",
    "workspace",
    "write_by_date",
]
