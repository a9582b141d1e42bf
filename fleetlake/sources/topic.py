"""The message topic between the feed and the lake.

With a broker, reading and publishing go through Spark's Kafka connector.
Without one, a folder of Parquet files with the Kafka source's columns stands
in for the topic: ``read_topic`` streams it and ``publish`` appends to it, so
the same stages run offline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetlake import schemas
from fleetlake.sources.tables import read_table_stream


def kafka_options(
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    security_protocol: str | None = "SASL_SSL",
    sasl_mechanism: str | None = "PLAIN",
    sasl_jaas_config: str | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options of a Kafka subscription.

    By default it starts from the earliest offset, and lost offsets do not
    fail the query. Credentials go in ``sasl_jaas_config``, supplied by the
    caller from its secret store.
    """
    options = {"subscribe": topic, "startingOffsets": starting_offsets, "failOnDataLoss": str(fail_on_data_loss).lower()}
    return options | _connection(servers, security_protocol, sasl_mechanism, sasl_jaas_config) | (extra or {})


def kafka_sink_options(
    servers: str,
    topic: str,
    security_protocol: str | None = "SASL_SSL",
    sasl_mechanism: str | None = "PLAIN",
    sasl_jaas_config: str | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for publishing to a topic, secured like :func:`kafka_options`.

    Producer settings, such as ``kafka.acks`` or ``kafka.compression.type``, go in ``extra``.
    """
    return {"topic": topic} | _connection(servers, security_protocol, sasl_mechanism, sasl_jaas_config) | (extra or {})


def _connection(servers: str, security_protocol: str | None, sasl_mechanism: str | None, sasl_jaas_config: str | None) -> dict[str, str]:
    """Address and credentials of a broker."""
    options = {"kafka.bootstrap.servers": servers}
    if security_protocol:
        options["kafka.security.protocol"] = security_protocol
    if sasl_mechanism:
        options["kafka.sasl.mechanism"] = sasl_mechanism
    if sasl_jaas_config:
        options["kafka.sasl.jaas.config"] = sasl_jaas_config
    return options


def read_topic(
    spark: SparkSession,
    options: dict[str, str] | None = None,
    landing_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of topic records with ``value`` (binary) and ``timestamp``.

    Give Kafka ``options`` (see :func:`kafka_options`) or the ``landing_path``
    of a folder of records with the same columns.
    """
    if landing_path is not None:
        return read_table_stream(spark, landing_path, schemas.TOPIC_RECORDS, "parquet", max_files_per_trigger)
    if not options:
        raise ValueError("give Kafka options or a landing path")
    return spark.readStream.format("kafka").options(**options).load()


def as_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """One unkeyed message per row: the ``value`` column as UTF-8 text."""
    return df.select(F.col(value).cast("string").alias("value"))


def position_messages(silver: DataFrame) -> DataFrame:
    """One message per ping: its vehicle as ``key`` and all columns as a JSON object in ``value``.

    Times are ISO 8601 in UTC with microseconds. Missing values are left out, and so
    are coordinates that are not finite, which JSON cannot hold.
    """
    columns = []
    for name in schemas.SILVER_COLUMNS:
        column = F.col(name)
        if name in ("latitude", "longitude"):
            column = F.when(~F.isnan(column) & (F.abs(column) != float("inf")), column)
        columns.append(column.alias(name))
    written = F.to_json(F.struct(*columns), {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"})
    return silver.select(F.col("vehicle_id").alias("key"), written.alias("value"))


def publish(
    messages: DataFrame,
    checkpoint: str,
    options: dict[str, str] | None = None,
    landing_path: str | None = None,
    fmt: str = "parquet",
) -> DataStreamWriter:
    """Writer that publishes a stream of messages.

    With Kafka ``options`` (``kafka.bootstrap.servers`` and ``topic``) rows go
    to the broker; with ``landing_path`` they are appended to a folder. Start
    it with :func:`fleetlake.streaming.run_available`.
    """
    writer = messages.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if landing_path is not None:
        return writer.format(fmt).option("path", landing_path)
    if not options:
        raise ValueError("give Kafka options or a landing path")
    return writer.format("kafka").options(**options)
