"""Kafka subscription options and sink choice; the broker itself is not available in tests."""

from __future__ import annotations

import pytest

from fleetlake.sources import topic


def test_kafka_options_defaults():
    # Made-up broker address and credentials.
    options = topic.kafka_options("broker.example:9093", "fleet.positions", sasl_jaas_config="made-up-jaas")
    assert options == {
        "kafka.bootstrap.servers": "broker.example:9093",
        "subscribe": "fleet.positions",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": "made-up-jaas",
    }


def test_read_topic_needs_a_source(spark):
    with pytest.raises(ValueError):
        topic.read_topic(spark)


def test_publish_needs_a_target(spark, sf0001):
    stream = spark.readStream.format("rate").load().selectExpr("CAST(value AS STRING) AS value")
    with pytest.raises(ValueError):
        topic.publish(stream, "/nonexistent/checkpoint")
