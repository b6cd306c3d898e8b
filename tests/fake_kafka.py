"""A fake Spark data source with the Kafka connector's options and schema, backed by a folder instead of brokers."""

import json

_KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
