"""Publishing headline messages to broker topics, or to files shaped like them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, options: dict | None = None) -> None:
    """Send ``topic``/``value`` rows, unkeyed, to Kafka (needs the Kafka connector)."""
    (messages.select("topic", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).options(**(options or {})).save())


def publish_to_files(messages: DataFrame, path: str, mode: str = "append") -> None:
    """The same records as Parquet, one folder per topic (channel)."""
    messages.write.mode(mode).partitionBy("topic").parquet(path)
