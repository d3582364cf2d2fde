"""Continuous deployments of the streaming jobs (processing-time triggers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from khabar.operators import classifier as K
from khabar.streaming import headlines as SH
from khabar.streaming.runner import start


def start_classification(spark: SparkSession, broker: DataFrame, model_path: str, target: str,
                         checkpoint: str, every: str = "1 minute") -> StreamingQuery:
    """Score arriving headline messages with a saved model; append curated rows per source.

    ``broker`` is a Kafka source (``sources.messages.read_kafka_stream``) or
    any stream with its columns.  The checkpoint makes restarts resume where
    the last run stopped without losing or repeating rows.
    """
    curated = SH.classify_stream(broker, K.load(model_path))
    writer = (curated.writeStream.format("parquet").outputMode("append").partitionBy("source")
              .option("checkpointLocation", checkpoint).trigger(processingTime=every))
    return start(spark, writer, target)


def start_curated_store(spark: SparkSession, broker: DataFrame, target: str, checkpoint: str,
                        every: str = "1 minute") -> StreamingQuery:
    """Append decoded titled headlines to a store partitioned by source and UTC day."""
    writer = (SH.curated_rows(broker).writeStream.format("parquet").outputMode("append")
              .partitionBy("source", "day").option("checkpointLocation", checkpoint)
              .trigger(processingTime=every))
    return start(spark, writer, target)
