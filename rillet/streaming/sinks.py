"""Topic sinks for micro-batches: a Kafka topic, or a topic-shaped Parquet folder.

Both take sink records (``topic``, ``key``, ``value`` and optional ``partition``) and a batch
id. The Parquet form keeps a batch's records under its own folder, so a replayed batch
overwrites them; Kafka itself is at-least-once, and consumers drop redelivered copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.sources import kafka
from rillet.streaming.batches import write_batch


class KafkaTopicSink:
    def __init__(self, servers: str):
        self.servers = servers

    def write(self, records: DataFrame, batch_id: int) -> None:
        kafka.write_batch(records, self.servers)


class TableTopicSink:
    """Records kept as Parquet under ``path/batch_id=<id>``; extra columns travel along."""

    def __init__(self, path: str):
        self.path = path

    def write(self, records: DataFrame, batch_id: int) -> None:
        write_batch(records.withColumn("key", F.col("key").cast("string")), self.path, batch_id)

    def records(self, spark: SparkSession) -> DataFrame:
        """Everything sent so far."""
        return spark.read.parquet(self.path)
