"""Kafka topics as sources and sinks, through Spark's Kafka connector.

The connector jar (``spark-sql-kafka-0-10``) must be on the classpath of the cluster. The
functions here only configure readers and writers and shape the record columns, so the
transforms downstream work the same on an archived topic table with the same columns.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def subscribe(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest",
              max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Follow every partition of ``topic`` as a stream.

    ``starting_offsets`` applies only to a query without a checkpoint; a restarted query
    resumes from the offsets saved in its checkpoint, and stops if records were deleted meanwhile.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def replay(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Everything a topic holds now, from its earliest offsets, as a batch."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load())


def replay_partition(spark: SparkSession, servers: str, topic: str, partition: int) -> DataFrame:
    """One partition of a topic from its first offset, regardless of any saved position."""
    offsets = json.dumps({topic: {str(partition): -2}})
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("assign", json.dumps({topic: [partition]}))
            .option("startingOffsets", offsets)
            .option("endingOffsets", json.dumps({topic: {str(partition): -1}}))
            .load())


def decode_text(col: Column | str) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def publish_columns(df: DataFrame, topic: str | Column, key: Column | None = None,
                    partition: Column | None = None, value: str = "value") -> DataFrame:
    """Shape rows as Kafka sink records: ``topic``, optional ``key`` and ``partition``, ``value``.

    A null key lets the producer spread records over the partitions; equal keys share a
    partition. An explicit ``partition`` column pins each record.
    """
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    cols = [topic_col.alias("topic"),
            (key if key is not None else F.lit(None).cast("string")).alias("key")]
    if partition is not None:
        cols.append(partition.cast("int").alias("partition"))
    cols.append(F.col(value).alias("value"))
    return df.select(*cols)


def write_batch(records: DataFrame, servers: str) -> None:
    """Send a batch of sink records; the ``topic`` column chooses each record's topic."""
    (records.write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .save())
