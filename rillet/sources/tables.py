"""Batch and streaming readers for the Parquet tables that hold the pipelines' raw inputs.

A data set is a folder with one ``<name>.parquet`` per table. Topic tables hold Kafka's
record form (``key, value, topic, partition, offset, timestamp``); a record is identified by
``(topic, partition, offset)`` and a redelivered record appears as a repeated row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD_KEY = ["topic", "partition", "offset"]

TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

LINE_FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

ACCESS_LINE_SCHEMA = T.StructType([T.StructField("host", T.StringType())] + LINE_FILE_SCHEMA.fields)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data set folder."""
    return spark.read.parquet(table_path(root, name))


def distinct_records(records: DataFrame) -> DataFrame:
    """Each topic record once: repeated rows of one (topic, partition, offset) are copies."""
    return records.dropDuplicates(RECORD_KEY)


def read_records(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A topic table with each record once."""
    return distinct_records(read_table(spark, root, name))


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table folder read as a file stream; new Parquet files are picked up as they land.

    A table is one file or a folder of them. Spark streams a single file only when a pattern names
    it, so the last letter of the path is one.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(os.path.join(root, f"{name}.parque[t]"))


def stream_folder(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file landing in a folder, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
