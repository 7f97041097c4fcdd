"""Retry-safe micro-batch outputs.

``foreachBatch`` is at-least-once: after a crash, Spark replays the last batch with the
same id. Every write here goes to a folder named after the batch id and overwrites it, so a
replayed batch replaces its own earlier output instead of adding to it. Readers combine all
batch folders. Tie one output folder to one checkpoint: ids restart with a new checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", by: tuple[str, ...] = (), **options: str) -> None:
    """Write (or rewrite) one batch's rows under ``root/batch_id=<id>``, in folders of the columns ``by``."""
    writer = df.write.mode("overwrite").format(fmt).partitionBy(*by)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(batch_path(root, batch_id))


def write_batch_by(df: DataFrame, root: str, batch_id: int, column: str) -> None:
    """Write (or rewrite) one batch's rows under ``root/<column>=<value>/batch_id=<id>``.

    Readers that filter on ``column`` touch its folders only. A replayed batch has the same rows, so it
    replaces exactly the folders that it wrote before.
    """
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column, "batch_id").parquet(root))


def finished_batches(spark: SparkSession, root: str, name: str = "batch_id") -> list[int]:
    """Numbers of the folders ``root/<name>=<number>`` whose write has ended, in ascending order."""
    done = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, f"{name}=*", "_SUCCESS"))
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(int(status.getPath().getParent().getName().partition("=")[2]) for status in found or [])


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All batches written under ``root``, with their ``batch_id`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)
