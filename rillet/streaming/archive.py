"""The plain-text archive: each batch's lines, one a line, in files of at most so many lines.

In a local or mounted folder tasks write and read the files themselves. There Spark's text writer starts
a process for every new file, to set its permissions, which takes longer than writing the lines, and its
reader lists every file on the driver. Any other store is written and read through Spark.
"""

from __future__ import annotations

import glob
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.streaming.batches import batch_path, write_batch

FOLDER_FILES = 1000  # a folder is read by one task


def _mounted(spark: SparkSession, path: str) -> str | None:
    """``path`` as a folder of the file system, or None if it lies in another store."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.makeQualified(folder).toUri().getPath() if store.getUri().getScheme() == "file" else None


def write_lines(lines: DataFrame, root: str, batch_id: int, max_rows: int) -> None:
    """Write (or rewrite) one batch's ``value`` under ``root/batch_id=<id>``, at most ``max_rows`` lines a file."""
    lines = lines.select("value")
    folder = _mounted(lines.sparkSession, batch_path(root, batch_id))
    if folder is None:
        write_batch(lines, root, batch_id, fmt="text", maxRecordsPerFile=str(max_rows), lineSep="\n")
        return

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get(), 0
        for batch in batches:
            values = batch.column(0).cast(pa.binary()).to_pylist()
            for at in range(0, len(values), max_rows):
                part = f"{folder}/part={task.partitionId()}/group={number // FOLDER_FILES}"
                if number % FOLDER_FILES == 0:
                    os.makedirs(part, exist_ok=True)
                # A file appears whole, so a second attempt of the task replaces it by an equal one.
                unfinished = f"{part}/.{number}-{task.taskAttemptId()}"
                with open(unfinished, "wb") as file:
                    file.write(b"".join((value or b"") + b"\n" for value in values[at:at + max_rows]))
                os.replace(unfinished, f"{part}/{number}.txt")
                number += 1
        yield from ()

    # A replayed batch starts with an empty folder. Without rows, a write by column leaves no file.
    write_batch(lines.limit(0).withColumn("part", F.lit(0)), root, batch_id, fmt="text", by=("part",))
    lines.mapInArrow(run, "value string").write.format("noop").mode("overwrite").save()


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """``archive_file, value`` of every archived line."""
    folder = _mounted(spark, root)
    if folder is None:
        return spark.read.option("lineSep", "\n").text(root).select(F.col("_metadata.file_path").alias("archive_file"), "value")
    groups = sorted(glob.glob(f"{glob.escape(folder)}/batch_id=*/part=*/group=*"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.column(0).to_pylist():
                for path in glob.iglob(f"{glob.escape(groups[group])}/*.txt"):
                    with open(path, "rb") as file:
                        values = file.read().split(b"\n")[:-1]
                    yield pa.RecordBatch.from_arrays([pa.array([f"file://{path}"] * len(values)), pa.array(values, pa.binary())],
                                                     ["archive_file", "value"])

    found = spark.range(0, len(groups), 1, max(len(groups), 1)).mapInArrow(run, "archive_file string, value binary")
    return found.select("archive_file", F.col("value").cast("string").alias("value"))
