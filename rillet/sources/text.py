"""Line sources: log files read once, followed as they rotate in, or lines from a socket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``, with where each line came from.

    Sorting by ``(file_name, block_start, line_order)`` reproduces file order: a split never
    spans files, and the id taken at the scan grows with the position inside a split.
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("block_start"),
                    F.monotonically_increasing_id().alias("line_order"),
                    F.col("value")))


def follow_logs(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New log files in ``directory`` as a stream of lines.

    Rotated (closed) files are picked up once each; lines appended to a file already read
    are not seen again, so point this at the folder that receives finished files.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(directory).select(F.col("_metadata.file_path").alias("file_name"), "value")


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket, for demos; the source keeps no offsets and cannot replay."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
