"""Running visit counters per (minute, country), kept exact across batches, replays and restarts.

Each micro-batch adds its counts as a delta folder named after the batch id, overwritten on replay. Every
so many batches the totals so far are written as a snapshot. Readers take the newest finished snapshot and
the deltas after it, so the work of a read doesn't grow with the table's age. A snapshot holds only
batches that can't be replayed any more, and it counts from the moment its write has ended: a stop at any
step loses nothing and counts nothing twice. Older snapshots and the deltas they hold are no longer read.

The stored form is a cell table: row = minute, family ``metrics``, qualifier = country, value = the total
as decimal text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.countries import merge_counts
from rillet.streaming.batches import batch_path, finished_batches, write_batch

COUNTER_FAMILY = "metrics"
COUNT_SCHEMA = "rounded_timestamp string, country string, visits long"


class CounterTable:
    """Count deltas by batch and snapshots of their totals under one folder, read back as totals."""

    def __init__(self, path: str, snapshot_every: int = 100):
        self.path, self.snapshots, self.snapshot_every = path, os.path.join(path, "_snapshots"), snapshot_every

    def add_batch(self, counts: DataFrame, batch_id: int) -> None:
        """Store one batch's ``(rounded_timestamp, country, visits)``; a replay overwrites it."""
        write_batch(counts.select("rounded_timestamp", "country", F.col("visits").cast("long")), self.path, batch_id)
        if batch_id and batch_id % self.snapshot_every == 0:
            self.take_snapshot(counts.sparkSession, batch_id - 1)  # a batch starts once the one before it is committed

    def take_snapshot(self, spark: SparkSession, last: int) -> None:
        """Write the totals of all batches up to ``last``, none of which may be written again."""
        newest = self._newest_snapshot(spark)
        if newest is None or newest < last:
            write_batch(self._totals(spark, newest, last), self.snapshots, last)

    def _newest_snapshot(self, spark: SparkSession) -> int | None:
        return max(finished_batches(spark, self.snapshots), default=None)

    def _totals(self, spark: SparkSession, snapshot: int | None, last: int | None = None) -> DataFrame:
        newer = [i for i in finished_batches(spark, self.path) if (snapshot is None or i > snapshot) and (last is None or i <= last)]

        def stored(paths: list[str]) -> DataFrame:
            return spark.read.schema(COUNT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], COUNT_SCHEMA)

        return merge_counts(stored([] if snapshot is None else [batch_path(self.snapshots, snapshot)]), stored([batch_path(self.path, i) for i in newer]))

    def totals(self, spark: SparkSession) -> DataFrame:
        return self._totals(spark, self._newest_snapshot(spark))

    def cells(self, spark: SparkSession) -> DataFrame:
        """Totals as text cells: row = minute, family ``metrics``, qualifier = country."""
        t = self.totals(spark)
        return t.select(F.col("rounded_timestamp").alias("row_key"), F.lit(COUNTER_FAMILY).alias("family"),
                        F.col("country").alias("qualifier"), F.col("visits").cast("string").alias("value"))
