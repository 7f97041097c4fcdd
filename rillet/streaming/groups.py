"""Consumer groups that carry on where they stopped.

Each run delivers to every group the records after its saved positions, then saves the new ones. A
run's deliveries and positions lie in folders named by the run's number. The run counts once its
positions are written: one that stops earlier is done again under the same number and replaces
what it left behind, so no group misses a record or gets it in two runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.records import PLACE, latest_commits, unread
from rillet.streaming.batches import batch_path, finished_batches, write_batch


class GroupReader:
    """Deliveries and saved positions of consumer groups, under ``path``."""

    def __init__(self, path: str):
        self.deliveries, self.positions = os.path.join(path, "deliveries"), os.path.join(path, "positions")

    def start_from(self, commits: DataFrame) -> None:
        """Take over the groups' own commits as run 0, unless positions are saved here already."""
        if not finished_batches(commits.sparkSession, self.positions):
            write_batch(latest_commits(commits), self.positions, 0)

    def saved(self, spark: SparkSession) -> DataFrame:
        """``group_id, topic, partition, committed_offset``: the next offset that each group will read."""
        return spark.read.parquet(batch_path(self.positions, finished_batches(spark, self.positions)[-1]))

    def deliver(self, records: DataFrame) -> DataFrame:
        """Deliver what is new in ``records`` to every group, save the positions and return the delivery."""
        spark = records.sparkSession
        run = finished_batches(spark, self.positions)[-1] + 1
        saved = self.saved(spark)
        write_batch(unread(saved.withColumn("commit_time", F.lit(0)), records), self.deliveries, run)
        delivered = spark.read.parquet(batch_path(self.deliveries, run))
        reached = delivered.groupBy("group_id", *PLACE).agg((F.max("offset") + 1).alias("committed_offset"))
        kept = saved.join(reached, ["group_id", *PLACE], "left_anti")
        write_batch(kept.unionByName(reached), self.positions, run)
        return delivered
