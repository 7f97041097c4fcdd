"""A copy of the wide-column table that is brought up to date by the cells that differ.

Each synchronisation stores what it sent and the copy it led to in folders named by the change it reached.
The copy counts once its write has ended, so a run that stops earlier is repeated from the same place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.cells import CELL, apply_changes, as_of, changed_since
from rillet.streaming.batches import batch_path, finished_batches, write_batch


class CellCopy:
    """The copy, and what was sent to it, under ``path``."""

    def __init__(self, path: str):
        self.copies, self.sent = os.path.join(path, "copies"), os.path.join(path, "sent")

    def start_from(self, changes: DataFrame, seq: int) -> None:
        """Take the table as it stood after change ``seq`` as the first copy, unless there is one."""
        if not finished_batches(changes.sparkSession, self.copies):
            write_batch(as_of(changes, seq).select(*CELL, "value"), self.copies, seq)

    def reached(self, spark: SparkSession) -> int:
        """The last change that the copy takes into account."""
        return finished_batches(spark, self.copies)[-1]

    def cells(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(batch_path(self.copies, self.reached(spark)))

    def synchronise(self, changes: DataFrame) -> DataFrame:
        """Send the cells that differ and return them; none without newer changes."""
        spark = changes.sparkSession
        start = self.reached(spark)
        last = changes.agg(F.max("seq")).first()[0]
        if last is None or last <= start:
            return changed_since(changes, start).limit(0)
        write_batch(changed_since(changes, start), self.sent, last)
        sent = spark.read.parquet(batch_path(self.sent, last))
        write_batch(apply_changes(self.cells(spark), sent), self.copies, last)
        return sent
