"""Consecutive row numbers over a whole table without funnelling it through one task.

A global ``row_number()`` with no partition runs in a single task. Here the rows are range
partitioned on the order columns and sorted within each partition; every row's number is its
position inside the partition plus the row counts of all earlier partitions. Only the
per-partition counts (one row per partition) are combined globally.

The range-partitioned rows are checkpointed to the session's checkpoint folder first, so
both uses of them (counting and numbering) see one and the same partitioning, also when a
lost executor forces a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import work_root

_ID_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def partition_count(df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Range partitions for ``df``: Catalyst's size estimate over ``target_bytes``, and at least
    the session's shuffle partition count. Range partitions are not resized adaptively, so
    they are sized up front."""
    spark = df.sparkSession
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return floor
    return max(floor, -(-size // target_bytes))


def global_row_number(df: DataFrame, order: list[str], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: 1 to N in ``order`` (ties broken arbitrarily but consistently)."""
    spark = df.sparkSession
    work_root(spark)
    n = partitions or partition_count(df)
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_rn_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_rn_id"), _ID_BITS)
    placed = ranged.select("*", part.alias("_rn_part"),
                           (F.col("_rn_id") - F.shiftleft(part, _ID_BITS)).alias("_rn_pos"))
    counts = placed.groupBy("_rn_part").agg(F.count("*").alias("_rn_n"))
    before = F.coalesce(F.sum("_rn_n").over(Window.orderBy("_rn_part").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    offsets = counts.select("_rn_part", before.alias("_rn_offset"))
    numbered = placed.join(F.broadcast(offsets), "_rn_part")
    return numbered.select(*df.columns, (F.col("_rn_offset") + F.col("_rn_pos") + F.lit(1)).alias(name))
