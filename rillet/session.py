"""Session settings the pipelines rely on, and the shared work folder for jobs that write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs for correct results: times are read and written in UTC,
# unparseable dates become NULL instead of raising, and JSON objects with a repeated
# key keep the last value, as common JSON readers do.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that shape the physical plan; applied only when the caller has not chosen.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators need; leaves plan tuning chosen by the caller alone."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "rillet",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session for local runs and tests: UI off, small shuffle count, UTC."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**DEFAULT_CONF, **REQUIRED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, from ``spark.checkpoint.dir``.

    On a cluster this must name a shared file system. Only a local-mode session without the
    setting gets a fresh folder of its own, which its Spark context then keeps.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if context.getCheckpointDir():
            return context.getCheckpointDir()
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and job outputs")
        root = tempfile.mkdtemp(prefix="rillet-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A path under the work root that no earlier run used, for one job's outputs."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under a new folder of the work root and read it back.

    For an intermediate that several branches of one plan read: the branches would each
    recompute it (Catalyst prunes their columns differently, so no exchange is shared). This
    also cuts the lineage, so a lost executor does not replay the work before it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
