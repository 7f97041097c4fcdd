"""Target tables in Spark's catalog: create if missing, require before writing, and the
lifecycle commands (list, describe, truncate, drop).

A wide-column target is an ordinary Parquet table of cell changes
``(row_key, family, qualifier, seq, op, value)``; its column families are recorded as a
table property. Creation is idempotent for both the database and the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.cells import CELL, PUT, current_cells

CHANGE_COLUMNS = "row_key STRING, family STRING, qualifier STRING, seq BIGINT, op STRING, value STRING"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_table(spark: SparkSession, table: str, families: list[str], location: str | None = None,
                 columns: str = CHANGE_COLUMNS) -> None:
    """Create ``namespace.table`` and its namespace if missing; an existing table is left as is."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")
    where = f" LOCATION '{location}'" if location else ""
    props = ",".join(families)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({columns}) USING parquet{where} "
              f"TBLPROPERTIES ('families' = '{props}')")


def require_table(spark: SparkSession, table: str) -> None:
    """Fail unless the target table exists, instead of silently dropping rows."""
    if not spark.catalog.tableExists(table):
        raise RuntimeError(f"target table {table} does not exist")


def families(spark: SparkSession, table: str) -> list[str]:
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(table)}").collect()}
    return [f for f in props.get("families", "").split(",") if f]


def put_cells(cells: DataFrame, table: str) -> None:
    """Append changes to the target; readers take the last change per cell."""
    require_table(cells.sparkSession, table)
    cells.select("row_key", "family", "qualifier", "seq", "op", "value").write.insertInto(table)


def load_cells(cells: DataFrame, table: str) -> None:
    """Put ``cells`` (row_key, family, qualifier, value) into the target, as one load.

    Only cells whose value isn't stored yet are written, so loading the same cells again changes nothing.
    """
    spark = cells.sparkSession
    require_table(spark, table)
    last = spark.table(table).agg(F.max("seq")).first()[0] or 0
    stored = current_cells(spark.table(table)).alias("stored")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in (*CELL, "value")]
    new = cells.alias("new").join(stored, same, "left_anti")
    put_cells(new.select(*CELL, F.lit(last + 1).cast("long").alias("seq"), F.lit(PUT).alias("op"), "value"), table)


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    return spark.sql(f"SHOW TABLES IN `{namespace}`")


def describe(spark: SparkSession, table: str) -> DataFrame:
    return spark.sql(f"DESCRIBE TABLE {_quote(table)}")


def truncate(spark: SparkSession, table: str) -> None:
    """Remove every row but keep the table. ``TRUNCATE`` refuses tables at an external location,
    so this overwrites the table with no rows, which works for both kinds."""
    schema = spark.table(table).schema
    spark.createDataFrame([], schema).write.insertInto(table, overwrite=True)


def drop(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
