"""Target table lifecycle: idempotent creation, required targets, puts read back as cells."""

from __future__ import annotations

import tempfile

import pytest

from rillet.operators.cells import current_cells
from rillet.sources import catalog

SCHEMA = "row_key string, family string, qualifier string, seq long, op string, value string"


def test_table_lifecycle(spark):
    table = "nyse.stock_data_thin"
    catalog.ensure_table(spark, table, ["sd"], location=tempfile.mkdtemp(prefix="rillet-nyse-"))
    catalog.ensure_table(spark, table, ["sd"])
    assert catalog.families(spark, table) == ["sd"]
    assert table.split(".")[1] in {r.tableName for r in catalog.list_tables(spark, "nyse").collect()}
    assert {r.col_name for r in catalog.describe(spark, table).collect()} >= {"row_key", "family", "qualifier", "value"}

    # Made-up puts and a delete.
    changes = spark.createDataFrame([("20100104:AAA", "sd", "op", 1, "put", "10.50"),
                                     ("20100104:AAA", "sd", "cp", 2, "put", "10.75"),
                                     ("20100104:AAA", "sd", "cp", 3, "delete", None)], SCHEMA)
    catalog.put_cells(changes, table)
    catalog.put_cells(spark.createDataFrame([("20100104:AAA", "sd", "v", 4, "put", "1200")], SCHEMA), table)
    cells = {r.qualifier: r.value for r in current_cells(spark.table(table)).collect()}
    assert cells == {"op": "10.50", "v": "1200"}

    catalog.truncate(spark, table)
    assert spark.table(table).count() == 0
    catalog.drop(spark, table)
    with pytest.raises(RuntimeError):
        catalog.require_table(spark, table)
