"""Feed consolidation, count merging, snapshot deletes, epoch conversion and record text."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillet.functions.text import compose_key, describe_record
from rillet.functions.time import epoch_to_iso, minute_stamp
from rillet.operators.cells import delete_cells
from rillet.operators.countries import merge_counts
from rillet.operators.records import consolidate


def test_consolidate_keeps_duplicates(spark):
    a = spark.createDataFrame([("x",), ("x",)], "value string")
    b = spark.createDataFrame([("x",)], "value string")
    rows = consolidate({"a": a, "b": b}).collect()
    assert sorted((r.origin, r.value) for r in rows) == [("a", "x"), ("a", "x"), ("b", "x")]


def test_merge_counts(spark):
    stored = spark.createDataFrame([("m1", "France", 2), ("m1", "ALIEN", 1)], "rounded_timestamp string, country string, visits long")
    delta = spark.createDataFrame([("m1", "France", 3), ("m2", "Peru", 1)], "rounded_timestamp string, country string, visits long")
    got = {(r.rounded_timestamp, r.country): r.visits for r in merge_counts(stored, delta).collect()}
    assert got == {("m1", "France"): 5, ("m1", "ALIEN"): 1, ("m2", "Peru"): 1}


def test_delete_cells_on_snapshot(spark):
    cells = spark.createDataFrame([("1", "cf1", "a", "v"), ("1", "cf1", "b", "w")],
                                  "row_key string, family string, qualifier string, value string")
    deletes = spark.createDataFrame([("1", "cf1", "a"), ("1", "cf1", "zz")], "row_key string, family string, qualifier string")
    assert [r.qualifier for r in delete_cells(cells, deletes).collect()] == ["b"]


def test_epoch_units_and_minute_floor(spark):
    df = spark.createDataFrame([("1234567890",), ("x",), ("999999999999999999",)], "t string")
    got = df.select(epoch_to_iso(F.col("t")).alias("ms"), epoch_to_iso(F.col("t"), "s").alias("s")).collect()
    assert (got[0].ms, got[0].s) == ("1970-01-15T06:56:07.890Z", "2009-02-13T23:31:30.000Z")
    assert got[1].ms is None and got[2].s is None
    ts = spark.createDataFrame([("2024-03-04 10:59:59.999",)], "t string").select(F.to_timestamp("t").alias("t"))
    assert ts.select(minute_stamp("t")).first()[0] == "2024-03-04T10:59:00.000Z"


def test_record_text_and_keys(spark):
    df = spark.createDataFrame([(None, "v", 2, 7), ("k", "v", 0, 1)], "k string, v string, p int, o long")
    got = [r[0] for r in df.select(describe_record(F.col("k"), F.col("v"), F.col("p"), F.col("o"))).collect()]
    assert got == ["Received message: (null, v) from 2 at offset 7", "Received message: (k, v) from 0 at offset 1"]
    keys = df.select(compose_key(F.col("k"), F.col("v"), sep="-").alias("key")).collect()
    assert [r.key for r in keys] == [None, "k-v"]


def test_log_times_take_english_months_in_any_case(spark):
    from rillet.functions.time import log_time

    times = ["[04/Mar/2024:04:47:19", "04/Mar/2024:04:47:19", "04/MAR/2024:04:47:19", "04/mar/2024:04:47:19", "04/Mär/2024:04:47:19", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in times], "t string").select(log_time("t")).collect()]
    assert [t is not None for t in got] == [True, True, True, True, False, False, False]


def test_forecast_without_traffic(spark):
    from rillet.operators.forecast import next_hour_after, seasonal_forecast

    none = spark.createDataFrame([], "department_name string, hour timestamp, visits long")
    assert seasonal_forecast(none, next_hour_after(none)).count() == 0
