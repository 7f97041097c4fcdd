"""Fields that look right at first sight: text after a JSON object, stray quotes, long decimals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rillet.functions.json import parse_object
from rillet.operators.devices import flatten_readings
from rillet.operators.stocks import csv_fields


@pytest.mark.parametrize("text,whole", [
    ('{"a":1}', True), (' {"a":[1,{"b":"}"}]} ', True), ('{"a":1}{"x":1}', False), ('{"a":1} junk }', False), ('{"a":1},{"b":2}', False),
    ('{"a":1}],[{"b":2}', False), ('{"a":1', False), ("[1]", False), ("", False), (None, False)])
def test_one_object_and_nothing_else(spark, text, whole):
    found = spark.createDataFrame([(text,)], "t string").select(parse_object(F.col("t")).isNotNull().alias("ok")).first().ok
    assert found is whole


def test_temperature_is_cut_toward_zero(spark):
    values = ["21.9999999999", "-3.99", "7", "1e2"]
    template = '{"data":{"deviceId":"d","temperature":%s,"location":{},"time":"1"}}'
    rows = [((template % value).encode(), i) for i, value in enumerate(values)]
    found = flatten_readings(spark.createDataFrame(rows, "value binary, i int")).orderBy("i").collect()
    assert [r.temperature for r in found] == [21, -3, 7, 100]


def test_quotes_count_only_around_a_whole_field(spark):
    lines = {'A,1"0,11': ["A", '1"0', "11"], '"A,B",2': ["A,B", "2"], '"say ""hi""",': ['say "hi"', ""], '"open,2': ['"open', "2"],
             ",,": ["", "", ""], "": [""], '"a"b,c': ['"a"b', "c"], '"",x': ["", "x"]}
    found = spark.createDataFrame([(line,) for line in lines], "v string").select("v", csv_fields("v").alias("f")).collect()
    assert {r.v: r.f for r in found} == lines
