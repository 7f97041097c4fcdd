"""Record shapes for the topic sink: columns the Kafka sink accepts, and origin headers that
survive a round trip."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillet.operators.records import origin_from_headers, unkeyed, with_origin_headers
from rillet.sources.kafka import decode_text, publish_columns

KAFKA_SINK_COLUMNS = {"topic", "key", "value", "partition", "headers"}


def test_publish_columns(spark):
    lines = spark.createDataFrame([("1.2.3.4 - x",), ("",)], "value string")
    keyed = publish_columns(lines, "web_access", key=F.substring_index("value", " ", 1), partition=F.lit(2))
    assert set(keyed.columns) <= KAFKA_SINK_COLUMNS
    assert [(r.topic, r.key, r.partition) for r in keyed.collect()] == [("web_access", "1.2.3.4", 2), ("web_access", "", 2)]
    plain = publish_columns(lines, "web_access")
    assert plain.columns == ["topic", "key", "value"] and plain.first().key is None


def test_origin_headers_round_trip(spark):
    lines = spark.createDataFrame([("/a/b.log", 7, "v"), ("/ü/c.log", 1, "")], "file_name string, line_no long, value string")
    recs = with_origin_headers(unkeyed(lines, "web_access", keep=["file_name", "line_no"]))
    assert set(recs.columns) <= KAFKA_SINK_COLUMNS
    back = origin_from_headers(recs).collect()
    assert sorted((r.file_name, int(r.line_no), r.value) for r in back) == [("/a/b.log", 7, "v"), ("/ü/c.log", 1, "")]


def test_decode_text_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"ok"),), (bytearray(b"\xffx"),), (None,)], "b binary")
    assert [r.t for r in df.select(decode_text("b").alias("t")).collect()] == ["ok", "�x", None]
