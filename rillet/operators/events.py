"""Enriched log events as typed rows.

A field counts only with the JSON type of its column: text for strings, any number for coordinates, and a
number written as a plain integer for counts. A missing field, null or another type gives NULL. Nothing
is filled in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions import json as J
from rillet.functions.text import decode_utf8
from rillet.sources.tables import RECORD_KEY

EVENT_COLUMNS = [*RECORD_KEY, "day", "ingest_time", "rounded_timestamp", "host", "clientip", "verb", "request", "response",
                 "bytes", "agent", "country_name", "latitude", "longitude", "message"]
_INGEST_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"


def _text(doc: Column, path: str) -> Column:
    v = J.at(doc, path)
    return F.when(J.is_string(v), J.as_string(v))


def _integer(doc: Column, path: str, kind: str) -> Column:
    v = J.at(doc, path)
    return F.when(J.json_type(v) == "BIGINT", F.try_variant_get(v, "$", kind))


def _number(doc: Column, path: str) -> Column:
    v = J.at(doc, path)
    return F.when(J.is_number(v), J.as_double(v))


def typed_events(records: DataFrame) -> DataFrame:
    """One row per topic record with ``EVENT_COLUMNS`` and ``value_text``, which is set only where the value
    is not one JSON object; such a row has no other fields.

    ``ingest_time`` is the field ``@timestamp``, and ``day`` its UTC date.
    """
    text = decode_utf8("value")
    docs = records.select(*RECORD_KEY, text.alias("_text")).withColumn("_doc", J.parse_object(F.col("_text")))
    doc = F.col("_doc")
    located = F.when(J.is_object(J.at(doc, "$.geoip")), doc)
    written = _text(doc, "$['@timestamp']")
    ingested = F.when(written.rlike(_INGEST_TIME), F.try_to_timestamp(written, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")))
    timed = docs.withColumn("ingest_time", ingested)
    return timed.select(
        *RECORD_KEY, F.to_date("ingest_time").alias("day"), "ingest_time",
        *[_text(doc, f"$.{name}").alias(name) for name in ("rounded_timestamp", "host", "clientip", "verb", "request")],
        _integer(doc, "$.response", "int").alias("response"), _integer(doc, "$.bytes", "long").alias("bytes"),
        _text(doc, "$.agent").alias("agent"), _text(located, "$.geoip.country_name").alias("country_name"),
        *[_number(located, f"$.geoip.{name}").alias(name) for name in ("latitude", "longitude")],
        _text(doc, "$.message").alias("message"), F.when(doc.isNull(), F.col("_text")).alias("value_text"))
