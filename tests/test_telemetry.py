"""Device and enriched-event validation on hand-made documents, and device rejects checked
against a plain Python reading of the whole sf0.01 topic."""

from __future__ import annotations

import datetime
import json
import os
import re

import pyarrow.parquet as pq

from rillet.operators import countries, devices
from rillet.plans import telemetry

# Made-up device documents, one per validation outcome.
DOCS = [
    b'{"data":{"deviceId":"d","temperature":3.9,"location":{"latitude":"1.50","longitude":2},"time":"1234567890"}}',
    b'{"data":{"temperature":-3.9,"location":{},"time":"17"}}',
    b'{"data":{"deviceId":"d","temperature":"3.9","location":{},"time":"1"}}',
    b'{"data":{"deviceId":"d","temperature":3e10,"location":{},"time":"1"}}',
    b'{"data":{"deviceId":"d","temperature":3,"location":{},"time":1}}',
    b'{"data":{"deviceId":"d","temperature":3,"location":{},"time":"12a"}}',
    b'{"data":{"deviceId":"d","location":{},"time":"1"}}',
    b'{"data":{"deviceId":"d","temperature":null,"location":{},"time":"1"}}',
    b'{"data":{"deviceId":"d","temperature":1,"time":"1"}}',
    b'{"data":null}',
    b'{"data":{"deviceId":"d","temperature":1,"location":{},"time":"1"',
    b'\xff{"data":{}}',
    b'[1,2]',
]
EXPECTED_REASONS = [None, None, "bad_temperature", "bad_temperature", "bad_time", "bad_time", "no_temperature",
                    "no_temperature", "no_location", "no_data", "not_json", "not_json", "not_json"]


def _records(spark, values):
    ts = datetime.datetime(2024, 3, 4)
    rows = [(None, v, "device_readings", 0, i, ts) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")


def test_device_reasons_and_fields(spark):
    flat = {r.offset: r for r in devices.flatten_readings(_records(spark, DOCS)).collect()}
    assert [flat[i].reason for i in range(len(DOCS))] == EXPECTED_REASONS
    a = flat[0]
    assert (a.row_key, a.deviceID, a.temperature, a.latitude, a.longitude, a.time) == (
        "d-1234567890", "d", 3, "1.50", "2", "1970-01-15T06:56:07.890Z")
    b = flat[1]
    assert (b.deviceID, b.temperature, b.latitude, b.longitude) == ("Weird", -3, "Weird", "Weird")
    assert flat[11].value_text == "�" + '{"data":{}}'


def test_numbers_as_written_and_far_times(spark):
    """Made-up documents: coordinates as numbers, and a time of 18 digits."""
    docs = ['{"data":{"deviceId":"d","temperature":21.9999999999,"location":{"latitude":12.50,"longitude": 1E2},"time":"1"}}',
            '{"latitude":9,"data":{"deviceId":"d","temperature":1,"location":{"longitude":-0.10,"latitude":7},"time":"999999999999999999"}}']
    rows = spark.createDataFrame([(i, doc.encode()) for i, doc in enumerate(docs)], "offset int, value binary")
    near, far = devices.flatten_readings(rows).orderBy("offset").collect()
    assert (near.temperature, near.latitude, near.longitude) == (21, "12.50", "1E2")
    assert (far.latitude, far.longitude) == ("7", "-0.10")
    assert far.reason is None and far.row_key == "d-999999999999999999" and far.time is None and far.reading_time is None


def test_latest_and_first_delivery(spark):
    doc = '{{"data":{{"deviceId":"d","temperature":{t},"location":{{}},"time":"5"}}}}'
    recs = _records(spark, [doc.format(t=t).encode() for t in (1, 2, 3)])
    assert [r.temperature for r in devices.upsert_latest(devices.flatten_readings(recs)).collect()] == [3]
    assert [r.temperature for r in devices.insert_if_absent(devices.flatten_readings(recs)).collect()] == [1]


def test_enriched_event_reasons(spark):
    # Made-up enriched events.
    values = [b'{"rounded_timestamp":"m","geoip":{"country_name":"France"}}', b'{"rounded_timestamp":"m","geoip":{}}',
              b'{"rounded_timestamp":"m","geoip":{"country_name":null}}', b'{"rounded_timestamp":"m"}',
              b'{"rounded_timestamp":null,"geoip":{}}', b'{"geoip":{}', b'{"rounded_timestamp":"m","geoip":[1]}']
    got = [(r.reason, r.country) for r in countries.classify_events(_records(spark, values)).orderBy("offset").collect()]
    assert got == [(None, "France"), (None, "ALIEN"), (None, "ALIEN"), ("no_geoip", None), ("no_minute", None),
                   ("not_json", None), ("no_geoip", None)]


def _python_reason(raw: bytes):
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "not_json"
    try:
        doc = json.loads(text)
    except ValueError:
        return "not_json"
    if not isinstance(doc, dict):
        return "not_json"
    data = doc.get("data")
    if not isinstance(data, dict):
        return "no_data"
    if not isinstance(data.get("location"), dict):
        return "no_location"
    t = data.get("temperature")
    if t is None:
        return "no_temperature"
    if isinstance(t, bool) or not isinstance(t, (int, float)) or not -2**31 <= int(t) < 2**31:
        return "bad_temperature"
    tm = data.get("time")
    if tm is None:
        return "no_time"
    if not isinstance(tm, str) or not re.fullmatch(r"[0-9]{1,18}", tm):
        return "bad_time"
    return None


def test_device_rejects_match_python_reading(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "device_records.parquet")).to_pylist()
    expected = {}
    for r in table:
        reason = _python_reason(r["value"])
        if reason:
            expected[(r["partition"], r["offset"])] = (reason, r["value"].decode("utf-8", errors="replace"))
    got = {(r.partition, r.offset): (r.reason, r.value_text) for r in telemetry.device_rejects(spark, sf001).collect()}
    assert got == expected
