"""Enriched JSON documents read back against the parsed fields, and the forecast and
clustering jobs judged by held-out accuracy and by their defining properties."""

from __future__ import annotations

import datetime
import json
import math
from collections import defaultdict

import pytest

from rillet.operators import traffic
from rillet.operators.clusters import cluster_devices, device_locations
from rillet.operators.forecast import hourly_visits, seasonal_forecast
from rillet.plans import telemetry, weblogs
from rillet.sources.tables import read_table


def test_json_documents_round_trip(spark, sf001):
    docs = {(r.file_name, r.line_no): json.loads(r.value) for r in weblogs.enriched_json_records(spark, sf001).collect()}
    parsed = {(r.file_name, r.line_no): r for r in weblogs.parse_access_log(spark, sf001).collect()}
    enriched = {(r.file_name, r.line_no): r for r in weblogs.access_log_enrichment(spark, sf001).collect()}
    lines = {(r.file_name, r.line_no): r.value for r in read_table(spark, sf001, "access_lines").collect()}
    assert docs.keys() == parsed.keys()
    for key, doc in docs.items():
        p = parsed[key]
        if not p.parsed:
            assert doc == {"message": lines[key], "tags": ["_parsefailure"]}
            continue
        e = enriched[key]
        assert doc["clientip"] == p.clientip and doc["timestamp"] == p.log_time and doc["request"] == p.request
        assert doc["response"] == p.response and doc["bytes"] == p.bytes
        assert doc["referrer"] == p.referrer and doc["agent"] == p.agent
        assert ("extra_fields" in doc) == (p.extra_fields is not None)
        assert doc["browser"] == e.browser and doc["os"] == e.os and doc["device"] == e.device
        assert doc["rounded_timestamp"] == e.rounded_timestamp
        if e.iso_code is not None:
            assert doc["geoip"] == {"country_name": e.country_name, "country_code2": e.iso_code}
        else:
            assert doc["geoip"] == {}


def test_forecast_beats_flat_mean_on_held_out_day(spark, sf001):
    hourly = hourly_visits(traffic.department_visits(read_table(spark, sf001, "access_lines"))).cache()
    cutoff = datetime.datetime(2024, 3, 9)
    held = defaultdict(int)
    for r in hourly.where(f"hour >= '{cutoff}' and hour < '{cutoff + datetime.timedelta(days=1)}'").collect():
        held[(r.department_name, r.hour)] = r.visits
    forecast = seasonal_forecast(hourly, cutoff, horizon_hours=24).collect()
    history = hourly.where(f"hour >= '{cutoff - datetime.timedelta(days=5)}' and hour < '{cutoff}'").collect()
    flat = defaultdict(float)
    for r in history:
        flat[r.department_name] += r.visits / (5 * 24)
    err_model = sum(abs(f.forecast_visits - held[(f.department_name, f.forecast_hour)]) for f in forecast)
    err_flat = sum(abs(flat[f.department_name] - held[(f.department_name, f.forecast_hour)]) for f in forecast)
    assert len(forecast) == 24 * len(flat)
    assert err_model <= err_flat


def test_forecast_counts_traffic_older_than_a_week(spark):
    cutoff = datetime.datetime(2024, 3, 20)
    hourly = spark.createDataFrame([("old", datetime.datetime(2024, 3, 10, 5), 8), ("new", datetime.datetime(2024, 3, 19, 5), 8)],
                                   "department_name string, hour timestamp, visits long")
    level = defaultdict(float)
    for row in seasonal_forecast(hourly, cutoff, decay=0.5).collect():
        level[row.department_name] += row.forecast_visits
    assert level["old"] == pytest.approx(level["new"] * 0.5 ** 9) and level["old"] > 0


def test_devices_without_a_position_have_no_cluster(spark):
    readings = spark.createDataFrame([("a", "1", "2"), ("a", "3", "4"), ("b", "Weird", "2"), ("c", "95", "1")],
                                     "deviceID string, latitude string, longitude string")
    found = {r.deviceID: (r.latitude, r.readings, r.cluster) for r in cluster_devices(device_locations(readings)).collect()}
    assert found == {"a": (2.0, 2, 0), "b": (None, 0, None), "c": (None, 0, None)}


def test_clusters_assign_nearest_centre(spark, sf001):
    rows = [r for r in telemetry.device_location_clusters(spark, sf001).collect() if r.cluster is not None]
    centres = {r.cluster: (r.center_latitude, r.center_longitude) for r in rows}
    for r in rows:
        d = {c: math.dist((r.latitude, r.longitude), xy) for c, xy in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9
    members = defaultdict(list)
    for r in rows:
        members[r.cluster].append((r.latitude, r.longitude))
    for c, pts in members.items():
        mean = (sum(p[0] for p in pts) / len(pts), sum(p[1] for p in pts) / len(pts))
        assert math.dist(mean, centres[c]) < 1e-3
