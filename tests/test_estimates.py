"""Approximate jobs against exact answers computed by brute force, within their stated bounds."""

from __future__ import annotations

import math
from collections import defaultdict

from rillet.plans import topics, weblogs
from rillet.operators.weblogs import parsed_lines
from rillet.sources.tables import read_table


def test_distinct_visitors_estimate_within_bounds(spark, sf001):
    got = {(r.hour, r.country_name): (r.lines, r.visitors_estimate)
           for r in weblogs.approx_distinct_visitors_per_country_hour(spark, sf001).collect()}
    exact = weblogs.access_log_enrichment(spark, sf001).groupBy(
        "event_time", "country_name", "clientip").count().collect()
    lines, visitors = defaultdict(int), defaultdict(set)
    for r in exact:
        key = (r.event_time.replace(minute=0, second=0, microsecond=0), r.country_name)
        lines[key] += r["count"]
        visitors[key].add(r.clientip)
    assert set(got) == set(lines)
    within5 = 0
    for key, (n, est) in got.items():
        assert n == lines[key]
        err = abs(est - len(visitors[key])) / len(visitors[key])
        assert err <= 0.10
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(got)


def _rank_ok(values, reported, q):
    values = sorted(values)
    n = len(values)
    exact_rank = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return any(abs(r - exact_rank) <= 0.01 * n + 1 for r in ranks)


def test_bytes_quantiles_within_rank_error(spark, sf001):
    rows = parsed_lines(read_table(spark, sf001, "access_lines"), keep=["host"]).where("bytes is not null")
    groups = defaultdict(list)
    for r in rows.select("host", "event_time", "bytes").collect():
        groups[(r.host, r.event_time.date())].append(float(r.bytes))
    got = weblogs.response_bytes_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.host, r.day)]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q)


def test_ingest_delays_within_rank_error(spark, sf001):
    from rillet.functions.text import decode_utf8
    from rillet.operators.weblogs import parse_access_log
    from rillet.sources.tables import read_records

    recs = read_records(spark, sf001, "log_records").select(
        decode_utf8("key").alias("host"), "timestamp", decode_utf8("value").alias("value"))
    parsed = parse_access_log(recs, keep=["host", "timestamp"]).where("parsed and event_time is not null")
    groups = defaultdict(list)
    for r in parsed.select("host", "timestamp", "event_time").collect():
        hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
        groups[(r.host, hour)].append((r.timestamp - r.event_time).total_seconds())
    got = topics.ingest_delay_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.host, r.hour)]
        assert r.records == len(values) and abs(r.max_delay - max(values)) < 1e-6
        assert _rank_ok(values, r.p50_delay, 0.5) and _rank_ok(values, r.p99_delay, 0.99)
