"""Laws that hold on whole tables, and generated inputs checked against plain Python rules."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rillet.operators import traffic
from rillet.plans import tables, topics, weblogs
from rillet.sources.tables import read_table
from tests.helpers import assert_same_rows


def test_sliding_counts_sum_to_three_times_timed_visits(spark, sf001):
    visits = traffic.department_visits(read_table(spark, sf001, "access_lines"))
    timed = visits.where(F.col("visit_time").isNotNull()).count()
    total = weblogs.department_traffic_sliding(spark, sf001).agg(F.sum("department_count")).first()[0]
    assert total == 3 * timed


def test_routed_plus_dead_lettered_equals_input(spark, sf001):
    routed = topics.publish_routed_by_country(spark, sf001).collect()
    lines = read_table(spark, sf001, "access_lines").collect()
    assert Counter(r.value for r in routed) == Counter(r.value for r in lines)
    for r in routed:
        if r.topic == "web_access_invalid":
            assert r.partition is None and r.key is None
        else:
            assert r.partition in (0, 1, 2) and r.key == r.value.split(" ", 1)[0]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    jobs = [weblogs.visitor_sessions, tables.cell_versions_newest, tables.ohlcv_numbered_load,
            topics.replay_single_partition]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = {}
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = [job(spark, sf001).collect() for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for job, a, b in zip(jobs, results["3"], results["17"]):
        assert_same_rows(a, b, job.__name__)


def _python_ipv4(text):
    parts = text.split(".")
    if len(parts) != 4 or not all(p.isascii() and p.isdigit() and 1 <= len(p) <= 3 for p in parts):
        return None
    octets = [int(p) for p in parts]
    if any(o > 255 for o in octets):
        return None
    return octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]


_octet = st.one_of(st.integers(0, 300).map(str), st.text("0123456789", min_size=0, max_size=4))
_address = st.one_of(st.lists(_octet, min_size=3, max_size=5).map(".".join), st.text(max_size=12))


def _python_department(line):
    tokens = line.split(" ")
    if len(tokens) < 7:
        return ()
    seg = tokens[6].split("/")
    if len(seg) < 2 or seg[1] != "department":
        return ()
    return (seg[2] if len(seg) > 2 else None,)


_segment = st.sampled_from(["department", "Department", "", "golf", "fan%20shop?x=1", "departments", "ü"])
_path = st.lists(_segment, min_size=0, max_size=4).map("/".join)
_line = st.tuples(st.integers(0, 8), _path).map(lambda t: " ".join(["x"] * 6 + [t[1]]) if t[0] >= 6 else t[1])


@settings(max_examples=5, deadline=None)
@given(st.lists(_line, min_size=1, max_size=60))
def test_department_rule_matches_python(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i long, value string")
    got = Counter(r.department_name for r in traffic.department_visits(df).collect())
    expected = Counter(d[0] for d in map(_python_department, lines) if d)
    assert got == expected


_agent_part = st.sampled_from(["Mozilla/5.0 ", "(Windows NT 10.0; Win64)", "Chrome/120.0 ", "Edg/118 ", "OPR/103 ",
                               "Firefox/122.0", "Version/17.1 Mobile/15E148 Safari/604.1", "curl/8.4.0",
                               "python-httpx/0.27", "ShopSearchBot/2.1", "iPhone OS 17_2", "Android 13 Mobile",
                               "Mac OS X 10_15", "X11; Linux", "HealthProbe/1", " ", "Edg", "Windows NT 10x0"])
