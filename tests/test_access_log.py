"""Access-log parsing and department rules on hand-made lines, odd ones included."""

from __future__ import annotations

import datetime

import pytest

from rillet.operators import traffic, weblogs

# Made-up log lines for the test.
COMBINED = ('192.0.2.7 - - [01/Jan/2024:00:01:05 -0800] "GET /department/golf/products HTTP/1.1" 200 512 '
            '"-" "Mozilla/5.0"')
COMMON = '192.0.2.8 id au [01/Jan/2024:00:01:05 +0130] "POST /x?y=1 HTTP/2.0" 503 -'
EXTRA = COMBINED + "  0.0211 upstream=10.0.7.0"
AGENT_WITH_QUOTE = '192.0.2.9 - - [01/Jan/2024:00:01:05 +0000] "GET /a HTTP/1.1" 200 5 "-" "a"b" tail'
FOREIGN_MONTH = '192.0.2.7 - - [01/Mrz/2024:00:01:05 +0100] "GET / HTTP/1.1" 200 5'
TRUNCATED = '192.0.2.7 - - [01/Jan/2024:00:01:05 +0100] "GET /department/golf'


def _parse(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, value string")
    return {r.line_no: r for r in weblogs.parse_access_log(df).collect()}


def test_combined_common_and_rest(spark):
    rows = _parse(spark, [COMBINED, COMMON, EXTRA, AGENT_WITH_QUOTE, FOREIGN_MONTH, TRUNCATED, "", "garbage"])
    c = rows[0]
    assert c.parsed and c.clientip == "192.0.2.7" and c.request == "/department/golf/products"
    assert c.referrer == "-" and c.agent == "Mozilla/5.0" and c.extra_fields is None
    assert c.event_time == datetime.datetime(2024, 1, 1, 8, 1, 5)
    assert c.log_time == "01/Jan/2024:00:01:05 -0800" and c.response == 200 and c.bytes == 512
    m = rows[1]
    assert m.parsed and m.referrer is None and m.agent is None and m.bytes is None and m.response == 503
    assert m.ident == "id" and m.auth == "au" and m.httpversion == "2.0"
    assert m.event_time == datetime.datetime(2023, 12, 31, 22, 31, 5)
    assert rows[2].extra_fields == "0.0211 upstream=10.0.7.0" and rows[2].agent == "Mozilla/5.0"
    # An agent holding a quote is not combined format; the common match keeps the rest.
    q = rows[3]
    assert q.parsed and q.agent is None and q.extra_fields == '"-" "a"b" tail'
    for i in (4, 5, 6, 7):
        assert not rows[i].parsed and rows[i].clientip is None and rows[i].event_time is None


def test_line_ending_in_carriage_return(spark):
    # A trailing carriage return is not a space, so only the common format with a rest fits.
    rows = _parse(spark, [COMBINED + "\r", "192.0.2.8 - - [01/Jan/2024:00:01:05 +0000] \"GET / HTTP/1.1\" 200 5\r"])
    assert rows[0].parsed and rows[0].agent is None and rows[0].extra_fields == '"-" "Mozilla/5.0"\r'
    assert not rows[1].parsed


@pytest.mark.parametrize("path,expected", [
    ("/department/golf/products", ("golf",)),
    ("/department", (None,)),
    ("/department/", ("",)),
    ("/department/fan%20shop?x=1", ("fan%20shop?x=1",)),
    ("/Department/golf", ()),
    ("//department/golf", ()),
    ("/departments", ()),
])
def test_department_rule(spark, path, expected):
    line = f'192.0.2.7 - - [01/Jan/2024:00:01:05 -0800] "GET {path} HTTP/1.1" 200 512'
    df = spark.createDataFrame([(line,)], "value string")
    got = tuple(r.department_name for r in traffic.department_visits(df).collect())
    assert got == expected


def test_short_and_empty_lines_drop_out_without_error(spark):
    df = spark.createDataFrame([("",), ("a b",), ("garbage",)], "value string")
    assert traffic.department_visits(df).count() == 0


def test_sliding_windows_half_open(spark):
    # Made-up lines at 00:01:05 and exactly 00:01:00.
    lines = [COMBINED, COMBINED.replace("00:01:05", "00:01:00"), COMBINED.replace("Jan", "Mrz")]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = traffic.sliding_counts(traffic.department_visits(df)).collect()
    starts = sorted((r.window_start.time().isoformat(), r.department_count) for r in rows)
    # The offset is ignored: both times are read as written, in UTC.
    assert starts == [("00:00:20", 2), ("00:00:40", 2), ("00:01:00", 2)]
    assert sum(r.department_count for r in rows) == 3 * 2


def test_shareable_lines_keep_all_but_clients_and_users(spark, sf001):
    from rillet.operators import weblogs as ops
    from rillet.plans import weblogs
    from rillet.sources.tables import read_table

    lines = read_table(spark, sf001, "access_lines")
    shared = ops.shareable(ops.parsed_lines(lines, keep=["file_name", "line_no", "value"]), "a key made up for this test")
    again = {(r.file_name, r.line_no): r for r in ops.parse_access_log(shared.select("file_name", "line_no", "value")).collect()}
    visitors = {}
    for r in shared.collect():
        after = again[r.file_name, r.line_no]
        parts = r.clientip.split(".")
        ipv4 = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
        assert after.parsed and after.clientip == (".".join(parts[:3]) + ".0" if ipv4 else "-")
        assert after.auth == ("-" if r.auth == "-" else "user")
        assert all(after[c] == r[c] for c in ops.PARSED_COLUMNS if c not in ("clientip", "auth"))
        assert visitors.setdefault(r.clientip, r.visitor) == r.visitor
    assert len(set(visitors.values())) == len(visitors)
    assert weblogs.shareable_access_log(spark, sf001).count() == len(again)
