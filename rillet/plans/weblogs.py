"""Jobs over the web servers' access logs (``access_lines``), the IPv4 range table
(``ip_ranges``) and the user-agent rules (``ua_rules``)."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.ip import ipv4_number
from rillet.functions.text import first_token
from rillet.functions.time import minute_stamp
from rillet.operators import enrich as enrich_ops
from rillet.operators import traffic, weblogs
from rillet.operators.countries import UNKNOWN_COUNTRY
from rillet.operators.geo import with_country
from rillet.operators.useragent import browser_major, classify, load_rules
from rillet.session import materialize, prepare
from rillet.sources.tables import read_table

LINE_KEY = ["file_name", "line_no"]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "access_lines")


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.parsed_lines(_lines(spark, root), keep=["host", "file_name", "line_no"])


def department_traffic_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Visits per department in 60 s windows sliding by 20 s, on the time written in each line."""
    visits = traffic.department_visits(_lines(spark, root))
    return traffic.sliding_counts(visits)


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Every line split into typed fields, flagged when it matches neither log format."""
    parsed = weblogs.parse_access_log(_lines(spark, root), keep=LINE_KEY)
    return parsed.select(*LINE_KEY, *weblogs.PARSED_COLUMNS)


def ip_country_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Country of every distinct client address, from inclusive IPv4 ranges."""
    lines = _lines(spark, root)
    clients = (lines.select(first_token("value").alias("clientip")).where(F.col("clientip") != F.lit(""))
               .groupBy("clientip").agg(F.count("*").alias("lines"))
               .withColumn("ip_number", ipv4_number(F.col("clientip"))))
    found = with_country(clients, "ip_number", read_table(spark, root, "ip_ranges"))
    return found.select("clientip", "ip_number", "found",
                        F.when(F.col("found"), F.col("iso_code")).alias("iso_code"),
                        F.when(F.col("found"), F.col("country_name")).alias("country_name"), "lines")


def user_agent_classification(spark: SparkSession, root: str) -> DataFrame:
    """Browser, major version, OS and device class of every distinct agent of combined-format lines.

    Lines are first counted per agent, so the rule chain runs once per distinct agent.
    """
    rules = load_rules(read_table(spark, root, "ua_rules"))
    # Lines without an agent are dropped after grouping, by an aggregate the optimizer cannot
    # push below the parsing (a filter on ``agent`` would run the log pattern a second time).
    agents = (_parsed(spark, root).groupBy("agent")
              .agg(F.count("*").alias("hits"), F.count("agent").alias("_with_agent"))
              .where(F.col("_with_agent") > 0))
    a = F.col("agent")
    return agents.select("agent", classify(a, rules, "browser").alias("browser"),
                         browser_major(a, rules).alias("browser_major"),
                         classify(a, rules, "os").alias("os"), classify(a, rules, "device").alias("device"),
                         "hits")


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    rules = load_rules(read_table(spark, root, "ua_rules"))
    return enrich_ops.enrich(_lines(spark, root), read_table(spark, root, "ip_ranges"), rules)


def access_log_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Each parsed line with its country, user-agent class and minute stamp."""
    e = _enriched(spark, root).where(F.col("parsed"))
    return e.select(*LINE_KEY, "clientip", "event_time", "verb", "request", "response", "bytes",
                    "rounded_timestamp", "iso_code", "country_name", "browser", "os", "device")


def enriched_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Each line as the JSON document published to the enriched topic."""
    e = enrich_ops.enriched_json(_enriched(spark, root))
    return e.select(*LINE_KEY, F.col("json").alias("value"))


def log_to_country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines enriched with country and minute, counted per minute and country."""
    lines = weblogs.parsed_lines(_lines(spark, root), keep=[])
    located = with_country(lines.select(minute_stamp("event_time").alias("rounded_timestamp"),
                                        ipv4_number(F.col("clientip")).alias("ip_number")),
                           "ip_number", read_table(spark, root, "ip_ranges"))
    country = F.coalesce(F.col("country_name"), F.lit("ALIEN"))
    return (located.groupBy("rounded_timestamp", country.alias("country"))
            .agg(F.count("*").alias("visits")))


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per client address: runs of requests without a pause over 30 minutes."""
    return weblogs.sessions(_parsed(spark, root))


def page_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often visitors go from one request to the next within a session."""
    return weblogs.page_transitions(_parsed(spark, root))


def purchase_funnel_by_country_day(spark: SparkSession, root: str) -> DataFrame:
    """Visits per day and country, and how many of them view a product, then fill the cart, then check out."""
    visits = weblogs.purchase_steps(_parsed(spark, root)).withColumn("ip_number", ipv4_number(F.col("clientip")))
    located = with_country(visits, "ip_number", read_table(spark, root, "ip_ranges"))
    return (located.groupBy(F.to_date("session_start").alias("day"), F.coalesce("country_name", F.lit(UNKNOWN_COUNTRY)).alias("country"))
            .agg(F.count("*").alias("sessions"), F.count_if("viewed").alias("viewed_product"),
                 F.count_if("carted").alias("added_to_cart"), F.count_if("paid").alias("checked_out")))


def shareable_access_log(spark: SparkSession, root: str) -> DataFrame:
    """A copy of the access logs that may be passed on, without lines that match no format.

    The pseudonyms' secret key is read from the setting ``spark.rillet.visitorKey``. Without one a new key is made
    up, so visitors can be told apart within this copy only.
    """
    key = spark.conf.get("spark.rillet.visitorKey", None) or secrets.token_hex(32)
    shared = weblogs.shareable(weblogs.parsed_lines(_lines(spark, root), keep=[*LINE_KEY, "value"]), key)
    return shared.select(*LINE_KEY, "value", "visitor")


def search_term_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What customers search for, and how often a product view or a full cart follows before the next search."""
    return weblogs.search_outcomes(_parsed(spark, root), weblogs.search_term())


def traffic_report_with_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Requests, visitors, visits, errors and bytes by day, country and device with every subtotal, crawlers' visits left out.

    A column that a row isn't grouped by is NULL. Rows are summed up per visit first, so the eight groupings
    work on those sums instead of the lines.
    """
    rules = load_rules(read_table(spark, root, "ua_rules"))
    agent = F.col("agent")
    parts = weblogs.visit_parts(
        _parsed(spark, root), {"day": F.to_date("event_time"), "device": classify(agent, rules, "device")}, classify(agent, rules, "browser") == "Crawler",
        {"requests": F.lit(1), "errors": (F.col("response") >= 500).cast("int"), "bytes": F.coalesce("bytes", F.lit(0))})
    located = with_country(parts.withColumn("ip_number", ipv4_number(F.col("clientip"))), "ip_number", read_table(spark, root, "ip_ranges"))
    report = weblogs.visit_subtotals(located.withColumn("country", F.coalesce("country_name", F.lit(UNKNOWN_COUNTRY))),
                                     "day", "device", "country", ["requests", "errors", "bytes"])
    return report.select("day", "country", "device", "requests", "visitors", "visits", F.coalesce("errors", F.lit(0)).alias("errors"), "bytes")


def related_products(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the ten others most often viewed in the same visit; crawlers' visits don't count."""
    rules = load_rules(read_table(spark, root, "ua_rules"))
    path = weblogs.request_path()
    name = F.substring(path, len("/product/") + 1, 2**31 - 1)
    product = F.when(path.startswith("/product/") & (name != "") & ~name.contains("/"), name)
    crawler = classify(F.col("agent"), rules, "browser") == "Crawler"
    seen = weblogs.session_items(_parsed(spark, root), product, crawler)
    related = weblogs.related_items(seen, ["clientip", "session_start"])
    return related.select(F.col("item").alias("product"), "rank", F.col("related_item").alias("related_product"), F.col("groups").alias("sessions"))


def distinct_visitors_per_department_day(spark: SparkSession, root: str) -> DataFrame:
    """Visits and distinct client addresses per department and UTC day."""
    # Other requests fall into the NULL-name group with no visits and no visitors, and their
    # groups are dropped after aggregating; filtering first would parse every line twice.
    is_dept = traffic.is_department_path("request")
    rows = _parsed(spark, root).select(
        F.to_date("event_time").alias("day"),
        F.when(is_dept, traffic.department_of("request")).alias("department_name"),
        is_dept.alias("_dept"), F.when(is_dept, F.col("clientip")).alias("_client"))
    return (rows.groupBy("day", "department_name")
            .agg(F.sum(F.col("_dept").cast("long")).alias("visits"), F.count_distinct("_client").alias("visitors"))
            .where(F.col("visits") > 0))


def approx_distinct_visitors_per_country_hour(spark: SparkSession, root: str) -> DataFrame:
    """Exact lines and an estimate of distinct client addresses per country and hour.

    HyperLogLog++ with 2% target error (4,096 registers, about 1.6% standard error) keeps a
    fixed 3 KB sketch per group instead of every address.
    """
    rows = _parsed(spark, root).select("clientip", "event_time",
                                       ipv4_number(F.col("clientip")).alias("ip_number"))
    located = with_country(rows, "ip_number", read_table(spark, root, "ip_ranges"))
    return (located.groupBy(F.date_trunc("hour", "event_time").alias("hour"), "country_name")
            .agg(F.count("*").alias("lines"),
                 F.approx_count_distinct("clientip", 0.02).cast("double").alias("visitors_estimate")))


def response_bytes_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response bytes per host and day."""
    return weblogs.bytes_quantiles(_parsed(spark, root))


def host_error_rate_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Requests, server errors and error rate per web server and minute."""
    return weblogs.error_rate(_parsed(spark, root))


def top_clients_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest client addresses of each UTC day."""
    return weblogs.top_by_hits(_parsed(spark, root), F.to_date("event_time"), "day", "clientip", 10)


def top_paths_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """The ten most requested paths of each hour."""
    return weblogs.top_by_hits(_parsed(spark, root), F.date_trunc("hour", "event_time"), "hour", "request", 10)


def crawler_traffic_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's requests made by crawlers, by the user-agent rules.

    Rows are counted per (day, agent) first, so the rules run once per distinct pair.
    """
    rules = load_rules(read_table(spark, root, "ua_rules"))
    per_agent = (_parsed(spark, root).groupBy(F.to_date("event_time").alias("day"), "agent")
                 .agg(F.count("*").alias("n")))
    crawler = F.when(classify(F.col("agent"), rules, "browser") == F.lit("Crawler"), F.col("n")).otherwise(0)
    return (per_agent.groupBy("day")
            .agg(F.sum("n").alias("total_lines"), F.sum(crawler).cast("long").alias("crawler_lines"))
            .withColumn("share", F.col("crawler_lines") / F.col("total_lines")))


def anomalous_traffic_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Department minutes with visits above the department's mean plus three standard deviations."""
    visits = traffic.department_visits(_lines(spark, root))
    return traffic.anomalous_minutes(visits).select(
        "department_name", "minute", "visits", "dept_mean", "dept_sd")


def late_written_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per host and hourly file, lines written after the file's hour had ended, and the largest lag."""
    return weblogs.late_lines(_parsed(spark, root))


def access_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines that match neither log format, with the first part of the format they fail."""
    from rillet.functions.accesslog import parse_failure_reason
    lines = _lines(spark, root).select(*LINE_KEY, "value", parse_failure_reason("value").alias("reason"))
    return lines.where(F.col("reason").isNotNull())


def consolidate_host_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Every host's lines in one feed tagged with their origin; duplicates are kept."""
    lines = _lines(spark, root)
    return lines.select(F.col("host").alias("origin"), *LINE_KEY, "value")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent formulations of the jobs above, over views named like the tables. They try the
# combined pattern and then the common one as two separate matches, and cut sliding windows
# arithmetically, so they check the Spark plans rather than repeat them.

_TIME_RE = r"(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})"
_COMMON_RE = r'(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[' + _TIME_RE + r'\] "([^ ]+) ([^ ]+) HTTP/([^ ]+)" (\d+) (\d+|-)'
COMBINED_LOG_RE = _COMMON_RE + r' "([^"]*)" "([^"]*)"(?: (.*))?$'
COMMON_LOG_RE = _COMMON_RE + r"(?: (.*))?$"
_FIELDS = "['clientip','ident','auth','log_time','verb','request','httpversion','resp','bytes_text'"

PARSED_LINES_SQL = f"""
m AS (
  SELECT a.*,
         regexp_full_match(value, '{COMBINED_LOG_RE}') AS is_combined,
         regexp_full_match(value, '{COMMON_LOG_RE}') AS is_common
  FROM access_lines a
),
g AS (
  SELECT m.*,
         CASE WHEN is_combined THEN regexp_extract(value, '{COMBINED_LOG_RE}', {_FIELDS},'referrer','agent','rest'])
              WHEN is_common THEN struct_insert(regexp_extract(value, '{COMMON_LOG_RE}', {_FIELDS},'rest']),
                                                referrer := NULL::VARCHAR, agent := NULL::VARCHAR)
         END AS f
  FROM m
),
parsed_all AS (
  SELECT host, file_name, line_no, value,
         coalesce(is_combined OR is_common, false) AS parsed,
         f.clientip, f.ident, f.auth, f.log_time,
         timezone('UTC', try_strptime(f.log_time, '%d/%b/%Y:%H:%M:%S %z')) AS event_time,
         f.verb, f.request, f.httpversion,
         TRY_CAST(f.resp AS INTEGER) AS response,
         CASE WHEN f.bytes_text = '-' THEN NULL ELSE TRY_CAST(f.bytes_text AS BIGINT) END AS bytes,
         CASE WHEN is_combined THEN f.referrer END AS referrer,
         CASE WHEN is_combined THEN f.agent END AS agent,
         NULLIF(ltrim(f.rest, ' '), '') AS extra_fields
  FROM g
),
parsed AS (SELECT * FROM parsed_all WHERE parsed)"""

_VISITS_SQL = """
tok AS (
  SELECT string_split(value, ' ') AS t FROM access_lines
),
visits AS (
  SELECT string_split(t[7], '/')[3] AS department_name,
         try_strptime(CASE WHEN t[4] LIKE '[%' THEN t[4][2:] ELSE t[4] END, '%d/%b/%Y:%H:%M:%S') AS visit_time
  FROM tok
  WHERE string_split(t[7], '/')[2] = 'department'
)"""

DEPARTMENT_TRAFFIC_SLIDING_SQL = f"""
WITH {_VISITS_SQL},
starts AS (
  SELECT department_name,
         (epoch_us(visit_time) // 20000000) * 20000000 - k * 20000000 AS start_us
  FROM visits, (VALUES (0), (1), (2)) AS s(k)
  WHERE visit_time IS NOT NULL
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS window_end,
       department_name, count(*) AS department_count
FROM starts GROUP BY ALL
"""

PARSE_ACCESS_LOG_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT file_name, line_no, parsed, clientip, ident, auth, log_time, event_time, verb, request, httpversion,
       response, bytes, referrer, agent, extra_fields
FROM parsed_all
"""

IP_COUNTRY_LOOKUP_SQL = """
WITH c AS (
  SELECT split_part(value, ' ', 1) AS clientip, count(*) AS lines FROM access_lines
  WHERE split_part(value, ' ', 1) <> '' GROUP BY 1
),
n AS (
  SELECT clientip, lines,
         CASE WHEN regexp_full_match(clientip, '(\\d{1,3})\\.(\\d{1,3})\\.(\\d{1,3})\\.(\\d{1,3})')
               AND list_max(list_transform(string_split(clientip, '.'), lambda x: x::BIGINT)) <= 255
              THEN string_split(clientip, '.')[1]::BIGINT * 16777216 + string_split(clientip, '.')[2]::BIGINT * 65536
                   + string_split(clientip, '.')[3]::BIGINT * 256 + string_split(clientip, '.')[4]::BIGINT END AS ip_number
  FROM c
)
SELECT n.clientip, n.ip_number, r.ip_start IS NOT NULL AS found, r.iso_code, r.country_name, n.lines
FROM n LEFT JOIN ip_ranges r ON n.ip_number BETWEEN r.ip_start AND r.ip_end
"""

_UA_SQL = """
ua_match AS (
  SELECT a.agent, r.target, r.rule_no, r.label, r.pattern
  FROM (SELECT DISTINCT agent FROM parsed WHERE agent IS NOT NULL) a
  JOIN ua_rules r ON regexp_matches(a.agent, r.pattern)
),
ua_win AS (
  SELECT agent, target, arg_min(label, rule_no) AS label, arg_min(pattern, rule_no) AS pattern
  FROM ua_match GROUP BY agent, target
),
ua AS (
  SELECT a.agent,
         coalesce(b.label, 'Other') AS browser,
         NULLIF(regexp_extract(a.agent, b.pattern, 1), '') AS browser_major,
         coalesce(o.label, 'Other') AS os,
         coalesce(d.label, 'Other') AS device
  FROM (SELECT DISTINCT agent FROM parsed WHERE agent IS NOT NULL) a
  LEFT JOIN ua_win b ON b.agent = a.agent AND b.target = 'browser'
  LEFT JOIN ua_win o ON o.agent = a.agent AND o.target = 'os'
  LEFT JOIN ua_win d ON d.agent = a.agent AND d.target = 'device'
)"""

_LOCATED_SQL = """
located AS (
  SELECT p.*, r.iso_code, r.country_name, r.ip_start IS NOT NULL AS found
  FROM (
    SELECT parsed.*,
           CASE WHEN regexp_full_match(clientip, '(\\d{1,3})\\.(\\d{1,3})\\.(\\d{1,3})\\.(\\d{1,3})')
                 AND list_max(list_transform(string_split(clientip, '.'), lambda x: x::BIGINT)) <= 255
                THEN string_split(clientip, '.')[1]::BIGINT * 16777216 + string_split(clientip, '.')[2]::BIGINT * 65536
                     + string_split(clientip, '.')[3]::BIGINT * 256 + string_split(clientip, '.')[4]::BIGINT END AS ip_number
    FROM parsed) p
  LEFT JOIN ip_ranges r ON p.ip_number BETWEEN r.ip_start AND r.ip_end
)"""

USER_AGENT_CLASSIFICATION_SQL = f"""
WITH {PARSED_LINES_SQL}, {_UA_SQL}
SELECT ua.agent, browser, browser_major, os, device, h.hits
FROM ua JOIN (SELECT agent, count(*) AS hits FROM parsed WHERE agent IS NOT NULL GROUP BY agent) h USING (agent)
"""

ACCESS_LOG_ENRICHMENT_SQL = f"""
WITH {PARSED_LINES_SQL}, {_UA_SQL}, {_LOCATED_SQL}
SELECT l.file_name, l.line_no, l.clientip, l.event_time, l.verb, l.request, l.response, l.bytes,
       strftime(date_trunc('minute', l.event_time), '%Y-%m-%dT%H:%M:00.000Z') AS rounded_timestamp,
       l.iso_code, l.country_name,
       coalesce(ua.browser, 'Other') AS browser, coalesce(ua.os, 'Other') AS os, coalesce(ua.device, 'Other') AS device
FROM located l LEFT JOIN ua ON ua.agent = l.agent
"""

LOG_TO_COUNTRY_COUNTS_SQL = f"""
WITH {PARSED_LINES_SQL}, {_LOCATED_SQL}
SELECT strftime(date_trunc('minute', event_time), '%Y-%m-%dT%H:%M:00.000Z') AS rounded_timestamp,
       coalesce(country_name, 'ALIEN') AS country, count(*) AS visits
FROM located GROUP BY ALL
"""

_SESSIONS_SQL = """
ordered AS (
  SELECT clientip, event_time, request, file_name, line_no,
         CASE WHEN lag(event_time) OVER w IS NULL
                OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_session
  FROM parsed WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY clientip ORDER BY event_time, file_name, line_no)
),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY clientip ORDER BY event_time, file_name, line_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM ordered
)"""

VISITOR_SESSIONS_SQL = f"""
WITH {PARSED_LINES_SQL}, {_SESSIONS_SQL}
SELECT clientip, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS hits,
       count(DISTINCT request) AS distinct_requests
FROM numbered GROUP BY clientip, session_no
"""

PAGE_TRANSITION_COUNTS_SQL = f"""
WITH {PARSED_LINES_SQL}, {_SESSIONS_SQL},
pairs AS (
  SELECT lag(request) OVER (PARTITION BY clientip, session_no ORDER BY event_time, file_name, line_no) AS from_request,
         request AS to_request
  FROM numbered
)
SELECT from_request, to_request, count(*) AS transitions FROM pairs WHERE from_request IS NOT NULL GROUP BY ALL
"""

PURCHASE_FUNNEL_BY_COUNTRY_DAY_SQL = f"""
WITH {PARSED_LINES_SQL}, {_SESSIONS_SQL}, {_LOCATED_SQL},
e AS (SELECT clientip, session_no, event_time, split_part(request, '?', 1) AS path FROM numbered),
s AS (SELECT clientip, session_no, min(event_time) AS session_start,
             min(event_time) FILTER (WHERE path LIKE '/product/%') AS t1 FROM e GROUP BY ALL),
s2 AS (SELECT s.*, (SELECT min(event_time) FROM e WHERE e.clientip = s.clientip AND e.session_no = s.session_no
                    AND starts_with(path, '/add_to_cart/') AND event_time >= t1) AS t2 FROM s),
s3 AS (SELECT s2.*, (SELECT min(event_time) FROM e WHERE e.clientip = s2.clientip AND e.session_no = s2.session_no
                     AND path = '/checkout' AND event_time >= t2) AS t3 FROM s2),
c AS (SELECT clientip, coalesce(any_value(country_name), 'ALIEN') AS country FROM located GROUP BY clientip)
SELECT session_start::DATE AS day, country, count(*) AS sessions, count(t1) AS viewed_product,
       count(t2) AS added_to_cart, count(t3) AS checked_out
FROM s3 JOIN c USING (clientip) GROUP BY ALL
"""

TRAFFIC_REPORT_WITH_SUBTOTALS_SQL = f"""
WITH {PARSED_LINES_SQL}, {_UA_SQL}, {_LOCATED_SQL},
p2 AS (SELECT p.*, ua.browser, ua.device FROM located p LEFT JOIN ua ON ua.agent = p.agent),
{_SESSIONS_SQL.replace("SELECT clientip,", "SELECT browser, device, country_name, response, bytes, clientip,", 1).replace("FROM parsed", "FROM p2")},
people AS (SELECT clientip, session_no FROM numbered GROUP BY ALL HAVING count(*) FILTER (WHERE browser = 'Crawler') = 0),
n AS (SELECT event_time::DATE AS day, coalesce(country_name, 'ALIEN') AS country, coalesce(device, 'Other') AS device, * EXCLUDE (device)
      FROM numbered JOIN people USING (clientip, session_no))
SELECT day, country, device, count(*) AS requests, count(DISTINCT clientip) AS visitors,
       count(DISTINCT (clientip, session_no)) AS visits, count(*) FILTER (WHERE response >= 500) AS errors, sum(coalesce(bytes, 0)) AS bytes
FROM n GROUP BY CUBE (day, country, device) HAVING count(*) > 0
"""

RELATED_PRODUCTS_SQL = f"""
WITH {PARSED_LINES_SQL}, {_UA_SQL},
p2 AS (SELECT p.*, ua.browser FROM parsed p LEFT JOIN ua ON ua.agent = p.agent),
{_SESSIONS_SQL.replace("SELECT clientip,", "SELECT browser, clientip,", 1).replace("FROM parsed", "FROM p2")},
people AS (SELECT clientip, session_no FROM numbered GROUP BY ALL HAVING count(*) FILTER (WHERE browser = 'Crawler') = 0),
v AS (
  SELECT DISTINCT clientip, session_no, regexp_extract(split_part(request, '?', 1), '^/product/([^/]+)$', 1) AS product
  FROM numbered JOIN people USING (clientip, session_no)
),
pairs AS (
  SELECT a.product, b.product AS related_product, count(*) AS sessions
  FROM v a JOIN v b ON a.clientip = b.clientip AND a.session_no = b.session_no AND a.product != b.product
  WHERE a.product != '' AND b.product != '' GROUP BY ALL
)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY sessions DESC, encode(related_product)) AS rank, related_product, sessions
FROM pairs QUALIFY rank <= 10
"""

DISTINCT_VISITORS_PER_DEPARTMENT_DAY_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT event_time::DATE AS day, string_split(request, '/')[3] AS department_name,
       count(*) AS visits, count(DISTINCT clientip) AS visitors
FROM parsed WHERE string_split(request, '/')[2] = 'department' GROUP BY ALL
"""

HOST_ERROR_RATE_PER_MINUTE_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT host, date_trunc('minute', event_time) AS minute, count(*) AS requests,
       count(*) FILTER (WHERE response >= 500) AS errors,
       (count(*) FILTER (WHERE response >= 500))::DOUBLE / count(*) AS error_rate
FROM parsed GROUP BY ALL
"""

TOP_CLIENTS_PER_DAY_SQL = f"""
WITH {PARSED_LINES_SQL},
c AS (SELECT event_time::DATE AS day, clientip, count(*) AS hits FROM parsed GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY hits DESC, clientip) AS rank FROM c)
SELECT day, rank::INTEGER AS rank, clientip, hits FROM r WHERE rank <= 10
"""

TOP_PATHS_PER_HOUR_SQL = f"""
WITH {PARSED_LINES_SQL},
c AS (SELECT date_trunc('hour', event_time) AS hour, request, count(*) AS hits FROM parsed GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY hits DESC, request) AS rank FROM c)
SELECT hour, rank::INTEGER AS rank, request, hits FROM r WHERE rank <= 10
"""

CRAWLER_TRAFFIC_SHARE_SQL = f"""
WITH {PARSED_LINES_SQL}, {_UA_SQL}
SELECT p.event_time::DATE AS day, count(*) AS total_lines,
       count(*) FILTER (WHERE ua.browser = 'Crawler') AS crawler_lines,
       (count(*) FILTER (WHERE ua.browser = 'Crawler'))::DOUBLE / count(*) AS share
FROM parsed p LEFT JOIN ua ON ua.agent = p.agent GROUP BY ALL
"""

ANOMALOUS_TRAFFIC_MINUTES_SQL = f"""
WITH {_VISITS_SQL},
per_minute AS (
  SELECT department_name, date_trunc('minute', visit_time) AS minute, count(*) AS visits
  FROM visits WHERE visit_time IS NOT NULL GROUP BY ALL
),
stats AS (
  SELECT *, avg(visits) OVER (PARTITION BY department_name) AS dept_mean,
         stddev_pop(visits) OVER (PARTITION BY department_name) AS dept_sd
  FROM per_minute
)
SELECT department_name, minute, visits, dept_mean, dept_sd FROM stats WHERE visits > dept_mean + 3 * dept_sd
"""

LATE_WRITTEN_LINES_SQL = f"""
WITH {PARSED_LINES_SQL},
h AS (
  SELECT host, file_name, event_time,
         CASE WHEN regexp_full_match(split_part(file_name, '.', -1), '\\d{{10}}') AND file_name LIKE '%.%'
              THEN try_strptime(split_part(file_name, '.', -1), '%Y%m%d%H') END AS file_hour
  FROM parsed
)
SELECT host, file_name, count(*) AS late_lines,
       max((epoch_us(file_hour) - epoch_us(event_time)) / 1e6) AS max_lateness_seconds
FROM h WHERE file_hour IS NOT NULL AND event_time < file_hour GROUP BY ALL
"""

CONSOLIDATE_HOST_FEEDS_SQL = """
SELECT host AS origin, file_name, line_no, value FROM access_lines
"""


def department_traffic_forecast(spark: SparkSession, root: str, horizon_hours: int = 24) -> DataFrame:
    """Visits per department for each of the next hours after the data ends: the department's
    decayed daily level times the pooled share of each hour of the day."""
    from rillet.operators.forecast import hourly_visits, next_hour_after, seasonal_forecast
    hourly = materialize(hourly_visits(traffic.department_visits(_lines(spark, root))), "hourly-visits")
    return seasonal_forecast(hourly, next_hour_after(hourly), horizon_hours=horizon_hours)

_PREFIX_SQL = {
    "time": r"(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\]",
}
_REQUEST_RE = _PREFIX_SQL["time"] + r' "([^ ]+) ([^ ]+) HTTP/([^ ]+)"'
_STATUS_RE = _REQUEST_RE + r" \d+ (?:\d+|-)"

ACCESS_LOG_REJECTS_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT file_name, line_no, value,
       CASE WHEN value = '' THEN 'empty'
            WHEN NOT regexp_matches(value, '{_PREFIX_SQL["time"]}') THEN 'bad_time'
            WHEN NOT regexp_matches(value, '{_REQUEST_RE}') THEN 'bad_request'
            WHEN NOT regexp_matches(value, '{_STATUS_RE}') THEN 'bad_status'
            ELSE 'bad_tail' END AS reason
FROM parsed_all WHERE NOT parsed
"""
