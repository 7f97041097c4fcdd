"""Jobs over topic tables (``log_records``, ``device_records``) and the publishing of log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.ip import ipv4_number
from rillet.functions.text import decode_utf8, first_token
from rillet.functions.time import seconds_between
from rillet.operators import records as rec
from rillet.operators import traffic
from rillet.operators.geo import with_country
from rillet.operators.weblogs import parse_access_log
from rillet.session import new_run_dir, prepare
from rillet.sources.tables import RECORD_KEY, distinct_records, read_records, read_table
from rillet.streaming.groups import GroupReader
from rillet.streaming.sinks import TableTopicSink

LOG_TOPIC = "web_access"


def _records(spark: SparkSession, root: str, name: str = "log_records") -> DataFrame:
    prepare(spark)
    return read_records(spark, root, name)


def department_traffic_tumbling(spark: SparkSession, root: str) -> DataFrame:
    """Visits per department in 20 s tumbling windows on the record timestamp."""
    prepare(spark)
    lines = read_table(spark, root, "log_records").select(*RECORD_KEY, decode_utf8("value").alias("value"), "timestamp")
    visits = traffic.department_visits(lines, time=F.col("timestamp"), keep=RECORD_KEY)
    return traffic.tumbling_counts(distinct_records(visits))  # copies go once the lines are parsed, so no line is shuffled


def replay_topic_from_earliest(spark: SparkSession, root: str) -> DataFrame:
    """Every record once, decoded and described as the console consumer prints it."""
    d = rec.describe(_records(spark, root))
    return d.select("topic", "partition", "offset", "timestamp", "key_text", "value_text", "description")


def replay_single_partition(spark: SparkSession, root: str, topic: str = LOG_TOPIC, partition: int = 2) -> DataFrame:
    """One partition from its first offset, with each record's position in offset order."""
    r = rec.partition_replay(_records(spark, root), topic, partition)
    return r.select("offset", "timestamp", "key_text", "value_text", "position")


def poll_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: records read, last offset and last value."""
    prepare(spark)
    return rec.poll_summary(read_table(spark, root, "log_records"))


def _all_topics(spark: SparkSession, root: str) -> DataFrame:
    logs, events, readings = (read_table(spark, root, name) for name in ("log_records", "enriched_events", "device_records"))
    return logs.unionByName(events).unionByName(readings)


def consumer_lag_per_partition(spark: SparkSession, root: str) -> DataFrame:
    """Each consumer group's distance from the newest record of every partition it reads."""
    prepare(spark)
    return rec.consumer_lag(read_table(spark, root, "consumer_offsets"), _all_topics(spark, root).select("topic", "partition", "offset"))


def consumer_delay_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """How long each consumer group took to read the records of an hour, and how many it has still to read."""
    prepare(spark)
    return rec.reading_delays(read_table(spark, root, "consumer_offsets"), _all_topics(spark, root))


def resume_group_reads(spark: SparkSession, root: str) -> DataFrame:
    """The records each consumer group had not read when it stopped, delivered from its saved positions on.

    The groups' new positions are saved beside the delivery, in a new folder under ``spark.checkpoint.dir``.
    """
    prepare(spark)
    reader = GroupReader(new_run_dir(spark, "group-reads"))
    reader.start_from(read_table(spark, root, "consumer_offsets"))
    delivered = rec.decoded(reader.deliver(_all_topics(spark, root)))
    return delivered.select("group_id", *RECORD_KEY, "timestamp", "key_text", "value_text")


def republish_lost_lines(spark: SparkSession, root: str) -> DataFrame:
    """Log lines that never reached the topic, as sent to it again, keyed by their host.

    They go to a topic folder under ``spark.checkpoint.dir``; ``republish`` sends them to any other sink.
    """
    prepare(spark)
    sink = TableTopicSink(new_run_dir(spark, "republished"))
    republish(read_table(spark, root, "access_lines"), read_table(spark, root, "log_records"), sink)
    sent = rec.origin_from_headers(sink.records(spark))
    return sent.select("file_name", F.col("line_no").cast("long").alias("line_no"), F.col("key").alias("key_text"), F.col("value").alias("value_text"))


def republish(lines: DataFrame, topic_records: DataFrame, sink, run: int = 0) -> None:
    """Send the lines (host, file_name, line_no, value) missing from ``topic_records`` to ``sink``, keyed by host.

    A run that is done again under its number replaces its own records where the sink can. A later run
    must get the records sent so far as part of ``topic_records``; it then sends nothing twice.
    """
    lost = rec.lost_lines(lines, topic_records)
    sink.write(rec.with_origin_headers(lost.select(F.lit(LOG_TOPIC).alias("topic"), F.col("host").alias("key"), "value", "file_name", "line_no")), run)


def topic_compaction_latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """What log compaction keeps of the device topic: the latest record per key."""
    prepare(spark)
    return rec.compact(read_table(spark, root, "device_records"))  # copies of a record cannot change the latest


def produce_consume_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lines written to log files against records consumed from the topic, per host and minute."""
    prepare(spark)
    produced = read_table(spark, root, "access_lines").select(
        "host", rec.line_minute(F.col("value")).alias("minute"))
    consumed = read_table(spark, root, "log_records").select(
        *RECORD_KEY, decode_utf8("key").alias("host"), rec.line_minute(decode_utf8("value")).alias("minute"))
    return rec.audit(produced, distinct_records(consumed))


def drop_redelivered_records(spark: SparkSession, root: str) -> DataFrame:
    """Each shipped message once, although the topic holds it more than once."""
    prepare(spark)
    return rec.first_copies(read_table(spark, root, "log_records"))


def ingest_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per host and hour of arrival: records, the largest delay and approximate delay percentiles."""
    prepare(spark)
    lines = read_table(spark, root, "log_records").select(*RECORD_KEY, "key", "timestamp", decode_utf8("value").alias("value"))
    parsed = parse_access_log(lines, keep=[*RECORD_KEY, "key", "timestamp"])
    # Unparsed lines get a NULL delay, which every aggregate skips; hours with none are dropped
    # afterwards rather than by a filter the optimizer would push below the parsing.
    delay = F.when(F.col("parsed"), seconds_between(F.col("timestamp"), F.col("event_time")))
    delays = parsed.select(*RECORD_KEY, decode_utf8("key").alias("host"), F.date_trunc("hour", "timestamp").alias("hour"),
                           delay.alias("delay"))
    # Rank error at most records / 1,000, a tenth of the 1% allowed.
    q = F.percentile_approx("delay", [0.5, 0.99], 1_000)
    return (distinct_records(delays).groupBy("host", "hour")
            .agg(F.count("delay").alias("records"), F.max("delay").alias("max_delay"), q.alias("_q"))
            .where(F.col("records") > 0)
            .select("host", "hour", "records", "max_delay",
                    F.col("_q")[0].alias("p50_delay"), F.col("_q")[1].alias("p99_delay")))


def publish_unkeyed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every log line as a topic record without a key."""
    prepare(spark)
    return rec.unkeyed(read_table(spark, root, "access_lines"), LOG_TOPIC)


def publish_lines_keyed_by_ip(spark: SparkSession, root: str) -> DataFrame:
    """Every log line as a topic record keyed by its client address."""
    prepare(spark)
    return rec.keyed_by_client(read_table(spark, root, "access_lines"), LOG_TOPIC)


def publish_routed_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Every log line routed to a partition by country, or dead-lettered."""
    prepare(spark)
    lines = read_table(spark, root, "access_lines").select(first_token("value").alias("ip"), "value")
    located = with_country(lines.withColumn("ip_number", ipv4_number(F.col("ip"))), "ip_number",
                           read_table(spark, root, "ip_ranges"))
    return rec.routed_by_country(located, LOG_TOPIC)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RECORDS_SQL = """
rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset",
         timezone('UTC', "timestamp") AS ts
  FROM log_records
)"""

DEPARTMENT_TRAFFIC_TUMBLING_SQL = f"""
WITH {_RECORDS_SQL},
v AS (
  SELECT string_split(string_split(decode(value), ' ')[7], '/') AS seg, ts FROM rec
)
SELECT make_timestamp((epoch_us(ts) // 20000000) * 20000000) AS window_start,
       make_timestamp((epoch_us(ts) // 20000000) * 20000000 + 20000000) AS window_end,
       seg[3] AS department_name, count(*) AS count
FROM v WHERE seg[2] = 'department' GROUP BY ALL
"""

REPLAY_TOPIC_FROM_EARLIEST_SQL = f"""
WITH {_RECORDS_SQL}
SELECT topic, "partition", "offset", ts AS "timestamp", decode(key) AS key_text, decode(value) AS value_text,
       'Received message: (' || coalesce(decode(key), 'null') || ', ' || decode(value) || ') from '
         || "partition"::VARCHAR || ' at offset ' || "offset"::VARCHAR AS description
FROM rec
"""

REPLAY_SINGLE_PARTITION_SQL = f"""
WITH {_RECORDS_SQL}
SELECT "offset", ts AS "timestamp", decode(key) AS key_text, decode(value) AS value_text,
       row_number() OVER (ORDER BY "offset") AS position
FROM rec WHERE topic = 'web_access' AND "partition" = 2
"""

POLL_BATCH_SUMMARY_SQL = f"""
WITH {_RECORDS_SQL}
SELECT topic, "partition", count(*) AS records, max("offset") AS last_offset,
       decode(arg_max(value, "offset")) AS last_value
FROM rec GROUP BY ALL
"""

CONSUMER_LAG_PER_PARTITION_SQL = """
WITH r AS (
  SELECT topic, "partition", max("offset") AS newest, min("offset") AS oldest
  FROM (SELECT topic, "partition", "offset" FROM log_records UNION ALL SELECT topic, "partition", "offset" FROM enriched_events
        UNION ALL SELECT topic, "partition", "offset" FROM device_records) GROUP BY ALL
),
c AS (SELECT group_id, topic, "partition", arg_max(committed_offset, commit_time) AS committed FROM consumer_offsets GROUP BY ALL),
p AS (SELECT topic, "partition" FROM r UNION SELECT topic, "partition" FROM c)
SELECT g.group_id, topic, "partition", committed AS committed_offset, newest AS newest_offset,
       newest + 1 - coalesce(committed, oldest) AS lag
FROM (SELECT DISTINCT group_id, topic FROM c) g JOIN p USING (topic)
LEFT JOIN c USING (group_id, topic, "partition") LEFT JOIN r USING (topic, "partition")
"""

CONSUMER_DELAY_BY_HOUR_SQL = """
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM (
    SELECT topic, "partition", "offset", "timestamp" FROM log_records UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM enriched_events
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM device_records)
),
g AS (SELECT DISTINCT group_id, topic FROM consumer_offsets),
d AS (
  SELECT g.group_id, r.topic, r."partition", r."offset", any_value(r."timestamp") AS t, min(c.commit_time) AS read_at
  FROM r JOIN g USING (topic)
  LEFT JOIN consumer_offsets c ON c.group_id = g.group_id AND c.topic = r.topic AND c."partition" = r."partition" AND c.committed_offset > r."offset"
  GROUP BY ALL
)
SELECT group_id, topic, date_trunc('hour', timezone('UTC', t)) AS hour, count(*) AS records, count(*) - count(read_at) AS unread,
       sum(epoch_us(read_at) - epoch_us(t))::DOUBLE / count(read_at) / 1e6 AS mean_delay, max((epoch_us(read_at) - epoch_us(t)) / 1e6) AS max_delay
FROM d GROUP BY ALL
"""

REPUBLISH_LOST_LINES_SQL = """
SELECT file_name, line_no, host AS key_text, value AS value_text
FROM access_lines l
WHERE NOT EXISTS (SELECT 1 FROM log_records r WHERE r.key = encode(l.host) AND r.value = encode(l.value))
"""

PRODUCE_CONSUME_AUDIT_SQL = f"""
WITH {_RECORDS_SQL},
p AS (
  SELECT host, string_split(value, ' ')[4] AS t FROM access_lines
),
c AS (
  SELECT decode(key) AS host, string_split(decode(value), ' ')[4] AS t FROM rec
),
both_sides AS (
  SELECT host, t, 1 AS produced, 0 AS consumed FROM p
  UNION ALL
  SELECT host, t, 0, 1 FROM c
)
SELECT host,
       date_trunc('minute', try_strptime(CASE WHEN t LIKE '[%' THEN t[2:] ELSE t END, '%d/%b/%Y:%H:%M:%S')) AS minute,
       sum(produced)::BIGINT AS produced, sum(consumed)::BIGINT AS consumed,
       (sum(produced) - sum(consumed))::BIGINT AS missing
FROM both_sides GROUP BY ALL
"""

DROP_REDELIVERED_RECORDS_SQL = """
WITH first AS (
  SELECT key, value, arg_min(struct_pack(p := "partition", o := "offset", t := "timestamp"),
                             ("timestamp", "partition", "offset")) AS r
  FROM log_records GROUP BY key, value
)
SELECT r.p AS "partition", r.o AS "offset", timezone('UTC', r.t) AS "timestamp",
       decode(key) AS key_text, decode(value) AS value_text
FROM first
"""

PUBLISH_UNKEYED_LINES_SQL = """
SELECT 'web_access' AS topic, NULL::VARCHAR AS key, value FROM access_lines
"""

PUBLISH_LINES_KEYED_BY_IP_SQL = """
SELECT 'web_access' AS topic, split_part(value, ' ', 1) AS key, value FROM access_lines
"""

PUBLISH_ROUTED_BY_COUNTRY_SQL = """
WITH l AS (
  SELECT value, split_part(value, ' ', 1) AS ip FROM access_lines
),
n AS (
  SELECT value, ip,
         CASE WHEN regexp_full_match(ip, '(\\d{1,3})\\.(\\d{1,3})\\.(\\d{1,3})\\.(\\d{1,3})')
               AND list_max(list_transform(string_split(ip, '.'), lambda x: x::BIGINT)) <= 255
              THEN string_split(ip, '.')[1]::BIGINT * 16777216 + string_split(ip, '.')[2]::BIGINT * 65536
                   + string_split(ip, '.')[3]::BIGINT * 256 + string_split(ip, '.')[4]::BIGINT END AS ip_number
  FROM l
),
g AS (
  SELECT n.value, n.ip, r.iso_code FROM n LEFT JOIN ip_ranges r ON n.ip_number BETWEEN r.ip_start AND r.ip_end
)
SELECT CASE WHEN iso_code IS NULL THEN 'web_access_invalid' ELSE 'web_access' END AS topic,
       CASE WHEN iso_code IS NULL THEN NULL
            WHEN iso_code = 'US' THEN 2
            ELSE (31 * unicode(iso_code[1]) + unicode(iso_code[2])) % 2 END::INTEGER AS "partition",
       CASE WHEN iso_code IS NULL THEN NULL ELSE ip END AS key,
       value
FROM g
"""

TOPIC_COMPACTION_LATEST_PER_KEY_SQL = """
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM device_records WHERE key IS NOT NULL
),
latest AS (
  SELECT topic, "partition", decode(key) AS key_text,
         arg_max(struct_pack(o := "offset", t := "timestamp", v := value), "offset") AS r
  FROM rec GROUP BY ALL
)
SELECT topic, "partition", key_text, r.o AS "offset", timezone('UTC', r.t) AS "timestamp",
       decode(r.v) AS value_text
FROM latest WHERE r.v IS NOT NULL
"""
