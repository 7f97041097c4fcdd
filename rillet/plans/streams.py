"""Jobs that run a streaming pipeline over a data set folder and return what it wrote.

Each run uses a new folder under the session's work root (``spark.checkpoint.dir``) for its
checkpoint and outputs. The table folder is read as a file stream and processed with an
``availableNow`` trigger, so the job ends once everything present has been processed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.events import EVENT_COLUMNS, typed_events
from rillet.operators.records import origin_from_headers
from rillet.session import new_run_dir, prepare
from rillet.sources.tables import ACCESS_LINE_SCHEMA, TOPIC_RECORD_SCHEMA, read_table, stream_table
from rillet.streaming import pipelines
from rillet.streaming.archive import read_lines
from rillet.streaming.sinks import TableTopicSink

LOG_TOPIC = "web_access"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return stream_table(spark, root, "access_lines", ACCESS_LINE_SCHEMA)


def archive_rolled_text(spark: SparkSession, root: str) -> DataFrame:
    """Archive the log stream as text files of at most 100 lines; one row per archived line."""
    run = new_run_dir(spark, "archive")
    archive, checkpoint = os.path.join(run, "archive"), os.path.join(run, "checkpoint")
    pipelines.run_to_end(lambda: pipelines.archive_text(_lines(spark, root), archive, checkpoint, available_now=True))
    return read_lines(spark, archive)


def fan_out_archive_and_topic(spark: SparkSession, root: str) -> DataFrame:
    """Copy every line to the text archive and the topic from one read; one row per line and sink.

    Both are read back from the topic, whose records name each line's origin, once the archive is found to hold
    the same lines: their number and the sums of two hashes, which don't depend on the order, must agree.
    """
    run = new_run_dir(spark, "fan-out")
    paths = {name: os.path.join(run, name) for name in ("archive", "topic", "checkpoint")}
    sink = TableTopicSink(paths["topic"])
    pipelines.run_to_end(lambda: pipelines.fan_out(_lines(spark, root), paths["archive"], sink, paths["checkpoint"],
                                                   topic=LOG_TOPIC, available_now=True))
    topic = sink.records(spark)
    if _checksum(topic) != _checksum(read_lines(spark, paths["archive"])):
        raise RuntimeError("the text archive and the topic do not hold the same lines")
    return origin_from_headers(topic).select(F.explode(F.array(F.lit("archive"), F.lit("topic"))).alias("sink"), "file_name",
                                             F.col("line_no").cast("long").alias("line_no"), "value")


def _checksum(lines: DataFrame) -> tuple:
    """The number of lines and order-free sums of two hashes of them."""
    sums = [F.sum(h.cast("decimal(38,0)")) for h in (F.xxhash64("value"), F.xxhash64(F.lit(1), "value"))]
    return tuple(lines.agg(F.count("*"), *sums).first())


def enriched_events_table(spark: SparkSession, root: str) -> DataFrame:
    """The enriched-event topic as a typed table by day, each record once. Records that are not a JSON object
    are set aside beside it."""
    prepare(spark)
    run = new_run_dir(spark, "enriched-events")
    table, checkpoint, rejects = (os.path.join(run, name) for name in ("table", "checkpoint", "rejects"))
    pipelines.run_to_end(lambda: pipelines.enriched_events(
        stream_table(spark, root, "enriched_events", TOPIC_RECORD_SCHEMA), table, checkpoint, rejects, available_now=True))
    schema = typed_events(read_table(spark, root, "enriched_events")).select(*EVENT_COLUMNS).schema
    return spark.read.schema(schema).parquet(table).select(*EVENT_COLUMNS)


def watermarked_department_counts(spark: SparkSession, root: str, lateness: str = "10 minutes") -> DataFrame:
    """Sliding department counts with a lateness bound, as emitted in append mode: only windows
    the watermark has closed, each once."""
    run = new_run_dir(spark, "watermarked")
    out, checkpoint = os.path.join(run, "counts"), os.path.join(run, "checkpoint")
    pipelines.run_to_end(lambda: pipelines.watermarked_department_counts(
        _lines(spark, root), out, checkpoint, lateness=lateness, available_now=True))
    return spark.read.parquet(out)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _json_text(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' THEN json_extract_string(j, '{path}') END"


ENRICHED_EVENTS_TABLE_SQL = f"""
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", decode(value) AS text FROM enriched_events
),
d AS (SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text::JSON END AS j FROM rec),
t AS (
  SELECT *, {_json_text('$."@timestamp"')} AS at_text,
         CASE WHEN json_type(j, '$.geoip') = 'OBJECT' THEN j -> '$.geoip' END AS g
  FROM d WHERE j IS NOT NULL
),
u AS (
  SELECT *, CASE WHEN regexp_full_match(at_text, '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d\\.\\d{{3}}Z')
                 THEN try_strptime(at_text, '%Y-%m-%dT%H:%M:%S.%gZ') END AS at_time
  FROM t
)
SELECT topic, "partition", "offset", at_time::DATE AS day, at_time AS ingest_time,
       {', '.join(f"{_json_text(f'$.{c}')} AS {c}" for c in ('rounded_timestamp', 'host', 'clientip', 'verb', 'request'))},
       CASE WHEN json_type(j, '$.response') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '$.response' AS INTEGER) END AS response,
       CASE WHEN json_type(j, '$.bytes') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '$.bytes' AS BIGINT) END AS bytes,
       {_json_text('$.agent')} AS agent,
       CASE WHEN json_type(g, '$.country_name') = 'VARCHAR' THEN g ->> '$.country_name' END AS country_name,
       CASE WHEN json_type(g, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (g ->> '$.latitude')::DOUBLE END AS latitude,
       CASE WHEN json_type(g, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (g ->> '$.longitude')::DOUBLE END AS longitude,
       {_json_text('$.message')} AS message
FROM u
"""
