"""The streaming jobs. Each takes a streaming DataFrame (a Kafka subscription, a folder of
rotated log files, a socket, or a Parquet file stream in tests), a checkpoint folder and a
trigger, and returns the started query. Restarting with the same checkpoint resumes from
the saved offsets and state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rillet.functions.accesslog import parse_failure_reason
from rillet.functions.text import decode_utf8
from rillet.operators import countries, devices, events, records, traffic, weblogs
from rillet.operators.enrich import enrich, enriched_json
from rillet.sources.catalog import put_cells, require_table
from rillet.sources.tables import RECORD_KEY
from rillet.streaming.archive import write_lines
from rillet.streaming.batches import write_batch, write_batch_by
from rillet.streaming.counters import CounterTable

DEPARTMENT_TRIGGER = "20 seconds"
COUNTRY_TRIGGER = "20 seconds"
DEVICE_TRIGGER = "1 second"
ARCHIVE_ROLL_SECONDS = 60
ARCHIVE_MAX_ROWS = 100


def dedup_records(records: DataFrame, dedup: str | None) -> DataFrame:
    """Drop repeated rows of one record (topic, partition, offset) across micro-batches.

    ``None``: no state; right for a Kafka subscription, which never delivers one offset twice
    within a query (replayed batches are made harmless by the writers). ``"exact"``: keep every
    record key seen, for archived topic tables that hold repeated rows; state grows with the
    records. A delay such as ``"2 hours"``: forget keys once the record timestamp watermark
    passes them, bounding state; copies arriving later than that count again.
    """
    if dedup is None:
        return records
    if dedup == "exact":
        return records.dropDuplicates(RECORD_KEY)
    return records.withWatermark("timestamp", dedup).dropDuplicatesWithinWatermark(RECORD_KEY)


def _start(writer: DataStreamWriter, checkpoint: str, trigger: str | None, available_now: bool,
           query_name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def _sink(writer: DataStreamWriter, sink: str) -> DataStreamWriter:
    writer = writer.format(sink)
    if sink == "console":
        writer = writer.option("truncate", "false")
    return writer


# ---------------------------------------------------------------- department traffic

def _changed_rows_writer(counts: DataFrame, sink: str, changes_path: str | None,
                         output_mode: str = "update") -> DataStreamWriter:
    """Writer of changed totals (``update``) or of the whole result (``complete``): to a sink by
    name, or, with ``changes_path``, each trigger's rows under ``changes_path/batch_id=<id>``
    (retry-safe and restartable)."""
    writer = counts.writeStream.outputMode(output_mode)
    if changes_path:
        return writer.foreachBatch(lambda batch, batch_id: write_batch(batch, changes_path, batch_id))
    return _sink(writer, sink)


def department_traffic(lines: DataFrame, checkpoint: str, sink: str = "console", trigger: str = DEPARTMENT_TRIGGER,
                       available_now: bool = False, query_name: str | None = None,
                       changes_path: str | None = None, output_mode: str = "update") -> StreamingQuery:
    """Sliding 60 s / 20 s department counts on log time, emitting changed totals (update mode)
    or, with ``output_mode='complete'``, every window on each trigger.

    No watermark: late lines always count, as in the batch job, and window state is kept.
    Use ``watermarked_department_counts`` to bound it.
    """
    counts = traffic.sliding_counts(traffic.department_visits(lines))
    return _start(_changed_rows_writer(counts, sink, changes_path, output_mode), checkpoint, trigger, available_now,
                  query_name)


def latest_totals(spark, changes_path: str, keys: list[str], total: str) -> DataFrame:
    """The latest emitted total per key from stored update-mode output (totals only grow)."""
    return spark.read.parquet(changes_path).groupBy(*keys).agg(F.max(total).alias(total))


def tumbling_department_traffic(topic_records: DataFrame, checkpoint: str, sink: str = "console",
                                trigger: str = DEPARTMENT_TRIGGER, available_now: bool = False,
                                query_name: str | None = None, changes_path: str | None = None,
                                dedup: str | None = "exact") -> StreamingQuery:
    """20 s tumbling department counts on the record timestamp, in update mode. Repeated rows
    of one record are dropped as ``dedup_records`` describes."""
    once = dedup_records(topic_records, dedup)
    lines = once.select(decode_utf8("value").alias("value"), "timestamp")
    counts = traffic.tumbling_counts(traffic.department_visits(lines, time=F.col("timestamp")))
    return _start(_changed_rows_writer(counts, sink, changes_path), checkpoint, trigger, available_now, query_name)


def watermarked_department_counts(lines: DataFrame, path: str, checkpoint: str, lateness: str = "10 minutes",
                                  trigger: str = DEPARTMENT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Sliding counts with a lateness bound in append mode: each window is written once, to
    Parquet files under ``path``, when the watermark passes its end; its state is then freed."""
    counts = traffic.watermarked_sliding_counts(traffic.department_visits(lines), lateness)
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", path)
    return _start(writer, checkpoint, trigger, available_now)


def closed_visits(lines: DataFrame, path: str, checkpoint: str, lateness: str = "10 minutes",
                  trigger: str = DEPARTMENT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Visitors' sessions in append mode: each is written once, to Parquet files under ``path``, when the
    watermark has passed its end and the pause after it; its state is then freed."""
    visits = weblogs.closed_sessions(weblogs.parsed_lines(lines, keep=[]), lateness)
    writer = visits.writeStream.outputMode("append").format("parquet").option("path", path)
    return _start(writer, checkpoint, trigger, available_now)


# ---------------------------------------------------------------- country counters

def country_counters(topic_records: DataFrame, table: CounterTable, checkpoint: str, rejects_path: str | None = None,
                     trigger: str = COUNTRY_TRIGGER, available_now: bool = False,
                     dedup: str | None = "exact") -> StreamingQuery:
    """Running visits per (minute, country) from the enriched-event topic.

    A record's repeated rows are dropped as ``dedup_records`` describes; each batch's counts
    are stored under its batch id, so a replayed batch is not counted twice. Rejected records
    go to ``rejects_path``.
    """
    classified = dedup_records(countries.classify_events(topic_records), dedup)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        table.add_batch(countries.minute_country_counts(countries.accepted(batch)), batch_id)
        if rejects_path:
            write_batch(countries.rejected(batch), rejects_path, batch_id)
        batch.unpersist()

    return _start(classified.writeStream.foreachBatch(store), checkpoint, trigger, available_now)


def enriched_events(topic_records: DataFrame, path: str, checkpoint: str, rejects_path: str | None = None,
                    trigger: str = COUNTRY_TRIGGER, available_now: bool = False, dedup: str | None = "exact") -> StreamingQuery:
    """Land the enriched-event topic in a typed Parquet table under ``path``, partitioned by day.

    Each record is added once, also when a batch is replayed; a record's repeated rows are dropped as
    ``dedup_records`` describes. Records that are not a JSON object go to ``rejects_path``.
    """
    typed = dedup_records(events.typed_events(topic_records), dedup)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch_by(batch.where("value_text IS NULL").select(*events.EVENT_COLUMNS), path, batch_id, "day")
        if rejects_path:
            write_batch(batch.where("value_text IS NOT NULL").select(*RECORD_KEY, "value_text"), rejects_path, batch_id)
        batch.unpersist()

    return _start(typed.writeStream.foreachBatch(store), checkpoint, trigger, available_now)


def log_country_counters(lines: DataFrame, ranges: DataFrame, rules: list, table: CounterTable, checkpoint: str,
                         topic_sink=None, rejects_path: str | None = None, topic: str = "web_access_enriched",
                         trigger: str = COUNTRY_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """The whole flow: new log lines are parsed and enriched, published as JSON documents,
    counted per minute and country into ``table``, and unparsed lines quarantined with the
    first part of the format they fail."""
    enriched = enriched_json(enrich(lines, ranges, rules))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parsed = batch.where(F.col("parsed"))
        if topic_sink is not None:
            topic_sink.write(records.unkeyed(batch.withColumnRenamed("value", "line"), topic, value="json"), batch_id)
        counts = (parsed.groupBy("rounded_timestamp",
                                 F.coalesce(F.col("country_name"), F.lit(countries.UNKNOWN_COUNTRY)).alias("country"))
                  .agg(F.count("*").alias("visits")))
        table.add_batch(counts, batch_id)
        if rejects_path:
            unparsed = batch.where(~F.col("parsed")).select(*[c for c in lines.columns])
            write_batch(unparsed.withColumn("reason", parse_failure_reason("value")), rejects_path, batch_id)
        batch.unpersist()

    return _start(enriched.writeStream.foreachBatch(store), checkpoint, trigger, available_now)


def publish_enriched(lines: DataFrame, ranges: DataFrame, rules: list, servers: str, checkpoint: str,
                     topic: str = "web_access_enriched", trigger: str | None = None,
                     available_now: bool = False) -> StreamingQuery:
    """Enrich new log lines and publish each as a JSON document with a NULL key."""
    docs = enriched_json(enrich(lines, ranges, rules))
    out = records.unkeyed(docs.withColumnRenamed("value", "line"), topic, value="json")
    writer = out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
    return _start(writer, checkpoint, trigger, available_now)


# ---------------------------------------------------------------- devices

def device_upserts(topic_records: DataFrame, table: str, readings_path: str, checkpoint: str,
                   rejects_path: str | None = None, on_conflict: str = "overwrite",
                   trigger: str = DEVICE_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Flatten device readings and put each into the catalog table ``table`` as text cells.

    The table must exist, with ``devices.CHANGE_COLUMNS``; a batch fails otherwise. The readings are
    also stored under ``readings_path`` by batch; ``device_readings_view`` takes one per row key.

    ``on_conflict='overwrite'`` keeps every accepted reading (the latest wins on read);
    ``'ignore'`` writes only the first reading of keys absent from earlier batches. Stored readings lie in folders
    by the hour their key names, and a trigger looks for its keys in their hours' folders only. A batch that is
    replayed after a crash repeats changes of the table, which leaves its cells as they are.
    """
    if on_conflict not in ("overwrite", "ignore"):
        raise ValueError("on_conflict must be 'overwrite' or 'ignore'")
    flat = devices.flatten_readings(topic_records)

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        require_table(spark, table)
        batch.persist()
        accepted = devices.accepted(batch).drop("value_text")
        if on_conflict == "ignore":
            slots = [row[0] for row in accepted.select(devices.key_slot()).distinct().collect()]
            earlier = _earlier_keys(spark, readings_path, batch_id, slots)
            if earlier is not None:
                accepted = accepted.join(earlier, "row_key", "left_anti")
            accepted = devices.first_deliveries(accepted)
        write_batch(accepted.withColumn("key_slot", devices.key_slot()), readings_path, batch_id, by=("key_slot",))
        put_cells(devices.as_changes(accepted), table)
        if rejects_path:
            write_batch(devices.rejected(batch), rejects_path, batch_id)
        batch.unpersist()

    return _start(flat.writeStream.foreachBatch(store), checkpoint, trigger, available_now)


def _earlier_keys(spark, path: str, batch_id: int, slots: list[int]) -> DataFrame | None:
    """Row keys in ``slots`` stored by earlier batches, read from those slots' folders only; None before the
    first batch has written."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        return None
    return stored.where((F.col("batch_id") < F.lit(batch_id)) & F.col("key_slot").isin(slots)).select("row_key").distinct()


def device_readings_view(spark, readings_path: str, latest: bool = True) -> DataFrame:
    """One reading per row key from the stored batches: the latest delivery, or, for a table
    written with ``on_conflict='ignore'``, the first."""
    stored = spark.read.parquet(readings_path)
    picked = devices.upsert_latest(stored) if latest else devices.insert_if_absent(stored)
    return picked.select(*devices.READING_COLUMNS)


# ---------------------------------------------------------------- archive and fan-out

def archive_text(lines: DataFrame, path: str, checkpoint: str, max_rows: int = ARCHIVE_MAX_ROWS,
                 roll_seconds: int = ARCHIVE_ROLL_SECONDS, available_now: bool = False) -> StreamingQuery:
    """Plain-text archive, one line per event: a file closes after ``max_rows`` lines, and every
    trigger (``roll_seconds``) starts new files. A batch that is replayed after a stop replaces its
    files, so a restart neither loses nor repeats lines."""
    def store(batch: DataFrame, batch_id: int) -> None:
        write_lines(batch, path, batch_id, max_rows)

    return _start(lines.writeStream.foreachBatch(store), checkpoint, f"{roll_seconds} seconds", available_now)


def fan_out(lines: DataFrame, archive_path: str, topic_sink, checkpoint: str, topic: str = "web_access",
            max_rows: int = ARCHIVE_MAX_ROWS, trigger: str | None = None,
            available_now: bool = False) -> StreamingQuery:
    """Read each batch once and write it to both the text archive and the topic.

    The batch is persisted so both writes share one read; both outputs are keyed by batch id,
    so a replayed batch rewrites them.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_lines(batch, archive_path, batch_id, max_rows)
        topic_sink.write(records.with_origin_headers(records.unkeyed(batch, topic, keep=["file_name", "line_no"])),
                         batch_id)
        batch.unpersist()

    return _start(lines.writeStream.foreachBatch(store), checkpoint, trigger, available_now)


def drop_redelivered(topic_records: DataFrame, target: str, checkpoint: str, trigger: str | None = None,
                     available_now: bool = False) -> StreamingQuery:
    """Store each batch's messages (equal key and value bytes) once under ``target``.

    A later batch may bring an earlier copy of a message, so ``delivered_messages`` chooses among the
    batches' copies. No state is kept between batches.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(records.earliest_copies(batch), target, batch_id)
        batch.unpersist()

    return _start(topic_records.writeStream.foreachBatch(store), checkpoint, trigger, available_now)


def delivered_messages(spark, target: str) -> DataFrame:
    """Each message that ``drop_redelivered`` stored, once: its earliest copy."""
    return records.first_copies(spark.read.parquet(target))


def replay_topic(topic_records: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                 available_now: bool = False) -> StreamingQuery:
    """Write every record, decoded and described, to Parquet files under ``path``.

    The checkpoint holds the position reached; a restart goes on from there.
    """
    described = records.describe(topic_records).drop("key", "value")
    return _start(described.writeStream.format("parquet").option("path", path), checkpoint, trigger, available_now)


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a query built with ``available_now=True`` and wait until it has read everything."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
