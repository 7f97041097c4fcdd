"""Streaming jobs give the batch answer, across batches, replays and restarts."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillet.operators import traffic
from rillet.plans import streams, telemetry, topics, weblogs
from rillet.operators import devices
from rillet.operators.cells import current_cells
from rillet.sources.catalog import ensure_table
from rillet.sources.tables import ACCESS_LINE_SCHEMA, TOPIC_RECORD_SCHEMA, read_table, stream_folder
from rillet.streaming import pipelines
from rillet.streaming.archive import read_lines, write_lines
from rillet.streaming.counters import CounterTable
from tests.helpers import assert_same_rows


def _split(spark, root, name, parts, order="offset"):
    """The table written as several files, to be streamed one file per batch."""
    out = tempfile.mkdtemp(prefix=f"rillet-{name}-")
    df = read_table(spark, root, name)
    df.repartitionByRange(parts, order).write.mode("overwrite").parquet(out)
    return out


def test_sliding_stream_equals_batch_after_restart(spark, sf001):
    folder = _split(spark, sf001, "access_lines", 4, "file_name")
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    incoming = tempfile.mkdtemp(prefix="rillet-incoming-")
    checkpoint = tempfile.mkdtemp(prefix="rillet-ckpt-")
    changes = tempfile.mkdtemp(prefix="rillet-changes-")

    def run():
        lines = stream_folder(spark, incoming, ACCESS_LINE_SCHEMA, max_files_per_trigger=1)
        pipelines.run_to_end(lambda: pipelines.department_traffic(lines, checkpoint, changes_path=changes,
                                                                  available_now=True))

    for f in files[:2]:
        os.link(os.path.join(folder, f), os.path.join(incoming, f))
    run()
    for f in files[2:]:
        os.link(os.path.join(folder, f), os.path.join(incoming, f))
    run()
    totals = pipelines.latest_totals(spark, changes, ["window_start", "department_name"], "department_count")
    got = {(r.window_start, r.department_name): r.department_count for r in totals.collect()}
    batch = weblogs.department_traffic_sliding(spark, sf001).collect()
    assert got == {(r.window_start, r.department_name): r.department_count for r in batch}
    assert len(spark.read.parquet(changes).select("batch_id").distinct().collect()) == 4


def test_tumbling_stream_equals_batch(spark, sf001):
    folder = _split(spark, sf001, "log_records", 3)
    changes = tempfile.mkdtemp(prefix="rillet-changes-")
    records = stream_folder(spark, folder, TOPIC_RECORD_SCHEMA, max_files_per_trigger=1)
    pipelines.run_to_end(lambda: pipelines.tumbling_department_traffic(
        records, tempfile.mkdtemp(prefix="rillet-ckpt-"), changes_path=changes, available_now=True))
    got = {(r.window_start, r.department_name): r["count"]
           for r in pipelines.latest_totals(spark, changes, ["window_start", "department_name"], "count").collect()}
    batch = topics.department_traffic_tumbling(spark, sf001).collect()
    assert got == {(r.window_start, r.department_name): r["count"] for r in batch}


def test_country_counters_exact_with_replayed_batch(spark, sf001):
    folder = _split(spark, sf001, "enriched_events", 3)
    table = CounterTable(tempfile.mkdtemp(prefix="rillet-counters-"))
    records = stream_folder(spark, folder, TOPIC_RECORD_SCHEMA, max_files_per_trigger=1)
    pipelines.run_to_end(lambda: pipelines.country_counters(records, table, tempfile.mkdtemp(prefix="rillet-ckpt-"),
                                                            available_now=True))
    expected = telemetry.country_minute_counts(spark, sf001).collect()
    assert_same_rows(table.totals(spark).collect(), expected, "stream")
    # A batch written again under its id, as after a crash, leaves the totals unchanged.
    some = table.totals(spark).limit(5).withColumn("visits", F.lit(1000))
    table.add_batch(some, 99)
    table.add_batch(spark.createDataFrame([], "rounded_timestamp string, country string, visits long"), 99)
    assert_same_rows(table.totals(spark).collect(), expected, "replayed")


def test_device_upsert_stream_and_required_table(spark, sf001):
    folder = _split(spark, sf001, "device_records", 3)
    readings = tempfile.mkdtemp(prefix="rillet-readings-")
    records = stream_folder(spark, folder, TOPIC_RECORD_SCHEMA, max_files_per_trigger=1)
    with pytest.raises(Exception):
        pipelines.run_to_end(lambda: pipelines.device_upserts(records, "device_iot.missing_table", readings,
                                                              tempfile.mkdtemp(), available_now=True))
    for table in ("device_iot.device", "device_iot.first"):
        ensure_table(spark, table, ["data"], tempfile.mkdtemp(prefix="rillet-table-"), devices.CHANGE_COLUMNS)
    pipelines.run_to_end(lambda: pipelines.device_upserts(records, "device_iot.device", readings,
                                                          tempfile.mkdtemp(prefix="rillet-ckpt-"), available_now=True))
    view = pipelines.device_readings_view(spark, readings).collect()
    assert_same_rows(view, telemetry.device_upsert_latest(spark, sf001).collect(), "latest")
    stored = current_cells(spark.table("device_iot.device")).drop("seq").collect()
    assert_same_rows(stored, telemetry.device_cells(spark, sf001).collect(), "table")

    first = tempfile.mkdtemp(prefix="rillet-first-")
    records = stream_folder(spark, folder, TOPIC_RECORD_SCHEMA, max_files_per_trigger=1)
    pipelines.run_to_end(lambda: pipelines.device_upserts(records, "device_iot.first", first, tempfile.mkdtemp(),
                                                          on_conflict="ignore", available_now=True))
    kept = pipelines.device_readings_view(spark, first, latest=False).collect()
    assert {r.row_key for r in kept} == {r.row_key for r in view}
    stored = {(r.row_key, r.qualifier): r.value for r in current_cells(spark.table("device_iot.first")).collect()}
    assert stored == {(r.row_key, q): str(r[q]) if r[q] is not None else None for r in kept for q in devices.READING_COLUMNS[1:]}


def test_archive_files_hold_at_most_100_lines(spark, sf001):
    rows = streams.archive_rolled_text(spark, os.path.join(os.path.dirname(sf001), "sf0.001")).collect()
    per_file = Counter(r.archive_file for r in rows)
    assert per_file and max(per_file.values()) <= 100
    source = read_table(spark, os.path.join(os.path.dirname(sf001), "sf0.001"), "access_lines").collect()
    assert Counter(r.value for r in rows) == Counter(r.value for r in source)


def test_archive_of_many_files_is_read_by_folder(spark, tmp_path):
    incoming, archive = str(tmp_path / "incoming"), str(tmp_path / "archive")
    lines = ["", "a\r", " b ", "\u00e9", None] + [str(i) for i in range(2500)]
    rows = spark.createDataFrame([("h", "f", i, v) for i, v in enumerate(lines)], ACCESS_LINE_SCHEMA)
    for expected in (1, 2):  # the second run goes on after the first one's lines
        rows.coalesce(1).write.mode("append").parquet(incoming)
        stream = stream_folder(spark, incoming, ACCESS_LINE_SCHEMA)
        pipelines.run_to_end(lambda: pipelines.archive_text(stream, archive, str(tmp_path / "checkpoint"), max_rows=2, available_now=True))
        found = read_lines(spark, archive)
        got = found.collect()
        assert Counter(r.value for r in got) == Counter({v or "": expected for v in lines if v} | {"": 2 * expected})
        assert max(Counter(r.archive_file for r in got).values()) == 2
        assert found.rdd.getNumPartitions() == 2 * expected
    assert max(len(files) for _, _, files in os.walk(archive)) <= 1000
    write_lines(rows.limit(3), archive, 1, 100)  # a batch that is written again replaces its lines
    assert read_lines(spark, archive).count() == len(lines) + 3
    assert spark.read.option("lineSep", "\n").text(archive).count() == len(lines) + 3


def test_fan_out_writes_every_line_to_both_sinks(spark, sf001):
    root = os.path.join(os.path.dirname(sf001), "sf0.001")
    rows = streams.fan_out_archive_and_topic(spark, root).collect()
    source = Counter((r.file_name, r.line_no, r.value) for r in read_table(spark, root, "access_lines").collect())
    for sink in ("archive", "topic"):
        assert Counter((r.file_name, r.line_no, r.value) for r in rows if r.sink == sink) == source


def test_fan_out_keeps_its_archive_in_folders(spark, tmp_path):
    from rillet.streaming.sinks import TableTopicSink

    rows = spark.createDataFrame([("h", "f", i, str(i)) for i in range(1500)], ACCESS_LINE_SCHEMA)
    rows.coalesce(1).write.parquet(str(tmp_path / "incoming"))
    archive = str(tmp_path / "archive")
    stream = stream_folder(spark, str(tmp_path / "incoming"), ACCESS_LINE_SCHEMA)
    pipelines.run_to_end(lambda: pipelines.fan_out(stream, archive, TableTopicSink(str(tmp_path / "topic")), str(tmp_path / "checkpoint"),
                                                   max_rows=1, available_now=True))
    assert sorted(int(r.value) for r in read_lines(spark, archive).collect()) == list(range(1500))
    assert max(len(files) for _, _, files in os.walk(archive)) <= 1000


def test_watermarked_counts_emit_closed_windows_only(spark, sf001):
    root = os.path.join(os.path.dirname(sf001), "sf0.001")
    closed = {(r.window_start, r.department_name): r.department_count
              for r in streams.watermarked_department_counts(spark, root).collect()}
    full = {(r.window_start, r.department_name): r.department_count
            for r in weblogs.department_traffic_sliding(spark, root).collect()}
    assert closed and len(closed) < len(full)
    assert all(full[k] == v for k, v in closed.items())


def test_drop_redelivered_stream_keeps_each_message_once(spark, sf001):
    folder = _split(spark, sf001, "log_records", 3)
    target = tempfile.mkdtemp(prefix="rillet-dedup-")
    records = stream_folder(spark, folder, TOPIC_RECORD_SCHEMA, max_files_per_trigger=1)
    pipelines.run_to_end(lambda: pipelines.drop_redelivered(records, target, tempfile.mkdtemp(prefix="rillet-ckpt-"),
                                                            available_now=True))
    assert_same_rows(pipelines.delivered_messages(spark, target).collect(), topics.drop_redelivered_records(spark, sf001).collect())


def test_replay_resumes_where_it_stopped(spark, sf001):
    folder, out, checkpoint = _split(spark, sf001, "log_records", 2), tempfile.mkdtemp(), tempfile.mkdtemp(prefix="rillet-ckpt-")
    records = stream_folder(spark, folder, TOPIC_RECORD_SCHEMA)
    for _ in range(2):
        pipelines.run_to_end(lambda: pipelines.replay_topic(records, out, checkpoint, available_now=True))
        assert spark.read.parquet(out).count() == read_table(spark, sf001, "log_records").count()


def test_country_counters_after_crash_between_write_and_commit(spark, sf001):
    folder = _split(spark, sf001, "enriched_events", 3)
    table = CounterTable(tempfile.mkdtemp(prefix="rillet-counters-"))
    checkpoint = tempfile.mkdtemp(prefix="rillet-ckpt-")

    def run():
        records = stream_folder(spark, folder, TOPIC_RECORD_SCHEMA, max_files_per_trigger=1)
        pipelines.run_to_end(lambda: pipelines.country_counters(records, table, checkpoint, available_now=True))

    run()
    # Simulate a crash after the last batch wrote its counts but before Spark recorded the
    # batch as committed: the restarted query runs that batch again under the same id.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run()
    expected = telemetry.country_minute_counts(spark, sf001).collect()
    assert_same_rows(table.totals(spark).collect(), expected, "after restart")


def test_country_counters_with_bounded_dedup_state(spark, sf001):
    folder = _split(spark, sf001, "enriched_events", 3)
    table = CounterTable(tempfile.mkdtemp(prefix="rillet-counters-"))
    records = stream_folder(spark, folder, TOPIC_RECORD_SCHEMA, max_files_per_trigger=1)
    pipelines.run_to_end(lambda: pipelines.country_counters(records, table, tempfile.mkdtemp(prefix="rillet-ckpt-"),
                                                            available_now=True, dedup="30 days"))
    assert_same_rows(table.totals(spark).collect(), telemetry.country_minute_counts(spark, sf001).collect(), "bounded")


def test_rotated_text_files_stream_equals_batch(spark, sf001):
    from rillet.sources.text import follow_logs, read_lines

    source = read_table(spark, sf001, "access_lines")
    logs = tempfile.mkdtemp(prefix="rillet-logs-")
    for host in [r.host for r in source.select("host").distinct().collect()][:3]:
        values = [r.value for r in source.where(F.col("host") == host).orderBy("file_name", "line_no").collect()]
        with open(os.path.join(logs, f"{host}.log"), "w", encoding="utf-8", newline="\n") as f:
            f.write("".join(v + "\n" for v in values))
    batch_lines = read_lines(spark, logs)
    assert batch_lines.count() == sum(1 for _ in open_all(logs))
    changes = tempfile.mkdtemp(prefix="rillet-changes-")
    pipelines.run_to_end(lambda: pipelines.department_traffic(
        follow_logs(spark, logs, max_files_per_trigger=1), tempfile.mkdtemp(prefix="rillet-ckpt-"),
        changes_path=changes, available_now=True))
    got = {(r.window_start, r.department_name): r.department_count
           for r in pipelines.latest_totals(spark, changes, ["window_start", "department_name"],
                                            "department_count").collect()}
    expected = traffic.sliding_counts(traffic.department_visits(batch_lines)).collect()
    assert got == {(r.window_start, r.department_name): r.department_count for r in expected}


def open_all(folder):
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8", newline="\n") as f:
            yield from f.read().split("\n")[:-1]


def test_streaming_command_line(spark, sf001):
    from rillet.streaming.__main__ import _parser, start

    run = tempfile.mkdtemp(prefix="rillet-cli-")
    logs = os.path.join(run, "logs")
    os.makedirs(logs)
    values = [r.value for r in read_table(spark, sf001, "access_lines").limit(500).collect()]
    with open(os.path.join(logs, "a.log"), "w", encoding="utf-8", newline="\n") as f:
        f.write("".join(v + "\n" for v in values))
    args = _parser().parse_args(["--available-now", "archive", "--logs", logs,
                                 "--archive", os.path.join(run, "archive"), "--checkpoint", os.path.join(run, "ckpt")])
    query = start(args, spark)
    query.awaitTermination()
    archived = spark.read.option("lineSep", "\n").text(os.path.join(run, "archive")).collect()
    assert Counter(r.value for r in archived) == Counter(values)


def test_streams_read_tables_of_several_files(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "access_lines")
    lines.repartition(4).write.parquet(str(tmp_path / "access_lines.parquet"))
    assert streams.archive_rolled_text(spark, str(tmp_path)).count() == lines.count()
    assert streams.fan_out_archive_and_topic(spark, str(tmp_path)).count() == 2 * lines.count()
    departments = [{r.department_name for r in streams.watermarked_department_counts(spark, root).collect()} for root in (sf001, str(tmp_path))]
    assert departments[0] == departments[1]


def test_counter_snapshots_take_in_old_deltas(spark, monkeypatch):
    from rillet.streaming import counters

    def batch(i):
        return spark.createDataFrame([("m", "A", i), ("m", f"B{i}", 1)], "rounded_timestamp string, country string, visits int")

    def total(table):
        return {r.country: r.visits for r in table.totals(spark).collect()}

    table = CounterTable(tempfile.mkdtemp(prefix="rillet-counters-"), snapshot_every=3)
    for i in range(8):
        table.add_batch(batch(i), i)
        expected = {"A": sum(range(i + 1)), **{f"B{k}": 1 for k in range(i + 1)}}
        assert total(table) == expected
        table.add_batch(batch(i), i)  # the last batch again, as after a stop
        assert total(table) == expected
    read = "".join(table.totals(spark).inputFiles())
    assert "batch_id=5/" in read.replace("%3D", "=") and "_snapshots" in read
    assert not any(f"batch_id={i}/" in read.replace("%3D", "=").replace("_snapshots/batch_id=5/", "") for i in range(6))

    # A stop while the snapshot is being written leaves the older one and the deltas in use.
    whole = counters.write_batch

    def stops(df, root, batch_id, **options):
        whole(df, root, batch_id, **options)
        if root == table.snapshots:
            os.remove(os.path.join(root, f"batch_id={batch_id}", "_SUCCESS"))
            raise OSError("stopped")

    table.add_batch(batch(8), 8)
    with monkeypatch.context() as m:
        m.setattr(counters, "write_batch", stops)
        with pytest.raises(OSError):
            table.add_batch(batch(9), 9)
    for _ in range(2):
        assert total(table)["A"] == sum(range(10))
        table.add_batch(batch(9), 9)


def test_first_readings_are_kept_and_only_their_hours_are_read(spark, sf001, capsys):
    folder = _split(spark, sf001, "device_records", 4)
    readings, table = tempfile.mkdtemp(prefix="rillet-readings-"), "device_iot.kept"
    ensure_table(spark, table, ["data"], tempfile.mkdtemp(prefix="rillet-table-"), devices.CHANGE_COLUMNS)
    records = stream_folder(spark, folder, TOPIC_RECORD_SCHEMA, max_files_per_trigger=1)
    pipelines.run_to_end(lambda: pipelines.device_upserts(records, table, readings, tempfile.mkdtemp(prefix="rillet-ckpt-"), on_conflict="ignore", available_now=True))
    stored = pipelines.device_readings_view(spark, readings, latest=False)
    assert stored.count() == spark.read.parquet(readings).count() == telemetry.device_insert_if_absent(spark, sf001).count()

    some = spark.read.parquet(readings).where("batch_id = 3").select("key_slot").first()[0]
    earlier = pipelines._earlier_keys(spark, readings, 3, [some])
    earlier.explain()
    assert "(key_slot#" in capsys.readouterr().out.partition("PartitionFilters: [")[2].partition("]")[0]
    files = {r[0] for r in spark.read.parquet(readings).where((F.col("batch_id") < 3) & (F.col("key_slot") == some)).select("_metadata.file_path").distinct().collect()}
    assert len(files) < len(spark.read.parquet(readings).inputFiles())


def test_enriched_events_after_crash_between_write_and_commit(spark, sf001):
    folder = _split(spark, sf001, "enriched_events", 3)
    table, rejects, checkpoint = (tempfile.mkdtemp(prefix=f"rillet-{name}-") for name in ("events", "rejects", "ckpt"))

    def run():
        records = stream_folder(spark, folder, TOPIC_RECORD_SCHEMA, max_files_per_trigger=1)
        pipelines.run_to_end(lambda: pipelines.enriched_events(records, table, checkpoint, rejects, available_now=True))

    run()
    expected = streams.enriched_events_table(spark, sf001)
    rows = expected.collect()
    assert_same_rows(spark.read.parquet(table).select(*expected.columns).collect(), rows)
    assert any(name.startswith("day=2024-03-") for name in os.listdir(table))
    # The last batch was written, but the stop came before Spark recorded it as done.
    last = max((n for n in os.listdir(os.path.join(checkpoint, "commits")) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(checkpoint, "commits", name)):
            os.remove(os.path.join(checkpoint, "commits", name))
    run()
    assert_same_rows(spark.read.parquet(table).select(*expected.columns).collect(), rows)
    both = spark.read.parquet(rejects).count() + len(rows)
    assert both == read_table(spark, sf001, "enriched_events").dropDuplicates(["topic", "partition", "offset"]).count()


def test_closed_visits_equal_batch_sessions(spark, sf001):
    """A made-up request a month later closes every visit; its own stays open."""
    folder = _split(spark, sf001, "access_lines", 1, "file_name")
    late = 'zz - - [20/Apr/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 1'
    spark.createDataFrame([("h", "z", 1, late)], ACCESS_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    out = tempfile.mkdtemp(prefix="rillet-visits-")
    lines = stream_folder(spark, folder, ACCESS_LINE_SCHEMA)
    pipelines.run_to_end(lambda: pipelines.closed_visits(lines, out, tempfile.mkdtemp(prefix="rillet-ckpt-"), available_now=True))
    expected = weblogs.visitor_sessions(spark, sf001).select("clientip", "session_start", "session_end", "hits")
    assert_same_rows(spark.read.parquet(out).collect(), expected.collect())


def test_whole_counts_in_memory_and_on_the_console(spark, sf001):
    """The whole result on each trigger. The console run need only end well."""
    expected = {(r.window_start, r.department_name, r.department_count) for r in weblogs.department_traffic_sliding(spark, sf001).collect()}
    for sink in ("memory", "console"):
        lines = stream_folder(spark, os.path.join(sf001, "access_lines.parque[t]"), ACCESS_LINE_SCHEMA)
        pipelines.run_to_end(lambda: pipelines.department_traffic(
            lines, tempfile.mkdtemp(prefix="rillet-ckpt-"), sink=sink, available_now=True, query_name=f"{sink}_counts", output_mode="complete"))
    table = spark.table("memory_counts").collect()
    assert {(r.window_start, r.department_name, r.department_count) for r in table} == expected
