"""Consumer groups carry on from their positions, and lines that never reached the topic are sent again."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from rillet.operators.records import lost_lines, unread
from rillet.plans import topics
from rillet.session import new_run_dir
from rillet.sources.tables import TOPIC_RECORD_SCHEMA
from rillet.streaming import groups
from rillet.streaming.groups import GroupReader
from rillet.streaming.sinks import TableTopicSink
from tests.conftest import duck

NOON = datetime.datetime(2024, 3, 4, 12)
COMMITS = "group_id string, topic string, partition int, committed_offset long, commit_time timestamp"


def record(partition: int, offset: int, topic: str = "a", key: bytes | None = b"k") -> tuple:
    return key, f"{topic}{partition}{offset}".encode(), topic, partition, offset, NOON


@pytest.fixture
def records(spark):
    rows = [record(0, i) for i in range(5)] + [record(0, 4)] + [record(1, i) for i in (7, 9)] + [record(0, 70_000), record(0, 0, "b")]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


@pytest.fixture
def commits(spark):
    def at(minute):
        return NOON + datetime.timedelta(minutes=minute)

    return spark.createDataFrame([("g", "a", 0, 5, at(1)), ("g", "a", 0, 3, at(2)), ("g", "a", 0, 3, at(2)),  # set back
                                  ("G", "a", 0, 70_001, at(1)), ("h", "b", 0, 99, at(1)), ("h", "gone", 0, 5, at(1))], COMMITS)


def delivered(df) -> list[tuple]:
    return sorted((r.group_id, r.topic, r.partition, r.offset) for r in df.collect())


def test_groups_get_what_they_have_not_read(records, commits):
    # Nobody committed partition 1 of topic a, so both its groups start with its first record.
    expected = [("G", "a", 1, 7), ("G", "a", 1, 9), ("g", "a", 0, 3), ("g", "a", 0, 4), ("g", "a", 0, 70_000), ("g", "a", 1, 7), ("g", "a", 1, 9)]
    assert delivered(unread(commits, records)) == expected


def test_reads_resume_and_repeat_nothing(spark, records, commits):
    reader = GroupReader(new_run_dir(spark, "groups"))
    reader.start_from(commits)
    assert len(delivered(reader.deliver(records))) == 7
    assert delivered(reader.deliver(records)) == []
    reader.start_from(commits)  # positions are there already
    more = records.unionByName(spark.createDataFrame([record(1, 10), record(2, 0)], TOPIC_RECORD_SCHEMA))
    assert delivered(reader.deliver(more)) == [(g, "a", p, o) for g in "Gg" for p, o in ((1, 10), (2, 0))]


def test_a_run_that_stopped_before_saving_is_done_again(spark, records, commits, monkeypatch):
    reader = GroupReader(new_run_dir(spark, "groups"))
    reader.start_from(commits)
    with monkeypatch.context() as m:
        whole = groups.write_batch

        def stops(df, root, run, **options):
            if root == reader.positions:
                raise OSError("stopped")
            whole(df, root, run, **options)

        m.setattr(groups, "write_batch", stops)
        with pytest.raises(OSError):
            reader.deliver(records)
    assert len(delivered(reader.deliver(records))) == 7
    assert len(delivered(spark.read.parquet(reader.deliveries))) == 7


def test_whole_topics_against_the_lag(spark, sf001):
    """Where offsets have no gaps, a group gets as many records as it lags behind."""
    got = {(r.group_id, r.topic, r.partition): r for r in topics.resume_group_reads(spark, sf001).groupBy("group_id", "topic", "partition")
           .agg(F.count("*").alias("n"), F.min("offset").alias("first"), F.max("offset").alias("last")).collect()}
    lags = {(r.group_id, r.topic, r.partition): r for r in topics.consumer_lag_per_partition(spark, sf001).collect()}
    assert set(got) == {k for k, r in lags.items() if (r.lag or 0) > 0}
    for place, row in got.items():
        assert row.last == lags[place].newest_offset and row.first >= (lags[place].committed_offset or 0)
        assert row.n <= lags[place].lag


def test_lost_lines_by_exact_bytes(spark):
    lines = spark.createDataFrame([("h1", "f", 1, "x"), ("h1", "f", 2, "x "), ("h1", "f", 3, ""), ("h2", "g", 1, "x"), ("h2", "g", 2, "é"),
                                   ("h3", "g", 3, "lost"), ("h3", "g", 4, "lost"), ("h", "g", 5, "1x")], "host string, file_name string, line_no long, value string")
    rows = [(b"h1", b"x", "t", 0, 0, NOON), (None, b"", "t", 0, 1, NOON), ("h2".encode(), "é".encode(), "t", 0, 2, NOON)]
    lost = lost_lines(lines, spark.createDataFrame(rows * 2, TOPIC_RECORD_SCHEMA))
    assert sorted((r.file_name, r.line_no) for r in lost.collect()) == [("f", 2), ("f", 3), ("g", 1), ("g", 3), ("g", 4), ("g", 5)]


def test_lost_lines_are_sent_once(spark, sf001):
    lines, records = (spark.read.parquet(os.path.join(sf001, f"{name}.parquet")) for name in ("access_lines", "log_records"))
    sink = TableTopicSink(new_run_dir(spark, "sent"))
    topics.republish(lines, records, sink)
    sent = sink.records(spark)
    assert sent.count() == duck(sf001).execute(f"SELECT count(*) FROM ({topics.REPUBLISH_LOST_LINES_SQL})").fetchall()[0][0] > 0
    both = records.select("key", "value").unionByName(sent.select(F.col("key").cast("binary"), F.col("value").cast("binary")))
    topics.republish(lines, both, sink, run=1)
    assert sink.records(spark).count() == sent.count()
