"""The batch job runner resolves jobs by module and function and writes their result."""

from __future__ import annotations

import os
import tempfile

import pytest

from rillet.__main__ import parse, resolve, store
from rillet.operators.cells import current_cells
from rillet.plans import tables, topics
from rillet.sources import kafka
from tests.helpers import assert_same_rows


def test_resolve():
    assert resolve("tables.scan_key_range") is tables.scan_key_range
    for bad in ("tables", "nowhere.job", "tables._current", "tables.no_such_job"):
        with pytest.raises(SystemExit):
            resolve(bad)


def test_run_writes_parquet(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="rillet-cli-"), "rows")
    job = resolve("tables.scan_key_range")
    job(spark, sf001).write.parquet(out)
    assert spark.read.parquet(out).count() == tables.scan_key_range(spark, sf001).count()


def test_loading_prices_twice_changes_nothing(spark, sf001):
    args = parse(["tables.stock_thin_load", sf001, "--table", f"prices.thin_{os.getpid()}", "--families", "sd"])
    expected = tables.stock_thin_load(spark, sf001)
    for _ in range(2):
        store(expected, args)
        assert spark.table(args.table).count() == expected.count()
    assert_same_rows(current_cells(spark.table(args.table)).drop("seq").collect(), expected.collect())


def test_publishing_sends_records_to_the_brokers(spark, sf001, monkeypatch):
    sent = []
    monkeypatch.setattr(kafka, "write_batch", lambda records, servers: sent.append((records.columns, servers)))
    store(topics.publish_routed_by_country(spark, sf001), parse(["topics.publish_routed_by_country", sf001, "--servers", "broker:9092"]))
    assert sent == [(["topic", "partition", "key", "value"], "broker:9092")]
