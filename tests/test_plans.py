"""Plan shape: no Python in the hot path, no nested-loop joins, filters pushed to the scan."""

from __future__ import annotations

import pytest

from rillet.plans import tables, telemetry, topics, weblogs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [weblogs.department_traffic_sliding, weblogs.access_log_enrichment, weblogs.visitor_sessions,
        weblogs.page_transition_counts, weblogs.ip_country_lookup, topics.publish_routed_by_country,
        telemetry.device_upsert_latest, telemetry.country_minute_counts, tables.cell_changes_apply,
        tables.stock_wide_rows, tables.ohlcv_numbered_load]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_nested_loops(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan


def test_range_join_is_an_equi_join(spark, sf001):
    plan = _plan(weblogs.ip_country_lookup(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_row_key_filters_reach_the_scan(spark, sf001):
    plan = _plan(tables.get_rows_by_key(spark, sf001))
    assert "PushedFilters: [In(row_key" in plan or "PushedFilters: [IsNotNull(row_key), In(row_key" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(weblogs.top_clients_per_day(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan


def test_enrichment_has_no_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(weblogs.access_log_enrichment(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan


@pytest.mark.parametrize("job", [weblogs.department_traffic_sliding, tables.cell_changes_apply,
                                 telemetry.device_upsert_latest, topics.topic_compaction_latest_per_key],
                         ids=lambda j: j.__name__)
def test_aggregates_combine_before_the_shuffle(spark, sf001, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "partial_" in plan


@pytest.mark.parametrize("job", [topics.department_traffic_tumbling, topics.produce_consume_audit, topics.ingest_delay_quantiles],
                         ids=lambda j: j.__name__)
def test_no_line_is_shuffled_to_remove_copies(spark, sf001, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    shuffles = [node for node in _nodes(plan) if node.nodeName() == "Exchange"]
    assert shuffles and not any(name.split("#")[0] == "value" for node in shuffles for name in _output(node))


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _output(node) -> list[str]:
    return [node.output().apply(i).toString() for i in range(node.output().size())]


def test_subtotals_are_shuffled_without_their_visitors(spark, sf001):
    """Clients are counted before the shuffle by group, so it carries one row per group and task."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = weblogs.traffic_report_with_subtotals(spark, sf001)._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    shuffled = [{name.split("#")[0] for name in _output(node)} for node in _nodes(plan) if node.nodeName() == "Exchange"]
    by_group = [names for names in shuffled if "spark_grouping_id" in names]
    assert by_group and not any("clientip" in names for names in by_group)


@pytest.mark.parametrize("job", [topics.poll_batch_summary, topics.drop_redelivered_records], ids=lambda j: j.__name__)
def test_unique_values_are_not_shuffled(spark, sf001, job):
    """Values meet the list of wanted records by broadcast; only the chosen ones are grouped."""
    plan = _plan(job(spark, sf001))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_unread_records_are_dealt_by_offset(spark, sf001):
    from rillet.operators.records import unread
    from rillet.sources.tables import read_table

    plan = _plan(unread(read_table(spark, sf001, "consumer_offsets"), read_table(spark, sf001, "log_records")))
    assert "hashpartitioning(topic" in plan and "_block" in plan
