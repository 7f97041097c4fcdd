"""Start a streaming job and run it until stopped (or, with ``--available-now``, until every
input present has been processed).

    python -m rillet.streaming department-traffic --logs /logs/rotated --checkpoint /ckpt/dept
    python -m rillet.streaming country-counters --servers broker:9092 --table /tables/country \\
        --checkpoint /ckpt/country --rejects /quarantine/country
    python -m rillet.streaming device-upserts --servers broker:9092 --target device_iot.device \\
        --readings /tables/device --checkpoint /ckpt/device
    python -m rillet.streaming archive --logs /logs/rotated --archive /archive/logs --checkpoint /ckpt/archive
    python -m rillet.streaming log-country-counters --logs /logs/rotated --lookups /data/shop \\
        --table /tables/country --checkpoint /ckpt/flow --servers broker:9092
    python -m rillet.streaming topic-department-traffic --servers broker:9092 --checkpoint /ckpt/topic-dept
    python -m rillet.streaming replay --servers broker:9092 --topic web_access --output /replay --checkpoint /ckpt/replay
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rillet.session import build_session, prepare
from rillet.sources import kafka
from rillet.sources.tables import read_table
from rillet.sources.text import follow_logs
from rillet.streaming import pipelines
from rillet.streaming.counters import CounterTable
from rillet.streaming.sinks import KafkaTopicSink


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m rillet.streaming", description=__doc__.split("\n\n")[0])
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[4]")
    parser.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    jobs = parser.add_subparsers(dest="job", required=True)

    dept = jobs.add_parser("department-traffic", help="sliding department counts from rotated log files")
    dept.add_argument("--logs", required=True)
    dept.add_argument("--checkpoint", required=True)
    dept.add_argument("--changes", help="folder for each trigger's changed totals (default: console)")

    topic = jobs.add_parser("topic-department-traffic", help="tumbling department counts from a topic of log lines")
    topic.add_argument("--servers", required=True)
    topic.add_argument("--topic", default="web_access")
    topic.add_argument("--checkpoint", required=True)
    topic.add_argument("--changes", help="folder for each trigger's changed totals (default: console)")

    replay = jobs.add_parser("replay", help="write a topic's records from the earliest on, resuming after a stop")
    replay.add_argument("--servers", required=True)
    replay.add_argument("--topic", required=True)
    replay.add_argument("--output", required=True)
    replay.add_argument("--checkpoint", required=True)

    country = jobs.add_parser("country-counters", help="running visits per minute and country from a topic")
    country.add_argument("--servers", required=True)
    country.add_argument("--topic", default="web_access_enriched")
    country.add_argument("--table", required=True)
    country.add_argument("--checkpoint", required=True)
    country.add_argument("--rejects")

    events = jobs.add_parser("enriched-events", help="land a topic of enriched events in a typed table by day")
    events.add_argument("--servers", required=True)
    events.add_argument("--topic", default="web_access_enriched")
    events.add_argument("--table", required=True)
    events.add_argument("--checkpoint", required=True)
    events.add_argument("--rejects")

    visits = jobs.add_parser("closed-visits", help="write each visitor's session once it is over, from rotated log files")
    visits.add_argument("--logs", required=True)
    visits.add_argument("--output", required=True)
    visits.add_argument("--checkpoint", required=True)

    device = jobs.add_parser("device-upserts", help="flatten device readings from a topic and upsert them")
    device.add_argument("--servers", required=True)
    device.add_argument("--topic", default="device_readings")
    device.add_argument("--target", required=True, help="catalog table that must exist")
    device.add_argument("--readings", required=True)
    device.add_argument("--checkpoint", required=True)
    device.add_argument("--rejects")
    device.add_argument("--on-conflict", choices=["overwrite", "ignore"], default="overwrite")

    archive = jobs.add_parser("archive", help="archive rotated log files as text files of at most 100 lines")
    archive.add_argument("--logs", required=True)
    archive.add_argument("--archive", required=True)
    archive.add_argument("--checkpoint", required=True)

    flow = jobs.add_parser("log-country-counters", help="enrich new log lines, publish them and count per minute")
    flow.add_argument("--logs", required=True)
    flow.add_argument("--lookups", required=True, help="folder holding ip_ranges.parquet and ua_rules.parquet")
    flow.add_argument("--table", required=True)
    flow.add_argument("--checkpoint", required=True)
    flow.add_argument("--servers", help="publish enriched documents to this broker")
    flow.add_argument("--rejects")
    return parser


def start(args: argparse.Namespace, spark: SparkSession):
    now = args.available_now
    if args.job == "department-traffic":
        sink = {"changes_path": args.changes} if args.changes else {}
        return pipelines.department_traffic(follow_logs(spark, args.logs), args.checkpoint, available_now=now, **sink)
    if args.job == "topic-department-traffic":
        sink = {"changes_path": args.changes} if args.changes else {}
        records = kafka.subscribe(spark, args.servers, args.topic)
        return pipelines.tumbling_department_traffic(records, args.checkpoint, available_now=now, dedup=None, **sink)
    if args.job == "replay":
        records = kafka.subscribe(spark, args.servers, args.topic, starting_offsets="earliest")
        return pipelines.replay_topic(records, args.output, args.checkpoint, available_now=now)
    if args.job == "country-counters":
        records = kafka.subscribe(spark, args.servers, args.topic, starting_offsets="earliest")
        return pipelines.country_counters(records, CounterTable(args.table), args.checkpoint,
                                          rejects_path=args.rejects, available_now=now, dedup=None)
    if args.job == "enriched-events":
        records = kafka.subscribe(spark, args.servers, args.topic, starting_offsets="earliest")
        return pipelines.enriched_events(records, args.table, args.checkpoint, args.rejects, available_now=now, dedup=None)
    if args.job == "closed-visits":
        return pipelines.closed_visits(follow_logs(spark, args.logs), args.output, args.checkpoint, available_now=now)
    if args.job == "device-upserts":
        records = kafka.subscribe(spark, args.servers, args.topic, starting_offsets="earliest")
        return pipelines.device_upserts(records, args.target, args.readings, args.checkpoint,
                                        rejects_path=args.rejects, on_conflict=args.on_conflict, available_now=now)
    if args.job == "archive":
        return pipelines.archive_text(follow_logs(spark, args.logs), args.archive, args.checkpoint, available_now=now)
    if args.job == "log-country-counters":
        from rillet.operators.useragent import load_rules
        rules = load_rules(read_table(spark, args.lookups, "ua_rules"))
        return pipelines.log_country_counters(
            follow_logs(spark, args.logs), read_table(spark, args.lookups, "ip_ranges"), rules,
            CounterTable(args.table), args.checkpoint,
            topic_sink=KafkaTopicSink(args.servers) if args.servers else None,
            rejects_path=args.rejects, available_now=now)
    raise SystemExit(f"unknown job {args.job}")


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(args.master) if args.master else prepare(SparkSession.builder.getOrCreate())
    query = start(args, spark)
    query.awaitTermination()


if __name__ == "__main__":
    main()
