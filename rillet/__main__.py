"""Run one job over a data folder and write its result: as Parquet, to a topic or into a table of cells.

    python -m rillet weblogs.visitor_sessions /data/shop /data/out/sessions
    python -m rillet telemetry.device_upsert_latest /data/shop /data/out/devices --master local[8]
    python -m rillet topics.publish_lines_keyed_by_ip /data/shop --servers broker:9092
    python -m rillet tables.stock_thin_load /data/shop --table prices.thin --families sd

The job is ``<module>.<function>`` from ``rillet.plans``. Without ``--master`` the session comes
from the environment (``spark-submit``).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import DataFrame, SparkSession

from rillet.session import build_session, prepare
from rillet.sources import catalog, kafka

PLAN_MODULES = ("weblogs", "topics", "telemetry", "tables", "streams")


def resolve(name: str):
    module, _, function = name.partition(".")
    if module not in PLAN_MODULES or not function or function.startswith("_"):
        raise SystemExit(f"unknown job {name!r}; use <module>.<function> with module one of {', '.join(PLAN_MODULES)}")
    job = getattr(importlib.import_module(f"rillet.plans.{module}"), function, None)
    if not callable(job):
        raise SystemExit(f"unknown job {name!r}")
    return job


def store(result: DataFrame, args: argparse.Namespace) -> None:
    """Send topic records to ``--servers``, load cells into ``--table`` (created if missing), or write files."""
    if args.servers:
        kafka.write_batch(result, args.servers)
    elif args.table:
        catalog.ensure_table(result.sparkSession, args.table, args.families.split(","))
        catalog.load_cells(result, args.table)
    else:
        result.write.mode(args.mode).parquet(args.output)


def parse(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m rillet", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. weblogs.visitor_sessions")
    parser.add_argument("data", help="folder holding one <table>.parquet per input")
    target = parser.add_mutually_exclusive_group(required=True)
    target.add_argument("output", nargs="?", help="folder to write the result to, as Parquet")
    target.add_argument("--servers", help="Kafka brokers to send the result's topic records to")
    target.add_argument("--table", help="catalog table to load the result's cells into")
    parser.add_argument("--families", default="data", help="column families of a new --table, separated by commas")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--mode", default="errorifexists", help="write mode (default: errorifexists)")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse(argv)
    job = resolve(args.job)
    spark = build_session(args.master) if args.master else prepare(SparkSession.builder.getOrCreate())
    store(job(spark, args.data), args)


if __name__ == "__main__":
    main()
