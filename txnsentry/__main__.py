"""Command line: run the service, train a model, backfill a range, or print a report.

    python -m txnsentry serve --tables DIR --models DIR --checkpoint DIR (--servers HOST:PORT | --topic DIR)
    python -m txnsentry recover --tables DIR
    python -m txnsentry train --history PATH --models DIR [--csv]
    python -m txnsentry backfill --tables DIR --models DIR --topic DIR [--start TS] [--end TS]
    python -m txnsentry publish --topic DIR --rows N [--seed N]
    python -m txnsentry report NAME --input DIR

Paths may be any Hadoop file-system URI; on a cluster they must be shared storage.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _session(args) -> SparkSession:
    from txnsentry.session import ensure_utc

    spark = SparkSession.builder.appName(f"txnsentry-{args.command}").getOrCreate()
    return ensure_utc(spark)


def _tables(spark, root, args=None):
    from txnsentry.sources.tables import JdbcTable, path_exists
    from txnsentry.streaming.service import ServiceTables

    snapshot = {}
    for name in ("transactions", "anomalies"):
        path = f"{root.rstrip('/')}/snapshot/{name}"
        snapshot[name] = spark.read.parquet(path) if path_exists(spark, path) else None
    tables = ServiceTables.under(spark, root, snapshot["transactions"], snapshot["anomalies"])
    if args is not None and args.jdbc_url:
        options = dict(o.split("=", 1) for o in args.jdbc_option)
        tables.transactions, tables.anomalies = (
            JdbcTable(spark, name, args.jdbc_url, options, f"{root.rstrip('/')}/batches/{name}") for name in snapshot)
    return tables


def recover(args) -> None:
    from txnsentry.streaming.service import recover_spooled

    recover_spooled(_tables(_session(args), args.tables, args))


def serve(args) -> None:
    from txnsentry.operators.model_store import ModelStore
    from txnsentry.sources.topic import topic_source
    from txnsentry.streaming.service import start_service

    spark = _session(args)
    model = ModelStore(spark, args.models).load(args.model_id)
    if args.servers:
        source = topic_source(spark, topic=args.topic or "transactions", starting=args.starting,
                              servers=args.servers, max_offsets_per_trigger=args.max_offsets,
                              min_partitions=spark.sparkContext.defaultParallelism)
    else:
        source = topic_source(spark, args.topic, starting=args.starting, checkpoint=args.checkpoint)
    tables = _tables(spark, args.tables, args)
    if args.alerts and args.servers:
        tables.alerts_servers, tables.alerts_topic = args.servers, args.alerts
    elif args.alerts:
        tables.alerts_path = args.alerts
    trigger = {"processingTime": args.trigger} if args.trigger else None
    query = start_service(source, model, tables, args.checkpoint, on_error=args.on_error, trigger=trigger,
                          name="txnsentry-service")
    query.awaitTermination()


def train(args) -> None:
    from txnsentry.operators.model_store import ModelStore
    from txnsentry.plans.training import train_and_save
    from txnsentry.sources.history import history_csv_scan

    spark = _session(args)
    history = history_csv_scan(spark, args.history) if args.csv else spark.read.parquet(args.history)
    model = train_and_save(history, ModelStore(spark, args.models), trees=args.trees, size=args.size,
                           seed=args.seed, contamination=args.contamination)
    print(f"saved model {model.model_id}: threshold {model.threshold:.6f}, {model.training_rows} rows")


def backfill(args) -> None:
    from txnsentry.operators.model_store import ModelStore
    from txnsentry.sources.topic import read_topic
    from txnsentry.streaming.service import process_batch
    from pyspark.sql import functions as F

    spark = _session(args)
    topic = (read_topic(spark, None, args.servers, args.topic) if args.servers
             else read_topic(spark, args.topic))
    if args.start:
        topic = topic.where(F.col("timestamp") >= F.lit(dt.datetime.fromisoformat(args.start)))
    if args.end:
        topic = topic.where(F.col("timestamp") < F.lit(dt.datetime.fromisoformat(args.end)))
    tables = _tables(spark, args.tables, args)
    key = "".join(ch if ch.isalnum() else "_" for ch in f"backfill-{args.start or ''}-{args.end or ''}")
    process_batch(topic, key, ModelStore(spark, args.models).load(args.model_id), tables.transactions,
                  tables.anomalies, tables.outcomes, tables)


def publish(args) -> None:
    from txnsentry.functions.messages import encode_messages
    from txnsentry.sources.synthetic import synthetic_transactions
    from txnsentry.sources.topic import publish as send

    rows = synthetic_transactions(_session(args), args.rows, args.seed)
    send(encode_messages(rows), None if args.servers else args.topic, args.topic if args.servers else "transactions", args.servers)


def report(args) -> None:
    from txnsentry.plans import jobs

    spark = _session(args)
    fn = getattr(jobs, args.name, None)
    if fn is None or args.name.startswith("_"):
        raise SystemExit(f"unknown report {args.name}")
    fn(spark, args.input).show(args.rows, truncate=False)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="txnsentry", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    s = sub.add_parser("serve", help="score the topic into the stored tables until stopped")
    s.add_argument("--tables", required=True)
    s.add_argument("--models", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--servers")
    s.add_argument("--topic", help="topic name with --servers, else a topic folder")
    s.add_argument("--starting", default="latest", choices=["earliest", "latest"])
    s.add_argument("--model-id", type=int)
    s.add_argument("--on-error", default="raise", choices=["raise", "spool"])
    s.add_argument("--trigger", help="processing-time trigger, e.g. '10 seconds'")
    s.add_argument("--max-offsets", type=int)
    s.add_argument("--alerts", help="alerts topic (name with --servers, else a folder)")
    s.set_defaults(func=serve)

    c = sub.add_parser("recover", help="write the rows of failed writes to their tables; stop the service first")
    c.add_argument("--tables", required=True)
    c.set_defaults(func=recover)
    t = sub.add_parser("train", help="train and save a new forest version")
    t.add_argument("--history", required=True)
    t.add_argument("--models", required=True)
    t.add_argument("--csv", action="store_true", help="the history is a headed CSV export")
    t.add_argument("--trees", type=int, default=100)
    t.add_argument("--size", type=int, default=256)
    t.add_argument("--seed", type=int, default=42)
    t.add_argument("--contamination", type=float, default=0.02)
    t.set_defaults(func=train)

    b = sub.add_parser("backfill", help="score a log-time range of the topic as one batch")
    b.add_argument("--tables", required=True)
    b.add_argument("--models", required=True)
    b.add_argument("--topic", required=True)
    b.add_argument("--servers")
    b.add_argument("--start")
    b.add_argument("--end")
    b.add_argument("--model-id", type=int)
    b.set_defaults(func=backfill)
    for command in (s, c, b):
        command.add_argument("--jdbc-url", help="keep transactions and anomalies in this database instead of files")
        command.add_argument("--jdbc-option", action="append", default=[], metavar="KEY=VALUE", help="e.g. user=..., driver=...")

    p = sub.add_parser("publish", help="publish synthetic transactions, for load tests")
    p.add_argument("--topic", required=True, help="topic name with --servers, else a topic folder")
    p.add_argument("--servers")
    p.add_argument("--rows", type=int, required=True)
    p.add_argument("--seed", type=int, default=42)
    p.set_defaults(func=publish)

    r = sub.add_parser("report", help="print a report over a folder of input tables")
    r.add_argument("name")
    r.add_argument("--input", required=True)
    r.add_argument("--rows", type=int, default=20)
    r.set_defaults(func=report)

    args = parser.parse_args(argv)
    args.func(args)


if __name__ == "__main__":
    main(sys.argv[1:])
