"""Command-line entry for the jobs, for use with ``spark-submit`` or ``python -m fleetpulse``.

    python -m fleetpulse clean   RAW CLEAN [--rejected PATH] [--format csv]
    python -m fleetpulse reports CLEAN OUTPUT --work WORK_DIR [--format csv]
    python -m fleetpulse publish CLEAN --bootstrap HOST:PORT [--topic NAME] [--format csv]
    python -m fleetpulse monitor ROOT --bootstrap HOST:PORT [--topic NAME] [--trigger "10 seconds"]
    python -m fleetpulse land    ROOT --bootstrap HOST:PORT [--topic NAME] [--trigger "10 seconds"]
    python -m fleetpulse refresh CLEAN ROOT [--format csv]
    python -m fleetpulse query NAME DATA_DIR [--out PATH]

Every job reads and writes the paths it is given; the session comes from the
environment (master, executors and ``spark.checkpoint.dir`` as configured by
``spark-submit``). ``monitor`` and ``land`` also read the topic from a folder of
message files: give ``--messages PATH`` instead of ``--bootstrap``. With
``--trigger available-now`` they stop once they have read what is there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.session import build_session
from fleetpulse.streaming.jobs import read_order_stream, run_weather_monitor


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetpulse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    clean = sub.add_parser("clean", help="clean the raw order export into the clean table")
    clean.add_argument("raw")
    clean.add_argument("clean")
    clean.add_argument("--rejected")
    clean.add_argument("--format", default="parquet", help="format of the clean table")

    reports = sub.add_parser("reports", help="write every batch report folder")
    reports.add_argument("clean")
    reports.add_argument("output")
    reports.add_argument("--work", required=True, help="shared folder for the prepared orders")
    reports.add_argument("--format", default="parquet", help="format of the clean table")

    publish = sub.add_parser("publish", help="publish clean orders to the order topic")
    publish.add_argument("clean")
    publish.add_argument("--bootstrap", required=True)
    publish.add_argument("--topic", default="delivery-orders")
    publish.add_argument("--format", default="parquet", help="format of the clean table")

    for name, does in (("monitor", "run the live weather monitor"), ("land", "land the order topic as an order table")):
        stream = sub.add_parser(name, help=does)
        stream.add_argument("root")
        source = stream.add_mutually_exclusive_group(required=True)
        source.add_argument("--bootstrap")
        source.add_argument("--messages", help="folder of Parquet message files to read instead of Kafka")
        stream.add_argument("--topic", default="delivery-orders")
        stream.add_argument("--trigger", default="10 seconds")
        stream.add_argument("--max-messages", type=int, default=5_000_000, help="most messages that one micro-batch takes from Kafka")

    refresh = sub.add_parser("refresh", help="replace orders of the clean table by those that have landed")
    refresh.add_argument("clean")
    refresh.add_argument("root", help="folder that the land command writes")
    refresh.add_argument("--format", default="parquet", help="format of the clean table")

    query = sub.add_parser("query", help="run one named query over a data folder")
    query.add_argument("name")
    query.add_argument("data_dir")
    query.add_argument("--out", help="write the result as Parquet here instead of showing it")
    return parser


def _messages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The order topic as a stream, from Kafka or from a folder of message files."""
    if args.messages:
        return read_order_stream(spark, "parquet", path=args.messages)
    source = {"kafka.bootstrap.servers": args.bootstrap, "subscribe": args.topic}
    return read_order_stream(spark, "kafka", source | {"maxOffsetsPerTrigger": str(args.max_messages)})


def _named_queries() -> dict:
    from fleetpulse.plans import batch, history, jobs, live, model, refresh

    found = {}
    for module in (batch, history, live, model, refresh):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    # Helpers of the topic queries that are not queries themselves.
    found.pop("topic_stream", None)
    found.pop("monitor_run", None)
    found["delivery_batch_reports"] = jobs.delivery_batch_reports
    return found


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "clean":
        from fleetpulse.plans.jobs import run_cleaning_job

        run_cleaning_job(spark, args.raw, args.clean, args.rejected, args.format).show(truncate=False)
    elif args.command == "reports":
        from fleetpulse.plans.jobs import run_batch_reports

        for folder in run_batch_reports(spark, args.clean, args.output, args.work, args.format):
            print(folder)
    elif args.command == "publish":
        from fleetpulse.plans.jobs import publish_clean_orders

        publish_clean_orders(spark, args.clean, "kafka", {"kafka.bootstrap.servers": args.bootstrap}, topic=args.topic, clean_format=args.format)
    elif args.command == "monitor":
        run_weather_monitor(_messages(spark, args), args.root, trigger=args.trigger).awaitTermination()
    elif args.command == "land":
        from fleetpulse.streaming.landing import run_order_landing

        run_order_landing(_messages(spark, args), args.root, trigger=args.trigger).awaitTermination()
    elif args.command == "refresh":
        from fleetpulse.plans.jobs import refresh_clean_table
        from fleetpulse.streaming.landing import read_landed_orders

        refresh_clean_table(spark, args.clean, read_landed_orders(spark, args.root), args.format)
    elif args.command == "query":
        queries = _named_queries()
        if args.name not in queries:
            print(f"unknown query {args.name}; known: {', '.join(sorted(queries))}", file=sys.stderr)
            return 2
        result = queries[args.name](spark, args.data_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
