"""Command line for the five flight jobs: prepare, analyse, train, produce, consume.

    python -m tarmac prepare --csv /data/exports --run /data/june
    python -m tarmac analyse --run /data/june
    python -m tarmac train   --run /data/june
    python -m tarmac produce --run /data/june [--bootstrap host:9092]
    python -m tarmac consume --run /data/june [--bootstrap host:9092]

The steps of a run share its folder: ``prepare`` cleans the CSV files once and
the others read the result. With ``--tables`` instead, each command works on
the ``<table>.parquet`` files of that folder by itself.

Each command runs on the active (or a new) Spark session and prints a short
summary of its result; outputs without a run folder live under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import analysis, cleaning, messaging, training, workflow
from tarmac.schema import FLIGHT_TOPIC
from tarmac.sources.topic import publish
from tarmac.streaming import jobs


def _prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.csv:
        return workflow.prepare_csv(spark, args.csv, args.run)
    return cleaning.prepare_flights(spark, args.tables)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return workflow.analyse_run(spark, args.run) if args.run else analysis.analyse_flights(spark, args.tables)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return workflow.train_run(spark, args.run) if args.run else training.train_delay_model(spark, args.tables)


def _produce(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.run:
        broker = {"topic": args.topic, "bootstrap_servers": args.bootstrap} if args.bootstrap else {}
        return workflow.publish_run(spark, args.run, **broker)
    messages = messaging.publish_flight_sample(spark, args.tables)
    if args.bootstrap:
        publish(messages, topic=args.topic, bootstrap_servers=args.bootstrap)
    return messages


def _consume(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if not args.bootstrap:
        return workflow.score_published(spark, args.run) if args.run else jobs.score_flight_stream(spark, args.tables)
    out = args.out or args.run and f"{args.run}/live"
    if not out:
        raise SystemExit("consume --bootstrap needs --out or --run: the folder whose checkpoint a restart continues from")
    models = args.run or training.trained_models(spark, args.tables).run
    query = jobs.start_topic_scoring(spark, args.bootstrap, models, out, topic=args.topic)
    query.awaitTermination()
    return None


COMMANDS = {
    "prepare": _prepare,
    "analyse": _analyse,
    "train": _train,
    "produce": _produce,
    "consume": _consume,
}


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tarmac", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=sorted(COMMANDS))
    parser.add_argument("--tables", default="", help="folder holding <table>.parquet files")
    parser.add_argument("--csv", default="", help="raw CSV file or folder for prepare to clean")
    parser.add_argument("--run", default="", help="folder that the steps of one run share")
    parser.add_argument("--bootstrap", default="", help="Kafka bootstrap servers (optional)")
    parser.add_argument("--topic", default=FLIGHT_TOPIC)
    parser.add_argument("--out", default="", help="sink folder for the Kafka consumer")
    parser.add_argument("--rows", type=int, default=20, help="result rows to print")
    args = parser.parse_args(argv)
    if args.command == "prepare" and bool(args.csv) != bool(args.run):
        parser.error("prepare takes --csv and --run together")
    if bool(args.tables) == bool(args.run):
        parser.error("give either --tables or --run")
    return args


def main(argv: Sequence[str] | None = None) -> DataFrame | None:
    args = parse(argv)
    spark = SparkSession.builder.appName(f"tarmac-{args.command}").getOrCreate()
    result = COMMANDS[args.command](spark, args)
    if result is not None:
        result.show(args.rows, truncate=False)
    return result
