"""Command line: run a suite against a table or a message stream.

    python -m dqgate validate --suite rules.yaml --input data/ [--format parquet]
    python -m dqgate gate     --suite rules.yaml --input data/ --silver out/silver --quarantine out/quarantine
    python -m dqgate stream   --suite rules.yaml --kafka-servers host:9092 --topic user-profile \\
                              --silver ... --quarantine ... --checkpoint ... [--reports ...]
    python -m dqgate lint     --suite rules.yaml --input data/
    python -m dqgate suggest  --input data/ --output suggested.yaml
    python -m dqgate profile  --input data/ [--approx]

The same module runs under ``spark-submit`` on a cluster; the session comes
from the environment (master, credentials and ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from dqgate.operators.profile import profile
from dqgate.operators.suggest import suggest, suite_of
from dqgate.plans.gate import run_gate, validate
from dqgate.rules import check_rule
from dqgate.sources.messages import USER_PROFILE_SCHEMA, read_messages
from dqgate.sources.suites import load_suite, save_suite, shipped_suite
from dqgate.streaming.gate import start_gate


def _suite(path: str | None):
    return load_suite(path) if path else shipped_suite()


def _read(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return spark.read.format(fmt).load(path)


def _show(title: str, df: DataFrame) -> None:
    print(f"\n== {title}")
    df.show(max(1, df.count()), truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dqgate", description="Data-quality gates on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("validate", "gate", "lint", "suggest", "profile"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True, help="table path")
        p.add_argument("--format", default="parquet")
        if name not in ("suggest", "profile"):
            p.add_argument("--suite", help="YAML suite (default: the built-in user-profile suite)")
    sub.choices["profile"].add_argument("--approx", action="store_true",
                                        help="approximate distinct counts (HyperLogLog++)")
    gate = sub.choices["gate"]
    gate.add_argument("--silver", required=True)
    gate.add_argument("--quarantine", required=True)
    gate.add_argument("--process-date")
    sub.choices["suggest"].add_argument("--output", required=True, help="where to write the suggested suite")
    stream = sub.add_parser("stream")
    stream.add_argument("--suite")
    stream.add_argument("--kafka-servers")
    stream.add_argument("--topic")
    stream.add_argument("--starting-offsets", default="latest")
    stream.add_argument("--files", help="folder or glob of message dumps, instead of Kafka")
    stream.add_argument("--silver", required=True)
    stream.add_argument("--quarantine", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--reports")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"dqgate-{args.command}").getOrCreate()

    if args.command == "validate":
        result = validate(_read(spark, args.input, args.format), _suite(args.suite))
        _show("row rules", result.rule_report)
        _show("counts", result.summary)
        _show("dataset rules", result.dataset_report)
    elif args.command == "gate":
        result = run_gate(_read(spark, args.input, args.format), _suite(args.suite), args.silver, args.quarantine,
                          process_date=args.process_date)
        _show("row rules", result.rule_report)
        _show("counts", result.summary)
        _show("dataset rules", result.dataset_report)
    elif args.command == "lint":
        columns = _read(spark, args.input, args.format).columns
        bad = 0
        for rule in _suite(args.suite).rules:
            problems = check_rule(rule, columns)
            bad += bool(problems)
            print(f"{rule.position:>3} {rule.describe():<70} {'; '.join(problems) or 'ok'}")
        return 1 if bad else 0
    elif args.command == "profile":
        _show("profile", profile(_read(spark, args.input, args.format), approx=args.approx))
    elif args.command == "suggest":
        suggestions = suggest(_read(spark, args.input, args.format), numbered=True)
        _show("suggested rules", suggestions)
        print("written to", save_suite(suite_of(suggestions, "suggested"), args.output))
    elif args.command == "stream":
        if args.files:
            schema = spark.read.parquet(args.files).schema
            messages = read_messages(spark, "parquet", {"maxFilesPerTrigger": "1"}, path=args.files, schema=schema)
            keep: tuple[str, ...] = ()
        else:
            messages = read_messages(spark, "kafka", {"kafka.bootstrap.servers": args.kafka_servers,
                                                      "subscribe": args.topic,
                                                      "startingOffsets": args.starting_offsets})
            keep = ("topic", "partition", "offset")
        query = start_gate(messages, _suite(args.suite), args.silver, args.quarantine, args.checkpoint,
                           reports_path=args.reports, schema=USER_PROFILE_SCHEMA, keep=keep)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
