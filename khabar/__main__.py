"""Command line: run one job over a folder of tables and write its result.

    python -m khabar list
    python -m khabar run topic_distribution --data /data/news --out /reports/topics [--format parquet]
    python -m khabar classify-kafka --bootstrap host:9092 --topics wadi,sahel \\
        --model /models/topic --target /curated --checkpoint /checkpoints/classify
"""

from __future__ import annotations

import argparse
import inspect
import sys

from khabar.plans import corpus_jobs, feed_jobs, message_jobs, model_jobs, page_jobs, selection_jobs, stream_jobs

MODULES = (corpus_jobs, feed_jobs, message_jobs, model_jobs, page_jobs, selection_jobs, stream_jobs)


def jobs() -> dict:
    """Every public job of the form ``job(spark, data_dir, ...)`` in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", "DataFrame | None")
            if (fn.__module__ == module.__name__ and not name.startswith("_") and returns_frame
                    and list(sig.parameters)[:2] == ["spark", "data_dir"]):
                found[name] = fn
    return found


def csv_ready(df):
    """Nested columns as JSON text and bytes as base64, so any result fits in CSV."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        elif isinstance(field.dataType, T.BinaryType):
            cols.append(F.base64(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def main(argv=None) -> int:
    """Parse the command line and run the chosen command; returns the exit code."""
    parser = argparse.ArgumentParser(prog="khabar")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--work", help="folder in which a stream job goes on where its last run stopped")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    kafka = sub.add_parser("classify-kafka")
    for flag in ("--bootstrap", "--topics", "--model", "--target", "--checkpoint"):
        kafka.add_argument(flag, required=True)
    kafka.add_argument("--every", default="1 minute")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0

    from khabar.session import build_session

    spark = build_session()
    if args.command == "run":
        result = jobs()[args.job](spark, args.data, **({"folder": args.work} if args.work else {}))
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            from khabar.sinks.files import export_csv

            export_csv(csv_ready(result), args.out)
        else:
            getattr(writer, args.format)(args.out)
        return 0

    from khabar.sources.messages import read_kafka_stream
    from khabar.streaming.deploy import start_classification

    broker = read_kafka_stream(spark, args.bootstrap, args.topics.split(","))
    start_classification(spark, broker, args.model, args.target, args.checkpoint, args.every).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
